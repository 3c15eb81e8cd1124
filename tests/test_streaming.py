"""Streaming jobs: final results equal batch results, across batching and restarts."""

import os

from pyspark.sql import functions as F

from cratedig.operators.sampling import uniform_sample
from cratedig.operators.synopsis import join_synopsis
from cratedig.schemas import ARTIST_ID, RELEASE_COLUMNS
from cratedig.sources.tables import ROW_ID_COLUMNS, read_artists, read_releases
from cratedig.streaming import jobs
from cratedig.streaming.counts import credit_id_counts, maintain_counts, name_credit_counts, style_counts
from cratedig.streaming.dump_load import NOTICE_SCHEMA
from cratedig.streaming.runner import release_stream
from cratedig.streaming.sample import maintain_sample
from cratedig.streaming.synopsis import maintain_synopsis
from tests.support import as_multiset


def split_releases(spark, data_dir, folder, parts=4):
    """Write the releases table as several Parquet files so a stream sees several batches."""
    releases = read_releases(spark, data_dir)
    releases.repartition(parts).write.parquet(folder)
    return releases


def test_style_counts_survive_a_restart(spark, sf001, tmp_dir):
    src = os.path.join(tmp_dir, "src")
    releases = split_releases(spark, sf001, src)
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    # first run sees two files, the restarted run the rest
    first = release_stream(spark, src, "part-0000[01]*.parquet", files_per_batch=1)
    maintain_counts(spark, style_counts(first), out, ckpt)
    rest = release_stream(spark, src, "*.parquet", files_per_batch=1)
    got = maintain_counts(spark, style_counts(rest), out, ckpt)
    assert as_multiset(got.collect()) == as_multiset(style_counts(releases).collect())


def test_credit_counts_equal_batch(spark, sf001, tmp_dir):
    src = os.path.join(tmp_dir, "src")
    releases = split_releases(spark, sf001, src, parts=3)
    stream = release_stream(spark, src, files_per_batch=1)
    got = maintain_counts(spark, credit_id_counts(stream), os.path.join(tmp_dir, "o"), os.path.join(tmp_dir, "c"))
    assert as_multiset(got.collect()) == as_multiset(credit_id_counts(releases).collect())


def test_streaming_sample_equals_batch_sample_after_restart(spark, sf001, tmp_dir):
    src = os.path.join(tmp_dir, "src")
    split_releases(spark, sf001, src, parts=5)
    state, ckpt = os.path.join(tmp_dir, "state"), os.path.join(tmp_dir, "ckpt")
    part = release_stream(spark, src, "part-0000[0-2]*.parquet", files_per_batch=1, with_position=True)
    maintain_sample(spark, part, 50, 3, state, ckpt)
    whole = release_stream(spark, src, "*.parquet", files_per_batch=2, with_position=True)
    got = maintain_sample(spark, whole, 50, 3, state, ckpt)
    assert got.count() == 50
    batch = spark.read.parquet(src).select("*", F.col("_metadata.file_path").alias("_row_file"),
                                           F.col("_metadata.row_index").alias("_row_index"))
    want = uniform_sample(batch, 50, 3, ROW_ID_COLUMNS).select(*RELEASE_COLUMNS)
    assert as_multiset(got.collect()) == as_multiset(want.collect())


def test_registered_streaming_jobs_run_on_the_table(spark, sf0001):
    styles = jobs.run_streaming_style_counts(spark, sf0001)
    assert as_multiset(styles.collect()) == as_multiset(style_counts(read_releases(spark, sf0001)).collect())
    sample = jobs.run_streaming_release_sample(spark, sf0001, k=40)
    assert sample.count() == 40 and sample.columns == RELEASE_COLUMNS


def test_style_counts_of_a_table_in_several_files(spark, sf0001, tmp_dir):
    releases = split_releases(spark, sf0001, os.path.join(tmp_dir, "releases.parquet"))
    got = jobs.run_streaming_style_counts(spark, tmp_dir)
    assert as_multiset(got.collect()) == as_multiset(style_counts(releases).collect())


def test_credit_country_counts_of_tables_in_several_files(spark, sf0001, tmp_dir):
    releases = split_releases(spark, sf0001, os.path.join(tmp_dir, "releases.parquet"))
    artists = read_artists(spark, sf0001)
    artists.repartition(3).write.parquet(os.path.join(tmp_dir, "artists.parquet"))
    got = jobs.run_streaming_credit_country_counts(spark, tmp_dir)
    assert as_multiset(got.collect()) == as_multiset(name_credit_counts(credit_id_counts(releases), artists).collect())


def test_registered_counts_match_sql(spark, sf001):
    from cratedig.streaming.counts import CREDIT_COUNTRY_COUNTS_SQL, STYLE_COUNTS_SQL
    from tests.support import assert_same_rows

    assert_same_rows(jobs.run_streaming_style_counts(spark, sf001), STYLE_COUNTS_SQL, sf001)
    assert_same_rows(jobs.run_streaming_credit_country_counts(spark, sf001), CREDIT_COUNTRY_COUNTS_SQL, sf001)


def announce(lines, landing, delivery, parts=3):
    """Land the lines of each export file in several parts and write a notice for each file."""
    names = [r.file_name for r in lines.select("file_name").distinct().collect()]
    for name in names:
        lines.where(F.col("file_name") == name).repartition(parts).write.parquet(f"{landing}/{delivery}/{name}")
    notices = [(name, f"{landing}/{delivery}/{name}") for name in names]
    lines.sparkSession.createDataFrame(notices, NOTICE_SCHEMA).repartition(len(notices)).write.mode("append").parquet(f"{landing}/notices")


def test_synopsis_equals_a_rebuilt_one_after_every_batch(spark, sf001, tmp_dir):
    src, state, ckpt = (os.path.join(tmp_dir, x) for x in ("src", "state", "ckpt"))
    split_releases(spark, sf001, src, parts=4)
    artists = read_artists(spark, sf001)
    for seen in ("0", "[0-1]", "[0-2]", "[0-3]"):  # each run restarts from the saved state
        stream = release_stream(spark, src, f"part-0000{seen}*.parquet", with_position=True)
        sample, synopsis = maintain_synopsis(spark, stream, artists, 60, 3, state, ckpt)
        rebuilt = join_synopsis(sample, ARTIST_ID, artists, ARTIST_ID)
        assert sample.count() == 60 and synopsis.columns == artists.columns
        assert as_multiset(synopsis.collect()) == as_multiset(rebuilt.collect())


def test_synopsis_of_all_releases(spark, sf0001):
    artists, releases = read_artists(spark, sf0001), read_releases(spark, sf0001)
    got = jobs.run_streaming_join_synopsis(spark, sf0001, k=10_000)
    assert as_multiset(got.collect()) == as_multiset(join_synopsis(releases, ARTIST_ID, artists, ARTIST_ID).collect())


def test_attempt_that_was_cut_off_is_passed_over(spark, tmp_dir):
    from cratedig.streaming.runner import latest_version, write_versioned

    path = os.path.join(tmp_dir, "versions")
    write_versioned(spark.range(10), path, 0)
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/batch_id=0/attempt=a0")
    assert latest_version(spark, path).count() == 10


def test_replayed_batch_is_read_once_and_nothing_is_removed(spark, tmp_dir):
    from cratedig.streaming.runner import latest_version, write_versioned

    path = os.path.join(tmp_dir, "versions")
    first = spark.createDataFrame([("a", 1)], "k string, v long")
    second = spark.createDataFrame([("a", 2), ("b", 1)], "k string, v long")
    write_versioned(first, path, 0)
    write_versioned(second, path, 1)
    write_versioned(second, path, 1)  # the same batch written again after a restart
    assert sorted(tuple(r) for r in latest_version(spark, path).collect()) == [("a", 2), ("b", 1)]
    assert sorted(tuple(r) for r in latest_version(spark, path, before=1).collect()) == [("a", 1)]
    assert latest_version(spark, path, before=0) is None
    assert len(os.listdir(os.path.join(path, "batch_id=1"))) == 2
    assert latest_version(spark, os.path.join(tmp_dir, "missing")) is None
