"""Join reports against independent DuckDB SQL; sampled reports against their laws."""

import os

import pytest
from pyspark.sql import functions as F

from cratedig.operators.multivalue import unnest_ids
from cratedig.operators.synopsis import join_synopsis
from cratedig.plans import join_reports as jr
from cratedig.plans.sampling_jobs import sample_and_synopsis
from cratedig.schemas import ARTIST_COLUMNS, ARTIST_ID, RELEASE_COLUMNS
from cratedig.sources.tables import read_artists, read_releases
from tests.support import as_multiset, assert_same_rows

CASES = [
    (jr.run_genre_artist_full, jr.GENRE_ARTIST_SQL, True),
    (jr.run_artist_country_full, jr.ARTIST_COUNTRY_SQL, True),
    (jr.run_artist_groups_full, jr.ARTIST_GROUPS_SQL, True),
    (jr.run_artist_group_counts, jr.ARTIST_GROUP_COUNTS_SQL, False),
]


@pytest.mark.parametrize("run,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_join_report_matches_sql(spark, data_root, run, sql, ordered, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(run(spark, data_dir), sql, data_dir, ordered=ordered)


def test_sampled_reports_equal_full_when_k_covers_all(spark, sf001):
    releases = read_releases(spark, sf001)
    n = releases.count()
    sample, synopsis = sample_and_synopsis(spark, sf001, k=n + 1)
    assert sample.count() == n
    artists = read_artists(spark, sf001)
    for report in (jr.genre_artist, jr.artist_country, jr.artist_groups):
        assert [tuple(r) for r in report(sample, synopsis).collect()] == [
            tuple(r) for r in report(releases, artists).collect()
        ]


def test_synopsis_loses_no_join_partner(spark, sf001):
    sample, synopsis = sample_and_synopsis(spark, sf001, k=300, seed=7)
    assert sample.count() == 300
    assert sample.columns == RELEASE_COLUMNS
    artists = read_artists(spark, sf001)
    ids = unnest_ids(sample, ARTIST_ID, "aid", keep=["releases_release_id"])
    with_syn = ids.join(synopsis, ids.aid == synopsis[ARTIST_ID]).select("releases_release_id", "aid", "artists_artist_name")
    with_full = ids.join(artists, ids.aid == artists[ARTIST_ID]).select("releases_release_id", "aid", "artists_artist_name")
    assert as_multiset(with_syn.collect()) == as_multiset(with_full.collect())
    # the synopsis holds only referenced artists, with their repeats
    referenced = artists.join(ids.select("aid").distinct(), artists[ARTIST_ID] == F.col("aid"), "left_semi")
    assert as_multiset(synopsis.collect()) == as_multiset(referenced.collect())
    assert synopsis.count() < artists.count()


def test_golden_join_reports(spark):
    rel = spark.createDataFrame(
        [("1", "10", "Rock", "Greece"), ("2", "[10,20]", '["Rock","Pop"]', "UK"), ("3", "[10,10]", "Pop", "Greece"),
         ("4", "30", "Rock", "Greece"), ("5", "40", "", ""), ("6", "99", None, None)],
        "releases_release_id string, artists_artist_id string, release_genres_genre string, releases_release_country string",
    )
    art = spark.createDataFrame(
        [("10", "Ash", "[20,50,50]"), ("20", "Bay", None), ("30", "Ash", "[]"), ("40", "", "20"), ("50", "Cove", "20")],
        "artists_artist_id string, artists_artist_name string, artist_groups_name_id string",
    )
    assert [tuple(r) for r in jr.genre_artist(rel, art).collect()] == [
        ("Rock", "Ash", 2), ("", "", 1), ("Pop", "Ash", 1), ('["Rock","Pop"]', "Ash", 1), ('["Rock","Pop"]', "Bay", 1)]
    assert [tuple(r) for r in jr.artist_country(rel, art).collect()] == [
        ("Ash", "Greece", 4), ("Ash", "UK", 1), ("Bay", "UK", 1)]
    assert [tuple(r) for r in jr.artist_groups(rel, art).collect()] == [("Ash", 2, 3), ("", 1, 1), ("Ash", 1, 1)]
    sample = rel.where(F.col("releases_release_id").isin("2", "6"))
    assert sorted(r.artists_artist_id for r in join_synopsis(sample, ARTIST_ID, art, ARTIST_ID).collect()) == ["10", "20"]


def _hot_artist_tables(spark):
    """Made-up releases where artist 1 is credited on every release (a third alone, the rest with one other)."""
    i = F.col("id")
    other = (i % 200 + 2).cast("string")
    rel = spark.range(3000).select(
        i.cast("string").alias("releases_release_id"),
        F.when(i % 3 == 0, F.lit("1")).otherwise(F.concat(F.lit("[1,"), other, F.lit("]"))).alias("artists_artist_id"),
        (i % 7).cast("string").alias("release_genres_genre"),
        (i % 5).cast("string").alias("releases_release_country"),
    )
    rel = rel.select(*[F.col(c) if c in rel.columns else F.lit(None).cast("string").alias(c) for c in RELEASE_COLUMNS])
    art = spark.range(1, 203).select(
        F.col("id").cast("string").alias("artists_artist_id"),
        F.concat(F.lit("n"), F.col("id")).alias("artists_artist_name"),
        F.lit("[900]").alias("artist_groups_name_id"),
    )
    art = art.select(*[F.col(c) if c in art.columns else F.lit(None).cast("string").alias(c) for c in ARTIST_COLUMNS])
    return rel, art


SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("report,split", [(jr.genre_artist, True), (jr.artist_groups, True), (jr.artist_country, False)],
                         ids=["genre_artist", "artist_groups", "artist_country"])
def test_hot_artist_is_split_or_combined_before_the_join(spark, report, split):
    rel, art = _hot_artist_tables(spark)
    expected = [tuple(r) for r in report(rel, art).collect()]
    previous = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    try:
        df = report(rel, art)
        got = [tuple(r) for r in df.collect()]
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert got == expected
    assert "SortMergeJoin" in plan
    # The hot id's join partition is split across tasks, unless the report
    # aggregates per artist before joining so no hot key reaches the join.
    assert ("SortMergeJoin(skew=true)" in plan) == split
