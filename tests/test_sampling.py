"""Sampling, stored samples, CSV round trips and sample-based estimates."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cratedig.operators.sampling import priority, sample_by_content, stratified_sample, uniform_sample
from cratedig.plans import estimates as est
from cratedig.plans import sampling_jobs as sj
from cratedig.plans.duck_sql import matches as matches_sql
from cratedig.plans.sample_reports import top_formats
from cratedig.schemas import FORMAT, RELEASE_COLUMNS, STYLE
from cratedig.sources.csv_io import csv_scan_schema, csv_sink
from cratedig.sources.tables import read_artists, read_releases
from cratedig.streaming.counts import CREDIT_COUNTRY_COUNTS_SQL
from tests.support import as_multiset, duck_rows, low_skew_limits, shuffled_rows


def rows_table(spark, n, partitions):
    # row_key identifies rows; payload repeats so identical payloads are separate candidates
    return spark.range(n).select(
        F.col("id").alias("row_key"), (F.col("id") % 7).cast("string").alias("payload")
    ).repartition(partitions)


@pytest.mark.parametrize("n", [0, 1, 1000])
def test_sample_size_and_partition_independence(spark, n):
    for k in sorted({0, 1, max(n - 1, 0), n, n + 1}):
        one = uniform_sample(rows_table(spark, n, 1), k, 5, ["row_key"])
        seven = uniform_sample(rows_table(spark, n, 7), k, 5, ["row_key"])
        got_one = sorted(r.row_key for r in one.collect())
        got_seven = sorted(r.row_key for r in seven.collect())
        assert len(got_one) == max(0, min(k, n))
        assert got_one == got_seven
        assert set(got_one) <= set(range(n))


def test_sample_is_the_k_smallest_priorities(spark):
    df = rows_table(spark, 5000, 5)
    want = sorted(
        ((r.p, r.row_key) for r in df.select(priority(9, ["row_key"]).alias("p"), "row_key").collect())
    )[:137]
    got = sorted(r.row_key for r in uniform_sample(df, 137, 9, ["row_key"], bits=4).collect())
    assert got == sorted(key for _, key in want)


def test_inclusion_is_uniform_over_draws(spark):
    n, k, draws = 40, 8, 3000
    grid = spark.range(n * draws).select((F.col("id") % n).alias("row_key"), F.floor(F.col("id") / n).alias("draw"))
    drawn = stratified_sample(grid, F.col("draw").cast("string"), k, 7, ["draw", "row_key"])
    counts = Counter(r.row_key for r in drawn.select("row_key").collect())
    expected = draws * k / n
    chi2 = sum((counts[i] - expected) ** 2 / expected for i in range(n))
    assert sum(counts.values()) == draws * k
    assert chi2 < (n - 1) + 6 * (2 * (n - 1)) ** 0.5


def test_copies_of_a_row_are_candidates_of_their_own(spark, monkeypatch):
    monkeypatch.setattr("cratedig.operators.sampling.COPIES_PER_BLOCK", 7)
    values = [("a", None)] * 30 + [(None, "a")] * 10 + [(f"v{i}", "") for i in range(60)]
    table = spark.createDataFrame(values, "x string, y string").withColumn("place", F.monotonically_increasing_id())
    hot, seeds = 0, range(12)
    for seed in seeds:
        drawn, n, size = sample_by_content(table, 40, seed, ["place"])
        got = as_multiset(drawn.collect())
        assert (n, size, sum(got.values())) == (100, 40, 40) and got <= as_multiset(values)
        hot += got["a", None]
    # 12 draws of 12 expected copies, with a standard deviation of 2.3 each.
    assert abs(hot / len(seeds) - 12) < 3
    for k, expected in ((0, 0), (100, 100), (500, 100)):
        assert sample_by_content(table, k, 1, ["place"])[0].count() == expected
    assert sample_by_content(table.limit(0), 5, 1, ["place"])[0].count() == 0


def test_only_sampled_rows_are_shuffled_whole(spark):
    values = spark.range(20_000).select(F.when(F.col("id") % 4 == 0, F.col("id") % 50).otherwise(F.col("id")).alias("x"))
    table = values.withColumn("place", F.monotonically_increasing_id())
    with low_skew_limits(spark):
        drawn, _, size = sample_by_content(table, 200, 1, ["place"])
        assert len(drawn.collect()) == size == 200
        rows = shuffled_rows(drawn._jdf.queryExecution().executedPlan())
    assert rows and max(rows) < 1_000


def test_sample_survives_rewriting_the_table(spark, sf0001, tmp_dir):
    read_releases(spark, sf0001).repartition(5).write.parquet(os.path.join(tmp_dir, "releases.parquet"))
    here, there = (sj.draw_release_sample(spark, folder, k=90).rows.collect() for folder in (sf0001, tmp_dir))
    assert len(here) == 90 and as_multiset(here) == as_multiset(there)


def test_stratified_sample_laws(spark):
    df = spark.range(3000).select(
        F.col("id").alias("row_key"),
        F.when(F.col("id") % 10 == 0, F.lit(None)).otherwise((F.col("id") % 4).cast("string")).alias("s"),
    ).union(spark.range(3000, 3003).select(F.col("id").alias("row_key"), F.lit("rare").alias("s")))
    got = stratified_sample(df, F.col("s"), 50, 3, ["row_key"]).collect()
    per = Counter(r.s for r in got)
    sizes = Counter(r.s for r in df.collect())
    for s, n_s in sizes.items():
        assert per[s] == min(50, n_s)
        assert abs(sum(r.weight for r in got if r.s == s) - n_s) < 1e-6
    assert per["rare"] == 3


def test_stratified_release_sample(spark, sf001):
    rel = sj.read_releases_with_position(spark, sf001)
    got = sj.stratified_release_sample(rel, k=5).collect()
    assert list(got[0].asDict())[:50] == RELEASE_COLUMNS
    sizes = Counter(r[0] for r in duck_rows(
        "SELECT substring(releases_release_released, 1, 4) FROM releases", sf001))
    per = Counter(r.year for r in got)
    assert per == Counter({y: min(5, n) for y, n in sizes.items()})


def test_stored_sample_round_trips_csv(spark, sf001, tmp_dir):
    sample = sj.draw_release_sample(spark, sf001, k=200, seed=11)
    assert sample.size == 200 and sample.rows.count() == 200
    back = sj.store_sample_csv(spark, sample.rows, os.path.join(tmp_dir, "sample"))
    assert back.columns == RELEASE_COLUMNS
    assert as_multiset(back.collect()) == as_multiset(sample.rows.collect())
    again = sj.draw_release_sample(spark, sf001, k=200, seed=11)
    assert as_multiset(again.rows.collect()) == as_multiset(sample.rows.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_csv_round_trip(spark, data_root, folder, tmp_dir):
    data_dir = os.path.join(data_root, folder)
    original = read_releases(spark, data_dir)
    path = os.path.join(tmp_dir, "export")
    csv_sink(original.limit(3), path)
    earlier = csv_scan_schema(spark, path, RELEASE_COLUMNS)
    csv_sink(original, path)  # replaces what later scans read
    assert earlier.count() == 3
    os.makedirs(os.path.join(path, "version-000000009-unfinished"))
    back = csv_scan_schema(spark, path, RELEASE_COLUMNS)
    assert as_multiset(back.collect()) == as_multiset(original.collect())


def test_csv_odd_fields(spark, tmp_dir):
    path = os.path.join(tmp_dir, "odd.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('a,b,c\n"[""x"",""y""]",,""\n" pad ","line\nbreak",#not comment\nshort\n1,2,3,4\nback\\slash,Ελλάδα,\n')
    got = [tuple(r) for r in csv_scan_schema(spark, path, ["a", "b", "c"]).collect()]
    assert got == [
        ('["x","y"]', None, ""),
        (" pad ", "line\nbreak", "#not comment"),
        ("short", None, None),
        ("1", "2", "3"),
        ("back\\slash", "Ελλάδα", None),
    ]


def test_estimates_exact_when_sample_covers_all(spark, sf001):
    n = read_releases(spark, sf001).count()
    full = sj.draw_release_sample(spark, sf001, k=n + 5)
    assert full.size == n and full.scale == 1.0
    exact = dict(duck_rows(
        f"SELECT {FORMAT}, count(*) FROM releases WHERE {FORMAT} <> '' GROUP BY 1", sf001))
    got = {r[0]: (r[1], r[2]) for r in est.estimated_cell_counts(full, FORMAT).collect()}
    assert {key: v[1] for key, v in got.items()} == {key: float(v) for key, v in exact.items()}
    mean = est.estimated_mean_tracks(full).collect()[0]
    assert mean.low == pytest.approx(mean.avg_tracks) and mean.high == pytest.approx(mean.avg_tracks)
    assert top_formats(full.rows).count() == 10


def test_joined_and_grouped_estimates_exact_when_sample_covers_all(spark, sf0001):
    full = sj.draw_release_sample(spark, sf0001, k=read_releases(spark, sf0001).count())
    matches = duck_rows(f"SELECT count(*) FROM releases WHERE {matches_sql(STYLE, 'Metal')}", sf0001)[0][0]
    assert tuple(est.estimated_match_count(full, STYLE, "Metal").collect()[0]) == (matches, float(matches))
    years = "SELECT substring(releases_release_released, 1, 4) AS y, count(*) AS n, count(*)::DOUBLE FROM releases WHERE length(y) = 4 GROUP BY 1"
    assert as_multiset(est.estimated_rows_per_year(full).collect()) == as_multiset(duck_rows(years, sf0001))
    joined = est.estimated_artist_country_counts(full, read_artists(spark, sf0001)).collect()
    assert as_multiset(joined) == as_multiset((*row, float(row[-1])) for row in duck_rows(CREDIT_COUNTRY_COUNTS_SQL, sf0001))


def test_estimates_within_error_bounds(spark, sf001):
    sample = sj.draw_release_sample(spark, sf001, seed=4)
    n, k = sample.population, sample.size
    exact = dict(duck_rows(f"SELECT {STYLE}, count(*) FROM releases WHERE {STYLE} <> '' GROUP BY 1", sf001))
    for row in est.estimated_cell_counts(sample, STYLE).collect():
        c = exact[row[0]]
        p = c / n
        if k * p < 5:
            continue  # rare groups: sample counts are Poisson-like, the normal bound does not apply
        bound = 4 * n * (p * (1 - p) * (n - k) / (k * (n - 1))) ** 0.5
        assert abs(row.estimated_cnt - c) <= bound + 1e-9
