"""Error intervals of the sampled join reports."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cratedig.plans.join_reports import artist_country, artist_groups, genre_artist
from cratedig.plans.report_accuracy import inclusion_probability, run_report_accuracy, unit_sums, with_interval
from cratedig.sources.tables import read_artists, read_releases


def test_inclusion_probability_is_close_to_the_exact_one(spark):
    for n, k in ((1000, 10), (1000, 500), (50, 1), (40, 40)):
        sizes = [1, 2, 3, 10, 20]
        got = spark.createDataFrame([(m,) for m in sizes], "m long").select("m", inclusion_probability(F.col("m"), n, k).alias("p"))
        for row in got.collect():
            assert row.p == pytest.approx(1 - math.comb(n - row.m, k) / math.comb(n, k), rel=0.01)


@pytest.mark.parametrize("n, k", [(2000, 20), (2000, 200), (2000, 1800)])
def test_intervals_hold_the_count_over_many_draws(spark, n, k):
    # Made-up releases of one or two rows; a group holds the first ``full`` releases.
    draws, rng = 400, np.random.default_rng(5)
    owner = np.repeat(np.arange(n // 2 + n // 4), np.r_[np.ones(n // 2, int), np.full(n // 4, 2)])
    order = rng.permutation(owner.max() + 1)
    units = []
    for draw in range(draws):
        for unit in set(order[owner[rng.choice(n, k, replace=False)]].tolist()):
            units.append((draw, unit))
    rows = {int(order[u]): int(c) for u, c in enumerate(np.bincount(owner))}
    drawn = spark.createDataFrame([(d, u, rows[u]) for d, u in units], "draw int, unit int, rows long")
    drawn = drawn.withColumn("p", inclusion_probability(F.col("rows"), n, k)).withColumn("size", F.lit(1)).persist()
    for full in (5, 40, 300, 1200):
        groups = spark.range(draws).select(F.col("id").cast("int").alias("draw"))
        sums = groups.join(unit_sums(drawn.where(F.col("unit") < full), ["draw"]), "draw", "left")
        got = with_interval(sums, n, k).toPandas()
        error = got.estimate.std()
        assert abs(got.estimate.mean() - full) < 5 * error / math.sqrt(draws) + 1e-6
        assert ((got.low <= full) & (full <= got.high)).mean() >= 0.9
        large = got[got.sample_count >= 30]
        if len(large) == draws:
            assert (large.high - large.low).mean() <= 2 * 2 * 1.96 * error
    drawn.unpersist()


def test_a_sample_of_all_rows_gives_the_full_counts(spark, sf0001):
    got = run_report_accuracy(spark, sf0001, k=10**6).collect()
    releases, artists = read_releases(spark, sf0001), read_artists(spark, sf0001)
    reports = {"genre_artist": genre_artist, "artist_country": artist_country, "artist_groups": artist_groups}
    want = {(name, *(None if v is None else str(v) for v in row[:2]), row[2])
            for name, report in reports.items() for row in report(releases, artists).collect()}
    assert {tuple(r[:4]) for r in got} == want and len(got) == len(want)
    assert all(r.full_count == r.sample_count == r.estimate == r.low == r.high for r in got)


def test_most_intervals_of_one_sample_hold_their_count(spark, sf001):
    got = run_report_accuracy(spark, sf001, k=400).collect()
    assert sum(r.low <= r.full_count <= r.high for r in got) >= 0.9 * len(got)
    assert any(r.sample_count > 0 for r in got)
