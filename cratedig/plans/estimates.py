"""Estimates of full-table counts and means from a uniform release sample.

For a uniform sample of k of n rows without replacement, a group counted
``c_s`` times in the sample is estimated at ``c_s * n / k`` rows; its standard
error is ``n * sqrt(p(1-p)(n-k) / (k(n-1)))`` with ``p`` the group's share.
Joined counts use the sample joined to its synopsis, which has every join
partner of the sampled rows, so each joined count is also unbiased.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.functions.multivalue import element_count, matches_target
from cratedig.operators.multivalue import unnest_ids
from cratedig.operators.relational import filter_not_blank, group_count, not_blank
from cratedig.operators.synopsis import join_synopsis
from cratedig.plans.sampling_jobs import DEFAULT_SEED, ReleaseSample, draw_release_sample
from cratedig.schemas import ARTIST_ID, ARTIST_NAME, COUNTRY, DURATIONS, FORMAT, RELEASED, STYLE
from cratedig.sources.kept import keep
from cratedig.sources.tables import read_artists

# Two-sided 95% quantile of the standard normal distribution.
Z95 = 1.96


def _scaled(counts: DataFrame, count_name: str, estimate_name: str, sample: ReleaseSample) -> DataFrame:
    return counts.withColumn(estimate_name, F.col(count_name).cast("double") * F.lit(sample.scale))


def estimated_cell_counts(sample: ReleaseSample, column: str) -> DataFrame:
    """Per non-blank raw cell of ``column``: sampled rows and estimated full-table rows."""
    counts = group_count(filter_not_blank(sample.rows, column), [column], "sample_cnt")
    return _scaled(counts, "sample_cnt", "estimated_cnt", sample)


def estimated_match_count(sample: ReleaseSample, column: str, target: str) -> DataFrame:
    """Sampled rows whose cell matches ``target`` and the estimated full-table number."""
    matches = sample.rows.agg(
        F.count(F.when(matches_target(column, target), F.lit(1))).alias("sample_matches")
    )
    return _scaled(matches, "sample_matches", "estimated_matches", sample)


def estimated_mean_tracks(sample: ReleaseSample) -> DataFrame:
    """Mean track count with a 95% normal interval, finite-population corrected."""
    n, k = sample.population, sample.size
    fpc = math.sqrt((n - k) / (n - 1)) if n > 1 else 0.0
    stats = sample.rows.agg(
        F.avg(element_count(DURATIONS).cast("double")).alias("avg_tracks"),
        F.stddev_samp(element_count(DURATIONS).cast("double")).alias("s"),
    )
    half = F.lit(Z95) * F.coalesce(F.col("s"), F.lit(0.0)) / F.lit(math.sqrt(k) if k else 1.0) * F.lit(fpc)
    return stats.select(
        "avg_tracks", (F.col("avg_tracks") - half).alias("low"), (F.col("avg_tracks") + half).alias("high")
    )


def estimated_rows_per_year(sample: ReleaseSample) -> DataFrame:
    """Per four-character year prefix: sampled rows and estimated full-table rows."""
    rows = sample.rows.withColumn("year", F.substring(RELEASED, 1, 4)).where(F.char_length("year") == 4)
    counts = group_count(rows, ["year"], "sample_rows")
    return _scaled(counts, "sample_rows", "estimated_rows", sample)


def estimated_artist_country_counts(sample: ReleaseSample, synopsis: DataFrame) -> DataFrame:
    """Joined credit rows per (artist name, country cell) in the sample, and estimates."""
    credits = unnest_ids(sample.rows.where(not_blank(COUNTRY)), ARTIST_ID, "artist_id", keep=[COUNTRY])
    names = synopsis.where(not_blank(ARTIST_NAME)).select(F.col(ARTIST_ID).alias("artist_id"), ARTIST_NAME)
    counts = group_count(credits.join(names, "artist_id"), [ARTIST_NAME, COUNTRY], "sample_cnt")
    return _scaled(counts, "sample_cnt", "estimated_cnt", sample)


def run_estimated_format_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimated_cell_counts(draw_release_sample(spark, data_dir, seed=DEFAULT_SEED), FORMAT)


def run_estimated_style_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimated_cell_counts(draw_release_sample(spark, data_dir, seed=DEFAULT_SEED), STYLE)


def run_estimated_style_match_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimated_match_count(draw_release_sample(spark, data_dir, seed=DEFAULT_SEED), STYLE, "Metal")


def run_estimated_avg_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimated_mean_tracks(draw_release_sample(spark, data_dir, seed=DEFAULT_SEED))


def run_estimated_releases_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimated_rows_per_year(draw_release_sample(spark, data_dir, seed=DEFAULT_SEED))


def run_estimated_artist_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    sample = draw_release_sample(spark, data_dir, seed=DEFAULT_SEED)
    synopsis = keep(spark, join_synopsis(sample.rows, ARTIST_ID, read_artists(spark, data_dir), ARTIST_ID), "artist-synopsis")
    return estimated_artist_country_counts(sample, synopsis)
