"""Jobs that draw and keep release samples.

A sample is drawn once, written to storage and read back, so every report
built on it sees the same rows and a lost executor re-reads the files
instead of redrawing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.functions.dates import year_prefix
from cratedig.operators.sampling import sample_by_content, stratified_sample
from cratedig.operators.synopsis import join_synopsis, sample_size
from cratedig.schemas import ARTIST_ID, RELEASE_COLUMNS, RELEASED
from cratedig.session import new_work_dir
from cratedig.sources.csv_io import csv_scan_schema, csv_scan_split, csv_sink
from cratedig.sources.kept import keep
from cratedig.sources.tables import ROW_ID_COLUMNS, read_artists, read_releases, read_releases_with_position

DEFAULT_SEED = 42


@dataclass
class ReleaseSample:
    """A kept sample with the sizes an estimator needs."""

    rows: DataFrame
    population: int
    size: int

    @property
    def scale(self) -> float:
        """Expansion factor n / k from sample counts to population counts."""
        return self.population / self.size if self.size else 0.0


def draw_release_sample(spark: SparkSession, data_dir: str, k: int | None = None, seed: int = DEFAULT_SEED) -> ReleaseSample:
    """Draw min(k, n) releases uniformly (default k = floor(n / 100)) and keep them."""
    releases = read_releases_with_position(spark, data_dir)
    rule = sample_size if k is None else k
    drawn, n, size = sample_by_content(releases, rule, seed, ROW_ID_COLUMNS)
    return ReleaseSample(keep(spark, drawn, "release-sample"), n, size)


def sample_and_synopsis(
    spark: SparkSession, data_dir: str, k: int | None = None, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, DataFrame]:
    """Draw and keep a release sample, then build and keep its artist synopsis."""
    sample = draw_release_sample(spark, data_dir, k, seed).rows
    synopsis = keep(spark, join_synopsis(sample, ARTIST_ID, read_artists(spark, data_dir), ARTIST_ID), "artist-synopsis")
    return sample, synopsis


def store_sample_csv(spark: SparkSession, sample: DataFrame, path: str) -> DataFrame:
    """Write a sample as CSV with a header to ``path``, replacing an earlier one, and read it back."""
    csv_sink(sample, path)
    return csv_scan_schema(spark, path, RELEASE_COLUMNS, header=True)


def stratified_release_sample(releases_with_position: DataFrame, k: int = 100, seed: int = DEFAULT_SEED) -> DataFrame:
    """Up to k releases per year prefix (null and '' dates are strata too), with weights."""
    year = year_prefix(F.col(RELEASED))
    drawn = stratified_sample(releases_with_position, year, k, seed, ROW_ID_COLUMNS)
    return drawn.select(*RELEASE_COLUMNS, year.alias("year"), F.col("stratum_rows").cast("bigint"), "weight")


def run_draw_release_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    sample = draw_release_sample(spark, data_dir).rows
    return store_sample_csv(spark, sample, new_work_dir(spark, "release-sample-csv"))


def run_stratified_release_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    drawn = stratified_release_sample(read_releases_with_position(spark, data_dir))
    return keep(spark, drawn, "stratified-release-sample")


def run_export_release_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the releases table as CSV and return the rows read back from the files."""
    path = new_work_dir(spark, "releases-csv")
    csv_sink(read_releases(spark, data_dir), path)
    return csv_scan_schema(spark, path, RELEASE_COLUMNS, header=True)


def run_split_release_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the releases table as CSV and read it by its header, each file by several tasks."""
    path = new_work_dir(spark, "releases-csv")
    csv_sink(read_releases(spark, data_dir), path)
    return csv_scan_split(spark, path)
