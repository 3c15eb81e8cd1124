"""End-to-end jobs that chain sampling, synopses and the reports.

Each job returns one long table of report rows so the results of several
reports can be written, compared or shown together:
(report, input, rank, label, measure, value), where ``label`` is the group's
key cells joined by `` | `` and ``value`` the report's measure.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratedig.plans import join_reports, sample_reports
from cratedig.plans.sampling_jobs import DEFAULT_SEED, draw_release_sample, sample_and_synopsis, store_sample_csv
from cratedig.session import new_work_dir
from cratedig.sources.tables import read_artists, read_releases

JOIN_REPORTS = {
    "genre_artist": (join_reports.genre_artist, "release_count"),
    "artist_country": (join_reports.artist_country, "cnt"),
    "artist_groups": (join_reports.artist_groups, "total_releases"),
}


def as_report_rows(result: DataFrame, report: str, source: str, measure: str) -> DataFrame:
    """Turn a ranked report into long rows; its row order becomes ``rank``.

    Reports are at most a few dozen rows after their top-k, so ranking them
    in a single window is cheap.
    """
    keys = [c for c in result.columns if c != measure]
    label = F.concat_ws(" | ", *[F.coalesce(F.col(c).cast("string"), F.lit("<null>")) for c in keys]) if keys else F.lit("")
    ranked = result.withColumn("_order", F.monotonically_increasing_id())
    return ranked.select(
        F.lit(report).alias("report"),
        F.lit(source).alias("input"),
        F.row_number().over(Window.orderBy("_order")).alias("rank"),
        label.alias("label"),
        F.lit(measure).alias("measure"),
        F.col(measure).cast("double").alias("value"),
    )


def single_row_measures(result: DataFrame, report: str, source: str) -> list[DataFrame]:
    """Every column of a one-row report as a long row of its own."""
    return [as_report_rows(result.select(measure), report, source, measure) for measure in result.columns]


def single_table_reports(releases: DataFrame, source: str) -> DataFrame:
    """The eight single-table reports over one releases table, as long rows."""
    parts = [
        as_report_rows(sample_reports.top_formats(releases), "top_formats", source, "cnt"),
        as_report_rows(sample_reports.top_styles(releases), "top_styles", source, "cnt"),
        as_report_rows(sample_reports.top_artists(releases), "top_artists", source, "cnt"),
        as_report_rows(sample_reports.top_artists_for_style(releases), "top_artists_for_style", source, "release_count"),
        as_report_rows(sample_reports.artists_by_genre_count(releases), "artists_by_genre_count", source, "genre_count"),
        as_report_rows(sample_reports.top_artists_for_country(releases), "top_artists_for_country", source, "cnt"),
        *single_row_measures(sample_reports.avg_tracks(releases), "avg_tracks", source),
        *single_row_measures(sample_reports.releases_per_year(releases), "releases_per_year", source),
    ]
    return reduce(DataFrame.unionByName, parts)


def join_report_rows(releases: DataFrame, artists: DataFrame, source: str) -> DataFrame:
    parts = [as_report_rows(fn(releases, artists), name, source, m) for name, (fn, m) in JOIN_REPORTS.items()]
    return reduce(DataFrame.unionByName, parts)


def sample_report_job(spark: SparkSession, data_dir: str, k: int | None = None, seed: int = DEFAULT_SEED,
                      show: bool = False) -> DataFrame:
    """Draw a sample, store it as CSV, read it back and run the eight reports on it."""
    drawn = draw_release_sample(spark, data_dir, k, seed).rows
    stored = store_sample_csv(spark, drawn, new_work_dir(spark, "release-sample-csv"))
    rows = single_table_reports(stored, "sample")
    if show:
        rows.orderBy("report", "rank").show(200, truncate=False)
    return rows


def join_report_job(spark: SparkSession, data_dir: str, k: int | None = None, seed: int = DEFAULT_SEED,
                    show: bool = False) -> DataFrame:
    """The three join reports on the full tables and on the sample joined to its synopsis."""
    sample, synopsis = sample_and_synopsis(spark, data_dir, k, seed)
    full = join_report_rows(read_releases(spark, data_dir), read_artists(spark, data_dir), "full")
    rows = full.unionByName(join_report_rows(sample, synopsis, "sample"))
    if show:
        rows.orderBy("report", "input", "rank").show(200, truncate=False)
    return rows


def topk_agreement(report_rows: DataFrame) -> DataFrame:
    """Per join report: how many of the sample's top groups are also among the full top groups.

    Columns: report, full_groups, sample_groups, common_groups, precision
    (common / sample groups) and recall (common / full groups).
    """
    full = report_rows.where(F.col("input") == "full").select("report", "label", F.lit(1).alias("in_full"))
    sampled = report_rows.where(F.col("input") == "sample").select("report", "label", F.lit(1).alias("in_sample"))
    both = full.join(sampled, ["report", "label"], "full_outer")
    counts = both.groupBy("report").agg(
        F.count("in_full").alias("full_groups"),
        F.count("in_sample").alias("sample_groups"),
        F.count(F.when(F.col("in_full").isNotNull() & F.col("in_sample").isNotNull(), 1)).alias("common_groups"),
    )
    return counts.select(
        "report", "full_groups", "sample_groups", "common_groups",
        F.try_divide(F.col("common_groups").cast("double"), F.col("sample_groups")).alias("precision"),
        F.try_divide(F.col("common_groups").cast("double"), F.col("full_groups")).alias("recall"),
    )


def run_sample_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_report_job(spark, data_dir)


def run_join_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_report_job(spark, data_dir)


def run_synopsis_topk_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return topk_agreement(join_report_job(spark, data_dir))
