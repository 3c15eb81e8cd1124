"""The eight single-table reports.

They were designed to run on a stored uniform sample of releases, but take any
releases DataFrame, so the same function serves the full table and a sample.
All group on the raw cell text: ``["Rock","Pop"]``, ``["Pop","Rock"]`` and
``Rock`` are three different groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.functions.multivalue import element_count, matches_target
from cratedig.operators.relational import (
    filter_not_blank,
    group_count,
    group_count_distinct,
    not_blank,
    rounded_mean,
    top_k,
    truncated_mean,
)
from cratedig.plans import duck_sql as rs
from cratedig.schemas import ARTIST_NAME, COUNTRY, DURATIONS, FORMAT, GENRE, RELEASE_ID, RELEASED, STYLE
from cratedig.sources.tables import read_releases


def top_formats(releases: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent non-blank format cells, counting rows."""
    counts = group_count(filter_not_blank(releases, FORMAT), [FORMAT], "cnt")
    return top_k(counts, "cnt", [FORMAT], k)


def top_styles(releases: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent non-blank style cells, counting rows."""
    counts = group_count(filter_not_blank(releases, STYLE), [STYLE], "cnt")
    return top_k(counts, "cnt", [STYLE], k)


def top_artists(releases: DataFrame, k: int = 20) -> DataFrame:
    """The k non-blank artist-name cells on the most distinct releases."""
    counts = group_count_distinct(filter_not_blank(releases, ARTIST_NAME), [ARTIST_NAME], RELEASE_ID, "cnt")
    return top_k(counts, "cnt", [ARTIST_NAME], k)


def top_artists_for_style(releases: DataFrame, style: str = "Metal", k: int = 10) -> DataFrame:
    """The k artist-name cells with the most rows whose style cell matches ``style``.

    Null names are dropped but the empty name is kept as a group.
    """
    rows = releases.where(matches_target(STYLE, style) & F.col(ARTIST_NAME).isNotNull())
    counts = group_count(rows, [ARTIST_NAME], "release_count")
    return top_k(counts, "release_count", [ARTIST_NAME], k)


def artists_by_genre_count(releases: DataFrame, k: int = 10) -> DataFrame:
    """The k artist-name cells seen with the most distinct genre cells (genre combinations)."""
    rows = filter_not_blank(releases, ARTIST_NAME, GENRE)
    counts = group_count_distinct(rows, [ARTIST_NAME], GENRE, "genre_count")
    return top_k(counts, "genre_count", [ARTIST_NAME], k)


def top_artists_for_country(releases: DataFrame, country: str = "Greece", k: int = 10) -> DataFrame:
    """The k non-blank artist-name cells with the most rows whose country cell matches ``country``."""
    rows = releases.where(matches_target(COUNTRY, country) & not_blank(ARTIST_NAME))
    counts = group_count(rows, [ARTIST_NAME], "cnt")
    return top_k(counts, "cnt", [ARTIST_NAME], k)


def avg_tracks(releases: DataFrame) -> DataFrame:
    """Mean track count over all rows, zeros included: truncated and exact (6 decimals)."""
    totals = releases.agg(
        F.sum(element_count(DURATIONS)).alias("tracks"),
        F.count(F.lit(1)).alias("rows"),
    )
    return totals.select(
        truncated_mean(F.col("tracks"), F.col("rows")).alias("avg_tracks"),
        rounded_mean(F.col("tracks"), F.col("rows")).alias("avg_tracks_exact"),
    )


def year_prefix_counts(releases: DataFrame) -> DataFrame:
    """Distinct releases per four-character prefix of the release date text.

    Any four characters form a year ('Unkn', ' 199'); null and shorter cells drop out.
    """
    year = F.substring(RELEASED, 1, 4)
    rows = releases.where(F.char_length(year) == 4).select(year.alias("year"), RELEASE_ID)
    return group_count_distinct(rows, ["year"], RELEASE_ID, "releases")


def releases_per_year(releases: DataFrame, year: str = "1999") -> DataFrame:
    """Average distinct releases per year prefix (truncated and exact) and one year's count."""
    per_year = year_prefix_counts(releases)
    totals = per_year.agg(
        F.sum("releases").alias("total"),
        F.count(F.lit(1)).alias("years"),
        F.max(F.when(F.col("year") == F.lit(year), F.col("releases"))).alias("releases_in_year"),
    )
    return totals.select(
        truncated_mean(F.col("total"), F.col("years")).alias("avg_releases_per_year"),
        rounded_mean(F.col("total"), F.col("years")).alias("avg_releases_per_year_exact"),
        F.col("releases_in_year").cast("bigint").alias("releases_in_year"),
    )


def run_top_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_formats(read_releases(spark, data_dir))


def run_top_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_styles(read_releases(spark, data_dir))


def run_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_artists(read_releases(spark, data_dir))


def run_top_artists_for_style(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_artists_for_style(read_releases(spark, data_dir))


def run_artists_by_genre_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return artists_by_genre_count(read_releases(spark, data_dir))


def run_top_artists_for_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_artists_for_country(read_releases(spark, data_dir))


def run_avg_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_tracks(read_releases(spark, data_dir))


def run_year_prefix_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return year_prefix_counts(read_releases(spark, data_dir))


def run_releases_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return releases_per_year(read_releases(spark, data_dir))


def _top_sql(key: str, measure: str, agg: str, where: str, k: int) -> str:
    return (
        f"SELECT {key}, {agg} AS {measure} FROM releases WHERE {where} "
        f"GROUP BY {key} ORDER BY {measure} DESC, {key} ASC NULLS LAST LIMIT {k}"
    )


TOP_FORMATS_SQL = _top_sql(FORMAT, "cnt", "count(*)", f"{FORMAT} IS NOT NULL AND {FORMAT} <> ''", 10)
TOP_STYLES_SQL = _top_sql(STYLE, "cnt", "count(*)", f"{STYLE} IS NOT NULL AND {STYLE} <> ''", 10)
TOP_ARTISTS_SQL = _top_sql(
    ARTIST_NAME, "cnt", f"count(DISTINCT {RELEASE_ID})", f"{ARTIST_NAME} IS NOT NULL AND {ARTIST_NAME} <> ''", 20
)
TOP_ARTISTS_FOR_METAL_SQL = _top_sql(
    ARTIST_NAME, "release_count", "count(*)", f"{rs.matches(STYLE, 'Metal')} AND {ARTIST_NAME} IS NOT NULL", 10
)
ARTISTS_BY_GENRE_COUNT_SQL = _top_sql(
    ARTIST_NAME,
    "genre_count",
    f"count(DISTINCT {GENRE})",
    f"{ARTIST_NAME} IS NOT NULL AND {ARTIST_NAME} <> '' AND {GENRE} IS NOT NULL AND {GENRE} <> ''",
    10,
)
TOP_ARTISTS_IN_GREECE_SQL = _top_sql(
    ARTIST_NAME, "cnt", "count(*)", f"{rs.matches(COUNTRY, 'Greece')} AND {ARTIST_NAME} IS NOT NULL AND {ARTIST_NAME} <> ''", 10
)
AVG_TRACKS_SQL = (
    f"SELECT CAST(floor(sum({rs.element_count(DURATIONS)}) / count(*)) AS BIGINT) AS avg_tracks, "
    f"round(sum({rs.element_count(DURATIONS)}) / count(*), 6) AS avg_tracks_exact FROM releases"
)
YEAR_PREFIX_COUNTS_SQL = (
    f"SELECT substring({RELEASED}, 1, 4) AS year, count(DISTINCT {RELEASE_ID}) AS releases FROM releases "
    f"WHERE length(substring({RELEASED}, 1, 4)) = 4 GROUP BY 1"
)
RELEASES_PER_YEAR_1999_SQL = (
    f"WITH y AS ({YEAR_PREFIX_COUNTS_SQL}) "
    "SELECT CAST(floor(sum(releases) / count(*)) AS BIGINT) AS avg_releases_per_year, "
    "round(sum(releases) / count(*), 6) AS avg_releases_per_year_exact, "
    "CAST(max(CASE WHEN year = '1999' THEN releases END) AS BIGINT) AS releases_in_year FROM y"
)
