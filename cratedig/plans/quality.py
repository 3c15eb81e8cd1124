"""Data-quality jobs: exact deduplication, conflicting versions of a release,
shape validation with a quarantine, and date/duration parsing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cratedig.functions.dates import date_parts, duration_summary
from cratedig.functions.multivalue import is_json_array, json_elements, looks_like_broken_array
from cratedig.schemas import (
    ARTIST_COLUMNS,
    ARTIST_ID,
    ARTIST_NAME,
    COUNTRY,
    DURATIONS,
    FORMAT,
    GENRE,
    RELEASE_COLUMNS,
    RELEASE_ID,
    RELEASE_SCHEMA,
    RELEASED,
    STATUS,
    STYLE,
)
from cratedig.session import new_work_dir
from cratedig.sources.kept import keep
from cratedig.sources.tables import read_artists, read_releases

# The release statuses the catalogue defines.
STATUSES = ["Accepted", "Draft", "Deleted", "Rejected"]

# The schema of the validated tables: the release columns, the broken rule and the partition.
VALIDATED_SCHEMA = T.StructType(
    RELEASE_SCHEMA.fields + [T.StructField("reason", T.StringType()), T.StructField("outcome", T.StringType())]
)

# Multi-valued columns whose array cells must be valid JSON arrays.
ARRAY_COLUMNS = [ARTIST_ID, ARTIST_NAME, GENRE, STYLE, FORMAT, DURATIONS]

# Columns examined for cells that look like arrays but are not valid JSON.
REPORT_COLUMNS = [ARTIST_ID, ARTIST_NAME, FORMAT, GENRE, STYLE, COUNTRY, DURATIONS]


def distinct_rows(df: DataFrame) -> DataFrame:
    """One copy of every distinct row (null equals null; text compared exactly).

    Partial aggregation removes copies inside each task before the shuffle, so a
    row repeated very many times costs one shuffled record per task.
    """
    return df.distinct()


def row_fingerprint(columns: list[str]) -> Column:
    """A SHA-256 fingerprint of a whole row that tells null from ''.

    Nulls are left out of the JSON text while '' is written as "", so the two
    give different fingerprints.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256)


def release_id_conflicts(releases: DataFrame) -> DataFrame:
    """Release ids on two or more rows: row count and number of distinct versions.

    Rows are compared through their fingerprints, so only (id, fingerprint) pairs
    are shuffled instead of whole rows with their long notes and track lists.
    """
    versions = releases.groupBy(RELEASE_ID, row_fingerprint(RELEASE_COLUMNS).alias("fp")).agg(
        F.count(F.lit(1)).alias("copies")
    )
    return (
        versions.groupBy(RELEASE_ID)
        .agg(F.sum("copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("rows") >= 2)
    )


def validation_reason(df: DataFrame) -> Column:
    """The first shape rule a release row breaks, or null."""
    bad_array = F.lit(False)
    for c in ARRAY_COLUMNS:
        bad_array = bad_array | (F.coalesce(F.col(c).rlike(r"^\s*\["), F.lit(False)) & ~is_json_array(c))
    ids, names = json_elements(ARTIST_ID), json_elements(ARTIST_NAME)
    date_ok = F.col(RELEASED).rlike(r"^[0-9]{4}\z") | F.col(RELEASED).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return (
        F.when(~F.coalesce(F.col(RELEASE_ID).rlike(r"^[0-9]+\z"), F.lit(False)), F.lit("bad_id"))
        .when(F.col(STATUS).isNotNull() & ~F.col(STATUS).isin(*STATUSES), F.lit("bad_status"))
        .when(bad_array, F.lit("bad_array"))
        .when(ids.isNotNull() & names.isNotNull() & (F.size(ids) != F.size(names)), F.lit("credit_mismatch"))
        .when(F.col(RELEASED).isNotNull() & (F.col(RELEASED) != "") & ~date_ok, F.lit("bad_date"))
    )


def validate_releases(releases: DataFrame) -> DataFrame:
    """Every release row with a ``reason`` column: the first broken rule, or null."""
    return releases.withColumn("reason", validation_reason(releases))


OUTCOME = "outcome"
CLEAN = "clean"
QUARANTINE = "quarantine"


def split_valid(spark: SparkSession, releases: DataFrame, path: str) -> DataFrame:
    """Write passing rows to the clean table ``<path>/outcome=clean`` and failing
    rows, with their reason, to the quarantine table ``<path>/outcome=quarantine``;
    return (releases_release_id, reason) for every row, read back from the two.

    One scan evaluates the rules once per row and one write routes each row to
    its table by the ``outcome`` partition (Spark only orders each task's rows
    by that two-valued column before writing), instead of scanning the input
    and parsing its JSON cells once per output table.
    """
    checked = validate_releases(releases).withColumn(
        OUTCOME, F.when(F.col("reason").isNull(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINE))
    )
    checked.write.mode("errorifexists").partitionBy(OUTCOME).parquet(path)
    return read_validated(spark, path).select(RELEASE_ID, "reason")


def read_validated(spark: SparkSession, path: str) -> DataFrame:
    """Both tables written by ``split_valid``, with the ``outcome`` column."""
    return spark.read.schema(VALIDATED_SCHEMA).parquet(path)


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    """The clean table written by ``split_valid``: the 50 release columns."""
    return read_validated(spark, path).where(F.col(OUTCOME) == CLEAN).select(*RELEASE_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantine table written by ``split_valid``: the 50 release columns and the reason."""
    return read_validated(spark, path).where(F.col(OUTCOME) == QUARANTINE).select(*RELEASE_COLUMNS, "reason")


def release_date_parts(releases: DataFrame) -> DataFrame:
    year, month, day = date_parts(RELEASED)
    return releases.select(RELEASE_ID, RELEASED, year.alias("year"), month.alias("month"), day.alias("day"))


def release_durations(releases: DataFrame) -> DataFrame:
    tracks, timed, total = duration_summary(DURATIONS)
    return releases.select(
        RELEASE_ID, tracks.alias("tracks"), timed.alias("timed_tracks"), total.alias("total_seconds")
    )


def malformed_multivalue_cells(releases: DataFrame, columns: list[str] = REPORT_COLUMNS) -> DataFrame:
    """Per column, the cells that start with '[' but are not one valid JSON value (one scan)."""
    sums = releases.agg(
        *[F.sum(F.when(looks_like_broken_array(c), 1).otherwise(0)).cast("bigint").alias(c) for c in columns]
    )
    return sums.unpivot([], columns, "column_name", "malformed").select(
        "column_name", F.coalesce(F.col("malformed"), F.lit(0).cast("bigint")).alias("malformed")
    )


def run_distinct_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate releases and write the result to the work folder."""
    return keep(spark, distinct_rows(read_releases(spark, data_dir)), "distinct-releases")


def run_distinct_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate artists and write the result to the work folder."""
    return keep(spark, distinct_rows(read_artists(spark, data_dir)), "distinct-artists")


def run_release_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return release_id_conflicts(read_releases(spark, data_dir))


def run_release_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    base = new_work_dir(spark, "release-validation")
    return split_valid(spark, read_releases(spark, data_dir), base)


def run_release_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return release_date_parts(read_releases(spark, data_dir))


def run_release_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return release_durations(read_releases(spark, data_dir))


def run_malformed_multivalue_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return malformed_multivalue_cells(read_releases(spark, data_dir))


DISTINCT_RELEASES_SQL = f"SELECT DISTINCT {', '.join(RELEASE_COLUMNS)} FROM releases"
DISTINCT_ARTISTS_SQL = f"SELECT DISTINCT {', '.join(ARTIST_COLUMNS)} FROM artists"
RELEASE_ID_CONFLICTS_SQL = (
    f"WITH v AS (SELECT {', '.join(RELEASE_COLUMNS)}, count(*) AS copies FROM releases GROUP BY ALL) "
    f"SELECT {RELEASE_ID}, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS versions FROM v GROUP BY 1 "
    "HAVING sum(copies) >= 2"
)
MALFORMED_MULTIVALUE_CELLS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE regexp_matches({c}, '^\\s*\\[') "
    f"AND NOT coalesce(json_valid({c}), false)) AS malformed FROM releases"
    for c in REPORT_COLUMNS
)
