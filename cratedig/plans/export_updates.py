"""Bringing the releases table up to date with later exports, and the counts behind the reports with it.

Exports correct single cells: a file changes only the columns that its header
names. The counts are never taken anew. What the changed releases added to them
before is taken back, and what they add now is put in, so an update costs as
much as the exports are large, not as the table is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.functions.dates import year_prefix
from cratedig.operators.relational import filter_not_blank
from cratedig.plans.header_exports import PLACE, load_exports_by_header
from cratedig.schemas import ARTIST_NAME, COUNTRY, FORMAT, RELEASE_COLUMNS, RELEASE_ID, RELEASED, STYLE
from cratedig.session import new_work_dir
from cratedig.sources.kept import committed_folders, keep
from cratedig.sources.tables import read_export_lines, read_releases

# Reports and the columns that they count. The first two count rows, the others distinct release ids;
# years are the first four characters of a date that has as many.
REPORTS = {"formats": FORMAT, "styles": STYLE, "artists": ARTIST_NAME, "countries": COUNTRY, "years": RELEASED}
ROW_REPORTS = ["formats", "styles"]

# The counts of all five reports over a whole releases table, for DuckDB.
REPORT_COUNTS_SQL = f"""
SELECT 'formats' AS report, {FORMAT} AS value, count(*) AS n FROM releases WHERE {FORMAT} <> '' GROUP BY ALL
UNION ALL SELECT 'styles', {STYLE}, count(*) FROM releases WHERE {STYLE} <> '' GROUP BY ALL
UNION ALL SELECT 'artists', {ARTIST_NAME}, count(DISTINCT {RELEASE_ID}) FROM releases WHERE {ARTIST_NAME} <> '' GROUP BY ALL
UNION ALL SELECT 'countries', {COUNTRY}, count(DISTINCT {RELEASE_ID}) FROM releases WHERE {COUNTRY} <> '' GROUP BY ALL
UNION ALL SELECT 'years', {RELEASED}[:4], count(DISTINCT {RELEASE_ID}) FROM releases WHERE length({RELEASED}) >= 4 GROUP BY ALL
"""


def export_corrections(exported: DataFrame) -> DataFrame:
    """Everything the exports say about a release, as one row per id.

    ``cells`` maps the place of a release column to the last value given for it,
    whether any value was more than ``''``, and the first record that gave one.
    ``first`` is the first record of the release. Records without an id are
    left out.
    """
    records = filter_not_blank(exported, RELEASE_ID).repartition(RELEASE_ID)
    given = records.select(F.col(RELEASE_ID).alias("id"), PLACE, F.posexplode(F.array(*RELEASE_COLUMNS)).alias("column", "value"))
    cells = given.where("value IS NOT NULL").groupBy("id", "column").agg(
        F.max_by("value", PLACE).alias("last"), (F.max("value") != "").alias("filled"), F.min(PLACE).alias("since")
    )
    cell = F.struct("column", F.struct("last", "filled", "since"))
    return cells.groupBy("id").agg(F.map_from_entries(F.collect_list(cell)).alias("cells"), F.min("since").alias("first"))


def apply_corrections(releases: DataFrame, corrections: DataFrame) -> DataFrame:
    """The releases with the corrected cells, and a new row for every id that no release has.

    An empty field makes a cell ``''`` but leaves a null as it is. All rows of
    an id are corrected; rows that repeat stay repeated.
    """

    def corrected(value: Column, i: Column) -> Column:
        cell = F.col("cells")[i]
        stays_null = (cell["last"] == "") & ~cell["filled"] & value.isNull()
        return F.when(cell.isNull() | stays_null, value).otherwise(cell["last"])

    def first_given(i: Column) -> Column:
        cell = F.col("cells")[i]
        return F.when((cell["last"] != "") | cell["filled"] | (cell["since"] == F.col("first")), cell["last"])

    def as_columns(rows: DataFrame, values: Column) -> DataFrame:
        return rows.select(values.alias("v")).select(*[F.col("v")[i].alias(c) for i, c in enumerate(RELEASE_COLUMNS)])

    matched = releases.join(corrections, releases[RELEASE_ID] == corrections["id"], "left")
    known = releases.select(F.col(RELEASE_ID).alias("id")).distinct()
    new = corrections.join(known, "id", "left_anti")
    return as_columns(matched, F.transform(F.array(*RELEASE_COLUMNS), corrected)).union(
        as_columns(new, F.transform(F.sequence(F.lit(0), F.lit(len(RELEASE_COLUMNS) - 1)), first_given))
    )


def report_counts(releases: DataFrame) -> DataFrame:
    """How often each value occurs in the five reports (report, value, n); null and ``''`` are no values."""
    value = lambda report, column: F.when(F.length(column) >= 4, year_prefix(column)) if report == "years" else F.col(column)
    cells = [F.struct(F.lit(report).alias("report"), value(report, column).alias("value")) for report, column in REPORTS.items()]
    listed = releases.select(RELEASE_ID, F.explode(F.array(*cells)).alias("cell")).where("cell.value != ''")
    per_id = listed.groupBy("cell.report", "cell.value", RELEASE_ID).agg(F.count("*").alias("n"))
    adds = F.when(F.col("report").isin(ROW_REPORTS), F.col("n")).otherwise(F.col(RELEASE_ID).isNotNull().cast("bigint"))
    return per_id.groupBy("report", "value").agg(F.sum(adds).alias("n"))


def update_counts(counts: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Counts that change if the releases ``before`` are replaced by ``after`` (report, value, old_count, new_count).

    ``before`` must hold all rows of the ids in it.
    """
    taken_back = report_counts(before).select("report", "value", (-F.col("n")).alias("change"))
    changes = taken_back.union(report_counts(after)).groupBy("report", "value").agg(F.sum("change").alias("change")).where("change != 0")
    old = F.coalesce("n", F.lit(0))
    return changes.join(counts, ["report", "value"], "left").select("report", "value", old.alias("old_count"), (old + F.col("change")).alias("new_count"))


def report_changes(spark: SparkSession, releases: DataFrame, exported: DataFrame, counts_dir: str) -> DataFrame:
    """Every report count that the exports change.

    ``counts_dir`` keeps the counts from one update to the next; only the first
    one counts all releases. ``releases`` is the table before this update.
    """
    kept = committed_folders(spark, f"{counts_dir}/version-*")
    counts = spark.read.parquet(kept[-1]) if kept else keep(spark, report_counts(releases), "report-counts", f"{counts_dir}/{_version(0)}")
    corrections = keep(spark, export_corrections(exported), "corrections")
    before = keep(spark, releases.join(corrections.select(F.col("id").alias(RELEASE_ID)), RELEASE_ID, "left_semi").select(*RELEASE_COLUMNS), "releases-before")
    changes = keep(spark, update_counts(counts, before, apply_corrections(before, corrections)), "count-changes")
    updated = counts.join(changes, ["report", "value"], "left_anti").union(changes.where("new_count > 0").select("report", "value", "new_count"))
    keep(spark, updated, "report-counts", f"{counts_dir}/{_version(len(kept) or 1)}")
    return changes


def _version(number: int) -> str:
    return f"version-{number:09d}-{uuid.uuid4().hex[:12]}"


def run_apply_release_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The releases after all later exports, written as a new table."""
    corrections = keep(spark, export_corrections(load_exports_by_header(spark, read_export_lines(spark, data_dir))), "corrections")
    return keep(spark, apply_corrections(read_releases(spark, data_dir), corrections), "updated-releases")


def run_report_changes_after_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    exported = load_exports_by_header(spark, read_export_lines(spark, data_dir))
    return report_changes(spark, read_releases(spark, data_dir), exported, new_work_dir(spark, "report-counts"))
