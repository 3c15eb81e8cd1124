"""Later release exports, whose files name their own columns: one table of them, and what they change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.operators.relational import filter_not_blank
from cratedig.schemas import RELEASE_COLUMNS, RELEASE_ID
from cratedig.sources.dump import complete_records, field_values
from cratedig.sources.kept import keep
from cratedig.sources.tables import read_export_lines, read_releases

NAMED = "named_columns"
PLACE = "export_place"


def load_exports_by_header(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """The release columns of all records, each value under the name that its file's header gives it.

    Of columns with the same name the last one counts. Adds ``named_columns``,
    the release columns that the file's header names; the others are null, and
    so are those that a short record doesn't reach. ``export_place`` puts the
    records in order: by file name, then by place in the file.
    """
    records = keep(spark, complete_records(lines, "%"), "export-records")
    headers = records.groupBy("file_name").agg(F.min("first_line").alias("header_line"), F.min_by("text", "first_line").alias("header"))
    names = headers.select("file_name", "header_line", F.reverse(field_values(F.col("header"))).alias("names"))
    place = lambda name: F.when(F.array_contains("names", name), F.size("names") - F.array_position("names", name)).cast("int")
    places = names.select(
        "file_name",
        "header_line",
        F.array(*map(place, RELEASE_COLUMNS)).alias("places"),
        F.array_intersect(F.array(*map(F.lit, RELEASE_COLUMNS)), "names").alias(NAMED),
    )
    rows = records.join(places, "file_name").where("first_line > header_line").withColumn("fields", field_values(F.col("text")))
    return rows.select(*[F.get("fields", F.col("places")[i]).alias(name) for i, name in enumerate(RELEASE_COLUMNS)], NAMED, F.struct("file_name", "first_line").alias(PLACE))


def export_change_log(spark: SparkSession, releases: DataFrame, exported: DataFrame) -> DataFrame:
    """New releases, and cells whose value no row of the release holds; null equals ''.

    Releases that no export names leave first, so only the others are taken
    apart into cells.
    """
    updates = keep(spark, filter_not_blank(exported, RELEASE_ID), "export-updates")
    ids = updates.select(RELEASE_ID).distinct()
    held = keep(spark, releases.join(ids, RELEASE_ID, "left_semi"), "exported-releases")
    known = held.select(RELEASE_ID).distinct()

    def cells(rows: DataFrame, keep_cell: Column) -> DataFrame:
        every = F.array(*[F.struct(F.lit(c).alias("column_name"), F.coalesce(c, F.lit("")).alias("new_value")) for c in RELEASE_COLUMNS])
        listed = rows.select(RELEASE_ID, F.explode(every).alias("cell"), *rows.columns[len(RELEASE_COLUMNS) :])
        return listed.where(keep_cell).select(RELEASE_ID, "cell.column_name", "cell.new_value").distinct()

    added = ids.join(known, RELEASE_ID, "left_anti").select(
        RELEASE_ID, F.lit(RELEASE_ID).alias("column_name"), F.col(RELEASE_ID).alias("new_value")
    )
    named = F.array_contains(NAMED, F.col("cell.column_name"))
    changed = cells(updates, named).join(known, RELEASE_ID, "left_semi").join(
        cells(held.select(*RELEASE_COLUMNS), F.lit(True)), [RELEASE_ID, "column_name", "new_value"], "left_anti"
    )
    return added.union(changed)


def run_load_exports_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_exports_by_header(spark, read_export_lines(spark, data_dir)).select(*RELEASE_COLUMNS)


def run_export_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    exported = load_exports_by_header(spark, read_export_lines(spark, data_dir))
    return export_change_log(spark, read_releases(spark, data_dir), exported)
