"""Readers for the catalogue tables stored as Parquet.

Each table lives at ``<data_dir>/<name>.parquet``. The readers select the
declared columns in declared order; Catalyst still prunes every column a
report does not use, so a two-column report reads two columns from disk.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.schemas import ARTIST_COLUMNS, COUNTRY, FORMAT, GENRE, RELEASE_COLUMNS, RELEASE_ID, RELEASED, STYLE

# Hidden position columns: the file a row was read from and its index in it.
# Together they identify a row even when identical copies of it exist, and they
# do not change when the table is split into different partitions.
ROW_FILE = "_row_file"
ROW_INDEX = "_row_index"
ROW_ID_COLUMNS = [ROW_FILE, ROW_INDEX]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The releases table: 50 string columns."""
    return read_table(spark, data_dir, "releases").select(*RELEASE_COLUMNS)


def read_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The artists table: 13 string columns."""
    return read_table(spark, data_dir, "artists").select(*ARTIST_COLUMNS)


def read_genre_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Releases to learn genres from: id, genre, styles, format, country and date, named as in releases."""
    examples = read_table(spark, data_dir, "genre_releases")
    return examples.withColumn(RELEASE_ID, F.col("release_id").cast("string")).select(RELEASE_ID, GENRE, STYLE, FORMAT, COUNTRY, RELEASED)


def read_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physical lines of raw CSV export files: file_name, line_no, line."""
    return read_table(spark, data_dir, "dump_lines").select("file_name", "line_no", "line")


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physical lines of later export files, whose columns vary: file_name, line_no, line."""
    return read_table(spark, data_dir, "export_lines").select("file_name", "line_no", "line")


def with_row_position(df: DataFrame, name: str) -> DataFrame:
    """Add the file and row index of each row of a scan of the table ``name``.

    The file is named from the table's folder down, so a copy of the table in
    another place has the same positions.

    Must be applied directly to a DataFrame returned by a file reader, where
    Spark exposes the ``_metadata`` column.
    """
    return df.select(
        "*",
        F.substring_index("_metadata.file_path", f"/{name}.parquet", -1).alias(ROW_FILE),
        F.col("_metadata.row_index").alias(ROW_INDEX),
    )


def read_releases_with_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """The releases table plus the hidden position columns used for sampling."""
    raw = with_row_position(read_table(spark, data_dir, "releases"), "releases")
    return raw.select(*RELEASE_COLUMNS, *ROW_ID_COLUMNS)
