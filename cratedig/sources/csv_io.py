"""CSV scans and sinks for catalogue tables.

Conventions, the same on both sides so a written table reads back unchanged:

* RFC 4180 quoting: comma separator, ``"`` quotes, a doubled ``""`` inside
  quotes (Spark's default escape is a backslash, which would split JSON arrays
  written as ``"[""a"",""b""]"``).
* Quoted fields may hold newlines, so scans run in multi-line mode.
* Leading and trailing spaces are written and read as they are.
* Null is written as an empty unquoted field and ``''`` as ``""``; the scan
  reads them back as null and ``''``.
* ``#`` starts no comment; every column is a string; nothing is inferred.

A scan reads each file in one task, because a quoted field may hold line ends.
``csv_scan_split`` reads large files by several tasks: their lines are read in
splits, and the parser of ``sources.dump`` finds out which splits start inside
quotes.

Output is replaced without deleting anything: every write to a folder becomes
its next version, and scans of the folder read the newest finished one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cratedig.sources.dump import field_values, join_pieces, record_pieces
from cratedig.sources.kept import committed_folders, keep

# What a quoted empty field reads as before it is turned back into ''.
_QUOTED_EMPTY = "\u0001cratedig-empty\u0001"

_COMMON = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def _restore_empty(df: DataFrame) -> DataFrame:
    return df.select(
        *[F.when(F.col(c) == F.lit(_QUOTED_EMPTY), F.lit("")).otherwise(F.col(c)).alias(c) for c in df.columns]
    )


def _newest(spark: SparkSession, path: str) -> str:
    """The newest finished version under ``path``, or ``path`` itself if it holds plain files."""
    versions = committed_folders(spark, f"{path}/version-*")
    return versions[-1] if versions else path


def csv_scan_schema(
    spark: SparkSession,
    path: str,
    columns: list[str],
    header: bool = True,
    multi_line: bool = True,
    empty_as_blank: bool = False,
) -> DataFrame:
    """Read CSV into the declared string columns, by position, tolerating bad rows.

    Short rows are padded with nulls and long rows truncated (``PERMISSIVE``).
    With ``empty_as_blank`` every null becomes ``''``, for files whose writer
    does not tell the two apart.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    reader = spark.read.options(**_COMMON).options(
        header=str(header).lower(),
        multiLine=str(multi_line).lower(),
        mode="PERMISSIVE",
        emptyValue=_QUOTED_EMPTY,
        enforceSchema="true",
    )
    df = _restore_empty(reader.schema(schema).csv(_newest(spark, path)))
    if empty_as_blank:
        df = df.fillna("")
    return df


def csv_scan_header(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read CSV taking the column names from the header; every value stays a string."""
    reader = spark.read.options(**_COMMON).options(
        header="true", inferSchema="false", multiLine=str(multi_line).lower(), mode="PERMISSIVE",
        emptyValue=_QUOTED_EMPTY,
    )
    return _restore_empty(reader.csv(_newest(spark, path)))


def file_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of text files of any size: file_name, block, line_no, line.

    A block is a split of a file, which one task reads. Line numbers ascend
    within a file but leave gaps: each counts on from its split's offset, and a
    split has no more lines than bytes. Only ``\\n`` ends a line.
    """
    read = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("read_as"),
        F.col("value").alias("line"),
    )
    number = F.row_number().over(Window.partitionBy("file_name", "block").orderBy("read_as"))
    return read.select("file_name", "block", (F.col("block") + number - (F.col("block") == 0).cast("int")).alias("line_no"), "line")


def csv_scan_split(spark: SparkSession, path: str, columns: list[str] | None = None, header: bool = True) -> DataFrame:
    """Read CSV files of any size, each by several tasks.

    Gives the rows of ``csv_scan_schema`` for ``columns``, and without
    ``columns`` those of ``csv_scan_header``, whose names come from the first
    file that has a header. Blank lines are skipped. A last record that opens a
    quote it never closes is left out.
    """
    if columns is None and not header:
        raise ValueError("without a header the columns must be named")
    pieces = record_pieces(file_lines(spark, _newest(spark, path)), "%").where("shared OR text NOT IN ('', '\\r')")
    values = field_values(F.regexp_replace("text", r"\r\z", ""), empty_as_null=True)
    pieces = keep(spark, pieces.select(
        "file_name", "first_line", "line_no", "shared", F.when(F.col("shared"), F.col("text")).alias("text"), F.when(~F.col("shared"), values).alias("fields"),
    ), "csv-records")
    joined = join_pieces(pieces.where("shared")).where("text NOT IN ('', '\\r')")
    records = pieces.where("NOT shared").select("file_name", "first_line", "fields").union(joined.select("file_name", "first_line", values))
    if header:
        # The header is the first record of a file, so it starts on the first line that isn't blank.
        heads = records.groupBy("file_name").agg(F.min("first_line").alias("head"), F.min_by("fields", "first_line").alias("names"))
        if columns is None:
            first = heads.orderBy("file_name").first()
            columns = [name or f"_c{i}" for i, name in enumerate(first.names)] if first else []
        # One row per file, so records stay where they are.
        records = records.join(F.broadcast(heads.select("file_name", "head")), "file_name").where("first_line > head")
    return records.select(*[F.get("fields", F.lit(i)).alias(name) for i, name in enumerate(columns)])


def csv_sink(df: DataFrame, path: str) -> None:
    """Write CSV with a header line as the next version under ``path``.

    It replaces earlier output for every later scan of ``path`` once it is
    finished; until then, and if it fails, scans read the version before.
    """
    earlier = committed_folders(df.sparkSession, f"{path}/version-*")
    number = int(earlier[-1].rsplit("/version-", 1)[1].split("-")[0]) + 1 if earlier else 1
    target = f"{path}/version-{number:09d}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").options(**_COMMON).option("header", "true").csv(target)


def named_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a table to later ``spark.sql`` under a session-scoped name."""
    df.createOrReplaceTempView(name)
    return df
