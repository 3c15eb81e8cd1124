"""Loading release export files as they arrive.

An export's lines are landed in a folder of their own, in any number of parts.
When the folder is complete, a notice names it: (file_name, folder). The loader
streams the notices, so it never sees half a file, and parses the lines of each
file once. The first delivery of a file counts; a later one under a name
already loaded adds nothing, whatever it holds.

Under the table folder each batch first writes which files it takes
(``files``), then their rows (``rows``). Both depend on earlier batches and the
batch's own notices only, so a batch replayed after a stop writes the same
again, and readers take one attempt per batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.schemas import RELEASE_COLUMNS, string_schema
from cratedig.sources.dump import parse_dump
from cratedig.streaming.runner import committed_versions, run_available, write_versioned

RELEASE_FILES = "releases\\_%.csv"
SOURCE_FILE = "source_file"
TABLE_SCHEMA = string_schema(RELEASE_COLUMNS + [SOURCE_FILE])
LINE_SCHEMA = "file_name string, line_no bigint, line string"
NOTICE_SCHEMA = "file_name string, folder string"


def load_batch_handler(spark: SparkSession, table: str) -> Callable[[DataFrame, int], None]:
    """Append the rows of every announced release file that no earlier batch has loaded."""
    files = f"{table}/files"

    def handle(notices: DataFrame, batch_id: int) -> None:
        named = notices.where(F.col("file_name").like(RELEASE_FILES)).groupBy("file_name").agg(F.min("folder").alias("folder"))
        earlier = [folder for batch, folder in committed_versions(spark, files).items() if batch < batch_id]
        if earlier:
            named = named.join(spark.read.schema(NOTICE_SCHEMA).parquet(*earlier), "file_name", "left_anti")
        write_versioned(named, files, batch_id)
        taken = spark.read.schema(NOTICE_SCHEMA).parquet(committed_versions(spark, files)[batch_id])
        folders = [row.folder for row in taken.select("folder").collect()]
        if folders:
            lines = spark.read.schema(LINE_SCHEMA).parquet(*folders)
            rows = parse_dump(lines, RELEASE_FILES, RELEASE_COLUMNS)
            write_versioned(rows.select(*RELEASE_COLUMNS, F.col("_file_name").alias(SOURCE_FILE)), f"{table}/rows", batch_id)

    return handle


def load_dump_stream(spark: SparkSession, notices: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Load every newly announced file into ``table``; return the release rows of all files so far."""
    run_available(notices.select("file_name", "folder"), checkpoint, load_batch_handler(spark, table))
    stored = committed_versions(spark, f"{table}/rows")
    return spark.read.schema(TABLE_SCHEMA).parquet(*stored.values()) if stored else spark.createDataFrame([], TABLE_SCHEMA)
