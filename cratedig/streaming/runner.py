"""Running a streaming query to the end of its available input, and reading its results."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.schemas import RELEASE_SCHEMA
from cratedig.sources.kept import committed_folders
from cratedig.sources.tables import table_path

BATCH_ID = "batch_id"
ATTEMPT = "attempt"


def release_stream(spark: SparkSession, folder: str, glob: str = "*.parquet", files_per_batch: int | None = None,
                   with_position: bool = False) -> DataFrame:
    """Releases read as a stream from the Parquet files in ``folder`` matching ``glob``.

    With ``with_position`` each row also carries its file and row index, which
    identify it across batches and restarts.
    """
    reader = spark.readStream.schema(RELEASE_SCHEMA).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    df = reader.parquet(folder)
    if with_position:
        df = df.select("*", F.col("_metadata.file_path").alias("_row_file"), F.col("_metadata.row_index").alias("_row_index"))
    return df


def stored_release_stream(spark: SparkSession, data_dir: str, with_position: bool = False) -> DataFrame:
    """The stored releases table read as a stream, whether it is one Parquet file or a folder of them."""
    table = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, "releases"))
    stored = table.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(table)
    folder, glob = (table, "*") if stored.isDirectory() else (table.getParent(), table.getName())
    return release_stream(spark, folder.toString(), glob, with_position=with_position)


def write_versioned(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's result to a new folder ``batch_id=<id>/attempt=<unique>``.

    Nothing is overwritten or deleted. A batch that is replayed after a stop
    writes a second attempt with the same rows (the stream re-reads the same
    input for a batch id); readers take one committed attempt per batch, and an
    attempt that failed half-way left only Spark's hidden temporary files.
    """
    df.write.mode("errorifexists").parquet(f"{path}/{BATCH_ID}={batch_id}/{ATTEMPT}=a{uuid.uuid4().hex}")


def committed_versions(spark: SparkSession, path: str) -> dict[int, str]:
    """The folder of one committed attempt per batch written under ``path``; no data is read."""
    folders = reversed(committed_folders(spark, f"{path}/{BATCH_ID}=*/{ATTEMPT}=*"))
    return {int(folder.split(f"/{BATCH_ID}=")[-1].split("/")[0]): folder for folder in folders}


def latest_version(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The rows of the newest batch written under ``path`` (older than ``before`` if given)."""
    versions = {batch: folder for batch, folder in committed_versions(spark, path).items() if before is None or batch < before}
    return spark.read.parquet(versions[max(versions)]) if versions else None


def run_available(df: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
                  output_mode: str = "append") -> None:
    """Process everything available now, in micro-batches, then stop."""
    query = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
