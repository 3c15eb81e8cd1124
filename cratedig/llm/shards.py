"""Dealing documents to weighted shards by rendezvous hashing.

Every shard draws a score for a document from a hash of the document's key and
the shard's number, and the highest score wins. The scores of the other shards
don't depend on a new one, so a shard that is added takes rows only into
itself, and one that is removed gives its rows to all others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratedig.session import new_work_dir

ROW_OVERHEAD_BYTES = 16

SHARD_SCHEMA = "doc_id bigint, text string, grown_shard int, row bigint, shard int"

# monotonically_increasing_id: the partition stands above this bit, the row's number in it below.
PARTITION_BIT = 33


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard of a key among ``len(weights)`` shards; a shard gets rows in proportion to its weight.

    With u uniform in (0, 1), weight / -ln(u) is largest for a shard with a
    probability proportional to its weight. Null keys go to one shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    uniform = lambda shard: (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(2**53))
    scores = [F.struct((F.lit(float(w)) / -F.ln(uniform(i))).alias("score"), F.lit(i).alias("shard")) for i, w in enumerate(weights)]
    return (F.greatest(*scores) if len(scores) > 1 else scores[0]).getField("shard")


def write_shards(docs: DataFrame, target: str, weights: Sequence[float], next_weight: float = 1.0) -> None:
    """Write ``docs`` (doc_id, text) to the new folder ``target``, one folder per shard.

    ``grown_shard`` tells where a row would go if a shard of ``next_weight``
    were added. Rows are dealt out by ranges of (shard, key hash), so shards of
    any size are written by many tasks, and few files hold more than one shard.
    A null text is stored as null; repeated rows are all kept, and rows with a
    null id go to one shard. An empty table gives a store without rows.
    """
    rows = docs.select(
        "doc_id",
        "text",
        shard_of(F.col("doc_id"), weights).alias("shard"),
        shard_of(F.col("doc_id"), [*weights, next_weight]).alias("grown_shard"),
        F.xxhash64("doc_id").alias("place"),
    )
    order = ["shard", "place", "doc_id", "text"]
    ordered = rows.repartitionByRange("shard", "place").sortWithinPartitions(*order)
    ordered.withColumn("row", F.monotonically_increasing_id()).drop("place").write.partitionBy("shard").parquet(target)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Per stored row: its size, checksum, shard, and slot, which counts the shard's rows from 0.

    Slots follow the order of writing. Each file's rows are numbered already,
    so only the number of rows per shard and writing task is summed up. A null
    text has no bytes.
    """
    text = F.coalesce("text", F.lit(""))
    rows = spark.read.schema(SHARD_SCHEMA).parquet(path).select(
        "doc_id",
        (F.octet_length(text) + ROW_OVERHEAD_BYTES).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.col("shard").cast("int").alias("shard"),
        "grown_shard",
        F.shiftright("row", PARTITION_BIT).alias("task"),
        "row",
    )
    runs = rows.groupBy("shard", "task").agg(F.count("*").alias("n"), F.min("row").alias("first_row"))
    earlier = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select("shard", "task", "first_row", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    return rows.join(offsets, ["shard", "task"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
        (F.col("row") - F.col("first_row") + F.col("offset")).alias("slot"), "grown_shard",
    )


def run_document_shards(spark: SparkSession, data_dir: str, n_shards: int = 40) -> DataFrame:
    """Deal the documents table to shards of equal weight and describe the stored rows."""
    target = new_work_dir(spark, "shards")
    write_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), target, [1.0] * n_shards)
    return read_shards(spark, target)
