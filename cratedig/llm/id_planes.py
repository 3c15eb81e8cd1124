"""Token ids of a corpus stored as compressed byte planes.

Every text is encoded, closed with an end id, and written in ascending order
of document id. Ids are cut into blocks of fixed size and each block is turned
into four byte planes: plane k holds byte k of every id. The planes of high
bytes are nearly constant and the low ones more regular than mixed bytes, so
zstandard packs them well, and a reader can decompress one block alone.

The store is a Parquet table, written through Spark's commit protocol, so a
lost executor or a repeated task leaves no partial file. Each row is a chunk
of whole documents with the index needed to read it: its shard and number, the
ids and lengths of its documents, and per block the compressed planes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratedig.llm.byte_tokens import byte_encoder, default_vocabulary
from cratedig.llm.words import text_slices
from cratedig.session import new_work_dir

BLOCK_IDS = 65_536
LEVEL = 3

CHUNK_SCHEMA = (
    "shard int, chunk int, n_ids bigint, doc_ids array<bigint>, doc_lengths array<bigint>, "
    "blocks array<struct<n_ids: int, planes: array<binary>>>"
)
CHUNK_ARROW = pa.schema([
    ("shard", pa.int32()), ("chunk", pa.int32()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_lengths", pa.list_(pa.int64())),
    ("blocks", pa.list_(pa.struct([("n_ids", pa.int32()), ("planes", pa.list_(pa.binary()))]))),
])
READ_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("shard", pa.int32()), ("chunk", pa.int32()), ("first", pa.int64()),
    ("n_tokens", pa.int64()), ("ids_crc32", pa.int64()),
])


def pack_block(ids: np.ndarray) -> list[bytes]:
    """The four byte planes of a block, each compressed on its own."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    packer = zstandard.ZstdCompressor(level=LEVEL)
    return [packer.compress(plane.tobytes()) for plane in planes]


def unpack_block(planes: list[bytes]) -> np.ndarray:
    """The ids of a block, as little-endian unsigned 32-bit integers."""
    unpacker = zstandard.ZstdDecompressor()
    raw = np.stack([np.frombuffer(unpacker.decompress(plane), np.uint8) for plane in planes])
    return np.ascontiguousarray(raw.T).view("<u4").reshape(-1)


def write_id_planes(docs: DataFrame, target: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Encode ``docs`` (doc_id, text) and write them to the new folder ``target``.

    A null text counts as empty and gives the end id alone. Rows that repeat a
    doc_id are all kept, ordered by text. An empty table gives an empty store.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, chunk = byte_encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        for batch in batches:
            doc_ids, done = batch.column("doc_id"), 0
            for texts in text_slices(batch.column("text").to_pylist()):
                ids, lengths = encoder.encode(texts)
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                blocks = [ids[i : i + BLOCK_IDS] for i in range(0, len(ids), BLOCK_IDS)]
                row = {
                    "shard": shard, "chunk": chunk, "n_ids": len(ids),
                    "doc_ids": doc_ids.slice(done, len(texts)).to_pylist(), "doc_lengths": lengths + 1,
                    "blocks": [{"n_ids": len(b), "planes": pack_block(b)} for b in blocks],
                }
                yield pa.RecordBatch.from_pylist([row], schema=CHUNK_ARROW)
                done, chunk = done + len(texts), chunk + 1

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, CHUNK_SCHEMA).write.parquet(target)


def read_id_planes(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a store: the number of ids before it, its number of ids, and their CRC-32.

    Only the totals of the chunks, a few numbers for every two million
    characters of text, are summed up in order.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = np.concatenate([unpack_block(b["planes"]) for b in row["blocks"]])
                ends = np.cumsum(row["doc_lengths"])
                starts = ends - row["doc_lengths"]
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]
                n = len(ends)
                columns = [row["doc_ids"], [row["shard"]] * n, [row["chunk"]] * n, starts, row["doc_lengths"], sums]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, READ_ARROW.types, strict=True)], schema=READ_ARROW)

    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(path)
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("shard_ids"))
    before = F.coalesce(F.sum("shard_ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = F.sum("n_ids").over(Window.partitionBy("shard").orderBy("chunk")) - F.col("n_ids")
    offsets = (
        chunks.select("shard", "chunk", "n_ids", within.alias("within"))
        .join(shards.select("shard", before.alias("before")), "shard")
        .select("shard", "chunk", (F.col("before") + F.col("within")).alias("offset"))
    )
    documents = chunks.mapInArrow(read, "doc_id bigint, shard int, chunk int, first bigint, n_tokens bigint, ids_crc32 bigint")
    return documents.join(offsets, ["shard", "chunk"]).select(
        "doc_id", (F.col("offset") + F.col("first")).alias("start"), "n_tokens", "ids_crc32", "shard", "chunk"
    )


def run_id_planes(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode and store the documents table, then describe every document from the stored files."""
    target = new_work_dir(spark, "id-planes")
    write_id_planes(spark.read.parquet(f"{data_dir}/documents.parquet"), target, tokenizer_path or default_vocabulary())
    return read_id_planes(spark, target)
