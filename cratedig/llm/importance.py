"""Drawing documents that resemble a target collection (importance resampling).

Runs of words are hashed into buckets by CRC-32. A bucket's gain is the log
ratio of its smoothed share among the target texts to that among all documents,
and a document's weight is the mean gain of its runs. Gumbel noise is added to
the weights; the highest sums are then a sample drawn without replacement in
proportion to exp(weight / 1000).

The checksums of all runs of many texts are taken at once. CRC-32 is linear, so
every byte contributes a value that depends only on the byte and its distance
from the end of its run. These are looked up in a table and combined by XOR
over each run, and a constant for the run's length is added. Runs longer than
the table are folded in block by block.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratedig.llm.words import ragged_take, text_slices
from cratedig.sources.kept import keep

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10

# Bytes covered by the table of contributions.
BLOCK = 64

# Lower-cases A-Z and turns ASCII characters that are neither letters nor digits into spaces.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


@lru_cache(maxsize=4096)
def _length_constant(length: int) -> int:
    return zlib.crc32(bytes(length))


# CONTRIBUTIONS[d * 256 + b]: what byte b adds to the checksum if d bytes follow it.
CONTRIBUTIONS = np.array(
    [zlib.crc32(bytes([b]) + bytes(d)) ^ _length_constant(d + 1) for d in range(BLOCK) for b in range(256)], np.uint32
)


def _sum_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """XOR of the contributions of the bytes in each span of 1 to ``BLOCK`` bytes."""
    ends = np.cumsum(lengths)
    after = np.repeat(ends, lengths) - np.arange(1, ends[-1] + 1)
    spread = CONTRIBUTIONS[after * 256 + ragged_take(data, starts, lengths)]
    return np.bitwise_xor.reduceat(spread, ends - lengths)


def span_checksums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of at least one byte in an array of bytes; spans may overlap."""
    if not len(starts):
        return np.empty(0, np.uint32)
    done = (lengths - 1) % BLOCK + 1
    sums = _sum_bytes(data, starts, done)
    while len(longer := np.flatnonzero(done < lengths)):
        # Moving a checksum past a block counts its four bytes as the block's first.
        held = sums[longer]
        moved = np.bitwise_xor.reduce([CONTRIBUTIONS[(BLOCK - 1 - i) * 256 + (held >> np.uint32(8 * i) & np.uint32(255))] for i in range(4)])
        sums[longer] = moved ^ _sum_bytes(data, starts[longer] + done[longer], np.full(len(longer), BLOCK))
        done[longer] += BLOCK
    sizes, which = np.unique(lengths, return_inverse=True)
    return sums ^ np.array([_length_constant(int(n)) for n in sizes], np.uint32)[which]


def run_buckets(texts: list[bytes], max_words: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of every run of 1 to ``max_words`` words, the text it belongs to, and each text's number of words."""
    words = [text.translate(PLAIN).split() for text in texts]
    n_words = np.fromiter(map(len, words), np.int64, len(words))
    data = np.frombuffer(b" ".join(b" ".join(w) for w in words if w), np.uint8)
    owner = np.repeat(np.arange(len(texts)), n_words)
    ends = np.append(np.flatnonzero(data == 32), len(data))[: len(owner)]
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(owner)]
    found, owners = [], []
    for n in range(1, min(max_words, len(owner)) + 1):
        first = np.flatnonzero(owner[: len(owner) - n + 1] == owner[n - 1 :])
        found.append(span_checksums(data, starts[first], ends[first + n - 1] - starts[first]) % np.uint32(buckets))
        owners.append(owner[first])
    if not found:
        return np.empty(0, np.uint32), np.empty(0, np.int64), n_words
    return np.concatenate(found), np.concatenate(owners), n_words


def bucket_counts(texts: DataFrame, max_words: int, buckets: int) -> np.ndarray:
    """How many runs of all texts fall into each bucket. Every task sends one row per bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(buckets, np.int64)
        for batch in batches:
            for some in text_slices(batch.column("text").to_pylist()):
                held += np.bincount(run_buckets(some, max_words, buckets)[0], minlength=buckets)
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in _plain(texts, "text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def _plain(texts: DataFrame, *columns: str) -> DataFrame:
    return texts.select(*columns[:-1], F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the raw texts, each count raised by one."""
    n, of_raw, of_target = len(raw), int(raw.sum()), int(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1) * (of_raw + n) / ((s + 1) * (of_target + n)))) for s, t in zip(raw.tolist(), target.tolist(), strict=True)
    ], np.int64)


def _noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise in thousandths, from a hash of the id and the seed."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))


WEIGHED = pa.schema([(name, pa.int64()) for name in ("doc_id", "n_words", "n_features", "weight", "score")])


def resample(spark: SparkSession, docs: DataFrame, target: DataFrame, max_words: int = 1, buckets: int = BUCKETS, percent: int = PERCENT,
             min_words: int = MIN_WORDS, seed: int = 2024) -> DataFrame:
    """Per document its words, runs, weight and score, and its rank if it is drawn.

    ``percent`` of the documents with at least ``min_words`` words are drawn:
    those of the highest scores, ties going to the smaller doc_id. Null, empty
    and wordless texts have no runs and weigh 0. Repeated rows are separate
    documents; null ids share one draw of noise and come first in ties. Columns
    other than ``doc_id`` and ``text`` are ignored. Without documents the result
    is empty; without target texts rare runs weigh most.
    """
    gains = bucket_gains(bucket_counts(docs, max_words, buckets), bucket_counts(target, max_words, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, done = batch.column("doc_id").to_pylist(), 0
            for texts in text_slices(batch.column("text").to_pylist()):
                found, owner, n_words = run_buckets(texts, max_words, buckets)
                n = np.bincount(owner, minlength=len(texts))
                total = np.zeros(len(texts), np.int64)
                np.add.at(total, owner, gains[found])
                weight = total // np.maximum(n, 1)
                some = ids[done : done + len(texts)]
                score = weight + np.array([_noise(i, seed) for i in some])
                columns = [some, n_words, n, weight, score]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=WEIGHED)
                done += len(texts)

    weighed = keep(spark, _plain(docs, "doc_id", "text").mapInArrow(weigh, ", ".join(f"{n} bigint" for n in WEIGHED.names)), "weighed-documents")
    return _ranked(weighed, min_words, percent)


def _ranked(weighed: DataFrame, min_words: int, percent: int) -> DataFrame:
    """Adds the rank among the drawn documents.

    Scores are whole numbers spread by noise, so no score holds more than a
    few ten-thousandths of the documents: each is numbered by itself, after the number of
    documents with a higher one.
    """
    eligible = F.col("n_words") >= min_words
    held = weighed.where(eligible).groupBy("score").agg(F.count("*").alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    places = held.select(
        "score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("above"), F.floor(F.sum("n").over(everyone) * percent / 100).alias("drawn")
    )
    number = F.row_number().over(Window.partitionBy("score", "eligible").orderBy("doc_id"))
    numbered = weighed.withColumn("eligible", eligible).withColumn("number", number).join(places, "score", "left")
    rank = F.col("above") + F.col("number")
    return numbered.select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("eligible") & (rank <= F.col("drawn")), rank).alias("rank"), "n_words"
    )


def run_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw the tenth of the documents that is most like the benchmark texts."""
    return resample(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
