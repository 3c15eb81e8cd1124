"""Groups of near-duplicate texts: MinHash bands find candidates, full shingle sets confirm them.

Documents are linked if the Jaccard similarity of their sets of five-word
shingles is at least 0.75, and grouped by connected components.

1. One pass over the texts takes a fingerprint and 32 band keys, each of four
   of 128 universal hash minima. Two texts at the threshold share a band
   with a probability above 0.999994. Texts of equal words form a class, of
   which one member goes on.
2. Each class is compared with one other class of its bands, the one it meets
   most often among the smallest ids per band. That joins nearly all of a
   group, however large, with one comparison per text.
3. Bands that still hold several components are searched for all links
   between them, again on full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.llm.words import ragged_take, text_slices
from cratedig.operators.graph import component_labels, dealt_anew
from cratedig.sources.kept import keep

SHINGLE_WORDS = 5
MIN_PERCENT = 75
BANDS, ROWS = 32, 4

# Shingles in a block of a band's members; a task compares two blocks at a time.
BLOCK_SHINGLES = 1_000_000

_random = np.random.default_rng(20_240_501)
BYTE_CODES = _random.integers(0, 2**64, 256, np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
FACTORS = _random.integers(0, 2**31, (BANDS * ROWS, 1), np.uint32) * np.uint32(2) + np.uint32(1)
OFFSETS = _random.integers(0, 2**32, (BANDS * ROWS, 1), np.uint32)
BAND_CODES = _random.integers(0, 2**63, (BANDS, ROWS), np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    up, down = np.full(size, BASE), np.full(size, BASE_INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingle_sets(texts: list[str]) -> Iterator[tuple[bytes, np.ndarray]]:
    """Per text its normal form and the sorted distinct hashes of its shingles.

    A text's words, lower-cased in A-Z, are joined by one space; a shingle is a
    stretch of that string, so all its hashes follow from one running sum. A
    text with fewer than five words has its whole word sequence as one shingle,
    one without words has none.
    """
    for text in texts:
        words = text.encode("utf-8").lower().split()
        joined = b" ".join(words)
        if not words:
            yield joined, np.empty(0, np.uint64)
            continue
        size = 1 << (len(joined) + 1).bit_length()
        up, down = _powers(size) if size > 1 << 16 else (p[:size] for p in _powers(1 << 16))
        total = np.zeros(len(joined) + 1, np.uint64)
        np.cumsum(BYTE_CODES[np.frombuffer(joined, np.uint8)] * up[: len(joined)], out=total[1:])
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])
        n = max(len(words) - SHINGLE_WORDS, 0) + 1
        first, last = starts[:n], ends[-n:]
        yield joined, np.unique(_mix((total[last] - total[first]) * down[first]))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each universal hash (a * x + b modulo 2**32) over a set."""
    low = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 2_048):
        np.minimum(low, (FACTORS * short[i : i + 2_048] + OFFSETS).min(axis=1), out=low)
    return low


PROFILE = pa.schema([
    ("doc_id", pa.int64()), ("print", pa.binary()), ("n_shingles", pa.int64()), ("bands", pa.list_(pa.int64())),
])


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, done = batch.column("doc_id"), 0
        for texts in text_slices(batch.column("text").to_pylist()):
            prints, sizes, lows = [], [], np.empty((len(texts), BANDS * ROWS), np.uint32)
            for i, (joined, shingles) in enumerate(shingle_sets(texts)):
                prints.append(hashlib.blake2b(joined, digest_size=16).digest())
                sizes.append(len(shingles))
                lows[i] = minima(shingles)
            codes = (lows.reshape(-1, BANDS, ROWS) * BAND_CODES).sum(axis=2, dtype=np.uint64)
            keys = _mix(codes + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            bands = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), pa.array(keys.ravel()))
            columns = [ids.slice(done, len(texts)), pa.array(prints, pa.binary()), pa.array(sizes, pa.int64()), bands]
            yield pa.RecordBatch.from_arrays(columns, schema=PROFILE)
            done += len(texts)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("id", pa.int64()), ("shingles", pa.list_(pa.int64()))])
    for batch in batches:
        ids, done = batch.column("doc_id"), 0
        for texts in text_slices(batch.column("text").to_pylist()):
            sets = [s.view(np.int64) for _, s in shingle_sets(texts)]
            offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(sets)))
            yield pa.RecordBatch.from_arrays([ids.slice(done, len(texts)), lists], schema=schema)
            done += len(texts)


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(left, "a").join(right, "b")
        .select("a", "b", shared.alias("shared"), (F.size("of_a") + F.size("of_b") - shared).alias("union"))
        .where(100 * F.col("shared") >= MIN_PERCENT * F.col("union"))
        .select("a", "b")
    )


LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _missing_links(table: pa.Table) -> pa.Table:
    """Links between different components among the members of one band (or two blocks of it).

    Counts the shingles that a member shares with all others from lists of the
    members per shingle. Components that a link joins count as one from then
    on, so no more links are returned than members. Members of the largest
    component needn't search, as the others find them.
    """
    ids, part, block = (table.column(c).to_numpy() for c in ("id", "component", "block"))
    shingles = table.column("shingles").combine_chunks()
    size = np.diff(shingles.offsets.to_numpy())
    member = np.repeat(np.arange(len(ids)), size)
    _, shingle = np.unique(shingles.flatten().to_numpy(), return_inverse=True)
    holders, held = member[np.argsort(shingle, kind="stable")], np.bincount(shingle)
    first = np.cumsum(held) - held
    start = np.cumsum(size) - size
    values, counts = np.unique(part, return_counts=True)
    within = block.min() == block.max()
    found = []
    for i in np.flatnonzero(part != values[counts.argmax()]):
        own = shingle[start[i] : start[i] + size[i]]
        own = own[held[own] > 1]
        shared = np.bincount(ragged_take(holders, first[own], held[own]), minlength=len(ids))
        linked = (100 * shared >= MIN_PERCENT * (size[i] + size - shared)) & (part != part[i])
        if not within:
            linked &= block != block[i]
        for j in np.flatnonzero(linked):
            if part[j] != part[i]:
                found.append((ids[i], ids[j]))
                part = np.where(part == part[j], part[i], part)
    return pa.Table.from_arrays([pa.array([pair[k] for pair in found], pa.int64()) for k in (0, 1)], schema=LINKS)


def near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Per document: size of its shingle set, its component, and whether it is the one to keep.

    The component is the smallest doc_id reachable over links, and that
    document is kept. Null, empty and blank texts are linked with nothing and
    kept. ``doc_id`` must be unique; columns other than it and ``text`` are
    ignored; an empty table gives an empty result.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    profiles = keep(
        spark,
        texts.mapInArrow(_profile, "doc_id bigint, print binary, n_shingles bigint, bands array<bigint>"),
        "text-profiles",
    )
    worded = profiles.where("n_shingles > 0")
    classes = worded.groupBy("print").agg(F.min("doc_id").alias("id"))
    heads = worded.select(F.col("doc_id").alias("id"), "n_shingles", "bands").join(classes.select("id"), "id", "left_semi")
    members = heads.select("id", "n_shingles", F.explode("bands").alias("band"))
    centres = members.groupBy("band").agg(F.min("id").alias("centre"), F.count("*").alias("n")).where("n > 1").drop("n")
    shared = keep(spark, _with_centres(members, centres), "shared-bands")

    crowded = shared.select(F.col("id").alias("doc_id")).distinct()
    sets = keep(spark, texts.join(crowded, "doc_id", "left_semi").mapInArrow(_sets, "id bigint, shingles array<bigint>"), "shingle-sets")
    met = shared.where("id != centre").groupBy("id", "centre").agg(F.count("*").alias("times"))
    closest = met.groupBy("id").agg(F.max_by("centre", F.struct("times", -F.col("centre"))).alias("a"))
    links = keep(spark, _confirmed(closest.select("a", F.col("id").alias("b")), sets), "text-links")
    grouped = component_labels(links)

    found = keep(spark, _search_bands(shared, keep(spark, grouped, "text-components"), sets), "text-links")
    if not found.isEmpty():
        grouped = component_labels(links.union(found))

    labelled = classes.join(grouped.withColumnRenamed("node", "id"), "id", "left").select("print", F.coalesce("component", "id").alias("component"))
    component = F.coalesce(F.when(F.col("n_shingles") > 0, F.col("component")), F.col("doc_id"))
    return profiles.join(dealt_anew(labelled, "component"), "print", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def _with_centres(members: DataFrame, centres: DataFrame) -> DataFrame:
    """Members with the centre of their band; one that very many texts share is split."""
    return members.join(dealt_anew(centres, "centre"), "band")


def _search_bands(shared: DataFrame, grouped: DataFrame, sets: DataFrame) -> DataFrame:
    """Links that are still missing between the components that meet in a band.

    Members of a band are dealt to blocks of bounded size, and every two blocks
    are searched as a group of their own.
    """
    held = shared.join(grouped.withColumnRenamed("node", "id"), "id", "left").select(
        "band", "id", "n_shingles", F.coalesce("component", "id").alias("component")
    )
    mixed = (
        held.groupBy("band")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.sum("n_shingles").alias("size"))
        .where("low != high")
        .select("band", F.ceil(F.col("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    )
    members = (
        held.join(dealt_anew(mixed, "blocks"), "band")
        .withColumn("block", F.pmod(F.hash("id"), "blocks"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("band", F.least("block", "with").alias("i"), F.greatest("block", "with").alias("j"), "block", "id", "component")
        .join(sets, "id")
    )
    return members.groupBy("band", "i", "j").applyInArrow(_missing_links, "a bigint, b bigint").distinct()


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicates(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
