"""Exact-size uniform sampling without replacement, and stratified sampling.

Every row gets a priority: a 64-bit hash of the seed and the row's identity
(its file and row index, which stay the same however the table is split into
partitions). Keeping the k rows with the smallest priorities draws every
k-subset with equal probability, like a reservoir sample (Vitter 1985), but in
parallel and reproducibly.

Finding the k smallest never sorts the table or gathers rows in one task:

1. Count rows per priority bucket (the top ``bits`` bits of the priority).
   Partial aggregation makes this a small table of at most 2**bits rows.
2. A running sum over the buckets finds the bucket where the k-th row falls.
3. Only the rows of that bucket (about n / 2**bits of them) are ordered to
   find the exact cut; all rows in earlier buckets are kept as they are.

The final selection is a plain filter, so the sample keeps the input's
partitioning and no sampled row travels through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratedig.sources.kept import keep

# Copies of one row that are numbered in one array.
COPIES_PER_BLOCK = 1_000_000
# Marks are kept in bitmaps of this many bits, the size of Spark's bitmap functions.
BITMAP_BITS = 32_768
# Bits for each marked row, and the most bitmaps that are sent to every task (32 MB).
BITS_PER_ROW = 64
MAX_BITMAPS = 8_192

_P = "_sample_priority"
_B = "_sample_bucket"
_S = "_sample_stratum"


def priority(seed: int, id_columns: Sequence[str]) -> Column:
    """A pseudo-random 64-bit priority per row, fixed by the seed and the row identity."""
    return F.xxhash64(F.lit(int(seed)).cast("bigint"), *[F.col(c) for c in id_columns])


def _bucket(p: Column, bits: int) -> Column:
    return F.shiftright(p, 64 - bits)


def _at_or_before(values: Sequence[Column], cut: Sequence) -> Column:
    """Lexicographic ``values <= cut``."""
    first, rest = values[0], values[1:]
    c = F.lit(cut[0]) if not isinstance(cut[0], Column) else cut[0]
    if not rest:
        return first <= c
    return (first < c) | ((first == c) & _at_or_before(rest, cut[1:]))


def sample_condition(
    df: DataFrame,
    k: int | Callable[[int], int],
    seed: int,
    id_columns: Sequence[str],
    bits: int = 20,
) -> tuple[Column, int, int]:
    """The condition on ``id_columns`` that holds for the sampled rows, the population size n and the sample size.

    ``k`` may be a rule computing the sample size from n (for example 1% of n);
    n is read from the priority histogram, so it costs no extra scan.
    """
    p = priority(seed, id_columns)
    narrow = df.select(p.alias(_P), *id_columns).withColumn(_B, _bucket(F.col(_P), bits))
    hist = narrow.groupBy(_B).agg(F.count(F.lit(1)).alias("n")).persist()
    n = hist.agg(F.coalesce(F.sum("n"), F.lit(0))).collect()[0][0]
    size = k(n) if callable(k) else k
    if size <= 0:
        hist.unpersist()
        return F.lit(False), n, 0
    if size >= n:
        hist.unpersist()
        return F.lit(True), n, n
    running = Window.orderBy(_B).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bucket, before = (
        hist.withColumn("upto", F.sum("n").over(running))
        .where(F.col("upto") >= size)
        .orderBy(_B)
        .select(_B, (F.col("upto") - F.col("n")).alias("before"))
        .limit(1)
        .collect()[0]
    )
    hist.unpersist()
    order = [F.col(_P)] + [F.col(c) for c in id_columns]
    last = (
        narrow.where(F.col(_B) == bucket)
        .orderBy(*order)
        .limit(size - before)
        .agg(F.max(F.struct(*order)).alias("cut"))
        .collect()[0]["cut"]
    )
    b = _bucket(p, bits)
    chosen = (b < F.lit(bucket)) | ((b == F.lit(bucket)) & _at_or_before([p] + [F.col(c) for c in id_columns], list(last)))
    return chosen, n, size


def uniform_sample(df: DataFrame, k: int, seed: int, id_columns: Sequence[str], bits: int = 20) -> DataFrame:
    """Exactly ``min(k, n)`` rows drawn uniformly without replacement.

    ``id_columns`` must identify each row, repeated identical rows included
    (see ``cratedig.sources.tables.with_row_position``); the same seed and
    input then give the same rows regardless of partitioning. ``k <= 0``
    gives no rows. Small summaries reach the driver (the population size, one
    bucket and one cut row); no sampled row does.
    """
    return df.where(sample_condition(df, k, seed, id_columns, bits)[0])


def _rows_near(df: DataFrame, marked: DataFrame, hash_column: str, n_marked: int) -> DataFrame:
    """The rows of ``df`` whose hash is in ``marked``, and a few others that share a mark with one of those.

    The marks are bitmaps of bounded size that every task gets, so ``df`` is
    filtered where it is read. With very many marked rows more others pass.
    """
    bits = BITMAP_BITS * min(MAX_BITMAPS, n_marked * BITS_PER_ROW // BITMAP_BITS + 1)
    mark = F.pmod(hash_column, F.lit(bits).cast("bigint")) + 1
    bitmap, bit = F.bitmap_bucket_number(mark), F.bitmap_bit_position(mark)
    bitmaps = marked.groupBy(bitmap.alias("_bitmap")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return df.join(F.broadcast(bitmaps), (bitmap == F.col("_bitmap")) & (F.getbit(byte, (bit % 8).cast("int")) == 1)).select(df.columns)


def sample_by_content(df: DataFrame, k: int | Callable[[int], int], seed: int, place: Sequence[str]) -> tuple[DataFrame, int, int]:
    """Like ``uniform_sample``, for rows that nothing but their values identifies; also returns n and the sample size.

    The candidates are (row content, copy number), so the same seed and rows
    give the same sample however the table is stored, and each copy of a
    repeated row is a candidate of its own. ``place`` names columns that tell
    where a row is stored; they only pick the copy that stands for the others
    and are not returned.

    Copies are counted per 128-bit hash of the row, combined before the
    shuffle. Whole rows are joined to the drawn candidates only after all rows
    but those, and a few more, have been filtered out by their place.
    """
    columns = [c for c in df.columns if c not in place]
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
    content = {"_content_a": F.xxhash64(F.lit(1), nulls, *columns), "_content_b": F.xxhash64(F.lit(2), nulls, *columns)}
    placed = df.withColumn("_place", F.xxhash64(*place))
    counted = placed.withColumns(content).groupBy(*content).agg(F.count("*").alias("_copies"), F.min("_place").alias("_place"))
    contents = keep(df.sparkSession, counted, "row-contents")
    block = F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_copies") - 1) / COPIES_PER_BLOCK)))
    first = F.col("_block") * COPIES_PER_BLOCK + 1
    copy = F.explode(F.sequence(first, F.least("_copies", first + COPIES_PER_BLOCK - 1)))
    candidates = contents.withColumn("_block", block).withColumn("_copy", copy)
    drawn, n, size = sample_condition(candidates, k, seed, [*content, "_copy"])
    if size in (0, n):
        return df.where(F.lit(size > 0)).select(*columns), n, size

    chosen = candidates.where(drawn).groupBy(*content, "_place").agg(F.count("*").alias("_times"))
    chosen = keep(df.sparkSession, chosen, "drawn-contents")
    rows = _rows_near(placed, chosen, "_place", size).withColumns(content).join(chosen, [*content, "_place"])
    times = F.sequence(F.lit(1).cast("bigint"), "_times")
    return rows.withColumn("_copy", F.explode(times)).select(*columns), n, size


def stratified_sample(
    df: DataFrame,
    stratum: Column,
    k: int,
    seed: int,
    id_columns: Sequence[str],
    bits: int = 20,
) -> DataFrame:
    """Up to k rows per stratum, drawn uniformly without replacement within each.

    Adds ``stratum_rows`` (the stratum's size) and ``weight`` (stratum size over
    rows drawn from it). A null stratum value is a stratum of its own. The
    per-stratum cut is found with the bucket histogram described above, so a
    stratum holding most of the table is never sorted or gathered in one task.
    ``k <= 0`` gives no rows.
    """
    key = F.coalesce(F.concat(F.lit("="), stratum), F.lit("null"))
    p = priority(seed, id_columns)
    with_key = df.withColumn(_S, key).withColumn(_P, p).withColumn(_B, _bucket(F.col(_P), bits))
    narrow = with_key.select(_S, _P, _B, *id_columns)

    hist = narrow.groupBy(_S, _B).agg(F.count(F.lit(1)).alias("n"))
    running = Window.partitionBy(_S).orderBy(_B).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("upto", F.sum("n").over(running))
    sizes = hist.groupBy(_S).agg(F.sum("n").alias("stratum_rows"))
    boundary = hist.where((F.col("upto") >= k) & (F.col("upto") - F.col("n") < k)).select(
        _S, F.col(_B).alias("cut_bucket"), (F.lit(k) - (F.col("upto") - F.col("n"))).alias("need")
    )
    order = [F.col(_P)] + [F.col(c) for c in id_columns]
    in_boundary = narrow.join(boundary, on=_S).where(F.col(_B) == F.col("cut_bucket"))
    rank = Window.partitionBy(_S).orderBy(*order)
    cuts = (
        in_boundary.withColumn("rank", F.row_number().over(rank))
        .where(F.col("rank") == F.col("need"))
        .select(_S, "cut_bucket", F.struct(*order).alias("cut"))
    )
    joined = with_key.join(sizes.join(cuts, on=_S, how="left"), on=_S)
    cut_fields = [F.col(f"cut.{_P}")] + [F.col(f"cut.{c}") for c in id_columns]
    chosen = (
        F.col("cut_bucket").isNull()
        | (F.col(_B) < F.col("cut_bucket"))
        | ((F.col(_B) == F.col("cut_bucket")) & _at_or_before(order, cut_fields))
    )
    drawn = F.least(F.col("stratum_rows"), F.lit(max(k, 1)))
    return (
        joined.where(chosen if k > 0 else F.lit(False))
        .withColumn("weight", F.col("stratum_rows").cast("double") / drawn.cast("double"))
        .drop(_S, _P, _B, "cut_bucket", "cut")
    )
