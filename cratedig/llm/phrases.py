"""Collocations: phrases of two to four words that occur together more often than their parts suggest.

All texts of a language form a weighted de Bruijn graph: a node is a run of
three words, and an edge joins two nodes that overlap in two words, so an edge
is a run of four words, weighted by how often it occurs. Only edges are counted
from the texts. A run that a piece of text ends with has no edge and is kept as
a correction, so every word starts exactly one counted run. The count of a
shorter phrase is then the flow out of its nodes: the sum over all runs that
start with it.

Words and pairs of neighbours that are rarer than the least count of a phrase
can't be part of one, so texts are cut there as at punctuation. To tell them,
every task gets a bitmap of fixed size in which all frequent ones are marked by
their hash. Where two share a bit, fewer cuts are made; the counts stay exact.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratedig.llm.words import text_slices
from cratedig.sources.kept import keep

MAX_WORDS = 4
MIN_COUNT = 30
TOP = 2_000

# A phrase is dropped if a longer one that holds it has at least this percentage of its occurrences.
COVER_PERCENT = 80

# Size of the bitmaps that tell rare words and pairs; 2**26 bits take 8 MB in each worker.
BITMAP_BITS = 1 << 26
# Bits in each binary that Spark's bitmap functions return.
CHUNK_BITS = 32_768

SLICE_BYTES = 4_000_000

# Between pieces of text; this byte does not occur in UTF-8.
BREAK = b"\xff"
# Lower-cases A-Z, ends pieces at .,;:!? and line ends, and turns tabs into spaces.
PLAIN = bytes(0xFF if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))


def _tokens(texts: list[bytes]) -> pa.DictionaryArray:
    """The words of all texts in order, with ``BREAK`` wherever a piece ends."""
    text = BREAK.join(texts).translate(PLAIN).replace(BREAK, b" \xff ")
    return pa.array([*text.split(), BREAK], pa.binary()).dictionary_encode()


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.DictionaryArray]]:
    for batch in batches:
        texts = pa.Table.from_batches([batch]).group_by("lang", use_threads=False).aggregate([("text", "list")])
        for lang, some in zip(texts["lang"].to_pylist(), texts["text_list"], strict=True):
            for part in text_slices(some.as_py(), SLICE_BYTES):
                yield lang, _tokens(part)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, tokens in _by_language(batches):
        counts = np.bincount(tokens.indices.to_numpy(), minlength=len(tokens.dictionary))
        words = tokens.dictionary
        real = pc.not_equal(words, BREAK)
        words = words.filter(real).cast(pa.string())
        yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(lang), len(words)), words, pa.array(counts).filter(real)], names=["lang", "word", "n"])


def _common_words(lang: str, tokens: pa.DictionaryArray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token its number, or -1 if it is rare or ends a piece, and the hash of its word."""
    prefix = f"{lang}\t".encode()
    hashes = np.array([zlib.crc32(prefix + w) for w in tokens.dictionary.to_pylist()], np.uint32)
    wanted = _marked(words, hashes) & pc.not_equal(tokens.dictionary, BREAK).to_numpy(zero_copy_only=False)
    code = tokens.indices.to_numpy()
    return np.where(wanted[code], code, -1).astype(np.int32), hashes[code]


def _pair_hashes(hashes: np.ndarray) -> np.ndarray:
    """Hash of each word with the next one."""
    return hashes[:-1] * np.uint32(0x9E3779B1) + hashes[1:]


def _count_pairs(batches: Iterator[pa.RecordBatch], words: Broadcast) -> Iterator[pa.RecordBatch]:
    for lang, tokens in _by_language(batches):
        code, hashes = _common_words(lang, tokens, words.value)
        pairs, counts = np.unique(_pair_hashes(hashes)[(code[:-1] >= 0) & (code[1:] >= 0)], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(counts)], names=["hash", "n"])


def _count_runs(batches: Iterator[pa.RecordBatch], words: Broadcast, pairs: Broadcast) -> Iterator[pa.RecordBatch]:
    """Counts the longest run of up to four words that starts at each word, as its first three words and the fourth."""
    for lang, tokens in _by_language(batches):
        code, hashes = _common_words(lang, tokens, words.value)
        joined = np.append((code[1:] >= 0) & _marked(pairs.value, _pair_hashes(hashes)), False)
        run, whole = [code], code >= 0
        for k in range(1, MAX_WORDS):
            whole = whole & np.append(joined[k - 1 :], np.zeros(min(k - 1, len(code)), bool))
            run.append(np.where(whole, np.append(code[k:], np.full(min(k, len(code)), -1, np.int32)), np.int32(-1)))
        names = [f"w{k}" for k in range(MAX_WORDS)]
        # Single words are counted already.
        runs = pa.table([pa.array(c[run[1] >= 0]) for c in run], names=names).group_by(names, use_threads=False).aggregate([([], "count_all")])
        spelled = tokens.dictionary.filter(pc.not_equal(tokens.dictionary, BREAK)).cast(pa.string())
        moved = pa.array(np.cumsum(pc.not_equal(tokens.dictionary, BREAK).to_numpy(zero_copy_only=False)) - 1)
        word = [spelled.take(moved.take(pc.if_else(pc.less(c, 0), None, c))) for c in (runs[n].combine_chunks() for n in names)]
        node = pc.binary_join_element_wise(*word[:-1], " ", null_handling="skip")
        columns = [pa.repeat(pa.scalar(lang), runs.num_rows), node, word[-1], runs["count_all"].combine_chunks()]
        yield pa.RecordBatch.from_arrays(columns, names=["lang", "node", "last", "n"])


def _bitmap(hashes: DataFrame) -> Broadcast:
    """A bitmap of ``BITMAP_BITS`` in which every value of the column ``hash`` is marked, sent to all tasks."""
    place = F.col("hash") % BITMAP_BITS + 1
    chunks = hashes.groupBy(F.bitmap_bucket_number(place).alias("chunk")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros((BITMAP_BITS // CHUNK_BITS, CHUNK_BITS // 8), np.uint8)
    for row in chunks.collect():
        bits[row.chunk - 1] = np.frombuffer(row.bits, np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(bits.ravel())


def _marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes % np.uint32(BITMAP_BITS)
    return (bitmap[place >> np.uint32(3)] >> (place & np.uint32(7)).astype(np.uint8) & 1).astype(bool)


def count_phrases(spark: SparkSession, docs: DataFrame, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """Phrases of one to four words with at least ``min_count`` occurrences (lang, phrase, f), and all words per language (lang, n)."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    words = keep(spark, texts.mapInArrow(_count_words, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n")), "words")
    frequent = F.col("n") >= min_count
    common = _bitmap(words.where(frequent).select(F.crc32(F.concat_ws("\t", "lang", "word")).alias("hash")))
    pairs = texts.mapInArrow(partial(_count_pairs, words=common), "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n"))
    runs = texts.mapInArrow(partial(_count_runs, words=common, pairs=_bitmap(pairs.where(frequent))), "lang string, node string, last string, n bigint")

    # Dealt out by node once, edges and nodes are both summed where they are.
    edges = runs.repartition("lang", "node").groupBy("lang", "node", "last").agg(F.sum("n").alias("f"))
    parts = F.when(F.col("last").isNotNull() & (F.col("f") >= min_count), F.array("last", F.lit(None))).otherwise(F.array(F.lit(None).cast("string")))
    nodes = edges.select("lang", "node", "f", F.explode(parts).alias("last")).groupBy("lang", "node", "last").agg(F.sum("f").alias("f"))
    pair = F.substring_index("node", " ", 2)
    phrase = lambda text: F.struct(text.alias("phrase"), F.col("f"))
    grown = (
        F.when(F.col("last").isNotNull(), F.array(phrase(F.concat_ws(" ", "node", "last"))))
        .when((F.col("f") >= min_count) & (pair != F.col("node")), F.array(phrase(F.col("node")), phrase(pair)))
        .otherwise(F.array(phrase(pair)))
    )
    longer = nodes.select("lang", F.explode(grown).alias("p")).groupBy("lang", "p.phrase").agg(F.sum("p.f").alias("f"))
    singles = words.select("lang", F.col("word").alias("phrase"), F.col("n").alias("f"))
    counted = keep(spark, longer.union(singles).where(F.col("f") >= min_count), "phrase-counts")
    return counted, words.groupBy("lang").agg(F.sum("n").alias("n"))


def compact_paths(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """The longest passage (lang, phrase, passage) that each four-word phrase belongs to.

    Where a node of the graph has one edge in and one out, the two phrases
    always continue each other, so they are joined. Each phrase looks for the
    start of its path, twice as far back in every round. Circles have no start;
    their phrases stay as they are.
    """
    edges = edges.select("lang", "phrase")
    first, last = F.substring_index("phrase", " ", MAX_WORDS - 1), F.substring_index("phrase", " ", 1 - MAX_WORDS)
    into = edges.groupBy("lang", last.alias("node")).agg(F.count("*").alias("n_in"), F.max("phrase").alias("before"))
    out = edges.groupBy("lang", first.alias("node")).agg(F.count("*").alias("n_out"), F.max("phrase").alias("phrase"))
    links = into.where("n_in = 1").join(out.where("n_out = 1"), ["lang", "node"]).where("before != phrase").select("lang", "phrase", "before")
    paths = edges.join(links, ["lang", "phrase"], "left").select(
        "lang", "phrase", F.coalesce("before", "phrase").alias("start"), F.col("before").isNotNull().cast("long").alias("steps"), F.col("before").isNull().alias("found")
    )
    paths, open_before = keep(spark, paths, "paths"), -1
    while (still_open := paths.where("not found").count()) not in (0, open_before):
        ahead = paths.select("lang", F.col("phrase").alias("start"), F.col("start").alias("further"), F.col("steps").alias("more"), F.col("found").alias("ends"))
        known = paths.where("found")
        moved = paths.where("not found").join(ahead, ["lang", "start"]).select(
            "lang", "phrase", F.col("further").alias("start"), (F.col("steps") + F.col("more")).alias("steps"), F.col("ends").alias("found")
        )
        paths, open_before = keep(spark, known.union(moved), "paths"), still_open
    start = F.when(F.col("found"), F.col("start")).otherwise(F.col("phrase"))
    whole = paths.groupBy("lang", start.alias("start")).agg(F.sort_array(F.collect_list(F.struct("steps", "phrase"))).alias("phrases"))
    rest = F.transform(F.slice("phrases", 2, F.greatest(F.size("phrases") - 1, F.lit(0))), lambda p: F.substring_index(p["phrase"], " ", -1))
    passage = F.concat_ws(" ", F.array(F.col("phrases")[0]["phrase"]), rest)
    return whole.select("lang", F.explode("phrases.phrase").alias("phrase"), passage.alias("passage"))


def _scored(counted: DataFrame) -> DataFrame:
    """Phrases of several words with the counts of the two parts at their weakest cut, and the score there."""
    size = F.size(F.split("phrase", " "))
    cuts = counted.where(F.instr("phrase", " ") > 0).select("lang", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    left = counted.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    right = counted.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)")
    cut = F.min(F.struct(score.alias("score"), "k", "l", "r"))
    return cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).groupBy("lang", "phrase", "a").agg(cut.alias("cut"))


def _covered(counted: DataFrame) -> DataFrame:
    """For each phrase inside longer ones the highest count of those."""
    words = F.split("phrase", " ")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size(words) - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.size(words) - n + 1), lambda i: F.array_join(F.slice(words, i, n), " "))))
    longer = counted.where(F.size(words) > 2)
    return longer.select("lang", F.explode(inner).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("longer"))


def collocations(spark: SparkSession, docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """Each language's ``top`` phrases by score, with the passage that a four-word phrase always occurs in.

    The score relates a phrase's count ``a`` to those of its two parts, ``l``
    and ``r``: 1,000,000 if they occur only together. The weakest cut counts.
    Phrases that mostly occur inside one longer phrase are dropped. Null texts
    are empty, null languages ``und``; repeated rows count each time.
    """
    counted, totals = count_phrases(spark, docs, min_count)
    candidates = keep(spark, _scored(counted), "scored-phrases").join(_covered(counted), ["lang", "phrase"], "left")
    alone = candidates.where(F.col("longer").isNull() | (100 * F.col("longer").cast("decimal(20, 0)") < COVER_PERCENT * F.col("a").cast("decimal(20, 0)")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    passages = compact_paths(spark, counted.where(F.size(F.split("phrase", " ")) == MAX_WORDS))
    return best.join(totals, "lang").join(passages, ["lang", "phrase"], "left").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score", "passage"
    )


def run_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    return collocations(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
