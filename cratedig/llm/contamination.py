"""Finding benchmark passages in training documents with a positional inverted index.

The index is a stored table. Each row covers a block of whole documents and
holds, for every word, the ascending places where it occurs. As a passage never
leaves its document, blocks are searched independently of each other.

To find a phrase, the places of its rarest word in the block are taken, and the
lists of the words around it, shifted by their distance, are intersected with
them. Benchmark texts are searched in portions of bounded size, each sent to
all tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratedig.llm.words import ragged_take, text_slices
from cratedig.sources.kept import keep

WINDOW_WORDS = 10

# Text in a row of the index. Lists of more than half a megabyte would be slow for the JVM to free.
BLOCK_BYTES = 500_000

# Words of benchmark texts that are searched for at a time; they are sent to every task.
PORTION_WORDS = 1_000_000

# Places of rarest words that are looked at together, which bounds a task's memory.
CANDIDATES = 1_000_000

# Lower-cases A-Z and turns ASCII characters that are neither letters nor digits into spaces.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

INDEX_SCHEMA = "first_key bigint, doc_ids array<bigint>, lengths array<int>, words array<binary>, counts array<int>, places binary"
INDEX_ARROW = pa.schema([
    ("first_key", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())),
    ("words", pa.list_(pa.binary())), ("counts", pa.list_(pa.int32())), ("places", pa.binary()),
])
MATCH_SCHEMA = "key bigint, doc_id bigint, item_id string, first_word bigint, last_word bigint"
MATCH_ARROW = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("item_id", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64())])


def _index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key = TaskContext.get().partitionId() << 33
    for batch in batches:
        ids, done = batch.column("doc_id"), 0
        for texts in text_slices(batch.column("text").to_pylist(), BLOCK_BYTES):
            split = [text.translate(PLAIN).split() for text in texts]
            numbers = defaultdict()
            numbers.default_factory = numbers.__len__
            lengths = np.fromiter(map(len, split), np.int64, len(split))
            word = np.fromiter((numbers[w] for words in split for w in words), np.int32, lengths.sum())
            # A free place after each document keeps phrases from running into the next one.
            place = np.arange(len(word)) + np.repeat(np.arange(len(split)), lengths)
            places = place[np.argsort(word, kind="stable")]
            row = {
                "first_key": key, "doc_ids": ids.slice(done, len(texts)).to_pylist(), "lengths": lengths, "words": list(numbers),
                "counts": np.bincount(word, minlength=len(numbers)), "places": np.diff(places, prepend=0).astype("<i4").tobytes(),
            }
            yield pa.RecordBatch.from_pylist([row], schema=INDEX_ARROW)
            done, key = done + len(texts), key + len(texts)


def build_index(spark: SparkSession, docs: DataFrame, path: str | None = None) -> DataFrame:
    """Store the index of ``docs`` (doc_id, text) in the new folder ``path`` (or a work folder) and read it.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lower-cased. Every row is a document with a key of its own, so ids may be
    null or repeated. A null text has no words.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return keep(spark, texts.mapInArrow(_index_blocks, INDEX_SCHEMA), "word-index", path)


def indexed_documents(index: DataFrame) -> DataFrame:
    """The documents of an index: key, doc_id and number of words."""
    one = F.posexplode(F.arrays_zip("doc_ids", "lengths")).alias("i", "doc")
    return index.select("first_key", one).select(
        (F.col("first_key") + F.col("i")).alias("key"), F.col("doc.doc_ids").alias("doc_id"), F.col("doc.lengths").cast("bigint").alias("n_words")
    )


@dataclass
class Queries:
    """Benchmark texts as one sequence of word numbers, with -1 before and after each text."""

    ids: list[str | None]
    words: dict[bytes, int]
    sequence: np.ndarray
    # Which text each place of the sequence belongs to.
    item: np.ndarray
    # One row per window: where its words stand in the sequence. Texts shorter than a window repeat their first word.
    windows: np.ndarray
    n_words: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[str | None, bytes]], window: int) -> Queries:
        words, sequence, item, windows, n_words = {}, [-1], [-1], [], []
        for number, (_, text) in enumerate(items):
            found = text.translate(PLAIN).split()
            start = len(sequence)
            sequence += [words.setdefault(w, len(words)) for w in found] + [-1]
            item += [number] * (len(found) + 1)
            if len(found) >= window:
                windows += [range(i, i + window) for i in range(start, start + len(found) - window + 1)]
            elif found:
                windows.append([start + (k if k < len(found) else 0) for k in range(window)])
            n_words += [min(window, len(found))] * (len(windows) - len(n_words))
        places = np.array(windows, np.int64).reshape(-1, window)
        return cls([i for i, _ in items], words, np.array(sequence), np.array(item), places, np.array(n_words, np.int64))


class Block:
    """The lists of one index row for the words of some queries."""

    def __init__(self, row: dict, queries: Queries):
        self.row = row
        self.lengths = np.array(row["lengths"], np.int64)
        self.starts = np.cumsum(self.lengths + 1) - self.lengths - 1
        counts = np.array(row["counts"], np.int64)
        number = np.fromiter((queries.words.get(w, -1) for w in row["words"]), np.int64, len(counts))
        asked = np.flatnonzero(number >= 0)
        self.count = np.zeros(len(queries.words) + 1, np.int64)
        self.first = np.zeros(len(queries.words) + 1, np.int64)
        self.count[number[asked]] = counts[asked]
        self.first[number[asked]] = (np.cumsum(counts) - counts)[asked]
        self.places = np.cumsum(np.frombuffer(row["places"], "<i4"), dtype=np.int64)

    def rarest(self, queries: Queries) -> tuple[np.ndarray, np.ndarray]:
        """Per window whose words all occur: its number and the place in the sequence of its rarest word."""
        counts = self.count[queries.sequence[queries.windows]]
        possible = np.flatnonzero(counts.min(axis=1, initial=1 << 62) > 0)
        return possible, queries.windows[possible, counts[possible].argmin(axis=1)]

    def occurrences(self, word: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(index into ``word``, place) for all places of the given words, in portions."""
        n = self.count[word]
        portion = np.cumsum(n) // CANDIDATES
        for some in np.split(np.arange(len(word)), np.flatnonzero(np.diff(portion)) + 1) if len(word) else ():
            yield np.repeat(some, n[some]), ragged_take(self.places, self.first[word[some]], n[some])

    def matches(self, ids: list[str | None], item: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.RecordBatch:
        """Stretches of places as words of their documents; those of one item that overlap or touch become one."""
        size = len(self.places) + len(self.lengths) + 2
        order = np.lexsort((first, item))
        low, high = (item * size + first)[order], np.maximum.accumulate((item * size + last)[order])
        new = np.flatnonzero(np.append(True, low[1:] > high[:-1] + 1)[: len(low)])
        low, high = low[new], high[np.append(new[1:], len(high))[: len(new)] - 1]
        doc = np.searchsorted(self.starts, low % size, "right") - 1
        doc_ids = pa.array(self.row["doc_ids"], pa.int64()).take(pa.array(doc))
        item_ids = pa.array([ids[i] for i in low // size], pa.string())
        words = [pa.array(place % size - self.starts[doc]) for place in (low, high)]
        return pa.RecordBatch.from_arrays([pa.array(self.row["first_key"] + doc), doc_ids, item_ids, *words], schema=MATCH_ARROW)


def _phrases(block: Block, queries: Queries) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Item, first and last place of stretches in which a whole window occurs word by word."""
    window = queries.windows.shape[1]
    asked = np.full(len(block.places) + len(block.lengths) + 2 * window, -2)  # the query word at each place, from all lists
    used = np.flatnonzero(block.count)
    asked[window + ragged_take(block.places, block.first[used], block.count[used])] = np.repeat(used, block.count[used])
    possible, at = block.rarest(queries)
    # Windows that share their rarest word are searched for together.
    at, which = np.unique(at, return_index=True)
    need = queries.n_words[possible[which]]
    for i, place in block.occurrences(queries.sequence[at]):
        reach = []
        for step in (-1, 1):
            length, alive = np.zeros(len(i), np.int64), np.arange(len(i))
            for k in range(1, window):
                there = queries.sequence[np.clip(at[i[alive]] + step * k, 0, len(queries.sequence) - 1)]
                alive = alive[asked[window + place[alive] + step * k] == there]
                length[alive] = k
            reach.append(length)
        before, after = reach
        hit = before + after + 1 >= need[i]
        yield queries.item[at[i[hit]]], (place - before)[hit], (place + after)[hit]


def _close_words(span: int) -> Callable[[Block, Queries], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """Finds stretches of at most ``span`` words that hold all words of a window in any order."""

    def find(block: Block, queries: Queries) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        size = len(block.places) + len(block.lengths) + 2 * span
        used = np.flatnonzero(block.count)
        places = ragged_take(block.places, block.first[used], block.count[used])
        lists = np.append(np.repeat(used, block.count[used]) * size + places, np.iinfo(np.int64).max)
        possible, at = block.rarest(queries)
        wanted = queries.sequence[queries.windows[possible]]
        for i, place in block.occurrences(queries.sequence[at]):
            doc = np.searchsorted(block.starts, place, "right") - 1
            end = (block.starts + block.lengths)[doc]
            for back in range(span):
                start = place - back
                alive, last = np.flatnonzero(start >= block.starts[doc]), place.copy()
                for k in range(wanted.shape[1]):
                    word = wanted[i[alive], k]
                    after = lists[np.searchsorted(lists, word * size + start[alive])] - word * size
                    near = after < np.minimum(start[alive] + span, end[alive])
                    alive, after = alive[near], after[near]
                    last[alive] = np.maximum(last[alive], after)
                yield queries.item[at[i[alive]]], start[alive], last[alive]

    return find


def _search(spark: SparkSession, index: DataFrame, items: DataFrame, find: Callable, window: int) -> DataFrame:
    """Matches of all items in the index, portion by portion of the items."""
    texts = items.select("item_id", F.col("item_id").cast("string").alias("id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    n_words = texts.agg(F.sum(F.octet_length("text") / 2 + 1)).first()[0] or 0
    portions = max(1, -(-int(n_words) // PORTION_WORDS))
    found = None
    for portion in range(portions):
        some = texts.where(F.pmod(F.hash("id", "text"), F.lit(portions)) == portion).select("id", "text").collect()
        queries = spark.sparkContext.broadcast(Queries.of([(r.id, bytes(r.text)) for r in some], window))

        def search(batches: Iterator[pa.RecordBatch], queries=queries) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    block = Block(batch.slice(i, 1).to_pylist()[0], queries.value)
                    parts = list(find(block, queries.value))
                    if parts:
                        yield block.matches(queries.value.ids, *(np.concatenate(column) for column in zip(*parts)))

        matches = index.mapInArrow(search, MATCH_SCHEMA)
        found = matches if found is None else found.union(matches)
    return found.withColumn("item_id", F.col("item_id").cast(texts.schema["item_id"].dataType))


def phrase_matches(spark: SparkSession, index: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Where windows of ``items`` (item_id, text) occur word by word in the indexed documents.

    A window is ``window`` consecutive words of an item, or all words of a
    shorter one; items without words match nothing. One row per stretch (key,
    doc_id, item_id, first_word, last_word), with words counted from 0;
    overlapping occurrences of one item are one stretch.
    """
    return _search(spark, index, items, _phrases, window)


def close_matches(spark: SparkSession, index: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, span: int = 2 * WINDOW_WORDS) -> DataFrame:
    """Where at most ``span`` consecutive words of a document hold every word of a window, in any order.

    Windows and columns are those of ``phrase_matches``. Finds passages whose
    words were reordered or interspersed with others.
    """
    return _search(spark, index, items, _close_words(span), window)


def contamination(spark: SparkSession, docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and the items that these come from.

    Repeated rows are documents of their own, and so are rows with a null id.
    Items with the same id count as one, and a null id as ``''``. Other columns
    are ignored.
    """
    index = build_index(spark, docs)
    matches = phrase_matches(spark, index, items, window)
    earlier = Window.partitionBy("key").orderBy("first_word", "last_word").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("last_word").over(earlier), F.lit(-1))
    new = F.greatest(F.col("last_word") - F.greatest(covered, F.col("first_word") - 1), F.lit(0))
    hits = matches.withColumn("new", new).groupBy("key").agg(
        F.sum("new").alias("n_hit"), F.sort_array(F.collect_set(F.coalesce(F.col("item_id").cast("string"), F.lit("")))).alias("items")
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return indexed_documents(index).join(hits, "key", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"), (n_hit > 0).alias("contaminated")
    )


def run_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with passages of ten words from the benchmark texts, with a digest of the items found."""
    docs, items = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return contamination(spark, docs, items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated"
    )
