"""Importance resampling equals a plain computation text by text."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from cratedig.llm.importance import resample, span_checksums

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_checksums_of_spans_of_any_length():
    draw = np.random.default_rng(1)
    data = draw.integers(0, 256, 3_000, np.uint8)
    lengths = np.array([1, 2, 3, 4, 5, 63, 64, 65, 127, 128, 129, 700, 2_000])
    starts = draw.integers(0, 1_000, len(lengths))
    want = [zlib.crc32(data[s : s + n].tobytes()) for s, n in zip(starts, lengths)]
    assert span_checksums(data, starts, lengths).tolist() == want


def plainly(texts, target, max_words, buckets, percent, min_words):
    def runs(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return words, [zlib.crc32(" ".join(words[i : i + n]).encode()) % buckets for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]

    raw, wanted = (Counter(b for t in some for b in runs(t)[1]) for some in (texts.values(), target))
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (raw.total() + buckets) / ((raw[b] + 1) * (wanted.total() + buckets))))
    rows = {}
    for i, text in texts.items():
        words, found = runs(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        drawn = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32))), None, len(words)]
    order = sorted((i for i in rows if rows[i][4] >= min_words), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(order[: len(order) * percent // 100], 1):
        rows[i][3] = rank
    return {i: tuple(r) for i, r in rows.items()}


def test_scores_and_ranks_equal_a_plain_computation(spark, docs, no_docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    texts |= {100 + i: f"{'red' if i % 3 else 'blue'} word{i % 7} ümlaut_{i} " * (1 + i % 9) for i in range(400)}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    target = ["Blue word1, blue word2", None, "", "x" * 300]
    items = spark.createDataFrame([(t,) for t in target], "text string")
    for max_words, buckets, percent in ((1, 10_000, 10), (3, 50, 60)):
        rows = resample(spark, table, items, max_words, buckets, percent, min_words=10).collect()
        assert {r.doc_id: tuple(r)[1:] for r in rows} == plainly(texts, target, max_words, buckets, percent, 10)
    assert resample(spark, no_docs, items).count() == 0
    assert resample(spark, docs, items.limit(0)).count() == docs.count()


def test_null_and_repeated_ids_are_separate_documents(spark):
    rows = [(None, "a b c"), (None, "a b c"), (1, "a b c"), (1, "a b c"), (2, None)]
    drawn = resample(spark, spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([("a",)], "text string"), percent=100, min_words=1)
    assert sorted(r["rank"] for r in drawn.collect() if r["rank"]) == [1, 2, 3, 4]
