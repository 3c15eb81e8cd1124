"""Collocations equal a plain count of all phrases."""

import random
import re
from collections import Counter

from cratedig.llm.phrases import collocations, compact_paths


def plainly(rows, min_count, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    frequent = {p: f for p, f in counts.items() if f >= min_count and len(p) > 2}
    covered = Counter()
    for (lang, *words), f in frequent.items():
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                covered[lang, *words[i : i + n]] = max(f, covered[lang, *words[i : i + n]])
    ranked = {}
    for (lang, *words), a in frequent.items():
        if 100 * covered[lang, *words] < 80 * a:
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k in range(1, len(words)) for l, r in [(counts[lang, *words[:k]], counts[lang, *words[k:]])])
            ranked.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return {
        (lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, some in ranked.items() for rank, (score, a, phrase, l, r) in enumerate(sorted(some)[:top], 1)
    }


def test_phrases_equal_a_plain_count(spark, docs, no_docs):
    draw = random.Random(8)
    rows = [(r.lang, r.text) for r in docs.collect()]
    for i in range(400):
        words = draw.choices(["the", "Old", "sea", "ÉTÉ", "new\tyork", "über", "a\x0bb", "ok ok ok ok ok", f"rare{i}"], [5, 4, 3, 2, 2, 1, 1, 1, 2], k=draw.randint(0, 40))
        rows.append((draw.choice(["en", "en", "fr", None, ""]), draw.choice([" ", "  ", ". ", "\n"]).join(words) + draw.choice(["", " once upon a time there was a fox!"])))
    table = spark.createDataFrame(rows, "lang string, text string").repartition(4)
    for min_count, top in ((5, 2_000), (20, 7)):
        got = collocations(spark, table, min_count, top).collect()
        assert {tuple(r)[:8] for r in got} == plainly(rows, min_count, top) and len(got) > 20
        assert all(r.phrase in r.passage for r in got if r.passage)
    assert collocations(spark, no_docs).count() == 0


def test_paths_of_phrases_become_passages(spark):
    runs = lambda text: [" ".join(text.split()[i : i + 4]) for i in range(len(text.split()) - 3)]
    line, circle = " ".join(f"w{i}" for i in range(40)), "a b c d e f a b c"
    fork = ["one two three four", "two three four five", "two three four six"]
    texts = {*runs(line), *runs(circle), *fork, "ok ok ok ok"}
    edges = spark.createDataFrame([("en", t) for t in texts] + [("fr", "w1 w2 w3 w4")], "lang string, phrase string")
    got = {(r.lang, r.phrase): r.passage for r in compact_paths(spark, edges).collect()}
    want = {("en", t): t for t in texts} | {("en", t): line for t in runs(line)} | {("fr", "w1 w2 w3 w4"): "w1 w2 w3 w4"}
    assert got == want
