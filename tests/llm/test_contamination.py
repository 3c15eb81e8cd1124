"""Benchmark passages found through the index equal a plain search of every text."""

import random
import re

import pytest

from cratedig.llm import contamination as c

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def windows(items, window):
    for i, text in items:
        found = words(text)
        for k in range(max(len(found) - window, 0) + 1):
            if found:
                yield "" if i is None else str(i), found[k : k + window]


def plainly(text, items, window):
    doc, hit, seen = words(text), set(), set()
    for i, wanted in windows(items, window):
        for k in range(len(doc) - len(wanted) + 1):
            if doc[k : k + len(wanted)] == wanted:
                hit |= set(range(k, k + len(wanted)))
                seen.add(i)
    return len(doc), len(hit), sorted(seen), bool(hit)


@pytest.fixture()
def tables(spark, docs):
    """Few different words, so that windows also meet by chance; documents hold pieces of the items."""
    draw = random.Random(4)
    items = [(i, " ".join(draw.choices("abcdef", k=draw.choice([1, 2, 3, 12, 30])))) for i in range(25)]
    items += [(50, None), (51, "... !"), (None, "Ünique, phrase"), (7, "ab ab ab ab ab ab"), (8, "x" * 3000)]
    texts = {r.doc_id: r.text for r in docs.collect()}
    for i in range(100, 300):
        piece = words(draw.choice(items)[1])
        texts[i] = ", ".join([*draw.choices("abcdefg", k=draw.randint(0, 30)), *piece[draw.randint(0, 3) :], *["AB"] * draw.choice([0, 0, 9])])
    return texts, items, spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3), spark.createDataFrame(items, "item_id long, text string")


def test_hits_equal_a_plain_search(spark, tables, no_docs, monkeypatch):
    texts, items, docs, table = tables
    want = {i: plainly(t, items, 4) for i, t in texts.items()}
    for candidates, portion in ((1_000_000, 1_000_000), (7, 300)):
        monkeypatch.setattr(c, "CANDIDATES", candidates)
        monkeypatch.setattr(c, "PORTION_WORDS", portion)
        assert {r.doc_id: tuple(r)[1:] for r in c.contamination(spark, docs, table, 4).collect()} == want
    assert c.contamination(spark, no_docs, table).count() == 0
    assert not c.contamination(spark, docs, table.limit(0)).where("contaminated or n_hit > 0").count()


def test_close_matches_equal_a_plain_search(spark, tables):
    texts, items, docs, table = tables
    window, span = 4, 6
    want = set()
    for i, text in texts.items():
        doc = words(text)
        for item, wanted in windows(items, window):
            want |= {(i, item, k) for s in range(len(doc)) if {*wanted} <= {*doc[s : s + span]} for k in range(s, s + 1) if doc[s] in wanted}
    found = c.close_matches(spark, c.build_index(spark, docs), table, window, span).collect()
    covered = {(r.doc_id, "" if r.item_id is None else str(r.item_id), k) for r in found for k in range(r.first_word, r.last_word + 1)}
    assert want <= covered and {x[:2] for x in want} == {x[:2] for x in covered}


def test_null_and_repeated_ids_are_separate_documents(spark):
    rows = [(None, "one two"), (None, "three"), (1, "one two"), (1, "one two one")]
    found = c.contamination(spark, spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([("q", "one two")], "item_id string, text string"))
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit, *r["items"]) for r in found.collect()) == [(0, 1, 0), (0, 2, 2, "q"), (1, 2, 2, "q"), (1, 3, 2, "q")]
