"""Word search over releases, against a plain search in Python."""

import json
import math
import os
from collections import defaultdict

import pytest
import regex

from cratedig.plans.search import SEARCHED_COLUMNS, open_word_index, run_search_releases, search_releases, store_word_index
from cratedig.schemas import RELEASE_COLUMNS, RELEASE_ID, RELEASE_SCHEMA
from cratedig.sources.tables import read_releases


def plain_words(text):
    return {w.lower() for w in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", text)}


def plain_search(rows, text):
    words = defaultdict(set)
    for row in rows:
        for column in SEARCHED_COLUMNS:
            cell = row[column]
            try:
                value = json.loads(cell or "")
            except ValueError:
                value = None
            parts = [e for e in value if isinstance(e, (str, int, float))] if isinstance(value, list) else [cell or ""]
            words[row[RELEASE_ID]].update(*(plain_words(str(p)) for p in parts))
    found = {}
    for word in plain_words(text):
        having = [i for i, of in words.items() if word in of]
        for i in having:
            count, score = found.get(i, (0, 0.0))
            found[i] = (count + 1, score + math.log(len(words) / len(having)))
    return found


def as_found(df):
    return {r[RELEASE_ID]: (r.words_found, r.score) for r in df.collect()}


def test_search_equals_a_plain_one(spark, sf0001):
    rows = read_releases(spark, sf0001).collect()
    want = plain_search(rows, "Zoë golden")
    got = as_found(run_search_releases(spark, sf0001))
    assert want and got.keys() == want.keys()
    assert all(got[i] == pytest.approx(want[i]) for i in want)


def test_stored_index_answers_any_search(spark, tmp_dir):
    # Made-up releases: a title per row, and credited names as an array.
    blank = dict.fromkeys(RELEASE_COLUMNS)
    rows = [
        blank | {RELEASE_ID: "1", "releases_release_title": "Night, night DRIVE"},
        blank | {RELEASE_ID: "1", "releases_release_title": "Night, night DRIVE"},
        blank | {RELEASE_ID: "2", SEARCHED_COLUMNS[1]: '["Ann","Other night"]'},
        blank | {RELEASE_ID: "3", "releases_release_title": ""},
        blank | {RELEASE_ID: "4", "releases_release_title": "[not json night"},
    ]
    path = os.path.join(tmp_dir, "index")
    store_word_index(spark.createDataFrame([tuple(r[c] for c in RELEASE_COLUMNS) for r in rows], RELEASE_SCHEMA), path)
    index = open_word_index(spark, path)
    assert index.releases == 4
    for text in ("night", "drive Night NIGHT", "annother", "ann other", "", "?!"):
        got, want = as_found(search_releases(index, text)), plain_search(rows, text)
        assert got.keys() == want.keys()
        assert all(got[i] == pytest.approx(want[i]) for i in want)


def test_search_of_an_empty_table(spark, tmp_dir):
    path = os.path.join(tmp_dir, "index")
    store_word_index(spark.createDataFrame([], RELEASE_SCHEMA), path)
    assert search_releases(open_word_index(spark, path), "night").count() == 0


def test_search_filters_reach_the_scan(spark, sf0001):
    plan = run_search_releases(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "In(word, [" in plan
