"""Truth tables for the multi-valued cell expressions."""

import pytest
from pyspark.sql import functions as F

from cratedig.functions import multivalue as mv

# cell, matches 'Metal', element count
MATCH_CASES = [
    (None, False, 0),
    ("", False, 0),
    ("Metal", True, 0),
    ("heavy METAL", True, 0),
    ('["Metal","Punk"]', True, 2),
    ('["Heavy Metal"]', False, 1),
    ('["metal"]', False, 1),
    ('["Punk",null]', False, 2),
    ('["","3:45"]', False, 2),
    ("[]", False, 0),
    ('[["Metal"]]', False, 1),
    ("['Heavy Metal']", True, 0),
    ('["Metal"', True, 0),
    ('["Punk"] metal', True, 0),
    ('{"s":"Metal"}', True, 0),
    ('["Metal"]]', True, 0),
    ('["Metal"] ["Punk"]', True, 0),
    (' ["Metal"] ', True, 1),
    ("[NaN]", False, 0),
    ('["a",]', False, 0),
]

# cell, ids
ID_CASES = [
    (None, None),
    ("12", ["12"]),
    ('"12"', ['"12"']),
    ("[12, 34]", ["12", "34"]),
    ('["12","12"]', ["12", "12"]),
    ("12, 34", ["12", " 34"]),
    ('["1,2"]', ["1", "2"]),
    ('["12",null]', ["12", "None"]),
    ("[]", ["[]"]),
    ("", [""]),
    ("[7]", ["7"]),
]

# cell, single values
VALUE_CASES = [
    (None, []),
    ("", []),
    ("Rock", ["Rock"]),
    ('["Rock","Pop"]', ["Rock", "Pop"]),
    ('["Rock","",null,1,true,["x"]]', ["Rock", "1"]),
    ("['Heavy Metal']", ["['Heavy Metal']"]),
    ('["Metal","Punk"', ['["Metal","Punk"']),
]


def test_matches_and_counts(spark):
    df = spark.createDataFrame([(c,) for c, _, _ in MATCH_CASES], "c string")
    got = df.select(
        "c", mv.matches_target("c", "Metal").alias("m"), mv.element_count("c").alias("n")
    ).collect()
    for row, (cell, want_m, want_n) in zip(got, MATCH_CASES):
        assert row.c == cell
        assert (row.m, row.n) == (want_m, want_n), cell


def test_country_laws(spark):
    cells = ["Greece & Cyprus", "greece", " Greece", "GREECE", '["greece"]', '["Greece","Cyprus"]', "Ελλάδα"]
    want = [True, True, True, True, False, True, False]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r.m for r in df.select(mv.matches_target("c", "Greece").alias("m")).collect()]
    assert got == want


def test_null_target_rejected():
    with pytest.raises(ValueError):
        mv.matches_target("c", None)


def test_id_lists(spark):
    df = spark.createDataFrame([(c,) for c, _ in ID_CASES], "c string")
    got = df.select(mv.id_list("c").alias("ids")).collect()
    for row, (cell, want) in zip(got, ID_CASES):
        assert row.ids == want, cell


def test_value_lists(spark):
    df = spark.createDataFrame([(c,) for c, _ in VALUE_CASES], "c string")
    got = df.select(mv.value_list("c").alias("v")).collect()
    for row, (cell, want) in zip(got, VALUE_CASES):
        assert row.v == want, cell


def test_broken_array_detection(spark):
    cells = ["['a']", '["a"', '["a"] x', ' ["a"]', "Rock", None, "[1,2]", "  [oops"]
    want = [True, True, True, False, False, False, False, True]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r.b for r in df.select(mv.looks_like_broken_array("c").alias("b")).collect()]
    assert got == want


def test_expressions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("[1]",)], "c string")
    plan = df.select(mv.matches_target("c", "1"), mv.id_list("c"))._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan
    assert F is not None
