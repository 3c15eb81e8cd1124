"""Exports read by their own headers, on lines made up for the tests, and against Python's csv module."""

import csv
import io
import os
from collections import Counter, defaultdict

import pytest

from cratedig.plans.header_exports import NAMED, export_change_log, load_exports_by_header, run_load_exports_by_header
from cratedig.schemas import COUNTRY, RELEASE_COLUMNS, RELEASE_ID, RELEASE_SCHEMA, STYLE
from cratedig.sources.tables import read_export_lines, read_releases

A_FILE = [f"{STYLE},{RELEASE_ID},more,{STYLE}", "old,1,x,new", "", '"",2,,"two', 'lines, ""quoted"""', "only"]
B_FILE = [f"{RELEASE_ID},{COUNTRY}", "1,", "3,Greece", ",Greece"]


def as_lines(spark, **files):
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_columns_follow_each_header(spark):
    got = load_exports_by_header(spark, as_lines(spark, a=A_FILE, b=B_FILE)).select(RELEASE_ID, STYLE, COUNTRY).collect()
    assert Counter(map(tuple, got)) == Counter([
        ("1", "new", None), ("2", 'two\nlines, "quoted"', None), (None, None, None), ("1", None, ""), ("3", None, "Greece"), ("", None, "Greece"),
    ])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exports_match_csv_reader(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    files = defaultdict(dict)
    for r in read_export_lines(spark, data_dir).collect():
        files[r.file_name][r.line_no] = r.line
    want = Counter()
    for lines in files.values():
        header, *records = [r for r in csv.reader(io.StringIO("\n".join(lines[i] for i in sorted(lines)), newline="")) if r]
        for record in records:
            named = dict.fromkeys(header) | {name: record[i] if i < len(record) else None for i, name in enumerate(header)}
            want[tuple(named.get(c) for c in RELEASE_COLUMNS)] += 1
    assert Counter(map(tuple, run_load_exports_by_header(spark, data_dir).collect())) == want


def test_change_log(spark):
    row = lambda **cells: tuple(cells.get(c) for c in RELEASE_COLUMNS)
    table = spark.createDataFrame(
        [row(**{RELEASE_ID: "1", STYLE: "old", COUNTRY: None}), row(**{RELEASE_ID: "2", STYLE: "x"}), row(**{RELEASE_ID: "2", STYLE: 'two\nlines, "quoted"'})],
        RELEASE_SCHEMA,
    )
    exported = load_exports_by_header(spark, as_lines(spark, a=A_FILE, b=B_FILE, c=B_FILE))
    assert sorted(map(tuple, export_change_log(spark, table, exported).collect())) == [("1", STYLE, "new"), ("3", RELEASE_ID, "3")]


def test_unchanged_releases_log_nothing(spark, sf0001):
    table = read_releases(spark, sf0001)
    names = ", ".join(f"'{c}'" for c in RELEASE_COLUMNS)
    assert export_change_log(spark, table, table.selectExpr("*", f"array({names}) AS {NAMED}")).isEmpty()
