"""Reports over paired cells, on small rows made up for the tests."""

import os

import pytest

from cratedig.plans import side_by_side as sbs
from cratedig.plans.catalogue_views import catalogue_sql
from cratedig.schemas import ARTIST_COLUMNS, RELEASE_COLUMNS, RELEASE_ID, RELEASE_SCHEMA
from cratedig.sources.tables import read_artists, read_releases


def releases(spark, *rows):
    return spark.createDataFrame([tuple(r.get(c) for c in RELEASE_COLUMNS) for r in rows], RELEASE_SCHEMA)


def test_tracks_take_the_longest_list(spark):
    cells = lambda i, p, t, d: {RELEASE_ID: i, sbs.POSITIONS: p, sbs.TRACK_TITLES: t, sbs.DURATIONS: d}
    table = releases(
        spark, cells("1", '["A1","A2"]', '["x",""]', '["3:45",null,1.10]'), cells("2", "[]", None, ""), cells("3", None, "One, Two", "3:45"),
        cells("3", None, "One, Two", "3:45"),
    )
    assert sorted(map(tuple, sbs.release_tracks(table).collect()), key=str) == [
        ("1", 1, "A1", "x", "3:45"), ("1", 2, "A2", "", None), ("1", 3, None, None, "1.10"),
        ("3", 1, None, "One, Two", "3:45"), ("3", 1, None, "One, Two", "3:45"),
    ]


def test_discographies_split_roles(spark):
    cells = lambda i, main, extra, role: {RELEASE_ID: i, sbs.ARTIST_ID: main, sbs.EXTRA_ID: extra, sbs.EXTRA_ROLE: role}
    table = releases(
        spark, cells("1", "[7,8]", "[7,9,null]", '["Mix, Vocals ,",null,"x"]'), cells("2", "7", "12", "Producer"), cells("2", "7", "12", None),
        cells("3", "", "[1,2]", '["short"]'), cells("4", None, "1,2", "Mix"), cells("5", None, "12", "[]"),
    )
    assert sorted(map(tuple, sbs.artist_discographies(table).collect()), key=str) == sorted([
        ("7", "1", None), ("8", "1", None), ("7", "1", "Mix"), ("7", "1", "Vocals"), ("9", "1", ""),
        ("7", "2", None), ("12", "2", "Producer"), ("12", "2", ""),
    ], key=str)


def test_catalogue_numbers_fold_case_and_signs(spark):
    cells = lambda i, label, catno: {RELEASE_ID: i, sbs.LABEL_ID: label, sbs.LABEL_CATNO: catno}
    table = releases(
        spark, cells("1", "5", "RAKO-12"), cells("2", "[5,6]", '["rako 12","none"]'), cells("2", "5", "RAKO12"), cells("3", "6", "None"),
        cells("4", "5", '["RAKO-12"]'), cells("5", None, "RAKO12"), cells("6", "8", "- "), cells("7", "8", "-"),
    )
    assert [tuple(r) for r in sbs.shared_catalogue_numbers(table).collect()] == [("5", "rako12", 2)]


def test_format_items_add_up(spark):
    cells = lambda i, name, quantity: {RELEASE_ID: i, sbs.FORMAT: name, sbs.FORMAT_QTY: quantity}
    table = releases(
        spark, cells("1", '["CD","Vinyl","CD",true]', '[2," 3 ",4,9]'), cells("1", '["CD","Vinyl","CD",true]', '[2," 3 ",4,9]'),
        cells("2", "CD", "1000000000"), cells("3", "Vinyl", None), cells("4", None, "3"), cells("5", "CD", "1\n"), cells("1", "CD", "5"),
    )
    assert {tuple(r) for r in sbs.format_item_totals(table).collect()} == {("CD", 11, 3), ("Vinyl", 3, 2)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_catalogue_views(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    n = read_releases(spark, data_dir).count()
    sizes = {r.view_name: r.row_count for r in catalogue_sql(spark, data_dir, k=n // 2).collect()}
    assert sizes["releases"] == n and sizes["sampled_releases"] == n // 2
    assert sizes["sampled_artists"] <= sizes["artists"] == read_artists(spark, data_dir).count()
    assert spark.sql("SELECT * FROM sampled_artists").columns == ARTIST_COLUMNS
