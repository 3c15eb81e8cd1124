"""Catalogue reports against independent DuckDB SQL, plus brute-force checks where SQL is awkward."""

import json
import os
import re
from collections import Counter

import pytest

from cratedig.plans import catalogue as cat
from cratedig.sources.tables import read_artists, read_releases
from tests.support import assert_same_rows, duck_rows

CASES = [
    (cat.run_releases_with_style, cat.RELEASES_WITH_METAL_SQL),
    (cat.run_releases_by_artist_name, cat.RELEASES_BY_VARIOUS_SQL),
    (cat.run_releases_in_country, cat.RELEASES_IN_GREECE_SQL),
    (cat.run_release_track_counts, cat.RELEASE_TRACK_COUNTS_SQL),
    (cat.run_release_artist_credits, cat.RELEASE_ARTIST_CREDITS_SQL),
    (cat.run_artist_group_memberships, cat.ARTIST_GROUP_MEMBERSHIPS_SQL),
    (cat.run_release_artist_pairs, cat.RELEASE_ARTIST_PAIRS_SQL),
    (cat.run_artist_release_counts, cat.ARTIST_RELEASE_COUNTS_SQL),
    (cat.run_label_release_counts, cat.LABEL_RELEASE_COUNTS_SQL),
    (cat.run_label_artist_counts, cat.LABEL_ARTIST_COUNTS_SQL),
    (cat.run_release_master_versions, cat.RELEASE_MASTER_VERSIONS_SQL),
    (cat.run_extraartist_role_counts, cat.EXTRAARTIST_ROLE_COUNTS_SQL),
    (cat.run_genre_value_counts, cat.GENRE_VALUE_COUNTS_SQL),
    (cat.run_style_value_counts, cat.STYLE_VALUE_COUNTS_SQL),
    (cat.run_company_role_counts, cat.COMPANY_ROLE_COUNTS_SQL),
    (cat.run_normalized_country_counts, cat.NORMALIZED_COUNTRY_COUNTS_SQL),
    (cat.run_style_cooccurrence, cat.STYLE_COOCCURRENCE_SQL),
    (cat.run_artist_collaborations, cat.ARTIST_COLLABORATIONS_SQL),
    (cat.run_style_counts_by_year, cat.STYLE_COUNTS_BY_YEAR_SQL),
    (cat.run_style_match_per_year, cat.METAL_PER_YEAR_SQL),
    (cat.run_releases_per_country, cat.RELEASES_PER_COUNTRY_SQL),
    (cat.run_artist_year_activity, cat.ARTIST_YEAR_ACTIVITY_SQL),
    (cat.run_top_artist_per_country, cat.TOP_ARTIST_PER_COUNTRY_SQL),
    (cat.run_dangling_artist_credits, cat.DANGLING_ARTIST_CREDITS_SQL),
    (cat.run_artists_without_releases, cat.ARTISTS_WITHOUT_RELEASES_SQL),
    (cat.run_longest_releases, cat.LONGEST_RELEASES_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, run, sql, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(run(spark, data_dir), sql, data_dir, ordered="ORDER BY" in sql and "OVER" not in sql)


def _strict_array(cell):
    if cell is None or not re.match(r"^[ \t\n\r]*\[", cell):
        return None
    try:
        value = json.loads(cell, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    return value if isinstance(value, list) else None


def _text(e):
    if e is None:
        return None
    if isinstance(e, str):
        return e
    return json.dumps(e)


def _trim(s):
    return None if s is None else s.strip()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_credited_name_mismatches_brute_force(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rel = duck_rows("SELECT releases_release_id, artists_artist_id, artists_artist_name FROM releases", data_dir)
    art = duck_rows("SELECT artists_artist_id, artists_artist_name FROM artists", data_dir)
    by_id = {}
    for aid, name in art:
        by_id.setdefault(aid, []).append(name)
    want = Counter()
    for rid, ids_cell, names_cell in rel:
        ids, names = _strict_array(ids_cell), _strict_array(names_cell)
        if ids is not None and names is not None and len(ids) == len(names):
            credits = [(i + 1, _text(a), _text(n)) for i, (a, n) in enumerate(zip(ids, names))]
        elif ids_cell is not None and re.fullmatch(r"[0-9]+", ids_cell) and names is None:
            credits = [(1, ids_cell, names_cell)]
        else:
            credits = []
        for pos, aid, cname in credits:
            for aname in by_id.get(aid, []):
                if _trim(cname) != _trim(aname):
                    want[(rid, pos, aid, cname, aname)] += 1
    got = Counter(tuple(r) for r in cat.run_credited_name_mismatches(spark, data_dir).collect())
    assert got == want
    assert sum(want.values()) > 0


def test_style_pairs_on_hand_rows(spark):
    df = spark.createDataFrame(
        [("1", '["Rock","Pop","Rock"]'), ("1", '["Pop","Rock"]'), ("2", '["b","a","c"]'), ("3", "Rock"), ("4", None)],
        "releases_release_id string, release_styles_style string",
    )
    got = sorted(tuple(r) for r in cat.style_cooccurrence(df).collect())
    assert got == [("Pop", "Rock", 1), ("a", "b", 1), ("a", "c", 1), ("b", "c", 1)]


def test_top_artist_per_country_tie_breaks_on_name(spark):
    rel = spark.createDataFrame(
        [("1", "[1,2]", "X"), ("2", "3", "X"), ("3", "1", "Y")],
        "releases_release_id string, artists_artist_id string, releases_release_country string",
    )
    art = spark.createDataFrame([("1", "Zed"), ("2", "Amy"), ("3", "Amy"), ("1", "")],
                                "artists_artist_id string, artists_artist_name string")
    got = sorted(tuple(r) for r in cat.top_artist_per_country(rel, art).collect())
    assert got == [("X", "Amy", 2), ("Y", "Zed", 1)]


def test_readers_keep_declared_order(spark, sf001):
    assert len(read_releases(spark, sf001).columns) == 50
    assert len(read_artists(spark, sf001).columns) == 13


def _hand_made_releases(spark):
    """Hand-made releases for the label, master and role reports, odd cells included."""
    from pyspark.sql import functions as F

    from cratedig.schemas import RELEASE_COLUMNS

    cols = ["releases_release_id", "artists_artist_id", "release_labels_label_id", "releases_release_master_id",
            "releases_release_master_id_is_main_release", "extraartists_artist_role"]
    rows = [
        ("1", "[10,20]", "[1,2]", "100", "true", '["Producer, Vocals","Mixed By"]'),
        ("1", "[10,20]", "[1,2]", "100", "true", '["Producer, Vocals","Mixed By"]'),
        ("2", "10", "1", "100", "false", "Drums , "),
        ("3", None, "[1]", "200", "false", None),
        ("4", '["",30]', "", "", "true", '["", "Producer"]'),
        ("5", "40", None, None, None, "[]"),
        ("6", "[]", "[3]", "300", "TRUE", "Mixed By,,Mixed By"),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    return df.select(*[F.col(c) if c in cols else F.lit(None).cast("string").alias(c) for c in RELEASE_COLUMNS])


def test_label_master_and_role_reports_by_hand(spark):
    rel = _hand_made_releases(spark)
    labels = sorted(tuple(r) for r in cat.label_artist_counts(rel).collect())
    assert labels == [("1", 2, 3), ("2", 2, 1), ("3", 1, 1)]
    masters = sorted(tuple(r) for r in cat.release_master_versions(rel).collect())
    assert masters == [("100", 2, 1), ("200", 1, 0), ("300", 1, 0)]
    roles = sorted(tuple(r) for r in cat.extraartist_role_counts(rel).collect())
    assert roles == [("Drums", 1), ("Mixed By", 2), ("Producer", 2), ("Vocals", 1)]
