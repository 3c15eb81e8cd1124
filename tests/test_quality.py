"""Quality jobs: deduplication, conflicts, validation and parsing, checked by SQL or brute force."""

import calendar
import json
import os
import re
from collections import Counter

import pytest

from cratedig.plans import quality as q
from cratedig.schemas import RELEASE_COLUMNS
from cratedig.sources.tables import read_releases
from tests.support import as_multiset, assert_same_rows, duck_rows

CASES = [
    (q.run_distinct_releases, q.DISTINCT_RELEASES_SQL),
    (q.run_distinct_artists, q.DISTINCT_ARTISTS_SQL),
    (q.run_release_id_conflicts, q.RELEASE_ID_CONFLICTS_SQL),
    (q.run_malformed_multivalue_cells, q.MALFORMED_MULTIVALUE_CELLS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, run, sql, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(run(spark, data_dir), sql, data_dir)


def test_distinct_is_idempotent(spark, sf001):
    once = q.distinct_rows(read_releases(spark, sf001))
    assert once.count() == q.distinct_rows(once).count()
    assert once.count() < read_releases(spark, sf001).count()


def _date_parts(text):
    if text is None:
        return (None, None, None)
    m = re.fullmatch(r"([0-9]{4})(?:([-/])([0-9]{2})\2([0-9]{2}))?", text.strip(" \t\r\n"))
    if not m:
        return (None, None, None)
    y = int(m.group(1)) or None
    mo = int(m.group(3)) if m.group(3) else None
    mo = mo if (y and mo and 1 <= mo <= 12) else None
    d = int(m.group(4)) if m.group(4) else None
    d = d if (mo and d and 1 <= d <= calendar.monthrange(y, mo)[1]) else None
    return (y, mo, d)


def test_date_parts_hand_cases(spark):
    cells = ["1999-03-01", " 1999 ", "2000-02-29", "1900-02-29", "2001-13-01", "2001-00-00", "1999/12/31",
             "0000-01-01", "199", "Unknown", "", None, "1999-1-01", "1999-04-31", "1999/04-01"]
    df = spark.createDataFrame([(str(i), c) for i, c in enumerate(cells)], "releases_release_id string, releases_release_released string")
    got = [(r.year, r.month, r.day) for r in q.release_date_parts(df).orderBy(q.F.col("releases_release_id").cast("int")).collect()]
    assert got == [_date_parts(c) for c in cells]
    assert got[0] == (1999, 3, 1) and got[3] == (1900, 2, None) and got[7] == (None, None, None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_date_parts_brute_force(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    want = Counter((rid, t) + _date_parts(t) for rid, t in duck_rows(
        "SELECT releases_release_id, releases_release_released FROM releases", data_dir))
    got = Counter(tuple(r) for r in q.run_release_date_parts(spark, data_dir).collect())
    assert got == want


def _strict_array(cell):
    if cell is None or not re.match(r"^[ \t\n\r]*\[", cell):
        return None
    try:
        v = json.loads(cell, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    return v if isinstance(v, list) else None


def _durations(cell):
    arr = _strict_array(cell)
    if arr is None:
        return (0, 0, 0)
    timed, total = 0, 0
    for e in arr:
        if not isinstance(e, str):
            continue
        t = e.strip(" ")
        m = re.fullmatch(r"([0-9]+):([0-5][0-9])", t) or re.fullmatch(r"([0-9]+):([0-5][0-9]):([0-5][0-9])", t)
        if m:
            parts = [int(x) for x in m.groups()]
            secs = parts[0] * 60 + parts[1] if len(parts) == 2 else parts[0] * 3600 + parts[1] * 60 + parts[2]
            timed += 1
            total += secs
    return (len(arr), timed, total)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_durations_brute_force(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    want = Counter((rid,) + _durations(c) for rid, c in duck_rows(
        "SELECT releases_release_id, tracklist_track_duration FROM releases", data_dir))
    got = Counter(tuple(r) for r in q.run_release_durations(spark, data_dir).collect())
    assert got == want


def _reason(row):
    rid, status, released = row["releases_release_id"], row["releases_release_status"], row["releases_release_released"]
    if rid is None or not re.fullmatch(r"[0-9]+", rid):
        return "bad_id"
    if status is not None and status not in q.STATUSES:
        return "bad_status"
    for c in q.ARRAY_COLUMNS:
        v = row[c]
        if v is not None and re.match(r"^\s*\[", v) and _strict_array(v) is None:
            return "bad_array"
    ids, names = _strict_array(row["artists_artist_id"]), _strict_array(row["artists_artist_name"])
    if ids is not None and names is not None and len(ids) != len(names):
        return "credit_mismatch"
    if released not in (None, "") and not re.fullmatch(r"[0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2}", released):
        return "bad_date"
    return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validation_brute_force(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    cols = ["releases_release_id", "releases_release_status", "releases_release_released"] + q.ARRAY_COLUMNS
    rows = duck_rows(f"SELECT {', '.join(cols)} FROM releases", data_dir)
    want = Counter((r[0], _reason(dict(zip(cols, r)))) for r in rows)
    got = Counter(tuple(r) for r in q.run_release_validation(spark, data_dir).collect())
    assert got == want
    assert len({reason for _, reason in want}) >= 3
    assert RELEASE_COLUMNS


def test_validation_tables_hold_every_row_once(spark, data_root, tmp_dir):
    releases = read_releases(spark, os.path.join(data_root, "odd"))
    path = os.path.join(tmp_dir, "validated")
    q.split_valid(spark, releases, path)
    clean, quarantine = q.read_clean(spark, path), q.read_quarantine(spark, path)
    assert clean.columns == RELEASE_COLUMNS
    assert quarantine.where("reason IS NULL").count() == 0
    expected = Counter(
        (tuple(r[:-1]), r[-1]) for r in q.validate_releases(releases).select(*RELEASE_COLUMNS, "reason").collect()
    )
    got = Counter((tuple(r), None) for r in clean.collect()) + Counter(
        (tuple(r[:-1]), r[-1]) for r in quarantine.collect()
    )
    assert got == expected
    assert as_multiset(clean.unionByName(quarantine.drop("reason")).collect()) == as_multiset(releases.collect())
    with pytest.raises(Exception, match="already exists"):
        q.split_valid(spark, releases, path)  # earlier output is never replaced
