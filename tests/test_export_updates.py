"""Exports applied cell by cell, and counts kept up to date, against plain Python and full recounts."""

import os
from collections import Counter

import pytest

from cratedig.plans import export_updates as eu
from cratedig.plans.header_exports import load_exports_by_header
from cratedig.schemas import COUNTRY, RELEASE_COLUMNS, RELEASE_ID, RELEASE_SCHEMA, STYLE
from cratedig.sources.tables import read_export_lines, read_releases
from tests.support import assert_same_rows
from tests.test_header_exports import as_lines


def applied(releases, exported):
    """The releases after one record after another, as lists of cells."""
    rows, at = [list(r) for r in releases], RELEASE_COLUMNS.index(RELEASE_ID)
    by_id = {}
    for row in rows:
        by_id.setdefault(row[at], []).append(row)
    for record in exported:
        if not record[at]:
            continue
        if record[at] not in by_id:
            rows.append(list(record))
            by_id[record[at]] = [rows[-1]]
            continue
        for row in by_id[record[at]]:
            for i, value in enumerate(record):
                if value or (value == "" and row[i] is not None):
                    row[i] = value
    return Counter(map(tuple, rows))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exports_applied_equal_plain_updates(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    exported = load_exports_by_header(spark, read_export_lines(spark, data_dir)).orderBy(eu.PLACE).select(*RELEASE_COLUMNS).collect()
    want = applied(read_releases(spark, data_dir).collect(), exported)
    updated = eu.run_apply_release_exports(spark, data_dir)
    assert Counter(map(tuple, updated.collect())) == want
    again = eu.apply_corrections(updated, eu.export_corrections(load_exports_by_header(spark, read_export_lines(spark, data_dir))))
    assert Counter(map(tuple, again.collect())) == want


def test_empty_fields_and_new_releases(spark):
    row = lambda **cells: tuple(cells.get(c) for c in RELEASE_COLUMNS)
    table = spark.createDataFrame([row(**{RELEASE_ID: "1", STYLE: None, COUNTRY: "UK"})] * 2 + [row(**{RELEASE_ID: "2"})], RELEASE_SCHEMA)
    # Two exports made up for the test; release 3 is new and in both.
    lines = as_lines(spark, a=[f"{RELEASE_ID},{STYLE}", "1,", "2,Rock", "3", "4,"], b=[f"{STYLE},{COUNTRY},{RELEASE_ID}", ",,1", ",,2", ",Peru,3", "x,y,"])
    exported = load_exports_by_header(spark, lines)
    want = applied(table.collect(), exported.orderBy(eu.PLACE).select(*RELEASE_COLUMNS).collect())
    got = eu.apply_corrections(table, eu.export_corrections(exported)).collect()
    assert Counter(map(tuple, got)) == want
    assert sorted((r[RELEASE_ID], r[STYLE], r[COUNTRY]) for r in got if r[STYLE] is not None) == [("2", "", None), ("4", "", None)]


def test_kept_counts_equal_full_counts_after_every_export(spark, sf0001, tmp_dir):
    releases = read_releases(spark, sf0001)
    assert_same_rows(eu.report_counts(releases), eu.REPORT_COUNTS_SQL, sf0001)
    exported = load_exports_by_header(spark, read_export_lines(spark, sf0001))
    early = exported.where("export_place.first_line % 2 = 0")
    for some in (early, exported, exported):
        after = eu.apply_corrections(releases, eu.export_corrections(some))
        counts = [{(r.report, r.value): r.n for r in eu.report_counts(t).collect()} for t in (releases, after)]
        want = {(*k, counts[0].get(k, 0), counts[1].get(k, 0)) for k in counts[0].keys() | counts[1].keys() if counts[0].get(k) != counts[1].get(k)}
        assert {tuple(r) for r in eu.report_changes(spark, releases, some, f"{tmp_dir}/counts").collect()} == want
        releases = eu.keep(spark, after, "releases")
    assert not want
