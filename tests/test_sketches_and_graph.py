"""Approximate reports against exact counts, components against a union-find."""

import json
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cratedig.operators import graph
from cratedig.operators.graph import component_labels, connected_components
from cratedig.operators.sketches import heavy_hitters
from cratedig.plans import sketch_reports as sk
from cratedig.plans.duck_sql import id_list
from tests.support import duck_rows, low_skew_limits


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_artists_per_year(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    exact = dict(duck_rows(
        "SELECT year, count(DISTINCT aid) FROM (SELECT substring(releases_release_released, 1, 4) AS year, "
        f"unnest({id_list('artists_artist_id')}) AS aid FROM releases) WHERE aid <> '' GROUP BY 1", data_dir))
    got = {r.year: r.est_artists for r in sk.run_approx_distinct_artists_per_year(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for year, c in exact.items():
        if c <= 100:
            assert got[year] == c
        else:
            assert abs(got[year] - c) <= 0.05 * c


@pytest.mark.parametrize("error", [0.001, 0.02])
def test_approx_top_artist_names_laws(spark, sf001, error):
    exact = dict(duck_rows(
        "SELECT artists_artist_name, count(DISTINCT releases_release_id) FROM releases "
        "WHERE artists_artist_name <> '' GROUP BY 1", sf001))
    total = sum(exact.values())
    from cratedig.sources.tables import read_releases

    got = {r[0]: r[1] for r in sk.approx_top_artist_names(read_releases(spark, sf001), 20, error).collect()}
    assert len(got) <= 20
    for name, est in got.items():
        assert exact[name] <= est <= exact[name] + error * total
    kth = sorted(exact.values(), reverse=True)[19]
    for name, c in exact.items():
        if c > kth + error * total:
            assert name in got


def _ids(cell):
    if cell is None:
        return []
    text = cell
    if re.match(r"^[ \t\n\r]*\[", cell):
        try:
            arr = json.loads(cell)
            if isinstance(arr, list) and arr:
                text = ",".join("None" if e is None else (e if isinstance(e, str) else json.dumps(e)) for e in arr)
        except ValueError:
            pass
    out = []
    for part in text.split(","):
        t = part.strip(" ")
        if part != "" and re.fullmatch(r"[0-9]+", t) and int(t) < 2**63:
            out.append(int(t))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_components_match_union_find(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = duck_rows(
        "SELECT artists_artist_id, artist_groups_name_id, artist_members_name_id, artist_aliases_name_id FROM artists",
        data_dir)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for own_cell, *lists in rows:
        own = _ids(own_cell)
        own = own[0] if own and own_cell.strip(" ").isdigit() else None
        if own is not None:
            find(own)
        for cell in lists:
            for other in _ids(cell):
                find(other)
                if own is not None:
                    a, b = find(own), find(other)
                    if a != b:
                        parent[max(a, b)] = min(a, b)
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.artist_id: (r.component, r.component_size) for r in sk.run_artist_group_components(spark, data_dir).collect()}
    assert got == want
    assert max(size for _, size in want.values()) > 2


def test_heavy_hitter_laws_over_many_tasks(spark):
    # One hot value holds a third of all rows; the rest follow a long tail.
    values = ["hot"] * 600 + [f"v{i % 97}" for i in range(900)] + [f"rare{i}" for i in range(300)]
    exact = Counter(values)
    items = spark.createDataFrame([(v,) for v in values], "name string").repartition(5)
    error = 0.05
    got = {r.name: r.est_cnt for r in heavy_hitters(items, "name", 20, error).collect()}
    assert heavy_hitters(items.limit(0), "name", 20, error).count() == 0
    n = len(values)
    assert len(got) <= 20
    for name, est in got.items():
        assert exact[name] <= est <= exact[name] + error * n
    for name, c in exact.items():
        if c > error * n:
            assert name in got
    assert "hot" in got


@pytest.mark.parametrize(
    "edges,nodes,want",
    [
        ([], [5], {5: (5, 1)}),
        ([(2, 1)], [1, 2], {1: (1, 2), 2: (1, 2)}),
        ([(1, 2), (1, 3), (1, 4)], [1, 2, 3, 4, 9], {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 9: (9, 1)}),
        ([(4, 3), (3, 2), (2, 1), (6, 6)], [6], {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 6: (6, 1)}),
    ],
    ids=["isolated", "one_edge", "star_already", "path_and_loop"],
)
def test_components_of_small_graphs(spark, edges, nodes, want):
    e = spark.createDataFrame(edges, "a bigint, b bigint")
    all_nodes = spark.createDataFrame([(n,) for n in nodes] + [(x,) for pair in edges for x in pair], "node bigint")
    got = {r.node: (r.component, r.component_size) for r in connected_components(all_nodes, e).collect()}
    assert got == want


@pytest.mark.parametrize("hub", [0, 100_000], ids=["smallest", "largest"])
def test_a_hub_is_split_over_tasks(spark, hub):
    edges = spark.range(1, 4_001).select(F.greatest("id", F.lit(hub)).alias("node"), F.least("id", F.lit(hub)).alias("other"))
    with low_skew_limits(spark):
        step = (graph._small_star if hub else graph._large_star)(edges)
        step.collect()
        plan = step._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin(skew=true)" in plan
    links = edges.select(F.col("node").alias("a"), F.col("other").alias("b"))
    assert component_labels(links).where(F.col("component") == min(hub, 1)).count() == 4_001
