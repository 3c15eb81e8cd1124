"""Near-duplicate texts and vectors equal brute force over all pairs."""

import random

import numpy as np
from pyspark.sql import functions as F

from cratedig.llm import near_text, near_vectors
from cratedig.llm.near_text import near_duplicates
from cratedig.operators.graph import component_labels
from tests.support import low_skew_limits


def smallest_reachable(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (12, 11), (12, 11), (3, 200), (None, 5)]
    got = {r.node: r.component for r in component_labels(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [x for x in links if None not in x and x[0] != x[1]]
    assert got == smallest_reachable({i for x in real for i in x}, real)
    assert component_labels(spark.createDataFrame([], "a long, b long")).count() == 0


def test_text_groups_equal_brute_force(spark, docs, no_docs):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [r.text for r in docs.orderBy("doc_id").collect()]
    for _ in range(6):  # groups of copies with up to a dozen changed words, around the threshold
        base = draw.choices(words, k=120)
        for _ in range(25):
            copy = list(base)
            for i in draw.sample(range(120), draw.randint(0, 12)):
                copy[i] = draw.choice(words)
            texts.append(" ".join(copy))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = {}
    for i, text in enumerate(texts):
        seq = (text or "").encode().lower().split()
        sets[i] = {tuple(seq[k : k + 5]) for k in range(max(len(seq) - 5, 0) + 1)} if seq else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = smallest_reachable(sets, linked)
    rows = near_duplicates(spark, table).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {i: (len(sets[i]), want[i], want[i] == i) for i in sets}
    assert near_duplicates(spark, no_docs).count() == 0


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CELL_VECTORS", 60)
    monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", 50)
    draw = np.random.default_rng(5)
    bases = draw.normal(size=(30, 8))
    vectors = [(b + draw.normal(scale=s, size=8)).tolist() for b in bases for s in (0, 0.05, 0.1, 0.2, 0.3, 0.3)] + [(2 * bases[0]).tolist()] * 3
    odd = [None, [], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [1.0, 2.0]]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    want = smallest_reachable(range(len(vectors) + len(odd)), [(int(a), int(b)) for a, b in np.argwhere(near) if a < b])
    links = [*(near.sum(axis=1) - 1), *[0] * len(odd)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_duplicate_vectors(spark, table).collect()}
    assert got == {i: (int(links[i]), want[i], want[i] == i) for i in want}
    assert near_vectors.near_duplicate_vectors(spark, table.limit(0)).count() == 0


def test_vectors_of_every_length_are_linked(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CELL_VECTORS", 20)
    draw = np.random.default_rng(6)
    vectors = [v.tolist() for width, n in ((8, 50), (5, 30), (3, 4)) for v in draw.normal(size=(n, width))]
    table = spark.createDataFrame(list(enumerate(vectors + [[2 * x for x in v] for v in vectors])), "vec_id long, embedding array<double>")
    unit = [np.array(v) / np.linalg.norm(v) for v in vectors * 2]
    want = {i: sum(len(a) == len(b) and a @ b >= 0.95 for b in unit) - 1 for i, a in enumerate(unit)}
    assert {r.vec_id: r.n_links for r in near_vectors.near_duplicate_vectors(spark, table).collect()} == want


def test_scaled_copies_as_pivots_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CELL_VECTORS", 10)
    draw = np.random.default_rng(7)
    base = draw.normal(size=8)
    table = spark.createDataFrame([(i, (base * x).tolist()) for i, x in enumerate(draw.uniform(1, 9, 200))], "vec_id long, embedding array<double>")
    assert {r.n_links for r in near_vectors.near_duplicate_vectors(spark, table).collect()} == {199}


def test_a_band_of_a_third_of_all_texts_is_split_over_tasks(spark):
    centres = spark.range(100).select(F.col("id").alias("band"), F.col("id").alias("centre")).groupBy("band").agg(F.min("centre").alias("centre"))
    members = spark.range(20_000).select("id", F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") % 100).alias("band"))
    with low_skew_limits(spark):
        joined = near_text._with_centres(members, centres)
        joined.collect()
        assert "SortMergeJoin(skew=true)" in joined._jdf.queryExecution().executedPlan().toString()
