"""Helpers that compare a Spark result with independent SQL run in DuckDB."""

from __future__ import annotations

import math
import os
from collections import Counter
from contextlib import contextmanager

import duckdb

TABLES = ("releases", "artists", "dump_lines")


def duck_rows(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if hasattr(value, "as_integer_ratio") and not isinstance(value, (int, bool)):
        return round(float(value), 6)
    return value


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(df, sql: str, data_dir: str, ordered: bool = False) -> None:
    got = [tuple(r) for r in df.collect()]
    want = duck_rows(sql, data_dir)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in want]
    else:
        g, w = as_multiset(got), as_multiset(want)
        assert g == w, f"only in spark: {list((g - w).items())[:5]} only in sql: {list((w - g).items())[:5]}"


@contextmanager
def low_skew_limits(spark):
    """No broadcast joins, and partitions of a few kilobytes count as skewed."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    previous = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def shuffled_rows(node):
    """Rows that each shuffle of an executed plan has written."""
    kind = node.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return shuffled_rows(node.executedPlan())
    if kind.endswith("QueryStageExec"):
        return shuffled_rows(node.plan())
    own = [node.metrics().apply("shuffleRecordsWritten").value()] if kind == "ShuffleExchangeExec" else []
    children = node.children()
    return own + [n for i in range(children.size()) for n in shuffled_rows(children.apply(i))]
