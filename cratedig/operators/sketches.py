"""Bounded-memory summaries: distinct counts and heavy hitters.

* Distinct counts use Spark's HyperLogLog sketches (Apache DataSketches): one
  fixed-size sketch per group, merged across tasks. Small groups stay in the
  sketch's exact coupon mode.
* Heavy hitters use its frequent-items sketches (Anderson et al., IMC 2017),
  which merge too. Their estimates never fall below the true count.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(c, lg_k: int = 14) -> Column:
    """Estimated number of distinct non-null values (relative standard error about 1.04 / 2**(lg_k / 2))."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def heavy_hitters(items: DataFrame, key: str, k: int, error: float) -> DataFrame:
    """Up to k of the most frequent values of ``key`` as (key, est_cnt), from one row per occurrence.

    With N rows, true count <= est_cnt <= true count + error * N, and a value
    that occurs over error * N times more often than the k-th is returned.
    """
    # A sketch of m slots, three quarters of them filled, is off by at most 3.5 / m of all rows,
    # and returns values that exceed their possible error: half of ``error`` is left for each.
    tracked = max(k, math.ceil(0.75 * 3.5 * 2 / error))
    top = items.agg(F.expr(f"approx_top_k({key}, {k}, {tracked})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias(key), F.col("count").alias("est_cnt"))
