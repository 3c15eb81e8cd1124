"""Filters, grouping and top-k over DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_blank(c) -> Column:
    """Neither null nor the empty string; no trimming, so ' ' is kept."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (c != F.lit(""))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def filter_not_blank(df: DataFrame, *columns: str) -> DataFrame:
    cond = F.lit(True)
    for c in columns:
        cond = cond & not_blank(c)
    return df.where(cond)


def group_count(df: DataFrame, keys: Sequence[str], name: str = "cnt") -> DataFrame:
    """Rows per group; repeated rows each count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def group_count_distinct(df: DataFrame, keys: Sequence[str], column: str, name: str) -> DataFrame:
    """Exact number of distinct non-null values of ``column`` per group.

    Spark plans this as two aggregations, each with a map-side partial step, so
    a group holding a large share of the rows is combined before it is shuffled.
    """
    return df.groupBy(*keys).agg(F.count_distinct(F.col(column)).alias(name))


def top_k(df: DataFrame, measure: str, keys: Sequence[str], k: int) -> DataFrame:
    """The k groups with the highest ``measure``.

    Ties are broken by the group columns ascending, nulls last, so the cut is
    deterministic. Spark fuses the sort and the limit into a per-partition
    top-k followed by a merge of at most k rows per partition.
    """
    order = [F.col(measure).desc()] + [F.col(c).asc_nulls_last() for c in keys]
    return df.orderBy(*order).limit(k)


def truncated_mean(total: Column, count: Column) -> Column:
    """Mean of non-negative integers truncated toward zero, as a bigint."""
    exact = total.cast("decimal(38,0)") / count.cast("decimal(38,0)")
    return F.when(count > 0, F.floor(exact).cast("bigint"))


def rounded_mean(total: Column, count: Column, digits: int = 6) -> Column:
    """Mean rounded to ``digits`` decimals, as a double."""
    return F.round(F.try_divide(total.cast("double"), count.cast("double")), digits)
