"""Table operators over multi-valued cells: filters, unnesting and joins on id lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratedig.functions.multivalue import element_count, id_list, matches_target, value_list


def filter_matching(df: DataFrame, column: str, target: str) -> DataFrame:
    """Rows whose multi-valued ``column`` matches ``target`` (see ``matches_target``)."""
    return df.where(matches_target(column, target))


def with_track_count(df: DataFrame, column: str, name: str = "track_count") -> DataFrame:
    """Add the number of top-level elements of an array cell, 0 for other cells."""
    return df.withColumn(name, element_count(column))


def explode_rows(df: DataFrame, keep: list[str], array: Column, name: str) -> DataFrame:
    """One row per element of ``array`` with the ``keep`` columns; a null or empty array gives none.

    The same rows as ``explode``. It is written as an outer explode whose extra
    row for a null or empty array (the only row with a null position) is
    filtered out, because for a plain explode the optimizer adds a
    ``size(array) > 0`` filter in front of the generator that repeats the whole
    array expression, which here is a JSON parse of every cell.
    """
    exploded = df.select(*keep, F.posexplode_outer(array).alias("_pos", name))
    return exploded.where(F.col("_pos").isNotNull()).select(*keep, name)


def unnest_ids(df: DataFrame, column: str, id_name: str, keep: list[str], drop_empty: bool = False) -> DataFrame:
    """One row per id listed in ``column``; repeats stay and a null cell gives no rows.

    Only the ``keep`` columns are carried, so the fan-out copies as little as possible.
    """
    out = explode_rows(df, keep, id_list(column), id_name)
    if drop_empty:
        out = out.where(F.col(id_name) != F.lit(""))
    return out


def unnest_values(df: DataFrame, column: str, value_name: str, keep: list[str]) -> DataFrame:
    """One row per single value of ``column`` (array elements, or the whole plain cell)."""
    return explode_rows(df, keep, value_list(column), value_name)


def multivalue_join(
    fact: DataFrame,
    fact_column: str,
    dim: DataFrame,
    dim_key: str,
    fact_keep: list[str],
    dim_keep: list[str],
    id_name: str = "artist_id",
) -> DataFrame:
    """Inner join of every id listed in a fact cell to the dimension rows with that key.

    Ids compare as exact text. The dimension side is projected to its key and the
    kept columns before the join; Spark chooses broadcast or sort-merge from
    the measured sizes, and adaptive execution splits a hot id's partition.
    """
    ids = unnest_ids(fact, fact_column, id_name, fact_keep)
    right = dim.select(F.col(dim_key).alias(id_name), *dim_keep)
    return ids.join(right, on=id_name, how="inner")
