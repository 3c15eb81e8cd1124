"""Distinct releases per style over any range of years, from stored bitmaps.

Distinct counts of single years can't be added up, as a release may have rows in
several. So every release id gets a number, and for each style and year the
numbers are kept as bits. Bitmaps of several years are merged by OR, which
counts a release once, so a range needs no second look at the releases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.functions.dates import year_prefix
from cratedig.operators.multivalue import unnest_values
from cratedig.plans import duck_sql
from cratedig.schemas import RELEASE_ID, RELEASED, STYLE
from cratedig.sources.kept import keep
from cratedig.sources.tables import read_releases

# Distinct releases per single style over the 1990s, for DuckDB.
STYLE_RELEASES_1990S_SQL = f"""
SELECT style, count(DISTINCT {RELEASE_ID}) AS releases
FROM (SELECT {RELEASE_ID}, unnest({duck_sql.value_list(STYLE)}) AS style FROM releases WHERE {RELEASED}[:4] BETWEEN '1990' AND '1999' AND regexp_full_match({RELEASED}[:4], '[0-9]{{4}}'))
GROUP BY style
"""


def style_bitmaps(spark: SparkSession, releases: DataFrame) -> DataFrame:
    """Bitmaps of release numbers (style, year, chunk, bits), written and read back.

    A chunk holds 32,768 numbers. Releases without a four-digit year or a style
    are in no bitmap.
    """
    numbers = keep(spark, releases.select(RELEASE_ID).distinct().withColumn("number", F.monotonically_increasing_id() + 1), "release-numbers")
    dated = releases.withColumn("year", year_prefix(RELEASED)).where(F.col("year").rlike(r"^[0-9]{4}\z"))
    styles = unnest_values(dated, STYLE, "style", keep=[RELEASE_ID, "year"]).join(numbers, RELEASE_ID)
    chunk = F.bitmap_bucket_number("number").alias("chunk")
    bits = F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits")
    return keep(spark, styles.groupBy("style", F.col("year").cast("int").alias("year"), chunk).agg(bits), "style-bitmaps")


def releases_between(bitmaps: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Distinct releases per style from ``first_year`` to ``last_year`` (style, releases)."""
    merged = bitmaps.where(F.col("year").between(first_year, last_year)).groupBy("style", "chunk").agg(F.bitmap_or_agg("bits").alias("bits"))
    return merged.groupBy("style").agg(F.sum(F.bitmap_count("bits")).alias("releases"))


def run_style_releases_in_years(spark: SparkSession, data_dir: str, first_year: int = 1990, last_year: int = 1999) -> DataFrame:
    return releases_between(style_bitmaps(spark, read_releases(spark, data_dir)), first_year, last_year)
