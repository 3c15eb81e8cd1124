"""Reports that read several cells of a release side by side: tracks, credits with roles, label numbers, formats."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.functions.multivalue import is_json_array, json_elements, paired_elements, scalar_values
from cratedig.operators.multivalue import explode_rows, unnest_ids
from cratedig.operators.relational import filter_not_blank, not_blank
from cratedig.schemas import (
    ARTIST_ID,
    DURATIONS,
    EXTRA_ID,
    EXTRA_ROLE,
    FORMAT,
    FORMAT_QTY,
    LABEL_CATNO,
    LABEL_ID,
    POSITIONS,
    RELEASE_ID,
    TRACK_TITLES,
)
from cratedig.sources.tables import read_releases


def release_tracks(releases: DataFrame) -> DataFrame:
    """One row per track, from the lists of positions, titles and durations.

    A release has as many tracks as its longest list; shorter lists give null.
    A plain cell is a list of one value, and a null or '' cell an empty list.
    """

    def listed(cell: str) -> Column:
        plain = F.when(not_blank(cell), F.array(cell))
        return F.coalesce(json_elements(cell), plain, F.array().cast("array<string>"))

    tracks = F.arrays_zip(listed(POSITIONS).alias("position"), listed(TRACK_TITLES).alias("title"), listed(DURATIONS).alias("duration"))
    rows = releases.select(RELEASE_ID, F.posexplode_outer(tracks).alias("at", "track")).where("at IS NOT NULL")
    return rows.select(RELEASE_ID, (F.col("at") + 1).cast("bigint").alias("track_no"), "track.position", "track.title", "track.duration")


def artist_discographies(releases: DataFrame) -> DataFrame:
    """Each artist's releases: as a main artist (null role), and as a contributor with each role.

    One role text may name several roles, parted by commas. A contributor
    without a role has the role ''.
    """
    main = unnest_ids(releases, ARTIST_ID, "artist_id", keep=[RELEASE_ID], drop_empty=True)
    plain = F.col(EXTRA_ID).rlike(r"^[0-9]+\z") & ~is_json_array(EXTRA_ROLE)
    credits = explode_rows(releases, [RELEASE_ID], paired_elements(EXTRA_ID, EXTRA_ROLE, plain), "credit")
    named = credits.select(F.col("credit.a").alias("artist_id"), RELEASE_ID, F.col("credit.b").alias("roles"))
    parts = F.filter(F.transform(F.split("roles", ","), lambda role: F.trim(role)), lambda role: role != "")
    roles = F.when(F.size(parts) > 0, parts).otherwise(F.array(F.lit("")))
    extra = filter_not_blank(named, "artist_id").select("artist_id", RELEASE_ID, F.explode(roles).alias("role"))
    return main.select("artist_id", RELEASE_ID, F.lit(None).cast("string").alias("role")).union(extra).distinct()


def shared_catalogue_numbers(releases: DataFrame) -> DataFrame:
    """Numbers that a label has on two releases or more, compared without spaces, hyphens and case."""
    plain = ~is_json_array(LABEL_ID) & ~is_json_array(LABEL_CATNO)
    entries = explode_rows(releases, [RELEASE_ID], paired_elements(LABEL_ID, LABEL_CATNO, plain), "entry")
    # Characters without a counterpart are removed.
    catno = F.translate("entry.b", f"{ascii_uppercase} -", ascii_lowercase)
    numbers = entries.select(RELEASE_ID, F.col("entry.a").alias("label_id"), catno.alias("catno"))
    known = filter_not_blank(numbers, "label_id", "catno").where(F.col("catno") != "none")
    return known.groupBy("label_id", "catno").agg(F.count_distinct(RELEASE_ID).alias("releases")).where("releases > 1")


def format_item_totals(releases: DataFrame) -> DataFrame:
    """Physical items and distinct releases per format; a quantity that is no number of up to nine digits adds 0."""
    rows = releases.select(RELEASE_ID, FORMAT, FORMAT_QTY).distinct()
    pairs = F.arrays_zip(scalar_values(FORMAT).alias("format"), scalar_values(FORMAT_QTY).alias("quantity"))
    items = explode_rows(rows, [RELEASE_ID], pairs, "item").select(RELEASE_ID, "item.format", F.trim("item.quantity").alias("quantity"))
    quantity = F.when(F.col("quantity").rlike(r"^[0-9]{1,9}\z"), F.col("quantity").try_cast("bigint")).otherwise(0)
    return filter_not_blank(items, "format").groupBy("format").agg(
        F.sum(quantity).alias("items"), F.count_distinct(RELEASE_ID).alias("releases")
    )


def run_release_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return release_tracks(read_releases(spark, data_dir))


def run_artist_discographies(spark: SparkSession, data_dir: str) -> DataFrame:
    return artist_discographies(read_releases(spark, data_dir))


def run_shared_catalogue_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_catalogue_numbers(read_releases(spark, data_dir))


def run_format_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return format_item_totals(read_releases(spark, data_dir))
