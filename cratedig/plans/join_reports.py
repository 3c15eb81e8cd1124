"""Join reports: releases joined to artists through the multi-valued artist-id cell.

Each report runs on the full tables or on a release sample joined to its
join synopsis; the sampled result is exactly the report over the sample (raw
sample counts, not scaled up).

Scale notes. One artist id (the 'Various' placeholder) is credited on about a
tenth of all releases, so the exploded credits have a hot join key:

* ``artist_country`` counts joined rows, so credits are first aggregated per
  (artist id, country) with a map-side partial aggregation; the hot id collapses
  to one row per country before anything is shuffled or joined.
* ``genre_artist`` and ``artist_groups`` count distinct releases; their joins run
  with adaptive execution, which splits a skewed join partition across tasks,
  and the artist side is reduced to distinct (id, name) pairs first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.operators.multivalue import unnest_ids
from cratedig.operators.relational import not_blank, top_k
from cratedig.plans import duck_sql as rs
from cratedig.plans.sampling_jobs import sample_and_synopsis
from cratedig.schemas import ARTIST_ID, ARTIST_NAME, COUNTRY, GENRE, GROUPS, RELEASE_ID
from cratedig.sources.tables import read_artists, read_releases


def genre_artist_releases(releases: DataFrame, artists: DataFrame) -> DataFrame:
    """(Genre cell, artist name, release id) of every credit; null genres and names drop out."""
    credits = unnest_ids(releases.where(F.col(GENRE).isNotNull()), ARTIST_ID, "artist_id", keep=[GENRE, RELEASE_ID])
    names = (
        artists.where(F.col(ARTIST_NAME).isNotNull())
        .select(F.col(ARTIST_ID).alias("artist_id"), ARTIST_NAME)
        .distinct()
    )
    return credits.join(names, "artist_id").select(GENRE, ARTIST_NAME, RELEASE_ID)


def genre_artist(releases: DataFrame, artists: DataFrame, k: int = 20) -> DataFrame:
    """Top (genre cell, artist name) pairs by distinct releases.

    Null genres and names drop out; '' is kept in both. Namesakes with
    different ids merge because the group is the name.
    """
    credited = genre_artist_releases(releases, artists)
    counts = credited.groupBy(GENRE, ARTIST_NAME).agg(F.count_distinct(RELEASE_ID).alias("release_count"))
    return top_k(counts, "release_count", [GENRE, ARTIST_NAME], k)


def artist_country(releases: DataFrame, artists: DataFrame, k: int = 10) -> DataFrame:
    """Top (artist name, country cell) pairs by joined credit rows.

    An id listed twice, a repeated release row and a repeated artists row each
    add joined rows, so both sides are counted rather than deduplicated.
    """
    credits = unnest_ids(releases.where(not_blank(COUNTRY)), ARTIST_ID, "artist_id", keep=[COUNTRY])
    per_id = credits.groupBy("artist_id", COUNTRY).agg(F.count(F.lit(1)).alias("credits"))
    names = (
        artists.where(not_blank(ARTIST_NAME))
        .groupBy(F.col(ARTIST_ID).alias("artist_id"), ARTIST_NAME)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    counts = (
        per_id.join(names, "artist_id")
        .groupBy(ARTIST_NAME, COUNTRY)
        .agg(F.sum(F.col("credits") * F.col("copies")).cast("bigint").alias("cnt"))
    )
    return top_k(counts, "cnt", [ARTIST_NAME, COUNTRY], k)


def artist_group_counts(artists: DataFrame) -> DataFrame:
    """Distinct non-'' group ids per (artist id, name, raw groups cell); artists with none drop out."""
    memberships = unnest_ids(artists, GROUPS, "group_id", keep=[ARTIST_ID, ARTIST_NAME, GROUPS], drop_empty=True)
    return memberships.groupBy(ARTIST_ID, ARTIST_NAME, GROUPS).agg(F.count_distinct("group_id").alias("cnt_groups"))


def group_member_releases(releases: DataFrame, artists: DataFrame) -> DataFrame:
    """(Artist name, group count, release id) of every credit to an artist who is in a group."""
    members = artist_group_counts(artists).select(F.col(ARTIST_ID).alias("artist_id"), ARTIST_NAME, "cnt_groups")
    credited = unnest_ids(releases, ARTIST_ID, "artist_id", keep=[RELEASE_ID], drop_empty=True).distinct()
    return members.join(credited, "artist_id").select(ARTIST_NAME, "cnt_groups", RELEASE_ID)


def artist_groups(releases: DataFrame, artists: DataFrame, k: int = 10) -> DataFrame:
    """Top group members by distinct releases credited to them directly, with their group count.

    Credits to an artist's groups do not count for the artist. Namesakes merge
    only when their group counts are equal; null and '' names are kept.
    """
    credited = group_member_releases(releases, artists)
    counts = credited.groupBy(ARTIST_NAME, "cnt_groups").agg(F.count_distinct(RELEASE_ID).alias("total_releases"))
    return top_k(counts, "total_releases", [ARTIST_NAME, "cnt_groups"], k)


def run_genre_artist_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_artist(read_releases(spark, data_dir), read_artists(spark, data_dir))


def run_genre_artist_synopsis(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_artist(*sample_and_synopsis(spark, data_dir))


def run_artist_country_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return artist_country(read_releases(spark, data_dir), read_artists(spark, data_dir))


def run_artist_country_synopsis(spark: SparkSession, data_dir: str) -> DataFrame:
    return artist_country(*sample_and_synopsis(spark, data_dir))


def run_artist_groups_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return artist_groups(read_releases(spark, data_dir), read_artists(spark, data_dir))


def run_artist_groups_synopsis(spark: SparkSession, data_dir: str) -> DataFrame:
    return artist_groups(*sample_and_synopsis(spark, data_dir))


def run_build_join_synopsis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The artist synopsis of a default-size release sample (the sample is kept alongside)."""
    return sample_and_synopsis(spark, data_dir)[1]


def run_artist_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return artist_group_counts(read_artists(spark, data_dir))


_CREDITS = f"(SELECT *, unnest({rs.id_list(ARTIST_ID)}) AS cid FROM releases)"

GENRE_ARTIST_SQL = (
    f"SELECT r.{GENRE}, a.{ARTIST_NAME}, count(DISTINCT r.{RELEASE_ID}) AS release_count "
    f"FROM {_CREDITS} r JOIN artists a ON r.cid = a.{ARTIST_ID} "
    f"WHERE r.{GENRE} IS NOT NULL AND a.{ARTIST_NAME} IS NOT NULL "
    f"GROUP BY 1, 2 ORDER BY 3 DESC, 1 ASC NULLS LAST, 2 ASC NULLS LAST LIMIT 20"
)

ARTIST_COUNTRY_SQL = (
    f"SELECT a.{ARTIST_NAME}, r.{COUNTRY}, count(*) AS cnt "
    f"FROM {_CREDITS} r JOIN artists a ON r.cid = a.{ARTIST_ID} "
    f"WHERE r.{COUNTRY} IS NOT NULL AND r.{COUNTRY} <> '' AND a.{ARTIST_NAME} IS NOT NULL AND a.{ARTIST_NAME} <> '' "
    f"GROUP BY 1, 2 ORDER BY 3 DESC, 1 ASC NULLS LAST, 2 ASC NULLS LAST LIMIT 10"
)

ARTIST_GROUP_COUNTS_SQL = (
    f"SELECT {ARTIST_ID}, {ARTIST_NAME}, {GROUPS}, count(DISTINCT gid) AS cnt_groups FROM "
    f"(SELECT *, unnest({rs.id_list(GROUPS)}) AS gid FROM artists) WHERE gid <> '' GROUP BY 1, 2, 3"
)

ARTIST_GROUPS_SQL = (
    f"SELECT member.{ARTIST_NAME}, member.cnt_groups, count(DISTINCT credit.{RELEASE_ID}) AS total_releases "
    f"FROM {_CREDITS} credit, ({ARTIST_GROUP_COUNTS_SQL}) member "
    f"WHERE credit.cid = member.{ARTIST_ID} AND credit.cid <> '' GROUP BY ALL "
    f"ORDER BY 3 DESC, 1 ASC NULLS LAST, 2 ASC NULLS LAST LIMIT 10"
)
