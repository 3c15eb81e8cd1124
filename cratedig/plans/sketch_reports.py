"""Approximate reports and graph reports over the artist relations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.functions.dates import year_prefix
from cratedig.operators.graph import connected_components
from cratedig.operators.multivalue import unnest_ids
from cratedig.operators.relational import not_blank
from cratedig.operators.sketches import approx_distinct, heavy_hitters
from cratedig.schemas import ALIASES, ARTIST_ID, ARTIST_NAME, GROUPS, MEMBERS, RELEASE_ID, RELEASED
from cratedig.sources.tables import read_artists, read_releases


def approx_distinct_artists_per_year(releases: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct credited ids per year prefix (null dates form a null year)."""
    ids = unnest_ids(releases.withColumn("year", year_prefix(RELEASED)), ARTIST_ID, "artist_id", keep=["year"],
                     drop_empty=True)
    return ids.groupBy("year").agg(approx_distinct(F.col("artist_id"), lg_k).alias("est_artists"))


def approx_top_artist_names(releases: DataFrame, k: int = 20, error: float = 0.001) -> DataFrame:
    """Top k name cells by distinct releases from a frequent-items sketch.

    Each (name, release) pair counts once, so the pairs are deduplicated first
    (map-side combined); the sketch then bounds every estimate between the
    true count and the true count plus ``error`` times the number of pairs.
    """
    pairs = releases.where(not_blank(ARTIST_NAME)).select(ARTIST_NAME, RELEASE_ID).distinct()
    return heavy_hitters(pairs, ARTIST_NAME, k, error).orderBy(F.desc("est_cnt"), ARTIST_NAME)


def _valid_id(c: Column) -> Column:
    """An id trimmed of spaces as a bigint when it is ASCII digits that fit, else null."""
    t = F.trim(c)
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("bigint"))


def artist_links(artists: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes and undirected edges linking artists to the groups, members and aliases they list."""
    own = _valid_id(F.col(ARTIST_ID)).alias("own")
    listed = [
        unnest_ids(artists.select(own, c), c, "listed", keep=["own"], drop_empty=True) for c in (GROUPS, MEMBERS, ALIASES)
    ]
    links = listed[0].union(listed[1]).union(listed[2]).select("own", _valid_id(F.col("listed")).alias("other"))
    links = links.where(F.col("other").isNotNull())
    nodes = (
        links.select(F.col("other").alias("node"))
        .union(artists.select(_valid_id(F.col(ARTIST_ID)).alias("node")))
        .where(F.col("node").isNotNull())
    )
    edges = links.where(F.col("own").isNotNull()).select(F.col("own").alias("a"), F.col("other").alias("b"))
    return nodes, edges


def artist_group_components(artists: DataFrame) -> DataFrame:
    """Connected groups of artists linked through group, member and alias lists."""
    nodes, edges = artist_links(artists)
    comps = connected_components(nodes, edges)
    return comps.select(F.col("node").alias("artist_id"), "component", "component_size")


def run_approx_distinct_artists_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_artists_per_year(read_releases(spark, data_dir))


def run_approx_top_artist_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_artist_names(read_releases(spark, data_dir))


def run_artist_group_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return artist_group_components(read_artists(spark, data_dir))
