"""Running counts over releases arriving as a stream.

The aggregation state lives in Spark's state store under the query's
checkpoint, so a restarted query continues from the last committed batch;
after every batch the current counts are written as a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.operators.multivalue import unnest_ids
from cratedig.operators.relational import filter_not_blank, not_blank
from cratedig.plans.duck_sql import id_list
from cratedig.schemas import ARTIST_ID, ARTIST_NAME, COUNTRY, STYLE
from cratedig.streaming.runner import latest_version, run_available, write_versioned


def style_counts(releases: DataFrame) -> DataFrame:
    """Rows per non-blank raw style cell (works on a stream or a table)."""
    return filter_not_blank(releases, STYLE).groupBy(STYLE).agg(F.count(F.lit(1)).alias("cnt"))


def credit_id_counts(releases: DataFrame) -> DataFrame:
    """Credits per (credited id, country cell), '' left out (works on a stream or a table)."""
    credits = unnest_ids(releases.where(not_blank(COUNTRY)), ARTIST_ID, "artist_id", keep=[COUNTRY], drop_empty=True)
    return credits.groupBy("artist_id", COUNTRY).agg(F.count(F.lit(1)).alias("cnt"))


def name_credit_counts(counts: DataFrame, artists: DataFrame) -> DataFrame:
    """Joined credit rows per (artist name, country cell), from counts per credited id.

    Every match of a credit to an artists row is one joined row. An artist
    credited on a large share of all releases is one row per country by now.
    """
    names = artists.where(not_blank(ARTIST_NAME)).select(F.col(ARTIST_ID).alias("artist_id"), ARTIST_NAME)
    return counts.join(names, "artist_id").groupBy(ARTIST_NAME, COUNTRY).agg(F.sum("cnt").alias("cnt"))


def maintain_counts(spark: SparkSession, counts: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Run a streaming aggregation to the end of its input; return the latest counts.

    Each batch writes the complete current counts as version ``batch_id``.
    """
    run_available(counts, checkpoint, lambda batch, batch_id: write_versioned(batch, output, batch_id), "complete")
    return latest_version(spark, output)


STYLE_COUNTS_SQL = (
    f"SELECT {STYLE}, count(*) AS cnt FROM releases WHERE {STYLE} IS NOT NULL AND {STYLE} <> '' GROUP BY 1"
)


def _credit_country_counts_sql() -> str:
    return (
        f"SELECT a.{ARTIST_NAME}, r.{COUNTRY}, count(*) AS cnt FROM "
        f"(SELECT {COUNTRY}, unnest({id_list(ARTIST_ID)}) AS cid FROM releases) r "
        f"JOIN artists a ON r.cid = a.{ARTIST_ID} "
        f"WHERE r.cid <> '' AND r.{COUNTRY} <> '' AND a.{ARTIST_NAME} <> '' GROUP BY 1, 2"
    )


CREDIT_COUNTRY_COUNTS_SQL = _credit_country_counts_sql()
