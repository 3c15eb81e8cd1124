"""A release sample and its join synopsis, kept in step while releases stream in.

The synopsis holds the artists rows that some sampled release credits. A batch
changes part of the sample only, so the synopsis is carried over: rows of
artists that no sampled release credits any more leave, and the artists table
is searched for newly credited ids alone. When a batch brings none, the table
is not read.

Each batch writes the sample, the ids it credits, and last the synopsis. Only a
batch with a finished synopsis counts as current, so a reader never sees a
sample with the synopsis of another.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cratedig.operators.multivalue import unnest_ids
from cratedig.schemas import ARTIST_ID, RELEASE_COLUMNS
from cratedig.streaming.runner import committed_versions, latest_version, run_available, write_versioned
from cratedig.streaming.sample import sample_batch_handler


def synopsis_batch_handler(spark: SparkSession, state: str, artists: DataFrame, k: int, seed: int) -> Callable[[DataFrame, int], None]:
    keep_sample = sample_batch_handler(spark, f"{state}/sample", k, seed)

    def handle(batch: DataFrame, batch_id: int) -> None:
        keep_sample(batch, batch_id)
        sample = spark.read.parquet(committed_versions(spark, f"{state}/sample")[batch_id])
        write_versioned(unnest_ids(sample, ARTIST_ID, ARTIST_ID, keep=[]).distinct(), f"{state}/ids", batch_id)
        ids = spark.read.parquet(committed_versions(spark, f"{state}/ids")[batch_id])
        earlier_ids = latest_version(spark, f"{state}/ids", before=batch_id)
        earlier = latest_version(spark, f"{state}/synopsis", before=batch_id)
        if earlier is None:
            synopsis = artists.join(ids, ARTIST_ID, "left_semi")
        else:
            synopsis = earlier.join(ids, ARTIST_ID, "left_semi")
            added = ids.join(earlier_ids, ARTIST_ID, "left_anti")
            if not added.isEmpty():
                synopsis = synopsis.unionByName(artists.join(added, ARTIST_ID, "left_semi"))
        write_versioned(synopsis.select(*artists.columns), f"{state}/synopsis", batch_id)

    return handle


def current_synopsis(spark: SparkSession, state: str) -> tuple[DataFrame, DataFrame] | None:
    """The sample and synopsis after the newest finished batch, or None before the first."""
    finished = committed_versions(spark, f"{state}/synopsis")
    if not finished:
        return None
    newest = max(finished)
    sample = spark.read.parquet(committed_versions(spark, f"{state}/sample")[newest])
    return sample.select(*RELEASE_COLUMNS), spark.read.parquet(finished[newest])


def maintain_synopsis(spark: SparkSession, releases_with_position: DataFrame, artists: DataFrame, k: int, seed: int,
                      state: str, checkpoint: str) -> tuple[DataFrame, DataFrame]:
    """Process the available stream; return the current sample and its synopsis (both empty if nothing has arrived)."""
    run_available(releases_with_position, checkpoint, synopsis_batch_handler(spark, state, artists, k, seed))
    nothing = releases_with_position.select(*RELEASE_COLUMNS).schema
    return current_synopsis(spark, state) or (spark.createDataFrame([], nothing), spark.createDataFrame([], artists.schema))
