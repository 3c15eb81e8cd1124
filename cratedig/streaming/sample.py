"""A uniform fixed-size sample kept up to date while releases stream in.

Every row's priority is a hash of the seed and its identity (file and row
index), the same rule as the batch sampler. The sample of everything seen so
far is the k rows with the smallest priorities, so each batch only needs the
previous sample and the new rows: the new sample is the k smallest of their
union. The state (k rows) is written after every batch under the batch id; a
batch replayed after a restart recomputes the same state from the same input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cratedig.operators.sampling import uniform_sample
from cratedig.schemas import RELEASE_COLUMNS
from cratedig.sources.tables import ROW_ID_COLUMNS
from cratedig.streaming.runner import latest_version, run_available, write_versioned


def sample_batch_handler(spark: SparkSession, state_path: str, k: int, seed: int):
    def handle(batch: DataFrame, batch_id: int) -> None:
        previous = latest_version(spark, state_path, before=batch_id)
        rows = batch.select(*RELEASE_COLUMNS, *ROW_ID_COLUMNS)
        candidates = rows if previous is None else previous.select(*RELEASE_COLUMNS, *ROW_ID_COLUMNS).unionByName(rows)
        write_versioned(uniform_sample(candidates, k, seed, ROW_ID_COLUMNS), state_path, batch_id)

    return handle


def maintain_sample(spark: SparkSession, releases_with_position: DataFrame, k: int, seed: int, state_path: str,
                    checkpoint: str) -> DataFrame:
    """Process the available stream; return the current sample (its 50 release columns)."""
    run_available(releases_with_position, checkpoint, sample_batch_handler(spark, state_path, k, seed))
    current = latest_version(spark, state_path)
    if current is None:
        return spark.createDataFrame([], releases_with_position.select(*RELEASE_COLUMNS).schema)
    return current.select(*RELEASE_COLUMNS)
