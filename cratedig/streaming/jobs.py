"""Streaming jobs over the stored releases table, each run to the end of its input.

The releases table in ``data_dir`` is read as a stream; results and
checkpoints go to a fresh folder under the shared work folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cratedig.session import new_work_dir
from cratedig.sources.tables import read_artists
from cratedig.streaming.counts import credit_id_counts, maintain_counts, name_credit_counts, style_counts
from cratedig.streaming.runner import stored_release_stream
from cratedig.streaming.sample import maintain_sample
from cratedig.streaming.synopsis import maintain_synopsis


def run_streaming_style_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    base = new_work_dir(spark, "streaming-style-counts")
    stream = stored_release_stream(spark, data_dir)
    return maintain_counts(spark, style_counts(stream), os.path.join(base, "counts"), os.path.join(base, "checkpoint"))


def run_streaming_credit_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    base = new_work_dir(spark, "streaming-credit-country-counts")
    stream = stored_release_stream(spark, data_dir)
    counts = maintain_counts(spark, credit_id_counts(stream), os.path.join(base, "counts"), os.path.join(base, "checkpoint"))
    return name_credit_counts(counts, read_artists(spark, data_dir))


def run_streaming_release_sample(spark: SparkSession, data_dir: str, k: int = 1000, seed: int = 42) -> DataFrame:
    base = new_work_dir(spark, "streaming-release-sample")
    stream = stored_release_stream(spark, data_dir, with_position=True)
    return maintain_sample(spark, stream, k, seed, os.path.join(base, "state"), os.path.join(base, "checkpoint"))


def run_streaming_join_synopsis(spark: SparkSession, data_dir: str, k: int = 1000, seed: int = 42) -> DataFrame:
    """The artists credited by a release sample that is kept up to date with the stream."""
    base = new_work_dir(spark, "streaming-join-synopsis")
    stream = stored_release_stream(spark, data_dir, with_position=True)
    artists = read_artists(spark, data_dir)
    return maintain_synopsis(spark, stream, artists, k, seed, os.path.join(base, "state"), os.path.join(base, "checkpoint"))[1]
