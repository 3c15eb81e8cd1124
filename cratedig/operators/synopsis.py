"""Join synopses: a dimension reduced to the rows a fact sample refers to.

After sampling the fact table, the dimension is not sampled independently
(which would lose most join partners) but reduced by a semi-join to the rows
that some sampled fact row refers to (Acharya et al., SIGMOD 1999). Joining
the sample to the synopsis gives exactly the rows of joining it to the full
dimension, with far less dimension data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from cratedig.operators.multivalue import unnest_ids


def join_synopsis(sample: DataFrame, fk_column: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """Every dimension row, whole and with its repeats, whose key is an id listed in the sample."""
    ids = unnest_ids(sample, fk_column, "_synopsis_id", keep=[]).distinct()
    return dim.join(ids, dim[dim_key] == ids["_synopsis_id"], "left_semi")


def sample_size(n: int, percent: int = 1) -> int:
    """The default sample size: floor(percent / 100 * n)."""
    return n * percent // 100
