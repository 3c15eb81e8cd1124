"""Session settings and the shared work folder.

Jobs that must keep an intermediate result (a drawn sample, a synopsis, a
checkpointed graph iteration) write it under the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared storage on a cluster, so a
kept table survives the loss of any executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution re-plans joins and shuffles at
# runtime, splits skewed join partitions (one artist may be credited on a third
# of all releases) and coalesces small shuffle partitions toward the advisory
# size.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
}

# Target bytes per shuffle partition when sizing the initial partition count.
SHUFFLE_PARTITION_BYTES = 256 * 1024 * 1024


def initial_shuffle_partitions(largest_shuffle_bytes: int, cores: int) -> int:
    """Initial shuffle partitions for the largest expected shuffle.

    Adaptive execution only merges small partitions, so the initial count must
    be large enough that the biggest shuffle (for these jobs the exploded
    credits: a few id and text columns, a small share of the input bytes)
    gives partitions of about ``SHUFFLE_PARTITION_BYTES``; it is at least two
    waves of the cluster's cores.
    """
    by_size = -(-largest_shuffle_bytes // SHUFFLE_PARTITION_BYTES)
    return max(2 * cores, by_size)


def apply_recommended_conf(spark: SparkSession, largest_shuffle_bytes: int | None = None) -> None:
    """Set the runtime options the jobs are tuned for.

    With ``largest_shuffle_bytes`` the initial shuffle partition count is sized
    for it (see ``initial_shuffle_partitions``); adaptive execution then
    coalesces the partitions of smaller shuffles.
    """
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    if largest_shuffle_bytes is not None:
        cores = spark.sparkContext.defaultParallelism
        spark.conf.set(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
            str(initial_shuffle_partitions(largest_shuffle_bytes, cores)),
        )


def work_root(spark: SparkSession) -> str:
    """The shared folder for kept intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh temporary folder, which
    is then also registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    root = tempfile.mkdtemp(prefix="cratedig-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the work root for one run."""
    return os.path.join(work_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")
