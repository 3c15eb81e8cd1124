"""Keeping intermediate tables on shared storage.

A drawn sample or a synopsis is used by several reports. Writing it once to
the shared work folder fixes its rows, cuts the lineage (a lost executor
re-reads the files instead of recomputing the sample) and lets every report
read only the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cratedig.session import new_work_dir


def committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching a glob pattern whose write was finished, by name.

    Spark marks a finished write with a ``_SUCCESS`` file, so one that was cut
    off is passed over. Only names are listed; no data is read.
    """
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(f.getPath().getParent().toString() for f in found or [])


def keep(spark: SparkSession, df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to the new folder ``path`` (or a fresh work folder) and read it back.

    An existing folder is refused, never replaced.
    """
    target = path or new_work_dir(spark, name)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
