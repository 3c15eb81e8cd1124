"""Large quoted CSV files read by several tasks give the rows of a one-task scan."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cratedig.sources import csv_io
from tests.support import low_skew_limits, shuffled_rows

# Cells made up for the test: quotes, commas and line ends inside fields, null and ''.
CELLS = ["plain", None, "", 'a "quoted" word', "two\nlines", ",", '"', "\n\n", "ends with \\", "# no comment", " padded ", "[\"Rock\",\"Pop\"]", "ü\r\nx"]


@pytest.fixture()
def large_file(spark, tmp_dir):
    """One file of about 60 KB with line ends in most rows, and splits of 4 KB."""
    n = len(CELLS)
    cell = lambda shift: F.get(F.array(*map(F.lit, CELLS)), ((F.col("id") * shift + F.col("id") / n) % n).cast("int"))
    table = spark.range(1_500).select(F.concat(F.lit("r"), "id").alias("key"), cell(1).alias("a"), cell(5).alias("b"), cell(7).alias("c"))
    csv_io.csv_sink(table.coalesce(1), tmp_dir)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    yield table, tmp_dir
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_split_scan_equals_the_scan_of_whole_files(spark, large_file):
    table, path = large_file
    assert csv_io.file_lines(spark, csv_io._newest(spark, path)).select("block").distinct().count() > 10
    rows = lambda df: Counter(map(tuple, df.collect()))
    by_header = csv_io.csv_scan_split(spark, path)
    assert by_header.columns == csv_io.csv_scan_header(spark, path).columns == table.columns
    assert rows(by_header) == rows(csv_io.csv_scan_header(spark, path)) == rows(table)
    for columns in (table.columns[:2], [*table.columns, "more"]):
        for header in (True, False):
            want = rows(csv_io.csv_scan_schema(spark, path, columns, header=header))
            assert rows(csv_io.csv_scan_split(spark, path, columns, header)) == want


def test_split_scan_of_windows_line_ends_and_broken_ends(spark, tmp_dir):
    with open(os.path.join(tmp_dir, "made_up.csv"), "w", newline="") as file:
        file.write('\r\nx,y\r\n1,"a\r\nb"\r\n\r\n2\r\n3,"",4\r\n5,"never closed\r\n6,7\r\n')
    assert sorted(map(tuple, csv_io.csv_scan_split(spark, tmp_dir).collect())) == [("1", "a\r\nb"), ("2", None), ("3", "")]
    with pytest.raises(ValueError):
        csv_io.csv_scan_split(spark, tmp_dir, header=False)


def test_parsed_records_are_not_shuffled(spark, tmp_dir):
    path = os.path.join(tmp_dir, "numbers")
    csv_io.csv_sink(spark.range(5_000).select(F.col("id").cast("string"), F.lit("a\nb").alias("text")).repartition(3), path)
    with low_skew_limits(spark):
        read = csv_io.csv_scan_split(spark, path)
        assert len(read.collect()) == 5_000
        written = shuffled_rows(read._jdf.queryExecution().executedPlan())
    assert written and max(written) < 100
