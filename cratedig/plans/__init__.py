"""Reports and jobs built from the operators.

Each report is a ``DataFrame -> DataFrame`` function, so it runs unchanged on
the full tables or on a sample; each has a ``run_*`` companion taking
``(spark, data_dir)`` that reads the Parquet tables in ``data_dir``.
"""
