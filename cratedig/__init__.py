"""cratedig: catalogue analytics on Spark.

Exact and sample-based reports over a flattened music catalogue (one table of
releases, one of artists) whose cells hold either plain text or JSON arrays.
Everything is written with DataFrame operations so Catalyst plans it and the
work spreads over the cluster:

* ``sources``   - Parquet/CSV readers and writers, and a tolerant parser for raw
                  CSV export lines.
* ``functions`` - Column expressions for multi-valued cells, dates and durations.
* ``operators`` - Table-level building blocks: filters, top-k, unnesting joins,
                  exact fixed-size sampling, join synopses, deduplication,
                  connected components and sketches.
* ``plans``     - The reports and jobs built from those operators.
* ``streaming`` - Structured Streaming versions of the loaders and counters.
"""

__version__ = "0.1.0"
