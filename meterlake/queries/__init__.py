"""Built-in queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The directory layout is described in :mod:`meterlake.sources.dataset`. Queries that write tables do
so in a new lake under ``spark.checkpoint.dir`` and never write to the data directory.

Where a query can be expressed in SQL, an adjacent ``*_SQL`` constant holds a DuckDB reference query,
written independently of the Spark code. The tests compare the two results.
"""
