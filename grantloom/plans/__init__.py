"""Ready-to-run queries: functions of `(spark, data_dir)` that apply operators and jobs to the input tables.

Queries that write data take an `output` directory, which defaults to a new one under `spark.checkpoint.dir`.
Where a query can be expressed in plain SQL, `sql/<query>.sql` provides a DuckDB equivalent as an independent check.
"""
