"""Complete batch queries.  Each takes ``(spark, data_dir)``, where ``data_dir``
holds one Parquet file per table, and returns a lazy DataFrame.

Beside each query whose result can be stated in plain SQL sits a constant with
that SQL (DuckDB dialect, tables registered as views under their names); the
tests compare the Spark result with it.
"""
