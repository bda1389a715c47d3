"""loglens: web-server access-log analytics on Spark DataFrames, SQL and Structured Streaming.

The package turns raw access-log lines (from files, binary feed events or JSON
records) into typed records, counts traffic per batch, cumulatively and over
sliding windows, runs SQL over log tables and stream windows, builds property
graphs of client activity and archives log attributes as partitioned files.

Layout:
    functions/  column expressions (log pattern, UTF-8 repair, word splitting)
    sources/    batch readers for tables, text and JSON files
    operators/  DataFrame -> DataFrame building blocks
    plans/      complete batch queries over a folder of Parquet tables
    streaming/  Structured Streaming jobs with checkpoints and entry points
    sinks/      archive writers used by the streaming jobs
"""

__version__ = "0.1.0"
