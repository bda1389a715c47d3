"""Declared schemas of the log tables and a Parquet table reader.

Streaming readers must not infer schemas, so the landing formats are declared
here once and shared by the batch and streaming paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ACCESS_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

FEED_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("headers", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]))),
    T.StructField("body", T.BinaryType()),
])

JSON_LOGS_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

TYPED_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "access_lines": ACCESS_LINES_SCHEMA,
    "feed_events": FEED_EVENTS_SCHEMA,
    "json_logs": JSON_LOGS_SCHEMA,
    "typed_lines": TYPED_LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Read one Parquet table; later projections and filters prune the scan.

    On request (``spread``), a scan that yields fewer input splits than the cluster
    has cores (a small table stored as one row group) is redistributed
    round-robin, so per-row work such as log parsing uses every core.  Large
    inputs already have many splits and are read as they are.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(data_dir, name))
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
    return df
