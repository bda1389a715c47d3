"""Batch queries over binary feed events (``feed_events``) and JSON log records (``json_logs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.accesslog import RECORD_KEYS
from loglens.operators import parse, windows
from loglens.plans.sql_snippets import sliding_windows_sql
from loglens.sources.files import is_json_object, json_fields, json_schema_report as schema_report
from loglens.sources.tables import read_table


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event bodies as UTF-8 text lines, invalid bytes replaced by U+FFFD."""
    return parse.decode_events(read_table(spark, data_dir, "feed_events"))


def feed_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed events whose decoded body is an access-log line, as typed records."""
    records, _rejects = parse.feed_event_records(read_table(spark, data_dir, "feed_events"))
    return records


def feed_event_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed events whose decoded body does not parse, empty bodies included."""
    _records, rejects = parse.feed_event_records(read_table(spark, data_dir, "feed_events"))
    return rejects


def json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON log records with the nine reference keys as string columns."""
    return json_fields(read_table(spark, data_dir, "json_logs"), "payload", RECORD_KEYS,
                       keep=("record_id", "received_at"))


def json_strings_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per JSON log record; invalid or null payloads give null fields."""
    return json_records(spark, data_dir).drop("received_at")


_JSON_FIELD_SQL = ", ".join(
    f"CASE WHEN json_type(p) = 'OBJECT' THEN json_extract_string(p, '$.\"{k}\"') END AS \"{k}\""
    for k in RECORD_KEYS)

# json_logs with invalid payloads replaced by null (column p).
_VALID_JSON_LOGS_SQL = (
    "SELECT record_id, received_at, CASE WHEN json_valid(payload) THEN payload END AS p FROM json_logs"
)

JSON_STRINGS_TO_TABLE_SQL = f"SELECT record_id, {_JSON_FIELD_SQL} FROM ({_VALID_JSON_LOGS_SQL})"


def json_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON log rows whose payload is null or not one well-formed JSON object, with a reason."""
    logs = read_table(spark, data_dir, "json_logs")
    bad = logs.where(~is_json_object("payload"))
    return bad.select("record_id", "received_at", "payload",
                      F.when(F.col("payload").isNull(), F.lit("null_payload"))
                      .otherwise(F.lit("invalid_json")).alias("reason"))


def json_log_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed table of the JSON log rows that pass validation."""
    logs = read_table(spark, data_dir, "json_logs").where(is_json_object("payload"))
    return json_fields(logs, "payload", RECORD_KEYS, keep=("record_id",))


JSON_LOG_VALID_SQL = (
    f"SELECT record_id, {_JSON_FIELD_SQL} FROM ({_VALID_JSON_LOGS_SQL}) WHERE json_type(p) = 'OBJECT'"
)

JSON_LOG_QUARANTINE_SQL = (
    "SELECT record_id, received_at, payload, CASE WHEN payload IS NULL THEN 'null_payload' "
    "ELSE 'invalid_json' END AS reason FROM json_logs "
    "WHERE payload IS NULL OR NOT json_valid(payload) OR json_type(payload) <> 'OBJECT'"
)


def json_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and value types found across the JSON log payloads."""
    return schema_report(read_table(spark, data_dir, "json_logs"), "payload")


JSON_SCHEMA_REPORT_SQL = """
WITH v AS (
  SELECT payload AS p FROM json_logs
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'),
top AS (
  SELECT k AS field, json_type(json_extract(p, '$."' || k || '"')) AS t, json_extract(p, '$."' || k || '"') AS val
  FROM v, unnest(json_keys(p)) AS u(k)),
nested AS (
  SELECT top.field AS parent, top.field || '.' || k2 AS field, json_type(json_extract(val, '$."' || k2 || '"')) AS t
  FROM top, unnest(json_keys(val)) AS u2(k2) WHERE top.t = 'OBJECT'),
typed AS (
  SELECT NULL AS parent, field, t FROM top UNION ALL SELECT parent, field, t FROM nested),
decided AS (
  SELECT parent, field, CASE
    WHEN count(*) FILTER (WHERE t <> 'NULL') = 0 THEN 'string'
    WHEN bool_and(t IN ('OBJECT', 'NULL')) THEN 'struct'
    WHEN bool_and(t IN ('BIGINT', 'UBIGINT', 'NULL')) THEN 'bigint'
    WHEN bool_and(t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')) THEN 'double'
    WHEN bool_and(t IN ('BOOLEAN', 'NULL')) THEN 'boolean'
    ELSE 'string' END AS data_type
  FROM typed GROUP BY parent, field)
SELECT field, data_type FROM decided
WHERE parent IS NULL OR parent IN (SELECT field FROM decided WHERE parent IS NULL AND data_type = 'struct')
"""


def window_sql(spark: SparkSession, data_dir: str, sql: str | None = None,
               view: str = "log_windows") -> DataFrame:
    """SQL over every 40 s window (sliding 20 s) of JSON log records, by receive time.

    Each record appears once per window holding it in the view ``view``, with
    window_start and window_end; the statement groups by those columns to get
    one answer per window.  The default counts records per method.
    """
    rows = json_records(spark, data_dir).select(windows.sliding_window("received_at"), *RECORD_KEYS)
    windows.flatten_window(rows).createOrReplaceTempView(view)
    return spark.sql(sql or (
        f"SELECT window_start, window_end, method, count(*) AS total FROM {view} "
        "GROUP BY window_start, window_end, method"))


WINDOW_SQL_SQL = (
    "SELECT window_start, window_end, method, count(*)::BIGINT AS total FROM ("
    + sliding_windows_sql(f"SELECT record_id, received_at, {_JSON_FIELD_SQL} FROM ({_VALID_JSON_LOGS_SQL})",
                          "received_at")
    + ") GROUP BY ALL"
)


def all_feeds_window_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status codes per sliding window over landed lines, feed events and JSON records together.

    The three sources are reduced to (time, resp_code) and unioned before the
    single windowed count, so there is one shuffle for all of them.
    """
    from loglens.plans.logs import records as line_records
    lines = line_records(spark, data_dir).select(F.col("arrival_ts").alias("t"), "resp_code")
    events = feed_event_records(spark, data_dir).select(F.col("received_at").alias("t"), "resp_code")
    json_rows = (json_records(spark, data_dir).where(F.col("respCode").isNotNull())
                 .select(F.col("received_at").alias("t"), F.col("respCode").alias("resp_code")))
    return windows.window_counts(lines.unionByName(events).unionByName(json_rows), "resp_code", "t")

