"""Batch queries over the landed access-log lines (table ``access_lines``).

Records are the lines that parse as access-log lines; redelivered copies of a
line (same ``line_id``) are separate records unless a query says otherwise.
Times are bucketed by ``arrival_ts`` unless noted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.accesslog import ACCESS_LOG_PATTERN, log_field_array, matches_log_format, size_in_bytes
from loglens.operators import attributes as attr
from loglens.operators import graph, windows
from loglens.operators.parse import parse_access_log as parse_lines
from loglens.operators.parse import rejected_lines as reject_lines
from loglens.plans.sql_snippets import (PARSED_RECORDS_SQL, REJECTED_LINES_SQL, batches_sql,
                                        sliding_windows_sql)
from loglens.sources.tables import read_table


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed access-log lines."""
    return read_table(spark, data_dir, "access_lines")


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed access-log records with line_id, feed and arrival_ts."""
    return parse_lines(lines(spark, data_dir))


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records: the nine log fields as text plus ts and size_bytes."""
    return records(spark, data_dir)


PARSE_ACCESS_LOG_SQL = PARSED_RECORDS_SQL


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are not access-log lines, as a reject table."""
    return reject_lines(lines(spark, data_dir))



def window_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses per status code in every 40 s window, sliding every 20 s."""
    return windows.window_counts(records(spark, data_dir), "resp_code")


WINDOW_STATUS_COUNTS_SQL = (
    "SELECT window_start, window_end, resp_code, count(*)::BIGINT AS n FROM ("
    + sliding_windows_sql(PARSED_RECORDS_SQL) + ") GROUP BY ALL"
)


def log_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine key/value rows per record."""
    return attr.log_attributes(records(spark, data_dir))


def _attributes_sql(where: str = "TRUE") -> str:
    keys = [("IP", "ip"), ("client", "client"), ("user", "user"), ("date", "date"),
            ("method", "method"), ("request", "request"), ("protocol", "protocol"),
            ("respCode", "resp_code"), ("size", "size")]
    parts = [f"SELECT line_id, '{k}' AS key, {f} AS value FROM r" for k, f in keys]
    return (f"WITH r AS ({PARSED_RECORDS_SQL}) SELECT * FROM (" + " UNION ALL ".join(parts)
            + f") WHERE {where}")


LOG_ATTRIBUTES_SQL = _attributes_sql()


def logs_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON object per record with the nine string fields."""
    return attr.logs_to_json(records(spark, data_dir))


LOGS_TO_JSON_SQL = (
    "SELECT line_id, to_json({'IP': ip, 'client': client, 'user': \"user\", 'date': date, "
    "'method': method, 'request': request, 'protocol': protocol, 'respCode': resp_code, "
    f"'size': size}})::VARCHAR AS json FROM ({PARSED_RECORDS_SQL})"
)


def filter_lines(spark: SparkSession, data_dir: str,
                 predicate: Column | None = None) -> DataFrame:
    """Rows passing a row predicate (always true by default); a null result drops the row."""
    df = lines(spark, data_dir).select("line_id", "line")
    return df.where(F.lit(True) if predicate is None else predicate)


FILTER_LINES_SQL = "SELECT line_id, line FROM access_lines"


def filter_attributes(spark: SparkSession, data_dir: str, key_equals: str | None = "method",
                      key_contains: str | None = None,
                      value_contains: str | None = "GET") -> DataFrame:
    """Attribute pairs selected by key and value text, case-sensitively."""
    return attr.filter_attributes(attr.log_attributes(records(spark, data_dir)),
                                  key_equals, key_contains, value_contains)


FILTER_ATTRIBUTES_SQL = _attributes_sql("key = 'method' AND contains(value, 'GET')")


def line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of landed lines, blank, unparsable and redelivered ones included."""
    return lines(spark, data_dir).agg(F.count(F.lit(1)).alias("total"))


LINE_COUNT_SQL = "SELECT count(*)::BIGINT AS total FROM access_lines"


def batch_event_count(spark: SparkSession, data_dir: str, interval: str = "2 seconds") -> DataFrame:
    """Delivered lines per 2 s batch of arrival, before parsing, 0 for empty batches."""
    return windows.filled_batch_counts(lines(spark, data_dir), "arrival_ts", interval)


BATCH_EVENT_COUNT_SQL = (
    "WITH b AS (" + batches_sql("SELECT arrival_ts FROM access_lines", "arrival_ts", 2) + "), "
    "c AS (SELECT batch_start, count(*) AS n FROM b GROUP BY 1), "
    "s AS (SELECT unnest(generate_series(min(batch_start), max(batch_start), INTERVAL 2 SECOND)) "
    "AS batch_start FROM c) "
    "SELECT s.batch_start, coalesce(c.n, 0)::BIGINT AS n FROM s LEFT JOIN c USING (batch_start)"
)


def batch_head(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """At most n records of each 10 s batch, for inspection."""
    return windows.batch_head(records(spark, data_dir), n)


def sql_over_view(spark: SparkSession, data_dir: str, sql: str | None = None,
                  view: str = "access_log") -> DataFrame:
    """Register the records under a session name and answer SQL over it.

    The default statement counts requests per method.
    """
    records(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(sql or f"SELECT method, count(*) AS total FROM {view} GROUP BY method")


SQL_OVER_VIEW_SQL = (
    f"SELECT method, count(*)::BIGINT AS total FROM ({PARSED_RECORDS_SQL}) GROUP BY method"
)


def tumbling_batches(spark: SparkSession, data_dir: str, interval: str = "10 seconds") -> DataFrame:
    """Each record's fixed interval of arrival time."""
    return windows.add_batch(records(spark, data_dir), "arrival_ts", interval).select(
        "line_id", "batch_start", "batch_end")


TUMBLING_BATCHES_SQL = (
    "SELECT line_id, batch_start, batch_end FROM ("
    + batches_sql(PARSED_RECORDS_SQL, "arrival_ts", 10) + ")"
)


def sliding_window_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record once per 40 s window holding it."""
    return windows.sliding_window_rows(records(spark, data_dir))


SLIDING_WINDOW_ROWS_SQL = (
    "SELECT line_id, window_start, window_end FROM (" + sliding_windows_sql(PARSED_RECORDS_SQL) + ")"
)


def window_reduce_by_key(spark: SparkSession, data_dir: str, key: str = "resp_code",
                         value: Column | None = None,
                         reduce: Callable[[Column], Column] = F.sum) -> DataFrame:
    """Values per key per window folded with an associative aggregate (default: sum of ones)."""
    return windows.window_reduce_by_key(records(spark, data_dir), key, value, reduce)


WINDOW_REDUCE_BY_KEY_SQL = (
    "SELECT window_start, window_end, resp_code, sum(1)::BIGINT AS total FROM ("
    + sliding_windows_sql(PARSED_RECORDS_SQL) + ") GROUP BY ALL"
)


def window_group_by_key(spark: SparkSession, data_dir: str, key: str = "resp_code",
                        value: Column | None = None) -> DataFrame:
    """All values per key per window, one per record, ascending (default: a 1 per record)."""
    return windows.window_group_by_key(records(spark, data_dir), key, value)


WINDOW_GROUP_BY_KEY_SQL = (
    "SELECT window_start, window_end, resp_code, list(1::BIGINT) AS vals FROM ("
    + sliding_windows_sql(PARSED_RECORDS_SQL) + ") GROUP BY ALL"
)


def window_log_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each window's client traffic graph as labelled hub-to-leaf edges."""
    return graph.window_log_graph(records(spark, data_dir))


WINDOW_LOG_GRAPH_SQL = (
    "WITH w AS (" + sliding_windows_sql(PARSED_RECORDS_SQL) + ") "
    "SELECT window_start, window_end, line_id, 'IP=' || ip AS src_label, relation, dst_label FROM ("
    "SELECT *, 'Request' AS relation, 'Request=' || request AS dst_label FROM w UNION ALL "
    "SELECT *, 'date', 'Date=' || date FROM w UNION ALL "
    "SELECT *, 'methodType', 'Method=' || method FROM w UNION ALL "
    "SELECT *, 'responseCode', 'ResponseCode=' || resp_code FROM w)"
)


def window_distinct_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct client addresses per window."""
    rows = records(spark, data_dir).select(windows.sliding_window("arrival_ts"), "ip").distinct()
    return windows.flatten_window(rows)


WINDOW_DISTINCT_IPS_SQL = (
    "SELECT DISTINCT window_start, window_end, ip FROM (" + sliding_windows_sql(PARSED_RECORDS_SQL) + ")"
)


def window_url_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per requested URL per window."""
    return windows.window_counts(records(spark, data_dir), "request")


WINDOW_URL_COUNTS_SQL = (
    "SELECT window_start, window_end, request, count(*)::BIGINT AS n FROM ("
    + sliding_windows_sql(PARSED_RECORDS_SQL) + ") GROUP BY ALL"
)


def window_bytes_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and bytes served per status code per window."""
    out = (records(spark, data_dir).groupBy(windows.sliding_window("arrival_ts"), "resp_code")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("size_bytes").alias("bytes")))
    return windows.flatten_window(out)


WINDOW_BYTES_BY_STATUS_SQL = (
    "SELECT window_start, window_end, resp_code, count(*)::BIGINT AS n, sum(size_bytes)::BIGINT AS bytes "
    "FROM (" + sliding_windows_sql(PARSED_RECORDS_SQL) + ") GROUP BY ALL"
)


def window_top_urls(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most requested URLs of every window, ties by URL in byte order.

    The rank filter is planned as a per-window limit applied before and after
    the shuffle, so each task ships at most k rows per window.
    """
    counts = windows.window_counts(records(spark, data_dir), "request")
    # Strings compare by their UTF-8 bytes, which is the tie order wanted.
    order = Window.partitionBy("window_start").orderBy(F.col("n").desc(), F.col("request").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("window_start", "window_end", F.col("rank").cast("int"), "request", "n")


WINDOW_TOP_URLS_SQL = (
    "SELECT window_start, window_end, rank::INTEGER AS rank, request, n FROM ("
    "SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, request) AS rank FROM ("
    "SELECT window_start, window_end, request, count(*)::BIGINT AS n FROM ("
    + sliding_windows_sql(PARSED_RECORDS_SQL) + ") GROUP BY ALL)) WHERE rank <= 10"
)


def event_time_status_counts(spark: SparkSession, data_dir: str,
                             lateness_seconds: int = 40) -> DataFrame:
    """Status codes per window of logged time, leaving out records that arrive too late.

    A record counts in a window only when it arrived before the window's end
    plus the allowed lateness; records without a valid logged time count nowhere.
    """
    rows = records(spark, data_dir).where(F.col("ts").isNotNull()).select(
        windows.sliding_window("ts"), "resp_code", "arrival_ts")
    on_time = rows.where(F.col("arrival_ts") <
                         F.col("window.end") + F.expr(f"INTERVAL {int(lateness_seconds)} SECONDS"))
    out = on_time.groupBy("window", "resp_code").agg(F.count(F.lit(1)).alias("n"))
    return windows.flatten_window(out)


EVENT_TIME_STATUS_COUNTS_SQL = (
    "SELECT window_start, window_end, resp_code, count(*)::BIGINT AS n FROM ("
    + sliding_windows_sql(PARSED_RECORDS_SQL, "ts")
    + ") WHERE arrival_ts < window_end + INTERVAL 40 SECOND GROUP BY ALL"
)


def late_arrival_report(spark: SparkSession, data_dir: str, late_seconds: int = 40) -> DataFrame:
    """Per feed and hour of arrival: records, late records and the largest lag in seconds."""
    r = records(spark, data_dir)
    lag = F.floor((F.unix_micros("arrival_ts") - F.unix_micros("ts")) / 1_000_000)
    return (r.select("feed", F.window("arrival_ts", "1 hour").start.alias("hour_start"), lag.alias("_lag"))
            .groupBy("feed", "hour_start")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col("_lag") > late_seconds).alias("n_late"),
                 F.max("_lag").cast("bigint").alias("max_lag_s")))


LATE_ARRIVAL_REPORT_SQL = (
    "SELECT feed, to_timestamp(epoch_us(arrival_ts) // 3600000000 * 3600) AS hour_start, count(*)::BIGINT AS n, "
    "count(*) FILTER (WHERE lag > 40)::BIGINT AS n_late, max(lag)::BIGINT AS max_lag_s FROM ("
    "SELECT *, floor((epoch_us(arrival_ts) - epoch_us(ts)) / 1000000) AS lag FROM ("
    + PARSED_RECORDS_SQL + ")) GROUP BY ALL"
)


def ip_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client address: requests, bytes, distinct URLs, first and last arrival."""
    r = records(spark, data_dir)
    per_url = (r.groupBy("ip", "request")
               .agg(F.count(F.lit(1)).alias("_n"), F.sum("size_bytes").alias("_b"),
                    F.min("arrival_ts").alias("_first"), F.max("arrival_ts").alias("_last")))
    return per_url.groupBy("ip").agg(
        F.sum("_n").alias("n"), F.sum("_b").alias("bytes"), F.count(F.lit(1)).alias("n_urls"),
        F.min("_first").alias("first_seen"), F.max("_last").alias("last_seen"))


IP_TRAFFIC_PROFILE_SQL = (
    "SELECT ip, count(*)::BIGINT AS n, sum(size_bytes)::BIGINT AS bytes, "
    "count(DISTINCT request)::BIGINT AS n_urls, min(arrival_ts) AS first_seen, "
    f"max(arrival_ts) AS last_seen FROM ({PARSED_RECORDS_SQL}) GROUP BY ip"
)


def hourly_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of arrival: lines, parsed records, rejects, bytes and distinct clients.

    One scan and two aggregates: lines are first reduced per (hour, ip), with
    a null ip for lines that do not parse, then per hour.
    """
    ok = matches_log_format("line")
    fields = log_field_array("line")
    rows = lines(spark, data_dir).select(
        F.window("arrival_ts", "1 hour").start.alias("hour_start"), ok.alias("_ok"),
        F.when(ok, fields.getItem(0)).alias("ip"),
        F.when(ok, size_in_bytes(fields.getItem(8))).alias("_size"))
    per_ip = rows.groupBy("hour_start", "ip").agg(
        F.count(F.lit(1)).alias("_lines"), F.count_if("_ok").alias("_records"),
        F.sum("_size").alias("_bytes"))
    per_hour = per_ip.groupBy("hour_start").agg(
        F.sum("_lines").alias("n_lines"), F.sum("_records").alias("n_records"),
        F.sum("_bytes").alias("bytes"), F.count("ip").alias("n_ips"))
    return per_hour.select("hour_start", "n_lines", "n_records",
                           (F.col("n_lines") - F.col("n_records")).alias("n_rejected"),
                           "bytes", "n_ips")


HOURLY_TRAFFIC_ROLLUP_SQL = (
    "WITH l AS (SELECT to_timestamp(epoch_us(arrival_ts) // 3600000000 * 3600) AS hour_start, count(*) AS n_lines FROM access_lines GROUP BY 1), "
    f"r AS (SELECT to_timestamp(epoch_us(arrival_ts) // 3600000000 * 3600) AS hour_start, count(*) AS n_records, "
    f"sum(size_bytes) AS bytes, count(DISTINCT ip) AS n_ips FROM ({PARSED_RECORDS_SQL}) GROUP BY 1) "
    "SELECT l.hour_start, l.n_lines::BIGINT AS n_lines, coalesce(r.n_records, 0)::BIGINT AS n_records, "
    "(l.n_lines - coalesce(r.n_records, 0))::BIGINT AS n_rejected, r.bytes::BIGINT AS bytes, "
    "coalesce(r.n_ips, 0)::BIGINT AS n_ips FROM l LEFT JOIN r USING (hour_start)"
)


PARSED_LOG_ARCHIVE_SQL = (
    f"SELECT *, (arrival_ts AT TIME ZONE 'UTC')::DATE AS arrival_date FROM ({PARSED_RECORDS_SQL})"
)


def batch_get_count(spark: SparkSession, data_dir: str, interval: str = "10 seconds") -> DataFrame:
    """Records whose method contains 'GET' per 10 s batch, 0 for batches between busy ones."""
    return windows.filled_batch_counts(records(spark, data_dir), "arrival_ts", interval,
                                       counted=F.col("method").contains("GET"))


BATCH_GET_COUNT_SQL = (
    "WITH b AS (" + batches_sql(PARSED_RECORDS_SQL, "arrival_ts", 10) + "), "
    "c AS (SELECT batch_start, count(*) FILTER (WHERE contains(method, 'GET')) AS n FROM b GROUP BY 1), "
    "s AS (SELECT unnest(generate_series(min(batch_start), max(batch_start), INTERVAL 10 SECOND)) "
    "AS batch_start FROM c) "
    "SELECT s.batch_start, coalesce(c.n, 0)::BIGINT AS n FROM s LEFT JOIN c USING (batch_start)"
)


def _batch_method_counts(spark: SparkSession, data_dir: str, interval: str) -> DataFrame:
    return (records(spark, data_dir).groupBy(F.window("arrival_ts", interval).start.alias("batch_start"),
                                             "method")
            .agg(F.count(F.lit(1)).alias("n")))


def batch_method_counts(spark: SparkSession, data_dir: str, interval: str = "10 seconds") -> DataFrame:
    """Records per method per 10 s batch (only methods present in the batch)."""
    return _batch_method_counts(spark, data_dir, interval)


BATCH_METHOD_COUNTS_SQL = (
    "SELECT batch_start, method, count(*)::BIGINT AS n FROM ("
    + batches_sql(PARSED_RECORDS_SQL, "arrival_ts", 10) + ") GROUP BY ALL"
)


def running_method_counts(spark: SparkSession, data_dir: str, interval: str = "10 seconds") -> DataFrame:
    """Total records per method since its first batch, for every batch up to the last one."""
    return windows.running_totals(_batch_method_counts(spark, data_dir, interval), "method",
                                  step_seconds=windows.interval_seconds(interval))


RUNNING_METHOD_COUNTS_SQL = (
    "WITH b AS (" + batches_sql(PARSED_RECORDS_SQL, "arrival_ts", 10) + "), "
    "m AS (SELECT batch_start, method, count(*) AS n FROM b GROUP BY ALL), "
    "s AS (SELECT unnest(generate_series(min(batch_start), max(batch_start), INTERVAL 10 SECOND)) AS batch_start FROM b), "
    "f AS (SELECT method, min(batch_start) AS lo FROM m GROUP BY 1), "
    "ms AS (SELECT f.method, s.batch_start FROM f JOIN s ON s.batch_start >= f.lo) "
    "SELECT ms.batch_start, ms.method, (sum(coalesce(m.n, 0)) OVER (PARTITION BY ms.method "
    "ORDER BY ms.batch_start))::BIGINT AS n FROM ms LEFT JOIN m USING (method, batch_start)"
)


def window_graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex and edge counts of each window's traffic graph (D + 4N and 4N) and its D addresses."""
    return graph.window_graph_summary(records(spark, data_dir))


WINDOW_GRAPH_SIZE_SQL = (
    "SELECT window_start, window_end, (count(DISTINCT ip) + 4 * count(*))::BIGINT AS n_vertices, "
    "(4 * count(*))::BIGINT AS n_edges, count(DISTINCT ip)::BIGINT AS n_ips FROM ("
    + sliding_windows_sql(PARSED_RECORDS_SQL) + ") GROUP BY ALL"
)


def window_distinct_ip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct client addresses per window (two-level aggregate)."""
    out = graph.window_graph_summary(records(spark, data_dir))
    return out.select("window_start", "window_end", F.col("n_ips").alias("n"))


WINDOW_DISTINCT_IP_COUNT_SQL = (
    "SELECT window_start, window_end, count(DISTINCT ip)::BIGINT AS n FROM ("
    + sliding_windows_sql(PARSED_RECORDS_SQL) + ") GROUP BY ALL"
)


# What follows the nine fields in the Combined Log Format: two quoted texts.
_TAIL_PATTERN = ACCESS_LOG_PATTERN.replace("(", "(?:") + r'( "[^"]*" "[^"]*")'


def traffic_source_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and distinct clients per referrer and per user agent, from one scan.

    Counts per address come first, so a common value costs a row per address and task.
    """
    rows = parse_lines(lines(spark, data_dir), keep_line=True)
    tail = F.split(F.regexp_extract("line", _TAIL_PATTERN, 1), '"')
    sources = F.array(F.struct(F.lit("referrer").alias("dimension"), F.get(tail, F.lit(1)).alias("value")),
                      F.struct(F.lit("agent").alias("dimension"), F.get(tail, F.lit(3)).alias("value")))
    per_ip = rows.select("ip", F.inline(sources)).groupBy("dimension", "value", "ip").agg(F.count(F.lit(1)).alias("n"))
    return per_ip.groupBy("dimension", "value").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_ips"))


_TAIL_SQL = ACCESS_LOG_PATTERN.replace("(", "(?:").replace("'", "''") + ' "([^"]*)" "([^"]*)"'

TRAFFIC_SOURCE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS dimension, CASE WHEN regexp_matches(line, '{_TAIL_SQL}') THEN regexp_extract(line, '{_TAIL_SQL}', {group}) END AS value, "
    "count(*)::BIGINT AS n, count(DISTINCT ip)::BIGINT AS n_ips FROM "
    f"(SELECT a.line, regexp_extract(a.line, '{ACCESS_LOG_PATTERN}', 1) AS ip FROM access_lines a "
    f"WHERE regexp_matches(a.line, '{ACCESS_LOG_PATTERN}')) GROUP BY ALL"
    for group, name in ((1, "referrer"), (2, "agent")))
