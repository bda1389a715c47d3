"""Streaming jobs.  Each takes input, output and checkpoint paths and its durations.

A job processes what has landed, then stops, or runs on by its
:class:`~loglens.streaming.landing.Schedule`.  It returns its report as a
DataFrame read back from the output folder, empty while nothing has landed.
Two patterns keep results exactly-once:

* Archives, and jobs whose answers are sums over records, read the input once
  per micro-batch in ``foreachBatch`` and write their rows or small partial
  counts, with any side outputs, under the micro-batch id
  (:class:`BatchOutputs`); reports roll partial counts up.
* Jobs with SQL or per-key state keep Spark's streaming state (update mode)
  and record each micro-batch's updated rows in a :class:`ChangeLog`.

Plain copies use Spark's file sink, which records committed files in its own
log and so never writes a replayed batch twice.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StringType, StructField, StructType

from loglens.functions.accesslog import LOG_FIELDS, RECORD_KEYS, log_field_array, matches_log_format
from loglens.functions.text import decode_utf8, split_on_spaces
from loglens.operators import attributes as attr
from loglens.operators.parse import parse_access_log
from loglens.operators.windows import flatten_window, interval_seconds, running_totals, time_series
from loglens.session import ship_package
from loglens.sinks.archive import key_value_line, message, pair_text_line
from loglens.sinks.writers import FileStore, RowWriter, Writer, write_rows
from loglens.sources.files import fields_of_schemas, json_schemas
from loglens.streaming.changelog import ChangeLog
from loglens.streaming.fs import child_names, committed, exists
from loglens.streaming.landing import ONCE, Schedule, read_feeds, read_landing, run


def _sub(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def ingest_landing(spark: SparkSession, landing: str, output: str, checkpoint: str,
                   max_files_per_trigger: int = 1, schedule: Schedule = ONCE) -> DataFrame:
    """Copy one feed's landing files into a Parquet table, a capped number of files per trigger."""
    stream = read_landing(spark, landing, "access_lines", max_files_per_trigger)
    return _copy(stream, output, checkpoint, schedule)


def ingest_feeds(spark: SparkSession, feed_dirs: dict[str, str], output: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, schedule: Schedule = ONCE) -> DataFrame:
    """Merge one stream per feed into one table of (feed, event_id, received_at, body)."""
    merged = read_feeds(spark, feed_dirs, "feed_events", max_files_per_trigger).select(
        "feed", "event_id", "received_at", "body")
    return _copy(merged, output, checkpoint, schedule)


def _copy(stream: DataFrame, output: str, checkpoint: str, schedule: Schedule) -> DataFrame:
    """Append a stream's rows to the Parquet table ``output``."""
    def copied() -> DataFrame:
        spark = stream.sparkSession
        if not exists(spark, f"{output.rstrip('/')}/_spark_metadata/0"):
            return spark.createDataFrame([], stream.schema)
        return spark.read.schema(stream.schema).parquet(output)

    return run(stream.writeStream.format("parquet").option("path", output), checkpoint, copied, schedule)


def _log_updates(agg: DataFrame, log: ChangeLog, checkpoint: str, report: Callable[[], DataFrame],
                 schedule: Schedule) -> DataFrame:
    """Keep the changed rows of an aggregated stream in ``log``."""
    log.create(agg)
    return run(agg.writeStream.outputMode("update").foreachBatch(log), checkpoint, report, schedule)


def traffic_counts(spark: SparkSession, landing: str, output: str, checkpoint: str,
                   batch: str = "10 seconds", length: str = "40 seconds", slide: str = "20 seconds",
                   max_files_per_trigger: int | None = None, schedule: Schedule = ONCE) -> DataFrame:
    """Per-batch GET and method counts, running method totals and window status counts.

    One streaming query reads the landing folder once.  Batches of ``batch``
    and windows of ``length`` sliding by ``slide`` are all unions of panes
    whose length divides the three durations, so each micro-batch is reduced
    to record counts per (pane, method, resp_code) and written, with its
    rejected lines, under its micro-batch id; a replayed micro-batch finds its
    output committed and adds nothing.  The report rolls panes up into batches
    and windows, derives running totals and the GET count of every batch (0
    for idle ones), and writes the per-window status sums and value lists to
    ``output/window_values``.  Output rows: output, start, end, key, n.
    """
    pane = math.gcd(interval_seconds(batch), interval_seconds(length), interval_seconds(slide))

    def pane_counts(lines: DataFrame) -> DataFrame:
        records = parse_access_log(lines.where("_ok").drop("_ok"))
        return records.groupBy(F.window("arrival_ts", f"{pane} seconds").start.alias("pane"),
                               "method", "resp_code").agg(F.count(F.lit(1)).alias("n"))

    outputs = BatchOutputs(output, {"pane_counts": pane_counts,
                                    "rejects": lambda b: b.where(~F.col("_ok")).drop("_ok")},
                           prepare=lambda b: b.withColumn("_ok", matches_log_format("line")))
    lines = read_landing(spark, landing, "access_lines", max_files_per_trigger)

    def report() -> DataFrame:
        window_status_side_outputs(spark, output, length, slide).write.mode("overwrite").parquet(
            _sub(output, "window_values"))
        return traffic_report(spark, output, batch, length, slide)

    return outputs.run(lines, checkpoint, report, schedule)


def _panes(spark: SparkSession, output: str) -> DataFrame:
    """Record counts per (pane, method, resp_code), summed over micro-batches."""
    return BatchOutputs(output, {}).read_merged(spark, "pane_counts", ["pane", "method", "resp_code"])


def traffic_report(spark: SparkSession, output: str, batch: str = "10 seconds",
                   length: str = "40 seconds", slide: str = "20 seconds") -> DataFrame:
    """The traffic-count report from the pane counts written by :func:`traffic_counts`."""
    step = interval_seconds(batch)
    panes = _panes(spark, output)
    per_method = (panes.groupBy(F.window("pane", batch).alias("window"), "method")
                  .agg(F.sum("n").alias("n")))
    per_method = flatten_window(per_method, "batch")
    statuses = _window_status(panes, length, slide)

    def end_of(start_col: Column) -> Column:
        return start_col + F.expr(f"INTERVAL {step} SECONDS")

    bounds = per_method.agg(F.min("batch_start").alias("lo"), F.max("batch_start").alias("hi"))
    series = time_series(bounds, "lo", "hi", step, "batch_start")
    gets = per_method.where(F.col("method").contains("GET")).groupBy("batch_start").agg(F.sum("n").alias("n"))
    batch_get = series.join(gets, "batch_start", "left").select(
        F.lit("batch_get").alias("output"), F.col("batch_start").alias("start"),
        end_of(F.col("batch_start")).alias("end"), F.lit(None).cast("string").alias("key"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    batch_method = per_method.select(F.lit("batch_method").alias("output"), F.col("batch_start").alias("start"),
                                     F.col("batch_end").alias("end"), F.col("method").alias("key"),
                                     F.col("n").cast("bigint").alias("n"))
    running = running_totals(per_method.select("batch_start", "method", "n"), "method", "batch_start", step)
    running_method = running.select(F.lit("running_method").alias("output"), F.col("batch_start").alias("start"),
                                    end_of(F.col("batch_start")).alias("end"), F.col("method").alias("key"), "n")
    window_status = statuses.select(F.lit("window_status").alias("output"), F.col("window_start").alias("start"),
                                    F.col("window_end").alias("end"), F.col("resp_code").alias("key"), "n")
    return batch_get.unionByName(batch_method).unionByName(running_method).unionByName(window_status)


def _window_status(panes: DataFrame, length: str, slide: str) -> DataFrame:
    """Records per sliding window and status code, rolled up from pane counts.

    A pane lies wholly inside every window that contains its start, so the
    window of the pane start places all of its records.
    """
    per_window = (panes.groupBy(F.window("pane", length, slide).alias("window"), "resp_code")
                  .agg(F.sum("n").cast("bigint").alias("n")))
    return flatten_window(per_window)


def window_status_side_outputs(spark: SparkSession, output: str, length: str = "40 seconds",
                               slide: str = "20 seconds") -> DataFrame:
    """Per window and status code: the record count, the sum of the values and the value list.

    Every record contributes the value 1, so the list is kept as (value,
    multiplicity) runs: ``value_runs`` holds one entry whatever the window's
    size, and ``F.flatten(F.transform(...array_repeat...))`` expands it when a
    consumer needs the literal list.
    """
    statuses = _window_status(_panes(spark, output), length, slide)
    runs = F.array(F.struct(F.lit(1).cast("bigint").alias("value"), F.col("n").alias("multiplicity")))
    return statuses.select("window_start", "window_end", "resp_code", "n", F.col("n").alias("total"),
                           runs.alias("value_runs"))


def window_value_lists(spark: SparkSession, output: str, length: str = "40 seconds",
                       slide: str = "20 seconds") -> DataFrame:
    """The values of each window and status code written out, one per record, with their sum."""
    runs = window_status_side_outputs(spark, output, length, slide)
    values = F.flatten(F.transform("value_runs", lambda r: F.array_repeat(r["value"], r["multiplicity"].cast("int"))))
    return runs.select("window_start", "window_end", "resp_code", "total", values.alias("vals"))


ARCHIVES = ("typed", "text", "key_value", "messages")


def log_archive(spark: SparkSession, landing: str, output: str, checkpoint: str,
                batch: str = "10 seconds", max_files_per_trigger: int | None = None,
                writer: Writer | Callable[[str, str], str] = message, archives: Sequence[str] = ARCHIVES,
                rows_per_file: int = 5_000_000, schedule: Schedule = ONCE) -> DataFrame:
    """Archive the nine key/value pairs of every record, per batch of arrival time.

    One query reads and parses the landing folder once and writes, per
    micro-batch, the chosen ``archives``: ``typed`` Parquet (batch_ms, line_id, key, value),
    ``text`` with '(key,value)' lines, tab-separated ``key_value`` lines, and
    ``messages``, what the ``writer`` reported (a :class:`Writer` or a function
    of key and value).  Lines that do not parse go to ``rejects``.  The first
    three are partitioned by batch_ms, with one file per batch unless it has more
    than ``rows_per_file`` pairs.  Returns the first of the chosen archives read back.
    """
    def parsed(lines: DataFrame) -> DataFrame:
        ok = matches_log_format("line")
        batch_ms = (F.unix_micros(F.window("arrival_ts", batch).start) / 1000).cast("bigint")
        # Only rejects need the line itself; a micro-batch is kept while its archives are written.
        columns = [F.when(~ok, F.col("line")).alias("line") if c == "line" else F.col(c) for c in lines.columns]
        # Spark would split a line anew for each of its fields if the fields depended on ``ok`` instead.
        fields = log_field_array(F.when(ok, F.col("line")))
        return lines.select(*columns, ok.alias("_ok"), batch_ms.alias("batch_ms"), *[fields[i].alias(name) for i, name in enumerate(LOG_FIELDS)])

    def pairs(lines: DataFrame) -> DataFrame:
        return attr.log_attributes(lines.where("_ok"), ids=("batch_ms", "line_id"))

    def by_batch(lines: DataFrame) -> DataFrame:
        """The records of each batch together, so that tasks write few files."""
        per_batch = lines.where("_ok").groupBy("batch_ms").count()
        busiest, total = per_batch.agg(F.max("count"), F.sum("count")).first()
        files = 1 + len(RECORD_KEYS) * (busiest or 0) // rows_per_file
        # A set number of tasks, as Spark would merge small ones and leave all folders to one.
        tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), len(RECORD_KEYS) * (total or 0) // rows_per_file)
        # Records move, not their pairs, which are nine times as many rows.
        records = lines.where("_ok").select("_ok", "batch_ms", "line_id", *LOG_FIELDS)
        return records.repartition(tasks, "batch_ms", F.pmod(F.hash("line_id"), F.lit(files)))

    def batch_pairs(lines: DataFrame) -> DataFrame:
        return pairs(outputs.once(by_batch, lines) if len(partitioned & set(archives)) > 1 else by_batch(lines))

    ship_package(spark)
    hand_over = writer if isinstance(writer, Writer) else RowWriter(writer)
    partitioned = {"typed", "text", "key_value"}
    written = {
        "typed": batch_pairs,
        "text": lambda b: batch_pairs(b).select("batch_ms", pair_text_line().alias("value")),
        "key_value": lambda b: batch_pairs(b).select("batch_ms", key_value_line().alias("value")),
        "messages": lambda b: write_rows(pairs(b), hand_over, outputs.batch_id, "batch_ms bigint, message string"),
    }
    rejects = {"rejects": lambda b: b.where(~F.col("_ok")).select(*lines.columns)}
    outputs = BatchOutputs(output, {name: written[name] for name in archives} | rejects, prepare=parsed,
                           text=("text", "key_value"), partition_by={n: "batch_ms" for n in partitioned})
    lines = read_landing(spark, landing, "access_lines", max_files_per_trigger)
    return outputs.run(lines, checkpoint, lambda: read_archive(spark, output, archives[0]), schedule)


def read_archive(spark: SparkSession, output: str, name: str = "typed") -> DataFrame:
    """One of the archives written by :func:`log_archive`."""
    if name == "typed":
        return archived_pairs(spark, output)
    if name == "messages":
        return BatchOutputs(output, {}).read(spark, name, "batch_ms bigint, message string")
    return archived_lines(spark, output, name)


def archived_pairs(spark: SparkSession, output: str) -> DataFrame:
    """The typed archive written by :func:`log_archive`."""
    archive = BatchOutputs(output, {}).read(spark, "typed", "batch_ms bigint, line_id bigint, key string, value string")
    return archive.select("batch_ms", "line_id", "key", "value")


def archived_lines(spark: SparkSession, output: str, name: str = "text") -> DataFrame:
    """The lines of the ``text`` or ``key_value`` archive with their batch: batch_ms, line."""
    archive = BatchOutputs(output, {}, text=(name,)).read(spark, name, "value string, batch_ms bigint")
    return archive.select("batch_ms", F.col("value").alias("line"))


def record_store(spark: SparkSession, landing: str, output: str, checkpoint: str, store: Writer | None = None,
                 max_files_per_trigger: int | None = None, schedule: Schedule = ONCE) -> DataFrame:
    """Store every record by its ``line_id`` in an external store, over one connection per partition.

    By default the store is a :class:`FileStore` under ``output/store``, and its content is returned;
    with another ``store`` the micro-batches that it took are.  Lines that do not parse go to
    ``output/rejects``.
    """
    ship_package(spark)
    lines = read_landing(spark, landing, "access_lines", max_files_per_trigger)
    files = FileStore(_sub(output, "store"))

    def stored(b: DataFrame) -> DataFrame:
        records = parse_access_log(b.where("_ok")).select("line_id", "feed", "arrival_ts", *LOG_FIELDS)
        kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in records.schema)
        told = write_rows(records, store or files, outputs.batch_id, kind)
        return told.agg(F.count(F.lit(1)).alias("reported"))

    outputs = BatchOutputs(output, {"stored": stored, "rejects": lambda b: b.where(~F.col("_ok")).drop("_ok")},
                           prepare=lambda b: b.withColumn("_ok", matches_log_format("line")))

    def content() -> DataFrame:
        batches = outputs.read(spark, "stored").where("batch_id >= 0").select("batch_id")
        if store is not None:
            return batches
        schema = parse_access_log(spark.createDataFrame([], lines.schema)).select("line_id", "feed", "arrival_ts", *LOG_FIELDS).schema
        return files.table(schema, "line_id", batches)

    return outputs.run(lines, checkpoint, content, schedule)


def window_sql(spark: SparkSession, landing: str, output: str, checkpoint: str,
               length: str = "40 seconds", slide: str = "20 seconds", sql: str | None = None,
               view: str = "log_windows", max_files_per_trigger: int | None = None,
               arrival_delay: str | None = None, schedule: Schedule = ONCE) -> DataFrame:
    """SQL over every sliding window of JSON-encoded log records.

    Parsed records are encoded as JSON objects with the nine reference keys,
    decoded again with the fixed record schema (written to ``output/schema``
    as the job's schema report) and exposed, one row per record and window,
    as the view ``view`` with a ``window`` column.  The statement must group
    by ``window``; the default counts records per method.  Every record counts,
    however late its file lands, and the state keeps a row per group.  Only with
    ``arrival_delay`` are windows closed that far behind the newest arrival;
    later records are then left out.
    """
    schema = StructType([StructField(k, StringType()) for k in RECORD_KEYS])
    lines = read_landing(spark, landing, "access_lines", max_files_per_trigger)
    records = parse_access_log(lines)
    if arrival_delay:
        records = records.withWatermark("arrival_ts", arrival_delay)
    encoded = attr.logs_to_json(records, ids=("line_id", "arrival_ts"))
    decoded = encoded.select("arrival_ts", F.from_json("json", schema).alias("r")).select("arrival_ts", "r.*")
    decoded.select(F.window("arrival_ts", length, slide).alias("window"), *RECORD_KEYS) \
        .createOrReplaceTempView(view)
    result = spark.sql(sql or f"SELECT window, method, count(*) AS total FROM {view} GROUP BY window, method")
    spark.createDataFrame([(f.name, f.dataType.simpleString()) for f in schema.fields],
                          "field string, data_type string").write.mode("overwrite").parquet(_sub(output, "schema"))
    log = ChangeLog(_sub(output, "windows"))
    keys = [c for c in result.columns if c != "total"]
    return _log_updates(result, log, _sub(checkpoint, "windows"),
                        lambda: flatten_window(log.latest(spark, keys, ["total"])), schedule)


def window_schemas(spark: SparkSession, landing: str, output: str, checkpoint: str, length: str = "40 seconds",
                   slide: str = "20 seconds", max_files_per_trigger: int | None = None, schedule: Schedule = ONCE) -> DataFrame:
    """Fields and value types in the JSON log records of every sliding window, so that a change of format shows.

    A micro-batch adds the number of records with each schema per window; types
    are decided when read.  Returns window_start, window_end, field and data_type.
    """
    outputs = BatchOutputs(output, {"schemas": lambda b: json_schemas(b, "payload", F.window("received_at", length, slide).alias("window"))})
    logs = read_landing(spark, landing, "json_logs", max_files_per_trigger)
    return outputs.run(logs, checkpoint, lambda: flatten_window(
        fields_of_schemas(outputs.read_merged(spark, "schemas", ["window", "schema"]), "window")), schedule)


def window_graph(spark: SparkSession, landing: str, output: str, checkpoint: str,
                 length: str = "40 seconds", slide: str = "20 seconds",
                 max_files_per_trigger: int | None = None, schedule: Schedule = ONCE) -> DataFrame:
    """Per sliding window: vertex and edge counts of its client traffic graph and its addresses.

    The graph of a window is a star per address with four leaves per record,
    so it is fully described by the records per (window, ip).  One streaming
    query reads the landing folder once and reduces each micro-batch to
    record counts per (pane, ip) and per (pane, request), where panes divide
    the window length and slide; both are written under the micro-batch id,
    so a replay adds nothing.  Windows are rolled up from panes when read.
    Returns window_start, window_end, n_vertices (D + 4N), n_edges (4N) and
    n_ips (D).
    """
    pane = f"{math.gcd(interval_seconds(length), interval_seconds(slide))} seconds"

    def per_pane(key: str):
        def fn(records: DataFrame) -> DataFrame:
            return (records.groupBy(F.window("arrival_ts", pane).start.alias("pane"), key)
                    .agg(F.count(F.lit(1)).alias("n")))
        return fn

    outputs = BatchOutputs(output, {"pane_ips": per_pane("ip"), "pane_urls": per_pane("request")},
                           prepare=lambda b: parse_access_log(b).select("arrival_ts", "ip", "request"))
    lines = read_landing(spark, landing, "access_lines", max_files_per_trigger)
    return outputs.run(lines, checkpoint, lambda: window_graph_report(spark, output, length, slide), schedule)


def _window_key_counts(spark: SparkSession, output: str, name: str, key: str, length: str,
                       slide: str) -> DataFrame:
    """Records per (window, key) rolled up from the pane counts ``name``."""
    panes = BatchOutputs(output, {}).read_merged(spark, name, ["pane", key])
    return (panes.groupBy(F.window("pane", length, slide).alias("window"), key)
            .agg(F.sum("n").cast("bigint").alias("n")))


def window_graph_report(spark: SparkSession, output: str, length: str = "40 seconds",
                        slide: str = "20 seconds") -> DataFrame:
    ips = _window_key_counts(spark, output, "pane_ips", "ip", length, slide)
    per_window = ips.groupBy("window").agg(F.count(F.lit(1)).alias("n_ips"), F.sum("n").alias("_n"))
    return flatten_window(per_window.select(
        "window", (F.col("n_ips") + 4 * F.col("_n")).alias("n_vertices"),
        (4 * F.col("_n")).alias("n_edges"), "n_ips"))


def window_graph_ips(spark: SparkSession, output: str, length: str = "40 seconds",
                     slide: str = "20 seconds") -> DataFrame:
    """The distinct IP vertices ('IP=<ip>') of each window."""
    ips = _window_key_counts(spark, output, "pane_ips", "ip", length, slide)
    return flatten_window(ips.select("window", F.concat(F.lit("IP="), "ip").alias("vertex")))


def window_graph_urls(spark: SparkSession, output: str, length: str = "40 seconds",
                      slide: str = "20 seconds") -> DataFrame:
    """Hits of each request vertex ('Request=<request>') per window."""
    urls = _window_key_counts(spark, output, "pane_urls", "request", length, slide)
    return flatten_window(urls.select("window", F.concat(F.lit("Request="), "request").alias("label"), "n"))


def feed_batch_counts(spark: SparkSession, feed_dirs: dict[str, str], output: str, checkpoint: str,
                      batch: str = "2 seconds", max_files_per_trigger: int | None = None,
                      schedule: Schedule = ONCE) -> DataFrame:
    """Events per batch of receive time over all feeds, 0 for idle batches between busy ones.

    One query merges a stream per feed and, per micro-batch, writes the
    decoded lines (invalid UTF-8 replaced) to ``output/lines`` and the event
    count per batch to ``output/batch_counts``, both under the micro-batch
    id, so a replay adds nothing.  Every event counts once whatever its body.
    """
    def decoded(events: DataFrame) -> DataFrame:
        return events.select("event_id", "feed", "received_at", decode_utf8("body").alias("line"))

    def counts(events: DataFrame) -> DataFrame:
        return (events.groupBy(F.window("received_at", batch).start.alias("batch_start"))
                .agg(F.count(F.lit(1)).alias("n")))

    outputs = BatchOutputs(output, {"lines": decoded, "batch_counts": counts})
    events = read_feeds(spark, feed_dirs, "feed_events", max_files_per_trigger)

    def report() -> DataFrame:
        per_batch = outputs.read_merged(spark, "batch_counts", ["batch_start"])
        bounds = per_batch.agg(F.min("batch_start").alias("lo"), F.max("batch_start").alias("hi"))
        series = time_series(bounds, "lo", "hi", interval_seconds(batch), "batch_start")
        return series.join(per_batch, "batch_start", "left").select(
            "batch_start", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))

    return outputs.run(events, checkpoint, report, schedule)


def client_sessions(spark: SparkSession, landing: str, output: str, checkpoint: str, pause: str = "30 minutes",
                    max_files_per_trigger: int | None = None, schedule: Schedule = ONCE) -> DataFrame:
    """Each client's requests as visits: a visit ends where nothing arrives for longer than ``pause``.

    Arrivals less than ``pause`` apart share a visit, so a micro-batch is reduced
    to the first and last arrival of each client in every interval of that length, and to
    the requests made in it.  Visits are joined from these intervals when read:
    a late file may close a gap between two, and the order of files changes nothing.
    Returns ip, session_start, session_end, n and n_urls, the distinct requests.
    """
    interval = F.window("arrival_ts", pause).start.alias("pane")

    def spans(records: DataFrame) -> DataFrame:
        return records.groupBy("ip", interval).agg(F.min("arrival_ts").alias("first"), F.max("arrival_ts").alias("last"),
                                                   F.count(F.lit(1)).alias("n"))

    def urls(records: DataFrame) -> DataFrame:
        return records.groupBy("ip", interval, "request").agg(F.count(F.lit(1)).alias("n"))

    outputs = BatchOutputs(output, {"spans": spans, "urls": urls},
                           prepare=lambda b: parse_access_log(b).select("arrival_ts", "ip", "request"))
    lines = read_landing(spark, landing, "access_lines", max_files_per_trigger)

    def report() -> DataFrame:
        merged = outputs.read_merged(spark, "spans", ["ip", "pane"], {"first": F.min, "last": F.max, "n": F.sum})
        in_order = Window.partitionBy("ip").orderBy("pane")
        quiet = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order)) > interval_seconds(pause) * 1_000_000
        starts = merged.withColumn("start", F.when(F.coalesce(quiet, F.lit(True)), F.col("first")))
        visits = starts.withColumn("session_start", F.last("start", ignorenulls=True).over(in_order)).drop("start")
        requests = outputs.read_merged(spark, "urls", ["ip", "pane", "request"]).select("ip", "pane", "request")
        distinct = (requests.join(visits.select("ip", "pane", "session_start"), ["ip", "pane"])
                    .groupBy("ip", "session_start", "request").agg(F.lit(1).alias("one"))
                    .groupBy("ip", "session_start").agg(F.count("one").alias("n_urls")))
        totals = visits.groupBy("ip", "session_start").agg(F.max("last").alias("session_end"), F.sum("n").alias("n"))
        return totals.join(distinct, ["ip", "session_start"]).select("ip", "session_start", "session_end", "n", "n_urls")

    return outputs.run(lines, checkpoint, report, schedule)


def word_counts(spark: SparkSession, landing: str, output: str, checkpoint: str,
                batch: str = "2 seconds", max_files_per_trigger: int | None = None,
                schedule: Schedule = ONCE) -> DataFrame:
    """Words per batch of send time, split on single spaces as Java's split(" ") does.

    Each micro-batch adds its own counts, so a line counts however late it lands.
    """
    def counts(lines: DataFrame) -> DataFrame:
        tokens = lines.select("sent_at", F.explode(split_on_spaces("line")).alias("word"))
        return tokens.groupBy(F.window("sent_at", batch).start.alias("batch_start"), "word").agg(F.count(F.lit(1)).alias("n"))

    outputs = BatchOutputs(output, {"word_counts": counts})
    lines = read_landing(spark, landing, "typed_lines", max_files_per_trigger)
    return outputs.run(lines, checkpoint, lambda: outputs.read_merged(spark, "word_counts", ["batch_start", "word"]),
                       schedule)


def method_totals(spark: SparkSession, landing: str, output: str, checkpoint: str,
                  max_files_per_trigger: int | None = None, schedule: Schedule = ONCE) -> DataFrame:
    """Running request totals per method, kept in the query's state across runs."""
    records = parse_access_log(read_landing(spark, landing, "access_lines", max_files_per_trigger))
    totals = records.groupBy("method").agg(F.count(F.lit(1)).alias("n"))
    log = ChangeLog(_sub(output, "method_totals"))
    return _log_updates(totals, log, _sub(checkpoint, "method_totals"),
                        lambda: log.latest(spark, ["method"], ["n"]), schedule)


def dedupe_lines(spark: SparkSession, landing: str, output: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, schedule: Schedule = ONCE) -> DataFrame:
    """Keep one row per delivery id, however far apart its copies land.

    A redelivery repeats the whole row, so copies share their arrival time.  The
    output is partitioned by arrival hour first, and a micro-batch lists and reads
    only the hours that it touches, however long the stream has run.  A replayed
    micro-batch leaves its own rows out of the comparison and writes them anew.
    """
    root = output.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        hour = F.coalesce(F.date_format("arrival_ts", "yyyyMMddHH").cast("long"), F.lit(0))
        rows = batch.dropDuplicates(["line_id"]).select("*", hour.alias("arrival_hour"), F.lit(batch_id).cast("long").alias("batch_id"))
        rows = rows.persist()
        try:
            hours = [f"{root}/arrival_hour={r[0]}" for r in rows.select("arrival_hour").distinct().collect()]
            new = rows
            if known := [path for path in hours if exists(session, path)]:
                seen = session.read.schema(rows.schema).option("basePath", root).parquet(*known).where(F.col("batch_id") < batch_id)
                new = rows.join(seen.select("arrival_hour", "line_id"), ["arrival_hour", "line_id"], "left_anti")
            new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("arrival_hour", "batch_id").parquet(root)
        finally:
            rows.unpersist()

    lines = read_landing(spark, landing, "access_lines", max_files_per_trigger)

    def kept() -> DataFrame:
        if not child_names(spark, root):
            return spark.createDataFrame([], lines.schema)
        return spark.read.schema(lines.schema).parquet(root).select(*lines.columns)

    return run(lines.writeStream.foreachBatch(write), checkpoint, kept, schedule)


def event_time_status_counts(spark: SparkSession, landing: str, output: str, checkpoint: str,
                             length: str = "40 seconds", slide: str = "20 seconds",
                             lateness: str = "40 seconds", max_files_per_trigger: int | None = None,
                             schedule: Schedule = ONCE, compact_after: int = 50) -> DataFrame:
    """Status codes per window of logged time, dropping records that arrive too late.

    A record counts in a window only when it arrived before the window end
    plus ``lateness``.  That depends on the record alone: neither the order in
    which files land nor the dates of other records change it.  Windows too old
    for records that arrive now are closed: their counts leave the running state
    for files that are not written again.  Files that land late add to them.
    """
    wait = F.expr(f"INTERVAL {interval_seconds(lateness)} SECONDS")

    def counts(lines: DataFrame) -> DataFrame:
        rows = parse_access_log(lines).where(F.col("ts").isNotNull()).select(
            F.window("ts", length, slide).alias("window"), "resp_code", "arrival_ts")
        return rows.where(F.col("arrival_ts") < F.col("window.end") + wait).groupBy("window", "resp_code").agg(
            F.count(F.lit(1)).alias("n"), F.max("arrival_ts").alias("last_arrival"))

    def closed(merged: DataFrame) -> Column:
        return F.col("window.end") + wait <= merged.agg(F.max("last_arrival")).scalar()

    outputs = BatchOutputs(output, {"status_counts": counts})
    lines = read_landing(spark, landing, "access_lines", max_files_per_trigger)
    return outputs.run(lines, checkpoint, lambda: flatten_window(outputs.read_merged(
        spark, "status_counts", ["window", "resp_code"], {"n": F.sum, "last_arrival": F.max},
        compact_after, closed).drop("last_arrival")), schedule)


def url_totals(spark: SparkSession, landing: str, output: str, checkpoint: str,
               max_files_per_trigger: int | None = None, schedule: Schedule = ONCE) -> DataFrame:
    """Hit totals and last arrival per requested URL.

    The table keyed by URL is the query's own state: each micro-batch inserts its new
    URLs and updates those it knows, at the cost of its own keys.  The new totals
    are logged under its id, so a replayed micro-batch changes nothing.
    """
    totals = parse_access_log(read_landing(spark, landing, "access_lines", max_files_per_trigger)).groupBy("request").agg(
        F.count(F.lit(1)).alias("hits"), F.max("arrival_ts").alias("last_arrival"))
    log = ChangeLog(_sub(output, "url_totals"))
    return _log_updates(totals, log, checkpoint, lambda: log.latest(spark, ["request"], ["hits", "last_arrival"]), schedule)


def method_counts(batch: DataFrame) -> DataFrame:
    """The default batch function: requests per method in the batch."""
    return batch.groupBy("method").agg(F.count(F.lit(1)).alias("n"))


#: Files that a task may fill side by side when an output's folders are split by a column.
OPEN_FILES = 16


def _save_unsorted(spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
    """Save a partitioned table without first sorting each task's rows by partition.

    The sort holds all rows of a task in memory or spills them.  Spark still does it for
    the rest of a task that meets more than ``OPEN_FILES`` partitions.
    """
    conf, name = spark.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name)
    conf.set(name, OPEN_FILES)
    try:
        writer.save(path)
    finally:
        conf.set(name, before)


class BatchOutputs:
    """foreachBatch target running table functions on each micro-batch.

    ``outputs`` maps an output name to a function of the batch's DataFrame;
    each result is written under ``<root>/<name>/batch_id=<id>``.  The batch
    is kept in executor storage while its outputs are written, so one read of
    the input feeds all of them, and a replayed batch finds its outputs
    committed and writes nothing again.  Outputs named in ``text`` are text
    files, the others Parquet; ``partition_by`` names the column that an
    output's folders are split by.
    """

    def __init__(self, root: str, outputs: dict, prepare=None, text: Sequence[str] = (),
                 partition_by: dict[str, str] | None = None):
        self.root = root.rstrip("/")
        self.outputs = outputs
        self.prepare = prepare
        self.text = text
        self.partition_by = partition_by or {}
        #: The micro-batch that is being written, for functions that need its id.
        self.batch_id = -1
        self._kept: dict[Callable, DataFrame] = {}

    def once(self, fn: Callable[[DataFrame], DataFrame], batch: DataFrame) -> DataFrame:
        """``fn`` of the micro-batch, computed for the first output that needs it and kept on disk for the others."""
        if fn not in self._kept:
            self._kept[fn] = fn(batch).persist(StorageLevel.DISK_ONLY)
        return self._kept[fn]

    def run(self, stream: DataFrame, checkpoint: str, report: Callable[[], DataFrame],
            schedule: Schedule = ONCE) -> DataFrame:
        """Feed ``stream`` to the outputs and return the report."""
        spark = stream.sparkSession
        if any(not child_names(spark, f"{self.root}/{name}") for name in self.outputs):
            # Empty tables, so that a report can be read before anything has landed.
            self(spark.createDataFrame([], stream.schema), -1)
        return run(stream.writeStream.foreachBatch(self), checkpoint, report, schedule)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        todo = {name: fn for name, fn in self.outputs.items()
                if not committed(spark, f"{self.root}/{name}/batch_id={batch_id}")}
        if not todo:
            return
        self.batch_id = batch_id
        data = self.prepare(batch) if self.prepare else batch
        data = data.persist()
        try:
            for name, fn in todo.items():
                rows = fn(data) if batch_id >= 0 else fn(data).limit(0)
                writer = rows.write.mode("overwrite").format("text" if name in self.text else "parquet")
                path = f"{self.root}/{name}/batch_id={batch_id}"
                if name in self.partition_by:
                    _save_unsorted(spark, writer.partitionBy(self.partition_by[name]), path)
                else:
                    writer.save(path)
        finally:
            for rows in (*self._kept.values(), data):
                rows.unpersist()
            self._kept.clear()

    def _batch_ids(self, spark: SparkSession, name: str) -> list[int]:
        table = f"{self.root}/{name}"
        return sorted(int(n.split("=", 1)[1]) for n in child_names(spark, table)
                      if n.startswith("batch_id=") and committed(spark, f"{table}/{n}"))

    def read(self, spark: SparkSession, name: str, schema: str | None = None) -> DataFrame:
        """The rows of every committed micro-batch; without ``schema``, with their batch_id."""
        table = f"{self.root}/{name}"
        reader = spark.read.format("text" if name in self.text else "parquet").option("basePath", table)
        if schema:
            reader = reader.schema(schema)
        rows = reader.load([f"{table}/batch_id={i}" for i in self._batch_ids(spark, name)])
        return rows.drop("batch_id") if schema else rows

    def read_merged(self, spark: SparkSession, name: str, keys: list[str],
                    merge: dict[str, Callable[[str], Column]] | None = None, compact_after: int = 50,
                    closed: Callable[[DataFrame], Column] | None = None) -> DataFrame:
        """One row per ``keys`` over every committed micro-batch of output ``name``.

        ``merge`` gives the aggregate that joins the partial values of each column, by
        default the sum of ``n``.  The rows up to some micro-batch are kept as snapshots under
        ``<root>/<name>_snapshots/upto=<id>``; a read takes the newest one
        plus the micro-batches after it, and writes a new snapshot once
        ``compact_after`` newer micro-batches have piled up, so reading does
        not slow down as the stream ages.

        ``closed`` tells from the merged rows which of them will hardly change any more.
        A snapshot keeps those apart, and later ones don't hold them again.  With it,
        only one process at a time may read, as a read may write a snapshot.
        """
        merge = merge or {"n": F.sum}
        table, snaps = f"{self.root}/{name}", f"{self.root}/{name}_snapshots"
        done = [int(n.split("=", 1)[1]) for n in child_names(spark, snaps)
                if n.startswith("upto=") and committed(spark, f"{snaps}/{n}")]
        upto = max(done) if done else None
        ids = self._batch_ids(spark, name)
        newer = [i for i in ids if upto is None or i > upto]
        # Only what was committed when the ids were listed: a batch that is being
        # written now belongs to the next read, and to a later snapshot.
        paths = [f"{table}/batch_id={i}" for i in newer]
        if closed is None:
            still_open, settled = [f"{snaps}/upto={upto}"] if done else [], []
        else:
            still_open = [p for p in [f"{snaps}/upto={upto}/closed=false"] if exists(spark, p)]
            settled = [p for i in done if exists(spark, p := f"{snaps}/upto={i}/closed=true")]

        def merged(*paths: str) -> DataFrame:
            rows = spark.read.parquet(*paths) if paths else spark.read.parquet(f"{table}/batch_id={ids[0]}").limit(0)
            return rows.select(*keys, *merge).groupBy(*keys).agg(*[fn(c).alias(c) for c, fn in merge.items()])

        if len(newer) >= compact_after:
            rows = merged(*paths, *still_open)
            writer = rows.write if closed is None else rows.withColumn("closed", F.coalesce(closed(rows), F.lit(False))).write.partitionBy("closed")
            writer.mode("overwrite").parquet(f"{snaps}/upto={newer[-1]}")
            return self.read_merged(spark, name, keys, merge, compact_after, closed)
        return merged(*paths, *still_open, *settled)


def batch_transform(spark: SparkSession, landing: str, output: str, checkpoint: str, fn=method_counts,
                    max_files_per_trigger: int | None = None, schedule: Schedule = ONCE) -> DataFrame:
    """Apply a table-to-table function to the parsed records of every micro-batch.

    Returns the function's result for each batch with its batch_id.
    """
    target = BatchOutputs(output, {"result": fn}, prepare=parse_access_log)
    lines = read_landing(spark, landing, "access_lines", max_files_per_trigger)
    return target.run(lines, checkpoint, lambda: target.read(spark, "result"), schedule)


def foreach_batch(spark: SparkSession, landing: str, output: str, checkpoint: str,
                  max_files_per_trigger: int | None = None, schedule: Schedule = ONCE) -> DataFrame:
    """Feed several outputs from each micro-batch: method counts, status counts and rejects.

    Returns all per-batch counts as (output, batch_id, key, n).
    """
    def with_flag(batch: DataFrame) -> DataFrame:
        return batch.withColumn("_ok", matches_log_format("line"))

    outputs = {
        "methods": lambda b: method_counts(parse_access_log(b.where("_ok").drop("_ok"))),
        "statuses": lambda b: parse_access_log(b.where("_ok").drop("_ok")).groupBy("resp_code").agg(
            F.count(F.lit(1)).alias("n")),
        "rejects": lambda b: b.where(~F.col("_ok")).drop("_ok"),
    }
    target = BatchOutputs(output, outputs, prepare=with_flag)
    lines = read_landing(spark, landing, "access_lines", max_files_per_trigger)

    def report() -> DataFrame:
        methods = target.read(spark, "methods").select(F.lit("methods").alias("output"), "batch_id",
                                                       F.col("method").alias("key"), "n")
        statuses = target.read(spark, "statuses").select(F.lit("statuses").alias("output"), "batch_id",
                                                         F.col("resp_code").alias("key"), "n")
        return methods.unionByName(statuses)

    return target.run(lines, checkpoint, report, schedule)


def add_counts(runs: pd.DataFrame, state: int | None) -> int:
    """The default fold: the old total plus the number of new values.

    ``runs`` holds (value, count) pairs, ``state`` the previous total or None.
    """
    return int(runs["count"].sum()) + (0 if state is None else int(state))


def _value_runs(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal (key, value) rows of each block as one row with their count."""
    for part in parts:
        runs = pa.Table.from_batches([part]).group_by(["key", "value"]).aggregate([([], "count_all")])
        yield from runs.rename_columns(["key", "value", "count"]).to_batches()


def keyed_state_update(spark: SparkSession, landing: str, output: str, checkpoint: str,
                       key: str = "method", value: Column | None = None, fold=add_counts, state_type: str = "bigint",
                       max_files_per_trigger: int | None = None, schedule: Schedule = ONCE) -> DataFrame:
    """Keep per-key state folded by a user function across micro-batches and runs.

    ``fold(runs, state)`` gets new values of a key as (value, count) pairs, in one
    call or several, with the state so far, and returns the new state.  States live in
    Spark's state store: a micro-batch reads and writes only the keys that it
    has values for.  Equal values are counted before they move, so a busy key
    costs a row per block of input.  The defaults reproduce running request
    totals per method: each record adds a 1.  Returns the latest state of every key (key, state).
    """
    ship_package(spark)

    def update(of: tuple, parts: Iterator[pd.DataFrame], kept: GroupState) -> Iterator[pd.DataFrame]:
        state = kept.get[0] if kept.exists else None
        for runs in parts:
            state = fold(runs[["value", "count"]], state)
        kept.update((state,))
        yield pd.DataFrame({"key": [of[0]], "state": [state]})

    records = parse_access_log(read_landing(spark, landing, "access_lines", max_files_per_trigger))
    values = records.select(F.col(key).cast("string").alias("key"), (F.lit(1) if value is None else value).cast("bigint").alias("value"))
    runs = values.mapInArrow(_value_runs, "key string, value bigint, count bigint")
    states = runs.groupBy("key").applyInPandasWithState(update, f"key string, state {state_type}", f"state {state_type}",
                                                        "update", GroupStateTimeout.NoTimeout)
    log = ChangeLog(_sub(output, "states"))
    return _log_updates(states, log, checkpoint, lambda: log.latest(spark, ["key"], ["state"]), schedule)
