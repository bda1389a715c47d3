"""Streaming jobs: the stream gives the table's answer, across stops and replays."""

import os
from collections import Counter

from pyspark.sql import functions as F

from loglens.plans.logs import log_attributes, records, rejected_lines, window_status_counts
from loglens.sources.tables import read_table
from loglens.streaming import jobs


def _stage(df, time_col, path, n_files, first=0, last=None):
    bounds = df.agg(F.min(F.unix_micros(time_col)), F.max(F.unix_micros(time_col))).first()
    width = (bounds[1] - bounds[0]) // n_files + 1
    keyed = df.withColumn("_f", F.floor((F.unix_micros(time_col) - bounds[0]) / width))
    for i in range(first, n_files if last is None else last):
        keyed.where(F.col("_f") == i).drop("_f").coalesce(1).write.mode("append").parquet(path)


def test_running_totals_survive_restarts(spark, small_dir, tmp_path):
    lines = read_table(spark, small_dir, "access_lines")
    landing, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    for first, last in ((0, 2), (2, 3), (3, 4)):
        _stage(lines, "arrival_ts", landing, 4, first, last)
        got = jobs.method_totals(spark, landing, out, ckpt, max_files_per_trigger=1)
    expected = Counter(r.method for r in records(spark, small_dir).collect())
    assert {r.method: r.n for r in got.collect()} == dict(expected)
    again = jobs.method_totals(spark, landing, out, ckpt)
    assert {r.method: r.n for r in again.collect()} == dict(expected)


def test_traffic_job_window_counts_equal_table(spark, small_dir, tmp_path):
    lines = read_table(spark, small_dir, "access_lines")
    landing = str(tmp_path / "in")
    _stage(lines, "arrival_ts", landing, 3)
    report = jobs.traffic_counts(spark, landing, str(tmp_path / "out"), str(tmp_path / "ckpt"),
                                 max_files_per_trigger=1)
    streamed = Counter((r.start, r.key, r.n) for r in report.where("output = 'window_status'").collect())
    table = Counter((r.window_start, r.resp_code, r.n) for r in window_status_counts(spark, small_dir).collect())
    assert streamed == table
    values = spark.read.parquet(str(tmp_path / "out" / "window_values")).collect()
    assert Counter((r.window_start, r.resp_code, r.total) for r in values) == table
    assert all(sum(run.multiplicity for run in r.value_runs) == r.n for r in values)


def test_archive_round_trip_and_replay(spark, small_dir, tmp_path):
    lines = read_table(spark, small_dir, "access_lines")
    landing, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    _stage(lines, "arrival_ts", landing, 2)
    typed = jobs.log_archive(spark, landing, out, ckpt, batch="10 minutes", max_files_per_trigger=1)
    pairs = Counter((r.key, r.value) for r in log_attributes(spark, small_dir).collect())

    def archives():
        messages = jobs.BatchOutputs(out, {}).read(spark, "messages")
        return {"text": jobs.archived_lines(spark, out, "text"), "key_value": jobs.archived_lines(spark, out, "key_value"),
                "messages": messages.select("batch_ms", F.col("message").alias("line"))}

    formats = {"text": "({},{})", "key_value": "{}\t{}", "messages": "Key = {}, Value = {}"}
    expected = {name: Counter({f.format(*pair): n for pair, n in pairs.items()}) for name, f in formats.items()}
    assert Counter((r.key, r.value) for r in typed.collect()) == pairs
    assert {name: Counter(r.line for r in a.collect()) for name, a in archives().items()} == expected
    rejects = jobs.BatchOutputs(out, {}).read(spark, "rejects")
    assert Counter(r.line_id for r in rejects.collect()) == Counter(r.line_id for r in rejected_lines(spark, small_dir).collect())

    # A batch that was half written and comes again, cut into other tasks, is recorded once.
    os.remove(f"{out}/messages/batch_id=1/_SUCCESS")
    for name in ("1", ".1.crc"):
        os.remove(f"{ckpt}/commits/{name}")
    jobs.log_archive(spark, landing, out, ckpt, batch="10 minutes", max_files_per_trigger=1)
    assert {name: Counter(r.line for r in a.collect()) for name, a in archives().items()} == expected


def test_archives_share_one_shuffle_of_each_micro_batch(spark, small_dir, tmp_path, monkeypatch):
    landing, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    _stage(read_table(spark, small_dir, "access_lines"), "arrival_ts", landing, 2)
    frame, shuffled = type(spark.range(0)), []
    repartition = frame.repartition
    monkeypatch.setattr(frame, "repartition", lambda self, *by: shuffled.append(by) or repartition(self, *by))
    kept = spark.sparkContext._jsc.getPersistentRDDs().size()
    jobs.log_archive(spark, landing, out, ckpt, batch="10 minutes", max_files_per_trigger=1)
    # Two micro-batches, and the empty tables before them.
    assert len(shuffled) == 3
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == kept


def test_archives_are_written_without_a_sort(spark, small_dir, tmp_path, monkeypatch):
    landing, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    _stage(read_table(spark, small_dir, "access_lines"), "arrival_ts", landing, 1)
    setting, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    writer = type(spark.range(0).write)
    save = writer.save
    monkeypatch.setattr(writer, "save", lambda self, path: seen.append((path, self._spark.conf.get(setting))) or save(self, path))
    monkeypatch.setattr(jobs, "OPEN_FILES", 2)
    typed = jobs.log_archive(spark, landing, out, ckpt, batch="1 hour", archives=("typed",))
    assert {(path.split("/")[-2], n) for path, n in seen} == {("typed", "2"), ("rejects", "0")}
    assert spark.conf.get(setting) == "0"
    # One file for each batch, also in tasks that get more batches than files they keep open.
    assert len(typed.inputFiles()) == typed.select("batch_ms").distinct().count() > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert Counter((r.key, r.value) for r in typed.collect()) == Counter((r.key, r.value) for r in log_attributes(spark, small_dir).collect())


def test_large_batches_are_archived_by_more_tasks(spark, small_dir, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    _stage(read_table(spark, small_dir, "access_lines"), "arrival_ts", landing, 1)
    typed = jobs.log_archive(spark, landing, out, ckpt, batch="1 day", archives=("typed",), rows_per_file=200)
    assert len(typed.inputFiles()) > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert Counter((r.key, r.value) for r in typed.collect()) == Counter((r.key, r.value) for r in log_attributes(spark, small_dir).collect())


def test_empty_landing_folders_give_empty_reports(spark, tmp_path):
    landing = tmp_path / "in"
    landing.mkdir()
    for name in ("ingest_landing", "traffic_counts", "log_archive", "window_sql", "window_graph", "word_counts", "method_totals",
                 "dedupe_lines", "event_time_status_counts", "url_totals", "batch_transform", "keyed_state_update",
                 "client_sessions", "record_store"):
        report = getattr(jobs, name)(spark, str(landing), str(tmp_path / name), str(tmp_path / f"{name}-state"))
        assert report.columns and report.count() == 0, name


def test_a_continuous_job_reports_while_it_runs(spark, small_dir, tmp_path):
    from loglens.streaming.landing import Schedule
    landing = str(tmp_path / "in")
    _stage(read_table(spark, small_dir, "access_lines"), "arrival_ts", landing, 2)
    total, seen = records(spark, small_dir).count(), []

    def stop_when_complete(report):
        seen.append(report.agg(F.sum("hits")).first()[0] or 0)
        if seen[-1] == total or len(seen) > 60:
            for query in spark.streams.active:
                query.stop()

    last = jobs.url_totals(spark, landing, str(tmp_path / "out"), str(tmp_path / "ckpt"), max_files_per_trigger=1,
                           schedule=Schedule("1 second", stop_when_complete))
    assert seen[-1] == total == last.agg(F.sum("hits")).first()[0]


def test_batch_functions_sum_to_table_counts(spark, small_dir, tmp_path):
    lines = read_table(spark, small_dir, "access_lines")
    landing = str(tmp_path / "in")
    _stage(lines, "arrival_ts", landing, 3)
    expected = Counter(r.method for r in records(spark, small_dir).collect())
    per_batch = jobs.batch_transform(spark, landing, str(tmp_path / "bt"), str(tmp_path / "bt_ckpt"),
                                     max_files_per_trigger=1)
    assert per_batch.select("batch_id").distinct().count() == 3
    summed = Counter()
    for r in per_batch.collect():
        summed[r.method] += r.n
    assert summed == expected
    fed = jobs.foreach_batch(spark, landing, str(tmp_path / "fb"), str(tmp_path / "fb_ckpt"))
    statuses = Counter()
    for r in fed.where("output = 'statuses'").collect():
        statuses[r.key] += r.n
    assert statuses == Counter(r.resp_code for r in records(spark, small_dir).collect())
    state = jobs.keyed_state_update(spark, landing, str(tmp_path / "ks"), str(tmp_path / "ks_ckpt"),
                                    max_files_per_trigger=1)
    assert {r.key: r.state for r in state.collect()} == dict(expected)


def test_change_log_snapshots_keep_answers(spark, tmp_path):
    from loglens.streaming.changelog import ChangeLog
    log = ChangeLog(str(tmp_path / "log"))
    # Made-up per-batch updates: key k gets value 10 * batch + k in every third batch.
    for batch in range(7):
        rows = [(f"k{k}", 10 * batch + k) for k in range(4) if (batch + k) % 3 == 0]
        log(spark.createDataFrame(rows, "key string, v bigint"), batch)
    expected = {}
    for batch in range(7):
        for k in range(4):
            if (batch + k) % 3 == 0:
                expected[f"k{k}"] = 10 * batch + k
    first = {r.key: r.v for r in log.latest(spark, ["key"], ["v"], compact_after=3).collect()}
    assert first == expected
    assert log._snapshot(spark) == 6
    log(spark.createDataFrame([("k0", 999)], "key string, v bigint"), 7)
    expected["k0"] = 999
    assert {r.key: r.v for r in log.latest(spark, ["key"], ["v"], compact_after=3).collect()} == expected


def test_window_graph_job_side_outputs_equal_tables(spark, small_dir, tmp_path):
    from loglens.plans.logs import window_distinct_ips, window_url_counts
    lines = read_table(spark, small_dir, "access_lines")
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    _stage(lines, "arrival_ts", landing, 3)
    summary = jobs.window_graph(spark, landing, out, str(tmp_path / "ckpt"), max_files_per_trigger=1)
    ips = Counter((r.window_start, r.vertex) for r in jobs.window_graph_ips(spark, out).collect())
    assert ips == Counter((r.window_start, "IP=" + r.ip) for r in window_distinct_ips(spark, small_dir).collect())
    urls = Counter((r.window_start, r.label.removeprefix("Request="), r.n) for r in jobs.window_graph_urls(spark, out).collect())
    assert urls == Counter((r.window_start, r.request, r.n) for r in window_url_counts(spark, small_dir).collect())
    assert all(r.n_vertices == r.n_ips + r.n_edges for r in summary.collect())


def test_feed_counts_and_decoded_lines(spark, small_dir, tmp_path):
    import datetime as dt
    events = read_table(spark, small_dir, "feed_events")
    dirs = {}
    for feed in ("feed-1", "feed-2"):
        dirs[feed] = str(tmp_path / feed)
        _stage(events.where(F.col("feed") == feed).drop("feed"), "received_at", dirs[feed], 2)
    out = str(tmp_path / "out")
    got = {r.batch_start: r.n for r in jobs.feed_batch_counts(spark, dirs, out, str(tmp_path / "ckpt")).collect()}
    times = [r.received_at for r in events.select("received_at").collect()]
    starts = Counter(t.replace(microsecond=0) - dt.timedelta(seconds=t.second % 2) for t in times)
    first, last = min(starts), max(starts)
    assert len(got) == int((last - first).total_seconds()) // 2 + 1
    assert {k: v for k, v in got.items() if v} == dict(starts) and sum(got.values()) == len(times)
    lines = spark.read.parquet(f"{out}/lines")
    assert lines.count() == len(times) and lines.select("event_id").distinct().count() == len(times)


def test_summed_outputs_snapshots_keep_totals(spark, tmp_path):
    outputs = jobs.BatchOutputs(str(tmp_path / "o"), {"counts": lambda b: b})
    # Made-up per-batch partial counts for the test.
    for batch in range(5):
        outputs(spark.createDataFrame([("a", batch), ("b", 1)], "k string, n bigint"), batch)
    first = {r.k: r.n for r in outputs.read_merged(spark, "counts", ["k"], compact_after=3).collect()}
    assert first == {"a": 10, "b": 5}
    outputs(spark.createDataFrame([("a", 7), ("c", 2)], "k string, n bigint"), 5)
    assert {r.k: r.n for r in outputs.read_merged(spark, "counts", ["k"], compact_after=3).collect()} == \
        {"a": 17, "b": 5, "c": 2}


def test_url_totals_merge_and_rerun(spark, small_dir, tmp_path):
    lines = read_table(spark, small_dir, "access_lines")
    landing, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    _stage(lines, "arrival_ts", landing, 3)
    first = {r.request: (r.hits, r.last_arrival) for r in
             jobs.url_totals(spark, landing, out, ckpt, max_files_per_trigger=1).collect()}
    again = {r.request: (r.hits, r.last_arrival) for r in jobs.url_totals(spark, landing, out, ckpt).collect()}
    recs = records(spark, small_dir).select("request", "arrival_ts").collect()
    hits = Counter(r.request for r in recs)
    last = {}
    for r in recs:
        last[r.request] = max(last.get(r.request, r.arrival_ts), r.arrival_ts)
    assert first == again == {k: (hits[k], last[k]) for k in hits}
    # A URL's newest row holds its total: nothing is left to add up.
    newest = spark.read.parquet(f"{out}/url_totals").groupBy("request").agg(F.max_by("hits", "batch_id").alias("hits"))
    assert {r.request: r.hits for r in newest.collect()} == dict(hits)


def test_event_time_stream_equals_table(spark, small_dir, tmp_path):
    from loglens.plans.logs import event_time_status_counts
    lines = read_table(spark, small_dir, "access_lines")
    landing = str(tmp_path / "in")
    _stage(lines, "arrival_ts", landing, 3)
    streamed = jobs.event_time_status_counts(spark, landing, str(tmp_path / "out"), str(tmp_path / "ckpt"),
                                             max_files_per_trigger=1)
    table = event_time_status_counts(spark, small_dir)
    assert Counter(tuple(r) for r in streamed.collect()) == Counter(tuple(r) for r in table.collect())


def test_closed_windows_leave_the_state(spark, small_dir, tmp_path):
    from loglens.plans.logs import event_time_status_counts
    lines = read_table(spark, small_dir, "access_lines")
    landing, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    # The earliest file lands last, after its windows have closed.
    for part in ((1, 2), (2, 4), (0, 1)):
        _stage(lines, "arrival_ts", landing, 4, *part)
        streamed = jobs.event_time_status_counts(spark, landing, out, ckpt, max_files_per_trigger=1, compact_after=1)
    table = event_time_status_counts(spark, small_dir)
    assert Counter(tuple(r) for r in streamed.collect()) == Counter(tuple(r) for r in table.collect())
    snapshots = sorted((tmp_path / "out" / "status_counts_snapshots").iterdir(), key=lambda p: int(p.name.split("=")[1]))
    kept = [spark.read.parquet(str(p)).groupBy("closed").count().collect() for p in snapshots]
    assert all({r.closed: r["count"] for r in k}.get(False, 0) < table.count() / 20 for k in kept)


def test_event_time_counts_of_an_empty_folder(spark, tmp_path):
    (tmp_path / "in").mkdir()
    got = jobs.event_time_status_counts(spark, *(str(tmp_path / n) for n in ("in", "out", "ckpt")), compact_after=1)
    assert got.columns == ["window_start", "window_end", "resp_code", "n"] and got.isEmpty()


def test_dedupe_replays_a_batch_and_reads_only_its_hours(spark, small_dir, tmp_path):
    import shutil
    lines = read_table(spark, small_dir, "access_lines")
    landing, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    _stage(lines, "arrival_ts", landing, 3)
    first = jobs.dedupe_lines(spark, landing, out, ckpt, max_files_per_trigger=1)
    expected = Counter(tuple(r) for r in first.collect())
    # The last micro-batch is delivered again, after a stop that left a part of its rows.
    for name in ("2", ".2.crc"):
        (tmp_path / "ckpt" / "commits" / name).unlink(missing_ok=True)
    shutil.rmtree(max(tmp_path.glob("out/*/batch_id=2")))
    assert Counter(tuple(r) for r in jobs.dedupe_lines(spark, landing, out, ckpt, max_files_per_trigger=1).collect()) == expected
    assert all(p.name.startswith("arrival_hour=") for p in (tmp_path / "out").iterdir() if p.is_dir())


def test_dedupe_keeps_one_row_per_delivery(spark, data_root, tmp_path):
    odd = f"{data_root}/odd"
    lines = read_table(spark, odd, "access_lines")
    landing = str(tmp_path / "in")
    _stage(lines, "arrival_ts", landing, 3)
    kept = jobs.dedupe_lines(spark, landing, str(tmp_path / "out"), str(tmp_path / "ckpt"),
                             max_files_per_trigger=1).collect()
    ids = Counter(r.line_id for r in kept)
    assert set(ids.values()) == {1}
    assert len(ids) == lines.select("line_id").distinct().count()
    assert lines.count() > len(ids)


def _land_out_of_order(spark, folder, name, rows, schema):
    """One file per row, in the order of ``rows``; each trigger takes one file."""
    import os
    import time
    for i, row in enumerate(rows):
        path = f"{folder}/{name}-{i}"
        spark.createDataFrame([row], schema).coalesce(1).write.parquet(path)
        part = next(f for f in os.listdir(path) if f.endswith(".parquet"))
        os.makedirs(f"{folder}/in", exist_ok=True)
        os.link(f"{path}/{part}", f"{folder}/in/{i}.parquet")
        os.utime(f"{folder}/in/{i}.parquet", (time.time() - 100 + i,) * 2)
    return f"{folder}/in"


def test_late_files_count_like_any_other(spark, tmp_path):
    from datetime import datetime, timedelta
    from loglens.sources.tables import ACCESS_LINES_SCHEMA, TYPED_LINES_SCHEMA
    noon = datetime(2024, 3, 4, 12)

    def line(i, at, logged=None):
        when = (logged or at).strftime("%d/%b/%Y:%H:%M:%S +0000")
        return (i, "feed-1", at, f'10.0.0.{i} - - [{when}] "GET /{i} HTTP/1.1" 200 5')

    two_hours = timedelta(hours=2)
    # The third file is two hours older; the fourth is dated a year ahead; the fifth repeats the first.
    rows = [line(1, noon), line(2, noon + timedelta(seconds=5)), line(3, noon - two_hours),
            line(4, noon, noon + timedelta(days=365)), line(1, noon), line(5, noon + timedelta(seconds=9))]
    landing = _land_out_of_order(spark, str(tmp_path / "a"), "lines", rows, ACCESS_LINES_SCHEMA)

    def job(name, fn, source=landing):
        return fn(spark, source, str(tmp_path / name), str(tmp_path / f"{name}-state"), max_files_per_trigger=1).collect()

    assert sorted(r.line_id for r in job("unique", jobs.dedupe_lines)) == [1, 2, 3, 4, 5]
    assert sum(r.total for r in job("sql", jobs.window_sql)) == 2 * len(rows)
    assert sum(r.n for r in job("late", jobs.event_time_status_counts)) == 2 * len(rows)
    typed = [(1, noon, "a b"), (2, noon + timedelta(minutes=1), "c"), (3, noon - two_hours, "late words")]
    words = job("words", jobs.word_counts, _land_out_of_order(spark, str(tmp_path / "b"), "typed", typed, TYPED_LINES_SCHEMA))
    assert sorted(r.word for r in words) == ["a", "b", "c", "late", "words"]


def test_a_batch_in_writing_is_not_summed(spark, tmp_path):
    outputs = jobs.BatchOutputs(str(tmp_path), {"counts": lambda b: b})
    for i, n in enumerate((1, 10)):
        outputs(spark.createDataFrame([("k", n)], "key string, n long"), i)
    (tmp_path / "counts" / "batch_id=1" / "_SUCCESS").unlink()
    assert outputs.read_merged(spark, "counts", ["key"], compact_after=1).first().n == 1
    (tmp_path / "counts" / "batch_id=1" / "_SUCCESS").touch()
    assert outputs.read_merged(spark, "counts", ["key"], compact_after=1).first().n == 11
