"""Windows, batches and gap filling on the access-log fixture."""

import datetime as dt

from pyspark.sql import functions as F

from loglens.operators import windows
from loglens.operators.parse import parse_access_log

T0 = dt.datetime(2024, 1, 1)
# Made-up access-log lines for the test, with their arrival second.
LINES = [
    (1, '10.0.0.1 - - [01/Jan/2024:00:00:01 +0000] "GET /index.html HTTP/1.1" 200 1024'),
    (5, '10.0.0.2 - u2 [01/Jan/2024:00:00:05 +0000] "POST /login HTTP/1.1" 302 -'),
    (12, '10.0.0.1 - - [01/Jan/2024:00:00:12 +0000] "GET /index.html HTTP/1.1" 200 1024'),
    (12, '10.0.0.1 - - [01/Jan/2024:00:00:12 +0000] "GET /index.html HTTP/1.1" 200 1024'),
    (20, '10.0.0.3 - - [01/Jan/2024:00:00:20 +0000] "GET /a?x=1 HTTP/1.0" 404 0 "-" "agent/1.0"'),
    (25, 'host.example.com - - [31/Dec/2023:16:00:25 -0800] "HEAD /index.html HTTP/1.1" 200 -'),
    (41, '10.0.0.2 - - [01/Jan/2024:00:00:41 +0000] "GETX /a HTTP/1.1" 500 12'),
    (45, '10.0.0.1 - - [01/Jan/2024:00:00:45 +0000] "get /a HTTP/1.1" 400 7'),
]


def _records(spark):
    rows = [(i, "feed-1", T0 + dt.timedelta(seconds=s), line) for i, (s, line) in enumerate(LINES)]
    df = spark.createDataFrame(rows, "line_id bigint, feed string, arrival_ts timestamp, line string")
    return parse_access_log(df)


def _sec(t):
    return int((t - T0).total_seconds())


def test_window_status_counts(spark):
    got = {(_sec(r.window_start), r.resp_code): r.n
           for r in windows.window_counts(_records(spark), "resp_code").collect()}
    assert got == {(-20, "200"): 3, (-20, "302"): 1,
                   (0, "200"): 4, (0, "302"): 1, (0, "404"): 1,
                   (20, "200"): 1, (20, "400"): 1, (20, "404"): 1, (20, "500"): 1,
                   (40, "400"): 1, (40, "500"): 1}
    assert sum(got.values()) == 2 * len(LINES)


def test_reduce_and_group_agree_with_counts(spark):
    recs = _records(spark)
    counts = {(r.window_start, r.resp_code): r.n for r in windows.window_counts(recs, "resp_code").collect()}
    totals = {(r.window_start, r.resp_code): r.total for r in windows.window_reduce_by_key(recs).collect()}
    lists = {(r.window_start, r.resp_code): r.vals for r in windows.window_group_by_key(recs).collect()}
    assert counts == totals
    assert {k: len(v) for k, v in lists.items()} == counts and all(set(v) == {1} for v in lists.values())
    sizes = windows.window_group_by_key(recs, value=F.col("size_bytes")).collect()
    for r in sizes:
        assert r.vals == sorted(r.vals, key=lambda v: (v is not None, v))


def test_gap_filled_get_counts(spark):
    recs = _records(spark)
    got = {_sec(r.batch_start): r.n for r in windows.filled_batch_counts(
        recs, "arrival_ts", 10, counted=F.col("method").contains("GET")).collect()}
    assert got == {0: 1, 10: 2, 20: 1, 30: 0, 40: 1}


def test_running_totals(spark):
    recs = _records(spark)
    per = recs.groupBy(F.window("arrival_ts", "10 seconds").start.alias("batch_start"), "method").count() \
        .withColumnRenamed("count", "n")
    got = {(_sec(r.batch_start), r.method): r.n for r in windows.running_totals(per, "method").collect()}
    assert got[(30, "GET")] == 4 and got[(40, "GET")] == 4 and got[(40, "HEAD")] == 1
    assert got[(40, "get")] == 1 and (30, "get") not in got and got[(0, "POST")] == 1


def test_batch_head_limits_each_batch(spark):
    recs = _records(spark)
    got = windows.batch_head(recs, n=1).collect()
    assert sorted(_sec(r.batch_start) for r in got) == [0, 10, 20, 40]
