"""Log-line structuring: fields, rejects, typed readings and payload decoding."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loglens.operators.parse import decode_events, parse_access_log, rejected_lines

# Made-up access-log lines for the test.
GOOD = [
    '10.0.0.1 - - [01/Jan/2024:00:00:01 +0000] "GET /index.html HTTP/1.1" 200 1024',
    '10.0.0.2 - u2 [01/Jan/2024:00:00:05 +0000] "POST /login HTTP/1.1" 302 -',
    '10.0.0.3 - - [01/Jan/2024:00:00:20 +0000] "GET /a?x=1 HTTP/1.0" 404 0 "-" "agent/1.0"',
    'host.example.com - - [31/Dec/2023:16:00:25 -0800] "HEAD /index.html HTTP/1.1" 200 -',
    '10.0.0.9 - - [01/Jan/2024:00:00:01 +0000] "GET / HTTP/1.1" 999 abc',
    '10.0.0.9 - - [32/Foo/2024:00:00:01 +0000] "GET / HTTP/1.1" 200 5',
    '2001:db8::1 - - [01/Jan/2024:00:00:01 +0530] "GET /café HTTP/1.1" 200 99999999999999999999',
]
P = '10.0.0.9 - - [01/Jan/2024:00:00:01 +0000]'
BAD = ["null", "", f'{P} "-" 408 -', f'{P} "GET /" 200 1', f'{P} "GET /a b HTTP/1.1" 200 1',
       f'{P} "GET / HTTP/1.1" 2000 1', f'{P} "GET / HTTP/1.1" 200', " " + GOOD[0], None]


def _lines(spark):
    rows = [(i, "feed-1", line) for i, line in enumerate(GOOD + BAD)]
    return spark.createDataFrame(rows, "line_id bigint, feed string, line string")


def test_fields_and_readings(spark):
    out = {r.line_id: r for r in parse_access_log(_lines(spark)).collect()}
    assert sorted(out) == list(range(len(GOOD)))
    first = out[0]
    assert (first.ip, first.client, first.user, first.date, first.method, first.request, first.protocol,
            first.resp_code, first.size) == ("10.0.0.1", "-", "-", "01/Jan/2024:00:00:01 +0000", "GET",
                                             "/index.html", "HTTP/1.1", "200", "1024")
    assert first.ts == dt.datetime(2024, 1, 1, 0, 0, 1) and first.size_bytes == 1024
    assert out[1].size == "-" and out[1].size_bytes is None
    assert out[2].request == "/a?x=1" and out[2].size_bytes == 0
    assert out[3].ts == dt.datetime(2024, 1, 1, 0, 0, 25)
    assert out[4].resp_code == "999" and out[4].size_bytes is None
    assert out[5].ts is None and out[5].size_bytes == 5
    assert out[6].ip == "2001:db8::1" and out[6].request == "/café" and out[6].size_bytes is None
    assert out[6].ts == dt.datetime(2023, 12, 31, 18, 30, 1)


def test_rejects_complement_parse(spark):
    lines = _lines(spark)
    rejected = rejected_lines(lines)
    assert sorted(r.line_id for r in rejected.collect()) == list(range(len(GOOD), len(GOOD) + len(BAD)))
    assert parse_access_log(lines).count() + rejected.count() == lines.count()


def test_strict_mode_fails(spark):
    with pytest.raises(Exception):
        parse_access_log(_lines(spark), strict=True).collect()


def test_decode_replaces_invalid_bytes(spark):
    bodies = [GOOD[0].encode(), b"\xff", b"a\xe2\x82b", b"", "café".encode("latin-1")]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "event_id bigint, body binary")
    got = {r.event_id: r.line for r in decode_events(df).collect()}
    assert [got[i] for i in range(len(bodies))] == [b.decode("utf-8", "replace") for b in bodies]
