"""Queries whose answer plain SQL cannot state, checked against exact or brute-force versions."""

import math
import re
from collections import Counter, defaultdict

import pytest

from loglens.functions.accesslog import ACCESS_LOG_PATTERN
from loglens.plans import approx, feeds, logs
from loglens.sources.tables import read_table

PATTERN = re.compile(ACCESS_LOG_PATTERN, re.ASCII | re.DOTALL)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_distinct_ip_estimates_within_bound(spark, data_dir):
    exact = defaultdict(set)
    for r in logs.window_distinct_ips(spark, data_dir).collect():
        exact[r.window_start].add(r.ip)
    got = {r.window_start: r.n for r in approx.window_distinct_ip_count_approx(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for w, ips in exact.items():
        assert abs(got[w] - len(ips)) <= 0.05 * len(ips)
        if len(ips) == 1:
            assert got[w] == 1


def test_size_quantiles_within_rank_bound(spark, data_dir):
    values = defaultdict(list)
    for r in logs.records(spark, data_dir).where("size_bytes IS NOT NULL").select("resp_code", "size_bytes").collect():
        values[r.resp_code].append(r.size_bytes)
    got = {r.resp_code: r for r in approx.request_size_quantiles_approx(spark, data_dir).collect()}
    assert set(got) == set(values)
    for code, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[code]
        assert row.n == n
        for q, est in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1


def test_heavy_hitters_bounds(spark, data_dir):
    ips = Counter(r.ip for r in logs.records(spark, data_dir).select("ip").collect())
    total = sum(ips.values())
    got = {r.ip: r.est_n for r in approx.heavy_hitter_ips_approx(spark, data_dir).collect()}
    for ip, n in ips.items():
        if n >= 0.01 * total:
            assert ip in got
        if n < 0.005 * total:
            assert ip not in got
    for ip, est in got.items():
        assert abs(est - ips[ip]) <= 0.005 * total


def test_feed_events_parse_like_python(spark, data_dir):
    events = read_table(spark, data_dir, "feed_events").select("event_id", "body").collect()
    expected = {}
    for e in events:
        line = bytes(e.body).decode("utf-8", "replace")
        m = PATTERN.match(line)
        if m:
            expected[e.event_id] = m.groups()
    got = {r.event_id: (r.ip, r.client, r.user, r.date, r.method, r.request, r.protocol, r.resp_code, r.size)
           for r in feeds.feed_event_records(spark, data_dir).collect()}
    assert got == expected
    rejects = {r.event_id for r in feeds.feed_event_rejects(spark, data_dir).collect()}
    assert rejects == {e.event_id for e in events} - set(expected)


def test_all_feeds_counts_add_up(spark, data_dir):
    total = sum(r.n for r in feeds.all_feeds_window_status_counts(spark, data_dir).collect())
    lines = logs.records(spark, data_dir).count()
    events = feeds.feed_event_records(spark, data_dir).count()
    json_rows = feeds.json_records(spark, data_dir).where("respCode IS NOT NULL").count()
    assert total == 2 * (lines + events + json_rows)


def test_batch_head_rows_are_records(spark, data_dir):
    head = logs.batch_head(spark, data_dir, n=3).collect()
    per_batch = Counter(r.batch_start for r in head)
    recs = logs.tumbling_batches(spark, data_dir).collect()
    sizes = Counter(r.batch_start for r in recs)
    assert all(per_batch[b] == min(3, sizes[b]) for b in sizes)
    ids = Counter(r.line_id for r in head)
    occurrences = Counter(r.line_id for r in recs)
    assert all(ids[i] <= occurrences[i] for i in ids)
