"""Visits and navigation steps against a direct version, and per-key state across runs."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from loglens.operators.navigation import navigation_steps
from loglens.plans.logs import records
from loglens.sources.tables import ACCESS_LINES_SCHEMA, read_table
from loglens.streaming import jobs

PAUSE = 1800


def arrivals(seed):
    """Made-up requests of a few clients, many at the same time or just a pause apart."""
    rng, rows, start = random.Random(seed), [], datetime(2024, 3, 4)
    for ip in ("a", "A", "b", "busy"):
        at = 0
        for _ in range(80 if ip == "busy" else 25):
            at += rng.choice([0, 1, 60, 900, PAUSE, PAUSE, PAUSE + 1, 5000])
            rows.append((len(rows), "feed-1", start + timedelta(seconds=at), f'{ip} - - [04/Mar/2024:00:00:00 +0000] "GET /{rng.randrange(4)} HTTP/1.1" 200 5'))
    return rows + [(len(rows), "feed-1", start, "null")]


def direct_visits(rows):
    by_ip = {}
    for line_id, _, at, line in sorted(rows, key=lambda r: (r[2], r[0])):
        if line != "null":
            by_ip.setdefault(line.split()[0], []).append((at, line.split()[6]))
    visits, steps = Counter(), Counter()
    for ip, events in by_ip.items():
        first = 0
        for i, (at, url) in enumerate(events):
            if i and (at - events[i - 1][0]).total_seconds() <= PAUSE:
                steps[events[i - 1][1], url] += 1
            elif i:
                visits[ip, events[first][0], events[i - 1][0], i - first, len({u for _, u in events[first:i]})] += 1
                first = i
        visits[ip, events[first][0], events[-1][0], len(events) - first, len({u for _, u in events[first:]})] += 1
    return visits, steps


@pytest.mark.parametrize("seed", [1, 2])
def test_visits_in_any_file_order(spark, tmp_path, seed):
    rows = arrivals(seed)
    visits, steps = direct_visits(rows)
    random.Random(seed).shuffle(rows)
    landing = str(tmp_path / "in")
    for run in (0, 1):
        for part in (0, 1):
            some = rows[2 * run + part::4]
            spark.createDataFrame(some, ACCESS_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        found = jobs.client_sessions(spark, landing, str(tmp_path / "out"), str(tmp_path / "ckpt"), max_files_per_trigger=1)
        assert found.agg({"n": "sum"}).first()[0] == sum(r[3] != "null" for part in (0, 1) for s in range(run + 1) for r in rows[2 * s + part::4])
    assert Counter(tuple(r) for r in found.collect()) == visits
    from loglens.operators.parse import parse_access_log
    lines = spark.createDataFrame(rows + rows[:9], ACCESS_LINES_SCHEMA)
    assert {(r.src_request, r.dst_request): r.n for r in navigation_steps(parse_access_log(lines)).collect()} == steps


def test_state_of_a_key_is_folded_over_runs(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F
    lines, landing = read_table(spark, small_dir, "access_lines"), str(tmp_path / "in")

    def largest(runs, state):
        known = runs["value"].dropna()
        return state if known.empty else max(int(known.max()), state or 0)

    for part in (0, 1):
        lines.where(f"line_id % 2 = {part}").coalesce(1).write.mode("append").parquet(landing)
        state = jobs.keyed_state_update(spark, landing, str(tmp_path / "out"), str(tmp_path / "ckpt"), "resp_code", F.col("size_bytes"), largest)
    wanted = {r.resp_code: r.m for r in records(spark, small_dir).groupBy("resp_code").agg(F.max("size_bytes").alias("m")).collect()}
    assert {r.key: r.state for r in state.collect()} == wanted
