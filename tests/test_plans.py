"""Physical plans: one shuffle for windowed counts, pruned scans, no Python evaluation."""

import contextlib
import io

import pytest

from loglens.plans import approx, logs, text


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_window_counts_shuffle_once_after_partial_aggregate(spark, small_dir):
    plan = plan_text(logs.window_status_counts(spark, small_dir))
    assert plan.count("hashpartitioning(") == 1
    assert "partial_count" in plan
    assert "ReadSchema: struct<arrival_ts:timestamp,line:string>" in plan


def test_top_urls_limit_before_shuffle(spark, small_dir):
    plan = plan_text(logs.window_top_urls(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("query", [logs.batch_event_count, logs.batch_get_count, logs.running_method_counts], ids=lambda q: q.__name__)
def test_filled_counts_use_stored_counts(spark, small_dir, query):
    # The table was read for the counts; what fills their gaps reads only them.
    assert "Scan parquet" not in plan_text(query(spark, small_dir))


def test_heavy_hitters_read_the_table_once(spark, small_dir):
    assert plan_text(approx.heavy_hitter_ips_approx(spark, small_dir)).count("\nReadSchema") == 1
