"""Time bucketing, sliding windows and per-batch counts.

Every interval here is aligned to the epoch in UTC: a batch of length ``b``
starts at a whole multiple of ``b``; a window of length ``w`` sliding by ``s``
starts at a whole multiple of ``s`` and covers ``[start, start + w)``, so each
row lies in ``w / s`` windows.  Operators take the time column as an argument;
passing ``arrival_ts`` buckets by arrival, passing ``ts`` by logged time.

Counting operators group by the window struct and the key, so Spark plans a
partial aggregate before the single shuffle and a hot key or a busy window
costs one row per task, not one per record.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import shared_dir

WINDOW_LENGTH = "40 seconds"
WINDOW_SLIDE = "20 seconds"
BATCH_INTERVAL = "10 seconds"

# Steps generated per first-level row when filling a time series (see time_series).
_SERIES_CHUNK = 4096


def interval_seconds(interval: str | int) -> int:
    """Whole seconds of an interval given as seconds or as text like '10 seconds'."""
    if isinstance(interval, int):
        return interval
    amount, unit = interval.split()
    factor = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return int(amount) * factor


def add_batch(df: DataFrame, time_col: str, interval: str = BATCH_INTERVAL,
              start: str = "batch_start", end: str | None = "batch_end") -> DataFrame:
    """Add the fixed interval holding each row's time as ``start``/``end`` columns."""
    w = F.window(time_col, interval)
    cols = {start: w.start}
    if end:
        cols[end] = w.end
    return df.withColumns(cols)


def sliding_window(time_col: str, length: str = WINDOW_LENGTH,
                   slide: str = WINDOW_SLIDE) -> Column:
    """The sliding-window struct column ``window`` (start, end) of a time column."""
    return F.window(time_col, length, slide).alias("window")


def flatten_window(df: DataFrame, prefix: str = "window") -> DataFrame:
    """Replace the ``window`` struct with ``<prefix>_start`` and ``<prefix>_end``."""
    rest = [c for c in df.columns if c != "window"]
    return df.select(F.col("window.start").alias(f"{prefix}_start"),
                     F.col("window.end").alias(f"{prefix}_end"), *rest)


def sliding_window_rows(records: DataFrame, time_col: str = "arrival_ts",
                        length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE,
                        cols: Sequence[str] = ("line_id",)) -> DataFrame:
    """One row per record and window holding it: ``cols``, window_start, window_end."""
    rows = records.select(*cols, sliding_window(time_col, length, slide))
    out = flatten_window(rows)
    return out.select(*cols, "window_start", "window_end")


def window_counts(records: DataFrame, key: str, time_col: str = "arrival_ts",
                  length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE,
                  count_col: str = "n") -> DataFrame:
    """Records per window and key value: window_start, window_end, key, n."""
    counts = (records.groupBy(sliding_window(time_col, length, slide), key)
              .agg(F.count(F.lit(1)).alias(count_col)))
    return flatten_window(counts)


def window_reduce_by_key(records: DataFrame, key: str = "resp_code",
                         value: Column | None = None,
                         reduce: Callable[[Column], Column] = F.sum,
                         time_col: str = "arrival_ts", length: str = WINDOW_LENGTH,
                         slide: str = WINDOW_SLIDE, out_col: str = "total") -> DataFrame:
    """Fold the values of each key in each window with an associative aggregate.

    ``value`` defaults to one per record and ``reduce`` to addition, which
    gives the record count.  Any Spark aggregate that combines partial results
    (sum, max, min, bit_or, ...) keeps the map-side combine.
    """
    value = F.lit(1).cast("bigint") if value is None else value
    reduced = (records.groupBy(sliding_window(time_col, length, slide), key)
               .agg(reduce(value).alias(out_col)))
    return flatten_window(reduced)


def window_group_by_key(records: DataFrame, key: str = "resp_code",
                        value: Column | None = None, time_col: str = "arrival_ts",
                        length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE,
                        out_col: str = "vals") -> DataFrame:
    """All values of each key in each window, one array element per record, ascending.

    Equal values are shipped through the shuffle as (value, multiplicity)
    pairs and expanded only in the final row, so a window with many records of
    the same value moves one row per task instead of one per record.
    """
    value = F.lit(1).cast("bigint") if value is None else value
    runs = (records.groupBy(sliding_window(time_col, length, slide), key, value.alias("_v"))
            .agg(F.count(F.lit(1)).alias("_m")))
    grouped = runs.groupBy("window", key).agg(
        F.sort_array(F.collect_list(F.struct("_v", "_m"))).alias("_runs"))
    expanded = grouped.select(
        "window", key,
        F.flatten(F.transform("_runs", lambda r: F.array_repeat(r["_v"], r["_m"].cast("int"))))
        .alias(out_col))
    return flatten_window(expanded)


def time_series(bounds: DataFrame, lo: str, hi: str, step_seconds: int, out_col: str,
                keys: Sequence[str] = ()) -> DataFrame:
    """Every aligned instant from ``lo`` to ``hi`` (inclusive) by ``step_seconds``.

    ``bounds`` holds one row per key combination with timestamp columns ``lo``
    and ``hi`` that are already multiples of the step.  The series is made in
    two levels, chunks then steps, so no single array grows with the span.
    """
    span = step_seconds * _SERIES_CHUNK
    b = bounds.select(*keys, F.unix_seconds(lo).alias("_lo"), F.unix_seconds(hi).alias("_hi"))
    chunks = b.select(*keys, "_lo", "_hi", F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_hi") - F.col("_lo")) / span)))
        .alias("_c"))
    first = F.col("_lo") + F.col("_c") * span
    last = F.least(F.col("_hi"), first + (span - step_seconds))
    steps = chunks.select(*keys, F.explode(F.sequence(first, last, F.lit(step_seconds).cast("bigint")))
                          .alias("_s"))
    return steps.select(*keys, F.timestamp_seconds("_s").alias(out_col))


def _stored(counts: DataFrame) -> DataFrame:
    """Small counts kept as a checkpoint, so that using them several times reads their input once."""
    shared_dir(counts.sparkSession)
    return counts.checkpoint()


def filled_batch_counts(rows: DataFrame, time_col: str, interval: str | int,
                        counted: Column | None = None, out_col: str = "n") -> DataFrame:
    """Rows per batch from the first to the last batch holding a row, 0 for empty ones.

    ``counted`` restricts the count to rows where it is true (the batches
    themselves still come from all rows).  Output: batch_start, n.
    """
    step = interval_seconds(interval)
    agg = F.count(F.lit(1)) if counted is None else F.count_if(counted)
    counts = (rows.groupBy(F.window(time_col, f"{step} seconds").start.alias("batch_start"))
                  .agg(agg.alias(out_col)))
    counts = _stored(counts)
    bounds = counts.agg(F.min("batch_start").alias("lo"), F.max("batch_start").alias("hi"))
    series = time_series(bounds, "lo", "hi", step, "batch_start")
    return (series.join(counts, "batch_start", "left")
            .select("batch_start", F.coalesce(F.col(out_col), F.lit(0)).cast("bigint").alias(out_col)))


def running_totals(counts: DataFrame, key: str, batch_col: str = "batch_start",
                   step_seconds: int = 10, n_col: str = "n") -> DataFrame:
    """Cumulative totals per key for every batch from the key's first batch to the last batch.

    ``counts`` holds (batch, key, n) for batches where the key occurred.  Idle
    batches repeat the previous total.  The result has one row per key and
    batch, so its size grows with time span and key count, not with records.
    """
    counts = _stored(counts)
    last = counts.agg(F.max(batch_col)).scalar()
    firsts = counts.groupBy(key).agg(F.min(batch_col).alias("lo")).withColumn("hi", last)
    series = time_series(firsts, "lo", "hi", step_seconds, batch_col, keys=[key])
    filled = series.join(counts, [key, batch_col], "left")
    upto = (Window.partitionBy(key).orderBy(batch_col)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return filled.select(batch_col, key,
                         F.sum(F.coalesce(F.col(n_col), F.lit(0))).over(upto).cast("bigint")
                         .alias(n_col))


def batch_head(records: DataFrame, n: int = 100, time_col: str = "arrival_ts",
               interval: str = BATCH_INTERVAL, order_by: Sequence[str] = ("line_id",),
               cols: Sequence[str] = ("line_id", "method", "request", "resp_code")) -> DataFrame:
    """At most ``n`` records of each batch, for inspection.

    Which records are shown is left open; ordering by
    ``order_by`` only makes the choice repeatable.  Spark plans the per-batch
    limit as a partial limit before the shuffle, so a busy batch ships at most
    ``n`` rows per task.
    """
    rows = records.select(F.window(time_col, interval).start.alias("batch_start"), *cols)
    rank = F.row_number().over(Window.partitionBy("batch_start").orderBy(*order_by))
    return rows.withColumn("_rank", rank).where(F.col("_rank") <= n).drop("_rank")
