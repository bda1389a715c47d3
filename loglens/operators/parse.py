"""Structuring raw log lines: typed records, rejects and decoded payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.accesslog import (LOG_FIELDS, log_field_array, log_time,
                                         matches_log_format, size_in_bytes)
from loglens.functions.text import decode_utf8


def parse_access_log(df: DataFrame, line_col: str = "line", strict: bool = False,
                     keep_line: bool = False) -> DataFrame:
    """Turn raw lines into records with the nine log fields, ``ts`` and ``size_bytes``.

    Lines that do not match the access-log format are left out here; see
    :func:`rejected_lines` for them.  With ``strict`` the job instead fails on
    the first such line.  All other input columns pass through unchanged, in
    front of the fields; the line itself is dropped unless ``keep_line``.
    """
    ok = matches_log_format(line_col)
    if strict:
        df = df.withColumn(
            "_ok", F.when(ok, F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("line does not parse: "),
                                       F.coalesce(F.col(line_col), F.lit("null"))))))
        df = df.where("_ok").drop("_ok")
    else:
        df = df.where(ok)
    passthrough = [c for c in df.columns if keep_line or c != line_col]
    fields = log_field_array(line_col)
    records = df.select(*passthrough, fields.alias("_f"))
    records = records.select(
        *passthrough, *[F.col("_f").getItem(i).alias(name) for i, name in enumerate(LOG_FIELDS)])
    return records.withColumns({
        "ts": log_time("date"),
        "size_bytes": size_in_bytes("size"),
    })


def rejected_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """The input rows whose line is null or is not an access-log line, unchanged."""
    return df.where(~matches_log_format(line_col))


def decode_events(df: DataFrame, body_col: str = "body", line_col: str = "line",
                  keep: tuple[str, ...] = ("event_id", "feed", "received_at")) -> DataFrame:
    """Turn binary payloads into text lines, replacing invalid UTF-8 bytes."""
    cols = [c for c in keep if c in df.columns]
    return df.select(*cols, decode_utf8(body_col).alias(line_col))


def feed_event_records(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decode and parse binary feed events.

    Returns ``(records, rejects)``: events whose decoded body is an access-log
    line as typed records keyed by ``event_id``, and the other events (empty
    bodies included) with their decoded line.
    """
    lines = decode_events(df)
    return parse_access_log(lines), rejected_lines(lines)
