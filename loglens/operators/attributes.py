"""Record re-shaping: key/value attribute pairs and JSON objects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.accesslog import LOG_FIELDS, RECORD_KEYS


def _keyed_fields() -> list[Column]:
    return [F.col(field).alias(key) for field, key in zip(LOG_FIELDS, RECORD_KEYS)]


def log_attributes(records: DataFrame, ids: Sequence[str] = ("line_id",)) -> DataFrame:
    """Nine (key, value) rows per record, keys spelled IP, client, ..., respCode, size.

    ``ids`` are carried onto every pair so that records can be rebuilt.
    """
    wide = records.select(*ids, *_keyed_fields())
    return wide.unpivot(list(ids), RECORD_KEYS, "key", "value")


def logs_to_json(records: DataFrame, ids: Sequence[str] = ("line_id",),
                 out_col: str = "json") -> DataFrame:
    """One compact JSON object per record, the nine keys in fixed order, all strings."""
    return records.select(*ids, F.to_json(F.struct(*_keyed_fields())).alias(out_col))


def filter_attributes(pairs: DataFrame, key_equals: str | None = "method",
                      key_contains: str | None = None,
                      value_contains: str | None = "GET") -> DataFrame:
    """Keep pairs meeting every given condition; matching is exact and case-sensitive."""
    cond = F.lit(True)
    if key_equals is not None:
        cond = cond & (F.col("key") == F.lit(key_equals))
    if key_contains is not None:
        cond = cond & F.col("key").contains(F.lit(key_contains))
    if value_contains is not None:
        cond = cond & F.col("value").contains(F.lit(value_contains))
    return pairs.where(cond)
