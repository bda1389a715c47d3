"""Line formats of the attribute archives.

The text archive holds '(key,value)' lines and the second archive
'key<TAB>value' lines, both without quoting or escaping.  The default per-row
writer records 'Key = k, Value = v'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pair_text_line() -> Column:
    """'(' + key + ',' + value + ')' from columns key and value."""
    return F.concat(F.lit("("), F.col("key"), F.lit(","), F.col("value"), F.lit(")"))


def key_value_line() -> Column:
    """key + TAB + value from columns key and value."""
    return F.concat(F.col("key"), F.lit("\t"), F.col("value"))


def message(key: str, value: str) -> str:
    """The message recorded for one pair."""
    return f"Key = {key}, Value = {value}"
