"""The access-log line format and column expressions that read it.

A line is in Common Log Format, ``ip client user [date] "method request
protocol" status size``, matched from its first character; any tail (such as
the referrer and user agent of the Combined Log Format) is ignored.  Every
field is kept as the text that was logged; ``ts`` and ``size_bytes`` are typed
readings of ``date`` and ``size``.

Parsing costs two regular-expression evaluations per line: one ``rlike`` that
decides whether the line matches, and one ``regexp_replace`` that rewrites a
matching line into its nine fields separated by single spaces, which ``split``
then cuts apart.  Eight of the nine fields cannot hold white space, and the
date (which holds exactly one white-space character) is placed last, so the
split is exact.  This keeps the work inside whole-stage code generation and
avoids running the pattern once per field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The access-log pattern: nine groups, anchored at the start of the line only.
ACCESS_LOG_PATTERN = (
    r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\S+)'
)

# The same pattern without capturing groups: deciding whether a line matches
# needs no group bookkeeping, which makes the test about 20% cheaper.
_MATCH_PATTERN = ACCESS_LOG_PATTERN.replace("(", "(?:")

# Output column names of the nine groups, in group order.
LOG_FIELDS = ["ip", "client", "user", "date", "method", "request", "protocol",
              "resp_code", "size"]

# Record keys used when a record becomes key/value pairs or JSON, in the same
# order as LOG_FIELDS.
RECORD_KEYS = ["IP", "client", "user", "date", "method", "request", "protocol",
               "respCode", "size"]

FIELD_OF_KEY = dict(zip(RECORD_KEYS, LOG_FIELDS))

# How the bracketed date is read: day/English month abbreviation/year:time zone.
LOG_DATE_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

# Groups in the order they are laid out by the rewrite: the date goes last.
_LAYOUT = [1, 2, 3, 5, 6, 7, 8, 9, 4]
_REWRITE = " ".join(f"${g}" for g in _LAYOUT)


def matches_log_format(line: Column | str) -> Column:
    """True when the line is an access-log line; null lines give false."""
    line = F.col(line) if isinstance(line, str) else line
    return F.coalesce(line.rlike(_MATCH_PATTERN), F.lit(False))


def log_field_array(line: Column | str) -> Column:
    """The nine fields of a matching line as an array in LOG_FIELDS order.

    Only meaningful for lines where ``matches_log_format`` is true.
    """
    line = F.col(line) if isinstance(line, str) else line
    rewritten = F.regexp_replace(line, F.lit("(?s)" + ACCESS_LOG_PATTERN + ".*"),
                                 F.lit(_REWRITE))
    parts = F.split(rewritten, " ", len(_LAYOUT))
    by_group = {g: parts.getItem(i) for i, g in enumerate(_LAYOUT)}
    return F.array(*[by_group[g] for g in range(1, 10)])


def log_time(date: Column | str) -> Column:
    """The logged date as an instant, null when it is not a valid time."""
    date = F.col(date) if isinstance(date, str) else date
    return F.try_to_timestamp(date, F.lit(LOG_DATE_FORMAT))


def size_in_bytes(size: Column | str) -> Column:
    """The size field as BIGINT when it is only ASCII digits fitting 64 bits."""
    size = F.col(size) if isinstance(size, str) else size
    return F.when(size.rlike(r"^[0-9]+$"), size.try_cast("bigint"))
