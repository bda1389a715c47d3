"""Shared pieces of the reference SQL (DuckDB dialect) used to check the queries."""

from loglens.functions.accesslog import ACCESS_LOG_PATTERN, LOG_FIELDS

_P = ACCESS_LOG_PATTERN.replace("'", "''")

# Parsed access-log records: access_lines rows matching the pattern, nine fields, ts, size_bytes.
PARSED_RECORDS_SQL = (
    "SELECT line_id, feed, arrival_ts, "
    + ", ".join(f"regexp_extract(line, '{_P}', {i + 1}) AS {f}" for i, f in enumerate(LOG_FIELDS))
    + ", try_strptime(regexp_extract(line, '" + _P + "', 4), '%d/%b/%Y:%H:%M:%S %z') AS ts"
    + ", CASE WHEN regexp_full_match(regexp_extract(line, '" + _P + "', 9), '[0-9]+') "
    + "THEN try_cast(regexp_extract(line, '" + _P + "', 9) AS BIGINT) END AS size_bytes"
    + f" FROM access_lines WHERE line IS NOT NULL AND regexp_matches(line, '{_P}')"
)

# Rows of access_lines that are not access-log lines.
REJECTED_LINES_SQL = (
    "SELECT line_id, feed, arrival_ts, line FROM access_lines "
    f"WHERE line IS NULL OR NOT regexp_matches(line, '{_P}')"
)


def sliding_windows_sql(source: str, time_col: str = "arrival_ts", length: int = 40,
                        slide: int = 20) -> str:
    """Every row of ``source`` once per window holding ``time_col`` (window_start, window_end)."""
    per = length // slide
    return (
        f"SELECT s.*, to_timestamp((epoch_us(s.{time_col}) // {slide * 1000000}) * {slide} - {slide} * k.i) "
        f"AS window_start, to_timestamp((epoch_us(s.{time_col}) // {slide * 1000000}) * {slide} - {slide} * k.i"
        f" + {length}) AS window_end FROM ({source}) s, range({per}) k(i) WHERE s.{time_col} IS NOT NULL"
    )


def batches_sql(source: str, time_col: str, interval: int) -> str:
    """Every row of ``source`` with batch_start and batch_end of its fixed interval."""
    return (
        f"SELECT s.*, to_timestamp((epoch_us(s.{time_col}) // {interval * 1000000}) * {interval}) AS batch_start, "
        f"to_timestamp((epoch_us(s.{time_col}) // {interval * 1000000}) * {interval} + {interval}) AS batch_end "
        f"FROM ({source}) s"
    )
