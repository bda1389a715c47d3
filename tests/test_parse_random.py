"""Randomised lines: Spark's parse agrees with Python's regular-expression engine line by line."""

import random
import re

from loglens.functions.accesslog import ACCESS_LOG_PATTERN
from loglens.operators.parse import parse_access_log, rejected_lines

PATTERN = re.compile(ACCESS_LOG_PATTERN, re.ASCII | re.DOTALL)

# Made-up pieces of log lines for the test, including odd characters.
PIECES = ["10.0.0.1", "h.example.com", "2001:db8::1", "-", "u1", "[", "]", '"', "GET", "get", "GETX", "/a?x=1",
          "/café", "HTTP/1.1", "200", "2000", "20", "1024", "abc", "01/Jan/2024:00:00:01", "+0000", "-0800",
          "32/Foo/2024:99:00:00", "\t", " ", "  ", " ", "日志", "null", ""]


def _line(rng: random.Random) -> str:
    if rng.random() < 0.5:
        date = rng.choice(["01/Jan/2024:00:00:01", "32/Foo/2024:99:00:00", "04/MAR/2024:23:59:59"])
        zone = rng.choice(["+0000", "-0800", "+0530", "0000"])
        sep = rng.choice([" ", " ", " ", "\t"])
        line = (f'{rng.choice(PIECES[:5])} - {rng.choice(["-", "u1"])} [{date}{sep}{zone}] '
                f'"{rng.choice(["GET", "get", "POST"])} {rng.choice(["/", "/a b", "/café"])} HTTP/1.1" '
                f'{rng.choice(["200", "404", "2000"])} {rng.choice(["1024", "-", "abc", ""])}')
        if rng.random() < 0.3:
            line += ' "-" "agent/1.0"'
        if rng.random() < 0.1:
            line = line[: rng.randrange(len(line))]
        return line
    return "".join(rng.choice(PIECES) + rng.choice(["", " "]) for _ in range(rng.randrange(12)))


def test_random_lines_match_python(spark):
    rng = random.Random(7)
    lines = [_line(rng) for _ in range(1500)]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "line_id bigint, line string")
    got = {r.line_id: (r.ip, r.client, r.user, r.date, r.method, r.request, r.protocol, r.resp_code, r.size)
           for r in parse_access_log(df).collect()}
    expected = {i: m.groups() for i, x in enumerate(lines) if (m := PATTERN.match(x))}
    assert got == expected
    assert {r.line_id for r in rejected_lines(df).collect()} == set(range(len(lines))) - set(expected)
    assert 100 < len(expected) < len(lines) - 100
