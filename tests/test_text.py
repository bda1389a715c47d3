"""Word splitting and counting follow Java's split(" ")."""

from collections import Counter
from loglens.plans.text import words


def java_split(line: str) -> list[str]:
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_fixture_counts(spark):
    lines = ["a b a", "A  b", "b ", "", "  "]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = Counter(r.word for r in words(df).collect())
    assert got == Counter({"a": 2, "b": 3, "A": 1, "": 2})
