"""Shards fit their limit, and only buckets that were too large have split."""

import random
from collections import Counter

from loglens.llm import shards


def test_shards_fit_and_split_only_when_needed(spark):
    rng = random.Random(1)
    rows = [(i, "x" * rng.choice([0, 10, 100, 900]), "k") for i in range(800)] + [(900, None, "k"), (None, "é", "k"), (901, "y" * 5000, "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    for limit in (2000, 20_000, 10 ** 9):
        found = shards.assign_shards(docs, limit).collect()
        assert Counter(r.doc_id for r in found) == Counter(r[0] for r in rows)
        sizes, count = Counter(), Counter()
        for r in found:
            sizes[r.shard] += r.n_bytes
            count[r.shard] += 1
        assert all(sizes[r.shard] == r.shard_bytes for r in found)
        assert all(size <= limit or count[s] == 1 for s, size in sizes.items())
        least = min(map(len, sizes))
        for s in sizes:
            assert not any(other != s and other.startswith(s) for other in sizes)
            if len(s) > least:
                assert sum(size for other, size in sizes.items() if other.startswith(s[:-1])) > limit
    assert len(sizes) == 1


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "abc")] * 5 + [(2, "d")], "doc_id long, text string")
    assert sorted((r.doc_id, r.shard_bytes) for r in shards.assign_shards(docs, 4).collect()) == [(1, 15)] * 5 + [(2, 1)]
    assert shards.assign_shards(docs.limit(0), 4).count() == 0
