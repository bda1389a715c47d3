"""Near-duplicate groups against a comparison of all pairs."""

import inspect
import random
from collections import defaultdict

from loglens.llm import near_duplicates as nd

SCHEMA = "doc_id long, text string, row_key string"


def shingles(text, k):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + k]) for i in range(len(words) - k + 1)} if len(words) >= k else {tuple(words)} - {()}


def all_pairs(rows, k, percent=80):
    """Smallest doc_id reachable from each row over links between any two rows."""
    sets = [shingles(t, k) for _, t in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    return [(d, len(s), min(rows[j][0] for j in range(len(rows)) if label[j] == label[i]))
            for i, ((d, _), s) in enumerate(zip(rows, sets))]


def corpus():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    texts = [None, "", " \t\n", "one", "ONE", "one two", "x" * 300_000, "a b c d", "A  b\nc d"]
    for _ in range(12):
        base = [word() for _ in range(rng.randint(30, 200))]
        for edits in (0, 0, 1, 1, 2, 3, 5, 8):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [" ".join(word() for _ in range(50)) for _ in range(20)]
    rng.shuffle(texts)
    return [(3 * i, t) for i, t in enumerate(texts)]


def check(spark, rows, **options):
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], SCHEMA)
    found = nd.near_duplicates(docs, **options).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == sorted(
        all_pairs(rows, options.get("shingle", 5)))
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_groups_equal_all_pairs(spark):
    check(spark, corpus(), shingle=4)


def test_large_nodes_branch_and_end_in_stripes(spark):
    check(spark, corpus(), node_shingles=300, levels=1, trees=5)


def test_one_row_of_each_group_stays_with_all_columns(spark):
    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (2, "a b c d e f"), (3, None), (None, "a b c d e f"), (4, "other words")]
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], SCHEMA)
    left = nd.without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 3, 4]


def test_empty_table(spark):
    assert nd.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_pairs_stay_together_through_large_nodes(spark):
    # Pairs at 0.8 that share most of their words with all other documents.
    texts = []
    for i in range(300):
        common = [f"all{j}" for j in range(70)] + [f"own{i}_{j}" for j in range(10)]
        texts += [" ".join(common + [f"{side}{i}_{j}" for j in range(10)]) for side in "ab"]
    docs = spark.createDataFrame(list(enumerate(texts)), "row_key long, text string").selectExpr("row_key doc_id", "row_key", "text")
    sets = nd.settle(nd.prepare(docs).mapInArrow(
        nd._signatures(1), "doc_id long, row_key long, n_shingles long, set_key binary, least array<int>"), "signatures")
    defaults = inspect.signature(nd.near_duplicates).parameters
    nodes = defaultdict(set)
    for r in nd._small_nodes(sets, defaults["trees"].default, 3000, defaults["levels"].default).collect():
        nodes[r.row_key].add(r.node)
    assert not [i for i in range(300) if not nodes[2 * i] & nodes[2 * i + 1]]
