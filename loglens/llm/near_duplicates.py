"""Near-duplicate documents by a chosen-path set similarity join.

Every document is the set of its word shingles; two documents are linked when
the Jaccard similarity of their full sets reaches a threshold, and linked
documents form components.  The join walks several independent trees: at a
node, a few minwise coordinates are chosen by the node's own hash, and each
document goes on to the child named by its minwise shingle there.  Similar sets
choose the same path with a probability that does not fall with the size of the
corpus.  Nodes that are small enough are compared exhaustively, larger ones
branch again.

Documents with equal sets are one vertex throughout, so copies are never
compared or shipped.  See ``near_duplicates`` for the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.text_blocks import Words, document_blocks, mix, prepare, settle, unused_name
from loglens.operators.graph_algorithms import connected_components
from loglens.sources.tables import read_table

COORDINATES = 32
BRANCHES = 4
_MULTIPLIERS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def _set_keys(flat: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """16 bytes for each set of shingles, from two sums over its members."""
    keys = np.empty((len(starts), 2), np.uint64)
    keys[:, 0] = np.add.reduceat(mix(flat), starts)
    keys[:, 1] = np.add.reduceat(mix(flat ^ np.uint64(0x5851F42D4C957F2D)), starts)
    return keys


def _signatures(shingle: int):
    """A mapInArrow function: shingle count, set key and minwise coordinates of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in document_blocks(batch.column("text")):
                sets = Words(data, offsets).shingle_sets(shingle)
                sizes = np.array([len(s) for s in sets], np.int64)
                row_keys = np.array(batch.column("row_key").slice(first, last - first)).astype(np.int64)
                keys = np.stack([row_keys.view(np.uint64), np.zeros(len(sets), np.uint64)], 1)
                least = np.zeros((len(sets), COORDINATES), np.int32)
                if full := np.flatnonzero(sizes).tolist():
                    flat = np.concatenate([sets[i] for i in full])
                    starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                    keys[full] = _set_keys(flat, starts)
                    for k, a in enumerate(_MULTIPLIERS):
                        least[full, k] = (np.minimum.reduceat(flat * a, starts) >> np.uint64(32)).astype(np.uint32).view(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, last - first),
                    pa.array(row_keys), pa.array(sizes),
                    pa.array([k.tobytes() for k in keys], pa.binary()),
                    pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * COORDINATES, least.ravel()),
                ], ["doc_id", "row_key", "n_shingles", "set_key", "least"])

    return run


def _candidates(ids: np.ndarray, counts: np.ndarray, sizes: np.ndarray, percent: int) -> Callable[[int], np.ndarray]:
    """A function that gives the sets which may be similar to a set, itself included.

    With their shingles ordered from the rarest on, two sets with a similarity of
    ``percent`` or more share one of the first ``size - percent * size / 100 + 1`` of each.
    """
    n, starts = len(sizes), np.cumsum(sizes) - sizes
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    owner = np.repeat(np.arange(n), sizes)
    ranks = np.sort(owner * len(counts) + rank[ids]) - owner * len(counts)
    first = np.repeat(starts + sizes - (percent * sizes + 99) // 100 + 1, sizes)
    early = np.arange(len(ranks)) < first
    often = np.bincount(ranks[early], minlength=len(counts)) > 1
    early &= often[ranks]
    ranks, owner = ranks[early], owner[early]
    of_set = np.searchsorted(owner, np.arange(n + 1)).tolist()
    order = np.argsort(ranks, kind="stable")
    holders, ranked = owner[order], ranks[order]
    lists = np.stack([np.searchsorted(ranked, ranks), np.searchsorted(ranked, ranks, "right")], 1)

    def similar(x: int) -> np.ndarray:
        found = [holders[a:b] for a, b in lists[of_set[x]:of_set[x + 1]].tolist()]
        return np.unique(np.concatenate(found)) if found else holders[:0]

    return similar


def _spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the same sets as all links of similarity ``percent`` or more would.

    Every set outside the largest component found so far is compared with all
    that share one of its rarest shingles and aren't joined to it yet, so each link between two
    components is seen from one side at least.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    tokens, ids, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    similar = _candidates(ids, counts, sizes, percent)
    marked = np.zeros(len(tokens), bool)
    label, done, links = np.arange(n), np.zeros(n, bool), []
    largest = -1
    while len(waiting := np.flatnonzero(~done & (label != largest))):
        for x in waiting[np.argsort(-sizes[waiting], kind="stable")].tolist():
            if label[x] == largest:
                continue
            done[x] = True
            others = similar(x)
            others = others[label[others] != label[x]]
            others = others[100 * np.minimum(sizes[others], sizes[x]) >= percent * np.maximum(sizes[others], sizes[x])]
            if not len(others):
                continue
            own = ids[ends[x] - sizes[x]:ends[x]]
            marked[own] = True
            common = np.array([np.count_nonzero(marked[ids[b - size:b]]) for b, size in zip(ends[others].tolist(), sizes[others].tolist())])
            marked[own] = False
            near = others[100 * common >= percent * (sizes[others] + sizes[x] - common)]
            if len(near):
                joined, at = np.unique(label[near], return_index=True)
                links += [(x, other) for other in near[at].tolist()]
                label[np.isin(label, joined)] = label[x]
                largest = int(np.bincount(label, minlength=n).argmax())
    return links


def _compare_nodes(shingle: int, percent: int):
    """A mapInArrow function over rows sorted by node: confirmed links between set keys."""

    def links_of(texts: dict[bytes, str]) -> list[tuple[bytes, bytes]]:
        found: dict[bytes, np.ndarray] = {}
        for _, _, data, offsets in document_blocks(pa.array(texts.values(), pa.string())):
            for s in Words(data, offsets).shingle_sets(shingle):
                if len(s):
                    found[_set_keys(s, np.zeros(1, np.int64))[0].tobytes()] = s
        keys = [k for k in texts if k in found]
        if len(keys) < 2:
            return []
        return [(keys[a], keys[b]) for a, b in _spanning_links([found[k] for k in keys], percent)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, texts, links = None, {}, []
        for batch in batches:
            for at, key, text in zip(*(batch.column(c).to_pylist() for c in ("node", "set_key", "text"))):
                if at != node:
                    links += links_of(texts)
                    node, texts = at, {}
                texts[key] = text
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in zip(*links)], ["a", "b"])
                links = []
        if links := links_of(texts):
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in zip(*links)], ["a", "b"])

    return run


def _small_nodes(sets: DataFrame, trees: int, node_shingles: int, levels: int) -> DataFrame:
    """(node, row_key, set_key) of all tree nodes with two or more sets and few enough shingles.

    The root of each tree branches on two coordinates, a deeper node on
    ``BRANCHES``, so that hardly any similar pair is parted on all of them.  In
    nodes still too large after ``levels``, and in those where it takes fewer
    copies than branching, members are dealt into stripes and every pair of
    stripes becomes a node, so that no pair goes without its comparison.
    """
    root = F.transform(F.sequence(F.lit(0), F.lit(2 * trees - 1)),
                       lambda i: F.xxhash64(i, F.element_at("least", i + 1)))
    members = sets.select("row_key", "set_key", "n_shingles", "least", F.explode(root).alias("node"))
    out = None
    for level in range(levels + 1):
        nodes = members.groupBy("node").agg(
            F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"),
            F.sum(F.xxhash64("set_key") % (1 << 40)).alias("who")).where("n > 1")
        nodes = settle(nodes, "path-nodes")
        # Trees often gather the same sets again: one of such nodes is enough.
        small = nodes.where(F.col("shingles") <= node_shingles).groupBy("n", "who").agg(F.min("node").alias("node"))
        leaves = members.join(small.select("node"), "node").select("node", "row_key", "set_key")
        out = leaves if out is None else out.unionByName(leaves)
        large = nodes.where(F.col("shingles") > node_shingles).withColumn("stripes", F.ceil(2 * F.col("shingles") / node_shingles))
        if large.isEmpty():
            return out
        striped = large if level == levels else large.where(F.col("stripes") <= BRANCHES)
        striped = striped.groupBy("n", "who").agg(F.min("node").alias("node"), F.max("stripes").alias("stripes"))
        own = F.pmod(F.xxhash64("set_key", F.lit(7)), F.col("stripes"))
        pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("stripes") - 1),
                            lambda j: F.xxhash64("node", F.least(own, j), F.greatest(own, j)))
        out = out.unionByName(members.join(striped.select("node", "stripes"), "node").select(
            F.explode(pairs).alias("node"), "row_key", "set_key"))
        if level == levels:
            return out
        # An odd step leads to different coordinates.
        first, step = F.xxhash64("node", F.lit(0)), 2 * F.pmod(F.xxhash64("node", F.lit(1)), F.lit(COORDINATES // 2)) + 1
        pick = [F.pmod(F.pmod(first, F.lit(COORDINATES)) + i * step, F.lit(COORDINATES)).cast("int") for i in range(BRANCHES)]
        child = F.array(*(F.xxhash64("node", p, F.element_at("least", p + 1)) for p in pick))
        members = settle(members.join(large.where(F.col("stripes") > BRANCHES).select("node"), "node").select(
            "row_key", "set_key", "n_shingles", "least", F.explode(child).alias("node")), "path-members")


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, trees: int = 4,
                    node_shingles: int = 2_000_000, levels: int = 2) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    a row per input row: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest doc_id reachable over links), ``kept`` (it is
    that document), and ``row_key``, a hash of id and text.

    A pair at the threshold misses all nodes of ``trees`` trees with a
    probability of (1 - percent/100) ** (2 * trees), below 3e-6 by default; large
    nodes that branch again leave it there.
    Links are confirmed on full sets.  Documents without words (null, empty or
    blank text) are linked with nothing and kept.  Rows that repeat an id
    belong to the same component as far as their texts are linked; repeated
    rows are all marked alike.  A null id is never the smallest of a group
    that has another.  An empty table gives an empty result.
    """
    keyed = prepare(docs).select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")
    signed = settle(keyed.mapInArrow(
        _signatures(shingle), "doc_id long, row_key long, n_shingles long, set_key binary, least array<int>"), "signatures")
    sets = signed.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.min_by(
        F.struct("row_key", "n_shingles", "least"), "row_key").alias("s")).select("set_key", "doc_id", "s.*")
    sets = settle(sets, "distinct-sets")
    leaves = _small_nodes(sets.where("n_shingles > 0"), trees, node_shingles, levels)
    links = settle(leaves.join(keyed.select("row_key", "text"), "row_key").select("node", "set_key", "text")
                   .repartition("node").sortWithinPartitions("node")
                   .mapInArrow(_compare_nodes(shingle, percent), "a binary, b binary"), "links")
    ends = links.select(F.col("a").alias("vertex_id")).union(links.select("b")).distinct()
    parts = settle(connected_components(ends, links, "a", "b"), "components")
    joined = sets.select("set_key", "doc_id").join(parts, sets["set_key"] == parts["vertex_id"]).select(
        "set_key", "doc_id", "component")
    moved = joined.join(joined.groupBy("component").agg(F.min("doc_id").alias("component_id")), "component").select(
        "set_key", "component_id")
    firsts = sets.select("set_key", "doc_id").join(moved, "set_key", "left").select(
        "set_key", F.coalesce("component_id", "doc_id").alias("component_id"))
    return signed.drop("least").join(firsts, "set_key").select(
        "doc_id", "n_shingles", "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "row_key")


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns kept.

    Rows that repeat both id and text count once.  Options as in ``near_duplicates``.
    """
    key = unused_name(docs, "row_key")
    kept = near_duplicates(docs, **options).where("kept").select(F.col("row_key").alias(key)).distinct()
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).select(*docs.columns)


def four_word_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table by shingles of four words."""
    return near_duplicates(read_table(spark, data_dir, "documents", spread=False), shingle=4)
