"""Documents that contain items of a benchmark.

The items form an inverted index with BM25 weights.  Every passage of the
corpus is a query, and an item answers it when the passage holds enough of the
weight that the item gives its own text.  The search is block-max WAND: it skips
passages, and then blocks of the index, whose greatest possible weight stays
below the threshold, so its result equals that of scoring every item.  Pairs
that it finds are verified on word sequences: the document must contain most of
the item's question and most of its answer.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.text_blocks import NOT_LETTERS_OR_DIGITS, Words, document_blocks, prepare, settle, unused_name
from loglens.sources.tables import read_table

UNIT_WORDS = 64
STRIDE = 32
RUN_WORDS = 5
INDEX_BLOCK = 16
_K1, _B = 1.2, 0.75


def _known_words(text: str | None) -> np.ndarray:
    return next((Words(d, o, NOT_LETTERS_OR_DIGITS).hashes for _, _, d, o in document_blocks(pa.array([text or ""]))), np.zeros(0, np.uint64))


def _run_hashes(h: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the runs of ``length`` words, or of all words where there are fewer."""
    length = min(length, len(h))
    out = np.zeros(len(h) - length + 1 if length else 0, np.uint64)
    for j in range(length):
        out = out * np.uint64(0x9E3779B97F4A7C15) + h[j:len(h) - length + 1 + j]
    return out


def _part(words: np.ndarray) -> tuple[int, np.ndarray]:
    """The run length that fits a question or answer, and its distinct runs; short ones are a single run."""
    return min(RUN_WORDS, len(words)), np.unique(_run_hashes(words, RUN_WORDS))


@dataclass
class BenchmarkIndex:
    """Postings of item passages by word, with the greatest weight of each list and of each block of it.

    A weight is a word's BM25 contribution as a share of what the passage's own
    text scores, so that 1 is a full match.  ``rare`` marks words with short lists,
    and ``rest`` is what all other words of a passage weigh together.
    """

    items: list[tuple[int, tuple[int, np.ndarray], tuple[int, np.ndarray]]]
    unit_item: list[int]
    words: np.ndarray
    most: np.ndarray
    postings: list[tuple[list[int], list[float], list[float]]]
    rare: np.ndarray
    rest: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[int, str | None, str | None]]) -> "BenchmarkIndex":
        """``rows``: item id, question and answer; without an answer, the text is halved."""
        items, units, unit_item = [], [], []
        for item, question, answer in rows:
            asked, told = _known_words(question), _known_words(answer)
            whole = np.concatenate([asked, told])
            if not len(whole):
                continue
            if not len(told):
                asked, told = whole[:(len(whole) + 1) // 2], whole[len(whole) // 2:]
            elif not len(asked):
                asked = told
            # Units of equal length: a short last one might hold common words only, which every passage has.
            parts = np.array_split(whole, -(-len(whole) // UNIT_WORDS))
            units += parts
            unit_item += [len(items)] * len(parts)
            items.append((item, _part(asked), _part(told)))
        if not units:
            return cls([], [], np.zeros(0, np.uint64), np.zeros(0), [], np.zeros(0, bool), np.zeros(0))
        counted = [np.unique(u, return_counts=True) for u in units]
        words, frequency = np.unique(np.concatenate([w for w, _ in counted]), return_counts=True)
        idf = np.log(1 + (len(units) - frequency + 0.5) / (frequency + 0.5))
        mean = sum(map(len, units)) / len(units)
        lists: list[tuple[list[int], list[float]]] = [([], []) for _ in words]
        for unit, (own, n) in enumerate(counted):
            at = np.searchsorted(words, own)
            weight = idf[at] * n * (_K1 + 1) / (n + _K1 * (1 - _B + _B * len(units[unit]) / mean))
            for word, w in zip(at.tolist(), (weight / weight.sum()).tolist()):
                lists[word][0].append(unit)
                lists[word][1].append(w)
        postings = [(u, w, [max(w[i:i + INDEX_BLOCK]) for i in range(0, len(w), INDEX_BLOCK)]) for u, w in lists]
        rare = frequency <= max(1, len(units) // 32)
        rest = np.zeros(len(units))
        for word in np.flatnonzero(~rare).tolist():
            rest[lists[word][0]] += lists[word][1]
        return cls(items, unit_item, words, np.array([max(w) for _, w in lists]), postings, rare, rest)

    def promising(self, terms: np.ndarray, passages: np.ndarray, count: int, threshold: float) -> np.ndarray:
        """Which of ``count`` passages could reach the threshold for some unit.

        ``terms`` are the known words of the passages.  Only short lists are
        read; a unit's common words count in full, found or not.
        """
        if (self.rest >= threshold - 1e-9).any():
            return np.ones(count, bool)
        own = self.rare[terms]
        terms, passages = terms[own], passages[own]
        sizes = self._sizes[terms]
        at = np.repeat(self._starts[terms] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        keys, inverse = np.unique(np.repeat(passages, sizes) * len(self.rest) + self._units[at], return_inverse=True)
        reach = np.bincount(inverse, self._weights[at], len(keys)) + self.rest[keys % len(self.rest)]
        out = np.zeros(count, bool)
        out[keys[reach >= threshold - 1e-9] // len(self.rest)] = True
        return out

    def __post_init__(self) -> None:
        self._sizes = np.array([len(p[0]) for p in self.postings], np.int64)
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._units = np.array([u for p in self.postings for u in p[0]], np.int64)
        self._weights = np.array([w for p in self.postings for w in p[1]])

    def search(self, query: list[int], threshold: float) -> list[tuple[int, float]]:
        """Units that score ``threshold`` or more for the distinct words ``query``, with their scores."""
        found, at, slack = [], dict.fromkeys(query, 0), threshold - 1e-9
        unit_of = lambda word: self.postings[word][0][at[word]]
        while at:
            # The pivot is the first unit that the lists up to it could lift to the threshold.
            order = sorted(at, key=unit_of)
            reach = np.flatnonzero(np.cumsum(self.most[order]) >= slack)
            if not len(reach):
                break
            pivot = unit_of(order[reach[0]])
            ahead = [w for w in order if unit_of(w) <= pivot]
            beyond = [unit_of(w) for w in order[len(ahead):len(ahead) + 1]]
            bound, score = 0.0, 0.0
            for word in ahead:
                units, weights, blocks = self.postings[word]
                at[word] = i = bisect_left(units, pivot, at[word])
                if i < len(units):
                    bound += blocks[i // INDEX_BLOCK]
                    score += weights[i] if units[i] == pivot else 0.0
                    beyond.append(units[min(len(units), (i // INDEX_BLOCK + 1) * INDEX_BLOCK) - 1] + 1)
            if score >= threshold:
                found.append((pivot, score))
            # Where the blocks can't reach the threshold, nothing before their ends can.
            target = pivot + 1 if bound >= slack else min(beyond, default=pivot + 1)
            for word in ahead:
                at[word] = bisect_left(self.postings[word][0], target, at[word])
                if at[word] == len(self.postings[word][0]):
                    del at[word]
        return found


def _find_items(index: BenchmarkIndex, threshold: float, overlap: float):
    """A mapInArrow function: verified (document, item) pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for first, _, data, offsets in document_blocks(batch.column("text")):
                words = Words(data, offsets, NOT_LETTERS_OR_DIGITS)
                if not len(words.hashes) or not len(index.words):
                    continue
                at = np.searchsorted(index.words, words.hashes).clip(max=len(index.words) - 1)
                known = np.flatnonzero(index.words[at] == words.hashes)
                # Passages are two strides long, so a word lies in the one that begins with its stride and the one before.
                sizes = np.diff(words.bounds)
                counts = np.maximum(1, -(-sizes // STRIDE) - 1)
                bases = np.cumsum(counts) - counts
                row = np.repeat(np.arange(len(sizes)), sizes)[known]
                stride = (known - words.bounds[row]) // STRIDE
                later, earlier = np.minimum(stride, counts[row] - 1), np.maximum(stride - 1, 0)
                twice = later != earlier
                terms = np.concatenate([at[known], at[known][twice]])
                passages = np.concatenate([bases[row] + later, (bases[row] + earlier)[twice]])
                best: dict[tuple[int, int], float] = {}
                for passage in np.flatnonzero(index.promising(terms, passages, int(counts.sum()), threshold)).tolist():
                    own = int(np.searchsorted(bases, passage, "right")) - 1
                    begin = words.bounds[own] + (passage - bases[own]) * STRIDE
                    inside = slice(*np.searchsorted(known, [begin, min(words.bounds[own + 1], begin + 2 * STRIDE)]))
                    for unit, score in index.search(np.unique(at[known[inside]]).tolist(), threshold):
                        key = own, index.unit_item[unit]
                        best[key] = max(score, best.get(key, 0.0))
                runs: dict[tuple[int, int], np.ndarray] = {}
                for (own, item), score in best.items():
                    key, *parts = index.items[item]
                    for length, _ in parts:
                        if (own, length) not in runs:
                            runs[own, length] = _run_hashes(words.hashes[words.bounds[own]:words.bounds[own + 1]], length)
                    shares = [float(np.isin(part, runs[own, length]).mean()) for length, part in parts]
                    if min(shares) >= overlap:
                        found.append((first + own, key, score, *shares))
            rows = list(zip(*found)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_key").take(pa.array(rows[0], pa.int64())), batch.column("doc_id").take(pa.array(rows[0], pa.int64())),
                 pa.array(rows[1], pa.int64()), *(pa.array(x, pa.float64()) for x in rows[2:])],
                ["row_key", "doc_id", "item_id", "score", "question_share", "answer_share"])

    return run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, overlap: float = 0.5,
                      index_bytes: int = 32 << 20) -> DataFrame:
    """Pairs of documents and the benchmark items that they contain.

    ``benchmark`` has ``item_id`` and ``text``, and may have ``answer``; without
    it, the halves of the text stand for question and answer.  Returns
    ``doc_id``, ``item_id``, ``score`` (share of the item's own BM25 score in
    the best passage), ``question_share`` and ``answer_share`` (of their
    five-word runs that the document has), and ``row_key``, a hash of id and text.
    A question or answer of fewer words is one run, which the document has or not.
    Words are made of letters and digits; an item without any matches nothing.

    The index travels to every task, so it is built of at most about
    ``index_bytes`` of items; a larger benchmark is searched in several passes.
    Null and empty texts match nothing; repeated items give repeated rows.
    """
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.select("item_id", "text", answer.alias("answer")).where("text is not null or answer is not null")
    size = items.agg(F.sum(F.octet_length(F.concat_ws(" ", "text", "answer")) + 16)).first()[0] or 0
    shards = -(-size // index_bytes) or 1
    keyed = prepare(docs).select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", "text")
    out = None
    for shard in range(shards):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == shard).collect()
        part = keyed.mapInArrow(
            _find_items(BenchmarkIndex.of([tuple(r) for r in rows]), threshold, overlap),
            "row_key long, doc_id long, item_id long, score double, question_share double, answer_share double")
        part = part if shards == 1 else settle(part, "benchmark-matches")
        out = part if out is None else out.unionByName(part)
    return out


def without_benchmark(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; options as in ``benchmark_matches``."""
    key = unused_name(docs, "row_key")
    found = settle(benchmark_matches(docs, benchmark, **options).select(F.col("row_key").alias(key)).distinct(), "contaminated")
    return docs.withColumn(key, F.xxhash64("doc_id", "text")).join(found, key, "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document of the corpus contains."""
    return benchmark_matches(*(read_table(spark, data_dir, t, spread=False) for t in ("documents", "benchmark")))
