"""Word language model as a probabilistic suffix tree.

The states of the tree are contexts of zero to ``longest`` words.  A context is kept
only when what follows it diverges enough from what follows its suffix, and
each word of a text is scored in the longest kept state that ends before it:

    P(w | state) = listed(state, w) + left(state) * P(w | suffix of state)

where ``listed`` is the discounted share of the successors counted for the state
and ``left`` is the remaining mass, so that every state sums to one.  The root
is the unigram distribution, with the mass of words seen once given to one
symbol for all unknown words.

All word sequences are counted, and those seen ``least_count`` times or more are
listed, so the tree grows with the corpus.  It stays a table.  Counts and look-ups
travel packed, in one row for each chunk of the corpus and bucket of hashes.
Most sequences are rare, so short hashes are counted first: a sequence whose short
hash stays below ``least_count`` cannot reach it either, and is never sent in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.text_blocks import Words, document_blocks, mix, prepare, settle
from loglens.sources.tables import read_table

END = np.uint64(0x656E64)
_CHUNK = 2_000_000
_CHUNK_BYTES = 12 << 20
_DISCOUNT = 0.75
#: Bits of a short hash.  A bucket holds a few million sequences at any size of the
#: corpus, so a few per cent of the rare ones pass for others, which costs a look.
_SHORT_BITS = np.uint64(22)


def _written(df: DataFrame, name: str, **options) -> DataFrame:
    """``settle``, after which the shuffle files of ``df`` go at once, not when the driver's memory is next cleaned."""
    conf, key = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(key)
    conf.set(key, "true")
    try:
        return settle(df, name, **options)
    finally:
        conf.set(key, before)


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a block with an end after each document, and each document's bounds."""
    words = Words(data, offsets)
    return np.insert(words.hashes, words.bounds[1:], END), words.bounds + np.arange(len(words.bounds))


def _after(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(context * np.uint64(0x9E3779B97F4A7C15) + word)


def _places(bounds: np.ndarray) -> np.ndarray:
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def _sequences(tokens: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of the sequences that end at each token, with 0 to ``longest`` words before it."""
    out = [tokens]
    for _ in range(longest):
        out.append(_after(np.concatenate([out[-1][:1], out[-1][:-1]]), tokens))
    return out


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys together, and where each group begins in it."""
    order = np.argsort(keys)
    ordered = keys[order]
    return order, np.flatnonzero(np.diff(ordered, prepend=~ordered[:1]))


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def _by_bucket(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Where the keys of each bucket lie."""
    bucket = keys.view(np.int64) % buckets
    order = np.argsort(bucket, kind="stable")
    bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(bounds)).tolist():
        yield b, order[bounds[b]:bounds[b + 1]]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_tokens(data, offsets)[0] for _, _, data, offsets in document_blocks(batch.column("text"))]
        if found:
            words, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([_signed(words), pa.array(n)], ["word", "n"])


def _count_sequences(longest: int, buckets: int, shares: int):
    """A mapInArrow function over rows sorted by chunk, promising hashes first: sequences of two and more words that may be frequent.

    A row has the distinct words of its sequences, each sequence as numbers of
    these words, and the counts in one chunk.  ``promising`` hashes come by
    ``buckets``, and the sequences, which are fewer, go to ``shares``.
    """

    def counts(promising: np.ndarray, tokens: np.ndarray, place: np.ndarray) -> Iterator[pa.RecordBatch]:
        for length, ends in enumerate(_sequences(tokens, longest)[1:], 1):
            at = np.flatnonzero(place >= length)
            at = at[_lookup(promising, _addresses(ends[at], buckets))[1]]
            order, starts = _groups(ends[at])
            n, at, rows = np.diff(starts, append=len(order)), at[order[starts]], []
            keys = ends[at]
            for bucket, own in _by_bucket(keys, shares):
                words, codes = np.unique(np.concatenate([tokens[at[own] - j] for j in range(length, -1, -1)]), return_inverse=True)
                codes = codes.astype(np.uint16 if len(words) <= 1 << 16 else np.uint32)
                rows.append((bucket, length, words.tobytes(), codes.tobytes(), _planes(n[own].astype(np.uint32))))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.binary()] * 3))],
                    ["bucket", "length", "words", "codes", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, promising, parts = None, [], []
        for batch in batches:
            for begin, end in _runs(np.array(batch.column("chunk"))):
                chunk = batch.column("chunk")[begin].as_py()
                if held != chunk:
                    if parts and promising:
                        yield from counts(np.sort(np.concatenate(promising)), *(np.concatenate(x) for x in zip(*parts)))
                    held, promising, parts = chunk, [], []
                split = end - batch.column("wanted").slice(begin, end - begin).null_count
                for i in range(begin, split):
                    bucket = np.uint64(batch.column("bucket")[i].as_py())
                    promising.append(_unpacked(batch.column("wanted")[i].as_py()) | bucket << np.uint64(32))
                for _, _, data, offsets in document_blocks(batch.column("text").slice(split, end - split)):
                    tokens, bounds = _tokens(data, offsets)
                    parts.append((tokens, _places(bounds)))
        if parts and promising:
            yield from counts(np.sort(np.concatenate(promising)), *(np.concatenate(x) for x in zip(*parts)))

    return run


def _promising(least_count: int):
    """A mapInArrow function over rows sorted by bucket: for each chunk, its short hashes that all chunks together have often enough."""

    def often(rows: list[tuple[int, bytes, bytes]], bucket: int) -> pa.RecordBatch:
        pairs = np.sort(np.concatenate([_unpacked(wanted) << np.uint64(8) | np.frombuffer(n, np.uint8) for _, wanted, n in rows]))
        keys = pairs >> np.uint64(8)
        starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        total = np.add.reduceat((pairs & np.uint64(255)).astype(np.int64), starts)
        keys, out = keys[starts][total >= least_count], []
        for chunk, wanted, _ in rows:
            own = _unpacked(wanted)
            own = own[_found(keys, own)[1]]
            if len(own):
                out.append((chunk, bucket, _packed(own)))
        return pa.RecordBatch.from_arrays(
            [pa.array([x[i] for x in out], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.binary()))], ["chunk", "bucket", "wanted"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = None, []
        for batch in batches:
            for bucket, *row in zip(*(batch.column(c).to_pylist() for c in ("bucket", "chunk", "wanted", "n"))):
                if held != bucket:
                    if rows:
                        yield often(rows, held)
                    held, rows = bucket, []
                rows.append(row)
        if rows:
            yield often(rows, held)

    return run


def _add_counts(least_count: int):
    """A mapInArrow function over rows sorted by bucket and length: sequences with ``least_count`` or more in all chunks."""

    def folded(words: list[np.ndarray]) -> np.ndarray:
        out = words[0]
        for word in words[1:]:
            out = _after(out, word)
        return out

    def total(length: int, parts: list[tuple[bytes, bytes, bytes]]) -> pa.RecordBatch:
        columns, counts = [], []
        for words, codes, n in parts:
            counts.append(_numbers(n, np.uint32))
            kind = np.uint16 if len(words) <= 8 << 16 else np.uint32
            columns.append(np.frombuffer(words, np.uint64)[np.frombuffer(codes, kind)].reshape(length + 1, -1))
        words = np.concatenate(columns, 1)
        order, starts = _groups(folded(list(words)))
        n = np.add.reduceat(np.concatenate(counts)[order].astype(np.int64), starts)
        often = n >= least_count
        own = list(words[:, order[starts[often]]])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(own[0]), length, np.int32)), _signed(folded(own)), _signed(folded(own[:-1])),
             _signed(folded(own[1:])), pa.array(n[often])], ["length", "key", "context", "below", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, parts = None, []
        for batch in batches:
            for bucket, length, *part in zip(*(c.to_pylist() for c in batch.columns)):
                if held != (bucket, length):
                    if parts:
                        yield total(held[1], parts)
                    held, parts = (bucket, length), []
                parts.append(part)
        if parts:
            yield total(held[1], parts)

    return run


@dataclass
class SuffixTree:
    """The tree as a table by word sequence, and the size of the training text.

    ``table`` has ``key``, the hash of a sequence; ``n``, the count of a single word;
    ``listed``, the log probability of the last word in the state of those before it;
    and ``left``, the log of the mass that the sequence, as a state, leaves to its suffix.
    """

    table: DataFrame
    total: int
    distinct: int
    unknown: float
    longest: int


def fit_suffix_tree(docs: DataFrame, least_count: int = 5, divergence: float = 0.05, longest: int = 2) -> SuffixTree:
    """Learn from the texts of ``docs``.

    A context stays when the mean log ratio of its listed successors'
    probabilities to those by its suffix is ``divergence`` nats or more.
    """
    return _fit(_in_chunks(docs), least_count, divergence, longest)


def _fit(texts: DataFrame, least_count: int = 5, divergence: float = 0.05, longest: int = 2) -> SuffixTree:
    vocabulary = _written(texts.select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "vocabulary")
    total, distinct, once = vocabulary.agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1)).first()
    total = total or 0
    unknown, buckets, shares = (once + 1) / (total + 2), total // _CHUNK + 1, total // (4 * _CHUNK) + 1
    chunks = texts.select("chunk").distinct().count()
    promising = (texts.select("chunk", "text").mapInArrow(_ask(1, longest, buckets), "bucket long, chunk long, wanted binary, n binary")
                 .repartition(buckets, "bucket").sortWithinPartitions("bucket")
                 .mapInArrow(_promising(min(least_count, 255)), "chunk long, bucket long, wanted binary"))
    counted = _written(
        promising.unionByName(texts.select("chunk", "id", "text"), allowMissingColumns=True).repartition(max(chunks, 1), "chunk")
        .sortWithinPartitions("chunk", F.col("id").asc_nulls_first())
        .mapInArrow(_count_sequences(longest, buckets, shares), "bucket long, length int, words binary, codes binary, n binary")
        .repartition(shares, "bucket").sortWithinPartitions("bucket", "length")
        .mapInArrow(_add_counts(least_count), "length int, key long, context long, below long, n long"), "sequences")
    none = F.lit(None).cast("double")
    table = vocabulary.select(F.col("word").alias("key"), "n", none.alias("listed"), none.alias("left"))
    shorter = vocabulary.select(F.col("word").alias("key"), "n", F.log(F.col("n") / max(total, 1) * (1 - unknown)).alias("score"))
    for length in range(1, longest + 1):
        # What is frequent has a frequent context and suffix, so these joins lose nothing.
        own = (counted.where(F.col("length") == length)
               .join(shorter.select(F.col("key").alias("context"), F.col("n").alias("size")), "context")
               .join(shorter.select(F.col("key").alias("below"), F.col("score").alias("under")), "below")
               .select("key", "context", "n", "under", ((F.col("n") - _DISCOUNT) / F.col("size")).alias("share")))
        own = _written(own, "successors")
        mass = own.groupBy("context").agg((1 - F.sum("share")).alias("mass"))
        full = own.join(mass, "context").withColumn("full", F.log(F.col("share") + F.col("mass") * F.exp("under")))
        states = _written(full.groupBy("context").agg(
            F.log(F.first("mass")).alias("left"), F.sum(F.col("share") * (F.col("full") - F.col("under"))).alias("gain"))
            .where(F.col("gain") >= divergence).select("context", "left"), "states")
        scored = _written(own.join(states, "context", "left").select(
            "key", "n", "under", F.log(F.col("share") + F.exp(F.col("left") + F.col("under"))).alias("listed")), "listed")
        table = (table.unionByName(scored.where("listed is not null").select("key", F.lit(None).cast("long").alias("n"), "listed", none.alias("left")))
                 .unionByName(states.select(F.col("context").alias("key"), F.lit(None).cast("long").alias("n"), none.alias("listed"), "left")))
        shorter = scored.select("key", "n", F.coalesce("listed", "under").alias("score"))
    table = table.groupBy("key").agg(*(F.max(c).alias(c) for c in ("n", "listed", "left")))
    return SuffixTree(_written(table, "suffix-tree"), total, distinct, unknown, longest)


def _deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number chunks of about ``_CHUNK_BYTES`` by their first row."""
    chunk, size = None, _CHUNK_BYTES
    for batch in batches:
        for first, last, data, _ in document_blocks(batch.column("text")):
            if size >= _CHUNK_BYTES:
                chunk, size = batch.column("id")[first].as_py(), 0
            size += len(data)
            own = batch.slice(first, last - first)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), chunk, np.int64)), *own.columns], ["chunk", "id", "doc_id", "text"])


def _in_chunks(docs: DataFrame) -> DataFrame:
    """The texts as a written table in chunks of about ``_CHUNK_BYTES``."""
    return _written(prepare(docs).select(F.monotonically_increasing_id().alias("id"), "doc_id", "text").mapInArrow(
        _deal, "chunk long, id long, doc_id long, text string"), "chunks", compression="zstd")


def _short(keys: np.ndarray) -> np.ndarray:
    return keys >> (np.uint64(64) - _SHORT_BITS)


def _addresses(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each hash, followed by its short form."""
    return (keys.view(np.int64) % buckets).astype(np.uint64) << np.uint64(32) | _short(keys)


def _planes(x: np.ndarray) -> bytes:
    """All first bytes of the numbers, then all second ones and so on, which compresses well."""
    return np.ascontiguousarray(x).view(np.uint8).reshape(-1, x.itemsize).T.tobytes()


def _numbers(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _packed(keys: np.ndarray) -> bytes:
    """Sorted short hashes as differences."""
    return _planes(np.diff(keys, prepend=np.uint64(0)).astype(np.uint32))


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(_numbers(data, np.uint32), dtype=np.uint64)


def _ask(shortest: int, longest: int, buckets: int):
    """A mapInArrow function: which sequences each chunk has, by bucket, and how often (255 for more).

    Short hashes are enough to ask, as answers have whole ones.
    """

    def wanted(chunk: int, parts: list[np.ndarray]) -> pa.RecordBatch:
        found = np.concatenate(parts)
        found.sort()
        starts = np.flatnonzero(np.diff(found, prepend=~found[:1]))
        n = np.diff(starts, append=len(found)).clip(max=255).astype(np.uint8)
        found = found[starts]
        bounds = np.searchsorted(found, np.arange(buckets + 1, dtype=np.uint64) << np.uint64(32))
        rows = [(b, chunk, _packed(found[bounds[b]:bounds[b + 1]] & np.uint64(0xFFFFFFFF)), n[bounds[b]:bounds[b + 1]].tobytes())
                for b in np.flatnonzero(np.diff(bounds)).tolist()]
        return pa.RecordBatch.from_arrays(
            [pa.array([x[i] for x in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
            ["bucket", "chunk", "wanted", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, parts = None, []
        for batch in batches:
            chunks = np.array(batch.column("chunk"))
            for begin, end in _runs(chunks):
                if held != chunks[begin]:
                    if parts:
                        yield wanted(held, parts)
                    held, parts = int(chunks[begin]), []
                for _, _, data, offsets in document_blocks(batch.column("text").slice(begin, end - begin)):
                    tokens, bounds = _tokens(data, offsets)
                    place = _places(bounds)
                    parts += [_addresses(x[place >= length], buckets)
                              for length, x in enumerate(_sequences(tokens, longest)) if length >= shortest]
        if parts:
            yield wanted(held, parts)

    return run


def _runs(x: np.ndarray) -> list[tuple[int, int]]:
    """Bounds of the runs of equal values."""
    cuts = np.flatnonzero(np.diff(x)) + 1
    return list(zip([0, *cuts.tolist()], [*cuts.tolist(), len(x)])) if len(x) else []


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over rows sorted by bucket, those of the tree first: what the tree has for each chunk."""
    held, parts, table = None, [], None
    for batch in batches:
        buckets, asks = np.array(batch.column("bucket")), np.array(batch.column("wanted").is_valid())
        for begin, end in _runs(buckets):
            if held != buckets[begin]:
                held, parts, table = buckets[begin], [], None
            own = batch.slice(begin, int((~asks[begin:end]).sum()))
            if len(own):
                parts.append((np.array(own.column("key")).astype(np.int64).view(np.uint64), np.array(own.column("n").fill_null(0)).astype(np.int64),
                              *(np.array(own.column(c).fill_null(np.nan)).astype(np.float32) for c in ("listed", "left"))))
            rows = []
            for i in range(begin + len(own), end) if parts else ():
                if not table:
                    table = [np.concatenate(x) for x in zip(*parts)]
                    order = np.argsort(table[0])
                    table = [x[order] for x in table]
                found = _found(_unpacked(batch.column("wanted")[i].as_py()), _short(table[0]))[1]
                rows.append((batch.column("chunk")[i].as_py(), *(_planes(x[found]) for x in table)))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), *[pa.binary()] * 4))], ["chunk", "keys", "n", "listed", "left"])


def _found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``wanted`` lie in the sorted ``keys``, and which are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.searchsorted(keys, wanted).clip(max=len(keys) - 1)
    return at, keys[at] == wanted


def _lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``_found`` for unsorted ``wanted``: in sorted order, the search stays in the processor's cache."""
    order = np.argsort(wanted)
    at, there = np.empty(len(wanted), np.int64), np.empty(len(wanted), bool)
    at[order], there[order] = _found(keys, wanted[order])
    return at, there


def _score(total: int, distinct: int, unknown: float, longest: int):
    """A mapInArrow function over rows sorted by chunk, answers first: a row of sums for each document."""
    kinds = {"keys": np.uint64, "n": np.int64, "listed": np.float32, "left": np.float32}

    def merged(parts: list[list[np.ndarray]]) -> list[np.ndarray]:
        # An absent last entry serves all sequences that the tree doesn't have.
        columns = [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0, k) for k in kinds.values()]
        order, starts = _groups(columns[0])
        first = order[starts]
        return [columns[0][first], *(np.append(x[first], np.array(none, x.dtype)) for x, none in zip(columns[1:], (0, np.nan, np.nan)))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, parts, table = None, [], None
        for batch in batches:
            chunks, answers = np.array(batch.column("chunk")), np.array(batch.column("keys").is_valid())
            for begin, end in _runs(chunks):
                if held != chunks[begin]:
                    held, parts, table = chunks[begin], [], None
                split = begin + int(answers[begin:end].sum())
                parts += [[_numbers(batch.column(c)[i].as_py(), k) for c, k in kinds.items()] for i in range(begin, split)]
                if split == end:
                    continue
                table = table or merged(parts)
                keys, n, listed, left = table
                texts = batch.slice(split, end - split)
                for first, last, data, offsets in document_blocks(texts.column("text")):
                    tokens, bounds = _tokens(data, offsets)
                    place = _places(bounds)
                    entries = [np.where(found, at, len(keys)) for at, found in (_lookup(keys, x) for x in _sequences(tokens, longest))]
                    counts = n[entries[0]]
                    score = np.log(np.where(counts > 0, counts / max(total, 1) * (1 - unknown), unknown))
                    for length in range(1, longest + 1):
                        inside = np.flatnonzero(place >= length)
                        score[inside] += np.nan_to_num(left[entries[length - 1][inside - 1]])
                        own = listed[entries[length][inside]]
                        score[inside] = np.where(np.isnan(own), score[inside], own)
                    docs, rows = np.repeat(np.arange(last - first), np.diff(bounds)), last - first
                    base = np.log10((counts + 1.0) / (total + distinct + 1.0))
                    yield pa.RecordBatch.from_arrays([
                        texts.column("doc_id").slice(first, rows), pa.array(np.diff(bounds).astype(np.int64)),
                        pa.array(np.bincount(docs, counts > 0, rows).astype(np.int64)), pa.array(np.full(rows, total, np.int64)),
                        pa.array(np.bincount(docs, base, rows)), pa.array(np.bincount(docs, score / np.log(10), rows)),
                    ], ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return run


def suffix_tree_scores(docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """Log probabilities (base 10) of every whole text of ``docs``, each closed by an end symbol.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (by add-one unigrams) and ``score`` (by the
    tree).  Null and empty texts are just an end.  Repeated rows are scored
    alike, and other columns are ignored.
    """
    return _scores(_in_chunks(docs), tree)


def _scores(texts: DataFrame, tree: SuffixTree, turns: int = 2) -> DataFrame:
    """Score the chunks in ``turns``, so that the disk holds the questions and answers of one turn only."""
    bounds = texts.select("chunk").distinct().agg(F.percentile_approx("chunk", [i / turns for i in range(1, turns)])).first()[0] or []
    bounds = [None, *sorted(set(bounds)), None]
    parts = []
    for below, upto in zip(bounds, bounds[1:]):
        # Plain comparisons, so that a turn skips the files of the others.
        own = texts if below is None else texts.where(F.col("chunk") > below)
        own = own if upto is None else own.where(F.col("chunk") <= upto)
        parts.append(_written(_scores_of_turn(own, tree), "scores"))
    return reduce(DataFrame.unionByName, parts)


def _scores_of_turn(texts: DataFrame, tree: SuffixTree) -> DataFrame:
    chunks = texts.select("chunk").distinct().count()
    buckets = max(chunks, tree.total // _CHUNK) + 1
    asked = texts.select("chunk", "text").mapInArrow(
        _ask(0, tree.longest, buckets), "bucket long, chunk long, wanted binary, n binary").drop("n")
    known = tree.table.withColumn("bucket", F.pmod("key", F.lit(buckets)))
    answers = (known.unionByName(asked, allowMissingColumns=True).repartition(buckets, "bucket")
               .sortWithinPartitions("bucket", F.col("chunk").asc_nulls_first())
               .mapInArrow(_answer, "chunk long, keys binary, n binary, listed binary, left binary"))
    return (answers.unionByName(texts, allowMissingColumns=True).repartition(max(chunks, 1), "chunk")
            .sortWithinPartitions("chunk", F.col("id").asc_nulls_first())
            .mapInArrow(_score(tree.total, tree.distinct, tree.unknown, tree.longest),
                        "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"))


def held_out_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a tree learnt from six sevenths of the ids; ``held_out`` marks the others."""
    texts = _in_chunks(read_table(spark, data_dir, "documents", spread=False))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scores = _scores(texts, _fit(texts.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
