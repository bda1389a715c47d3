"""Lyndon words and runs against direct searches."""

import hashlib
import random
import re

import numpy as np

from loglens.llm import periodic_runs as pr


def test_lyndon_lengths():
    rng = random.Random(1)
    for _ in range(3000):
        w = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randint(0, 14))]
        direct = [next((j for j in range(i + 1, len(w)) if w[j:] < w[i:]), len(w)) - i for i in range(len(w))]
        assert pr.lyndon_lengths(np.array(w, np.int64)).tolist() == direct


def direct_runs(w, repeats, least):
    out = []
    for q in range(1, len(w) // repeats + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            size = j + q - i
            smallest = not any(q % d == 0 and w[i:i + size - d] == w[i + d:i + size] for d in range(1, q))
            if j > i and size >= max(least, repeats * q) and smallest:
                out.append((i, size, q))
            i = max(j, i) + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def looping_words(rng):
    words = []
    while len(words) < rng.choice([0, 10, 40, 100]):
        part = [rng.randrange(rng.choice([2, 3, 50])) for _ in range(rng.choice([1, 1, 2, 3, 5, 8]))]
        times = rng.choice([1, 1, 3, 4, 5, 9])
        words += (part * times)[:len(part) * times - rng.randrange(len(part))]
    return words


def test_runs_equal_direct_search():
    rng = random.Random(2)
    for _ in range(1500):
        words, repeats, least = looping_words(rng), rng.choice([3, 4]), rng.choice([1, 6])
        assert pr.find_runs(np.array(words, np.int64), repeats, least) == direct_runs(words, repeats, least)


def test_report_of_documents(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "a a a a a", "a a a a a a", "A a A a A a A a", "é\x85é " * 9, "x\x0by\x1cz\tw " * 5, ("long " + "w " * 7000) * 4]
    texts += [rng.choice([" ", "\n ", "\t"]).join(f"w{i}" for i in looping_words(rng)) for _ in range(300)]
    rows = [(i, t, "mine") for i, t in enumerate(texts)] + [(3, texts[3], "again"), (None, "b " * 8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    wanted = []
    for i, t, _ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        runs = direct_runs(w, 4, 6) if len(w) < 20000 else [(s, n, q) for k in range(4) for s, n, q in [(1 + 7001 * k, 7000, 1)]] + [(0, 28004, 7001)]
        runs.sort(key=lambda r: (r[0], r[2]))
        gone = {x for s, n, q in runs for x in range(s + q, s + n)}
        top = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        wanted.append((i, len(runs), *(top or (None,) * 3), top and 1000 * top[1] // top[2],
                       hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest(),
                       hashlib.sha256(" ".join(x for j, x in enumerate(w) if j not in gone).encode()).hexdigest()))
    order = lambda rows: sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))
    assert order(tuple(r) for r in pr.run_report(docs).collect()) == order(wanted)
    assert pr.run_report(docs.limit(0)).count() == 0
    assert pr.periodic_runs(docs).columns == ["doc_id", "text", "runs", "collapsed"]
