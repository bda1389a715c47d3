"""Archives read back exactly, and a merged index in one global order."""

import base64
import gzip
import hashlib
import os
import random

from loglens.llm import web_archive as wa


def test_round_trip_and_order(spark, tmp_path):
    html = [None, "", "<p>é</p>", "<p>é</p>", "a\r\n\r\nb", "ends\r\n", "\r\n\r\n", "\r\n", "WARC/1.1\r\n\r\nx", "x" * 300_000, "<p>é</p>"]
    rng = random.Random(1)
    rows = [(i, rng.choice(["http://b.example/x", "https://a.b.example/", None, "no url\r\nX: y"]), h, "z") for i, h in enumerate(html * 3)]
    rng.shuffle(rows)
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(5)
    path = str(tmp_path / "archives")
    wa.write_archives(pages, path)
    index = wa.merge_index(wa.read_captures(spark, path)).collect()
    assert len(index) == len(rows)
    order = [(r.url_key, r.captured_at, r.page_id) for r in index]
    assert order == sorted(order)
    first = {}
    for i, _, h, _ in sorted(rows):
        first.setdefault(h or "", i)
    found = {r.page_id: r for r in index}
    for i, _, h, _ in rows:
        raw = (h or "").encode()
        r = found[i]
        assert (r.payload_bytes, r.payload_digest) == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if first[h or ""] == i else ("revisit", first[h or ""]))
    files = [f for f in os.listdir(path) if f.endswith(".gz")]
    assert all(gzip.open(f"{path}/{f}").read(9) in (b"WARC/1.1\r", b"") for f in files)


def test_small_payloads_are_never_revisits(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (None, "u", "abc"), (3, "u", "abc")], "page_id long, url string, html string")
    wa.write_archives(pages, str(tmp_path / "a"), least_bytes=3)
    found = {r.page_id: r.refers_to for r in wa.read_captures(spark, str(tmp_path / "a")).collect()}
    assert found == {1: None, 2: None, 3: None, None: 3}
    wa.write_archives(pages.limit(0), str(tmp_path / "b"))
    assert wa.merge_index(wa.read_captures(spark, str(tmp_path / "b"))).count() == 0


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(2)
    for k in (*range(10), 33):
        runs = [sorted((rng.randrange(20), rng.randrange(3)) for _ in range(rng.randint(0, 30))) for _ in range(k)]
        assert list(wa.merge_runs(runs)) == sorted(x for r in runs for x in r)
