"""URL parts and rules against plain Python, and the classifier on hosts that it never saw."""

import random
import re

from loglens.llm import url_filter as uf

URLS = [None, "", "no scheme/en/", "http://EXAMPLE.net/en/1?q=/x", "https://a.example.net/de/#/en/", "http://myexample.net/en/a", "http://net",
        "http://net/", "http://x.org/fr/", "http://x.org/frx", "http://org/fr/a://b", "HTTP://é.Example.com/de/É?x", "http://example.com#/de/",
        "http://example.com/de", "a://b\nc.net/\nd"]


def expected(url):
    if not url or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [n + p for _, n, p in uf.RULES if f".{host}".endswith(f".{n}") and path.startswith(p)]
    return host, path, max(fits, key=len, default=None)


def made_up_urls(n, seed):
    """Invented hosts; the unwanted ones have hyphens."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(4, 9)))
    return [(i, f"http://{word()}{f'-{word()}' if i % 5 == 0 else ''}.com/{word()}/{rng.randint(1, 99)}") for i in range(n)]


def test_parts_rules_and_unseen_hosts(spark):
    labelled = spark.createDataFrame([(u, int(i % 5 == 0)) for i, u in made_up_urls(500, 1)], "url string, label int")
    held = made_up_urls(200, 2)
    rows = [*held, *((1000 + i, u) for i, u in enumerate(URLS))]
    found = {r.page_id: r for r in uf.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), labelled, trees=5).collect()}
    assert len(found) == len(rows)
    verdicts = {n + p: v for v, n, p in uf.RULES}
    for i, url in enumerate(URLS):
        r = found[1000 + i]
        assert (r.host, r.path, r.rule) == expected(url)
        assert r.verdict == verdicts[r.rule] if r.rule else r.verdict in ("allow", "block")
    assert sum((found[i].verdict == "block") == (i % 5 == 0) for i, _ in held) >= 190


def test_suffix_rates_use_labels_outside_the_sample(spark):
    # Made-up hosts that differ in their last part only; one URL is labelled again and again.
    bad = {f"bad{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(40)}
    good = {s.replace("bad", "fun") for s in bad}
    rows = [(f"http://host.{s}/{n}", int(s in bad)) for s in bad | good for n in range(30)]
    labelled = spark.createDataFrame(rows + [("http://host.same/1", 0)] * 3000, "url string, label int")
    pages = spark.createDataFrame([(i, f"http://host.{s}/7") for i, s in enumerate(sorted(bad | good))], "page_id long, url string")
    found = uf.judge_urls(pages, labelled, sample=200, trees=3).collect()
    assert {r.host.split(".")[1] for r in found if r.verdict == "block"} == bad


def test_labels_of_one_kind_and_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.com/"), (2, "http://a.net/")], "page_id long, url string")
    labels = spark.createDataFrame([("http://a.com", 1)], "url string, label int")
    verdicts = lambda known: [r.verdict for r in uf.judge_urls(pages, known).orderBy("page_id").collect()]
    assert verdicts(labels) == ["block", "block"]
    assert verdicts(labels.limit(0)) == ["allow", "block"]
    assert uf.judge_urls(pages.limit(0), labels).count() == 0
    assert [r.label for r in uf.labelled_by_words(spark.createDataFrame(
        [("http://free-bets.example.com/",), ("http://alphabets.com/bets",)], "url string")).collect()] == [1, 0]
