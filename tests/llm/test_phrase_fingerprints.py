"""Fingerprints against a plain parse, and neighbours in the order of ids."""

import hashlib
import random

from loglens.llm import phrase_fingerprints as pf


def texts(n):
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdefghé") for _ in range(6)) for _ in range(3000)]
    return [" ".join(rng.choices(words, k=rng.randint(100, 300))) for _ in range(n)]


def test_phrases_are_those_of_a_string_parse():
    rng = random.Random(1)
    for _ in range(50):
        symbols = [rng.randrange(3) for _ in range(rng.randint(0, 60))]
        seen, phrase = set(), ()
        for s in symbols:
            phrase += (s,)
            if phrase not in seen:
                seen.add(phrase)
                phrase = ()
        assert len(pf.phrases(symbols)) == len(seen)


def test_texts_without_spaces_share_phrases_with_mixed_ones():
    # Characters and words drawn at random for the test, not real text.
    rng = random.Random(5)
    solid = "".join(chr(0x4E00 + int(rng.expovariate(0.02))) for _ in range(4000))
    spaced = texts(1)[0]
    edited = solid[:3000] + spaced[:1000]
    assert (pf.signature(solid) == pf.signature(edited)).mean() > 0.4
    assert (pf.signature(solid) == pf.signature(spaced)).mean() < 0.1


def test_neighbours_and_likeness(spark):
    rows = [None, "", "x", "abcdefgh" * 40, *texts(60)]
    rows.append(rows[-1])
    ids = sorted(random.Random(2).sample(range(10 ** 6), len(rows)))
    docs = spark.createDataFrame([(i, t, 1) for i, t in zip(ids, rows)], "doc_id long, text string, block int")
    for blocks in (1, 7, 500):
        found = {r.doc_id: r for r in pf.fingerprints(docs, blocks).collect()}
        assert sorted(found) == ids
        for k, (i, text) in enumerate(zip(ids, rows)):
            text, after = text or "", rows[(k + 1) % len(rows)] or ""
            edited = text[:len(text) - len(text) // 4] + after[:len(text) // 4]
            assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
            assert found[i].edited_fingerprint == pf.signature(edited).tobytes().hex()
            assert found[i].n_chars == len(text)
            if 4 <= k < len(rows) - 2:
                assert found[i].near_edited > 0.4 > 0.15 > found[i].near_next
        assert found[ids[-1]].fingerprint == found[ids[-2]].fingerprint and found[ids[-2]].near_next == 1


def test_ranges_follow_the_ids(spark):
    docs = spark.createDataFrame([(i,) for i in [None, *range(400), *range(10 ** 15, 10 ** 15 + 400)]], "doc_id long")
    sizes = {r.place: r["count"] for r in docs.groupBy(pf._range_of_id(docs, 8).alias("place")).count().collect()}
    assert sizes.pop(0) == 1 and len(sizes) == 8 and max(sizes.values()) <= 110


def test_odd_ids(spark):
    rows = [(None, "a"), (1, "b"), (1, "b"), (1, "c"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert len(pf.fingerprints(docs).collect()) == 5
    assert pf.fingerprints(docs.where("text = 'a'")).first().near_next == 1
    assert pf.fingerprints(docs.limit(0)).count() == 0
