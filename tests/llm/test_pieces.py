"""Piece ids against the SentencePiece library, and exact round trips."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from loglens.llm import pieces as sp

ODD = [None, "", " ", "   ", "a", "Hello  world\n a", "\n\n x \n", "tab\tand\r\nline", "emoji 😀 and 漢字かな", "x" * 3000,
       "   leading and trailing   ", " " * 40 + "deep", "éèê ñ ß — “quotes”", "don't stop; 12345.678", "é combining", "<s> </s> <0x41>"]


@pytest.fixture(scope="module")
def model():
    return sp.PieceModel.load(sp.model_path())


def test_equals_library(model):
    library = SentencePieceProcessor(model_file=sp.model_path())
    rng = random.Random(1)
    texts = [t or "" for t in ODD]
    for _ in range(300):
        texts.append("".join(rng.choice("aeiou tnrsl  \nthé.,T") for _ in range(rng.randint(1, 200))))
    texts += open(os.path.join(os.path.dirname(sp.__file__), "pieces.py")).read().replace("▁", "_").split("\n\n")
    encoder = sp.Encoder(model)
    ids, bounds = encoder.encode(texts)
    for text, a, b in zip(texts, bounds, bounds[1:]):
        assert ids[a:b].tolist() == library.encode(text), text
    assert encoder.decode(ids, bounds) == texts


def test_documents_and_odd_columns(spark, model):
    rows = [(i, t, "x") for i, t in enumerate([*ODD, "the mark ▁ itself"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_pieces string")
    encoded = sp.encode_documents(docs, model, verify=True)
    found = {r.doc_id: r for r in encoded.collect()}
    assert all(r.round_trip for r in found.values()) and len(found) == len(rows)
    assert found[0].piece_ids == found[1].piece_ids == []
    back = sp.decode_documents(encoded.drop("text"), model)
    assert {r.doc_id: r.text for r in back.collect()} == {i: t or "" for i, t, _ in rows}
    assert sp.encode_documents(docs.limit(0), model).count() == 0
