"""Piece models: the forward pass against all segmentations, and accuracy on held-out texts."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa

from seriesbay.llm.language import (
    PieceModel,
    held_out,
    language_scores,
    learn_languages,
    predict_languages,
    vocabulary_pieces,
)
from seriesbay.sources.tables import table_path


def all_cuts(word: bytes):
    for cuts in itertools.product([0, 1], repeat=len(word) - 1):
        places = [0, *(i + 1 for i, cut in enumerate(cuts) if cut), len(word)]
        yield [word[a:b] for a, b in itertools.pairwise(places)]


def test_scores_sum_over_all_segmentations():
    chances = {b" ": (0.2, 0.1), b"a": (0.1, 0.2), b"b": (0.3, 0.1), b" a": (0.1, 0.3), b"ab": (0.2, 0.2), b"aba": (0.1, 0.1)}
    keys, values = [], []
    for length in range(9):
        some = sorted((int.from_bytes(p, "little"), c) for p, c in chances.items() if len(p) == length)
        keys.append(np.array([k for k, _ in some], np.uint64))
        values.append(np.array([c for _, c in some]).reshape(-1, 2))
    texts = ["ab Aba", "babab", "", None, "a  a\nb"]
    found = language_scores(pa.array(texts), PieceModel(["x", "y"], keys, values))
    for text, row in zip(texts, found, strict=True):
        for k in range(2):
            words = [b" " + w.encode() for w in (text or "").lower().split()]
            want = sum(math.log(sum(math.prod(chances.get(p, (0, 0))[k] for p in cut) for cut in all_cuts(w))) for w in words)
            assert math.isclose(row[k], want, abs_tol=1e-9)


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(table_path(sf001, "documents"))
    model = learn_languages(docs.where(~held_out()), vocabulary_pieces())
    truth = {r.doc_id: r.lang for r in docs.where(held_out()).where("lang is not null and length(text) > 40").collect()}
    found = {r.doc_id: (r.lang_pred, r.score) for r in predict_languages(docs.where(held_out()), model).collect()}
    assert sum(found[i][0] == lang for i, lang in truth.items()) >= 0.97 * len(truth)
    assert all(0 <= score <= 1 for _, score in found.values())


def test_odd_rows_and_empty_tables(spark):
    rows = [(i, text, lang) for i, (text, lang) in enumerate([("the cat and the dog", "en"), ("le chat et le chien", "fr"), ("nothing", None), (None, "en")] * 3)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    pieces = vocabulary_pieces()
    model = learn_languages(labelled, pieces)
    odd = [(1, None, 1), (2, "", 1), (3, "123 ... !", 1), (4, "the " * 4000, 1), (4, "chien", 1), (5, "日本" * 50, 1)]
    docs = spark.createDataFrame(odd, "doc_id long, text string, score int")
    found = [(r.doc_id, r.lang_pred) for r in predict_languages(docs, model).collect()]
    assert found[:5] == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "fr")] and found[5][1] in ("en", "fr")
    assert predict_languages(docs.limit(0), model).collect() == []
    nothing = learn_languages(labelled.limit(0), pieces)
    assert {r.lang_pred for r in predict_languages(docs, nothing).collect()} == {"und"}


def test_rare_languages_are_learnt(spark):
    rows = [(i, f"the cat and the dog number {i}", "en") for i in range(3000)] + [(3000, "le chat et le chien", "fr")]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), vocabulary_pieces(), sample=20)
    assert model.languages == ["en", "fr"]
    docs = spark.createDataFrame([(1, "le chien et le chat"), (2, "the dog")], "doc_id long, text string")
    assert [r.lang_pred for r in predict_languages(docs, model).collect()] == ["fr", "en"]
