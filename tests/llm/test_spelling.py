"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from seriesbay.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(words, min_length=7, min_count=2, ratio=10):
    n = {w: c for w, c in Counter(w for w in words if w is not None).items() if len(w) >= min_length and c >= min_count}
    near = {w: [] for w in n}
    for a, b in itertools.combinations(n, 2):
        if one_edit_apart(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-n[o], o), default=None)
        form[word] = best if best and n[best] >= ratio * n[word] else None
    out = set()
    for word in n:
        root = word
        while form[root]:
            root = form[root]
        out.add((word, form[word], root, n[word], len(near[word]), n.get(form[word])))
    return out


@pytest.mark.parametrize("filter_bytes", [64, spelling.FILTER_BYTES])
def test_equals_comparing_all_pairs(spark, monkeypatch, filter_bytes):
    monkeypatch.setattr(spelling, "FILTER_BYTES", filter_bytes)
    monkeypatch.setattr(spelling, "PROBES", 100)
    choose = random.Random(5)
    bases = ["".join(choose.choice("abcé") for _ in range(choose.randint(7, 10))) for _ in range(12)]
    words = [None, "", "short", "a" * 3000, "a" * 3000, "a" * 2999, "a" * 2999, "a" * 1500 + "b" + "a" * 1499, "😀" * 8, "😀" * 8, "😀" * 7, "😀" * 7]
    words += ["abcdefgh"] * 300 + ["abcdefghz"] * 30 + ["abcdefghzy"] * 3
    for base in bases:
        words += [base] * choose.choice([20, 200, 400])
        for _ in range(12):
            at, letter = choose.randrange(len(base)), choose.choice("abcéz")
            words += [choose.choice([base[:at] + base[at + 1 :], base[:at] + letter + base[at + 1 :], base[:at] + letter + base[at:]])] * choose.choice([1, 2, 3, 20])
    found = spelling.spelling_variants(spark.createDataFrame([(w, "x") for w in words], "word string, form string"))
    rows = [tuple(row) for row in found.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == expected(words)
    assert ("abcdefghzy", "abcdefghz", "abcdefgh", 3, 1, 30) in rows


def test_latin_words(spark):
    texts = [("Été x2Y, naïVE_Straße ŁA\nZ",), (None,), ("",)]
    found = spark.createDataFrame(texts, "text string").select(spelling.latin_words(F.col("text")).alias("words")).collect()
    assert [row.words for row in found] == [["Été", "x", "y", "naïve", "straße", "a", "z"], None, []]


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,)], "word string")).count() == 0


def test_forms_must_be_more_frequent(spark):
    with pytest.raises(ValueError, match="ratio"):
        spelling.spelling_variants(spark.createDataFrame([("w",)], "word string"), ratio=1)
