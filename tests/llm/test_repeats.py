"""Removed repeats against a search for every single string."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from seriesbay.llm import repeats


def expected(rows, length):
    """Per document and text the removed byte numbers. Rows come in the order in which they count."""
    seen, out = set(), {}
    for doc, text in rows:
        data = (text or "").encode()
        gone = set()
        for start in range(len(data) - length + 1):
            string = data[start : start + length]
            gone |= set(range(start, start + length)) if string in seen else set()
            seen.add(string)
        out[doc, text] = gone
    return out


def made_up_texts():
    """Random texts that share passages; some are copies, very regular, short or without ASCII."""
    choose = random.Random(3)
    text = lambda size, letters="abcdefgh é": "".join(choose.choice(letters) for _ in range(size))
    passages = [text(size) for size in (60, 97, 98, 99, 100, 101, 130, 400)]
    rows = []
    for _ in range(60):
        parts = [text(choose.choice([0, 1, 30, 500])) + choose.choice(passages) for _ in range(choose.randint(1, 4))]
        rows.append("".join(parts) + text(choose.choice([0, 20])))
    rows += [rows[3], rows[4], rows[3][:150] + "x" + rows[3][151:], "a" * 300, "b" * 99, "b" * 100, "ab" * 90, "ab" * 60, "", None, "\0" * 130, "é" * 75 + "\0", "日本" * 40]
    choose.shuffle(rows)
    return rows


@pytest.mark.parametrize(("often", "piece"), [(1 << 12, 1 << 20), (1 << 12, 700), (3, 700), (3, 1 << 20)])
def test_equals_searching_every_string(spark, monkeypatch, often, piece):
    monkeypatch.setattr(repeats, "HOT", often)
    monkeypatch.setattr(repeats, "PIECE", piece)
    monkeypatch.setattr(repeats, "COUNTED", 5000)
    monkeypatch.setattr(repeats, "SORTED", 500)
    repeats._hashing.cache_clear()
    rows = [(3 * i, text) for i, text in enumerate(made_up_texts())]
    docs = spark.createDataFrame([(i, text, "x") for i, text in rows], "doc_id long, text string, spans string").repartition(5)
    wanted = expected(rows, 100)
    found = {row.doc_id: row for row in repeats.without_repeats(docs).collect()}
    assert len(found) == len(rows)
    for doc, text in rows:
        data, row = (text or "").encode(), found[doc]
        assert {at for start, stop in row.removed for at in range(start, stop)} == wanted[doc, text], doc
        assert bytes(row.kept) == bytes(byte for at, byte in enumerate(data) if at not in wanted[doc, text])
        assert row.n_bytes == len(data)
        assert all(a.stop < b.start for a, b in zip(row.removed, row.removed[1:]))


def test_repeated_and_missing_ids(spark):
    passage = "".join(random.Random(1).choices("abcdefgh", k=150))
    rows = [(5, passage), (5, passage), (None, passage + "tail"), (7, "head" + passage), (5, None)]
    found = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    found = sorted((row.doc_id or 0, bytes(row.kept).decode()) for row in found.collect())
    assert found == [(0, passage + "tail"), (5, ""), (5, ""), (5, ""), (7, "head")]


def test_rows_that_repeat_id_and_text_both_stay(spark):
    passage = "".join(random.Random(2).choices("abcdefgh", k=150))
    found = repeats.without_repeats(spark.createDataFrame([(5, passage)] * 2, "doc_id long, text string"))
    assert [bytes(row.kept).decode() for row in found.collect()] == [passage] * 2


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.without_repeats(docs).count() == 0
    assert repeats.without_repeats(docs.select(F.lit(1).alias("doc_id"), F.lit("short").alias("text"))).count() == 0


def test_length_is_bounded(spark):
    with pytest.raises(ValueError, match="length"):
        repeats.without_repeats(spark.createDataFrame([(1, "")], "doc_id long, text string"), length=500)
