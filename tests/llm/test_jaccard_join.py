"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from seriesbay.llm.jaccard_join import similar_documents

SCHEMA = "doc_id long, text string, component string"


def shingle_set(text: str | None) -> frozenset:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return frozenset(tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))) if found else frozenset()


def expected(rows) -> list[tuple]:
    sets = [(doc, shingle_set(text)) for doc, text, _ in rows]
    label = {doc: doc for doc, _ in sets}
    for _ in sets:
        for a, x in sets:
            for b, y in sets:
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    return sorted((doc, len(found), label[doc]) for doc, found in sets)


def made_up_rows() -> list[tuple]:
    """Made-up texts: copies with a few changed words, shared passages, repeated and odd rows."""
    pick = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["Ünï", "a b"]
    passage = " ".join(pick.choices(vocabulary, k=30))
    rows = []
    for group in range(6):
        base = pick.choices(vocabulary, k=40 + 10 * group)
        for _ in range(8):
            text = list(base)
            for _ in range(pick.choice([0, 0, 1, 1, 2, 3])):
                text[pick.randrange(len(text))] = pick.choice(vocabulary)
            rows.append(" ".join(text))
        rows.append(passage + " " + " ".join(pick.choices(vocabulary, k=25)))
    rows += [None, "", " \t\n", "one two", "ONE  two", "one two three", "same " * 30, "same " * 300, "x" * 5000]
    pick.shuffle(rows)
    rows = [(i * 3, text, "a clash") for i, text in enumerate(rows)]
    return rows + rows[:4] + [(9, rows[30][1], ""), (9, rows[31][1], "")]


def test_components_equal_the_comparison_of_all_pairs(spark):
    rows = made_up_rows()
    found = similar_documents(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted(tuple(r) for r in found.collect()) == expected(rows)


def test_empty_table_and_null_id(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).collect() == []
    found = similar_documents(spark.createDataFrame([(None, "a b c", ""), (1, "a b c", "")], SCHEMA))
    assert {tuple(r) for r in found.collect()} == {(None, 1, None), (1, 1, 1)}
