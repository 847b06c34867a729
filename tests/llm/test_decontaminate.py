"""Planted benchmark items, copied and with other values, must be found and nothing else."""

from __future__ import annotations

import random

from seriesbay.llm.decontaminate import find_leaks

#: Made-up benchmark questions.
ITEMS = [
    (1, "Anna has 12 apples and gives 5 apples to Bert. How many apples does Anna have left after 5 days?"),
    (2, "a train drives 120 km in two hours and then waits for 30 minutes, how fast was it on average"),
    (3, "too short to tell"),
    (4, None),
]


def filler(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=6)) for _ in range(words))


def test_copies_and_changed_values_are_found(spark):
    changed = ITEMS[0][1].replace("Anna", "Zoe").replace("Bert", "Carl").replace("12", "40").replace("5", "7").replace("days", "weeks")
    inconsistent = "Anna has 12 apples and gives 5 apples to Bert. How many apples does Otto have left after 9 days?"
    rows = [(i, f"{filler(i, i)} {text} {filler(-i, 50)}") for i, text in enumerate([ITEMS[0][1], changed, inconsistent, ITEMS[1][1]] * 6)]
    rows += [(100, filler(5, 3000)), (101, None), (102, ""), (103, ITEMS[2][1]), (104, ITEMS[1][1]), (104, ITEMS[1][1]), (None, ITEMS[1][1])]
    docs = spark.createDataFrame([(*row, 7) for row in rows], "doc_id long, text string, item_id int")
    found = {(r.doc_id, r.item_id, r.changed) for r in find_leaks(docs, spark.createDataFrame(ITEMS, "item_id int, text string")).collect()}
    want = {(i, (1, 1, None, 2)[i % 4], i % 4 == 1) for i in range(24) if i % 4 != 2} | {(103, 3, False), (104, 2, False)}
    assert found == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, ITEMS[0][1])], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    assert find_leaks(docs.limit(0), items).collect() == []
    assert find_leaks(docs, items.limit(0)).collect() == []


def test_short_items_and_edited_copies_are_found(spark):
    # Made-up questions; the copy of the last one has every seventh word replaced.
    long = filler(7, 30).split()
    edited = ["other" if i % 7 == 0 else word for i, word in enumerate(long)]
    items = spark.createDataFrame([(1, "what is the capital of france"), (2, "who is Bob"), (3, " ".join(long)), (4, "...")], "item_id int, text string")
    texts = ["what is the capital of france", "who is Bob", " ".join(edited), "who is Carl"]
    docs = spark.createDataFrame([(i, f"{filler(i, 21 + i)} {text} {filler(-i, 9)}") for i, text in enumerate(texts, 1)], "doc_id long, text string")
    assert {(r.doc_id, r.item_id, r.changed) for r in find_leaks(docs, items).collect()} == {(1, 1, False), (2, 2, False), (3, 3, False)}


def test_tables_of_numbers_and_names_hold_no_item(spark):
    items = spark.createDataFrame(
        [(1, f"{filler(1, 12)} 1 2 3 4 5 {filler(2, 13)}"), (2, "add 31 52 73 94 15 now"), (3, f"{filler(3, 12)} Ann Bob Cleo Dan Eve {filler(4, 8)}")], "item_id int, text string"
    )
    numbers, names = " ".join(map(str, range(1000, 1400))), " ".join(filler(5, 400).upper().split())
    docs = spark.createDataFrame([(1, numbers), (2, names), (3, f"{filler(6, 9)} 6 7 8 9 10 {filler(7, 9)}")] + [(3, f"{filler(6, 9)} 6 7 8 9 10 {filler(7, 9)}")] * 4, "doc_id long, text string")
    assert find_leaks(docs, items).collect() == []


def test_odd_blanks_and_scripts_without_blanks(spark):
    # A made-up question in Japanese, inside a longer text.
    question = "\u65e5\u672c\u3067\u4e00\u756a\u9ad8\u3044\u5c71\u306e\u540d\u524d\u306f\u4f55\u3067\u3059\u304b\u3002"
    items = spark.createDataFrame([(1, ITEMS[1][1]), (2, question)], "item_id int, text string")
    texts = [ITEMS[1][1].replace(" ", "\u00a0"), ITEMS[1][1].replace(" ", "\u2003"), f"\u6771\u4eac\u306b\u884c\u304f{question}\u306f\u3044", "\u6771\u4eac\u306b\u884c\u304f" * 30]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()} == {(0, 1), (1, 1), (2, 2)}


def test_runs_of_names_are_matched_by_their_values(spark):
    names = "Ann Bob Cleo Dan Eve Finn"
    items = spark.createDataFrame([(i, f"{filler(i, 5)} {names} {filler(-i, 4)}") for i in range(1, 51)] + [(99, names)], "item_id int, text string")
    docs = spark.createDataFrame([(1, filler(5, 8000).upper()), (2, f"{filler(6, 20)} {names} {filler(7, 20)}")], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect() if r.item_id == 99} == {(2, 99)}
    assert all(r.doc_id == 2 for r in find_leaks(docs, items).collect())
