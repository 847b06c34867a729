"""The corpus pipeline on made-up documents of which it is known what must go."""

from __future__ import annotations

import random

import pyarrow as pa

import corpus_pipeline
from seriesbay.session import limit_text_batches


def made_up(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(["ta", "ri", "mo", "ne", "shu", "li"], k=3)) for _ in range(words))


def test_what_each_stage_removes(spark, scratch):
    passage, item = made_up(900, 60), made_up(901, 30)
    texts = [made_up(i, 100) for i in range(20)]
    texts += [texts[3], texts[4] + " more", f"{made_up(100, 80)} {passage} {made_up(101, 80)}", f"{made_up(102, 90)} {passage} {made_up(103, 70)}"]
    texts += [f"{made_up(104, 50)} {item} {made_up(105, 50)}", "... 123", None, ""]
    rows = [(i, text, "en", "a", len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(left["language"]) == set(range(25))
    assert set(left["similar_documents"]) == set(range(25)) - {20, 21}
    assert left["repeated_passages"] == {i: t for i, t in enumerate(texts[:25]) if i not in (20, 21)} | {23: f"{made_up(102, 90)}\n{made_up(103, 70)}"}
    assert set(left["benchmark"]) == set(left["repeated_passages"]) - {24}
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == set(left["benchmark"])


def test_documents_without_labels_stay(spark, scratch):
    docs = spark.createDataFrame([(1, "some words", None), (2, "... 123", None), (3, None, None), (4, "日本", None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.in_known_language(spark, docs, scratch).collect()} == {1, 4}


def test_rows_that_share_an_id_are_judged_on_their_own(spark, scratch):
    passage, item = made_up(900, 60), made_up(901, 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = {name: made_up(i, 100) for i, name in enumerate(["good", "also good", "third", "fourth"])}
    rows = [(1, texts["good"]), (1, f"{made_up(50, 50)} {item} {made_up(51, 50)}"), (1, "... 123"), (None, texts["also good"]), (None, f"{item} {made_up(52, 70)}")]
    rows += [(2, texts["third"] + " " + passage), (3, texts["fourth"] + " " + passage), (3, texts["good"] + " more"), (3, None)]
    docs = spark.createDataFrame([(i, text, "en", "a", 0) for i, text in rows], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
    kept = [r.text for r in docs.collect()]
    assert sum(text.startswith(texts["good"]) for text in kept) == 1
    assert texts["also good"] in kept
    assert sum(passage in text for text in kept) == 1
    assert len(kept) == 4


def test_an_empty_table_passes_all_stages(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, "an item")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []


def test_stages_hand_few_texts_to_a_worker_at_once(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    try:
        spark.conf.set(name, "10000")
        docs = spark.range(2500).selectExpr("id as doc_id", "cast(null as string) as source", "cast(null as string) as lang", "0L as n_chars", "'a' as text")
        dict(corpus_pipeline.STAGES)["language"](spark, docs, "")
        sizes = docs.coalesce(1).mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"rows": [b.num_rows]}) for b in batches), "rows long")
        assert max(r.rows for r in sizes.collect()) == 1000
        spark.conf.set(name, "50")
        limit_text_batches(spark)
        assert spark.conf.get(name) == "50"
    finally:
        spark.conf.set(name, before)
