"""Clean a corpus of documents stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps, with the columns
of ``documents``; the last one returns their token ids. ``run`` applies the stages in order and writes
each one's result as a table in the shared work folder, so a lost executor costs no finished stage.
The stages limit how many texts the session hands to Python workers at once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesbay.llm.bloom import may_be_among
from seriesbay.llm.bpe import encoded_documents, tokenizer_definition
from seriesbay.llm.decontaminate import find_leaks
from seriesbay.llm.jaccard_join import similar_documents
from seriesbay.llm.language import in_known_languages, learn_languages, vocabulary_pieces
from seriesbay.llm.passages import repeated_passages, without_passages
from seriesbay.session import checkpointed, limit_text_batches, work_dir
from seriesbay.sources.tables import table_path, write_and_reload


def _with_own_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_own_id``: the doc_id, or a negative number of its own where that is null or repeats.

    Rows that repeat both doc_id and text share a number; they count as one document. Such rows are
    looked for first, so that texts are only joined if there are any.
    """
    repeated = checkpointed(docs.groupBy("doc_id").count().where("doc_id is null or count > 1").select(F.col("doc_id").alias("_again")))
    if repeated.isEmpty():
        return docs.withColumn("_own_id", F.col("doc_id").cast("long"))
    found = docs.join(repeated.withColumn("_found", F.lit(True)), F.col("doc_id").eqNullSafe(F.col("_again")), "left")
    own = -1 - F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)
    return found.withColumn("_own_id", F.when(F.col("_found"), own).otherwise(F.col("doc_id").cast("long"))).drop("_again", "_found")


def _without(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """``rows`` whose ``_own_id`` isn't in the one column of ``gone``. Only texts that may go are joined."""
    gone = checkpointed(gone.toDF("_own_id").distinct())
    some = may_be_among(gone)(F.col("_own_id"))
    return rows.where(~some).unionByName(rows.where(some).join(gone, "_own_id", "left_anti").select(rows.columns))


def in_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told; texts without a letter and doubtful ones go.

    Every row is judged by its own text. If no document has a ``lang`` to learn from, all texts
    with a letter stay. An empty table stays empty.
    """
    model = learn_languages(docs, vocabulary_pieces())
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return in_known_languages(docs, model)


def one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with nearly the same five-word shingles, that of smallest doc_id.

    Rows whose doc_id is null or repeats come before the others and are judged by their own texts.
    Null and empty texts are like nothing and stay.
    """
    rows = _with_own_ids(docs)
    found = similar_documents(rows.select(F.col("_own_id").alias("doc_id"), "text"))
    return _without(rows, found.where("doc_id <> component_id").select("doc_id")).select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of 50 words or more that earlier ones hold.

    Rows whose doc_id is null or repeats come before the others and lose only their own passages.
    """
    rows = _with_own_ids(docs)
    rows = rows.select(F.col("_own_id").alias("doc_id"), *(F.col(name).alias("_given_id" if name == "doc_id" else name) for name in docs.columns))
    cut = without_passages(rows, repeated_passages(rows)).drop("doc_id").withColumnRenamed("_given_id", "doc_id")
    return cut.withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), "n_chars")).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; every row is judged by its own text, whatever its doc_id."""
    rows = _with_own_ids(docs)
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    leaks = find_leaks(rows.select(F.col("_own_id").alias("doc_id"), "text"), benchmark)
    return _without(rows, leaks.select("doc_id")).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encoded_documents(docs, tokenizer_definition()).select("doc_id", "ids")


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _in_small_batches(stage: Stage) -> Stage:
    @wraps(stage)
    def limited(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        limit_text_batches(spark)
        return stage(spark, docs, tables_dir)

    return limited


STAGES = [
    ("language", _in_small_batches(in_known_language)),
    ("similar_documents", _in_small_batches(one_of_similar)),
    ("repeated_passages", _in_small_batches(without_repeated_passages)),
    ("benchmark", _in_small_batches(without_benchmark)),
    ("tokens", _in_small_batches(encoded)),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of the documents that pass all stages."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = write_and_reload(spark, stage(spark, docs, tables_dir), folder, name)
    return docs
