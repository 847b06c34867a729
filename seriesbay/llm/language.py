"""Language identification with unigram piece models summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary. A word's
probability under a language is the sum over all ways to cut it into pieces, which a forward
pass over its bytes computes; a text's is the product over its words. The piece probabilities
are learnt by expectation maximisation from a bounded sample of each language's labelled texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesbay.llm.tokens import lowered, slices, span_hashes, text_bytes, word_spans
from seriesbay.sources.tables import table_path

VOCABULARY = "piece_bpe_32k.model"
#: Labelled texts of each language that its piece probabilities are learnt from.
SAMPLE = 1500
#: Bytes of the longest piece used, and of the stretches into which longer words are cut.
PIECE, STRETCH = 8, 24
#: Numbers that a task computes at once, over all languages.
SUMS = 1 << 22
UNDETERMINED = "und"

_KEEP = [np.uint64((1 << (8 * n)) - 1) for n in range(PIECE + 1)]


class PieceModel(NamedTuple):
    """Per piece length the pieces' bytes as ascending integers, and their probabilities by language."""

    languages: list[str]
    keys: list[np.ndarray]
    chances: list[np.ndarray]


def vocabulary_pieces(folder: str | None = None, name: str = VOCABULARY) -> list[bytes]:
    """The vocabulary's pieces of up to eight bytes in lower case, and every single byte.

    A blank stands for the start of a word. ``folder`` defaults to the one TOKENIZER_DIR names.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
    found = {model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size()) if not special(i)}
    kept = {piece for piece in found if len(piece) <= PIECE and piece == piece.lower() and b" " not in piece[1:]}
    return sorted(kept | {bytes([i]) for i in range(1, 256)})


def learn_languages(labelled: DataFrame, pieces: list[bytes], sample: int = SAMPLE, rounds: int = 4) -> PieceModel:
    """Piece probabilities of every language in ``labelled`` (``doc_id``, ``text``, ``lang``).

    Of each language all rows up to ``sample``, or about so many chosen by a hash, are counted by
    word, so a rare language is learnt whatever the table's size. Only these counts reach the
    driver. Rows with a null text or lang are ignored.
    """
    labelled = labelled.where("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("rows"))
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 53)) / F.lit(float(1 << 53))
    chosen = labelled.select("doc_id", "text", "lang").join(F.broadcast(sizes), "lang").where(place * F.col("rows") < sample)
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = (
        chosen.select("lang", F.explode(F.split(lower, r"[\x20\x09-\x0D]+")).alias("word")).where("word <> ''")
        .groupBy("lang", "word").count().toArrow()
    )
    languages = sorted(set(counts.column("lang").to_pylist()))
    words, word = np.unique(np.array([w.encode() for w in counts.column("word").to_pylist()], object), return_inverse=True)
    seen = np.zeros((len(words), len(languages)))
    seen[word, np.searchsorted(languages, counts.column("lang").to_pylist()) if len(word) else word] = counts.column("count").to_numpy()

    by_length = [[p for p in pieces if len(p) == n] for n in range(PIECE + 1)]
    keys = [np.sort(np.array([int.from_bytes(p, "little") for p in some], np.uint64)) for some in by_length]
    model = PieceModel(languages, keys, [np.full((len(k), len(languages)), 1 / len(pieces)) for k in keys])
    data = np.frombuffer(b"".join(words), np.uint8)
    sizes = np.array([len(w) for w in words], np.int64)
    for _ in range(rounds if languages else 0):
        expected = [np.full(c.shape, 1e-3) for c in model.chances]
        for text, at, size, of in _stretches(data, np.cumsum(sizes) - sizes, sizes, len(languages)):
            _expect(model, text, at, size, seen[of], expected)
        total = sum(e.sum(0) for e in expected)
        model = model._replace(chances=[e / total for e in expected])
    used = [(c * len(pieces) > 1e-4).any(1) | (n == 1) for n, c in enumerate(model.chances)]
    return model._replace(keys=[k[u] for k, u in zip(keys, used, strict=True)], chances=[c[u] for c, u in zip(model.chances, used, strict=True)])


def _stretches(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, languages: int) -> Iterator[tuple]:
    """The words, each behind a blank, cut into stretches: bytes, places, sizes and word numbers."""
    some = 1 + SUMS // (STRETCH * max(1, languages))
    for first in range(0, len(starts), some):
        start, size = starts[first : first + some], sizes[first : first + some] + 1
        ends = np.cumsum(size)
        text = np.full(int(ends[-1]) + PIECE, 0, np.uint8)
        inside = np.arange(ends[-1]) - np.repeat(ends - size, size)
        text[:-PIECE] = np.where(inside == 0, 32, data[np.maximum(np.repeat(start, size) + inside - 1, 0)])
        parts = -(-size // STRETCH)
        of = np.repeat(np.arange(len(size)), parts)
        skipped = (np.arange(len(of)) - np.repeat(np.cumsum(parts) - parts, parts)) * STRETCH
        left = np.minimum(size[of] - skipped, STRETCH)
        order = np.argsort(-left, kind="stable")
        yield text, ((ends - size)[of] + skipped)[order], left[order], of[order] + first


def _steps(model: PieceModel, text: np.ndarray, at: np.ndarray, size: np.ndarray) -> Iterator[tuple]:
    """Every piece that occurs in the stretches: its end, its length, the stretches and the piece's number."""
    eights = np.ndarray((len(text) - PIECE + 1,), "<u8", text, strides=(1,))
    for end in range(1, int(size.max(initial=0)) + 1):
        reach = at[: np.searchsorted(-size, -end, "right")] + end
        for length in range(1, min(end, PIECE) + 1):
            keys = model.keys[length]
            if len(keys):
                wanted = eights[reach - length] & _KEEP[length]
                place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                rows = np.flatnonzero(keys[place] == wanted)
                yield end, length, rows, place[rows]


def _forward(model, size, steps) -> np.ndarray:
    """Per byte reached, stretch and language: the summed probability of all cuts up to there."""
    sums = np.zeros((int(size.max(initial=0)) + 1, len(size), len(model.languages)))
    sums[0] = 1
    for end, length, rows, piece in steps:
        sums[end][rows] += sums[end - length][rows] * model.chances[length][piece]
    return sums


def _expect(model, text, at, size, seen, expected) -> None:
    """Add how often each piece is expected in the stretches, seen so often in each language."""
    steps = list(_steps(model, text, at, size))
    before = _forward(model, size, steps)
    after = np.zeros_like(before)
    after[size, np.arange(len(size))] = 1
    weight = seen / np.maximum(before[size, np.arange(len(size))], 1e-300)
    for end, length, rows, piece in reversed(steps):
        onward = after[end][rows] * model.chances[length][piece]
        after[end - length][rows] += onward
        found = before[end - length][rows] * onward * weight[rows]
        for k in range(found.shape[1]):
            expected[length][:, k] += np.bincount(piece, found[:, k], len(expected[length]))


def language_scores(column: pa.Array, model: PieceModel) -> np.ndarray:
    """Natural log probability of every text under every language."""
    data, offsets = text_bytes(column)
    data = lowered(data)
    starts, sizes, bounds = word_spans(data, offsets)
    _, first, word = np.unique(span_hashes(data, starts, sizes), return_index=True, return_inverse=True)
    logs = np.zeros((len(first), len(model.languages)))
    for text, at, size, of in _stretches(data, starts[first], sizes[first], len(model.languages)):
        sums = _forward(model, size, _steps(model, text, at, size))[size, np.arange(len(size))]
        np.add.at(logs, of, np.log(np.maximum(sums, 1e-300)))
    out = np.zeros((len(column), len(model.languages)))
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        for k in range(out.shape[1]):
            out[full, k] = np.add.reduceat(logs[word, k], bounds[full])
    return out


def _best(column: pa.Array, model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """The most probable language of every text, or ``und``, and its score."""
    lettered = np.array([any(map(str.isalpha, text or "")) for text in column.to_pylist()])
    if not model.languages:
        return np.full(len(column), UNDETERMINED, object), np.zeros(len(column))
    logs = language_scores(column, model)
    score = 1 / np.exp(logs - logs.max(1)[:, None]).sum(1)
    return np.where(lettered, np.array(model.languages, object)[logs.argmax(1)], UNDETERMINED), np.where(lettered, score, 0.0)


def _predicted(batches: Iterator[pa.RecordBatch], model: PieceModel) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        names, score = _best(batch.column("text"), model)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])


def in_known_languages(docs: DataFrame, model: PieceModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose language is told with a score of ``least`` or more.

    Each row is judged by its own ``text``, where it is read. Null texts and texts without a letter leave.
    """

    def kept(batches):
        for batch in slices(batches):
            names, score = _best(batch.column("text"), model)
            yield batch.filter(pa.array((names != UNDETERMINED) & (score >= least)))

    return docs.mapInArrow(kept, docs.schema)


def predict_languages(docs: DataFrame, model: PieceModel) -> DataFrame:
    """The most probable language of every whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``lang_pred`` and ``score``, the language's share of the text's total probability (0 to 1),
    one row per input row. Null texts, texts without a letter, and all texts of a model without
    languages give ``und`` and 0. Equal probabilities give the first language by name.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(lambda batches: _predicted(batches, model), "doc_id long, lang_pred string, score double")


def held_out() -> Column:
    """The quarter of the documents, by a checksum of their doc_id, that training leaves out."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Predicted language of every document, learnt from the documents that are not held out."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    model = learn_languages(docs.where(~held_out()), vocabulary_pieces(folder))
    return predict_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
