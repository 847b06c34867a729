"""Groups spelling variants: words one edit apart, of which one is much more frequent.

Every word's neighbourhood of single edits is generated and probed against Bloom filters of the
vocabulary, one filter per word length, whose keys each lie in a single 64-bit block. All tasks
hold the filters, whose size is bounded. Only what they let through is shuffled, as numbers, to an
exact join with the vocabulary, which removes the false positives.

A word's key is the sum of a hash per letter and place, so the key of an edited word follows from
the word's own by a few additions, without building its text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesbay.llm.bloom import Filters, built_filters, may_hold
from seriesbay.llm.tokens import mixed
from seriesbay.session import checkpointed

#: Bytes that the filters never exceed together.
FILTER_BYTES = 64 << 20
#: Edited words probed at once.
PROBES = 1 << 21

_PLACE = np.uint64(0x9E3779B97F4A7C15)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Letters(NamedTuple):
    """All letters of several words: code points, places within their words, and the words' numbers and lengths."""

    codes: np.ndarray
    places: np.ndarray
    words: np.ndarray
    lengths: np.ndarray


def latin_words(text: Column) -> Column:
    """All runs of Latin letters (A-Z, a-z and U+00C0 to U+00FF) of a text, A-Z in lower case."""
    return F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit("[a-zÀ-ÿ]+"), F.lit(0))


def spelling_variants(words: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Each frequent word with the more frequent one that it is probably a variant of.

    ``words`` holds one row per occurrence in column ``word``; other columns are ignored. Words of
    at least ``min_length`` code points and ``min_count`` occurrences count. Two are near if one
    inserted, deleted or replaced code point turns one into the other. Returns ``word``, ``n``
    (occurrences), ``n_near`` (near words), ``form`` and ``form_n`` (the near word of most
    occurrences, the first in code-point order if several have as many, when it has at least
    ``ratio`` times as many as the word; else null) and ``root`` (where following the forms ends;
    the word itself without a form). Nulls are no words; without words the result is empty.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, or forms could lead round in circles")
    words = words.select(F.col("word").cast("string").alias("word")).where(F.char_length("word") >= min_length)
    counts = words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    known = checkpointed(counts.mapInArrow(_keyed, "word string, n long, key long, length int"))
    near = checkpointed(near_words(known))
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    chosen = F.when(-F.col("best.less") >= ratio * F.col("n"), F.struct(F.col("best.other").alias("word"), (-F.col("best.less")).alias("n")))
    found = known.select("word", "n").join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), chosen.alias("form"))
    found = checkpointed(found)
    # Along the forms the counts grow by the ratio each time, which bounds the steps to a root.
    steps = math.log(max(2, found.agg(F.max("n")).first()[0] or 0), ratio)
    onward = found.where("form is not null").select("word", F.col("form.word").alias("root"))
    for _ in range(math.ceil(math.log2(steps + 1))):
        further = onward.select(F.col("word").alias("root"), F.col("root").alias("further"))
        onward = checkpointed(onward.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
    return found.join(onward, "word", "left").select(
        "word", F.col("form.word").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near", F.col("form.n").alias("form_n")
    )


def near_words(known: DataFrame) -> DataFrame:
    """Each ``word`` with each ``other`` one edit away and its count ``other_n``, in both directions."""
    filters = known.sparkSession.sparkContext.broadcast(built_filters(known.select("key", F.col("length").alias("part")), FILTER_BYTES))
    alphabet = known.mapInArrow(_alphabet, "letter string").distinct().toArrow().column("letter").to_pylist()
    edits = known.select("word", "key").mapInArrow(
        lambda batches: _probed(batches, sorted(alphabet), filters.value), "target long, source long, place int, letter string"
    )
    side = lambda name, key: known.select(F.col("key").alias(key), F.struct("word", "n").alias(name))
    met = edits.join(side("a", "target"), "target").join(side("b", "source"), "source")
    edited = F.concat(F.expr("substring(b.word, 1, place)"), "letter", F.expr("substring(b.word, place + 2)"))
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    pairs = met.where(edited == F.col("a.word")).select(both.alias("pair"))
    return pairs.select(F.col("pair.a.word").alias("word"), F.col("pair.b.word").alias("other"), F.col("pair.b.n").alias("other_n"))


def _letters(column: pa.Array) -> Letters:
    texts = column.to_pylist()
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    words = np.repeat(np.arange(len(texts)), lengths)
    return Letters(codes, np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths), words, lengths)


def _hashes(codes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A hash of every letter at its place."""
    return mixed(codes.astype(np.uint64) + (places.astype(np.uint64) + np.uint64(1)) * _PLACE)


def _sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per word the sum of its letters' values."""
    sums = np.append(np.uint64(0), np.cumsum(values))
    ends = np.cumsum(lengths)
    return sums[ends] - sums[ends - lengths]


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = _letters(batch.column("word"))
        keys = _sums(_hashes(found.codes, found.places), found.lengths)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys.view(np.int64)), pa.array(found.lengths, pa.int32())], names=["word", "n", "key", "length"])


def _alphabet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(sorted(set().union(*batch.column("word").to_pylist())), pa.string())], names=["letter"])


def _probed(batches: Iterator[pa.RecordBatch], alphabet: list[str], filters: Filters) -> Iterator[pa.RecordBatch]:
    """Edits that may lead to another word: each deletion, and each replacement by a later letter.

    Insertions and the other replacements are the same pairs seen from the other word.
    """
    codes = np.array([ord(letter) for letter in alphabet], np.uint32)
    names = ["target", "source", "place", "letter"]
    for batch in batches:
        found = _letters(batch.column("word"))
        keys = batch.column("key").to_numpy().view(np.uint64)
        own = _hashes(found.codes, found.places)
        # What the letters behind a place are worth once they have moved up by one.
        moved = np.append(np.uint64(0), np.cumsum(_hashes(found.codes, found.places - 1)))
        stay = np.append(np.uint64(0), np.cumsum(own))
        ends = np.cumsum(found.lengths)
        starts = ends - found.lengths
        for start in range(0, len(found.codes), step := max(1, PROBES // max(1, len(codes)))):
            at = np.arange(start, min(start + step, len(found.codes)))
            word, place, code = found.words[at], found.places[at], found.codes[at]
            shorter = stay[at] - stay[starts[word]] + moved[ends[word]] - moved[at + 1]
            # Of equal letters in a row, only the first is deleted.
            fresh = (place == 0) | (code != found.codes[at - 1])
            hit = np.flatnonzero(fresh & may_hold(filters, shorter, found.lengths[word] - 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(shorter[hit].view(np.int64)), pa.array(keys[word[hit]].view(np.int64)), pa.array(place[hit], pa.int32()), pa.array([""] * len(hit), pa.string())], names=names
            )
            places, which = np.unique(place, return_inverse=True)
            other = _hashes(codes[None, :], places[:, None])[which] + (keys[word] - own[at])[:, None]
            row, letter = np.nonzero(codes[None, :] > code[:, None])
            probe = other[row, letter]
            hit = np.flatnonzero(may_hold(filters, probe, found.lengths[word][row]))
            row, letter = row[hit], letter[hit]
            yield pa.RecordBatch.from_arrays(
                [pa.array(probe[hit].view(np.int64)), pa.array(keys[word[row]].view(np.int64)), pa.array(place[row], pa.int32()), pa.array(alphabet, pa.string()).take(pa.array(letter))], names=names
            )
