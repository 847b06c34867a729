"""BPE encoding and decoding of whole texts, long ones by tree concatenation.

A text longer than a leaf is cut into halves, again and again. The leaves of all texts of a
batch are encoded side by side. Two neighbours are then joined by encoding a window around the
cut anew, which grows until its outer tokens are exactly those that both sides already have;
what lies beyond them cannot change. The result is that of encoding the text in one go.

Within a leaf, words between blanks are encoded once and remembered, as no token spans a blank.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesbay.llm.tokens import release_memory, slices
from seriesbay.sources.tables import table_path

#: Characters of a leaf.
LEAF = 2048
#: Bytes of words and their encodings that a task remembers, and what each takes besides.
REMEMBERED, ENTRY = 32 << 20, 200
#: Text bytes encoded at once; as Python objects, their words take many times as much.
ENCODED_BYTES = 512 << 10
VOCABULARY = "word_bpe_49k.json"


class Spans(NamedTuple):
    """Tokens with their places in a text."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def part(self, low: int | None, high: int | None) -> Spans:
        return Spans(self.ids[low:high], self.starts[low:high], self.ends[low:high])


class Stretch(NamedTuple):
    """A long text without a blank, and its tokens."""

    text: str
    spans: Spans


class TreeEncoder:
    """Encodes and decodes like the tokenizer that ``definition`` (its JSON file's text) describes.

    The tokenizer must drop blanks, never let a token span one, lower-case, split words from
    punctuation and decode to its tokens joined by a blank, as vocabularies with word ends do.
    Truncation and padding are off and no special tokens are added; special tokens written in a
    text are recognised. ``leaf`` is the number of characters encoded without a cut.
    """

    def __init__(self, definition: str, leaf: int = LEAF):
        from tokenizers import Tokenizer

        if json.loads(definition).get("decoder"):
            raise ValueError("the tokenizer must decode to its tokens joined by blanks")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.leaf = leaf
        self.tokens = {i: token for token, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        self.known: dict[str, bytes] = {}
        self.size = 0
        self.marks = {mark: self._ids(mark) for mark in ".,;:!?"}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers, side by side."""
        trees = [self._leaves(text) for text in texts]
        self._learn({word for tree in trees for leaf in tree for word in leaf})
        return [b"".join(map(self._encoded, self._joined(tree))) for tree in trees]

    def decode(self, ids: bytes) -> str:
        """The text that the tokenizer gives for the ids, special tokens included."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _ids(self, text: str) -> bytes:
        return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _encoded(self, word: str | Stretch) -> bytes:
        return word.spans.ids.tobytes() if isinstance(word, Stretch) else self.known[word]

    def _leaves(self, text: str) -> list[list[str]]:
        parts = 1 << (max(1, -(-len(text) // self.leaf)) - 1).bit_length()
        cuts = [len(text) * i // parts for i in range(parts + 1)]
        return [text[a:b].replace("\n", " ").split(" ") for a, b in zip(cuts, cuts[1:], strict=False)]

    def _learn(self, words: set[str]) -> None:
        """Encode the words that aren't remembered, side by side."""
        known = self.known
        if self.size > REMEMBERED:
            self.known = known = {word: known[word] for word in words if word in known}
            self.size = sum(ENTRY + len(word) + len(ids) for word, ids in known.items())
        plain, other = {}, []
        for word in words:
            if word not in known:
                # Letters with at most one mark behind them: the letters are a word of their own.
                mark = word[-1:] if word[-1:] in self.marks else ""
                stem = word[: len(word) - len(mark)]
                if stem.isalpha() and max(stem) < "Ā":
                    plain[word] = (stem.lower(), self.marks.get(mark, b""))
                else:
                    other.append(word)
        stems = list({stem for stem, _ in plain.values()}.difference(known))
        for some in (stems, other):
            for word, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False), strict=True):
                known[word] = np.array(found.ids, "<u4").tobytes()
                self.size += ENTRY + len(word) + len(known[word])
        for word, (stem, mark) in plain.items():
            known[word] = known[stem] + mark
            self.size += ENTRY + len(word) + len(known[word])

    def _joined(self, tree: list[list[str]]) -> list[str | Stretch]:
        while len(tree) > 1:
            tree = [self._join(a, b) for a, b in zip(tree[::2], tree[1::2], strict=True)]
        return tree[0]

    def _join(self, left: list[str | Stretch], right: list[str | Stretch]) -> list[str | Stretch]:
        """The words of two neighbouring texts; those around the cut are encoded anew."""
        sides = left[-1], right[0]
        if any(isinstance(side, Stretch) for side in sides) or len(sides[0]) + len(sides[1]) > self.leaf // 4:
            return [*left[:-1], self._join_unbroken(*map(self._stretch, sides)), *right[1:]]
        middle, reach = "".join(sides), 1
        while True:
            before, after = left[-1 - reach : -1], right[1 : 1 + reach]
            ids = self._ids(" ".join(word.text if isinstance(word, Stretch) else word for word in (*before, middle, *after)))
            head, tail = (b"".join(map(self._encoded, side)) for side in (before, after))
            if len(ids) >= len(head) + len(tail) and ids.startswith(head) and ids.endswith(tail):
                self.known[middle] = ids[len(head) : len(ids) - len(tail)]
                self.size += ENTRY + len(middle) + len(self.known[middle])
                return [*left[:-1], middle, *right[1:]]
            if reach > len(left) + len(right):
                raise ValueError("a token of this tokenizer spans a blank")
            reach *= 2

    def _stretch(self, word: str | Stretch) -> Stretch:
        return word if isinstance(word, Stretch) else Stretch(word, self._spans(word, 0))

    def _join_unbroken(self, left: Stretch, right: Stretch) -> Stretch:
        """Two stretches put together; only a window around the cut is encoded.

        A token that one side and the window have at the same place, with the same neighbouring
        cuts, is where both encodings meet: merges never reach across a token's ends.
        """
        text, cut = left.text + right.text, len(left.text)
        a, b = left.spans, Spans(right.spans.ids, right.spans.starts + cut, right.spans.ends + cut)
        reach = 64
        while True:
            low, high = max(0, cut - reach), min(len(text), cut + reach)
            window = self._spans(text[low:high], low)
            # Only the sides' tokens within the window can be met.
            first, last = int(np.searchsorted(a.ends, low, "right")), int(np.searchsorted(b.starts, high, "left"))
            i, j = _meeting(a.part(first, None), window, 0) if low else (0, 0)
            k, m = _meeting(b.part(None, last), window, -1) if high < len(text) else (len(b.ids), len(window.ids))
            if min(i, j, k, m) >= 0 and j <= m:
                i += first if low else 0
                parts = (a.part(None, i), window.part(j, m), b.part(k, None))
                return Stretch(text, Spans(*(np.concatenate(values) for values in zip(*parts, strict=True))))
            reach *= 2

    def _spans(self, text: str, offset: int) -> Spans:
        found = self.tokenizer.encode(text, add_special_tokens=False)
        places = np.array(found.offsets, np.int64).reshape(-1, 2) + offset
        return Spans(np.array(found.ids, "<u4"), places[:, 0], places[:, 1])


def _meeting(side: Spans, window: Spans, which: int) -> tuple[int, int]:
    """Positions in ``side`` and ``window`` of the first (0) or last (-1) token they share; -1 if none."""
    keys = []
    for spans in (side, window):
        clean = np.ones(len(spans.ids), bool)  # tokens that share no character with a neighbour
        clean[1:] &= spans.starts[1:] >= spans.ends[:-1]
        clean[:-1] &= spans.ends[:-1] <= spans.starts[1:]
        at = np.flatnonzero(clean)
        keys.append((np.rec.fromarrays([spans.starts[at], spans.ends[at], spans.ids[at]]), at))
    _, x, y = np.intersect1d(keys[0][0], keys[1][0], return_indices=True)
    return (int(keys[0][1][x[which]]), int(keys[1][1][y[which]])) if len(x) else (-1, -1)


@lru_cache(maxsize=2)
def _encoder(definition: str, leaf: int) -> TreeEncoder:
    encoder = TreeEncoder(definition, leaf)
    release_memory()
    return encoder


def tokenizer_definition(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The text of a vocabulary file in ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encoded_documents(docs: DataFrame, definition: str, leaf: int = LEAF) -> DataFrame:
    """Every text's token ids and the text decoded from them.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``, ``ids``
    (binary, little-endian unsigned 32-bit integers) and ``decoded``, one row per input row.
    Null and empty texts have no ids. Nothing is shuffled.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(lambda batches: _encoded(batches, definition, leaf), "doc_id long, ids binary, decoded string")


def _encoded(batches: Iterator[pa.RecordBatch], definition: str, leaf: int) -> Iterator[pa.RecordBatch]:
    release_memory()
    encoder = _encoder(definition, leaf)
    for batch in slices(batches, most=ENCODED_BYTES):
        ids = encoder.encode([text or "" for text in batch.column("text").to_pylist()])
        decoded = pa.array([encoder.decode(found) for found in ids], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary()), decoded], names=["doc_id", "ids", "decoded"])


def encoding_digests(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Per document the number of its tokens and digests of its ids and of the decoded text."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return encoded_documents(docs, tokenizer_definition(folder)).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
