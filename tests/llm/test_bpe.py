"""Tree concatenation against encoding in one go."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from seriesbay.llm.bpe import ENCODED_BYTES, LEAF, TreeEncoder, _encoded, encoded_documents, tokenizer_definition

#: Made-up pieces of text: marks, contractions, accents that combine, special tokens, blanks.
PIECES = ["the", "Ing", "tion", "é", "é", "'s", "'re", "''", "...", "12", "ß", "Σ", "İ", "日本", "🙂", "👩‍👩‍👧", "<|endoftext|>", "<|", " ", "  ", "\n", "\t", " ", "\x1c", "x"]


@pytest.fixture(scope="module")
def definition() -> str:
    return tokenizer_definition()


def in_one_go(tokenizer, text: str) -> tuple[list[int], str]:
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def test_any_text_gives_the_ids_of_encoding_in_one_go(definition):
    whole = Tokenizer.from_str(definition)
    encoders = [TreeEncoder(definition, leaf) for leaf in (8, 60, 2048)]

    @settings(max_examples=400, deadline=None)
    @given(st.lists(st.sampled_from(PIECES), max_size=60).map("".join), st.integers(0, 2))
    def check(text, size):
        ids = encoders[size].encode([text])[0]
        assert (np.frombuffer(ids, "<u4").tolist(), encoders[size].decode(ids)) == in_one_go(whole, text)

    check()


def test_long_text_without_blanks(definition):
    whole = Tokenizer.from_str(definition)
    pick = np.random.default_rng(3)
    texts = ["".join(pick.choice(["the", "ing", "a", "'re", "é", "q", "tion"], 20_000)), "a" * 30_000, "." * 9000, "日本語" * 4000]
    encoder = TreeEncoder(definition)
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == in_one_go(whole, text)[0]


def test_only_windows_of_long_stretches_are_encoded_again(definition, monkeypatch):
    pick = np.random.default_rng(4)
    text = "".join(pick.choice(["the", "ing", "a", "é", "q", "tion"], 60_000))
    encoder, seen = TreeEncoder(definition), []
    spans = encoder._spans
    monkeypatch.setattr(encoder, "_spans", lambda part, offset: seen.append(len(part)) or spans(part, offset))
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == in_one_go(Tokenizer.from_str(definition), text)[0]
    assert sum(seen) < 1.5 * len(text)
    assert max(map(len, encoder.known)) <= encoder.leaf


def test_remembered_words_are_bounded_in_bytes(definition, monkeypatch):
    monkeypatch.setattr("seriesbay.llm.bpe.REMEMBERED", 50_000)
    encoder = TreeEncoder(definition)
    for part in range(20):
        encoder.encode([" ".join(f"word{part}x{i}" for i in range(100))])
        assert sum(len(word) + len(ids) for word, ids in encoder.known.items()) < 60_000


def test_table_with_null_empty_and_repeated_rows(spark, definition):
    rows = [(1, None, 0), (2, "", 0), (3, "The  one.", 0), (3, "The  one.", 0), (None, "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    whole = Tokenizer.from_str(definition)
    found = {(r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist()), r.decoded) for r in encoded_documents(docs, definition).collect()}
    assert found == {(d, tuple(in_one_go(whole, t or "")[0]), in_one_go(whole, t or "")[1]) for d, t, _ in rows}
    assert encoded_documents(docs.limit(0), definition).collect() == []


def test_a_task_encodes_few_texts_at_once(definition, monkeypatch):
    sizes = []
    encode = TreeEncoder.encode
    monkeypatch.setattr(TreeEncoder, "encode", lambda self, texts: sizes.append(sum(map(len, texts))) or encode(self, texts))
    texts = ["some words " * 1000] * 100
    batch = pa.RecordBatch.from_pydict({"doc_id": range(100), "text": texts})
    found = [row for part in _encoded(iter([batch]), definition, LEAF) for row in part.column("ids").to_pylist()]
    assert found == encode(TreeEncoder(definition), texts[:1]) * 100
    assert sum(sizes) == sum(map(len, texts))
    assert max(sizes) <= ENCODED_BYTES
