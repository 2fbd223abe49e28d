"""Token counts against encoding every whole text at once."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clearbook.llm.token_counts import count_tokens, safe_pieces, text_lengths

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = ["", None, " ", "One  two\n\n three's 'll 12a", "<|endoftext|> a<|endoftext|>b", "é ü  \x1c !\x1c x",
         "no cut here" + "x" * 3_000, "word \t\n" * 5_000, "   " * 400 + "end", "數據 表" * 700]


@pytest.fixture(scope="module")
def whole():
    tokenizer = Tokenizer.from_file(FILE)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_counts_equal_whole_texts(spark, whole):
    rows = [(i, t, i) for i, t in enumerate(TEXTS)] + [(None, "a b", 1), (3, "a b", 1), (3, "a b", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = count_tokens(documents, FILE, limit=2)
    assert got.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    want = [(i, len((t or "").encode()), whole(t), whole(t) > 2) for i, t, _ in rows]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert count_tokens(documents.limit(0), FILE).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("aB'sl 1!\n\t  \x1c\x85é表<|>"), max_size=60))
def test_cuts_never_change_a_count(text):
    definition = open(FILE, encoding="utf-8").read()
    assert "".join(safe_pieces(text, 3)) == text
    cut = text_lengths(pa.array([text, text]), definition, piece_chars=3, batch_chars=10)
    assert cut.tolist() == text_lengths(pa.array([text, text]), definition).tolist()
