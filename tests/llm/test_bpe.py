"""Byte-level BPE against the published tokenizer library, and back to the bytes."""

from __future__ import annotations

import os
import random
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import tiktoken
from pyspark.errors import PythonException

from clearbook.llm.bpe import (SPLIT_PATTERN, BytePairVocabulary, MinimalPerfectHash, _decoder, bpe_decode,
                               bpe_encode, read_ranks)

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64))
    index = MinimalPerfectHash(keys)
    assert sorted(index.lookup(keys).tolist()) == list(range(len(keys)))


def test_ids_match_the_library_and_decode_to_the_text(spark):
    rng = random.Random(3)
    alphabet = " \n\t'sretvmldABC\x1c\x85 éß漢字12!?<|>😀 "
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(400))) for _ in range(300)]
    texts += [None, "", "<|endoftext|>", "ab" * 20_000, " " * 5_000, "Plain words, again and again."]
    rows = [(i, t, [0]) for i, t in enumerate(texts)] + [(None, "null id", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids array<int>")
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks=BytePairVocabulary.from_file(RANKS).ranks)
    decoded = bpe_decode(bpe_encode(documents, RANKS, batch_chars=3_000), RANKS).collect()
    assert len(decoded) == len(rows)
    text = {i: t for i, t, _ in rows}
    for row in decoded:
        whole = text[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(whole)
        assert bytes(row.decoded).decode() == whole


def test_null_ids_decode_to_no_bytes_and_unknown_ids_fail(spark):
    encoded = spark.createDataFrame([(i, None if i % 3 else [i % 256]) for i in range(2_000)], "doc_id long, ids array<int>")
    by_id = {i: token for token, i in read_ranks(RANKS).items()}
    for row in bpe_decode(encoded.coalesce(1), RANKS).collect():
        assert bytes(row.decoded) == (b"" if row.doc_id % 3 else by_id[row.doc_id % 256])
        assert row.ids == (None if row.doc_id % 3 else [row.doc_id % 256])
    for unknown in (-1, len(by_id), 2**31 - 1):
        with pytest.raises(PythonException):
            bpe_decode(encoded.selectExpr("doc_id", f"array({unknown}) ids"), RANKS).collect()


def test_decoding_memory_does_not_follow_the_number_of_rows():
    tokens = SimpleNamespace(value=[bytes([i]) * 6 for i in range(256)])
    ids = pa.array([[i % 256] * 1_000 for i in range(5_000)], pa.list_(pa.int32()))
    batch = pa.RecordBatch.from_arrays([pa.array(range(5_000)), ids], ["doc_id", "ids"])
    tracemalloc.start()
    size = sum(pc.sum(pc.binary_length(part.column("decoded"))).as_py() for part in _decoder(tokens)(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert size == 30_000_000 and peak < 2_000_000


def test_remembered_pieces_take_few_bytes_for_an_id():
    vocabulary = BytePairVocabulary.from_file(RANKS)
    rng = random.Random(8)
    pieces = [rng.randbytes(32).hex().encode() for _ in range(3_000)]
    n_ids = sum(len(vocabulary.merge(piece)) for piece in pieces)
    tracemalloc.start()
    vocabulary.encode_pieces(pieces)
    kept = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert len(vocabulary.merged) == len(pieces) and kept < 6 * n_ids + 110 * len(pieces)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert bpe_decode(bpe_encode(empty, RANKS), RANKS).count() == 0
