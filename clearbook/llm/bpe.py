"""Byte-level BPE encoding and decoding with a published rank file.

Encoding splits a text by the vocabulary's pattern and looks every piece up in
two tiers:

* a minimal perfect hash over the vocabulary resolves pieces that are tokens
  themselves, a whole batch of pieces at a time;
* other pieces start as single bytes in a linked list, and a heap hands out the
  neighbours to merge, lowest rank first.

Decoding looks up the tokens of many ids at a time and joins them text by text.
The vocabulary (about 50 thousand entries) is read once and broadcast.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearbook.llm.words import mix64

#: The split pattern published with the rank files.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
#: Rows decoded at a time, which bounds the memory.
DECODED_ROWS = 500


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file with their ids."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class MinimalPerfectHash:
    """Numbers ``n`` distinct 64-bit keys 0..n-1 without storing the keys.

    Level by level, every key left marks a bit of an array as long as the keys
    left; keys alone on their bit are done, the others go to the next level. A
    key's number is the count of set bits before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.sizes: list[int] = []
        levels = []
        left = keys
        while len(left):
            slot = self._slots(left, len(self.sizes), len(left))
            hits = np.bincount(slot, minlength=len(left))
            levels.append(hits == 1)
            self.sizes.append(len(left))
            left = left[hits[slot] != 1]
        self.bits = np.concatenate([*levels, np.zeros(1, bool)])
        self.rank = np.concatenate([[0], np.cumsum(self.bits)])[:-1]

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        step = np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)
        return (mix64(keys + step) % np.uint64(size)).astype(np.int64)

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; any number, or -1, for a key that was not given."""
        found = np.full(len(keys), -1, np.int64)
        open_, start = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = start + self._slots(keys[open_], level, size)
            hit = self.bits[at]
            found[open_[hit]] = self.rank[at[hit]]
            open_, start = open_[~hit], start + size
        return found


class BytePairVocabulary:
    """A rank file's tokens, with the two-tier lookup of pieces."""

    def __init__(self, ranks: dict[bytes, int], remembered: int = 200_000):
        self.ranks = ranks
        tokens = sorted(ranks)
        keys = self._keys(tokens)
        self.index = MinimalPerfectHash(keys)
        order = np.argsort(self.index.lookup(keys))
        self.tokens = [tokens[i] for i in order]
        self.ids = [np.int32(ranks[t]).tobytes() for t in self.tokens]
        self.remembered = remembered
        self.merged: dict[bytes, bytes] = {}

    @classmethod
    def from_file(cls, path: str) -> BytePairVocabulary:
        return cls(read_ranks(path))

    @staticmethod
    def _keys(pieces: list[bytes]) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, pieces), np.uint64, len(pieces))

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of every piece: whole tokens by the hash, the rest by merging.

        The ids of a piece are 32-bit integers in a row, which take far less memory than a list.
        """
        out = []
        for piece, at in zip(pieces, self.index.lookup(self._keys(pieces)).tolist()):
            if at >= 0 and self.tokens[at] == piece:
                out.append(self.ids[at])
                continue
            ids = self.merged.get(piece)
            if ids is None:
                ids = array("i", self.merge(piece)).tobytes()
                if len(self.merged) < self.remembered and len(piece) < 100:
                    self.merged[piece] = ids
            out.append(ids)
        return out

    def merge(self, piece: bytes) -> list[int]:
        """Merge the bytes of ``piece``, always the leftmost pair of lowest rank."""
        end = len(piece)
        stop = list(range(1, end + 1))      # where the part that starts here ends; 0: merged away
        before = list(range(-1, end - 1))   # start of the part on the left
        ranks = self.ranks
        heap = [(rank, i, i + 2) for i in range(end - 1)
                if (rank := ranks.get(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, left, right_end = heapq.heappop(heap)
            middle = stop[left]
            if not middle or middle >= right_end or stop[middle] != right_end:
                continue                    # one of the two parts has changed since
            stop[left], stop[middle] = right_end, 0
            if right_end < end:
                before[right_end] = left
                longer = stop[right_end]
                if (rank := ranks.get(piece[left:longer])) is not None:
                    heapq.heappush(heap, (rank, left, longer))
            if left:
                start = before[left]
                if (rank := ranks.get(piece[start:right_end])) is not None:
                    heapq.heappush(heap, (rank, start, right_end))
        ids, at = [], 0
        while at < end:
            ids.append(ranks[piece[at:stop[at]]])
            at = stop[at]
        return ids


def _encoder(vocabulary, pattern: str, batch_chars: int):
    split = regex.compile(pattern)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary.value
        for batch in batches:
            start = 0
            texts = batch.column("text")
            sizes = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(), dtype=np.int64)
            while start < len(texts):       # a few million characters at a time bound the memory
                done = sizes[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(sizes, done + batch_chars, "right")))
                seen: dict[str, int] = defaultdict(count().__next__)    # numbers the distinct pieces
                docs = []
                for text in texts.slice(start, stop - start):
                    pieces = split.findall(text.as_py() or "")
                    docs.append(np.fromiter(map(seen.__getitem__, pieces), np.int32, len(pieces)))
                coded = vocab.encode_pieces([p.encode() for p in seen])
                ends = np.cumsum([0, *map(len, coded)], dtype=np.int32) // 4
                flat = np.frombuffer(b"".join(coded), np.int32)
                ids = pa.ListArray.from_arrays(ends, flat).take(pa.array(np.concatenate(docs)))
                per_doc = ids.offsets.take(pa.array(np.cumsum([0, *map(len, docs)])))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, stop - start),
                     pa.ListArray.from_arrays(per_doc, ids.values)], ["doc_id", "ids"])
                start = stop
    return encode


def bpe_encode(documents: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN,
               batch_chars: int = 4_000_000) -> DataFrame:
    """``doc_id, ids``: the token ids of every whole text, one row per input row.

    NULL and empty texts have no ids. Special tokens are never produced; their
    strings are ordinary text. ``rank_file`` is read on the driver. Other
    columns, NULL ids and repeated rows pass through or are ignored as they are.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(
        BytePairVocabulary.from_file(rank_file))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        _encoder(vocabulary, pattern, batch_chars), f"doc_id {id_type}, ids array<int>")


def _decoder(tokens):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(tokens.value, pa.binary())
        for batch in batches:
            for start in range(0, len(batch), DECODED_ROWS):
                part = batch.slice(start, DECODED_ROWS)
                ids = part.column("ids")
                found = known.take(ids.flatten())
                if found.null_count:
                    raise ValueError("an id is not in the vocabulary")
                length = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
                ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                texts = pc.binary_join(pa.ListArray.from_arrays(ends, found), b"")
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), ids, texts], ["doc_id", "ids", "decoded"])
    return decode


def bpe_decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` (``doc_id, ids``) with ``decoded``, the bytes that its ids stand for.

    NULL ids decode to no bytes. An id outside the vocabulary is an error.
    """
    by_id = {i: token for token, i in read_ranks(rank_file).items()}
    tokens = encoded.sparkSession.sparkContext.broadcast([by_id.get(i) for i in range(max(by_id) + 1)])
    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(
        _decoder(tokens), f"doc_id {id_type}, ids array<int>, decoded binary")


def bpe_round_trip(documents: DataFrame, rank_file: str) -> DataFrame:
    """Encode and decode every text: token count and digests of ids and decoded bytes."""
    coded = bpe_decode(bpe_encode(documents, rank_file), rank_file)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token statistics of the ``documents`` table under the 50k byte-level vocabulary.

    ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken``; it defaults to the
    environment variable ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe_round_trip(spark.read.parquet(f"{root}/documents.parquet"),
                          os.path.join(folder, "byte_bpe_50k.tiktoken"))
