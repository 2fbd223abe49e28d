"""Token counts of whole texts under a tokenizer file, without keeping the tokens.

Texts go to the tokenizer in batches of about equal size, whatever the number of
texts in them. A long text is cut first, and its pieces count together. Cuts lie
only where white space follows other text: no token of these vocabularies, nor any
special token, reaches across such a place, so the pieces have as many tokens as
the whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters after which a text is cut at the next safe place, and characters per batch.
PIECE_CHARS = 50_000
BATCH_CHARS = 500_000

_SAFE_CUT = re.compile(r"(?<=\S)(?=[ \t\r\n])")


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` in pieces of about ``size`` characters; whole where no safe place follows."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"      # Spark already runs a task per core
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def text_lengths(texts: pa.Array, definition: str, piece_chars: int = PIECE_CHARS,
                 batch_chars: int = BATCH_CHARS) -> np.ndarray:
    """Number of tokens of every text; NULL counts as empty."""
    encode = _tokenizer(definition).encode_batch_fast
    total = np.zeros(len(texts), np.int64)
    owners: list[int] = []
    pieces: list[str] = []
    waiting = 0

    def count() -> None:
        lengths = [len(found) for found in encode(pieces, add_special_tokens=False)]
        np.add.at(total, owners, lengths)

    for row, text in enumerate(texts):
        for piece in safe_pieces(text.as_py() or "", piece_chars):
            owners.append(row)
            pieces.append(piece)
            waiting += len(piece)
            if waiting >= batch_chars:
                count()
                owners, pieces, waiting = [], [], 0
    if pieces:
        count()
    return total


def count_tokens(documents: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every whole text, one row per input row.

    ``tokenizer_file`` is a definition for the tokenizers library, read on the
    driver. Neither begin nor end tokens are added; the strings of special tokens
    inside a text count as these tokens. ``over_limit`` marks texts of more than
    ``limit`` tokens. NULL and empty texts have none. Repeated rows and NULL ids
    are counted row by row; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(text_lengths(texts, definition.value))

    return documents.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        n_tokens("text").alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, root: str,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of the ``documents`` table under the 50k byte-level vocabulary.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json``; it defaults to the environment
    variable ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"),
                        os.path.join(folder, "byte_bpe_50k.json"))
