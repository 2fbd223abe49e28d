"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Every stage takes all documents that the one before it kept. The stages write
Parquet, so a lost executor or a failed stage never repeats earlier stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearbook.llm.bpe import bpe_decode, bpe_encode
from clearbook.llm.exact_dedup import drop_exact_copies
from clearbook.llm.mixing import mix_sources
from clearbook.llm.near_dedup import drop_near_copies
from clearbook.llm.quality import drop_low_quality
from clearbook.session import work_folder

#: Part of the remaining tokens that the mix uses; each document comes once.
MIX_SHARE = 0.9


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents of low quality."""
    return drop_low_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each set of equal texts."""
    return drop_exact_copies(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of near duplicates."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring domains, languages and sources closer to equal weights."""
    return mix_sources(docs, share=MIX_SHARE, max_epochs=1).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with a check that they decode to its text."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = bpe_decode(bpe_encode(docs, rank_file), rank_file)
    return coded.select("doc_id", "ids", F.size("ids").alias("n_tokens"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality", keep_good),
    ("exact copies", keep_distinct),
    ("near copies", keep_dissimilar),
    ("mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` table in ``sf_dir``."""
    folder = work_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
