"""Exact duplicates among documents, combined in three skew-safe steps.

1. Every task first merges equal texts among the rows it reads.
2. What is left is merged per (digest, content, salt). The salt comes from the
   document id, so the copies of one hot text meet in many tasks, not one.
3. The winners of the salts are merged per (digest, content).

Each step groups by the whole content, never by the digest alone. Documents
then find their group through the digest. Digests shared by different contents
are looked up by content instead, so a collision never joins two texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clearbook.functions.columns import bounded_broadcast
from clearbook.llm.words import lower_ascii
from clearbook.session import checkpoint_root, staged


def sha256_bytes(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def _winners(rows: DataFrame, salts: int) -> DataFrame:
    """The largest id and the number of rows of every distinct content."""
    salted = (rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)))
              .groupBy("digest", "content", "salt")
              .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    return salted.groupBy("digest", "content").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))


def exact_duplicates(documents: DataFrame, salts: int = 16,
                     digest: Callable[[Column], Column] = sha256_bytes) -> DataFrame:
    """For every row of ``documents``: which equal text stays.

    Texts are equal when identical after lower-casing A-Z; a NULL text counts
    as empty. Of equal texts the row with the largest ``doc_id`` stays. Returns
    ``doc_id, keep_id, group_size, kept, digest``, one row per input row. Rows
    that repeat a ``doc_id`` are counted and returned each. A NULL ``doc_id``
    never wins against a number; a group of NULL ids only has a NULL
    ``keep_id`` and keeps its rows. Other columns are ignored.
    """
    checkpoint_root(documents.sparkSession)
    rows = documents.select("doc_id", lower_ascii(F.col("text")).alias("content"))
    rows = rows.select("doc_id", "content", digest(F.col("content")).alias("digest"))
    groups = (_winners(rows, salts).groupBy("digest")
              .agg(F.count(F.lit(1)).alias("contents"), F.max("keep_id").alias("keep_id"),
                   F.max("group_size").alias("group_size"))
              .checkpoint())
    result = (rows.select("doc_id", "digest")
              .join(groups.where("contents = 1").drop("contents"), "digest"))
    clashing = groups.where("contents > 1").select("digest")
    if not clashing.isEmpty():
        rest = rows.join(clashing, "digest", "left_semi")
        result = result.unionByName(
            rest.join(_winners(rest, salts), ["digest", "content"]).drop("content"))
    return result.select("doc_id", "keep_id", "group_size",
                         F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies in the ``documents`` table: one row per document, dropped ones too."""
    found = exact_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", "keep_id", "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with one row left of every set of equal texts, all columns kept.

    Every distinct text stays, also where rows repeat an id or have none: rows are
    told apart by id and digest. Of rows equal in both, one is returned.
    """
    def short(digest: Column) -> Column:
        return F.xxhash64(digest).alias("text_hash")        # tells the rows of one id apart

    found = staged(exact_duplicates(documents).select("doc_id", short(F.col("digest")), "kept"), "equal-texts")
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id"),
                            short(sha256_bytes(lower_ascii(F.col("text")))))

    def rows_in(keys: DataFrame, how: str) -> DataFrame:
        keys = keys.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("found"))
        return rows.join(bounded_broadcast(keys), F.col("doc_id").eqNullSafe(F.col("id"))
                         & (F.col("text_hash") == F.col("found")), how)

    gone = found.where("not kept").select("doc_id", "text_hash")
    repeated = staged(found.where("kept").groupBy("doc_id", "text_hash").count().where("count > 1")
                      .drop("count"), "repeated-rows")
    if repeated.isEmpty():
        return rows_in(gone, "left_anti").select("row.*")
    return rows_in(gone.union(repeated), "left_anti").unionByName(
        rows_in(repeated, "left_semi").dropDuplicates(["doc_id", "text_hash"])).select("row.*")
