"""Near duplicates: documents whose sets of word shingles are almost equal.

1. Documents with equal shingle sets collapse to one representative.
2. Every set gets a similarity sketch: its hashed shingles are thrown into the
   sketch's bins round after round until no bin is empty (each bin keeps the
   smallest value of the first round that reached it; late rounds each fill a
   fixed bin, so the end is certain). Two sketches agree in a share of the bins
   close to the sets' Jaccard similarity.
3. Documents that agree in a whole band of bins are candidates. With 42 bands of
   6 bins, pairs of similarity 0.8 fail to meet with a chance of 3 in a million,
   pairs of 0.85 with 2 in a billion.
4. Candidates form clusters. Inside a cluster the full sets are compared through
   an inverted index, and only a spanning forest of the true links is returned.
   Small clusters share a task; a large one is cut into slices, and every two
   slices meet in one task, so no task holds an unbounded group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearbook.functions.columns import bounded_broadcast
from clearbook.llm.words import WordHashes, mix64, shingle_hashes
from clearbook.session import checkpoint_root, staged

BINS, BANDS, ROWS = 256, 42, 6
SLICE = 1_500
_EMPTY = np.uint64(2**64 - 1)


def similarity_sketch(hashes: np.ndarray, bins: int = BINS) -> np.ndarray:
    """The sketch of a non-empty set of 64-bit hashes; ``bins`` is a power of two."""
    sketch = np.full(bins, _EMPTY)
    done = 0
    while done < 2 * bins and (sketch == _EMPTY).any():
        rounds = np.arange(done, min(2 * bins, done + max(1, 8 * bins // len(hashes))),
                           dtype=np.uint64)[:, None]
        thrown = mix64(hashes + (rounds + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
        place = np.where(rounds < bins, thrown % np.uint64(bins), rounds - np.uint64(bins))
        value = (rounds << np.uint64(54)) | (thrown >> np.uint64(10))
        np.minimum.at(sketch, place.ravel().astype(np.int64), value.ravel())
        done += len(rounds)
    return sketch


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; equal keys mean equal bins (and the same band)."""
    rows = sketch[:BANDS * ROWS].reshape(BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for column in rows.T:
        key = mix64(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key.view(np.int64)


def _sketcher(shingle: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            sizes, digests, bands = [], [], []
            for text in batch["text"]:
                found = shingle_hashes(text, shingle, known)
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                bands.append(band_keys(similarity_sketch(found)) if len(found) else None)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": sizes,
                                "digest": digests, "bands": bands})
    return run


def linked_forest(texts: list[str], shingle: int, percent: int) -> list[tuple[int, int]]:
    """Edges that connect the same texts as all links of ``percent`` similarity would.

    Overlaps are counted exactly, through the positions of each shared shingle.
    """
    known = WordHashes()
    sets = [shingle_hashes(t, shingle, known) for t in texts]
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[code] > 1                       # the others lie in one text only
    owner, code = owner[shared], code[shared]
    order = np.argsort(code, kind="stable")
    listed = owner[order]                          # texts by shingle
    first = np.searchsorted(code[order], np.arange(len(count)))
    begin = np.searchsorted(owner, np.arange(len(sets) + 1))
    group, edges = np.arange(len(sets)), []
    for i in range(len(sets)):
        mine = code[begin[i]:begin[i + 1]]
        n = count[mine]
        at = np.repeat(first[mine] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        common = np.bincount(listed[at], minlength=len(sets))[:i]
        similar = np.flatnonzero(100 * common >= percent * (size[i] + size[:i] - common))
        for root, j in zip(*np.unique(group[similar], return_index=True)):
            if root != group[i]:
                edges.append((i, int(similar[j])))
                group[group == root] = group[i]
    return edges


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component``: the smallest id reachable, for every id in ``edges`` (``u, v``).

    Alternates between linking each node's larger neighbours, then its smaller
    ones, to the smallest neighbour, until nothing changes. Each round is
    checkpointed, and no round brings a node's neighbours together in memory.
    """
    checkpoint_root(edges.sparkSession)

    def smallest(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        return pairs.join(least, "u")

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    pairs = edges.where("u != v").select("u", "v").distinct().checkpoint()
    before, now = None, state(pairs)
    while before != now:
        both = pairs.union(pairs.select("v", "u"))
        large = smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        down = large.where("u != v").select(F.greatest("u", "v").alias("u"),
                                            F.least("u", "v").alias("v")).distinct()
        small = smallest(down)
        pairs = (small.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
                 .union(small.select("u", F.col("m").alias("v"))).distinct().checkpoint())
        before, now = now, state(pairs)
    nodes = pairs.select(F.col("u").alias("id"), F.col("v").alias("component"))
    roots = pairs.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return nodes.union(roots)


def _verified_links(texts: DataFrame, clusters: DataFrame, shingle: int, percent: int) -> DataFrame:
    """A spanning forest (``u, v``) of the true links inside each candidate cluster."""
    sizes = clusters.groupBy("component").agg(F.count("*").alias("members"))
    tasks = max(1, clusters.count() // SLICE)
    slices = F.when(F.col("members") > 2 * SLICE, F.ceil(F.col("members") / SLICE)).otherwise(1)
    mine, other = F.pmod(F.xxhash64("id"), F.col("slices")), F.col("other")
    placed = (clusters.join(sizes, "component").withColumn("slices", slices.cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
              .select("id", F.when(F.col("slices") == 1, F.struct(
                  F.lit(-1).cast("long").alias("cluster"),
                  F.pmod(F.xxhash64("component"), F.lit(tasks)).alias("a"),
                  F.lit(0).cast("long").alias("b"))).otherwise(F.struct(
                      F.col("component").alias("cluster"), F.least(mine, other).alias("a"),
                      F.greatest(mine, other).alias("b"))).alias("task")))

    def compare(members: pd.DataFrame) -> pd.DataFrame:
        ids = members["id"].to_numpy()
        edges = linked_forest(members["text"].tolist(), shingle, percent)
        return pd.DataFrame({"u": [ids[i] for i, _ in edges], "v": [ids[j] for _, j in edges]},
                            dtype="int64")

    return (texts.join(placed, "id").select("task.cluster", "task.a", "task.b", "id", "text")
            .groupBy("cluster", "a", "b").applyInPandas(compare, "u long, v long"))


def near_duplicates(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents``.

    Two documents are linked when their sets of ``shingle``-word runs (A-Z
    lower-cased) have a Jaccard similarity of at least ``percent`` in a hundred.
    ``component_id`` is the smallest ``doc_id`` that links lead to, and that
    document is kept. Texts without words, NULL ones too, link with nothing. A
    row with a NULL id has the component of its equals, or NULL. Repeated rows
    are returned each. ``doc_id`` is an integer; other columns are ignored.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = texts.mapInPandas(
        _sketcher(shingle), "doc_id long, n_shingles long, digest binary, bands array<long>")
    sketched = sketched.checkpoint()
    classes = (sketched.where("digest is not null and doc_id is not null").groupBy("digest")
               .agg(F.min("doc_id").alias("id")).checkpoint())
    banded = (sketched.join(classes, (sketched.doc_id == classes.id)
                            & (sketched.digest == classes.digest), "left_semi")
              .select(F.col("doc_id").alias("id"), F.explode("bands").alias("band")))
    leaders = (banded.groupBy("band").agg(F.min("id").alias("leader"), F.count("*").alias("n"))
               .where("n > 1").drop("n"))
    candidates = banded.join(leaders, "band").where("id != leader")
    clusters = connected_components(
        candidates.select(F.col("id").alias("u"), F.col("leader").alias("v"))).checkpoint()
    unique = texts.withColumnRenamed("doc_id", "id")
    links = _verified_links(unique, clusters, shingle, percent)
    found = connected_components(links)
    component = classes.join(found, "id", "left").select(
        "digest", F.coalesce("component", "id").alias("component_id")).checkpoint()
    result = sketched.drop("bands").join(component, "digest", "left")
    result = result.withColumn("component_id", F.when(
        F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
    return result.select("doc_id", "n_shingles", "component_id",
                         F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near copies in the ``documents`` table: three-word shingles, similarity 0.85."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), shingle=3, percent=85)


def drop_near_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with one document left of every near-duplicate group, all columns kept.

    Rows without an id always stay. Where rows repeat an id, they go only if all of
    them are copies.
    """
    gone = staged(near_duplicates(documents).where("doc_id is not null").groupBy(F.col("doc_id").alias("id"))
                  .agg(F.max("kept").alias("kept")).where("not kept").select("id"), "near-copies")
    rows = documents.select(F.struct("*").alias("row"), "doc_id")
    return rows.join(bounded_broadcast(gone), F.col("doc_id") == F.col("id"), "left_anti").select("row.*")
