"""Hard negatives: rows of other labels that score close below an anchor's positives.

Every anchor is scored against every row, exactly, in whole numbers and without
multiplying. The components of eight dimensions are added up for all 256 subsets
once per anchor. A candidate's components are kept as bit planes, one byte per
plane and eight dimensions; each byte looks up a subset's sum, and the planes'
sums are shifted and added.

Anchors go to the tasks in chunks of bounded size, and each task reads its share
of the rows once per chunk. Only the best rows of a task leave it, so neither the
rows nor the scores are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clearbook.session import staged

#: Numbers in the anchors that are sent to the tasks at once, on average.
CHUNK_NUMBERS = 8_000_000
#: Anchors whose subset sums are held at once, and candidates scored at once.
ANCHORS_AT_ONCE = 64
ROWS_AT_ONCE = 8_192


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Per eight dimensions and subset of them: the sum of each anchor's components."""
    groups = -(-anchors.shape[1] // 8)
    padded = np.zeros((groups * 8, len(anchors)), np.int64)
    padded[:anchors.shape[1]] = anchors.T
    sums = np.zeros((groups, 256, len(anchors)), np.int64)
    for bit, component in enumerate(padded.reshape(groups, 8, -1).transpose(1, 0, 2)):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + component[:, None]
    return sums


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """``vectors`` as bytes of eight dimensions per plane, the sign's plane first."""
    bits = int(max(vectors.max(initial=0), -1 - vectors.min(initial=0))).bit_length() + 1
    return np.stack([np.packbits((vectors >> bit & 1).astype(np.uint8), axis=1, bitorder="little")
                     for bit in range(bits - 1, -1, -1)])


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of all candidates (rows) and anchors (columns)."""
    total = np.zeros((planes.shape[1], sums.shape[2]), np.int64)
    for number, plane in enumerate(planes):
        total *= 2
        for group, subsets in enumerate(sums):
            found = subsets[plane[:, group]]
            total += found
        if number == 0:
            np.negative(total, out=total)       # the highest bit of a signed number counts below zero
    return total


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """List values as rows of ``width`` numbers; shorter ones end in zeros, longer ones are cut."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(lengths)), lengths)
    at = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.zeros((len(lengths), width), np.int64)
    out[row[at < width], at[at < width]] = values[at < width]
    return out


class _Best:
    """The ``wanted`` best rows seen for a key: highest score first, then smallest id."""

    def __init__(self, wanted: int):
        self.wanted, self.ids, self.scores = wanted, np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, ids: np.ndarray, found: np.ndarray) -> None:
        if len(self.ids) == self.wanted:
            ids, found = ids[found >= self.scores[-1]], found[found >= self.scores[-1]]
        if len(ids) > self.wanted:
            least = np.partition(found, -self.wanted)[-self.wanted]
            ids, found = ids[found >= least], found[found >= least]
        if len(ids):
            ids, found = np.concatenate([self.ids, ids]), np.concatenate([self.scores, found])
            order = np.lexsort((ids, -found))[:self.wanted]
            self.ids, self.scores = ids[order], found[order]


def _search(rows: DataFrame, anchors: pd.DataFrame, same_label: bool, wanted: int,
            bands: Callable[[int], list[tuple[float, float]]]) -> DataFrame:
    """``anchor_id, place, vec_id, score``: each task's best rows in every score band of every anchor.

    ``anchors`` has ``vec_id, label, vector``; ``bands(i)`` gives the least and the
    greatest score of each place of anchor ``i``.
    """
    width = max(map(len, anchors["vector"]), default=0)
    matrix = np.zeros((len(anchors), width), np.int64)
    for i, vector in enumerate(anchors["vector"]):
        matrix[i, :len(vector)] = vector
    shared = rows.sparkSession.sparkContext.broadcast(
        (anchors["vec_id"].to_numpy(np.int64), anchors["label"].to_numpy(np.int64), matrix,
         [bands(i) for i in range(len(anchors))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors, limits = shared.value
        best = {(i, place): _Best(wanted) for i, all_of in enumerate(limits) for place in range(len(all_of))}
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                row_ids, row_labels = (part[name].to_numpy() for name in ("vec_id", "label"))
                planes = bit_planes(_matrix(part["vector"], vectors.shape[1]))
                for label in np.unique(labels):
                    rows_in = np.flatnonzero((row_labels == label) == same_label)
                    own, anchors_in = planes[:, rows_in], np.flatnonzero(labels == label)
                    for first in range(0, len(anchors_in), ANCHORS_AT_ONCE):
                        some = anchors_in[first:first + ANCHORS_AT_ONCE]
                        for i, score in zip(some, scores(subset_sums(vectors[some]), own).T):
                            for place, (least, most) in enumerate(limits[i]):
                                fits = (score >= least) & (score <= most) & (row_ids[rows_in] != ids[i])
                                best[i, place].add(row_ids[rows_in][fits], score[fits])
        for (i, place), found in best.items():
            if len(found.ids):
                yield pa.RecordBatch.from_pydict({
                    "anchor_id": np.full(len(found.ids), ids[i]),
                    "place": np.full(len(found.ids), place, np.int32),
                    "vec_id": found.ids, "score": found.scores})

    return rows.mapInArrow(run, "anchor_id long, place int, vec_id long, score long")


def _first(hits: DataFrame, wanted: int) -> DataFrame:
    """The first rows of all tasks together, with their ``rank``."""
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   band: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """Negatives that score between ``band`` percent of a positive's score.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is a
    condition on ``vec_id``. Components count as ``floor(scale * x)``. An anchor's
    positives are its best ``positives`` other rows of the same label. For each of
    them the best ``negatives`` rows of other labels in the band are returned:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    Ties go to the smaller ``vec_id``.

    Rows with a NULL id, label or vector, or a NULL or non-finite component, take no
    part. Vectors of different lengths compare as if the shorter ended in zeros. A row
    that repeats an id can be returned as often as it occurs, but one of the rows of
    an id is its anchor (that of the smallest label). Other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False)) & ~F.isnan(x))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull()
                         & F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))
    anchors = staged(rows.where(is_anchor).groupBy("vec_id").agg(
        F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"), "anchors")
    numbers = anchors.agg(F.sum(F.size("vector").cast("long"))).first()[0] or 0
    chunks = math.ceil(numbers / CHUNK_NUMBERS)
    low, high = band

    def chunk(number: int, table: DataFrame) -> DataFrame:
        return table.where(F.pmod(F.xxhash64("vec_id"), F.lit(chunks)) == number)

    found = []
    for number in range(chunks):
        some = chunk(number, anchors).toPandas()
        near = staged(_first(_search(rows, some, True, positives, lambda i: [(-math.inf, math.inf)]), positives)
                      .select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"),
                              F.col("score").alias("positive_score")), "positives")
        known: dict[int, dict[int, int]] = {}
        for row in near.select("anchor_id", "place", "positive_score").toPandas().itertuples(index=False):
            known.setdefault(row.anchor_id, {})[row.place] = row.positive_score
        ids = some["vec_id"].tolist()

        def bands(i: int) -> list[tuple[float, float]]:
            places = known.get(ids[i], {})
            return [(-(-low * places[p] // 100), high * places[p] // 100) for p in range(len(places))]

        hits = _first(_search(rows, some, False, negatives, bands), negatives)
        found.append(hits.join(near, ["anchor_id", "place"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")))
    if not found:
        return vectors.sparkSession.createDataFrame([], (
            "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out
