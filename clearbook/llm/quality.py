"""Text quality scores learned from preference pairs (Bradley-Terry ranking).

A document wins over another with a probability that grows with the difference
of their scores, and a score is a weighted sum of text features. The weights
come from all pairs of one good and one bad labelled document, by logistic loss on
the feature differences. The cut between keeping and rejecting is a quantile of
the scores: the share of bad documents among the labelled ones.

Features are shares and averages, so they mean the same in texts of every
length and language. Spark computes them for all documents with built-in
functions. The pairs are never formed: documents of nearly the same score lose
against another with the same chance, so each step of the fit needs only sums over
the documents in each narrow range of scores, and these reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clearbook.llm.words import WHITE_SPACE
from clearbook.session import staged

#: Documents that score less are rejected.
KEEP_SCORE = 0.3
SHARES = {
    "symbols": r"[^\p{L}\p{N}\s.,;:'\"()-]+",
    "capitals": r"\p{Lu}+",
    "digits": r"\p{N}+",
    "sentence_marks": r"[.!?]+",
}
#: The shares and the share of repeated words, each plain and as a root, and two lengths.
N_FEATURES = 2 * (len(SHARES) + 1) + 2
#: Ranges of scores per unit of score while the weights are fitted.
RANGES = 16


def feature_columns(text: Column) -> list[Column]:
    """Features of a text as finite numbers; an empty text has them too."""
    text = F.coalesce(text, F.lit(""))
    length = F.char_length(text)
    tokens = F.split(text, WHITE_SPACE)
    shares = [(length - F.char_length(F.regexp_replace(text, pattern, ""))) / (length + 1)
              for pattern in SHARES.values()]
    shares.append(1 - F.size(F.array_distinct(tokens)) / F.size(tokens))
    return [*shares, *[F.sqrt(x) for x in shares], F.log1p(length / F.size(tokens)), F.log1p(length)]


def text_features(text: Column) -> Column:
    """The features of a text as an array."""
    return F.array(*feature_columns(text))


@dataclass(frozen=True)
class QualityModel:
    """Standardised feature weights and the score at which documents are kept."""

    mean: tuple[float, ...]
    weight: tuple[float, ...]
    cut: float

    def total(self, features: Iterable[Column]) -> Column:
        """The weighted sum of the features.

        A plain sum, since functions over arrays would work out again what features share.
        """
        return sum(((x - m) * w for x, m, w in zip(features, self.mean, self.weight)), F.lit(0.0))

    def score(self, text: Column) -> Column:
        """Quality from 0 to 1; the cut lies at ``KEEP_SCORE``."""
        odds = float(np.log(KEEP_SCORE / (1 - KEEP_SCORE)))
        return 1 / (1 + F.exp(-(self.total(feature_columns(text)) - self.cut + odds)))


@dataclass(frozen=True)
class Sums:
    """Per range of scores: number of documents, sum of features, sum of their products."""

    n: np.ndarray
    x: np.ndarray
    xx: np.ndarray


def sums_by_score(labelled: DataFrame, mean: np.ndarray, scale: np.ndarray,
                  weight: np.ndarray) -> tuple[Sums, Sums]:
    """Sums over the standardised features of the good and of the bad documents."""
    row, column = np.triu_indices(N_FEATURES)
    width = 1 + N_FEATURES + len(row)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            x = (np.array(batch["features"].tolist(), float).reshape(-1, N_FEATURES) - mean) / scale
            values = pd.DataFrame(np.column_stack([np.ones(len(x)), x, x[:, row] * x[:, column]]))
            part = values.groupby([batch["good"].to_numpy(bool), np.floor(x @ weight * RANGES)]).sum()
            total = part if total is None else total.add(part, fill_value=0)
        if total is not None:
            good, steps = (np.repeat(total.index.get_level_values(i), width) for i in (0, 1))
            yield pd.DataFrame({"good": good, "step": steps, "place": np.tile(np.arange(width), len(total)),
                                "value": total.to_numpy().ravel()})

    found = (labelled.mapInPandas(run, "good boolean, step double, place int, value double")
             .groupBy("good", "step", "place").agg(F.sum("value").alias("value")).toPandas()
             .sort_values(["step", "place"]))

    def side(good: bool) -> Sums:
        values = found.loc[found["good"].astype(bool) == good, "value"].to_numpy(float).reshape(-1, width)
        products = np.zeros((len(values), N_FEATURES, N_FEATURES))
        products[:, row, column] = products[:, column, row] = values[:, 1 + N_FEATURES:]
        return Sums(values[:, 0], values[:, 1:1 + N_FEATURES], products)
    return side(True), side(False)


def newton_step(good: Sums, bad: Sums, weight: np.ndarray, ridge: float) -> np.ndarray:
    """The change of the weights that makes good documents beat bad ones more often, over all pairs."""
    lead = (good.x @ weight / good.n)[:, None] - bad.x @ weight / bad.n
    lost = 1 / (1 + np.exp(np.clip(lead, -30, 30)))
    unsure = lost * (1 - lost)
    pairs = good.n.sum() * bad.n.sum()
    gradient = ((lost @ bad.n) @ good.x - (good.n @ lost) @ bad.x) / pairs
    mixed = good.x.T @ unsure @ bad.x
    curve = (np.tensordot(unsure @ bad.n, good.xx, 1) + np.tensordot(good.n @ unsure, bad.xx, 1)
             - mixed - mixed.T) / pairs
    return np.linalg.solve(curve + ridge * np.eye(len(weight)), gradient - ridge * weight)


def fit_pairs(labelled: DataFrame, ridge: float = 1e-3) -> QualityModel:
    """Fit scores so that the good rows of ``good, features`` beat the bad ones, every one of them.

    With one class only, or no rows, every document scores the same and is kept.
    Numbers are rounded between steps, so the order in which tasks end leaves no trace.
    """
    zero, one = np.zeros(N_FEATURES), np.ones(N_FEATURES)
    good, bad = sums_by_score(labelled, zero, one, zero)
    if not len(good.n) or not len(bad.n):
        return QualityModel((0.0,) * N_FEATURES, (0.0,) * N_FEATURES, 0.0)
    n = good.n[0] + bad.n[0]
    mean = np.round((good.x[0] + bad.x[0]) / n, 9)
    scale = np.round(np.sqrt(np.maximum(np.diag(good.xx[0] + bad.xx[0]) / n - mean**2, 0)), 9)
    scale[scale < 1e-4] = 1                    # a feature that never changes
    weight = zero
    for _ in range(25):                        # Newton's method; it settles in about ten steps
        step = newton_step(*sums_by_score(labelled, mean, scale, weight), weight, ridge)
        weight = np.round(weight + step, 9)
        if np.abs(step).max() < 1e-3:
            break
    model = QualityModel(tuple(mean.tolist()), tuple((weight / scale).tolist()), 0.0)
    totals = labelled.select(model.total(F.col("features")[i] for i in range(N_FEATURES)).alias("total"))
    last = totals.agg(F.percentile_approx("total", float(bad.n[0] / n), 1_000_000)).first()[0]
    after = totals.where(F.col("total") > last).agg(F.min("total")).first()[0]
    return replace(model, cut=last if after is None else (last + after) / 2)


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by checksum of the id, that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def labelled_features(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``good, features`` of the labelled documents outside the held-out fifth.

    Features are worked out before labels are joined, so that no text is shuffled.
    """
    known = (labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
             .select("doc_id", (F.col("quality") == 1).alias("good")))
    return (documents.where(~held_out(F.col("doc_id")))
            .select("doc_id", text_features(F.col("text")).alias("features"))
            .join(known, "doc_id").select("good", "features"))


def train_quality(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from all labelled documents outside the held-out fifth.

    Rows with a NULL label or id are left out.
    """
    return fit_pairs(staged(labelled_features(documents, labels), "labelled-features"))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``documents``.

    NULL texts score as empty ones. Only the text decides the score. A row with
    a NULL id is scored and counts as not held out.
    """
    scored = documents.select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document of the ``documents`` table, learned from ``labels``."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return score_quality(documents, train_quality(
        documents, spark.read.parquet(f"{root}/labels.parquet")))


def drop_low_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without the rows that the quality model rejects, all columns kept."""
    model = train_quality(documents, labels)
    return documents.where(model.score(documents["text"]) >= KEEP_SCORE)
