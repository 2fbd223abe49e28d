"""Mixing sources to target weights under a token budget.

Documents hang in a tree: domain, language, source. The budget flows down the
tree in proportion to the weights. A node that holds fewer tokens than its share
gives the rest to its siblings, again by weight; only what all siblings together
cannot supply goes back up to the siblings of their parent.

Each source then delivers its part as a prefix of seeded epochs: its documents
in a random order of each epoch's own, all of them before any comes twice. Order
values are dealt into bins, so the prefix is found from sums per bin, and only the
documents of the one bin where it ends are sorted. Documents learn their source's
plan from a small table, so their texts stay where they are.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clearbook.functions.columns import bounded_broadcast
from clearbook.session import staged

LEVELS = ("domain", "lang", "source")
BINS = 4096
#: Texts of so many words form a domain of their own, as long context is scarce.
LONG_TEXT_WORDS = 1_000


def text_domain(n_tokens: Column) -> Column:
    return F.when(n_tokens >= LONG_TEXT_WORDS, "long_form").otherwise("short_form")


def _share_out(nodes: DataFrame, parents: list[str], weight: Column) -> DataFrame:
    """Split each parent's ``budget`` among its child ``nodes`` by weight, up to their ``supply``.

    Children run dry in the order of supply per weight. The level reached per
    unit of weight is the largest of the levels computed as each runs dry.
    """
    nodes = nodes.withColumn("weight", weight).withColumn(
        "reach", F.when(F.col("weight") > 0, F.col("supply") / F.col("weight")))
    siblings = Window.partitionBy(*parents)
    earlier = (siblings.orderBy(F.col("reach").asc_nulls_last(), "node")
               .rowsBetween(Window.unboundedPreceding, -1))
    left = F.col("budget") - F.coalesce(F.sum("supply").over(earlier), F.lit(0))
    open_weight = F.sum("weight").over(siblings) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    nodes = nodes.withColumn("level", F.when(F.col("weight") > 0, left / open_weight))
    level = F.max("level").over(siblings)
    return nodes.withColumn("budget", F.when(F.col("weight") > 0, F.least(
        F.col("supply").cast("double"), F.greatest(level, F.lit(0.0)) * F.col("weight")))
        .otherwise(0.0)).drop("weight", "reach", "level")


def source_budgets(leaves: DataFrame, budget: Column, weights: Mapping[str, Mapping[str, float]],
                   max_epochs: int) -> DataFrame:
    """``leaves`` (the levels and ``tokens``) with the ``budget`` of tokens for each.

    ``weights`` names nodes per level; a node it does not name weighs 1.
    """
    supply = leaves.withColumn("supply", F.col("tokens") * max_epochs)
    total = supply.agg(F.sum("supply").alias("all")).select(
        budget.cast("double").alias("budget"))
    parents = total.withColumn("root", F.lit(0))
    keys = ["root"]
    for depth, name in enumerate(LEVELS):
        nodes = (supply.withColumn("root", F.lit(0)).groupBy("root", *LEVELS[:depth + 1])
                 .agg(F.sum("supply").alias("supply"), F.sum("tokens").alias("tokens")))
        nodes = nodes.join(parents.select(*keys, "budget"), keys).withColumn("node", F.col(name))
        named = weights.get(name, {})
        weight = F.lit(1.0)
        for value, number in named.items():
            weight = F.when(F.col(name) == value, float(number)).otherwise(weight)
        parents = _share_out(nodes, keys, weight)
        keys = ["root", *LEVELS[:depth + 1]]
    return parents.select(*LEVELS, "tokens", "budget")


def epoch_order(seed: int, epoch: Column, doc_id: Column, text: Column) -> Column:
    """Place of a document in the random order of an epoch."""
    return F.xxhash64(F.lit(seed), epoch, doc_id, text)


def mix_sources(documents: DataFrame, share: float = 0.5,
                weights: Mapping[str, Mapping[str, float]] | None = None, max_epochs: int = 2,
                seed: int = 11) -> DataFrame:
    """Select documents so that sources appear by weight, with ``epoch`` and ``n_tokens`` added.

    The budget is ``share`` of all tokens (words); no document is used more than
    ``max_epochs`` times. A source's prefix ends with the document that reaches
    its budget. NULL languages and sources form nodes named "". Texts without
    words cost nothing: they are delivered with their part of the order. The
    columns of ``documents`` keep their order; added columns that clash replace
    theirs.
    """
    columns = [c for c in documents.columns if c not in ("epoch", "n_tokens")]
    n_tokens = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+")).cast("long")
    rows = documents.select(
        F.struct(*columns).alias("row"), n_tokens.alias("n_tokens"),
        F.coalesce(F.col("lang"), F.lit("")).alias("lang"),
        F.coalesce(F.col("source"), F.lit("")).alias("source")).withColumn("domain", text_domain(F.col("n_tokens")))
    leaves = staged(rows.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("tokens")), "mix-sources")
    budgets = source_budgets(leaves, F.col("all") / max_epochs * share, weights or {}, max_epochs)
    rest = F.col("budget") - F.col("full") * F.col("tokens")
    plan = staged(budgets.withColumn("full", F.when(F.col("tokens") > 0, F.floor(
        F.col("budget") / F.col("tokens") + 1e-9)).otherwise(1).cast("int"))
        .withColumn("rest", F.when(rest > 1e-6 * F.col("tokens"), rest).otherwise(0.0))
        .select(*LEVELS, "full", "rest"), "mix-plan")
    # The last epoch, of which only a part is used, has an order that no other epoch has.
    rows = (rows.join(bounded_broadcast(plan), [*LEVELS]).drop("rest")
            .withColumn("place", epoch_order(seed, F.col("full") + 1, F.col("row.doc_id"), F.col("row.text")))
            .withColumn("bin", F.shiftrightunsigned("place", 52).cast("int")))
    sums = rows.groupBy(*LEVELS, "bin").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.partitionBy(*LEVELS).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    started = sums.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    cut = (started.join(plan, [*LEVELS]).where("start < rest")
           .groupBy(*LEVELS, "rest").agg(F.max(F.struct("bin", "start")).alias("last"))
           .select(*LEVELS, "rest", F.col("last.bin").alias("cut"), F.col("last.start").alias("start")))
    placed = rows.join(bounded_broadcast(staged(cut, "mix-cuts")), [*LEVELS], "left")
    whole = F.col("full") + F.when(F.col("bin") < F.col("cut"), 1).otherwise(0)
    taken = (placed.withColumn("times", whole).where("times > 0")
             .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("times")))))
    order = (Window.partitionBy(*LEVELS).orderBy("place", F.col("row.doc_id"))
             .rowsBetween(Window.unboundedPreceding, -1))
    last = (placed.where("bin = cut")
            .withColumn("at", F.col("start") + F.coalesce(F.sum("n_tokens").over(order), F.lit(0)))
            .where("at < rest").withColumn("epoch", F.col("full") + 1))
    return taken.select("row.*", "epoch", "n_tokens").unionByName(
        last.select("row.*", "epoch", "n_tokens"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """A training mix of half the ``documents`` table's tokens.

    Long texts weigh as much as all short ones, and English twice as much as
    each other language.
    """
    mix = mix_sources(spark.read.parquet(f"{root}/documents.parquet"), weights={"lang": {"en": 2.0}})
    return mix.select("doc_id", "epoch", text_domain(F.col("n_tokens")).alias("domain"), "lang",
                      "source", "n_tokens")
