"""Following reference chains: refunds, chargebacks and reversals to their payment.

Every line points at the line it modifies (``original_ref``). Resolving the
chains is done by pointer jumping: in each round every unresolved line
replaces its pointer by its target's pointer and adds the target's distance,
so a chain of length ``n`` resolves in about ``log2(n)`` rounds of one join
each. A round that resolves nothing proves the remaining lines sit on, or lead
into, a cycle (distances along a chain are consecutive, so no longer chain can
be waiting). Each round's state is checkpointed to the shared checkpoint
folder, which keeps the plan short and lets a lost executor recompute only the
last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearbook.session import checkpoint_root


def resolve_chains(links: DataFrame, node: str = "psp_ref", parent: str = "original_ref",
                   max_rounds: int = 64) -> DataFrame:
    """Root, depth and whether the root is a true origin, for every node.

    ``links`` holds one row per node with its parent reference. A node whose
    parent is NULL, or names no node, is a root of depth 0; ``root_found``
    tells the two apart. Nodes on or leading into a cycle get NULL root and
    depth and ``root_found`` false.
    """
    spark = links.sparkSession
    checkpoint_root(spark)
    nodes = links.select(F.col(node).alias("node"), F.col(parent).alias("parent"))
    known = nodes.select(F.col("node").alias("parent"), F.lit(True).alias("_parent_known"))
    roots = nodes.where(F.col("parent").isNull()).withColumn("_parent_known", F.lit(None).cast("boolean"))
    start = nodes.where(F.col("parent").isNotNull()).join(known, "parent", "left").unionByName(roots)
    terminal = F.col("_parent_known").isNull()
    state = start.select(
        "node",
        F.when(terminal, F.lit(None)).otherwise(F.col("parent")).alias("ptr"),
        F.when(terminal, F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        F.when(terminal, F.col("node")).alias("root"),
        F.when(terminal, F.col("parent").isNull()).alias("root_found"),
        terminal.alias("done")).checkpoint()
    pending = state.where(~F.col("done")).count()
    for _ in range(max_rounds):
        if pending == 0:
            break
        target = state.select(F.col("node").alias("ptr"), F.col("ptr").alias("t_ptr"),
                              F.col("dist").alias("t_dist"), F.col("root").alias("t_root"),
                              F.col("root_found").alias("t_found"), F.col("done").alias("t_done"))
        moving = state.where(~F.col("done")).join(target, "ptr", "left")
        advanced = moving.select(
            "node",
            F.when(F.col("t_done"), F.lit(None)).otherwise(F.col("t_ptr")).alias("ptr"),
            (F.col("dist") + F.col("t_dist")).alias("dist"),
            F.when(F.col("t_done"), F.col("t_root")).alias("root"),
            F.when(F.col("t_done"), F.col("t_found")).alias("root_found"),
            F.col("t_done").alias("done"))
        state = state.where(F.col("done")).unionByName(advanced).checkpoint()
        still = state.where(~F.col("done")).count()
        if still == pending:
            break
        pending = still
    return state.select(
        F.col("node").alias(node),
        F.when(F.col("done"), F.col("root")).alias("root_ref"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
        F.coalesce(F.col("root_found") & F.col("done"), F.lit(False)).alias("root_found"))
