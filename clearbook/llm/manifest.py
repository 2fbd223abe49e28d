"""A Merkle manifest of a corpus: one tree of digests per language, one over all.

Every document is a leaf. Up to eight consecutive nodes make a node of the next
level, until one is left. The tree is persistent: a changed document makes a new
version that copies only the leaf's ancestors and shares every other node, so each
changed document can be proved against the same siblings.

Trees are built in aligned blocks, 512 leaves and three levels at a time. A block's
top becomes a node of the next round, and the rounds go on until each tree has one
top. On the way back each block receives the siblings above it once, and versions
continue through them. No task sees more than one block, whatever the size of a
language.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clearbook.session import staged

FAN_OUT = 8
#: Levels that one task builds at a time, unless told otherwise.
BLOCK_LEVELS = 3

#: The siblings left and right of a node, level by level up to the root.
_ABOVE = "subroot string, root string, above array<struct<left string, right string>>"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


class BlockTree:
    """The levels of one aligned block, leaves first.

    ``size`` is the number of nodes in the whole tree on the leaves' level. A tree
    that fits in one block ends at its root; a block of a larger tree always has
    all its levels, even where a run holds a single node.
    """

    def __init__(self, leaves: list[str], size: int, depth: int):
        self.levels = [leaves]
        while len(self.levels[-1]) > 1 if size <= FAN_OUT**depth else len(self.levels) <= depth:
            last = self.levels[-1]
            self.levels.append([digest("".join(last[i:i + FAN_OUT]))
                                for i in range(0, len(last), FAN_OUT)])
        self.top = self.levels[-1][0]

    def siblings(self, leaf: int) -> list[tuple[str, str]]:
        """Per level, the nodes left and right of the leaf's ancestor in its run."""
        out = []
        for level in self.levels[:-1]:
            run = leaf - leaf % FAN_OUT
            out.append(("".join(level[run:leaf]), "".join(level[leaf + 1:run + FAN_OUT])))
            leaf //= FAN_OUT
        return out


def new_version(leaf: str, siblings: list[tuple[str, str]]) -> list[str]:
    """The nodes that a version with another ``leaf`` doesn't share: its ancestors, root last."""
    copied = []
    for left, right in siblings:
        leaf = digest(left + leaf + right)
        copied.append(leaf)
    return copied


def leaf_digest(text: Column) -> Column:
    """Digest of a document's fields, each with its length in bytes so that none runs into the next."""
    def field(value: Column) -> Column:
        shown = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(shown).cast("string"), F.lit(":"), shown), F.lit("-"))
    return F.sha2(F.concat(*map(field, (F.col("doc_id"), F.col("source"), F.col("lang"),
                                        F.col("n_chars"), text))), 256)


def _in_order(leaves: DataFrame) -> tuple[DataFrame, int]:
    """``leaves`` with their tree, place in it and the tree's size; and the largest size.

    Rows are sorted over all tasks by ranges; a row's number is its place in its
    range plus the sizes of earlier ranges. A tree is named by its first row's number.
    """
    order = [F.col("lang").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("leaf")]
    rows = staged(leaves.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("id", F.monotonically_increasing_id())
                  .withColumn("range", F.shiftright("id", 33)), "manifest-leaves")
    ranges = rows.groupBy("range", "lang").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first_id"))
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    parts = staged(ranges.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)))
             .withColumn("tree", F.min("start").over(Window.partitionBy("lang")))
             .withColumn("size", F.sum("n").over(Window.partitionBy("lang")))
             .select(F.col("range").alias("r"), F.col("lang").alias("l"), "first_id", "start", "tree", "size"), "manifest-ranges")
    largest = parts.agg(F.max("size")).first()[0] or 0
    ordered = (rows.join(parts, (F.col("range") == F.col("r")) & F.col("lang").eqNullSafe(F.col("l")))
            .withColumn("at", F.col("id") - F.col("first_id") + F.col("start") - F.col("tree"))
            .select("tree", "at", "size", "doc_id", "leaf", "changed"))
    return ordered, largest


def _blocks(nodes: DataFrame, depth: int):
    return nodes.withColumn("block", F.floor(F.col("at") / FAN_OUT**depth)).groupBy("tree", "block")


def _sorted(table: pa.Table) -> pa.Table:
    return table.sort_by("at")


def _tops(nodes: DataFrame, depth: int) -> DataFrame:
    """The top of every block, as the nodes of the next round."""
    def top(block: pa.Table) -> pa.Table:
        size = block["size"][0].as_py()
        tree = BlockTree(_sorted(block)["leaf"].to_pylist(), size, depth)
        return pa.table({"tree": block["tree"][:1], "at": block["block"][:1],
                         "size": pa.array([-(-size // FAN_OUT**depth)], pa.int64()), "leaf": [tree.top]})
    return _blocks(nodes.select("tree", "at", "size", "leaf"), depth).applyInArrow(
        top, "tree long, at long, size long, leaf string")


def _descend(nodes: DataFrame, above: DataFrame, depth: int, finish, schema: str) -> DataFrame:
    """``finish(block, tree, row above it)`` for every block of ``nodes``."""
    def run(block: pa.Table, upper: pa.Table) -> pa.Table:
        block = _sorted(block)
        tree = BlockTree(block["leaf"].to_pylist(), block["size"][0].as_py(), depth)
        return finish(block, tree, upper.slice(0, 1).to_pylist()[0])
    return _blocks(nodes, depth).cogroup(above.groupBy("tree", "at")).applyInArrow(run, schema)


def _links(block: pa.Table, tree: BlockTree, upper: dict) -> pa.Table:
    """What the nodes of a block hand down to the blocks below them."""
    pairs = [[{"left": left, "right": right} for left, right in tree.siblings(i)] + upper["above"]
             for i in range(len(block))]
    link = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
    return pa.table({"tree": block["tree"], "at": block["at"],
                     "subroot": pa.array([upper["subroot"]] * len(block), pa.string()),
                     "root": pa.array([upper["root"]] * len(block), pa.string()),
                     "above": pa.array(pairs, link)})


def _proofs(block: pa.Table, tree: BlockTree, upper: dict) -> pa.Table:
    """Proof and version of every leaf in a block."""
    above = [(level["left"], level["right"]) for level in upper["above"]]
    rest = "".join(left + right for left, right in above)
    leaves, proofs, versions = block["leaf"].to_pylist(), [], []
    for i, changed in enumerate(block["changed"].to_pylist()):
        siblings = tree.siblings(i)
        proofs.append(digest("".join(left + right for left, right in siblings) + rest))
        versions.append(new_version(changed or leaves[i], siblings + above) or [changed or leaves[i]])
    same = len(block)
    return pa.table({"doc_id": block["doc_id"], "leaf": block["leaf"],
                     "subroot": pa.array([upper["subroot"]] * same, pa.string()),
                     "root": pa.array([upper["root"]] * same, pa.string()),
                     "proof_sha256": pa.array(proofs, pa.string()),
                     "version": pa.array(versions, pa.list_(pa.string()))})


def _rounds(nodes: DataFrame, largest: int, depth: int) -> list[DataFrame]:
    """``nodes`` and the tops of their blocks, round by round, until every tree has one node."""
    rounds = [nodes]
    while largest > 1:
        rounds.append(staged(_tops(rounds[-1], depth), "manifest-tops"))
        largest = -(-largest // FAN_OUT**depth)
    return rounds


def manifest(documents: DataFrame, changed_text: Column | None = None,
             depth: int = BLOCK_LEVELS) -> DataFrame:
    """Check every document, with ``changed_text`` in place of its text, against the manifest.

    Returns one row per document: ``doc_id, leaf, subroot`` (top of its language),
    ``root, proof_sha256`` (digest of all siblings on its way up), ``version`` (the
    nodes that differ from the original tree's if its leaf does, up to the root),
    ``folded_root`` (the last of these) and ``verified``: whether that is the
    manifest's root. Where ``changed_text`` is NULL the document is checked as it is.

    The fields ``doc_id, source, lang, n_chars, text`` count, NULL apart from empty;
    other columns are ignored. NULL languages and ids come first. Rows that repeat an
    id are leaves of their own, ordered by digest. An empty table gives no rows.
    ``depth`` levels are built per task; it has no effect on the result.
    """
    changed = F.lit(None).cast("string") if changed_text is None else F.when(
        changed_text.isNotNull(), leaf_digest(changed_text))
    leaves, largest = _in_order(documents.select(
        "lang", "doc_id", leaf_digest(F.col("text")).alias("leaf"), changed.alias("changed")))
    rounds = _rounds(leaves, largest, depth)

    # One row per language from here: the tops of their trees are the leaves of the last tree.
    subroots = rounds[-1].select(F.col("tree").alias("language"), F.col("leaf"))
    count = subroots.count()
    subroots = staged(subroots.select(
        "language", F.lit(-1).cast("long").alias("tree"),
        (F.row_number().over(Window.orderBy("language")) - 1).cast("long").alias("at"),
        F.lit(count).cast("long").alias("size"), "leaf"), "manifest-subroots")
    upper = _rounds(subroots.drop("language"), count, depth)
    links = upper[-1].select("tree", "at", F.lit(None).cast("string").alias("subroot"),
                             F.col("leaf").alias("root"), F.expr(
        "cast(array() as array<struct<left string, right string>>)").alias("above"))
    schema = f"tree long, at long, {_ABOVE}"
    for nodes in reversed(upper[:-1]):
        links = _descend(nodes, links, depth, _links, schema)
    links = (links.drop("subroot", "tree").join(subroots.drop("tree", "size"), "at")
             .select(F.col("language").alias("tree"), F.lit(0).cast("long").alias("at"),
                     F.col("leaf").alias("subroot"), "root", "above"))

    for nodes in reversed(rounds[1:-1]):
        links = _descend(nodes, links, depth, _links, schema)
    kind = leaves.schema["doc_id"].dataType.simpleString()
    proofs = _descend(leaves, links, depth, _proofs, f"doc_id {kind}, leaf string, subroot string, root string, "
                      "proof_sha256 string, version array<string>")
    return (proofs.withColumn("folded_root", F.element_at("version", -1))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
