"""Differences between a table and a copy of it, found range by range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearbook.session import staged


def _row_hash(columns: list[str], seed: int) -> Column:
    """A 64-bit hash of a row in which NULL differs from every value and from NULL elsewhere."""
    marked = [c for name in columns for c in (F.col(name).isNull(), F.col(name))]
    return F.xxhash64(F.lit(seed), *marked)


def _range_digests(table: DataFrame, key: str, columns: list[str], width: int) -> DataFrame:
    """Rows of each key range and two digests of them that don't depend on their order."""
    return table.groupBy(F.floor(F.col(key) / width).alias("range")).agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(_row_hash(columns, 1)).alias("mixed"),
        F.sum(_row_hash(columns, 2).cast("decimal(20,0)")).alias("added"))


def copy_differences(original: DataFrame, copy: DataFrame, key: str, width: int = 4096) -> DataFrame:
    """``key, difference, changed_columns`` of every row that isn't the same on both sides.

    ``difference`` is 'missing' (not in the copy), 'extra' (only there) or 'changed',
    with the names of the columns that differ. Values compare exactly; NULL equals
    NULL. ``key`` is a whole number, unique on each side.

    Both sides are first reduced to digests of ``width`` neighbouring keys. Only rows of
    ranges whose digests differ are compared, so a good copy costs one narrow
    aggregation of each side and no join of rows.
    """
    columns = original.columns
    mine, theirs = (_range_digests(t, key, columns, width) for t in (original, copy))
    same = mine.join(theirs, ["range", "n", "mixed", "added"], "left_semi").select("range")
    ranges = staged(mine.select("range").union(theirs.select("range")).distinct()
                    .join(same, "range", "left_anti"), "changed-ranges")

    def suspects(table: DataFrame, name: str) -> DataFrame:
        return (table.withColumn("range", F.floor(F.col(key) / width)).join(ranges, "range", "left_semi")
                .select(key, F.struct(*columns).alias(name)))

    both = suspects(original, "a").join(suspects(copy, "b"), key, "full")
    changed = F.filter(F.array(*[F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in columns]),
                       lambda name: name.isNotNull())
    difference = (F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "extra")
                  .when(F.size("changes") > 0, "changed"))
    return (both.withColumn("changes", changed).withColumn("difference", difference)
            .where(F.col("difference").isNotNull())
            .select(key, "difference",
                    F.when(F.col("difference") == "changed", F.col("changes")).alias("changed_columns")))
