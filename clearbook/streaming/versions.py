"""Streams of row versions, reduced to changes of the latest one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_version_changes(stream: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """``key, row, sign``: rows that stop (-1) or start (+1) being the latest version of their key.

    The version with the greatest ``order`` columns is the latest. The state holds
    each version with the time of the micro-batch that brought it. That time is kept
    in the stream's checkpoint, so a repeated micro-batch gives the same changes.
    """
    version = F.struct(F.struct(*order, *columns).alias("row"), "arrived")
    versions = (stream.withColumn("arrived", F.current_timestamp()).groupBy(key)
                .agg(F.collect_set(version).alias("seen")).withColumn("now", F.current_timestamp()))

    def latest(seen: Column) -> Column:
        return F.array_max(F.transform(seen, lambda v: v["row"]))

    earlier = F.filter("seen", lambda v: v["arrived"] != F.col("now"))
    both = versions.select(key, latest(earlier).alias("old"), latest(F.col("seen")).alias("new")) \
        .where(~F.col("old").eqNullSafe(F.col("new")))
    signed = F.array(F.struct(F.col("old").alias("row"), F.lit(-1).alias("sign")),
                     F.struct(F.col("new").alias("row"), F.lit(1).alias("sign")))
    return both.select(key, F.inline(signed)).where(F.col("row").isNotNull())
