"""Join helpers for keys that may be NULL."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def anti_join_keeping_null_keys(left: DataFrame, right: DataFrame,
                                keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key equals no key of ``right``; NULL never equals.

    Rows with a NULL in any key cannot match, so they bypass the join
    instead of all hashing to one shuffle partition, which would make a
    single task carry every such row (manual journals without an order
    reference, for instance).
    """
    has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    probe = right.select(*keys).where(~has_null)
    return left.where(has_null).unionByName(
        left.where(~has_null).join(probe, list(keys), "left_anti"))
