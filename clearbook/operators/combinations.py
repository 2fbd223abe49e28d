"""Untagged ledger documents that together explain an order's open difference.

Receipts that nobody could allocate wait in the holding account, one document per
transfer. When an order was paid in parts, no single document equals its open
difference, but two to four of them may add up to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clearbook.operators.ledger import (CLEARING_ACCOUNTS, USD_MERCHANT, measure_for_line, untagged)
from clearbook.session import staged

ORDER_KEYS = ["merchant_account", "order_ref"]
#: Documents in a combination at most.
MOST_DOCUMENTS = 4


def open_order_amounts(deliveries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Settled less posted amount of every order, where it isn't zero.

    ``deliveries`` has one row per settlement line. Postings are clearing-account
    lines with a merchant and a batch. Both sides meet in one aggregation as signed
    amounts, so orders known to one side only need no outer join. NULL counts as 0.
    """
    settled = deliveries.select(*ORDER_KEYS, F.col("gross").alias("amount"))
    posted = (ledger.where(F.col("batch_number").isNotNull()
                           & F.col("account_number").isin(list(CLEARING_ACCOUNTS)))
              .select(*ORDER_KEYS, (-measure_for_line()).alias("amount")))
    total = F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)")
    return (settled.unionByName(posted).dropna(subset=ORDER_KEYS)
            .groupBy(*ORDER_KEYS).agg(total.alias("open_amount")).where(F.col("open_amount") != 0))


def candidate_documents(ledger: DataFrame, differences: DataFrame) -> DataFrame:
    """Untagged documents of each open order, with what they are worth to the merchant account.

    The dollar account counts base-currency amounts, the others document-currency
    ones, so a document can serve several accounts at different worth. Of equal
    worth only the smallest ids can be part of the best combination.
    """
    documents = (untagged(ledger).where(F.col("order_ref").isNotNull())
                 .groupBy("order_ref", "transaction_id")
                 .agg(F.sum("amount").alias("base"), F.sum("amount_foreign").alias("foreign")))
    worth = F.when(F.col("merchant_account") == USD_MERCHANT, F.col("base")).otherwise(F.col("foreign"))
    equal = Window.partitionBy(*ORDER_KEYS, "worth").orderBy("transaction_id")
    return (differences.join(documents, "order_ref")
            .withColumn("worth", worth.cast("decimal(38,2)")).where(F.col("worth") != 0)
            .withColumn("place", F.row_number().over(equal)).where(F.col("place") <= MOST_DOCUMENTS)
            .withColumn("known", F.count(F.lit(1)).over(Window.partitionBy(*ORDER_KEYS)))
            .select(*ORDER_KEYS, "open_amount", "transaction_id", "worth", "known"))


def _half(candidates: DataFrame, documents: int, name: str) -> DataFrame:
    """Sums of one or two documents per order, in columns that start with ``name``."""
    one = candidates.select(*ORDER_KEYS, "open_amount", F.col("worth").alias(f"{name}_sum"),
                            F.array("transaction_id").alias(f"{name}_ids"))
    if documents == 1:
        return one
    second = candidates.select(*ORDER_KEYS, F.col("worth").alias("more"), F.col("transaction_id").alias("id"))
    return (one.join(second, ORDER_KEYS).where(F.col("id") > F.col(f"{name}_ids")[0])
            .select(*ORDER_KEYS, "open_amount", (F.col(f"{name}_sum") + F.col("more")).alias(f"{name}_sum"),
                    F.concat(f"{name}_ids", F.array("id")).alias(f"{name}_ids")))


def _of_size(candidates: DataFrame, documents: int) -> DataFrame:
    """The first combination of exactly ``documents`` documents per order, if there is one."""
    if documents == 1:
        hits = _half(candidates, 1, "a").where(F.col("a_sum") == F.col("open_amount")) \
            .withColumn("transaction_ids", F.col("a_ids"))
    else:
        a = _half(candidates, documents - documents // 2, "a") \
            .withColumn("rest", (F.col("open_amount") - F.col("a_sum")).cast("decimal(38,2)"))
        b = _half(candidates, documents // 2, "b").withColumn(
            "rest", F.col("b_sum").cast("decimal(38,2)")).drop("open_amount")
        hits = (a.join(b, [*ORDER_KEYS, "rest"]).where(~F.arrays_overlap("a_ids", "b_ids"))
                .withColumn("transaction_ids", F.array_sort(F.concat("a_ids", "b_ids"))))
    return hits.groupBy(*ORDER_KEYS, "open_amount").agg(F.min("transaction_ids").alias("transaction_ids"))


def fewest_documents(candidates: DataFrame, most: int = MOST_DOCUMENTS) -> DataFrame:
    """Per order the fewest documents whose worth adds up to the open amount.

    Among equally many, the list whose first differing id is smaller wins. Sums are
    found from both halves of a combination: a half's remainder is looked up among
    the other halves in an equi-join, so pairs of documents are formed only for
    orders that need three or four of them. Orders without a combination give no row.
    """
    found = []
    left = candidates
    for documents in range(1, most + 1):
        left = left.where(F.col("known") >= documents)
        if documents > 1:
            left = staged(left.join(found[-1], ORDER_KEYS, "left_anti"), "open-combinations")
            if left.isEmpty():
                break
        found.append(staged(_of_size(left, documents), "found-combinations"))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out.select(*ORDER_KEYS, "open_amount", F.size("transaction_ids").alias("documents"), "transaction_ids")
