"""Settlement-to-ledger comparison and the follow-up reports of one batch.

Both sides are aggregated to one row per match key ``(order_ref, txn_date)``
before they meet, so every comparison join is one-to-one per key and the
shuffle carries totals, not lines. Keys compare with plain equality: case and
trailing spaces count, and a NULL reference or date matches nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearbook.operators.ledger import (POSTING_KEYS, Scope, ledger_totals,
                                        posting_rows, settlement_totals,
                                        tagged, unbatched, untagged)
from clearbook.functions.columns import truncate_to_long

COMPARISON_COLUMNS = ["settlement_ref", "settlement_date", "settlement_amount",
                      "ledger_ref", "ledger_date", "ledger_amount"]


def _compare(settlement: DataFrame, ledger_side: DataFrame, how: str) -> DataFrame:
    s = settlement.select(F.col("order_ref").alias("settlement_ref"),
                          F.col("txn_date").alias("settlement_date"),
                          F.col("amount").alias("settlement_amount"))
    le = ledger_side.select(F.col("order_ref").alias("ledger_ref"),
                            F.col("txn_date").alias("ledger_date"),
                            F.col("amount").alias("ledger_amount"))
    cond = ((F.col("settlement_ref") == F.col("ledger_ref"))
            & (F.col("settlement_date") == F.col("ledger_date")))
    return s.join(le, cond, how).select(*COMPARISON_COLUMNS)


def by_settlement_ref(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("settlement_ref").asc_nulls_first(),
                      F.col("settlement_date").asc_nulls_first(),
                      F.col("ledger_ref").asc_nulls_first(),
                      F.col("ledger_date").asc_nulls_first())


def by_ledger_amount(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("ledger_amount").desc_nulls_last(),
                      F.col("settlement_ref").asc_nulls_first(),
                      F.col("settlement_date").asc_nulls_first())


def compare_full(settlements: DataFrame, ledger: DataFrame, scope: Scope) -> DataFrame:
    """Every key from either side, equal amounts included (full outer match)."""
    s = settlement_totals(settlements, scope.merchant, scope.batch)
    le = ledger_totals(ledger, scope)
    return by_settlement_ref(_compare(s, le, "full"))


def compare_left(settlements: DataFrame, ledger: DataFrame, scope: Scope) -> DataFrame:
    """Every settlement key with its ledger total, or NULLs when the ledger has none."""
    s = settlement_totals(settlements, scope.merchant, scope.batch)
    le = ledger_totals(ledger, scope)
    return by_settlement_ref(_compare(s, le, "left"))


def amount_mismatches(settlements: DataFrame, ledger: DataFrame, scope: Scope,
                      truncate: bool = True) -> DataFrame:
    """Keys on both sides whose totals differ; a NULL on either side drops the key.

    Only the ledger side is truncated, so 100.00 against a ledger 100.60 is
    not a difference while 100.60 against 100.60 is. ``truncate=False``
    compares exact totals.
    """
    s = settlement_totals(settlements, scope.merchant, scope.batch)
    le = ledger_totals(ledger, scope, truncate=truncate)
    out = _compare(s, le, "inner").where(F.col("settlement_amount") != F.col("ledger_amount"))
    return by_settlement_ref(out)


def mismatched_or_missing(settlements: DataFrame, ledger: DataFrame, scope: Scope) -> DataFrame:
    """Full match, keeping keys whose totals differ or whose ledger total is NULL.

    Ledger-only keys survive only when their ledger total is NULL, and a NULL
    settlement total facing a ledger total drops out.
    """
    s = settlement_totals(settlements, scope.merchant, scope.batch)
    le = ledger_totals(ledger, scope)
    out = _compare(s, le, "full").where(
        (F.col("settlement_amount") != F.col("ledger_amount")) | F.col("ledger_amount").isNull())
    return by_ledger_amount(out)


def _batch_rows(settlements: DataFrame, scope: Scope) -> DataFrame:
    return settlements.where((F.col("merchant_account") == F.lit(scope.merchant))
                             & (F.col("batch_number") == F.lit(scope.batch)))


def line_discrepancies(settlements: DataFrame, ledger: DataFrame, scope: Scope) -> DataFrame:
    """Raw settlement lines without an equal tagged ledger line of the same key.

    Pairing each settlement line with every tagged line of its key gives one
    output row per pair whose measure is NULL or differs from a known gross, and
    one row per line with no partner. A NULL gross beside a known measure is no
    discrepancy. Instead of materialising the pairs, the ledger side is reduced
    to the number of lines per key and per (key, measure value): a settlement
    line of gross ``g`` yields ``partners - equal(g)`` rows, one of NULL gross as
    many as there are NULL measures, and one without partners a single row. The
    joins stay linear in the input; only the output repeats.
    """
    lines = tagged(ledger, scope).select(
        F.col("order_ref"), F.col("tran_date").alias("txn_date"),
        F.col(scope.measure).alias("measure"))
    per_key = lines.groupBy("order_ref", "txn_date").agg(
        F.count(F.lit(1)).alias("_partners"), F.count("measure").alias("_known"))
    per_value = (lines.where(F.col("measure").isNotNull())
                 .groupBy("order_ref", "txn_date", F.col("measure").alias("gross"))
                 .agg(F.count(F.lit(1)).alias("_equal")))
    s = _batch_rows(settlements, scope).select("order_ref", "txn_date", "gross")
    joined = (s.join(per_key, ["order_ref", "txn_date"], "left")
              .join(per_value, ["order_ref", "txn_date", "gross"], "left"))
    partners = F.coalesce(F.col("_partners"), F.lit(0))
    copies = F.when(partners == 0, F.lit(1)) \
        .when(F.col("gross").isNull(), partners - F.col("_known")) \
        .otherwise(partners - F.coalesce(F.col("_equal"), F.lit(0)))
    return (joined
            .withColumn("_copies", copies)
            .where(F.col("_copies") > 0)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select("order_ref", "txn_date", F.col("gross").alias("amount")))


def discrepant_payments(settlements: DataFrame, ledger: DataFrame, scope: Scope) -> DataFrame:
    """Distinct ``(order_ref, gross)`` of settlement lines that line pairing flags.

    A line is flagged when its key has no tagged line, some tagged line of
    the key has a NULL measure, or some tagged line's measure differs from
    its gross. Only the key's line count, NULL count and min/max measure are
    needed, so the ledger side stays one row per key.
    """
    stats = (tagged(ledger, scope)
             .groupBy(F.col("order_ref"), F.col("tran_date").alias("txn_date"))
             .agg(F.count(F.lit(1)).alias("_n"),
                  F.count(scope.measure).alias("_nn"),
                  F.min(scope.measure).alias("_lo"),
                  F.max(scope.measure).alias("_hi")))
    s = _batch_rows(settlements, scope).select("order_ref", "txn_date", "gross")
    flagged = (F.col("_n").isNull() | (F.col("_nn") < F.col("_n"))
               | (F.col("gross") != F.col("_lo")) | (F.col("gross") != F.col("_hi")))
    return (s.join(stats, ["order_ref", "txn_date"], "left")
            .where(flagged & F.col("gross").isNotNull())
            .select("order_ref", "gross").distinct())


def credit_note_groups(ledger: DataFrame, scope: Scope,
                       types: tuple[str, ...] = ("Credit Note",)) -> DataFrame:
    """Untagged credit-note totals per order and date, truncated."""
    return (untagged(ledger, scope.holding_accounts)
            .where(F.col("transaction_type").isin(list(types)))
            .groupBy(F.col("order_ref"), F.col("tran_date").alias("txn_date"))
            .agg(truncate_to_long(F.sum(scope.measure)).alias("amount")))


def match_credit_notes(settlements: DataFrame, ledger: DataFrame, scope: Scope) -> DataFrame:
    """Untagged postings on the order and date of credit notes that explain a payment.

    A credit-note group (untagged, type 'Credit Note', per order and date,
    truncated) matches when its total equals the gross of a flagged settlement
    line of the same order, on any date. All untagged postings on a matched
    group's order and date are returned, whatever their type. Both steps are
    semi-joins, so no row repeats.
    """
    notes = credit_note_groups(ledger, scope)
    payments = discrepant_payments(settlements, ledger, scope)
    matched = notes.join(
        payments,
        (notes["order_ref"] == payments["order_ref"]) & (notes["amount"] == payments["gross"]),
        "left_semi").select("order_ref", "txn_date")
    untagged_lines = untagged(ledger, scope.holding_accounts).join(
        matched.select("order_ref").distinct(), "order_ref", "left_semi")
    postings = posting_rows(untagged_lines, scope.measure)
    return postings.join(matched, ["order_ref", "txn_date"], "left_semi") \
        .select(*POSTING_KEYS, "amount").orderBy(*_posting_order())


def _posting_order():
    return [F.col("transaction_id").asc_nulls_first(), F.col("account_id").asc_nulls_first(),
            F.col("subsidiary_id").asc_nulls_first(), F.col("txn_date").asc_nulls_first()]


def trace_mismatches(settlements: DataFrame, ledger: DataFrame, scope: Scope,
                     dedupe: bool = False) -> DataFrame:
    """Untagged postings of orders whose batch totals differ exactly.

    Mismatched keys compare the settlement total with the *untruncated* tagged
    ledger total. Untagged posting rows of the same order, on any non-NULL
    date, are returned once per mismatched key of that order (``dedupe=True``
    returns each once). Untagged lines are cut to the mismatched orders before
    they are grouped, so the unbounded untagged history is never aggregated.
    """
    s = settlement_totals(settlements, scope.merchant, scope.batch)
    le = ledger_totals(ledger, scope, truncate=False)
    keys = (s.join(le.withColumnRenamed("amount", "_ledger"), ["order_ref", "txn_date"])
            .where(F.col("amount").isNotNull() & F.col("_ledger").isNotNull()
                   & (F.col("amount") != F.col("_ledger")))
            .select("order_ref"))
    untagged_lines = (untagged(ledger, scope.holding_accounts)
                      .where(F.col("tran_date").isNotNull())
                      .join(keys.distinct(), "order_ref", "left_semi"))
    postings = posting_rows(untagged_lines, scope.measure)
    how = "left_semi" if dedupe else "inner"
    return postings.join(keys, "order_ref", how) \
        .select(*POSTING_KEYS, "amount").orderBy(*_posting_order())


def unbatched_postings(settlements: DataFrame, ledger: DataFrame, scope: Scope) -> DataFrame:
    """Unbatched posting rows of the merchant that sit on a match key of the batch."""
    keys = _batch_rows(settlements, scope).select("order_ref", "txn_date")
    lines = unbatched(ledger, scope).join(
        keys.withColumnRenamed("txn_date", "tran_date"), ["order_ref", "tran_date"], "left_semi")
    return posting_rows(lines, scope.measure).select(*POSTING_KEYS, "amount") \
        .orderBy(*_posting_order())


def untagged_lines_for_orders(settlements: DataFrame, ledger: DataFrame, scope: Scope) -> DataFrame:
    """Raw untagged ledger lines, all columns, of any order in the batch."""
    orders = _batch_rows(settlements, scope).select("order_ref")
    return untagged(ledger, scope.holding_accounts).join(orders, "order_ref", "left_semi") \
        .select(*ledger.columns)
