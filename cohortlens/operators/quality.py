"""Data-quality and coverage profiles of the ledger.

Each profile is one grouped aggregate over raw, deduplicated, cleaned or
excluded rows, so all of them run as map-side combined aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import cohort_label, parse_date, parse_money
from cohortlens.functions.dates import month_label
from cohortlens.functions.money import has_leading_dash

MOB = "months_on_book"


def orphan_payments(cleaned: DataFrame) -> DataFrame:
    """Collections without an asset id per cohort, and their share of the cohort's."""
    amt = F.col("payment_amount")
    paid = amt > 0
    orphan = paid & F.col("asset_id").isNull()
    agg = cleaned.groupBy("cohort").agg(
        F.count_if(orphan).alias("payment_rows"),
        F.sum(F.when(orphan, amt)).cast("double").alias("amount"),
        F.sum(F.when(paid, amt)).cast("double").alias("cohort_paid"),
    )
    return agg.where(F.col("payment_rows") > 0).select(
        "cohort", "payment_rows", "amount",
        (F.try_divide(F.col("amount"), F.col("cohort_paid")) * 100).alias("share_pct"),
    )


def cohort_coverage_gaps(capital: DataFrame, cells: DataFrame) -> DataFrame:
    """Cohorts with assets but no positive payment, or payments but no assets."""
    paid = cells.groupBy("cohort").agg(F.sum("period_collections").alias("collected"))
    both = capital.withColumn("_cap", F.lit(True)).join(paid.withColumn("_paid", F.lit(True)), "cohort", "full")
    has_cap = F.col("_cap").isNotNull()
    has_paid = F.col("_paid").isNotNull()
    return both.where(has_cap != has_paid).select(
        "cohort",
        F.when(has_cap, F.lit("no_payments")).otherwise(F.lit("no_assets")).alias("gap"),
        "asset_count",
        "cohort_total_advance",
        F.col("collected").cast("double").alias("collected"),
    )


def mob_row_profile(cleaned: DataFrame) -> DataFrame:
    """Rows, paid and unpaid rows and amount collected per month on book."""
    amt = F.col("payment_amount")
    return cleaned.groupBy(MOB).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(amt > 0).alias("paid_rows"),
        F.count_if(amt == 0).alias("unpaid_rows"),
        F.sum(amt).cast("double").alias("amount"),
    )


def unpaid_slot_rates(cleaned: DataFrame) -> DataFrame:
    """Share of installment slots left unpaid per cohort and month on book."""
    agg = cleaned.groupBy("cohort", MOB).agg(
        F.count(F.lit(1)).alias("slots"), F.count_if(F.col("payment_amount") == 0).alias("unpaid")
    )
    return agg.withColumn("unpaid_share", F.col("unpaid") / F.col("slots"))


def signed_payment_rows(raw: DataFrame) -> DataFrame:
    """Collections written with a minus sign (counted as positive) per cohort."""
    amount = parse_money("payment_amount")
    rows = raw.where(has_leading_dash("payment_amount") & (amount > 0)).select(
        cohort_label(parse_date("origination_date")).alias("cohort"), amount.alias("amount")
    )
    return rows.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("amount").cast("double").alias("amount")
    )


def duplicate_receipts(distinct: DataFrame) -> DataFrame:
    """Receipt numbers found on two or more distinct parsed rows."""
    agg = distinct.where(F.col("receipt_no").isNotNull()).groupBy("receipt_no").agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("asset_id").alias("assets"),
        F.count_distinct("payment_amount").alias("amounts"),
    )
    return agg.where(F.col("distinct_rows") >= 2)


def excluded_by_cohort(excluded: DataFrame) -> DataFrame:
    """Quarantined rows and their amounts by origination cohort and reason."""
    rows = excluded.select(
        cohort_label("origination_date").alias("cohort"), "exclusion_reason", "payment_amount"
    )
    return rows.groupBy("cohort", "exclusion_reason").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum("payment_amount"), F.lit(0)).cast("double").alias("amount"),
    )


def monthly_cash_collections(cleaned: DataFrame) -> DataFrame:
    """Collections by calendar month of payment across all cohorts."""
    paid = cleaned.where(F.col("payment_amount") > 0)
    return paid.groupBy(month_label("payment_date").alias("payment_month")).agg(
        F.sum("payment_amount").cast("double").alias("collections"),
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("asset_id").alias("paying_assets"),
        F.count_distinct("cohort").alias("cohorts"),
    )
