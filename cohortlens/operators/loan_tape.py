"""The loan tape: one row per loan with all that investors and auditors ask for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.arrears import month_end_positions
from cohortlens.operators.servicing import MISSING_STATUS, assets_with_status, latest_asset_status, latest_attribute


def loan_tape(register: DataFrame, cleaned: DataFrame, terms: DataFrame, status: DataFrame, branches: DataFrame,
              month: int) -> DataFrame:
    """Loans of ``register`` with their state at the end of ``month``, a month number.

    ``incomplete`` marks loans whose zone, status or maturity isn't known.
    """
    paid = F.col("payment_amount") > 0
    facts = cleaned.where("asset_id is not null").groupBy("asset_id").agg(
        F.min("branch_id").alias("branch_id"), F.coalesce(F.sum(F.when(paid, F.col("payment_amount"))), F.lit(0)).alias("collected"),
        F.max(F.when(paid, F.to_date("payment_date"))).alias("last_paid_on"))
    maturity = F.date_add("signed_on", F.col("tenure_slots") * F.col("slot_days"))
    owed = month_end_positions(cleaned, terms, month, month).select("asset_id", "outstanding", "days_past_due")
    loans = (assets_with_status(register.select("asset_id", "cohort", "total_advance"), latest_asset_status(status))
             .join(facts, "asset_id", "left")
             .join(latest_attribute(status, "product"), "asset_id", "left")
             .join(terms.select("asset_id", maturity.alias("maturity")), "asset_id", "left")
             .join(owed, "asset_id", "left")
             .join(branches.select("branch_id", "zone", "channel"), "branch_id", "left"))
    advance, collected = F.col("total_advance").cast("double"), F.col("collected").cast("double")
    unknown = F.col("zone").isNull() | F.col("status").isNull() | (F.col("status") == MISSING_STATUS) | F.col("maturity").isNull()
    return loans.select(
        "asset_id", "cohort", advance.alias("total_advance"), "branch_id", "zone", "channel", "product", "status",
        collected.alias("collected"), F.try_divide(collected, advance).alias("asset_moic"), "last_paid_on", "maturity",
        F.col("outstanding").cast("double").alias("outstanding"), "days_past_due", unknown.alias("incomplete"))


def control_totals(tape: DataFrame) -> DataFrame:
    """Loans, advance and collections per cohort, to check a tape by."""
    return tape.groupBy("cohort").agg(F.count(F.lit(1)).alias("loans"), F.sum("total_advance").alias("total_advance"),
                                      F.sum("collected").alias("collected"))
