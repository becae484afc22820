"""Per-asset repayment views: MOIC, threshold timing, conflicts, delinquency, efficiency.

Every per-asset figure is a grouped aggregate keyed by ``asset_id`` that Spark
combines on the map side, so a pooled account holding a large share of the
ledger never lands whole in one task.  Where an order inside an asset matters
(running totals, unpaid streaks) the rows are first reduced to one per asset
and age or per asset and date, which bounds each window partition by the
calendar, not by the ledger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.servicing import asset_collections

MOB = "months_on_book"


def asset_moic(register: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Per asset: collections, multiple of advance, share of installments paid."""
    coll = asset_collections(cleaned)
    joined = register.select("asset_id", "cohort", "total_advance", "total_emi").join(coll, "asset_id", "left")
    adv = F.col("total_advance").cast("double")
    emi = F.col("total_emi").cast("double")
    collected = F.coalesce(F.col("collected"), F.lit(0)).cast("double")
    return joined.select(
        "asset_id", "cohort",
        adv.alias("total_advance"),
        emi.alias("total_emi"),
        collected.alias("collected"),
        F.coalesce("paid_rows", F.lit(0)).cast("bigint").alias("paid_rows"),
        F.col("last_paid_mob").cast("int").alias("last_paid_mob"),
        F.try_divide(collected, adv).alias("asset_moic"),
        F.when(emi != 0, F.try_divide(collected, emi)).alias("emi_paid_share"),
    )


def asset_threshold_crossings(register: DataFrame, cleaned: DataFrame,
                              breakeven: str = "1.0", target: str = "1.3") -> DataFrame:
    """First age at which an asset's own running collections reach its advance (and 1.3x).

    The factors are decimal text, so a sum of exactly 1.3 times the advance counts.
    """
    factor = lambda x: F.lit(x).cast("decimal(6,4)")
    per_age = cleaned.where(F.col("asset_id").isNotNull() & (F.col("payment_amount") > 0)).groupBy(
        "asset_id", MOB
    ).agg(F.sum("payment_amount").alias("amount"))
    running = Window.partitionBy("asset_id").orderBy(MOB).rowsBetween(Window.unboundedPreceding, 0)
    curve = per_age.select("asset_id", MOB, F.sum("amount").over(running).alias("running"))
    adv = register.select("asset_id", "cohort", "total_advance")
    joined = curve.join(adv, "asset_id")
    firsts = joined.groupBy("asset_id").agg(
        F.min(F.when(F.col("running") >= F.col("total_advance") * factor(breakeven), F.col(MOB))).alias("months_to_breakeven"),
        F.min(F.when(F.col("running") >= F.col("total_advance") * factor(target), F.col(MOB))).alias("months_to_target_1_3x"),
    )
    return adv.join(firsts, "asset_id", "left").select(
        "asset_id", "cohort",
        F.col("months_to_breakeven").cast("int"),
        F.col("months_to_target_1_3x").cast("int"),
    )


def asset_conflicts(cleaned: DataFrame, register: DataFrame) -> DataFrame:
    """Assets whose valid rows disagree on cohort or advance, with the values chosen."""
    stats = cleaned.where(F.col("asset_id").isNotNull()).groupBy("asset_id").agg(
        F.count_distinct("cohort").alias("cohorts"),
        F.count_distinct("total_advance").alias("advances"),
        F.count(F.lit(1)).alias("row_count"),
    ).where((F.col("cohorts") > 1) | (F.col("advances") > 1))
    first = register.select(
        "asset_id", F.col("cohort").alias("first_cohort"), F.col("total_advance").alias("first_advance")
    )
    return stats.join(first, "asset_id").select(
        "asset_id", "cohorts", "advances", "row_count", "first_cohort", "first_advance"
    )


EXTRACT_DATE = dt.date(2026, 6, 30)


def missed_slot_streaks(register: DataFrame, cleaned: DataFrame, extract_date: dt.date = EXTRACT_DATE) -> DataFrame:
    """Per asset: due dates up to the extract, unpaid ones, and the longest unpaid run.

    Rows are reduced to one per asset and calendar date first.  The running
    count of paid dates is constant inside an unpaid run, so it names the run.
    """
    cutoff = F.lit(extract_date + dt.timedelta(days=1)).cast("timestamp_ntz")
    rows = cleaned.where(F.col("asset_id").isNotNull() & (F.col("payment_date") < cutoff))
    dates = rows.groupBy("asset_id", F.to_date("payment_date").alias("due_date")).agg(
        F.max(F.col("payment_amount") > 0).alias("paid")
    )
    order = Window.partitionBy("asset_id").orderBy("due_date")
    paid_int = F.col("paid").cast("int")
    marked = dates.select(
        "asset_id", "paid",
        F.sum(paid_int).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("island"),
    )
    runs = marked.where(~F.col("paid")).groupBy("asset_id", "island").agg(F.count(F.lit(1)).alias("run"))
    longest = runs.groupBy("asset_id").agg(F.max("run").alias("longest_unpaid_run"))
    counts = dates.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("due_dates"), F.count_if(~F.col("paid")).alias("unpaid_dates")
    )
    return register.select("asset_id").join(counts, "asset_id", "left").join(longest, "asset_id", "left").select(
        "asset_id",
        F.coalesce("due_dates", F.lit(0)).cast("bigint").alias("due_dates"),
        F.coalesce("unpaid_dates", F.lit(0)).cast("bigint").alias("unpaid_dates"),
        F.coalesce("longest_unpaid_run", F.lit(0)).cast("bigint").alias("longest_unpaid_run"),
    )


def collection_efficiency(register: DataFrame, summary: DataFrame) -> DataFrame:
    """Per cohort: collections over the installments due (EMI totals of first rows)."""
    due = register.groupBy("cohort").agg(
        F.sum("total_emi").cast("double").alias("emi_due"),
        F.count_if(F.col("total_emi").isNull()).alias("assets_without_emi"),
    )
    out = due.join(summary.select("cohort", F.col("total_collected").alias("collected")), "cohort", "left")
    return out.select(
        "cohort", "emi_due", "assets_without_emi", "collected",
        F.when(F.col("emi_due") != 0, F.try_divide(F.col("collected"), F.col("emi_due"))).alias("efficiency"),
    )
