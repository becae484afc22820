"""Branch views: curves per selling branch, a league table and zone/channel recovery.

Assets belong to the branch of their first cleaned row (the same row the
asset register picks); collections belong to each paid row's own branch.
Both sides are aggregated to branch x cohort before meeting the branch table,
which is a small dimension, so no join ever touches ledger-sized data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators import curves
from cohortlens.operators.curves import null_safe_join


def moic_by_branch(cleaned: DataFrame, register: DataFrame) -> DataFrame:
    """Vintage curves per (branch_id, cohort); a null branch is a group of its own."""
    return curves.moic_table(cleaned, register, keys=["branch_id"])


def branch_league_table(branches: DataFrame, cleaned: DataFrame, register: DataFrame) -> DataFrame:
    """Branches ranked by recovery rate: collections over the advances they sold."""
    sold = register.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("assets"), F.sum("total_advance").alias("advance")
    )
    collected = curves.paid_rows(cleaned).groupBy("branch_id").agg(
        F.sum("payment_amount").alias("collected")
    )
    table = (
        branches.select("branch_id", "branch_name", "zone")
        .join(sold, "branch_id", "left")
        .join(collected, "branch_id", "left")
        .select(
            "branch_id", "branch_name", "zone",
            F.coalesce("assets", F.lit(0)).cast("bigint").alias("assets"),
            F.col("advance").cast("double").alias("advance"),
            F.coalesce("collected", F.lit(0)).cast("double").alias("collected"),
        )
        .withColumn("recovery_rate", F.try_divide(F.col("collected"), F.col("advance")))
    )
    # One row per branch (a small, fixed dimension): a global ordering window is fine.
    order = Window.orderBy(F.desc_nulls_last("recovery_rate"), F.asc("branch_id"))
    return table.withColumn("league_rank", F.row_number().over(order))


def zone_channel_summary(branches: DataFrame, cleaned: DataFrame, register: DataFrame) -> DataFrame:
    """Assets, advance, collections and MOIC by sales zone, channel and cohort."""
    dims = branches.select("branch_id", "zone", "channel")
    sold = register.groupBy("branch_id", "cohort").agg(
        F.count(F.lit(1)).alias("asset_count"), F.sum("total_advance").alias("advance")
    ).join(dims, "branch_id", "left").groupBy("zone", "channel", "cohort").agg(
        F.sum("asset_count").alias("asset_count"), F.sum("advance").alias("advance")
    )
    collected = curves.paid_rows(cleaned).groupBy("branch_id", "cohort").agg(
        F.sum("payment_amount").alias("collected")
    ).join(dims, "branch_id", "left").groupBy("zone", "channel", "cohort").agg(
        F.sum("collected").alias("collected")
    )
    out = null_safe_join(sold, collected, ["zone", "channel", "cohort"], "full")
    advance = F.coalesce("advance", F.lit(0)).cast("double")
    return out.select(
        "zone", "channel", "cohort",
        F.coalesce("asset_count", F.lit(0)).cast("bigint").alias("asset_count"),
        advance.alias("advance"),
        F.coalesce("collected", F.lit(0)).cast("double").alias("collected"),
        F.try_divide(F.coalesce("collected", F.lit(0)).cast("double"), advance).alias("moic_to_date"),
    )


# Loan size bands by advance: (label, lower bound inclusive, upper bound exclusive).
ADVANCE_BANDS = [
    ("under_10k", None, 10000),
    ("10k_20k", 10000, 20000),
    ("20k_50k", 20000, 50000),
    ("50k_plus", 50000, None),
]


def advance_band(col: str = "total_advance"):
    c = F.col(col)
    expr = None
    for label, lo, hi in ADVANCE_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (c >= lo)
        if hi is not None:
            cond = cond & (c < hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def advance_band_curves(cleaned: DataFrame, register: DataFrame) -> DataFrame:
    """Vintage curves per loan size band (numerator rows by their own advance)."""
    rows = cleaned.withColumn("advance_band", advance_band())
    reg = register.withColumn("advance_band", advance_band())
    return curves.moic_table(rows, reg, keys=["advance_band"])
