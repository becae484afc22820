"""Servicing status: current status per loan and the cohort views built on it.

The status history is loan-sized (about two rows per loan).  Reducing it to
one row per loan is a grouped ``max`` over an ordering struct, which Spark
combines partially on the map side.  Every join here is between loan-sized
(or smaller) aggregates keyed by ``asset_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import normalise_status
from cohortlens.operators.curves import null_safe_join

MISSING_STATUS = "missing"


def latest_asset_status(status: DataFrame) -> DataFrame:
    """Each loan's current status with normalised text and its number of changes.

    The chosen row has the latest ``status_at``, then the latest
    ``recorded_at``, then the greatest normalised status (null lowest).
    ``status_changes`` counts distinct ``(status_at, status)`` pairs, so exact
    repeats change nothing.
    """
    norm = status.select(
        "asset_id", "status_at", "recorded_at", normalise_status("status").alias("status")
    )
    best = F.max(F.struct("status_at", "recorded_at", "status")).alias("best")
    per_asset = norm.groupBy("asset_id").agg(
        best, F.count_distinct(F.struct("status_at", "status")).alias("status_changes")
    )
    return per_asset.select(
        "asset_id",
        F.col("best.status").alias("status"),
        F.col("best.status_at").alias("status_at"),
        F.col("best.recorded_at").alias("recorded_at"),
        "status_changes",
    )


def assets_with_status(register: DataFrame, latest: DataFrame) -> DataFrame:
    """Register assets with their current status, ``'missing'`` when never recorded."""
    known = latest.select("asset_id", "status", F.lit(True).alias("_known"))
    joined = register.join(known, "asset_id", "left")
    status = F.when(F.col("_known").isNull(), F.lit(MISSING_STATUS)).otherwise(F.col("status"))
    return joined.withColumn("status", status).drop("_known")


def status_mix_by_cohort(assets: DataFrame) -> DataFrame:
    """Assets and advance per cohort and current status."""
    return assets.groupBy("cohort", "status").agg(
        F.count(F.lit(1)).alias("assets"),
        F.sum("total_advance").cast("double").alias("advance"),
    )


def writeoff_rate_by_cohort(assets: DataFrame) -> DataFrame:
    """Share of loans written off and the advance lost (written off or repossessed)."""
    status = F.col("status")
    lost = status.isin("written_off", "repossessed")
    return assets.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("assets"),
        F.count_if(status == "written_off").alias("written_off"),
        F.count_if(status == "repossessed").alias("repossessed"),
        F.coalesce(F.sum(F.when(lost, F.col("total_advance"))), F.lit(0)).cast("double").alias("loss_advance"),
    ).select(
        "cohort", "assets", "written_off", "repossessed",
        (F.col("written_off") / F.col("assets")).alias("writeoff_rate"),
        "loss_advance",
    )


def asset_collections(cleaned: DataFrame) -> DataFrame:
    """Per asset: positive collections, paid rows and last paid age.

    A partial aggregate, so a pooled account with a large share of the ledger
    is combined map-side before the shuffle.
    """
    amt = F.col("payment_amount")
    paid = amt > 0
    return cleaned.where(F.col("asset_id").isNotNull()).groupBy("asset_id").agg(
        F.coalesce(F.sum(F.when(paid, amt)), F.lit(0)).alias("collected"),
        F.count_if(paid).alias("paid_rows"),
        F.max(F.when(paid, F.col("months_on_book"))).alias("last_paid_mob"),
    )


def collections_by_status(assets: DataFrame, collections: DataFrame) -> DataFrame:
    """Advance, collections and MOIC to date per current status."""
    joined = assets.join(collections.select("asset_id", "collected"), "asset_id", "left")
    agg = joined.groupBy("status").agg(
        F.count(F.lit(1)).alias("assets"),
        F.sum("total_advance").cast("double").alias("advance"),
        F.coalesce(F.sum("collected"), F.lit(0)).cast("double").alias("collected"),
    )
    return agg.select(
        "status", "assets", "advance", "collected",
        F.try_divide(F.col("collected"), F.col("advance")).alias("moic_to_date"),
    )


def ledger_status_reconciliation(ledger_ids: DataFrame, status_ids: DataFrame) -> DataFrame:
    """How many loan ids appear in both systems, only in the ledger, only in servicing."""
    left = ledger_ids.select("asset_id").distinct().withColumn("in_ledger", F.lit(True))
    right = status_ids.select("asset_id").distinct().withColumn("in_status", F.lit(True))
    both = left.join(right, "asset_id", "full")
    in_l = F.coalesce(F.col("in_ledger"), F.lit(False))
    in_s = F.coalesce(F.col("in_status"), F.lit(False))
    counts = both.agg(
        F.count_if(in_l & in_s).alias("both"),
        F.count_if(in_l & ~in_s).alias("ledger_only"),
        F.count_if(~in_l & in_s).alias("status_only"),
    )
    return counts.select(
        F.expr("stack(3, 'both', both, 'ledger_only', ledger_only, 'status_only', status_only) "
               "as (category, assets)")
    ).select("category", F.col("assets").cast("bigint"))


def latest_attribute(status: DataFrame, column: str) -> DataFrame:
    """Per loan, ``column`` from its latest row where it is not null.

    Latest means greatest ``status_at``, then ``recorded_at``, then value.
    """
    rows = status.where(F.col(column).isNotNull())
    best = F.max(F.struct("status_at", "recorded_at", F.col(column).alias("v"))).alias("best")
    return rows.groupBy("asset_id").agg(best).select("asset_id", F.col("best.v").alias(column))


def product_cohort_summary(register: DataFrame, cleaned: DataFrame, status: DataFrame) -> DataFrame:
    """Assets, advance, collections and MOIC by device tier, plan and cohort.

    Product and plan come from the servicing history; collections follow each
    paid row's own cohort and its asset's product and plan (null for rows
    without an asset id).
    """
    attrs = latest_attribute(status, "product").join(latest_attribute(status, "plan"), "asset_id", "full")
    assets = register.select("asset_id", "cohort", "total_advance").join(attrs, "asset_id", "left")
    capital = assets.groupBy("product", "plan", "cohort").agg(
        F.count(F.lit(1)).alias("asset_count"), F.sum("total_advance").alias("advance")
    )
    paid = cleaned.where(F.col("payment_amount") > 0)
    per_asset_cohort = paid.groupBy("asset_id", "cohort").agg(F.sum("payment_amount").alias("collected"))
    with_attrs = per_asset_cohort.join(
        assets.select("asset_id", "product", "plan"), "asset_id", "left"
    )
    collected = with_attrs.groupBy("product", "plan", "cohort").agg(F.sum("collected").alias("collected"))
    out = null_safe_join(capital, collected, ["product", "plan", "cohort"], "full")
    return out.select(
        "product", "plan", "cohort",
        F.coalesce("asset_count", F.lit(0)).cast("bigint").alias("asset_count"),
        F.coalesce("advance", F.lit(0)).cast("double").alias("advance"),
        F.coalesce("collected", F.lit(0)).cast("double").alias("collected"),
        F.try_divide(F.coalesce("collected", F.lit(0)).cast("double"), F.col("advance").cast("double"))
        .alias("moic_to_date"),
    )
