"""Chart-ready tables: curve series, heatmap grid, rankings and headline KPIs.

These replace rendered charts with the data behind them, so any front end
can draw them.  Inputs are the cohort-sized MOIC table and cohort frames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.curves import MOB

# Cohorts drawn by the selected-vintages chart by default.
DEFAULT_SLICE_COHORTS = ["2024-01", "2024-07", "2025-01"]


def _argmax_cohort(value: str):
    """Cohort holding the largest non-null ``value``; ties go to the earliest cohort."""
    v = F.col(value)
    return F.min_by(F.col("cohort"), F.when(v.isNotNull(), F.struct((-v).alias("neg"), F.col("cohort"))))


def curve_diagnostics(moic: DataFrame) -> DataFrame:
    """One row: cohorts, oldest age, peak cumulative MOIC and net MOIC range."""
    return moic.agg(
        F.count_distinct("cohort").alias("cohorts"),
        F.max(MOB).alias("max_months_on_book"),
        F.max("cumulative_moic").alias("max_cumulative_moic"),
        _argmax_cohort("cumulative_moic").alias("best_cohort"),
        F.min("net_moic").alias("min_net_moic"),
        F.max("net_moic").alias("max_net_moic"),
        _argmax_cohort("net_moic").alias("best_net_cohort"),
    )


def curve_series(moic: DataFrame) -> DataFrame:
    """Long series of cumulative and net MOIC with each cohort's chronological index."""
    cohorts = moic.select("cohort").distinct()
    # One row per cohort: a global ordering window over it stays tiny.
    indexed = cohorts.select("cohort", F.row_number().over(Window.orderBy("cohort")).alias("cohort_index"))
    return moic.join(indexed, "cohort").select(
        "cohort", MOB, "cumulative_moic", "net_moic", "cohort_index"
    )


def moic_heatmap(moic: DataFrame) -> DataFrame:
    """Every cohort x every observed age, null where the cohort has no value.

    The grid is built per cohort up to the highest age of any cohort and
    narrowed to the ages observed anywhere with a semi-join, so no cross join
    is needed.  The window runs over one row per cohort.
    """
    ages = moic.select(MOB).distinct()
    cohorts = moic.groupBy("cohort").agg(F.max(MOB).alias("last"))
    cohorts = cohorts.withColumn("oldest", F.max("last").over(Window.partitionBy()))
    grid = cohorts.select("cohort", F.explode(F.sequence(F.lit(0), F.col("oldest"))).alias(MOB))
    grid = grid.join(ages, MOB, "left_semi")
    return grid.join(moic.select("cohort", MOB, "cumulative_moic"), ["cohort", MOB], "left").select(
        "cohort", MOB, "cumulative_moic"
    )


def recovery_ranking(summary: DataFrame) -> DataFrame:
    """Cohorts ranked by peak cumulative MOIC (ascending, nulls last) for a bar chart."""
    peak = F.col("max_cumulative_moic")
    order = Window.orderBy(F.asc_nulls_last("max_cumulative_moic"), F.asc("cohort"))
    return summary.select(
        "cohort",
        "max_cumulative_moic",
        "total_collected",
        "cohort_total_advance",
        (F.col("total_collected") - F.col("cohort_total_advance")).alias("recovery_spread"),
        F.coalesce(peak >= 1.0, F.lit(False)).alias("recovered"),
        F.row_number().over(order).alias("ranking_position"),
    )


def dashboard_kpis(moic: DataFrame, insights: DataFrame) -> DataFrame:
    """One row of headline figures over the curve and the cohort frame.

    The cohorts on the curve and the cohorts with capital differ (a cohort may
    have payments but no assets, or assets but no payments), so both sides
    are brought together with a cohort-level full outer join before one
    aggregate computes every figure.
    """
    on_curve = moic.groupBy("cohort").agg(F.max(MOB).alias("curve_max_mob"))
    frame = insights.select(
        "cohort", "total_collected", "cohort_total_advance", "latest_cumulative_moic",
        "max_cumulative_moic", F.lit(True).alias("has_capital"),
    ).join(on_curve.withColumn("on_curve", F.lit(True)), "cohort", "full")
    has_capital = F.coalesce(F.col("has_capital"), F.lit(False))
    collected = F.when(has_capital, F.col("total_collected"))
    return frame.agg(
        F.count_if(F.coalesce(F.col("on_curve"), F.lit(False))).cast("bigint").alias("cohorts_on_curve"),
        F.try_divide(F.sum(collected), F.sum("cohort_total_advance")).alias("recovery_rate"),
        _argmax_cohort("latest_cumulative_moic").alias("best_cohort"),
        F.max("latest_cumulative_moic").alias("best_cohort_moic"),
        F.min_by(
            F.col("cohort"),
            F.when(collected.isNotNull(), F.struct((-collected).alias("neg"), F.col("cohort"))),
        ).alias("top_collector_cohort"),
        F.avg("max_cumulative_moic").alias("mean_peak_moic"),
        F.max("curve_max_mob").alias("peak_mob"),
    )


def cohort_curve_slice(moic: DataFrame, cohorts: Sequence[str] = tuple(DEFAULT_SLICE_COHORTS)) -> DataFrame:
    """Chosen cohorts' curves in age order with a 1-based step per cohort."""
    step = Window.partitionBy("cohort").orderBy(MOB)
    return moic.where(F.col("cohort").isin(*cohorts)).select(
        "cohort", MOB, "cumulative_moic", "net_moic", "payment_moic",
        F.row_number().over(step).alias("step"),
    )


PREVIEW_ORDER = ["asset_id", "payment_date", "origination_date", "payment_amount", "total_advance", "receipt_no"]


def ledger_preview(cleaned: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` cleaned rows in a fixed order, numbered from 1.

    ``orderBy().limit()`` plans as a top-k (each partition keeps its own
    best ``n`` before a single small merge), so this never sorts the ledger.
    """
    order = [F.asc_nulls_last(c) for c in PREVIEW_ORDER]
    top = cleaned.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"),
        "asset_id", "origination_date", "total_advance", "payment_date", "payment_amount",
        "receipt_no", MOB, "cohort",
    )
