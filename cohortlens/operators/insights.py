"""Executive insights and portfolio metrics.

Both read one cohort-level frame: the capital table joined with the curve
KPIs, plus each cohort's shares of all collections and advances.  Shares and
ranks use windows without a partition key; that is safe only because the
frame has one row per cohort (origination months), whose number is bounded
by the portfolio's age, not by its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.summaries import (
    BREAKEVEN,
    SEASONING_MONTHS,
    TARGET,
    curve_kpis,
)

STATUS_BEYOND = "Beyond target"
STATUS_RECOVERED = "Recovered"
STATUS_BELOW = "Below breakeven"


def cohort_insights(moic: DataFrame, capital: DataFrame, breakeven: float = BREAKEVEN,
                    target: float = TARGET, seasoning: int = SEASONING_MONTHS) -> DataFrame:
    """Capital, curve KPIs, status, seasoning, shares and rank per cohort."""
    base = capital.join(curve_kpis(moic, breakeven, target), "cohort", "left")
    everything = Window.partitionBy()
    latest = F.col("latest_cumulative_moic")
    shares = base.select(
        "*",
        (F.try_divide(F.col("total_collected"), F.sum("total_collected").over(everything)) * 100)
        .alias("collection_share_pct"),
        (F.try_divide(F.col("cohort_total_advance"), F.sum("cohort_total_advance").over(everything)) * 100)
        .alias("advance_share_pct"),
        F.when(latest >= target, F.lit(STATUS_BEYOND))
        .when(latest >= breakeven, F.lit(STATUS_RECOVERED))
        .otherwise(F.lit(STATUS_BELOW)).alias("recovery_status"),
        F.coalesce(F.col("latest_mob") >= seasoning, F.lit(False)).alias("seasoned_12m"),
    )
    order = Window.orderBy(
        F.desc_nulls_last("latest_cumulative_moic"),
        F.desc_nulls_last("collection_share_pct"),
        F.asc("cohort"),
    )
    return shares.withColumn("insight_rank", F.row_number().over(order))


INSIGHT_COLUMNS = [
    "cohort",
    "recovery_status",
    "seasoned_12m",
    "latest_mob",
    "latest_cumulative_moic",
    "months_to_breakeven",
    "months_to_target_1_3x",
    "collection_share_pct",
    "advance_share_pct",
    "max_cumulative_moic",
    "insight_rank",
]


def executive_insights(insights: DataFrame) -> DataFrame:
    return insights.select(*INSIGHT_COLUMNS)


# Portfolio metric names and units, in report order.
METRIC_RECOVERY_RATE = "Portfolio Recovery Rate"
METRIC_RECOVERED_SHARE = "Recovered Cohort Share"
METRIC_TOP3_SHARE = "Top-3 Cohort Share"
METRIC_SEASONED = "Seasoned Cohorts (12M+)"
METRIC_ABOVE_1 = "Cohorts Above 1.0x"
METRIC_ABOVE_13 = "Cohorts Above 1.3x"
UNIT_X = "x"
UNIT_SHARE = "% of collections"
UNIT_COHORTS = "cohorts"


def portfolio_summary(insights: DataFrame, top_n: int = 3, breakeven: float = BREAKEVEN,
                      target: float = TARGET) -> DataFrame:
    """Six metrics as ``(metric, value, unit)`` rows from the cohort frame."""
    latest = F.col("latest_cumulative_moic")
    share = F.col("collection_share_pct")
    zero = F.lit(0.0)
    one_row = insights.agg(
        F.bround(
            F.try_divide(F.coalesce(F.sum("total_collected"), zero), F.sum("cohort_total_advance")), 4
        ).alias("recovery_rate"),
        F.bround(F.coalesce(F.sum(F.when(latest >= breakeven, share)), zero), 2).alias("recovered_share"),
        F.bround(F.coalesce(F.sum(F.when(F.col("insight_rank") <= top_n, share)), zero), 2).alias("top_share"),
        F.count_if(F.col("seasoned_12m")).cast("double").alias("seasoned"),
        F.count_if(latest >= breakeven).cast("double").alias("above_1"),
        F.count_if(latest >= target).cast("double").alias("above_13"),
    )
    return one_row.select(
        F.expr(
            "stack(6, "
            f"'{METRIC_RECOVERY_RATE}', recovery_rate, '{UNIT_X}', "
            f"'{METRIC_RECOVERED_SHARE}', recovered_share, '{UNIT_SHARE}', "
            f"'{METRIC_TOP3_SHARE}', top_share, '{UNIT_SHARE}', "
            f"'{METRIC_SEASONED}', seasoned, '{UNIT_COHORTS}', "
            f"'{METRIC_ABOVE_1}', above_1, '{UNIT_COHORTS}', "
            f"'{METRIC_ABOVE_13}', above_13, '{UNIT_COHORTS}'"
            ") as (metric, value, unit)"
        )
    ).select("metric", F.col("value").cast("double").alias("value"), "unit")
