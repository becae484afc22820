"""Cohort KPIs and wide matrices over the MOIC table.

All inputs here are cohort-sized.  The per-cohort KPIs (totals, peaks,
latest point, threshold crossings) come from one grouped aggregate over the
curve rather than a chain of joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.curves import MOB

BREAKEVEN = 1.0
TARGET = 1.3
SEASONING_MONTHS = 12


def curve_kpis(moic: DataFrame, breakeven: float = BREAKEVEN, target: float = TARGET) -> DataFrame:
    """Per cohort on the curve: totals, peaks, latest point and first crossings.

    Crossings are inclusive and compared unrounded; null if never reached.
    """
    cum = F.col("cumulative_moic")
    return moic.groupBy("cohort").agg(
        F.sum("period_collections").alias("total_collected"),
        F.max(MOB).alias("max_months_on_book"),
        F.max("cumulative_moic").alias("max_cumulative_moic"),
        F.max("net_moic").alias("max_net_moic"),
        F.avg("payment_moic").alias("avg_payment_moic"),
        F.max(MOB).alias("latest_mob"),
        F.max_by("cumulative_moic", MOB).alias("latest_cumulative_moic"),
        F.max_by("payment_moic", MOB).alias("latest_payment_moic"),
        F.min(F.when(cum >= breakeven, F.col(MOB))).alias("months_to_breakeven"),
        F.min(F.when(cum >= target, F.col(MOB))).alias("months_to_target_1_3x"),
    )


SUMMARY_COLUMNS = [
    "cohort",
    "asset_count",
    "cohort_total_advance",
    "total_collected",
    "max_months_on_book",
    "max_cumulative_moic",
    "max_net_moic",
    "avg_payment_moic",
]


def cohort_summary(moic: DataFrame, capital: DataFrame) -> DataFrame:
    """One KPI row per cohort of the capital table; cohorts never paid keep null KPIs."""
    return capital.join(curve_kpis(moic), "cohort", "left").select(*SUMMARY_COLUMNS)


def moic_matrix(moic: DataFrame, value: str, max_mob: int = 24) -> DataFrame:
    """Wide cohort x age matrix of ``value``, one column ``mob_k`` per age 0..max_mob.

    The ages are passed to ``pivot`` explicitly, so the schema is fixed and
    Spark needs no extra pass to discover them.
    """
    ages = list(range(max_mob + 1))
    wide = moic.groupBy("cohort").pivot(MOB, ages).agg(F.max(value))
    return wide.select("cohort", *[F.col(str(k)).cast("double").alias(f"mob_{k}") for k in ages])


def latest_position(moic: DataFrame) -> DataFrame:
    """Each cohort's last curve point: age, cumulative and payment MOIC there."""
    return curve_kpis(moic).select(
        "cohort", "latest_mob", "latest_cumulative_moic", "latest_payment_moic"
    )


def threshold_crossings(moic: DataFrame, breakeven: float = BREAKEVEN, target: float = TARGET) -> DataFrame:
    """First age at which cumulative MOIC reaches breakeven and the target."""
    return curve_kpis(moic, breakeven, target).select(
        "cohort", "months_to_breakeven", "months_to_target_1_3x"
    )
