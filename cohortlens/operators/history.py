"""Curves as they stood at past cut-off dates.

``as_of_moic_table`` filters the cleaned ledger to payments on or before a
date and rebuilds register, capital and curves from that subset.

``month_end_snapshot_history`` produces the same result for every month end
of a range without running the pipeline once per month:

* A payment's month is its cohort month plus its months on book, so a curve
  cell (cohort, age) belongs to every snapshot from that payment month on.
  Cells are cohort-sized; each is exploded over the snapshot months it
  belongs to.
* An asset's first row as of month M is the minimum, over its payment months
  up to M, of the per-month minimum ordering struct.  Per asset and payment
  month that minimum is a map-side combined aggregate; a running minimum per
  asset then yields the months where the asset's first row changes, and each
  change becomes a +1/-1 delta on its cohorts' capital.  Deltas are summed
  per (month, cohort) - a calendar-sized table - and accumulated over the
  snapshot months.

The work is one pass over the cleaned ledger plus calendar-sized tables, and
the asset-level window is bounded by the number of months an asset pays in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import cohort_label
from cohortlens.operators import curves

MOB = "months_on_book"


def as_of_moic_table(cleaned: DataFrame, as_of: dt.date) -> DataFrame:
    """The MOIC table rebuilt from cleaned rows paid (or due) on or before ``as_of``."""
    cutoff = F.lit(as_of + dt.timedelta(days=1)).cast("timestamp_ntz")
    subset = cleaned.where(F.col("payment_date") < cutoff)
    return curves.moic_table(subset)


def month_index(ts: Column) -> Column:
    """Months since year 0 of a timestamp's calendar month."""
    return F.year(ts) * 12 + F.month(ts) - 1


def _label(index: Column) -> Column:
    year = F.floor(index / 12).cast("int")
    month = (index - year * 12 + 1).cast("int")
    return F.format_string("%04d-%02d", year, month)


def month_end_snapshot_history(cleaned: DataFrame, first_month: str = "2023-07",
                               last_month: str = "2026-06") -> DataFrame:
    """The as-of MOIC table for every month end from ``first_month`` to ``last_month``."""
    fy, fm = (int(x) for x in first_month.split("-"))
    ly, lm = (int(x) for x in last_month.split("-"))
    lo, hi = fy * 12 + fm - 1, ly * 12 + lm - 1

    # Numerator: each cell joins every snapshot from its payment month on.
    cells = curves.period_collections(cleaned).withColumn(
        "pay_month", F.expr("(cast(substr(cohort, 1, 4) as int) * 12 + cast(substr(cohort, 6, 2) as int) - 1)")
        + F.col(MOB)
    )
    snap_cells = cells.where(F.col("pay_month") <= hi).select(
        F.explode(F.sequence(F.greatest(F.col("pay_month"), F.lit(lo)), F.lit(hi))).alias("snap"),
        "cohort", MOB, "period_collections",
    )

    # Denominator: per asset, the months where its first row changes.
    keyed = cleaned.where(F.col("asset_id").isNotNull()).select(
        "asset_id", month_index(F.col("payment_date")).alias("pay_month"),
        curves.first_row_struct("total_emi", "branch_id").alias("key"),
    )
    per_month = keyed.where(F.col("pay_month") <= hi).groupBy("asset_id", "pay_month").agg(
        F.min("key").alias("key")
    )
    order = Window.partitionBy("asset_id").orderBy("pay_month")
    running = per_month.select(
        "asset_id", "pay_month",
        F.min("key").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("first"),
    )
    changes = running.select(
        "asset_id", "pay_month", "first", F.lag("first").over(order).alias("prev")
    ).where(~F.col("first").eqNullSafe(F.col("prev")))
    plus = changes.select(
        "pay_month", cohort_label("first.origination_date").alias("cohort"),
        F.lit(1).alias("d_assets"), F.col("first.total_advance").alias("d_advance"),
    )
    minus = changes.where(F.col("prev").isNotNull()).select(
        "pay_month", cohort_label("prev.origination_date").alias("cohort"),
        F.lit(-1).alias("d_assets"), (-F.col("prev.total_advance")).alias("d_advance"),
    )
    deltas = plus.unionByName(minus).groupBy("pay_month", "cohort").agg(
        F.sum("d_assets").alias("d_assets"), F.sum("d_advance").alias("d_advance")
    )
    capital = deltas.select(
        F.explode(F.sequence(F.greatest(F.col("pay_month"), F.lit(lo)), F.lit(hi))).alias("snap"),
        "cohort", "d_assets", "d_advance",
    ).groupBy("snap", "cohort").agg(
        F.sum("d_assets").alias("asset_count"),
        F.sum("d_advance").cast("double").alias("cohort_total_advance"),
    ).where(F.col("asset_count") > 0)

    dense = curves.dense_collections(snap_cells, keys=["snap"])
    table = curves.curve_metrics(dense, capital, keys=["snap"])
    return table.select(
        _label(F.col("snap")).alias("as_of_month"),
        "cohort", MOB, "period_collections", "cohort_total_advance", "cumulative_moic",
    )
