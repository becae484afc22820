"""Vintage MOIC curves.

The numerator and the denominator come from the cleaned ledger by two
aggregations that both run partially on the map side:

* the asset register keeps, per asset, its first cleaned row (ordered by
  origination date, payment date, advance) - a ``min`` over a struct, so a
  pooled account holding a third of the ledger collapses to one row per map
  partition before the shuffle instead of landing whole in one task;
* period collections sum positive payments per cohort and month on book.

Everything after those two aggregates is cohort-sized (at most
``max_mob + 1`` rows per cohort and group), so the gap-filling spine, the
joins and the running-sum window are cheap however large the ledger is.

All functions take optional ``keys``: extra grouping columns (a branch, an
advance band, a snapshot month) that split the curves into independent
families.  Key columns compare null-safe, so a null key is a group of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import cohort_label

MOB = "months_on_book"


def null_safe_join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``on`` treating nulls as equal; keeps the left's key columns."""
    r = right.select(*[F.col(c).alias(f"__r_{c}") if c in on else F.col(c) for c in right.columns])
    cond = [left[c].eqNullSafe(r[f"__r_{c}"]) for c in on]
    joined = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return joined
    if how in ("full", "full_outer", "outer"):
        keys = [F.coalesce(left[c], r[f"__r_{c}"]).alias(c) for c in on]
        rest = [c for c in left.columns if c not in on] + [c for c in right.columns if c not in on]
        return joined.select(*keys, *rest)
    return joined.drop(*[f"__r_{c}" for c in on])


def first_row_struct(*extra: str) -> Column:
    """The ordering struct that picks an asset's first row."""
    return F.struct(
        F.col("origination_date").alias("origination_date"),
        F.col("payment_date").alias("payment_date"),
        F.col("total_advance").alias("total_advance"),
        *[F.col(c).alias(c) for c in extra],
    )


def asset_register(cleaned: DataFrame, carry: Sequence[str] = ("total_emi", "branch_id")) -> DataFrame:
    """One row per non-null asset id: cohort and advance of its first cleaned row.

    ``carry`` names further columns taken from the same first row (they also
    break ties among rows equal on the three ordering columns).
    """
    first = F.min(first_row_struct(*carry)).alias("first")
    per_asset = cleaned.where(F.col("asset_id").isNotNull()).groupBy("asset_id").agg(first)
    return per_asset.select(
        "asset_id",
        cohort_label("first.origination_date").alias("cohort"),
        F.col("first.total_advance").alias("total_advance"),
        *[F.col(f"first.{c}").alias(c) for c in carry],
        F.col("first.origination_date").alias("first_origination_date"),
        F.col("first.payment_date").alias("first_payment_date"),
    )


def cohort_capital(register: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Assets and total advance per cohort (and keys): the MOIC denominator."""
    return register.groupBy(*keys, "cohort").agg(
        F.count(F.lit(1)).alias("asset_count"),
        F.sum("total_advance").alias("cohort_total_advance_dec"),
    ).select(
        *keys, "cohort", "asset_count",
        F.col("cohort_total_advance_dec").cast("double").alias("cohort_total_advance"),
    )


def paid_rows(cleaned: DataFrame) -> DataFrame:
    """Real collections only: zero (or filled) payments count nowhere."""
    return cleaned.where(F.col("payment_amount") > 0)


def period_collections(cleaned: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Positive collections per cohort and month on book, each row in its own cohort."""
    return paid_rows(cleaned).groupBy(*keys, "cohort", MOB).agg(
        F.sum("payment_amount").cast("double").alias("period_collections")
    )


def dense_collections(cells: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Zero-fill each series between its first and last paid age only.

    ``is_gap`` marks the filled ages.  The spine is generated per cohort from
    its own bounds, so trailing unpaid slots never extend a curve.

    One grouping of the cells gives each series its bounds and its paid ages
    together, so the cells are read once (a separate bounds aggregate joined
    back to the cells would read them twice, and with them everything the
    cells are computed from).  A series holds at most one entry per month on
    book, and ages are bounded by the cleaning rules, so the gathered map is
    small.  Grouping keeps null keys as a group of their own.
    """
    group = [*keys, "cohort"]
    series = cells.groupBy(*group).agg(
        F.min(MOB).alias("lo"),
        F.max(MOB).alias("hi"),
        F.map_from_entries(F.collect_list(F.struct(MOB, "period_collections"))).alias("paid"),
    )
    spine = series.select(*group, "paid", F.explode(F.sequence("lo", "hi")).alias(MOB))
    amount = F.element_at("paid", F.col(MOB))
    return spine.select(
        *group,
        MOB,
        F.coalesce(amount, F.lit(0.0)).alias("period_collections"),
        amount.isNull().alias("is_gap"),
    )


def curve_metrics(dense: DataFrame, capital: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Attach the cohort's advance and compute running collections and MOICs."""
    group = [*keys, "cohort"]
    joined = null_safe_join(dense, capital.select(*group, "cohort_total_advance"), group, "left")
    running = Window.partitionBy(*group).orderBy(MOB).rowsBetween(Window.unboundedPreceding, 0)
    adv = F.col("cohort_total_advance")
    cum = F.sum("period_collections").over(running)
    with_cum = joined.select(
        *group, MOB, "period_collections", "cohort_total_advance",
        F.try_divide(F.col("period_collections"), adv).alias("payment_moic"),
        cum.alias("cumulative_collections"),
    )
    return with_cum.select(
        *group, MOB, "period_collections", "cohort_total_advance", "payment_moic",
        "cumulative_collections",
        F.try_divide(F.col("cumulative_collections"), adv).alias("cumulative_moic"),
    ).withColumn("net_moic", F.col("cumulative_moic") - F.lit(1.0))


MOIC_COLUMNS = [
    "cohort",
    MOB,
    "period_collections",
    "cohort_total_advance",
    "payment_moic",
    "cumulative_collections",
    "cumulative_moic",
    "net_moic",
]


def moic_table(cleaned: DataFrame, register: DataFrame | None = None,
               keys: Sequence[str] = (), register_keys: Sequence[str] | None = None) -> DataFrame:
    """Gap-free vintage curves per cohort (and keys) and month on book.

    ``register`` defaults to the asset register of ``cleaned``.  The
    numerator groups each paid row by its own keys; the denominator groups
    each asset by ``register_keys`` columns of the register (by default the
    same names as ``keys``).
    """
    reg = register if register is not None else asset_register(cleaned)
    rkeys = list(register_keys) if register_keys is not None else list(keys)
    capital = cohort_capital(reg.select(*rkeys, "cohort", "total_advance"), rkeys)
    if rkeys != list(keys):
        capital = capital.select(*[F.col(r).alias(k) for r, k in zip(rkeys, keys)],
                                 "cohort", "asset_count", "cohort_total_advance")
    dense = dense_collections(period_collections(cleaned, keys), keys)
    return curve_metrics(dense, capital, keys).select(*keys, *MOIC_COLUMNS)
