"""Approximate and resampled estimates for very large portfolios.

Randomness is always derived from a hash of the asset id and a seed, never
from ``rand()``: a task re-run after a lost executor draws exactly the same
sample, so results survive failures and repeat across runs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest value of the 53-bit fraction used to turn a hash into a uniform number.
_FRACTION = float(1 << 53)


def uniform(seed: int, *cols: Column | str) -> Column:
    """A deterministic uniform number in [0, 1) from a hash of ``cols`` and ``seed``."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return (F.shiftrightunsigned(h, 11).cast("double")) / F.lit(_FRACTION)


def approx_assets_per_cohort(cleaned: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Distinct assets per cohort by HyperLogLog++ (about 1% standard error)."""
    return cleaned.groupBy("cohort").agg(
        F.approx_count_distinct("asset_id", relative_error).cast("double").alias("approx_assets")
    )


def asset_moic_quantiles(asset_moic: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of asset MOIC per cohort.

    ``percentile_approx`` returns values of the data with a rank error of at
    most ``n / accuracy``; it merges partial sketches, so no cohort is ever
    gathered in one place.
    """
    rows = asset_moic.where(F.col("asset_moic").isNotNull())
    agg = rows.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("assets"),
        F.percentile_approx("asset_moic", [0.1, 0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select(
        "cohort", "assets", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")
    )


def sampled_cohort_moic(asset_moic: DataFrame, rate: float = 0.1, big_share: float = 0.01,
                        seed: int = 17) -> DataFrame:
    """Cohort collections-to-advance ratio from a sample of assets.

    Assets holding more than ``big_share`` of their cohort's advance are
    always kept; others are kept with probability ``rate`` and weighted by
    its inverse (a Horvitz-Thompson ratio estimate).  Cohort totals are a
    cohort-sized aggregate joined back by cohort.
    """
    totals = asset_moic.groupBy("cohort").agg(F.sum("total_advance").alias("cohort_advance"))
    # One row per origination month: bounded by the portfolio's age, never by
    # its size, so broadcasting it is safe; joining by shuffle instead would
    # send every asset of a large cohort to one task.
    rows = asset_moic.join(F.broadcast(totals), "cohort")
    big = F.col("total_advance") > F.col("cohort_advance") * big_share
    keep = big | (uniform(seed, "asset_id") < rate)
    weight = F.when(big, F.lit(1.0)).otherwise(F.lit(1.0 / rate))
    kept = rows.where(keep).withColumn("w", weight)
    return kept.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("sampled_assets"),
        F.try_divide(F.sum(F.col("w") * F.col("collected")), F.sum(F.col("w") * F.col("total_advance")))
        .alias("estimated_moic"),
    )


def branch_heavy_hitters(cleaned: DataFrame, share: float = 0.05) -> DataFrame:
    """Branches taking at least ``share`` of paid rows, with their row counts.

    Branch ids are a small dimension, so one grouped count (combined on the
    map side) is exact and costs a single pass; the threshold needs the
    total, taken from the branch-sized result.
    """
    paid = cleaned.where((F.col("payment_amount") > 0) & F.col("branch_id").isNotNull())
    counts = paid.groupBy("branch_id").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.withColumn("n", total).where(F.col("rows") >= F.col("n") * share).select(
        "branch_id", F.col("rows").cast("double").alias("approx_rows")
    )


def _poisson_one(u: Column) -> Column:
    """Inverse-CDF draw from Poisson(1) for a uniform ``u``; larger draws are rarer than 2**-53."""
    expr = None
    cdf = 0.0
    for k in range(18):
        cdf += math.exp(-1.0) / math.factorial(k)
        expr = F.when(u < cdf, F.lit(k)) if expr is None else expr.when(u < cdf, F.lit(k))
    return expr.otherwise(F.lit(18))


def bootstrap_moic_interval(asset_moic: DataFrame, replicates: int = 200, level: float = 0.95,
                            seed: int = 29) -> DataFrame:
    """Percentile bootstrap interval of each cohort's collections-to-advance ratio.

    A Poisson bootstrap: each asset gets a Poisson(1) weight per replicate,
    drawn from a hash, so replicates are generated inside the scan and summed
    by a map-side combined aggregate to (cohort, replicate) - assets are
    never gathered per cohort and never shuffled as replicated rows.
    """
    reps = F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("replicate")
    rows = asset_moic.select("cohort", "asset_id", "collected", "total_advance", reps)
    w = _poisson_one(uniform(seed, "asset_id", "replicate"))
    per_rep = rows.withColumn("w", w).groupBy("cohort", "replicate").agg(
        F.try_divide(F.sum(F.col("w") * F.col("collected")), F.sum(F.col("w") * F.col("total_advance")))
        .alias("moic")
    )
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    bounds = per_rep.groupBy("cohort").agg(
        F.percentile("moic", F.array(F.lit(lo), F.lit(hi))).alias("b"),
        F.count("moic").alias("replicates"),
    )
    point = asset_moic.groupBy("cohort").agg(
        F.try_divide(F.sum("collected"), F.sum("total_advance")).alias("moic"),
        F.count(F.lit(1)).alias("assets"),
    )
    return point.join(bounds, "cohort").select(
        "cohort", "assets", "moic", F.col("b")[0].alias("lower"), F.col("b")[1].alias("upper"), "replicates"
    )
