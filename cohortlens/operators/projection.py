"""Curve analytics: equal-age comparisons and chain-ladder projections.

Inputs are the cohort-sized MOIC table, so windows partitioned by age or by
cohort stay small however large the ledger is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MOB = "months_on_book"


def _with_moic(moic: DataFrame) -> DataFrame:
    return moic.where(F.col("cumulative_moic").isNotNull())


def cohort_rank_at_mob(moic: DataFrame) -> DataFrame:
    """Rank cohorts against each other at the same month on book."""
    rows = _with_moic(moic)
    order = Window.partitionBy(MOB).orderBy(F.desc("cumulative_moic"), F.asc("cohort"))
    everyone = Window.partitionBy(MOB)
    return rows.select(
        "cohort", MOB, "cumulative_moic",
        F.row_number().over(order).alias("rank_at_mob"),
        F.count(F.lit(1)).over(everyone).alias("cohorts_at_mob"),
    )


def cohort_vs_average_curve(moic: DataFrame) -> DataFrame:
    """Each cohort's cumulative MOIC against the unweighted mean cohort at that age."""
    rows = _with_moic(moic)
    avg = F.avg("cumulative_moic").over(Window.partitionBy(MOB))
    return rows.select("cohort", MOB, "cumulative_moic", avg.alias("average_moic")).withColumn(
        "gap", F.col("cumulative_moic") - F.col("average_moic")
    )


def development_factors(moic: DataFrame, max_mob: int = 24) -> DataFrame:
    """Pooled age-to-age factors f_k = sum C(k+1) / sum C(k) over cohorts with both ages."""
    rows = _with_moic(moic).select("cohort", MOB, "cumulative_collections")
    nxt = rows.select(
        "cohort", (F.col(MOB) - 1).alias(MOB), F.col("cumulative_collections").alias("next_collections")
    )
    pairs = rows.join(nxt, ["cohort", MOB])
    return pairs.where(F.col(MOB) < max_mob).groupBy(MOB).agg(
        F.try_divide(F.sum("next_collections"), F.sum("cumulative_collections")).alias("factor")
    )


def chain_ladder_projection(moic: DataFrame, max_mob: int = 24) -> DataFrame:
    """Project each cohort's cumulative MOIC from its latest age out to ``max_mob``.

    P(k+1) = P(k) * f_k from the cohort's latest age L, stopping before the
    first age whose factor is undefined.  The running product is taken with a
    window over at most ``max_mob`` rows per cohort.
    """
    rows = _with_moic(moic)
    latest = rows.groupBy("cohort").agg(
        F.max(MOB).alias("latest"), F.max_by("cumulative_moic", MOB).alias("base")
    ).where(F.col("latest") < max_mob)
    steps = latest.select(
        "cohort", "base", F.explode(F.sequence(F.col("latest"), F.lit(max_mob - 1))).alias("from_age")
    )
    factors = development_factors(moic, max_mob).select(F.col(MOB).alias("from_age"), "factor")
    with_f = steps.join(factors, "from_age", "left")
    order = Window.partitionBy("cohort").orderBy("from_age")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    # The first undefined factor ends the projection for that cohort.
    undefined_so_far = F.max(F.col("factor").isNull().cast("int")).over(upto)
    product = F.aggregate(F.collect_list("factor").over(upto), F.lit(1.0), lambda acc, f: acc * f)
    projected = with_f.select(
        "cohort",
        (F.col("from_age") + 1).alias(MOB),
        (F.col("base") * product).alias("projected_cumulative_moic"),
        "factor",
        undefined_so_far.alias("stopped"),
    )
    return projected.where(F.col("stopped") == 0).select(
        "cohort", F.col(MOB).cast("int").alias(MOB), "projected_cumulative_moic", "factor"
    )


def projected_breakeven(moic: DataFrame, projection: DataFrame, breakeven: float = 1.0) -> DataFrame:
    """Month of breakeven: actual where reached, else projected, else none."""
    rows = _with_moic(moic)
    actual = rows.groupBy("cohort").agg(
        F.min(F.when(F.col("cumulative_moic") >= breakeven, F.col(MOB))).alias("actual")
    )
    projected = projection.groupBy("cohort").agg(
        F.min(F.when(F.col("projected_cumulative_moic") >= breakeven, F.col(MOB))).alias("projected")
    )
    out = actual.join(projected, "cohort", "left")
    return out.select(
        "cohort",
        F.coalesce("actual", "projected").cast("int").alias("months_to_breakeven"),
        F.when(F.col("actual").isNotNull(), F.lit("actual"))
        .when(F.col("projected").isNotNull(), F.lit("projected")).alias("basis"),
    )
