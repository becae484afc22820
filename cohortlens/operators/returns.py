"""Internal rates of return of cohorts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Newton steps; each at least halves the distance once it is small, and the start is close.
STEPS = 80


def discount_factor(advance: Column, at_once: Column, later: Column) -> Column:
    """The x at which ``at_once`` + sum of amount * x^k over ``later`` (k, amount) is ``advance``.

    The sum rises ever faster with x, so Newton's method started beyond the root
    comes down to it and never passes it.  One inflow alone would need a larger
    x than all together, so the smallest of those is such a start.
    """
    missing = advance - at_once
    start = F.array_min(F.transform(later, lambda c: F.pow(missing / c["amount"], F.lit(1.0) / c["k"])))

    def total(x: Column, term) -> Column:
        return F.aggregate(later, F.lit(0.0), lambda acc, c: acc + term(x, c))

    def step(x: Column, _: Column) -> Column:
        value = total(x, lambda x, c: c["amount"] * F.pow(x, c["k"]))
        slope = total(x, lambda x, c: c["amount"] * c["k"] * F.pow(x, c["k"] - 1))
        return x - (value - missing) / slope

    return F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), start, step)


def cohort_irr(moic: DataFrame, capital: DataFrame) -> DataFrame:
    """Monthly and annual rate at which a cohort's collections are worth its advance.

    Null if nothing came in after age 0, or if that month alone repaid the advance.
    """
    amount = F.col("period_collections")
    cell = F.struct(F.col("months_on_book").cast("double").alias("k"), amount.alias("amount"))
    flows = moic.groupBy("cohort").agg(
        F.coalesce(F.sum(F.when(F.col("months_on_book") == 0, amount)), F.lit(0.0)).alias("at_once"),
        F.collect_list(F.when((F.col("months_on_book") > 0) & (amount > 0), cell)).alias("later"), F.sum(amount).alias("collected"))
    advance = F.col("cohort_total_advance")
    found = (F.size("later") > 0) & (F.col("at_once") < advance)
    rate = F.when(found, F.when(F.col("collected") == advance, 0.0).otherwise(1 / discount_factor(advance, F.col("at_once"), F.col("later")) - 1))
    rates = capital.join(flows, "cohort", "left").select("cohort", advance.alias("advance"), rate.alias("monthly_irr"))
    return rates.withColumn("annual_irr", F.pow(1 + F.col("monthly_irr"), F.lit(12)) - 1)
