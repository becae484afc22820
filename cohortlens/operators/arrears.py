"""Installment schedules against payments: when each slot was settled, and who is behind.

Payments are first added up per loan and day, which a pooled account's many
rows share too, so the running totals that follow hold one row a day at most.
A loan's payments settle its slots in order.  Loans are those with a valid
ledger row and agreed terms; payments without a loan id count nowhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(24,4)"
PAID_OFF = "paid_off"


def _paid_by(cleaned: DataFrame, period: Column, name: str) -> DataFrame:
    """(asset_id, ``name``, before, total): running collections of each loan around every period with rows."""
    amount = F.sum(F.greatest("payment_amount", F.lit(0)))
    paid = cleaned.where("asset_id is not null").groupBy("asset_id", period.alias(name)).agg(amount.cast(MONEY).alias("paid"))
    running = F.sum("paid").over(Window.partitionBy("asset_id").orderBy(name)).cast(MONEY)
    return paid.select("asset_id", name, (running - F.col("paid")).alias("before"), running.alias("total"))


def _numbers(first: Column, last: Column) -> Column:
    """first, ..., last; null if there are none."""
    return F.when(first <= last, F.sequence(first, last))


def slot_settlement(cleaned: DataFrame, terms: DataFrame) -> DataFrame:
    """One row per loan and slot: what it received, and when it was settled.

    Each day's payments settle the slots between the running totals before and
    after it; a loan's last day also lists the slots still open.
    """
    paid = _paid_by(cleaned, F.to_date("payment_date"), "paid_on")
    latest = F.lead("paid_on").over(Window.partitionBy("asset_id").orderBy("paid_on")).isNull()
    days = paid.withColumn("latest", latest).join(terms, "asset_id")
    slots, price = F.col("tenure_slots"), F.col("slot_amount")

    def settled(total: str) -> Column:
        return F.least(slots, F.floor(F.col(total) / price)).cast("int")

    listed = _numbers(settled("before") + 1, F.when(F.col("latest"), slots).otherwise(settled("total")))
    rows = days.select("*", F.explode(listed).alias("slot_no"))
    whole = F.col("total") >= F.col("slot_no") * price
    due = F.date_add("signed_on", F.col("slot_no") * F.col("slot_days"))
    rest = F.greatest(F.col("total") - (F.col("slot_no") - 1) * price, F.lit(0))
    return rows.select(
        "asset_id", "slot_no", due.alias("due_on"),
        F.when(whole, price).otherwise(rest).cast("double").alias("settled_amount"),
        F.when(whole, F.col("paid_on")).alias("settled_on"),
        F.when(whole, F.datediff("paid_on", due)).alias("days_late"))


def month_number(date: str | Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def month_end(number: Column) -> Column:
    return F.last_day(F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1)))


def month_end_positions(cleaned: DataFrame, terms: DataFrame, first: int, last: int) -> DataFrame:
    """Every loan at each month end from its signing on: (asset_id, month, outstanding, days_past_due, bucket).

    ``first`` and ``last`` are month numbers.  A month's running total holds until
    the next month with rows, so the balances of all month ends come from one
    pass over the payments.
    """
    paid = _paid_by(cleaned, month_number("payment_date"), "month")
    by_month = Window.partitionBy("asset_id").orderBy("month")
    held = paid.select("*", F.lag("month").over(by_month).alias("earlier"), F.lead("month").over(by_month).alias("later"))
    loans = held.join(terms, "asset_id").withColumn("signed", F.greatest(month_number("signed_on"), F.lit(first)))

    def span(start: Column, end: Column, collected: Column) -> Column:
        months = F.coalesce(_numbers(F.greatest(start, F.col("signed")), F.least(end, F.lit(last))), F.array().cast("array<int>"))
        return F.transform(months, lambda m: F.struct(m.alias("month"), collected.cast(MONEY).alias("collected")))

    unpaid = F.when(F.col("earlier").isNull(), span(F.col("signed"), F.col("month") - 1, F.lit(0))).otherwise(F.array())
    from_now = span(F.col("month"), F.coalesce(F.col("later") - 1, F.lit(last)), F.col("total"))
    states = loans.select("asset_id", "signed_on", "slot_days", "tenure_slots", "slot_amount",
                          F.explode(F.concat(unpaid, from_now)).alias("at")).select("*", "at.*")
    outstanding = F.col("tenure_slots") * F.col("slot_amount") - F.col("collected")
    open_slot = F.floor(F.col("collected") / F.col("slot_amount")) + 1
    due = F.date_add("signed_on", (open_slot * F.col("slot_days")).cast("int"))
    late = F.when(outstanding > 0, F.greatest(F.datediff(month_end(F.col("month")), due), F.lit(0))).otherwise(0)
    positions = states.select("asset_id", "month", F.greatest(outstanding, F.lit(0)).alias("outstanding"), late.alias("days_past_due"))
    days = F.col("days_past_due")
    bucket = (F.when(F.col("outstanding") <= 0, PAID_OFF).when(days == 0, "current").when(days <= 30, "1-30")
              .when(days <= 60, "31-60").when(days <= 90, "61-90").otherwise("over_90"))
    return positions.withColumn("bucket", bucket)


def portfolio_at_risk(positions: DataFrame) -> DataFrame:
    """Loans and money owed per month end and arrears bucket."""
    owed = positions.where(F.col("bucket") != PAID_OFF).groupBy("month", "bucket").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("outstanding").alias("owed"))
    share = F.col("owed").cast("double") / F.sum("owed").over(Window.partitionBy("month")).cast("double")
    return owed.select(month_end(F.col("month")).alias("month_end"), "bucket", "loans",
                       F.col("owed").cast("double").alias("outstanding"), share.alias("outstanding_share"))


def arrears_roll_rates(positions: DataFrame) -> DataFrame:
    """Share of each bucket's loans found in every bucket one month end later."""
    following = F.lead("bucket").over(Window.partitionBy("asset_id").orderBy("month"))
    moves = positions.select((F.col("month") + 1).alias("month"), F.col("bucket").alias("from_bucket"), following.alias("to_bucket"))
    moves = moves.where(F.col("to_bucket").isNotNull() & (F.col("from_bucket") != PAID_OFF))
    counted = moves.groupBy("month", "from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("loans"))
    share = F.col("loans") / F.sum("loans").over(Window.partitionBy("month", "from_bucket"))
    return counted.select(month_end(F.col("month")).alias("month_end"), "from_bucket", "to_bucket", "loans", share.alias("share"))
