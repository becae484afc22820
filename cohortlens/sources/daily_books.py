"""Ledger books closed once for each delivery day.

Every closing adds to the tables below one folder and rewrites none of them:

* ``rows``      labelled ledger rows that no earlier day had, by payment month;
* ``register``  assets whose first row is new or changed;
* ``capital``   what those changes add to each cohort's assets and advance;
* ``cells``     what the new payments add to each cohort and month on book;
* ``curves``    the MOIC table after the closing;
* ``days``      one record per closed day, written last.

All but ``rows`` and ``register`` are as small as the calendar.  A closing counts
once its ``days`` are complete, so one that was stopped leaves nothing behind
for readers, and the next closing takes up its days again.  One closing may
cover any number of days, with the same records as one closing a day.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.dates import cohort_label, month_label
from cohortlens.operators import cleaning, curves
from cohortlens.operators.feed import utc_date
from cohortlens.sources.ledger_store import CONTENT_COLUMNS, LABELLED_COLUMNS, NO_MONTH, ROW_SCHEMA, committed_folders
from cohortlens.sources.tables import LEDGER_COLUMNS

MOB = curves.MOB
FIRST_ROW = "struct<origination_date: timestamp_ntz, payment_date: timestamp_ntz, total_advance: decimal(18,4), total_emi: decimal(18,4), branch_id: bigint>"
SCHEMAS = {
    "rows": f"{ROW_SCHEMA}, close_date date",
    "register": f"asset_id string, close_date date, first {FIRST_ROW}",
    "capital": "close_date date, cohort string, assets bigint, advance decimal(28,4)",
    "cells": f"close_date date, cohort string, {MOB} int, collected decimal(28,4)",
    "curves": f"cohort string, {MOB} int, " + ", ".join(f"{c} double" for c in curves.MOIC_COLUMNS[2:]),
    "days": "close_date date, delivered_rows bigint, new_rows bigint, new_excluded bigint, "
            "new_collections double, cohorts_touched bigint, recovery_rate double",
}


class DailyBooks:
    """The books below ``root``; ``open`` them with an extract, then ``close`` days as they are delivered."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def closings(self) -> list[str]:
        return [path.rsplit("=", 1)[1] for path in committed_folders(self.spark, f"{self.root}/days", "closing=", "_SUCCESS")]

    def _read(self, table: str, closings: list[str]) -> DataFrame:
        found = self.spark.read.schema(f"{SCHEMAS[table]}, closing string").parquet(f"{self.root}/{table}")
        return found.where(F.col("closing").isin(closings)).drop("closing")

    def _write(self, table: str, df: DataFrame, closing: str, *by: str) -> DataFrame:
        df.write.partitionBy(*by).parquet(f"{self.root}/{table}/closing={closing}")
        return self._read(table, [closing])

    # Reading ---------------------------------------------------------------

    def days(self) -> DataFrame:
        """One record per closed day."""
        return self._read("days", self.closings())

    def labelled(self) -> DataFrame:
        """Every distinct ledger row with its exclusion reason, or its cohort and age."""
        return self._read("rows", self.closings()).select(*LABELLED_COLUMNS)

    def cleaned(self) -> DataFrame:
        return cleaning.cleaned_installments(self.labelled())

    def excluded(self) -> DataFrame:
        return cleaning.excluded_rows(self.labelled())

    def moic_table(self) -> DataFrame:
        """The curves as of the last closed day."""
        return self._read("curves", self.closings()[-1:])

    # Writing ---------------------------------------------------------------

    def open(self, ledger: DataFrame) -> None:
        """Store the extract, unless the books are open already."""
        if not self.closings():
            self._add(ledger.select(*LEDGER_COLUMNS, F.lit(None).cast("date").alias("close_date")))

    def close(self, feed: DataFrame, through: dt.date | None = None) -> None:
        """Close every delivery day of ``feed`` after the last closed one, up to ``through``."""
        last = self.days().agg(F.max("close_date")).first()[0]
        pending = feed.select(*LEDGER_COLUMNS, utc_date(F.col("received_at")).alias("close_date"))
        if last:
            pending = pending.where(F.col("close_date") > last)
        if through:
            pending = pending.where(F.col("close_date") <= through)
        self._add(pending.where("close_date is not null"))

    def _add(self, raw: DataFrame) -> None:
        before = self.closings()
        span = raw.agg(F.min("close_date"), F.max("close_date")).first() if before else (None, None)
        if before and span[0] is None:
            return
        closing = f"close-{len(before):06d}-{uuid.uuid4().hex[:8]}"
        known = [*before, closing]

        rows = self._write("rows", self._new_rows(raw, before), closing, "pay_month")
        valid = rows.where("exclusion_reason is null")
        changes = self._write("register", self._register_changes(valid, before), closing)
        self._write("capital", _capital_changes(changes, self._earlier_first_rows(changes, before)), closing)
        self._write("cells", curves.paid_rows(valid).groupBy("close_date", "cohort", MOB).agg(F.sum("payment_amount").alias("collected")), closing)

        capital, cells = self._read("capital", known), self._read("cells", known)
        self._write("curves", _curves(capital, cells), closing)
        days = _day_records(raw, rows, _recovery_rates(capital, cells, *span)) if before else self.spark.createDataFrame([], SCHEMAS["days"])
        self._write("days", days, closing)

    def _new_rows(self, raw: DataFrame, before: list[str]) -> DataFrame:
        """Labelled rows that the books lack, each with the first day that delivered it."""
        distinct = cleaning.parse_ledger(raw).groupBy(*LEDGER_COLUMNS).agg(F.min("close_date").alias("close_date"))
        rows = cleaning.label_ledger(distinct.withColumn("parsed_payment", F.col("payment_amount")))
        rows = rows.withColumn("pay_month", F.coalesce(month_label("payment_date"), F.lit(NO_MONTH)))
        if not before:
            return rows
        # Equal rows share their payment month, so only the months delivered are read.
        months = [r[0] for r in rows.select("pay_month").distinct().collect()]
        stored = self._read("rows", before).where(F.col("pay_month").isin(months))
        return curves.null_safe_join(rows, stored.select(*CONTENT_COLUMNS), CONTENT_COLUMNS, "left_anti")

    def _earlier_first_rows(self, assets: DataFrame, before: list[str]) -> DataFrame:
        """(asset_id, first) as the books had it, for the assets in ``assets``."""
        stored = self._read("register", before).join(assets.select("asset_id").distinct(), "asset_id", "left_semi")
        return stored.groupBy("asset_id").agg(F.min("first").alias("first"))

    def _register_changes(self, valid: DataFrame, before: list[str]) -> DataFrame:
        """The days on which an asset's first row changes, with the row."""
        daily = valid.where("asset_id is not null").groupBy("asset_id", "close_date").agg(
            F.min(curves.first_row_struct("total_emi", "branch_id")).alias("first"))
        if not before:
            return daily
        earlier = self._earlier_first_rows(daily, before).withColumnRenamed("first", "stored")
        past = Window.partitionBy("asset_id").orderBy("close_date").rowsBetween(Window.unboundedPreceding, -1)
        seen = daily.join(earlier, "asset_id", "left").withColumn("past", F.least("stored", F.min("first").over(past)))
        return seen.where("past is null or first < past").select("asset_id", "close_date", "first")


def _capital_changes(changes: DataFrame, earlier: DataFrame) -> DataFrame:
    """What changed first rows add to and take from their cohorts, by day."""
    order = Window.partitionBy("asset_id").orderBy("close_date")
    both = changes.join(earlier.withColumnRenamed("first", "stored"), "asset_id", "left").select(
        "close_date", "first", F.coalesce(F.lag("first").over(order), "stored").alias("past"))

    def part(row: str, sign: int):
        return F.struct(cohort_label(f"{row}.origination_date").alias("cohort"), F.lit(sign).alias("assets"),
                        (F.col(f"{row}.total_advance") * sign).cast("decimal(18,4)").alias("advance"))

    moved = both.select("close_date", F.explode(F.array(part("first", 1), part("past", -1))).alias("part")).select("close_date", "part.*")
    return moved.where("cohort is not null").groupBy("close_date", "cohort").agg(F.sum("assets").alias("assets"), F.sum("advance").alias("advance"))


def _curves(capital: DataFrame, cells: DataFrame) -> DataFrame:
    """The MOIC table from all changes so far."""
    money = capital.groupBy("cohort").agg(F.sum("assets").alias("assets"), F.sum("advance").cast("double").alias("cohort_total_advance"))
    paid = cells.groupBy("cohort", MOB).agg(F.sum("collected").cast("double").alias("period_collections"))
    return curves.curve_metrics(curves.dense_collections(paid), money.where("assets > 0")).select(*curves.MOIC_COLUMNS)


def _recovery_rates(capital: DataFrame, cells: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(close_date, recovery_rate): collections over advances of all cohorts with assets, as of each day."""
    none = F.lit(0).cast("decimal(28,4)")
    changes = capital.withColumn("collected", none).unionByName(
        cells.select("close_date", "cohort", F.lit(0).cast("long").alias("assets"), none.alias("advance"), "collected"))
    # A change counts on its own day and on every later one.
    since = F.greatest("close_date", F.lit(first))
    state = changes.groupBy(since.alias("since"), "cohort").agg(*[F.sum(c).alias(c) for c in ("assets", "advance", "collected")])
    state = state.withColumn("close_date", F.explode(F.sequence("since", F.lit(last)))).groupBy("close_date", "cohort").agg(
        F.sum("assets").alias("assets"), F.sum("advance").cast("double").alias("advance"), F.sum("collected").cast("double").alias("collected"))
    return state.where("assets > 0").groupBy("close_date").agg(F.try_divide(F.sum("collected"), F.sum("advance")).alias("recovery_rate"))


def _day_records(raw: DataFrame, rows: DataFrame, rates: DataFrame) -> DataFrame:
    """One record for each day in ``raw``, whether or not it brought new rows."""
    paid = F.col("exclusion_reason").isNull() & (F.col("payment_amount") > 0)
    new = rows.groupBy("close_date").agg(
        F.count(F.lit(1)).alias("new_rows"), F.count_if(F.col("exclusion_reason").isNotNull()).alias("new_excluded"),
        F.sum(F.when(paid, F.col("payment_amount"))).cast("double").alias("new_collections"),
        F.count_distinct(F.when(paid, F.col("cohort"))).alias("cohorts_touched"))
    days = raw.groupBy("close_date").agg(F.count(F.lit(1)).alias("delivered_rows"))
    days = days.join(new, "close_date", "left").fillna(0, new.columns[1:])
    return days.join(rates, "close_date", "left").select("close_date", "delivered_rows", *new.columns[1:], "recovery_rate")
