"""Books closed in any number of steps equal a ledger rebuilt for each day."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import chart_data
from cohortlens.operators.feed import utc_date
from cohortlens.plans.ledger import LedgerFrames
from cohortlens.sources.daily_books import DailyBooks
from cohortlens.sources.ledger_store import LABELLED_COLUMNS
from cohortlens.sources.tables import LEDGER_COLUMNS, read_feed, read_installments
from tests.oracle import assert_same_rows_frames


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_closings_match_rebuilt_ledgers(spark, data_root, folder, monkeypatch):
    data = os.path.join(data_root, folder)
    ledger, feed = read_installments(spark, data), read_feed(spark, data)
    day = utc_date(F.col("received_at"))
    dates = [r[0] for r in feed.select(day.alias("d")).where("d is not null").distinct().orderBy("d").collect()]

    whole = DailyBooks(spark, tempfile.mkdtemp(prefix="books-whole-"))
    whole.open(ledger)
    whole.close(feed)
    assert [r["close_date"] for r in whole.days().orderBy("close_date").collect()] == dates

    steps = DailyBooks(spark, tempfile.mkdtemp(prefix="books-steps-"))
    steps.open(ledger)
    steps.close(feed, dates[0])
    write = DailyBooks._write

    def stopped(self, table, *rest):
        if table == "days":
            raise KeyboardInterrupt
        return write(self, table, *rest)

    with monkeypatch.context() as m:
        m.setattr(DailyBooks, "_write", stopped)
        with pytest.raises(KeyboardInterrupt):
            steps.close(feed, dates[1])
    steps.close(feed, dates[1])
    steps.close(feed)
    steps.close(feed)
    steps.open(ledger)
    assert_same_rows_frames(steps.days(), whole.days())

    def rebuilt(last: dt.date) -> LedgerFrames:
        return LedgerFrames(ledger.unionByName(feed.where(day <= last).select(*LEDGER_COLUMNS)))

    state = rebuilt(dates[-1])
    assert_same_rows_frames(steps.labelled(), state.labelled.select(*LABELLED_COLUMNS))
    assert_same_rows_frames(steps.moic_table(), state.moic)

    at = len(dates) // 2
    past, now = rebuilt(dates[at - 1]).counted, rebuilt(dates[at])
    record = whole.days().where(F.col("close_date") == dates[at]).first()
    assert record["new_rows"] == now.counted.count() - past.count()
    assert record["delivered_rows"] == feed.where(day == dates[at]).count()
    rate = chart_data.dashboard_kpis(now.moic, now.insights).first()["recovery_rate"]
    assert record["recovery_rate"] == pytest.approx(rate, rel=1e-12)


def test_day_records_of_made_up_deliveries(spark):
    """One loan paid on time, a repeated row, an invalid one, and a late row that moves a loan to an earlier cohort."""
    schema = ", ".join(f"{c} {'long' if c == 'branch_id' else 'string'}" for c in LEDGER_COLUMNS)
    row = lambda asset, start, paid, amount: (asset, start, "100", "10", paid, amount, "r", 1, None)
    ledger = [row("1", "2024-01-05", "2024-02-05", "30"), row("2", "2024-03-01", "2024-03-09", "-")]
    days = {1: ledger[:1], 2: [row("2", "2024-03-01", "2024-04-01", "50"), row("2", "2024-03-01", "x", "5")],
            4: [row("2", "2024-02-20", "2024-03-02", "20"), row("2", "2024-03-01", "2024-04-01", "50")]}
    feed = spark.createDataFrame([(dt.datetime(2026, 7, d, 12), *r) for d, rows in days.items() for r in rows], f"received_at timestamp, {schema}")
    books = DailyBooks(spark, tempfile.mkdtemp(prefix="books-made-up-"))
    books.open(spark.createDataFrame(ledger, schema))
    books.close(feed)
    # On the last day, loan 2 leaves cohort 2024-03, whose payment of 50 then has no assets beside it.
    assert [tuple(r)[1:] for r in books.days().orderBy("close_date").collect()] == [
        (1, 0, 0, 0.0, 0, 0.15), (2, 2, 1, 50.0, 1, 0.4), (2, 1, 0, 20.0, 1, 0.25)]
