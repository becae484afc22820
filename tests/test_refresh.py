"""Incremental refresh equals a rebuild, whether applied at once, in pieces or twice."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import curves
from cohortlens.plans.ledger import LedgerFrames
from cohortlens.sources.ledger_store import LABELLED_COLUMNS, LedgerStore, register_view
from cohortlens.sources.tables import LEDGER_COLUMNS, read_feed, read_installments
from tests.oracle import assert_same_rows_frames


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refresh_in_pieces_matches_rebuild(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    ledger = read_installments(spark, data)
    feed = read_feed(spark, data)

    whole = LedgerStore(spark, tempfile.mkdtemp(prefix="store-whole-"))
    whole.initialise(ledger)
    whole.apply(feed)

    pieces = LedgerStore(spark, tempfile.mkdtemp(prefix="store-pieces-"))
    pieces.initialise(ledger)
    cuts = feed.select(F.percentile_approx(F.unix_seconds("received_at"), [0.3, 0.7])).first()[0]
    secs = F.unix_seconds("received_at")
    pieces.apply(feed.where(secs <= cuts[0]))
    pieces.apply(feed.where(secs <= cuts[1]))
    pieces.apply(feed)
    assert pieces.apply(feed) == 0

    rebuilt = LedgerFrames(ledger.unionByName(feed.select(*LEDGER_COLUMNS))).labelled.select(*LABELLED_COLUMNS)
    assert_same_rows_frames(whole.labelled(), rebuilt)
    assert_same_rows_frames(pieces.labelled(), rebuilt)

    union_register = curves.asset_register(rebuilt.where(F.col("exclusion_reason").isNull()))
    ledger_assets = LedgerFrames(ledger).register.select("asset_id", F.lit("ledger").alias("src"))
    want = union_register.join(ledger_assets, "asset_id", "left").select(
        "asset_id", "cohort", "total_advance", F.coalesce("src", F.lit("feed")).alias("source")
    )
    assert_same_rows_frames(register_view(pieces.register()), want)
    assert_same_rows_frames(register_view(whole.register()), want)


ROW = "asset_id string, origination_date string, total_advance string, total_emi string, payment_date string, payment_amount string, receipt_no string, branch_id long, remarks string"


def _ledger(spark, *rows):
    """Made-up rows of (asset, payment amount)."""
    return spark.createDataFrame([(a, "2024-01-05", "100", "10", "2024-02-05", p, "r", 1, None) for a, p in rows], ROW)


def _feed(spark, first_id, *rows):
    return _ledger(spark, *rows).withColumn("delivery_id", F.lit(first_id) + F.monotonically_increasing_id())


def test_null_payment_stays_beside_a_stored_zero(spark):
    store = LedgerStore(spark, tempfile.mkdtemp(prefix="store-null-"))
    store.initialise(_ledger(spark, ("1", "0"), ("2", "7")))
    store.apply(_feed(spark, 1, ("1", None), ("1", "0")))
    assert sorted((r["asset_id"], int(r["payment_amount"])) for r in store.labelled().collect()) == [("1", 0), ("1", 0), ("2", 7)]


def test_register_catches_up_after_a_stop(spark, monkeypatch):
    store = LedgerStore(spark, tempfile.mkdtemp(prefix="store-stop-"))

    def stopped(self):
        raise KeyboardInterrupt

    def sources():
        return {r["asset_id"]: r["source"] for r in register_view(store.register()).collect()}

    with monkeypatch.context() as m:
        m.setattr(LedgerStore, "_update_register", stopped)
        with pytest.raises(KeyboardInterrupt):
            store.initialise(_ledger(spark, ("1", "5")))
    store.initialise(_ledger(spark, ("1", "5")))
    assert sources() == {"1": "ledger"}

    update = LedgerStore._update_register
    with monkeypatch.context() as m:
        calls = []
        m.setattr(LedgerStore, "_update_register", lambda self: stopped(self) if calls else calls.append(update(self)))
        with pytest.raises(KeyboardInterrupt):
            store.apply(_feed(spark, 1, ("2", "5")))
    assert store.apply(_feed(spark, 1, ("2", "5"))) == 0
    assert sources() == {"1": "ledger", "2": "feed"}


def test_months_are_numbers_and_older_month_folders_still_count(spark):
    root = tempfile.mkdtemp(prefix="store-months-")
    store = LedgerStore(spark, root)
    store.initialise(_ledger(spark, ("1", "5")))
    rows = f"{store.batches()[0].removeprefix('file:')}/rows"
    assert [d for d in os.listdir(rows) if d.startswith("pay_month")] == ["pay_month=202402"]
    os.rename(f"{rows}/pay_month=202402", f"{rows}/pay_month=2024-02")
    assert store.apply(_feed(spark, 1, ("1", "5"), ("2", "5"))) == 2
    assert sorted(r["asset_id"] for r in store.labelled().collect()) == ["1", "2"]


def test_deliveries_are_cleaned_once_a_refresh(spark, monkeypatch):
    """Both the search for their months and the merge read the same cleaned deliveries."""
    store = LedgerStore(spark, tempfile.mkdtemp(prefix="store-once-"))
    store.initialise(_ledger(spark, ("1", "5")))
    levels, write = [], LedgerStore._write_batch

    def watched(self, labelled, ids):
        levels.append(labelled._jdf.queryExecution().withCachedData().toString())
        return write(self, labelled, ids)

    monkeypatch.setattr(LedgerStore, "_write_batch", watched)
    store.apply(_feed(spark, 1, ("2", "5")))
    assert "InMemoryRelation" in levels[0] and "exclusion_reason" in levels[0].split("InMemoryRelation")[1].split("]")[0]
