"""Jobs that keep stored ledger tables current as deliveries arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.session import new_work_dir
from cohortlens.sources.daily_books import DailyBooks
from cohortlens.sources.ledger_store import LedgerStore, register_view
from cohortlens.sources.tables import read_feed, read_installments


def refreshed_store(spark: SparkSession, data_dir: str) -> LedgerStore:
    """A new store holding the extract with every delivery applied.

    Deliveries are applied once and then again, as a restarted job would;
    the second pass finds nothing left to apply.
    """
    store = LedgerStore(spark, new_work_dir(spark, "ledger-store"))
    store.initialise(read_installments(spark, data_dir))
    store.apply(read_feed(spark, data_dir))
    store.apply(read_feed(spark, data_dir))
    return store


def incremental_ledger_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled ledger after merging every delivery into the stored tables."""
    return refreshed_store(spark, data_dir).labelled()


def asset_register_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored asset register after upserting every delivery, with its source."""
    return register_view(refreshed_store(spark, data_dir).register())


def daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close the books for every delivery day: what it brought, and the recovery rate after it."""
    books = DailyBooks(spark, new_work_dir(spark, "daily-books"))
    books.open(read_installments(spark, data_dir))
    books.close(read_feed(spark, data_dir))
    return books.days()
