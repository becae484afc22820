"""Readers for the ledger family of tables stored as Parquet.

Each reader selects only the columns a job needs, so Spark prunes the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The ledger's nine columns in their canonical order.
LEDGER_COLUMNS = [
    "asset_id",
    "origination_date",
    "total_advance",
    "total_emi",
    "payment_date",
    "payment_amount",
    "receipt_no",
    "branch_id",
    "remarks",
]

# Delivery columns that precede the ledger columns in the feed.
FEED_COLUMNS = ["delivery_id", "received_at", "file_name"]

STATUS_COLUMNS = [
    "asset_id",
    "status",
    "status_at",
    "recorded_at",
    "branch_id",
    "product",
    "plan",
    "tenure_slots",
]

BRANCH_COLUMNS = ["branch_id", "branch_name", "zone", "channel", "opened_on", "closed_on"]

TERM_COLUMNS = ["asset_id", "signed_on", "slot_days", "tenure_slots", "slot_amount"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, optionally projecting columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def read_installments(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The raw installment ledger: nine text columns (``branch_id`` is a number).

    ``columns`` narrows the read for jobs that use only some of them.
    """
    return read_table(spark, data_dir, "installments", columns or LEDGER_COLUMNS)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows delivered after the extract, with their delivery columns."""
    return read_table(spark, data_dir, "installment_feed", FEED_COLUMNS + LEDGER_COLUMNS)


def read_asset_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The servicing status history."""
    return read_table(spark, data_dir, "asset_status", STATUS_COLUMNS)


def read_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selling branches."""
    return read_table(spark, data_dir, "branches", BRANCH_COLUMNS)


def read_loan_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreed repayment terms, one row a loan."""
    return read_table(spark, data_dir, "loan_terms", TERM_COLUMNS)
