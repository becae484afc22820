"""Ledger rows delivered after the extract: validation, redeliveries, audits.

The feed repeats rows: redeliveries of the same content in later files and
overlaps with the ledger.  Everything that needs "the first delivery of a
content" is written as a grouped aggregate over the nine parsed ledger
columns (``min`` of the delivery id, ``min_by`` for its file), which Spark
combines on the map side, so even a content repeated in a third of all
deliveries never becomes one huge task and never needs a join back to the
raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators import cleaning
from cohortlens.sources.tables import LEDGER_COLUMNS


def parse_feed(feed: DataFrame) -> DataFrame:
    """Delivery columns followed by the nine parsed ledger columns."""
    parsed = cleaning.parse_ledger(feed.select(*LEDGER_COLUMNS, "delivery_id", "received_at", "file_name"))
    return parsed.select("delivery_id", "received_at", "file_name", *LEDGER_COLUMNS)


def validate_feed(parsed_feed: DataFrame, max_mob: int = cleaning.MAX_MOB) -> DataFrame:
    """Every delivered row with its exclusion reason, or its cohort and age."""
    return cleaning.label_ledger(parsed_feed, max_mob)


def feed_validation(validated: DataFrame) -> DataFrame:
    return validated.select(
        "delivery_id", "received_at", "file_name", "payment_amount", "exclusion_reason", "months_on_book", "cohort"
    )


def _content_groups(parsed_feed: DataFrame) -> DataFrame:
    return parsed_feed.groupBy(*LEDGER_COLUMNS)


def feed_redelivery_dedupe(parsed_feed: DataFrame) -> DataFrame:
    """One row per distinct delivered content: first delivery, deliveries, files."""
    return _content_groups(parsed_feed).agg(
        F.min("delivery_id").alias("first_delivery_id"),
        F.min("received_at").alias("first_received_at"),
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("file_name").alias("files"),
    ).select("first_delivery_id", "first_received_at", "deliveries", "files")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def feed_file_audit(parsed_feed: DataFrame, late_days: int = 30,
                    max_mob: int = cleaning.MAX_MOB) -> DataFrame:
    """Per delivered file: rows, redeliveries, invalid rows, late postings, arrival window.

    A file's redelivered rows are its rows minus the rows that were the first
    delivery of their content, and the first delivery's file comes from the
    content aggregate - no join back to the delivered rows.
    """
    valid = cleaning.exclusion_reason(max_mob).isNull()
    late = valid & (F.datediff(utc_date(F.col("received_at")), F.to_date("payment_date")) > late_days)
    per_file = parsed_feed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("delivered_rows"),
        F.count_if(~valid).alias("invalid_rows"),
        F.count_if(late).alias("late_rows"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    firsts = _content_groups(parsed_feed).agg(
        F.min_by("file_name", "delivery_id").alias("file_name")
    ).groupBy("file_name").agg(F.count(F.lit(1)).alias("first_rows"))
    joined = per_file.join(firsts, "file_name", "left")
    return joined.select(
        "file_name", "delivered_rows",
        (F.col("delivered_rows") - F.coalesce("first_rows", F.lit(0))).alias("redelivered_rows"),
        "invalid_rows", "late_rows", "first_received_at", "last_received_at",
    )


def first_deliveries(parsed_feed: DataFrame) -> DataFrame:
    """The delivered rows (parsed, unvalidated) that are the first delivery of their content.

    Computed as a content aggregate carrying the first row's delivery fields.
    """
    first = F.min(F.struct("delivery_id", "received_at", "file_name")).alias("first")
    return _content_groups(parsed_feed).agg(first).select(
        F.col("first.delivery_id").alias("delivery_id"),
        F.col("first.received_at").alias("received_at"),
        F.col("first.file_name").alias("file_name"),
        *LEDGER_COLUMNS,
    )


def ledger_rows_of_feed(feed: DataFrame) -> DataFrame:
    """The feed reduced to the ledger's nine text columns."""
    return feed.select(*LEDGER_COLUMNS)
