"""Streaming jobs: each runs its streams to completion over a data folder
(``availableNow`` trigger) and returns the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.session import new_work_dir
from cohortlens.sources.tables import table_path
from cohortlens.streaming import feed_stream

_FIRSTS_COLUMNS = ["delivery_id", "received_at", "exclusion_reason", "months_on_book", "cohort"]


def _firsts(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    work = new_work_dir(spark, "feed-stream")
    return work, feed_stream.run_first_deliveries(spark, table_path(data_dir, "installment_feed"), work)


def streaming_clean_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """First deliveries split into the cleaned and quarantine sinks, read back together."""
    work, firsts = _firsts(spark, data_dir)
    cleaned, quarantine = feed_stream.run_clean_and_quarantine(spark, firsts, work)
    return spark.read.parquet(cleaned).select(*_FIRSTS_COLUMNS).unionByName(
        spark.read.parquet(quarantine).select(*_FIRSTS_COLUMNS)
    )


def streaming_moic_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running collections per cohort and month on book from the delivery stream."""
    work, firsts = _firsts(spark, data_dir)
    agg = feed_stream.collections_stream(feed_stream.read_stream(spark, firsts))
    log = feed_stream.run_update_aggregate(spark, agg, work, "collections")
    return feed_stream.read_upsert_log(spark, log, ["cohort", "months_on_book"]).select(
        "cohort", "months_on_book", F.col("period_collections_dec").cast("double").alias("period_collections"),
        "payments",
    )


def streaming_exclusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined delivered rows per file and reason, as the stream counted them."""
    work, firsts = _firsts(spark, data_dir)
    agg = feed_stream.exclusion_counts_stream(feed_stream.read_stream(spark, firsts))
    log = feed_stream.run_update_aggregate(spark, agg, work, "exclusion_counts")
    return feed_stream.read_upsert_log(spark, log, ["file_name", "exclusion_reason"])


def windowed_collections_with_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly collections by payment date, closed two weeks after the week ends."""
    work, firsts = _firsts(spark, data_dir)
    weekly = feed_stream.weekly_collections_stream(feed_stream.read_stream(spark, firsts))
    log = feed_stream.run_update_aggregate(spark, weekly, work, "weekly_collections")
    return feed_stream.read_upsert_log(spark, log, ["week_start"])


def streaming_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loan's current servicing status, kept up to date from status events."""
    work = new_work_dir(spark, "status-stream")
    events = feed_stream.read_stream(spark, table_path(data_dir, "asset_status"))
    log = feed_stream.run_update_aggregate(spark, feed_stream.latest_status_stream(events), work, "latest_status")
    return feed_stream.read_upsert_log(spark, log, ["asset_id"])
