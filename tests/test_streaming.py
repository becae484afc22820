"""Streaming results equal their batch counterparts for any batch split and
after a restart from the checkpoint."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortlens.operators import feed as feed_ops
from cohortlens.operators import servicing
from cohortlens.sources.tables import read_asset_status, read_feed
from cohortlens.streaming import feed_stream
from tests.oracle import assert_same_rows_frames

COLS = ["delivery_id", "received_at", "exclusion_reason", "months_on_book", "cohort"]


def _split_into_files(df, order_col, pieces, folder):
    """Write ``df`` as ``pieces`` files in ``order_col`` order, oldest file first."""
    ranked = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(order_col)))
    for i in range(1, pieces + 1):
        ranked.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.mode("append").parquet(folder)


def _batch_firsts(parsed):
    firsts = feed_ops.first_deliveries(parsed)
    return feed_ops.validate_feed(firsts)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def feed_setup(request, spark, data_root):
    data = os.path.join(data_root, request.param)
    feed = read_feed(spark, data)
    folder = tempfile.mkdtemp(prefix="feed-split-")
    _split_into_files(feed, "delivery_id", 4, folder)
    return data, feed, folder


def test_first_deliveries_match_batch_for_any_split(spark, feed_setup):
    data, feed, folder = feed_setup
    want = _batch_firsts(feed_ops.parse_feed(feed)).select(*COLS)
    whole = feed_stream.run_first_deliveries(spark, os.path.join(data, "installment_feed.parquet"),
                                             tempfile.mkdtemp(prefix="whole-"))
    split = feed_stream.run_first_deliveries(spark, folder, tempfile.mkdtemp(prefix="split-"),
                                             max_files_per_trigger=1)
    assert_same_rows_frames(spark.read.parquet(whole).select(*COLS), want)
    assert_same_rows_frames(spark.read.parquet(split).select(*COLS), want)


def test_restart_resumes_without_double_counting(spark, feed_setup):
    _, feed, _ = feed_setup
    src = tempfile.mkdtemp(prefix="feed-restart-")
    work = tempfile.mkdtemp(prefix="restart-")
    cut = feed.select(F.percentile_approx("delivery_id", 0.5)).first()[0]
    feed.where(F.col("delivery_id") <= cut).coalesce(1).write.mode("append").parquet(src)
    firsts = feed_stream.run_first_deliveries(spark, src, work)
    counts = feed_stream.run_update_aggregate(
        spark, feed_stream.exclusion_counts_stream(feed_stream.read_stream(spark, firsts)), work, "counts")
    # A later delivery arrives after the stop; the same checkpoints continue.
    feed.where(F.col("delivery_id") > cut).coalesce(1).write.mode("append").parquet(src)
    feed_stream.run_first_deliveries(spark, src, work)
    feed_stream.run_update_aggregate(
        spark, feed_stream.exclusion_counts_stream(feed_stream.read_stream(spark, firsts)), work, "counts")
    batch = _batch_firsts(feed_ops.parse_feed(feed))
    assert_same_rows_frames(spark.read.parquet(firsts).select(*COLS), batch.select(*COLS))
    want_counts = batch.where(F.col("exclusion_reason").isNotNull()).groupBy("file_name", "exclusion_reason").agg(
        F.count(F.lit(1)).alias("row_count"))
    got_counts = feed_stream.read_upsert_log(spark, counts, ["file_name", "exclusion_reason"])
    assert_same_rows_frames(got_counts, want_counts)


def test_collections_stream_matches_batch(spark, feed_setup):
    _, feed, folder = feed_setup
    work = tempfile.mkdtemp(prefix="coll-")
    firsts = feed_stream.run_first_deliveries(spark, folder, work, max_files_per_trigger=1)
    log = feed_stream.run_update_aggregate(
        spark, feed_stream.collections_stream(feed_stream.read_stream(spark, firsts, 1)), work, "coll")
    got = feed_stream.read_upsert_log(spark, log, ["cohort", "months_on_book"]).select(
        "cohort", "months_on_book", F.col("period_collections_dec").cast("double").alias("pc"), "payments")
    batch = _batch_firsts(feed_ops.parse_feed(feed))
    want = batch.where(F.col("exclusion_reason").isNull() & (F.col("payment_amount") > 0)).groupBy(
        "cohort", "months_on_book").agg(F.sum("payment_amount").cast("double").alias("pc"),
                                        F.count(F.lit(1)).alias("payments"))
    assert_same_rows_frames(got, want)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_latest_status_stream_matches_batch(spark, data_root, folder_name):
    data = os.path.join(data_root, folder_name)
    status = read_asset_status(spark, data)
    folder = tempfile.mkdtemp(prefix="status-split-")
    _split_into_files(status, "recorded_at", 3, folder)
    work = tempfile.mkdtemp(prefix="status-")
    events = feed_stream.read_stream(spark, folder, max_files_per_trigger=1)
    log = feed_stream.run_update_aggregate(spark, feed_stream.latest_status_stream(events), work, "latest")
    got = feed_stream.read_upsert_log(spark, log, ["asset_id"])
    assert_same_rows_frames(got, servicing.latest_asset_status(status))


def test_weekly_collections_close_after_the_allowance_in_any_batches(spark):
    """Made-up rows: a payment of Wednesday 2026-07-01 is late from 2026-07-20 on; one dated in the future closes nothing."""
    rows = [("2030-01-01", "2026-07-02", 1), ("2026-07-01", "2026-07-19", 5), ("2026-07-01", "2026-07-20", 7)]
    paid = spark.createDataFrame(rows, "payment_date string, received_at string, payment_amount int").select(
        F.col("payment_date").cast("timestamp_ntz"), F.col("received_at").cast("timestamp"), "payment_amount", F.lit(None).cast("string").alias("exclusion_reason"))
    folder, work = tempfile.mkdtemp(prefix="weekly-"), tempfile.mkdtemp(prefix="weekly-work-")
    _split_into_files(paid, "received_at", 3, folder)
    for name, files in (("whole", None), ("split", 1)):
        weekly = feed_stream.weekly_collections_stream(feed_stream.read_stream(spark, folder, files))
        log = feed_stream.run_update_aggregate(spark, weekly, work, name)
        got = feed_stream.read_upsert_log(spark, log, ["week_start"]).orderBy("week_start").collect()
        assert [(str(r["week_start"]), str(r["week_end"]), r["collections"]) for r in got] == [("2026-06-29", "2026-07-05", 5.0), ("2029-12-31", "2030-01-06", 1.0)]


def test_a_replayed_batch_is_written_once(spark):
    """Made-up rows: a restarted stream hands over its last batch again."""
    folder = tempfile.mkdtemp(prefix="once-")
    write = feed_stream._once_writer(folder)
    for batch_id in (0, 0, 1):
        write(spark.range(3), batch_id)
    assert spark.read.parquet(f"{folder}/batch-*").count() == 6
