"""Structured Streaming over the delivery feed and the servicing status events.

Stage 1 (stateful): delivered rows are parsed, validated and reduced to the
first delivery of each parsed content by a running aggregate keyed by the
nine parsed ledger columns.  The state remembers that a content was seen, so
a redelivery is dropped however many batches later it arrives; in the batch
where a content first appears, its smallest delivery id wins, so the result
does not depend on how the stream is cut into batches.  Each batch is written
to a folder of its own exactly once, also across restarts.

Stage 2 reads that sink as a stream: valid rows to the cleaned sink, invalid
rows to the quarantine sink, running collections and exclusion counts as
update-mode aggregates, and weekly collections with a watermark.

Update-mode results are written by ``foreachBatch`` into an upsert log: each
batch appends its changed rows stamped with the batch id, and the current
table is the row with the highest batch id per key.  A replayed batch writes
identical rows under the same id, so restarts never double count.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions import normalise_status
from cohortlens.operators import cleaning
from cohortlens.operators.feed import utc_date
from cohortlens.sources.tables import LEDGER_COLUMNS

_OUT_COLUMNS = ["delivery_id", "received_at", "file_name", "exclusion_reason",
                "months_on_book", "cohort", "payment_amount", "payment_date"]

# State grows with the distinct contents and loans, which need not fit in the executors' memory.
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_IN_MEMORY = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_path(path: str) -> str:
    """A path a file stream can watch: folders as they are, a single file as a
    glob that matches only that file (file streams watch folders or patterns)."""
    head, _, name = path.rstrip("/").rpartition("/")
    if not name.endswith(".parquet") or not name:
        return path
    return f"{head}/[{name[0]}]{name[1:]}"


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder (or file) read as a stream with the schema found there."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def first_deliveries(feed_stream: DataFrame, max_mob: int = cleaning.MAX_MOB) -> DataFrame:
    """Validated first deliveries of each parsed content, from a feed stream in update mode.

    ``current_timestamp`` is one instant a batch, so a content whose first and
    last batch are the same was new in this batch; others are redeliveries.
    """
    parsed = cleaning.parse_ledger(feed_stream.select(*LEDGER_COLUMNS, "delivery_id", "received_at", "file_name"))
    contents = parsed.withColumn("batch_at", F.current_timestamp()).groupBy(*LEDGER_COLUMNS).agg(
        F.min(F.struct("delivery_id", "received_at", "file_name")).alias("first"),
        F.min("batch_at").alias("first_batch"), F.max("batch_at").alias("last_batch"),
    )
    new = contents.where(F.col("first_batch") == F.col("last_batch")).select(*LEDGER_COLUMNS, "first.*")
    return cleaning.label_ledger(new, max_mob).select(*_OUT_COLUMNS)


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, unless the session names a store of its own."""
    if spark.conf.get(_STATE_STORE, None) not in (None, _IN_MEMORY):
        yield
        return
    before = spark.conf.get(_STATE_STORE, None)
    spark.conf.set(_STATE_STORE, _ON_DISK)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_STATE_STORE)
        else:
            spark.conf.set(_STATE_STORE, before)


def _once_writer(folder: str):
    """Appends each batch to ``folder`` exactly once: a finished batch is moved into place whole, a replayed one is skipped."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path
        target, attempt = f"{folder}/batch-{batch_id:08d}", f"{folder}/_attempts/{batch_id:08d}-{uuid.uuid4().hex[:8]}"
        fs = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
        if fs.exists(path(target)):
            return
        batch.write.parquet(attempt)
        if not fs.rename(path(attempt), path(target)):
            raise OSError(f"could not move {attempt} to {target}")
    return write


def run_first_deliveries(spark: SparkSession, feed_path: str, work: str,
                         max_files_per_trigger: int | None = None) -> str:
    """Stage 1: write validated first deliveries, a folder for each batch; returns the pattern of these folders."""
    sink = f"{work}/first_deliveries"
    stream = first_deliveries(read_stream(spark, feed_path, max_files_per_trigger))
    with _state_on_disk(spark):
        _run(stream.writeStream.outputMode("update").foreachBatch(_once_writer(sink)),
             f"{work}/_checkpoints/first_deliveries")
    return f"{sink}/batch-*"


def run_clean_and_quarantine(spark: SparkSession, firsts: str, work: str) -> tuple[str, str]:
    """Stage 2: valid rows to the cleaned sink, invalid rows to quarantine."""
    valid = F.col("exclusion_reason").isNull()
    cleaned, quarantine = f"{work}/cleaned", f"{work}/quarantine"
    _run(read_stream(spark, firsts).where(valid).writeStream.format("parquet").option("path", cleaned),
         f"{work}/_checkpoints/cleaned")
    _run(read_stream(spark, firsts).where(~valid).writeStream.format("parquet").option("path", quarantine),
         f"{work}/_checkpoints/quarantine")
    return cleaned, quarantine


def _upsert_log_writer(folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        stamped = batch.withColumn("_batch", F.lit(batch_id).cast("long"))
        stamped.write.mode("errorifexists").parquet(f"{folder}/batch-{batch_id:08d}-{uuid.uuid4().hex[:8]}")
    return write


def read_upsert_log(spark: SparkSession, folder: str, keys: Sequence[str]) -> DataFrame:
    """The current table of an upsert log: per key, the row of the latest batch."""
    df = spark.read.parquet(f"{folder}/batch-*")
    latest = Window.partitionBy(*keys).orderBy(F.desc("_batch"))
    return df.withColumn("_rank", F.row_number().over(latest)).where(F.col("_rank") == 1).drop("_rank", "_batch")


def run_update_aggregate(spark: SparkSession, aggregated: DataFrame, work: str, name: str) -> str:
    folder = f"{work}/{name}"
    with _state_on_disk(spark):
        _run(aggregated.writeStream.outputMode("update").foreachBatch(_upsert_log_writer(folder)),
             f"{work}/_checkpoints/{name}")
    return folder


def collections_stream(firsts_stream: DataFrame) -> DataFrame:
    """Running collections per cohort and month on book from valid paid firsts."""
    paid = firsts_stream.where(F.col("exclusion_reason").isNull() & (F.col("payment_amount") > 0))
    return paid.groupBy("cohort", "months_on_book").agg(
        F.sum("payment_amount").alias("period_collections_dec"), F.count(F.lit(1)).alias("payments")
    )


def exclusion_counts_stream(firsts_stream: DataFrame) -> DataFrame:
    """Quarantined first deliveries per delivered file and reason."""
    bad = firsts_stream.where(F.col("exclusion_reason").isNotNull())
    return bad.groupBy("file_name", "exclusion_reason").agg(F.count(F.lit(1)).alias("row_count"))


def weekly_collections_stream(firsts_stream: DataFrame, lateness_days: int = 14) -> DataFrame:
    """Weekly (Monday-start) collections by payment date, closed ``lateness_days`` after the week's end.

    A row counts if it was received before its week closed, or has no receipt time.  That depends on
    the row alone, so the result is the same however the stream is cut into
    batches, and a payment dated in the future closes no week.  The state is
    one row per week.
    """
    paid = firsts_stream.where(F.col("exclusion_reason").isNull() & (F.col("payment_amount") > 0))
    start = F.to_date(F.date_trunc("week", "payment_date"))
    in_time = utc_date(F.col("received_at")) < F.date_add(start, 7 + lateness_days)
    return paid.where(F.coalesce(in_time, F.lit(True))).groupBy(start.alias("week_start")).agg(
        F.sum("payment_amount").cast("double").alias("collections"), F.count(F.lit(1)).alias("payments")
    ).select("week_start", F.date_add("week_start", 6).alias("week_end"), "collections", "payments")


# Servicing status events --------------------------------------------------------

def latest_status_stream(status_stream: DataFrame) -> DataFrame:
    """Per loan, the newest status event and its number of distinct status changes.

    State per loan keeps the newest (status time, record time, status) seen
    and the set of distinct (status time, status) pairs, so an event that
    arrives after a newer one never replaces it and repeats change nothing.
    """
    events = status_stream.select(
        "asset_id", "status_at", "recorded_at", normalise_status("status").alias("status")
    )
    return events.groupBy("asset_id").agg(
        F.max(F.struct("status_at", "recorded_at", "status")).alias("best"),
        F.size(F.collect_set(F.struct("status_at", "status"))).cast("long").alias("status_changes"),
    ).select("asset_id", "best.status", "best.status_at", "best.recorded_at", "status_changes")
