"""A stored, labelled ledger kept current by applying deliveries in batches.

Layout below the store folder:

* ``batches/batch-<seq>-<id>/rows``      labelled distinct rows added by the
  batch, partitioned by payment month (``pay_month``, such as 202401, or 0 for
  none), written first;
* ``batches/batch-<seq>-<id>/applied``   delivery ids the batch applied,
  written last - its ``_SUCCESS`` marker commits the batch;
* ``register/v-<n>-<id>``                asset register versions, each with
  the first-row fields of every asset and whether it came from the ledger;
  ``n`` is the number of batches that the version covers.

The register is brought up to date from the batches it doesn't cover yet, both
after a batch is written and before the next one, so a stop between the two
writes leaves nothing out.

Readers see committed batches only, so a refresh stopped part-way leaves no
trace and a rerun applies exactly the deliveries not yet recorded.  New rows
are compared only with stored rows of the payment months they fall in
(partition pruning), so a refresh does not shuffle the whole store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.dates import cohort_label
from cohortlens.operators import curves
from cohortlens.operators.cleaning import label_ledger
from cohortlens.operators.curves import null_safe_join
from cohortlens.plans.ledger import LedgerFrames
from cohortlens.sources.tables import LEDGER_COLUMNS

LABELLED_COLUMNS = [*LEDGER_COLUMNS, "exclusion_reason", "months_on_book", "cohort"]
#: What makes two rows the same; a null payment isn't a payment of 0.
CONTENT_COLUMNS = [c for c in LEDGER_COLUMNS if c != "payment_amount"] + ["parsed_payment"]
NO_MONTH = "none"

# Stored row schema; ``pay_month`` is the partition column.
ROW_SCHEMA = (
    "asset_id string, origination_date timestamp_ntz, total_advance decimal(18,4), "
    "total_emi decimal(18,4), payment_date timestamp_ntz, payment_amount decimal(18,4), "
    "receipt_no string, branch_id bigint, remarks string, exclusion_reason string, "
    "months_on_book int, cohort string, parsed_payment decimal(18,4), pay_month string"
)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_folders(spark: SparkSession, folder: str, prefix: str, marker: str) -> list[str]:
    """Folders ``<prefix>..-<number>-..`` below ``folder`` that hold ``marker``, by number."""
    fs, root = _fs(spark, folder)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix):
            path = st.getPath().toString()
            mfs, mp = _fs(spark, f"{path}/{marker}")
            if mfs.exists(mp):
                out.append(path)
    return sorted(out, key=lambda p: int(p.rsplit("/", 1)[1].split("-")[1]))


class LedgerStore:
    """A labelled ledger stored under ``root`` and refreshed from deliveries."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # Reading ---------------------------------------------------------------

    def batches(self) -> list[str]:
        return committed_folders(self.spark, f"{self.root}/batches", "batch-", "applied/_SUCCESS")

    def rows(self, months: list[int] | None = None) -> DataFrame:
        """Stored labelled rows, optionally only those of some payment months."""
        paths = [f"{b}/rows" for b in self.batches()]
        if not paths:
            raise FileNotFoundError(f"empty ledger store {self.root}")
        parts = []
        for path in paths:
            part = self.spark.read.schema(ROW_SCHEMA).option("basePath", path).parquet(path)
            parts.append(part.where(_month_number("pay_month").isin(months)) if months is not None else part)
        df = parts[0]
        for part in parts[1:]:
            df = df.unionByName(part)
        return df

    def labelled(self) -> DataFrame:
        return self.rows().select(*LABELLED_COLUMNS)

    def applied_ids(self) -> DataFrame:
        paths = [f"{b}/applied" for b in self.batches()]
        return self.spark.read.parquet(*paths)

    def register_versions(self) -> list[str]:
        return committed_folders(self.spark, f"{self.root}/register", "v-", "_SUCCESS")

    def register(self) -> DataFrame:
        versions = self.register_versions()
        if not versions:
            raise FileNotFoundError(f"no asset register in {self.root}")
        return self.spark.read.parquet(versions[-1])

    # Writing ---------------------------------------------------------------

    def _write_batch(self, labelled: DataFrame, delivery_ids: DataFrame) -> str:
        seq = len(self.batches())
        batch = f"{self.root}/batches/batch-{seq:06d}-{uuid.uuid4().hex[:8]}"
        rows = labelled.withColumn("pay_month", _pay_month())
        rows.write.mode("errorifexists").partitionBy("pay_month").parquet(f"{batch}/rows")
        delivery_ids.select("delivery_id").write.mode("errorifexists").parquet(f"{batch}/applied")
        return batch

    def _update_register(self) -> None:
        """Fold the batches that the newest register doesn't cover into a new version."""
        versions, batches = self.register_versions(), self.batches()
        covered = int(versions[-1].rsplit("/", 1)[1].split("-")[1]) if versions else 0
        if covered == len(batches):
            return
        if covered:
            register = self.register()
        else:
            register = _register_keys(self._batch_rows(batches[0])).withColumn("from_ledger", F.lit(True))
        for batch in batches[max(covered, 1):]:
            register = _merge_registers(register, _register_keys(self._batch_rows(batch)))
        name = f"v-{len(batches):06d}-{uuid.uuid4().hex[:8]}"
        register.write.mode("errorifexists").parquet(f"{self.root}/register/{name}")

    def initialise(self, ledger_raw: DataFrame) -> None:
        """Store the labelled extract as the first batch and the first register."""
        if not self.batches():
            none = self.spark.createDataFrame([], "delivery_id bigint")
            self._write_batch(_labelled_with_parsed_payment(ledger_raw), none)
        self._update_register()

    def apply(self, feed: DataFrame) -> int:
        """Apply the deliveries not yet recorded; returns the number applied."""
        self._update_register()
        pending = feed.join(self.applied_ids(), "delivery_id", "left_anti").cache()
        delivered = _labelled_with_parsed_payment(pending.select(*LEDGER_COLUMNS)).cache()
        try:
            count = pending.count()
            if count == 0:
                return 0
            months = [r.m for r in delivered.select(_pay_month().alias("m")).distinct().collect()]
            known = self.rows(months).select(*CONTENT_COLUMNS)
            fresh = null_safe_join(delivered, known, CONTENT_COLUMNS, "left_anti")
            self._write_batch(fresh, pending)
            self._update_register()
            return count
        finally:
            delivered.unpersist()
            pending.unpersist()

    def _batch_rows(self, batch: str) -> DataFrame:
        path = f"{batch}/rows"
        return self.spark.read.schema(ROW_SCHEMA).option("basePath", path).parquet(path).select(*LABELLED_COLUMNS)


def _pay_month() -> Column:
    """The payment month as a number, by which Spark sorts rows into folders faster than by text."""
    return F.coalesce(F.year("payment_date") * 100 + F.month("payment_date"), F.lit(0))


def _month_number(pay_month: str) -> Column:
    """The number of a stored month; older batches name their folders ``2024-01`` and ``none``."""
    return F.coalesce(F.translate(pay_month, "-", "").try_cast("int"), F.lit(0))


def _labelled_with_parsed_payment(raw: DataFrame) -> DataFrame:
    """Labelled distinct rows that also keep the payment as parsed, before a null became 0."""
    counted = LedgerFrames(raw).counted.withColumn("parsed_payment", F.col("payment_amount"))
    return label_ledger(counted).drop("copies")


def _register_keys(labelled: DataFrame) -> DataFrame:
    """Per asset, the minimum first-row ordering struct over its cleaned rows."""
    cleaned = labelled.where(F.col("exclusion_reason").isNull() & F.col("asset_id").isNotNull())
    return cleaned.groupBy("asset_id").agg(F.min(curves.first_row_struct("total_emi", "branch_id")).alias("key"))


def _merge_registers(current: DataFrame, update: DataFrame) -> DataFrame:
    cur = current.select("asset_id", F.col("key").alias("cur_key"), "from_ledger")
    upd = update.select("asset_id", F.col("key").alias("upd_key"))
    joined = cur.join(upd, "asset_id", "full")
    key = F.when(F.col("cur_key").isNull(), F.col("upd_key")).when(
        F.col("upd_key").isNull(), F.col("cur_key")
    ).otherwise(F.least(F.col("cur_key"), F.col("upd_key")))
    return joined.select(
        "asset_id", key.alias("key"), F.coalesce(F.col("from_ledger"), F.lit(False)).alias("from_ledger")
    )


def register_view(register: DataFrame) -> DataFrame:
    """The stored register as ``(asset_id, cohort, total_advance, source)``."""
    return register.select(
        "asset_id",
        cohort_label("key.origination_date").alias("cohort"),
        F.col("key.total_advance").alias("total_advance"),
        F.when(F.col("from_ledger"), F.lit("ledger")).otherwise(F.lit("feed")).alias("source"),
    )
