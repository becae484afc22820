"""A ledger cleaned once and stored: kept rows, quarantined rows and the audit of both.

One job labels the distinct rows and writes them to two tables, split by
whether a rule excludes them, and counts them on the way.  ``counts`` is written
last, so a store without it comes from a run that was stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import cleaning
from cohortlens.sources.counting import write_counted

COUNT_COLUMNS = ["raw_rows", "duplicate_rows", "excluded_rows", "cleaned_rows", "cohorts", "assets"]


class CleanedStore:
    """The tables below one folder."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.path = path
        self.labelled = spark.read.schema(f"{schema}, excluded boolean").parquet(f"{path}/rows")
        self.excluded = cleaning.excluded_rows(self.labelled.where("excluded").drop("excluded"))
        self.cleaned = cleaning.cleaned_installments(self.labelled.where("not excluded").drop("excluded"))
        self.labelled = self.labelled.drop("excluded")

    @property
    def counts(self) -> DataFrame:
        """One row with the figures of ``cleaning.cleaning_audit``."""
        return self.labelled.sparkSession.read.parquet(f"{self.path}/counts")


def write_cleaned_store(counted: DataFrame, path: str, max_mob: int = cleaning.MAX_MOB) -> CleanedStore:
    """Label the distinct rows in ``counted`` (with ``copies``) and store them below ``path``, a new folder."""
    spark = counted.sparkSession
    labelled = cleaning.label_ledger(counted, max_mob)
    reason = F.col("exclusion_reason")
    seen = write_counted(
        labelled.withColumn("excluded", reason.isNotNull()),
        lambda df: df.drop("copies").write.partitionBy("excluded").parquet(f"{path}/rows"),
        raw=F.sum("copies"), rows=F.count(F.lit(1)), excluded=F.count_if(reason.isNotNull()))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in labelled.drop("copies").schema)
    store = CleanedStore(spark, path, schema)
    kept = store.cleaned.agg(F.count_distinct("cohort").alias("cohorts"), F.count_distinct("asset_id").alias("assets")).first()
    figures = [seen["raw"], seen["raw"] - seen["rows"], seen["excluded"], seen["rows"] - seen["excluded"], *kept]
    spark.createDataFrame([figures], ", ".join(f"{c} long" for c in COUNT_COLUMNS)).coalesce(1).write.parquet(f"{path}/counts")
    return store
