"""The shared frames of one report job, built lazily from a ledger DataFrame.

A job asks for the frames it needs; each is defined once, so every output of
a job shares one scan and one deduplication shuffle (Spark reuses identical
exchanges inside a plan, and the report job persists the shared frames
explicitly when it runs several actions).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import cleaning, curves, insights, summaries
from cohortlens.operators.sharing import shared
from cohortlens.session import stored
from cohortlens.sources.tables import read_installments


class LedgerFrames:
    """Lazily defined frames over one raw (text) ledger."""

    def __init__(self, raw: DataFrame, max_mob: int = cleaning.MAX_MOB):
        self.raw = raw
        self.max_mob = max_mob

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, max_mob: int = cleaning.MAX_MOB) -> LedgerFrames:
        return cls(read_installments(spark, data_dir), max_mob)

    @classmethod
    def from_labelled(cls, labelled: DataFrame, max_mob: int = cleaning.MAX_MOB) -> LedgerFrames:
        """Start from an already labelled ledger (for example a stored one)."""
        frames = cls(labelled, max_mob)
        frames.__dict__["labelled"] = labelled
        return frames

    @cached_property
    def parsed(self) -> DataFrame:
        return cleaning.parse_ledger(self.raw)

    @cached_property
    def counted(self) -> DataFrame:
        """Distinct parsed rows with their copy counts (one shared shuffle)."""
        return shared(cleaning.dedupe_ledger(self.parsed))

    @cached_property
    def labelled(self) -> DataFrame:
        """Distinct parsed rows with exclusion reason, or cohort and age."""
        return cleaning.label_ledger(self.counted, self.max_mob).drop("copies")

    @cached_property
    def cleaned(self) -> DataFrame:
        return cleaning.cleaned_installments(self.labelled)

    @cached_property
    def excluded(self) -> DataFrame:
        return cleaning.excluded_rows(self.labelled)

    @cached_property
    def register(self) -> DataFrame:
        return curves.asset_register(self.cleaned)

    @cached_property
    def capital(self) -> DataFrame:
        # Fenced like the deduplicated rows: a job that uses the capital or
        # the curves several ways (filters, outer joins turned inner) would
        # otherwise push different predicates into each copy, and each copy
        # would read the ledger shuffle again.  Both frames are cohort-sized.
        return shared(curves.cohort_capital(self.register))

    @cached_property
    def cells(self) -> DataFrame:
        return curves.period_collections(self.cleaned)

    @cached_property
    def moic(self) -> DataFrame:
        dense = curves.dense_collections(self.cells)
        return shared(curves.curve_metrics(dense, self.capital).select(*curves.MOIC_COLUMNS))

    def with_stored_curves(self) -> LedgerFrames:
        """The same ledger with its curves and capital computed once and stored, for jobs that run several actions."""
        capital = self.capital.select("cohort", F.struct("*").alias("capital"))
        curves_of = self.moic.groupBy("cohort").agg(F.collect_list(F.struct(*curves.MOIC_COLUMNS)).alias("curve"))
        cohorts = stored(capital.join(curves_of, "cohort", "full"), "curves")
        frames = LedgerFrames(self.raw, self.max_mob)
        frames.__dict__["capital"] = cohorts.where(F.col("capital").isNotNull()).select("capital.*")
        frames.__dict__["moic"] = cohorts.select(F.inline("curve"))
        return frames

    def matrix(self, value: str) -> DataFrame:
        """Cohort x age matrix of ``value`` up to the ledger's age limit."""
        return summaries.moic_matrix(self.moic, value, self.max_mob)

    @cached_property
    def summary(self) -> DataFrame:
        return summaries.cohort_summary(self.moic, self.capital)

    @cached_property
    def insights(self) -> DataFrame:
        return insights.cohort_insights(self.moic, self.capital)
