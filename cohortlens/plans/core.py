"""Jobs of the vintage report: each reads a data folder and returns one table.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the ledger
tables as ``<name>.parquet``, and returns a lazy DataFrame.  The jobs share
their definitions through :class:`LedgerFrames`, so each is one Spark plan
with a single scan of the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import chart_data, cleaning, curves, insights, summaries
from cohortlens.plans.ledger import LedgerFrames
from cohortlens.session import new_work_dir
from cohortlens.sources.cleaned_store import write_cleaned_store
from cohortlens.sources.tables import read_installments


def parse_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct money text of the ledger with its parsed amount."""
    return cleaning.money_texts(read_installments(spark, data_dir, cleaning.MONEY_COLUMNS))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct date text of the ledger with its parsed timestamp."""
    return cleaning.date_texts(read_installments(spark, data_dir, cleaning.DATE_COLUMNS))


def dedupe_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct parsed ledger rows with the number of raw rows behind each."""
    return LedgerFrames.from_dir(spark, data_dir).counted


def months_on_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months on book and cohort for every distinct parsed date pair."""
    return cleaning.date_pairs(read_installments(spark, data_dir, cleaning.DATE_COLUMNS))


def load_and_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct parsed row with its exclusion reason, or its cohort and age.

    The rows are written to a cleaned and a quarantined table with their counts,
    below the shared work folder, and read back from there.
    """
    return write_cleaned_store(LedgerFrames.from_dir(spark, data_dir).counted, new_work_dir(spark, "cleaned-ledger")).labelled


def excluded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows with the first rule each breaks."""
    return LedgerFrames.from_dir(spark, data_dir).excluded


def cleaned_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid distinct rows, unpaid amounts as 0, with months on book and cohort."""
    return LedgerFrames.from_dir(spark, data_dir).cleaned


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, duplicate, excluded and cleaned row counts; cohorts and assets kept."""
    return cleaning.cleaning_audit(LedgerFrames.from_dir(spark, data_dir).counted)


def exclusion_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Excluded rows per reason, most frequent first."""
    return cleaning.exclusion_breakdown(LedgerFrames.from_dir(spark, data_dir).excluded)


def asset_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per asset: cohort and advance of its first cleaned row."""
    return LedgerFrames.from_dir(spark, data_dir).register.select("asset_id", "cohort", "total_advance")


def cohort_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assets and total advance per cohort: the MOIC denominator."""
    return LedgerFrames.from_dir(spark, data_dir).capital


def period_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive collections per cohort and month on book."""
    return LedgerFrames.from_dir(spark, data_dir).cells


def dense_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collections zero-filled between each cohort's first and last paid age."""
    return curves.dense_collections(LedgerFrames.from_dir(spark, data_dir).cells)


def moic_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free vintage curves with payment, cumulative and net MOIC."""
    return LedgerFrames.from_dir(spark, data_dir).moic


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One KPI row per cohort."""
    return LedgerFrames.from_dir(spark, data_dir).summary


def cumulative_moic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort x age matrix of cumulative MOIC, ages 0 to 24."""
    return LedgerFrames.from_dir(spark, data_dir).matrix("cumulative_moic")


def payment_moic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort x age matrix of payment MOIC, ages 0 to 24."""
    return LedgerFrames.from_dir(spark, data_dir).matrix("payment_moic")


def latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cohort's last curve point."""
    return summaries.latest_position(LedgerFrames.from_dir(spark, data_dir).moic)


def threshold_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ages at which cumulative MOIC reaches 1.0 and 1.3."""
    return summaries.threshold_crossings(LedgerFrames.from_dir(spark, data_dir).moic)


def executive_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status, seasoning, latest position, crossings, shares and rank per cohort."""
    return insights.executive_insights(LedgerFrames.from_dir(spark, data_dir).insights)


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six portfolio metrics as (metric, value, unit) rows."""
    return insights.portfolio_summary(LedgerFrames.from_dir(spark, data_dir).insights)


def curve_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One diagnostic row over all curves."""
    return chart_data.curve_diagnostics(LedgerFrames.from_dir(spark, data_dir).moic)


def curve_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart-ready cumulative and net MOIC series."""
    return chart_data.curve_series(LedgerFrames.from_dir(spark, data_dir).moic)


def moic_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete cohort x observed-age grid of cumulative MOIC."""
    return chart_data.moic_heatmap(LedgerFrames.from_dir(spark, data_dir).moic)


def recovery_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohorts ranked by peak cumulative MOIC with spread and recovered flag."""
    return chart_data.recovery_ranking(LedgerFrames.from_dir(spark, data_dir).summary)


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of headline figures."""
    frames = LedgerFrames.from_dir(spark, data_dir)
    return chart_data.dashboard_kpis(frames.moic, frames.insights)


def cohort_curve_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curves of the default selected cohorts, in age order."""
    return chart_data.cohort_curve_slice(LedgerFrames.from_dir(spark, data_dir).moic)


def ledger_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten cleaned rows in a fixed order."""
    return chart_data.ledger_preview(LedgerFrames.from_dir(spark, data_dir).cleaned)
