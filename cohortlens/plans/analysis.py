"""Analysis jobs beyond the core report: servicing status, branches, assets,
data quality, curve comparisons, projections, history and delivery feeds.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import (
    assets,
    branches,
    cleaning,
    feed,
    history,
    projection,
    quality,
    servicing,
)
from cohortlens.functions import clean_asset_id
from cohortlens.plans.ledger import LedgerFrames
from cohortlens.session import new_work_dir
from cohortlens.sources.partitioned import store_by
from cohortlens.sources.tables import (
    LEDGER_COLUMNS,
    read_asset_status,
    read_branches,
    read_feed,
    read_installments,
)

# Cut-off of the ledger extract; later rows are scheduled slots or deliveries.
EXTRACT_DATE = dt.date(2026, 6, 30)
# Month-end reporting date used by the as-of curves.
AS_OF_DATE = dt.date(2025, 6, 30)


# Servicing status ---------------------------------------------------------------

def latest_asset_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loan's current servicing status with normalised text."""
    return servicing.latest_asset_status(read_asset_status(spark, data_dir))


def _assets_with_status(spark: SparkSession, data_dir: str) -> tuple[LedgerFrames, DataFrame]:
    frames = LedgerFrames.from_dir(spark, data_dir)
    latest = servicing.latest_asset_status(read_asset_status(spark, data_dir))
    return frames, servicing.assets_with_status(frames.register, latest)


def status_mix_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assets and advance per cohort and current status."""
    return servicing.status_mix_by_cohort(_assets_with_status(spark, data_dir)[1])


def writeoff_rate_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of loans written off or repossessed per cohort."""
    return servicing.writeoff_rate_by_cohort(_assets_with_status(spark, data_dir)[1])


def collections_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance, collections and MOIC to date per current status."""
    frames, with_status = _assets_with_status(spark, data_dir)
    return servicing.collections_by_status(with_status, servicing.asset_collections(frames.cleaned))


def ledger_status_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan ids in both systems, only in the ledger, only in servicing."""
    raw_ids = read_installments(spark, data_dir, ["asset_id"])
    ledger_ids = raw_ids.select(clean_asset_id("asset_id").alias("asset_id")).where(F.col("asset_id").isNotNull())
    return servicing.ledger_status_reconciliation(ledger_ids, read_asset_status(spark, data_dir))


def product_cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recovery by device tier, installment plan and cohort."""
    frames = LedgerFrames.from_dir(spark, data_dir)
    return servicing.product_cohort_summary(frames.register, frames.cleaned, read_asset_status(spark, data_dir))


# Branches -----------------------------------------------------------------------

def moic_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vintage curves per selling branch and cohort."""
    frames = LedgerFrames.from_dir(spark, data_dir)
    return branches.moic_by_branch(frames.cleaned, frames.register)


def branch_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branches ranked by recovery rate."""
    frames = LedgerFrames.from_dir(spark, data_dir)
    return branches.branch_league_table(read_branches(spark, data_dir), frames.cleaned, frames.register)


def zone_channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recovery by sales zone, channel and cohort."""
    frames = LedgerFrames.from_dir(spark, data_dir)
    return branches.zone_channel_summary(read_branches(spark, data_dir), frames.cleaned, frames.register)


def advance_band_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vintage curves per loan size band."""
    frames = LedgerFrames.from_dir(spark, data_dir)
    return branches.advance_band_curves(frames.cleaned, frames.register)


# Assets -------------------------------------------------------------------------

def asset_moic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-asset collections, MOIC and share of installments paid."""
    frames = LedgerFrames.from_dir(spark, data_dir)
    return assets.asset_moic(frames.register, frames.cleaned)


def asset_threshold_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asset, the first ages at which it repays its advance and 1.3 times it."""
    frames = LedgerFrames.from_dir(spark, data_dir)
    return assets.asset_threshold_crossings(frames.register, frames.cleaned)


def asset_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assets whose valid rows disagree on cohort or advance."""
    frames = LedgerFrames.from_dir(spark, data_dir)
    return assets.asset_conflicts(frames.cleaned, frames.register)


def missed_slot_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asset, the longest run of unpaid due dates up to the extract date."""
    frames = LedgerFrames.from_dir(spark, data_dir)
    return assets.missed_slot_streaks(frames.register, frames.cleaned, EXTRACT_DATE)


def collection_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort, collections as a share of installments due."""
    frames = LedgerFrames.from_dir(spark, data_dir)
    return assets.collection_efficiency(frames.register, frames.summary)


# Data quality -------------------------------------------------------------------

def money_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money texts that cannot be read, per column, with counts."""
    return cleaning.money_parse_failures(read_installments(spark, data_dir, cleaning.MONEY_COLUMNS))


def date_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date texts that cannot be read, per column, with counts."""
    return cleaning.date_parse_failures(read_installments(spark, data_dir, cleaning.DATE_COLUMNS))


def orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collections without an asset id, per cohort."""
    return quality.orphan_payments(LedgerFrames.from_dir(spark, data_dir).cleaned)


def cohort_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohorts with assets but no payments, or payments but no assets."""
    frames = LedgerFrames.from_dir(spark, data_dir)
    return quality.cohort_coverage_gaps(frames.capital, frames.cells)


def mob_row_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, paid and unpaid rows and amounts per month on book."""
    return quality.mob_row_profile(LedgerFrames.from_dir(spark, data_dir).cleaned)


def unpaid_slot_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of unpaid installment slots per cohort and month on book."""
    return quality.unpaid_slot_rates(LedgerFrames.from_dir(spark, data_dir).cleaned)


def signed_payment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collections written with a minus sign, per cohort."""
    return quality.signed_payment_rows(
        read_installments(spark, data_dir, ["origination_date", "payment_amount"])
    )


def duplicate_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt numbers on more than one distinct parsed row."""
    return quality.duplicate_receipts(cleaning.distinct_ledger(LedgerFrames.from_dir(spark, data_dir).parsed))


def excluded_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows by origination cohort and reason."""
    return quality.excluded_by_cohort(LedgerFrames.from_dir(spark, data_dir).excluded)


def monthly_cash_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collections by calendar month of payment."""
    return quality.monthly_cash_collections(LedgerFrames.from_dir(spark, data_dir).cleaned)


# Curve comparisons and projections ------------------------------------------------

def cohort_rank_at_mob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohorts ranked against each other at equal age."""
    return projection.cohort_rank_at_mob(LedgerFrames.from_dir(spark, data_dir).moic)


def cohort_vs_average_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cohort against the average cohort at the same age."""
    return projection.cohort_vs_average_curve(LedgerFrames.from_dir(spark, data_dir).moic)


def chain_ladder_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative MOIC projected to month 24 with pooled development factors."""
    return projection.chain_ladder_projection(LedgerFrames.from_dir(spark, data_dir).moic)


def projected_breakeven(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual or projected month of breakeven per cohort."""
    moic = LedgerFrames.from_dir(spark, data_dir).moic
    return projection.projected_breakeven(moic, projection.chain_ladder_projection(moic))


# History ------------------------------------------------------------------------

def as_of_moic_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vintage curves as they stood at the month-end reporting date."""
    return history.as_of_moic_table(LedgerFrames.from_dir(spark, data_dir).cleaned, AS_OF_DATE)


def month_end_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curves as of every month end from 2023-07 to the extract month.

    Each month end's snapshot is written to a folder of its own below the shared
    work folder, and all are read back from there.
    """
    found = history.month_end_snapshot_history(LedgerFrames.from_dir(spark, data_dir).cleaned, "2023-07", "2026-06")
    return store_by(found, "as_of_month", new_work_dir(spark, "snapshots"))


# Delivery feed --------------------------------------------------------------------

def _parsed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.parse_feed(read_feed(spark, data_dir))


def feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered row validated, with cohort and age when valid.

    The whole rows are written below the shared work folder, invalid ones with
    their reason to a quarantine apart from the valid ones.
    """
    validated = feed.validate_feed(_parsed_feed(spark, data_dir)).withColumn("quarantined", F.col("exclusion_reason").isNotNull())
    return feed.feed_validation(store_by(validated, "quarantined", new_work_dir(spark, "validated-feed")))


def feed_redelivery_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct delivered contents with their first delivery and redelivery counts."""
    return feed.feed_redelivery_dedupe(_parsed_feed(spark, data_dir))


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: rows, redeliveries, invalid and late rows."""
    return feed.feed_file_audit(_parsed_feed(spark, data_dir))


def ledger_with_feed(spark: SparkSession, data_dir: str) -> LedgerFrames:
    """Ledger frames over the extract together with every delivered row."""
    raw = read_installments(spark, data_dir).unionByName(read_feed(spark, data_dir).select(*LEDGER_COLUMNS))
    return LedgerFrames(raw)


def moic_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curves before and after the delivered rows, per cohort and age."""
    before = LedgerFrames.from_dir(spark, data_dir).moic
    after = ledger_with_feed(spark, data_dir).moic
    b = before.select("cohort", "months_on_book",
                      F.col("period_collections").alias("period_collections_before"),
                      F.col("cumulative_moic").alias("cumulative_moic_before"))
    a = after.select("cohort", "months_on_book",
                     F.col("period_collections").alias("period_collections_after"),
                     F.col("cumulative_moic").alias("cumulative_moic_after"))
    out = b.join(a, ["cohort", "months_on_book"], "full")
    changed = ~(
        F.col("period_collections_before").eqNullSafe(F.col("period_collections_after"))
        & F.col("cumulative_moic_before").eqNullSafe(F.col("cumulative_moic_after"))
    )
    return out.select(
        "cohort", "months_on_book", "period_collections_before", "period_collections_after",
        "cumulative_moic_before", "cumulative_moic_after", changed.alias("changed"),
    )

