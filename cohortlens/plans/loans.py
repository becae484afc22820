"""Jobs over loans and their agreed terms: settlement, arrears and returns.

Each takes ``(spark, data_dir)``, where ``data_dir`` also holds
``loan_terms.parquet``, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import arrears, returns
from cohortlens.operators import loan_tape as tapes
from cohortlens.plans.ledger import LedgerFrames
from cohortlens.session import new_work_dir
from cohortlens.sources.partitioned import store_by
from cohortlens.sources.report_store import new_run_dir, publish_run
from cohortlens.sources.tables import read_asset_status, read_branches, read_loan_terms

#: Reported month ends, as month numbers: 2023-07 to 2026-06.
FIRST_MONTH, LAST_MONTH = 2023 * 12 + 6, 2026 * 12 + 5


def slot_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each scheduled installment was settled, and how late."""
    return arrears.slot_settlement(LedgerFrames.from_dir(spark, data_dir).cleaned, read_loan_terms(spark, data_dir))


def _positions(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = LedgerFrames.from_dir(spark, data_dir).cleaned
    return arrears.month_end_positions(cleaned, read_loan_terms(spark, data_dir), FIRST_MONTH, LAST_MONTH)


def portfolio_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans and money owed by arrears bucket at every month end."""
    return arrears.portfolio_at_risk(_positions(spark, data_dir))


def arrears_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How loans move between arrears buckets from one month end to the next."""
    return arrears.arrears_roll_rates(_positions(spark, data_dir))


def cohort_irr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cohort's internal rate of return on its advance."""
    frames = LedgerFrames.from_dir(spark, data_dir)
    return returns.cohort_irr(frames.moic, frames.capital)


def write_loan_tape(spark: SparkSession, data_dir: str, tape_dir: str) -> None:
    """Replace the tape in ``tape_dir`` as a whole.

    ``loans`` holds all loans in a folder for each cohort, ``incomplete`` those with
    unknown facts, and ``control_totals`` the sums per cohort.
    """
    frames = LedgerFrames.from_dir(spark, data_dir)
    tape = tapes.loan_tape(frames.register, frames.cleaned, read_loan_terms(spark, data_dir), read_asset_status(spark, data_dir),
                           read_branches(spark, data_dir), LAST_MONTH)
    run_dir = new_run_dir(tape_dir)
    stored = store_by(tape, "cohort", f"{run_dir}/loans")
    stored.where("incomplete").write.parquet(f"{run_dir}/incomplete")
    tapes.control_totals(stored).coalesce(1).write.parquet(f"{run_dir}/control_totals")
    publish_run(spark, run_dir, tape_dir)


def loan_tape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the loan tape below the shared work folder and return its loans."""
    tape_dir = new_work_dir(spark, "loan-tape")
    write_loan_tape(spark, data_dir, tape_dir)
    loans = spark.read.parquet(f"{tape_dir}/loans")
    return loans.select("asset_id", loans["cohort"].cast("string"), *[c for c in loans.columns if c not in ("asset_id", "cohort")])
