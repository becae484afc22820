"""Check a published report against the ledger as it is now."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import insights
from cohortlens.operators.report_check import differing_figures
from cohortlens.plans.ledger import LedgerFrames
from cohortlens.sources.csv_records import read_quoted_csv
from cohortlens.sources.report_store import find_published

#: Checked tables and the column that names their rows.
KEYS = {"cohort_summary": "cohort", "executive_insights": "cohort", "portfolio_summary": "metric"}


def checked_tables(frames: LedgerFrames) -> dict[str, DataFrame]:
    """The checked tables, computed from a ledger that is read once for all of them."""
    frames = frames.with_stored_curves()
    return {"cohort_summary": frames.summary, "executive_insights": insights.executive_insights(frames.insights),
            "portfolio_summary": insights.portfolio_summary(frames.insights)}


def check_report(spark: SparkSession, published_dir: str, recomputed: dict[str, DataFrame]) -> DataFrame:
    """Every figure of the tables in ``published_dir`` that differs from the recomputed ones."""
    paths = find_published(spark, published_dir, list(recomputed))
    found = [differing_figures(read_quoted_csv(spark, paths[name]), df, name, KEYS[name]) for name, df in recomputed.items()]
    return reduce(DataFrame.unionByName, found)
