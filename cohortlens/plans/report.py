"""The whole vintage report: ledger in, eight tables out.

Steps: check the ledger's required columns (nothing is written if any is
missing); parse, deduplicate and label the ledger once and store it below the
shared work folder, so that later steps and retried tasks read the stored rows
instead of parsing the raw ledger again; compute the curves and the cohorts'
capital from them once; write the eight tables, counting rows on the way; put them in place of the earlier report as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import insights
from cohortlens.plans.ledger import LedgerFrames
from cohortlens.session import new_work_dir
from cohortlens.sources import report_store
from cohortlens.sources.cleaned_store import write_cleaned_store
from cohortlens.sources.csv_ledger import MissingColumnsError
from cohortlens.sources.tables import read_installments

REQUIRED_COLUMNS = [
    "asset_id",
    "origination_date",
    "total_advance",
    "total_emi",
    "payment_date",
    "payment_amount",
]

# Report tables in write order; the flag marks ledger-sized tables.
REPORT_TABLES = [
    ("cleaned_installments", True),
    ("excluded_rows", True),
    ("moic_table", False),
    ("cohort_summary", False),
    ("executive_insights", False),
    ("cumulative_moic_matrix", False),
    ("payment_moic_matrix", False),
    ("portfolio_summary", False),
]

# Row order inside each cohort-sized file: chronological, or by rank.
REPORT_ORDER = {
    "moic_table": ["cohort", "months_on_book"],
    "cohort_summary": ["cohort"],
    "executive_insights": ["insight_rank"],
    "cumulative_moic_matrix": ["cohort"],
    "payment_moic_matrix": ["cohort"],
}


def check_required_columns(raw: DataFrame) -> None:
    missing = [c for c in REQUIRED_COLUMNS if c not in raw.columns]
    if missing:
        raise MissingColumnsError(missing)


def run_report(spark: SparkSession, raw: DataFrame, report_dir: str) -> DataFrame:
    """Replace the report in ``report_dir`` by the eight tables of the ledger ``raw``.

    Returns ``(table_name, row_count)`` for the written tables.
    """
    check_required_columns(raw)
    store = write_cleaned_store(LedgerFrames(raw).counted, new_work_dir(spark, "report-ledger"))
    frames = LedgerFrames.from_labelled(store.labelled).with_stored_curves()

    cohort_frame = frames.insights.cache()
    tables = {
        "cleaned_installments": store.cleaned,
        "excluded_rows": store.excluded,
        "moic_table": frames.moic,
        "cohort_summary": frames.summary,
        "executive_insights": insights.executive_insights(cohort_frame),
        "cumulative_moic_matrix": frames.matrix("cumulative_moic"),
        "payment_moic_matrix": frames.matrix("payment_moic"),
        "portfolio_summary": insights.portfolio_summary(cohort_frame),
    }
    run_dir = report_store.new_run_dir(report_dir)
    counts = [
        (name, report_store.write_csv_table(tables[name], f"{run_dir}/{name}", single_file=not ledger_sized,
                                            order=REPORT_ORDER.get(name)))
        for name, ledger_sized in REPORT_TABLES
    ]
    cohort_frame.unpersist()
    report_store.publish_run(spark, run_dir, report_dir)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def vintage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report over a data folder's ledger into a fresh shared report folder."""
    report_dir = new_work_dir(spark, "vintage-report")
    return run_report(spark, read_installments(spark, data_dir), report_dir)
