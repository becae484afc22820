"""Each report job agrees with its reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from cohortlens.plans import core, core_sql
from tests.oracle import assert_same_rows, duck_connection

PAIRS = {
    "parse_money": core_sql.PARSE_MONEY_SQL,
    "parse_dates": core_sql.PARSE_DATES_SQL,
    "dedupe_ledger": core_sql.DEDUPE_LEDGER_SQL,
    "months_on_book": core_sql.MONTHS_ON_BOOK_SQL,
    "load_and_clean": core_sql.LOAD_AND_CLEAN_SQL,
    "excluded_rows": core_sql.EXCLUDED_ROWS_SQL,
    "cleaned_installments": core_sql.CLEANED_INSTALLMENTS_SQL,
    "cleaning_audit": core_sql.CLEANING_AUDIT_SQL,
    "exclusion_breakdown": core_sql.EXCLUSION_BREAKDOWN_SQL,
    "asset_register": core_sql.ASSET_REGISTER_SQL,
    "cohort_capital": core_sql.COHORT_CAPITAL_SQL,
    "period_collections": core_sql.PERIOD_COLLECTIONS_SQL,
    "dense_collections": core_sql.DENSE_COLLECTIONS_SQL,
    "moic_table": core_sql.MOIC_TABLE_SQL,
    "cohort_summary": core_sql.COHORT_SUMMARY_SQL,
    "cumulative_moic_matrix": core_sql.CUMULATIVE_MOIC_MATRIX_SQL,
    "payment_moic_matrix": core_sql.PAYMENT_MOIC_MATRIX_SQL,
    "latest_position": core_sql.LATEST_POSITION_SQL,
    "threshold_crossings": core_sql.THRESHOLD_CROSSINGS_SQL,
    "executive_insights": core_sql.EXECUTIVE_INSIGHTS_SQL,
    "portfolio_summary": core_sql.PORTFOLIO_SUMMARY_SQL,
    "curve_diagnostics": core_sql.CURVE_DIAGNOSTICS_SQL,
    "curve_series": core_sql.CURVE_SERIES_SQL,
    "moic_heatmap": core_sql.MOIC_HEATMAP_SQL,
    "recovery_ranking": core_sql.RECOVERY_RANKING_SQL,
    "dashboard_kpis": core_sql.DASHBOARD_KPIS_SQL,
    "cohort_curve_slice": core_sql.COHORT_CURVE_SLICE_SQL,
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, data_root):
    import os

    path = os.path.join(data_root, request.param)
    return path, duck_connection(path)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, dataset, name):
    path, con = dataset
    df = getattr(core, name)(spark, path)
    assert_same_rows(df, con, PAIRS[name])
