"""Analysis jobs agree with their reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from cohortlens.plans import analysis, analysis_sql, core_sql
from tests.oracle import assert_same_rows, duck_connection

PAIRS = {
    "latest_asset_status": analysis_sql.LATEST_ASSET_STATUS_SQL,
    "status_mix_by_cohort": analysis_sql.STATUS_MIX_BY_COHORT_SQL,
    "writeoff_rate_by_cohort": analysis_sql.WRITEOFF_RATE_BY_COHORT_SQL,
    "collections_by_status": analysis_sql.COLLECTIONS_BY_STATUS_SQL,
    "ledger_status_reconciliation": analysis_sql.LEDGER_STATUS_RECONCILIATION_SQL,
    "product_cohort_summary": analysis_sql.PRODUCT_COHORT_SUMMARY_SQL,
    "moic_by_branch": analysis_sql.MOIC_BY_BRANCH_SQL,
    "advance_band_curves": analysis_sql.ADVANCE_BAND_CURVES_SQL,
    "branch_league_table": analysis_sql.BRANCH_LEAGUE_TABLE_SQL,
    "zone_channel_summary": analysis_sql.ZONE_CHANNEL_SUMMARY_SQL,
    "asset_moic": analysis_sql.ASSET_MOIC_SQL,
    "asset_threshold_crossings": analysis_sql.ASSET_THRESHOLD_CROSSINGS_SQL,
    "asset_conflicts": analysis_sql.ASSET_CONFLICTS_SQL,
    "missed_slot_streaks": analysis_sql.MISSED_SLOT_STREAKS_SQL,
    "collection_efficiency": analysis_sql.COLLECTION_EFFICIENCY_SQL,
    "money_parse_failures": core_sql.MONEY_PARSE_FAILURES_SQL,
    "date_parse_failures": core_sql.DATE_PARSE_FAILURES_SQL,
    "orphan_payments": analysis_sql.ORPHAN_PAYMENTS_SQL,
    "cohort_coverage_gaps": analysis_sql.COHORT_COVERAGE_GAPS_SQL,
    "mob_row_profile": analysis_sql.MOB_ROW_PROFILE_SQL,
    "unpaid_slot_rates": analysis_sql.UNPAID_SLOT_RATES_SQL,
    "signed_payment_rows": analysis_sql.SIGNED_PAYMENT_ROWS_SQL,
    "duplicate_receipts": analysis_sql.DUPLICATE_RECEIPTS_SQL,
    "excluded_by_cohort": analysis_sql.EXCLUDED_BY_COHORT_SQL,
    "monthly_cash_collections": analysis_sql.MONTHLY_CASH_COLLECTIONS_SQL,
    "cohort_rank_at_mob": analysis_sql.COHORT_RANK_AT_MOB_SQL,
    "cohort_vs_average_curve": analysis_sql.COHORT_VS_AVERAGE_CURVE_SQL,
    "chain_ladder_projection": analysis_sql.CHAIN_LADDER_PROJECTION_SQL,
    "projected_breakeven": analysis_sql.PROJECTED_BREAKEVEN_SQL,
    "as_of_moic_table": analysis_sql.AS_OF_MOIC_TABLE_SQL,
    "feed_validation": analysis_sql.FEED_VALIDATION_SQL,
    "feed_redelivery_dedupe": analysis_sql.FEED_REDELIVERY_DEDUPE_SQL,
    "feed_file_audit": analysis_sql.FEED_FILE_AUDIT_SQL,
    "moic_restatement": analysis_sql.MOIC_RESTATEMENT_SQL,
    "month_end_snapshot_history": analysis_sql.MONTH_END_SNAPSHOT_HISTORY_SQL,
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duck_connection(path)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, dataset, name):
    path, con = dataset
    df = getattr(analysis, name)(spark, path)
    assert_same_rows(df, con, PAIRS[name], rel=1e-9)
