"""Report, refresh, stream, preview and heavy-hitter jobs agree with reference SQL."""

from __future__ import annotations

import os

import pytest

from cohortlens.plans import analysis_sql, core, core_sql, estimates, refresh, report, streams
from tests.oracle import assert_same_rows, duck_connection

PAIRS = [
    (core.ledger_preview, core_sql.LEDGER_PREVIEW_SQL),
    (report.vintage_report, core_sql.VINTAGE_REPORT_SQL),
    (refresh.incremental_ledger_refresh, analysis_sql.INCREMENTAL_LEDGER_REFRESH_SQL),
    (refresh.asset_register_upsert, analysis_sql.ASSET_REGISTER_UPSERT_SQL),
    (streams.streaming_clean_and_quarantine, analysis_sql.STREAMING_CLEAN_AND_QUARANTINE_SQL),
    (streams.streaming_moic_collections, analysis_sql.STREAMING_MOIC_COLLECTIONS_SQL),
    (streams.streaming_exclusion_counts, analysis_sql.STREAMING_EXCLUSION_COUNTS_SQL),
    (streams.streaming_latest_status, analysis_sql.STREAMING_LATEST_STATUS_SQL),
    (estimates.approx_branch_heavy_hitters, analysis_sql.APPROX_BRANCH_HEAVY_HITTERS_SQL),
]


@pytest.mark.parametrize("job, sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_reference_sql(spark, data_root, job, sql):
    path = os.path.join(data_root, "odd")
    assert_same_rows(job(spark, path), duck_connection(path), sql)
