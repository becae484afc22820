"""Month-end history equals rebuilding the curves from scratch at each month end."""

from __future__ import annotations

import calendar
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import history
from cohortlens.plans.ledger import LedgerFrames
from tests.oracle import assert_same_rows_frames


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_matches_rebuild_per_month(spark, data_root, folder):
    cleaned = LedgerFrames.from_dir(spark, os.path.join(data_root, folder)).cleaned.cache()
    hist = history.month_end_snapshot_history(cleaned, "2023-07", "2026-06").cache()
    for month in ["2023-09", "2024-06", "2025-01", "2025-06", "2026-06"]:
        y, m = (int(x) for x in month.split("-"))
        end = dt.date(y, m, calendar.monthrange(y, m)[1])
        rebuilt = history.as_of_moic_table(cleaned, end).select(
            "cohort", "months_on_book", "period_collections", "cohort_total_advance", "cumulative_moic"
        )
        got = hist.where(F.col("as_of_month") == month).drop("as_of_month")
        assert_same_rows_frames(got, rebuilt)
    hist.unpersist()
    cleaned.unpersist()
