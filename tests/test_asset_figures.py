"""Per-asset figures against values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cohortlens.operators import assets


def _cleaned(spark, payments):
    """Made-up payments of asset 1, a week apart, with their month on book."""
    rows = [("1", dt.datetime(2024, 1, 1) + dt.timedelta(days=7 * i), Decimal(p), i // 4) for i, p in enumerate(payments)]
    return spark.createDataFrame(rows, "asset_id string, payment_date timestamp_ntz, payment_amount decimal(18,4), months_on_book int")


def test_longest_unpaid_run(spark):
    register = spark.createDataFrame([("1",), ("2",)], "asset_id string")
    got = {r["asset_id"]: tuple(r)[1:] for r in assets.missed_slot_streaks(register, _cleaned(spark, [5, 0, 0, 0, 5, 0, 0, 5])).collect()}
    assert got == {"1": (8, 5, 3), "2": (0, 0, 0)}


def test_exactly_the_target_counts(spark):
    register = spark.createDataFrame([("1", "2024-01", Decimal(3))], "asset_id string, cohort string, total_advance decimal(18,4)")
    row = assets.asset_threshold_crossings(register, _cleaned(spark, ["3", "0", "0", "0", "0.9"])).first()
    assert (row["months_to_breakeven"], row["months_to_target_1_3x"]) == (0, 1)


def test_a_higher_age_limit_keeps_all_ages(spark):
    """Made-up loan with payments at ages 0 and 28."""
    from cohortlens.operators import chart_data
    from cohortlens.plans.ledger import LedgerFrames

    columns = "asset_id string, origination_date string, total_advance string, total_emi string, payment_date string, payment_amount string, receipt_no string, branch_id long, remarks string"
    rows = [("1", "2022-01-05", "100", "10", day, "50", "r", 1, None) for day in ("2022-01-20", "2024-05-20")]
    frames = LedgerFrames(spark.createDataFrame(rows, columns), max_mob=30)
    assert {r["months_on_book"] for r in chart_data.moic_heatmap(frames.moic).collect()} == set(range(29))
    row = frames.matrix("cumulative_moic").first()
    assert len(row) == 32 and row["mob_28"] == 1.0
