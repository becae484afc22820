"""Settlement, arrears and returns: reference SQL on the tables, and loans made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from cohortlens.operators import arrears, returns
from cohortlens.plans import core, loans, loans_sql
from cohortlens.session import new_work_dir
from tests.oracle import assert_same_rows, duck_connection

PAIRS = {
    "slot_settlement": loans_sql.SLOT_SETTLEMENT_SQL,
    "portfolio_at_risk": loans_sql.PORTFOLIO_AT_RISK_SQL,
    "arrears_roll_rates": loans_sql.ARREARS_ROLL_RATES_SQL,
    "loan_tape": loans_sql.LOAN_TAPE_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, data_root, name, folder):
    path = os.path.join(data_root, folder)
    assert_same_rows(getattr(loans, name)(spark, path), duck_connection(path), PAIRS[name])


@pytest.fixture(scope="module")
def book(spark):
    """Four loans of three slots of 100, due 31 January, 1 March and 31 March: early, late, never and over-paid."""
    paid = [("early", "2024-01-10", 250), ("early", "2024-03-01", 50), ("late", "2024-03-05", 150), ("never", "2024-01-31", 0),
            ("over", "2024-02-01", 100), ("over", "2024-02-01", 900), (None, "2024-02-01", 100)]
    rows = [(a, dt.datetime.fromisoformat(d), float(x)) for a, d, x in paid]
    cleaned = spark.createDataFrame(rows, "asset_id string, payment_date timestamp_ntz, amount double").selectExpr(
        "asset_id", "payment_date", "cast(amount as decimal(18,4)) payment_amount")
    terms = [(a, dt.date(2024, 1, 1), 30, 3, 100) for a in ("early", "late", "never", "over", "unknown")]
    return cleaned, spark.createDataFrame(terms, "asset_id string, signed_on date, slot_days int, tenure_slots int, slot_amount long")


def test_slots_of_single_loans(book):
    got = {(r.asset_id, r.slot_no): (r.settled_amount, str(r.settled_on), r.days_late) for r in arrears.slot_settlement(*book).collect()}
    none = (0.0, "None", None)
    assert got == {
        ("early", 1): (100.0, "2024-01-10", -21), ("early", 2): (100.0, "2024-01-10", -51), ("early", 3): (100.0, "2024-03-01", -30),
        ("late", 1): (100.0, "2024-03-05", 34), ("late", 2): (50.0, "None", None), ("late", 3): none,
        ("never", 1): none, ("never", 2): none, ("never", 3): none,
        ("over", 1): (100.0, "2024-02-01", 1), ("over", 2): (100.0, "2024-02-01", -29), ("over", 3): (100.0, "2024-02-01", -59)}


def test_positions_of_single_loans(book):
    first = 2024 * 12
    got = {(r.asset_id, r.month - first): (float(r.outstanding), r.days_past_due, r.bucket)
           for r in arrears.month_end_positions(*book, first - 3, first + 4).collect()}
    assert len(got) == 4 * 5
    assert [got["late", m] for m in range(5)] == [
        (300, 0, "current"), (300, 29, "1-30"), (150, 30, "1-30"), (150, 60, "31-60"), (150, 91, "over_90")]
    assert [got["early", m][2] for m in range(5)] == ["current", "current", "paid_off", "paid_off", "paid_off"]
    assert got["never", 4] == (300, 121, "over_90") and got["over", 1] == (0, 0, "paid_off")


def test_rate_of_return_solves_for_the_advance(spark, small_dir):
    flows = {c: [] for c in ("even", "gain", "loss", "slow", "at once", "nothing")}
    flows |= {"even": [(0, 40.0), (5, 60.0)], "gain": [(1, 70.0), (2, 80.0)], "loss": [(3, 0.001)], "at once": [(0, 100.0), (1, 5.0)],
              "slow": [(k, 4.1) for k in range(1, 25)]}
    moic = spark.createDataFrame([(c, k, x) for c, f in flows.items() for k, x in f], "cohort string, months_on_book int, period_collections double")
    capital = spark.createDataFrame([(c, 100.0) for c in flows], "cohort string, cohort_total_advance double")
    made_up = returns.cohort_irr(moic, capital).collect()
    assert {r.cohort for r in made_up if r.monthly_irr is None} == {"at once", "nothing"}
    curves = {}
    for r in core.moic_table(spark, small_dir).collect():
        curves.setdefault(r.cohort, []).append((r.months_on_book, r.period_collections))
    real = loans.cohort_irr(spark, small_dir).collect()
    assert any(r.monthly_irr is not None for r in real)
    for r in made_up + real:
        if r.monthly_irr is not None:
            cells = flows.get(r.cohort) or curves[r.cohort]
            assert sum(x / (1 + r.monthly_irr) ** k for k, x in cells) == pytest.approx(r.advance, rel=1e-9)
            total = sum(x for _, x in cells)
            assert (r.monthly_irr > 0) == (total > r.advance) and (r.monthly_irr == 0) == (total == r.advance)
            assert r.annual_irr == pytest.approx((1 + r.monthly_irr) ** 12 - 1)


def test_tape_is_replaced_whole_and_adds_up(spark, small_dir):
    folder = new_work_dir(spark, "tape-test")
    for _ in range(2):
        loans.write_loan_tape(spark, small_dir, folder)
    assert sorted(os.listdir(folder)) == ["control_totals", "incomplete", "loans"]
    totals = {r.cohort: (r.loans, r.total_advance) for r in spark.read.parquet(f"{folder}/control_totals").collect()}
    assert totals == {r.cohort: (r.asset_count, r.cohort_total_advance) for r in core.cohort_capital(spark, small_dir).collect()}
    tape = spark.read.parquet(f"{folder}/loans")
    apart = spark.read.parquet(f"{folder}/incomplete")
    assert apart.count() == tape.where("zone is null or status is null or status = 'missing' or maturity is null").count() > 0
