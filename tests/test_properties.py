"""Laws of the report that must hold on any ledger, and plan shapes that keep
the work distributed and pruned."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortlens.operators import cleaning, insights
from cohortlens.plans import analysis, core
from cohortlens.plans.ledger import LedgerFrames
from cohortlens.sources.tables import read_installments
from tests.oracle import assert_same_rows_frames


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def frames(request, spark, data_root):
    return LedgerFrames.from_dir(spark, os.path.join(data_root, request.param))


def test_audit_adds_up(frames):
    a = cleaning.cleaning_audit(frames.counted).first()
    assert a.raw_rows == frames.raw.count()
    assert a.raw_rows == a.duplicate_rows + a.excluded_rows + a.cleaned_rows


def test_curves_are_contiguous_and_never_fall(frames):
    w = Window.partitionBy("cohort").orderBy("months_on_book")
    steps = frames.moic.select(
        (F.col("months_on_book") - F.lag("months_on_book").over(w)).alias("step"),
        (F.col("cumulative_collections") - F.lag("cumulative_collections").over(w)).alias("rise"),
    ).where(F.col("step").isNotNull())
    assert steps.where(F.col("step") != 1).count() == 0
    assert steps.where(F.col("rise") < 0).count() == 0


def test_collected_equals_positive_payments(frames):
    curve_total = frames.moic.agg(F.sum("period_collections")).first()[0]
    paid_total = frames.cleaned.where(F.col("payment_amount") > 0).agg(F.sum("payment_amount")).first()[0]
    assert curve_total == pytest.approx(float(paid_total), rel=1e-12)


def test_shares_sum_to_one_hundred(frames):
    row = insights.executive_insights(frames.insights).agg(
        F.sum("collection_share_pct"), F.sum("advance_share_pct")).first()
    assert row[0] == pytest.approx(100.0) and row[1] == pytest.approx(100.0)


def test_doubled_and_reshuffled_input_changes_nothing(spark, data_root):
    raw = read_installments(spark, os.path.join(data_root, "odd"))
    doubled = raw.unionByName(raw).repartition(5)
    base = LedgerFrames(raw)
    again = LedgerFrames(doubled)
    assert_same_rows_frames(again.moic, base.moic)
    assert_same_rows_frames(again.cleaned, base.cleaned)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [core.moic_table, core.cohort_summary, core.executive_insights,
                                 core.cleaned_installments, analysis.moic_by_branch, analysis.asset_moic])
def test_core_plans_stay_in_the_jvm(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    for node in ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]:
        assert node not in plan


def test_ledger_sized_outputs_never_funnel_into_one_partition(spark, data_root):
    for job in [core.cleaned_installments, core.excluded_rows, core.load_and_clean, core.dedupe_ledger]:
        assert "SinglePartition" not in _plan(job(spark, os.path.join(data_root, "sf0.001")))


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(analysis.money_parse_failures(spark, os.path.join(data_root, "sf0.001")))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "total_advance" in schema and "payment_amount" in schema
    assert "remarks" not in schema and "receipt_no" not in schema


def test_curves_read_the_ledger_in_two_branches(spark, data_root):
    # Each branch of a curve job re-reads the deduplication shuffle: one for the
    # period collections (gap filling included) and one for the asset register.
    plan = _plan(core.moic_table(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("FileScan parquet") <= 2


def _ledger_readers(df) -> int:
    """Scans plus reused copies of the ledger-wide exchange in the final adaptive plan."""
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    reused = sum(1 for line in final.splitlines()
                 if "ReusedExchange" in line and "origination_date" in line and "payment_amount" in line)
    return final.count("FileScan parquet") + reused


def test_jobs_using_the_curves_twice_still_read_the_ledger_twice(spark, data_root):
    # The projection filters one copy of the curves and joins the other; without
    # the fence on the curves those copies would differ below the shuffle.
    data = os.path.join(data_root, "sf0.001")
    assert _ledger_readers(analysis.chain_ladder_projection(spark, data)) == 2
    assert _ledger_readers(analysis.projected_breakeven(spark, data)) == 2
