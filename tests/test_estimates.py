"""Approximate answers stay within their stated error bounds of exact ones."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import assets, estimates
from cohortlens.plans import estimates as jobs
from cohortlens.plans.ledger import LedgerFrames


@pytest.fixture(scope="module")
def frames(spark, data_root):
    return LedgerFrames.from_dir(spark, os.path.join(data_root, "sf0.01"))


def test_approx_assets_within_five_percent(spark, frames):
    got = estimates.approx_assets_per_cohort(frames.cleaned)
    exact = frames.cleaned.groupBy("cohort").agg(F.count_distinct("asset_id").alias("exact"))
    rows = got.join(exact, "cohort", "full").collect()
    assert rows
    for r in rows:
        assert r.approx_assets is not None and r.exact is not None
        assert abs(r.approx_assets - r.exact) <= 0.05 * r.exact


def test_quantiles_are_values_near_the_exact_rank(spark, frames):
    moic = assets.asset_moic(frames.register, frames.cleaned).where(F.col("asset_moic").isNotNull())
    got = {r.cohort: r for r in estimates.asset_moic_quantiles(moic).collect()}
    per_cohort = moic.groupBy("cohort").agg(F.sort_array(F.collect_list("asset_moic")).alias("v")).collect()
    for row in per_cohort:
        values, n = row.v, len(row.v)
        q = got[row.cohort]
        assert q.assets == n and q.p10 <= q.p50 <= q.p90
        for level, value in [(0.1, q.p10), (0.5, q.p50), (0.9, q.p90)]:
            exact_pos = next(i for i, v in enumerate(values) if (i + 1) >= level * n)
            positions = [i for i, v in enumerate(values) if v == value]
            assert positions, "quantile must be a value of the cohort"
            assert min(abs(p - exact_pos) for p in positions) <= max(1, 0.01 * n)


def test_sampled_moic_is_a_weighted_ratio_and_repeatable(spark, frames):
    moic = assets.asset_moic(frames.register, frames.cleaned)
    first = {r.cohort: r for r in estimates.sampled_cohort_moic(moic).collect()}
    second = {r.cohort: r for r in estimates.sampled_cohort_moic(moic).collect()}
    assert first == second
    exact = {r.cohort: r.m for r in moic.groupBy("cohort").agg(
        (F.sum("collected") / F.sum("total_advance")).alias("m")).collect()}
    for cohort, r in first.items():
        assert r.sampled_assets >= 1 and r.estimated_moic is not None
        assert 0 <= r.estimated_moic < 10 * max(exact[cohort], 1e-9) + 1


def test_heavy_hitters_contain_every_large_branch(spark, frames):
    got = {r.branch_id: r.approx_rows for r in estimates.branch_heavy_hitters(frames.cleaned).collect()}
    paid = frames.cleaned.where((F.col("payment_amount") > 0) & F.col("branch_id").isNotNull())
    n = paid.count()
    for r in paid.groupBy("branch_id").count().collect():
        if r["count"] >= 0.05 * n:
            assert r.branch_id in got and abs(got[r.branch_id] - r["count"]) <= 0.005 * n
        if r["count"] < 0.04 * n:
            assert r.branch_id not in got


def test_bootstrap_interval_brackets_point_estimate(spark, frames):
    moic = assets.asset_moic(frames.register, frames.cleaned)
    for r in estimates.bootstrap_moic_interval(moic, replicates=100).collect():
        assert r.lower <= r.moic + 1e-12 and r.moic <= r.upper + 1e-12 or r.assets < 5


def test_writeoff_model_ranks_held_out_loans(spark, data_root):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    data = os.path.join(data_root, "sf0.01")
    scores = jobs.writeoff_risk_model(spark, data)
    frames = LedgerFrames.from_dir(spark, data)
    held_out = frames.register.where(F.col("asset_id").try_cast("long") % 5 == 0).select("asset_id")
    assert scores.count() == held_out.count() == scores.select("asset_id").distinct().count()
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1) | F.col("score").isNull()).count() == 0
    from cohortlens.operators import models, servicing
    from cohortlens.sources.tables import read_asset_status

    labels = models.writeoff_labels(servicing.latest_asset_status(read_asset_status(spark, data)))
    scored = scores.join(labels, "asset_id").where(F.col("label").isNotNull())
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(scored)
    assert auc >= 0.80, auc
