"""Estimate, model and forecast jobs over a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import assets, estimates, models, servicing
from cohortlens.plans.ledger import LedgerFrames
from cohortlens.session import stored
from cohortlens.sources.tables import read_asset_status

# Cut-off of the ledger extract: features and forecasts use rows up to it.
EXTRACT_DATE = dt.date(2026, 6, 30)


def approx_assets_per_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct assets per cohort, estimated with a sketch."""
    return estimates.approx_assets_per_cohort(LedgerFrames.from_dir(spark, data_dir).cleaned)


def _asset_moic(frames: LedgerFrames) -> DataFrame:
    return assets.asset_moic(frames.register, frames.cleaned)


def asset_moic_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """10th, 50th and 90th percentiles of asset MOIC per cohort."""
    return estimates.asset_moic_quantiles(_asset_moic(LedgerFrames.from_dir(spark, data_dir)))


def sampled_cohort_moic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort MOIC estimated from a weighted sample of assets."""
    return estimates.sampled_cohort_moic(_asset_moic(LedgerFrames.from_dir(spark, data_dir)))


def approx_branch_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branches taking at least 5% of paid rows."""
    return estimates.branch_heavy_hitters(LedgerFrames.from_dir(spark, data_dir).cleaned)


def bootstrap_moic_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% bootstrap interval of each cohort's collections-to-advance ratio."""
    return estimates.bootstrap_moic_interval(_asset_moic(LedgerFrames.from_dir(spark, data_dir)))


def curve_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Families of cohorts with similar cumulative MOIC curves."""
    frames = LedgerFrames.from_dir(spark, data_dir)
    return models.curve_shape_clusters(stored(frames.moic, "curves"), max_mob=frames.max_mob)


def _features(spark: SparkSession, data_dir: str) -> tuple[LedgerFrames, DataFrame, DataFrame]:
    frames = LedgerFrames.from_dir(spark, data_dir)
    status = read_asset_status(spark, data_dir)
    streaks = assets.missed_slot_streaks(frames.register, frames.cleaned, EXTRACT_DATE)
    features = models.asset_features(frames.register, frames.cleaned, status, streaks, EXTRACT_DATE)
    return frames, features, servicing.latest_asset_status(status)


def writeoff_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write-off risk scores for held-out assets from a model trained on the rest."""
    _, features, latest = _features(spark, data_dir)
    return models.writeoff_risk_scores(stored(features, "features"), stored(models.writeoff_labels(latest), "labels"))


def asset_collection_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected total collections per asset at the end of its tenure."""
    frames, features, latest = _features(spark, data_dir)
    return models.collection_forecast(features, frames.register, latest)


def payment_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments far from the asset's typical amount or posted in same-day bursts."""
    return models.payment_anomalies(LedgerFrames.from_dir(spark, data_dir).cleaned)
