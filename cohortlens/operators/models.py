"""Learned and heuristic per-asset signals: write-off risk, collection forecast,
payment anomalies, and families of curve shapes.

Features are grouped aggregates per asset (combined map-side); models are
Spark ML estimators, trained and applied as distributed jobs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.servicing import latest_attribute

MOB = "months_on_book"


def asset_features(register: DataFrame, cleaned: DataFrame, status: DataFrame, streaks: DataFrame,
                   extract_date: dt.date) -> DataFrame:
    """Repayment behaviour and loan attributes per asset, up to the extract date.

    No status column is used, only the servicing record's product, plan and
    tenure, so the features can predict the status.
    """
    cutoff = F.lit(extract_date + dt.timedelta(days=1)).cast("timestamp_ntz")
    rows = cleaned.where(F.col("asset_id").isNotNull() & (F.col("payment_date") < cutoff))
    amt = F.col("payment_amount")
    behaviour = rows.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("slots"),
        F.count_if(amt > 0).alias("paid_slots"),
        F.coalesce(F.sum(F.when(amt > 0, amt)), F.lit(0)).cast("double").alias("collected"),
        F.max(F.when(amt > 0, F.col(MOB))).alias("last_paid_mob"),
        F.max(F.col(MOB)).alias("last_due_mob"),
        F.max(F.when(amt > 0, F.col("payment_date"))).alias("last_paid_at"),
    )
    attrs = (
        latest_attribute(status, "product")
        .join(latest_attribute(status, "plan"), "asset_id", "full")
        .join(latest_attribute(status, "tenure_slots"), "asset_id", "full")
    )
    base = register.select("asset_id", "cohort", "total_advance", "total_emi", "first_origination_date")
    joined = base.join(behaviour, "asset_id", "left").join(attrs, "asset_id", "left").join(
        streaks, "asset_id", "left"
    )
    adv = F.col("total_advance").cast("double")
    emi = F.col("total_emi").cast("double")
    slots = F.coalesce(F.col("slots"), F.lit(0))
    extract_ts = F.lit(extract_date).cast("timestamp_ntz")
    return joined.select(
        "asset_id", "cohort", "product", "plan",
        adv.alias("advance"),
        F.coalesce(F.col("collected"), F.lit(0.0)).alias("collected"),
        F.log1p(adv).alias("log_advance"),
        F.coalesce(F.try_divide(emi, adv), F.lit(0.0)).alias("emi_to_advance"),
        F.coalesce(F.col("tenure_slots").cast("double"), F.lit(0.0)).alias("tenure_slots"),
        slots.cast("double").alias("slots"),
        F.coalesce(F.try_divide(F.col("paid_slots").cast("double"), slots.cast("double")), F.lit(0.0))
        .alias("paid_share"),
        F.coalesce(F.try_divide(F.col("collected"), adv), F.lit(0.0)).alias("moic"),
        F.coalesce(F.try_divide(F.col("collected"), emi), F.lit(0.0)).alias("emi_paid_share"),
        F.coalesce(F.col("last_paid_mob"), F.lit(-1)).cast("double").alias("last_paid_mob"),
        F.coalesce(F.col("last_due_mob"), F.lit(-1)).cast("double").alias("last_due_mob"),
        F.coalesce(F.datediff(extract_ts, F.col("last_paid_at")),
                   F.datediff(extract_ts, F.col("first_origination_date"))).cast("double")
        .alias("days_since_payment"),
        F.coalesce(F.col("longest_unpaid_run"), F.lit(0)).cast("double").alias("longest_unpaid_run"),
        F.coalesce(F.col("unpaid_dates"), F.lit(0)).cast("double").alias("unpaid_dates"),
    )


NUMERIC_FEATURES = [
    "log_advance", "emi_to_advance", "tenure_slots", "slots", "paid_share", "moic", "emi_paid_share",
    "last_paid_mob", "last_due_mob", "days_since_payment", "longest_unpaid_run", "unpaid_dates",
]


def writeoff_labels(latest_status: DataFrame) -> DataFrame:
    """1 for written off, 0 for active or closed; other statuses are unlabelled."""
    s = F.col("status")
    return latest_status.select(
        "asset_id",
        F.when(s == "written_off", F.lit(1.0)).when(s.isin("active", "closed"), F.lit(0.0)).alias("label"),
    )


def holdout(asset_id: str = "asset_id", modulus: int = 5):
    """Held-out assets: numeric id divisible by ``modulus``."""
    return (F.col(asset_id).try_cast("long") % modulus) == 0


def writeoff_risk_scores(features: DataFrame, labels: DataFrame, seed: int = 7) -> DataFrame:
    """Train a gradient-boosted classifier on labelled training assets; score held-out assets."""
    data = features.join(labels, "asset_id", "left").withColumn(
        "product", F.coalesce("product", F.lit("unknown"))
    ).withColumn("plan", F.coalesce("plan", F.lit("unknown")))
    stages = [
        StringIndexer(inputCols=["product", "plan"], outputCols=["product_ix", "plan_ix"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["product_ix", "plan_ix"], outputCols=["product_oh", "plan_oh"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=NUMERIC_FEATURES + ["product_oh", "plan_oh"], outputCol="features"),
        GBTClassifier(featuresCol="features", labelCol="label", maxIter=40, maxDepth=4, seed=seed),
    ]
    is_holdout = holdout()
    train = data.where(~F.coalesce(is_holdout, F.lit(False)) & F.col("label").isNotNull())
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(data.where(F.coalesce(is_holdout, F.lit(False))))
    return scored.select("asset_id", vector_to_array("probability")[1].alias("score"))


def collection_forecast(features: DataFrame, register: DataFrame, latest_status: DataFrame) -> DataFrame:
    """Expected total collections per asset at the end of its tenure.

    Remaining scheduled slots are valued at the installment implied by the
    EMI total and tenure, times the share the asset has paid so far, but never
    beyond what it still owes, so a loan paid ahead of time expects only the
    rest; loans closed, written off or repossessed expect nothing more.
    """
    reg = register.select("asset_id", F.col("total_emi").cast("double").alias("total_emi"))
    st = latest_status.select("asset_id", "status")
    df = features.join(reg, "asset_id").join(st, "asset_id", "left")
    tenure = F.col("tenure_slots")
    per_slot = F.when(tenure > 0, F.col("total_emi") / tenure)
    due_value = per_slot * F.col("slots")
    collected = F.col("collected")
    pay_rate = F.coalesce(F.try_divide(collected, due_value), F.lit(0.0))
    owed = F.greatest(F.col("total_emi") - collected, F.lit(0.0))
    remaining = F.greatest(tenure - F.col("slots"), F.lit(0.0))
    finished = F.coalesce(F.col("status").isin("closed", "written_off", "repossessed"), F.lit(False))
    expected = F.when(finished | per_slot.isNull(), F.lit(0.0)).otherwise(F.least(remaining * per_slot * pay_rate, owed))
    return df.select(
        "asset_id", "cohort", "status",
        collected.alias("collected_to_date"),
        F.col("slots").cast("long").alias("due_slots"),
        tenure.cast("long").alias("tenure_slots"),
        "total_emi",
        expected.alias("expected_remaining"),
        (collected + expected).alias("forecast_total"),
    )


def payment_anomalies(cleaned: DataFrame, far: float = 3.0) -> DataFrame:
    """Paid rows whose amount is far from the asset's typical payment, or that
    share their date with other postings of the same asset.

    Per-asset medians come from a mergeable quantile sketch; both per-asset
    tables join back on ``asset_id``, where adaptive execution splits the
    partitions of a pooled account that holds a large share of the rows.
    """
    paid = cleaned.where(F.col("asset_id").isNotNull() & (F.col("payment_amount") > 0)).select(
        "asset_id", "payment_date", F.col("payment_amount").cast("double").alias("amount"), "receipt_no"
    )
    typical = paid.groupBy("asset_id").agg(F.percentile_approx("amount", 0.5, 1000).alias("typical_amount"))
    same_day = paid.groupBy("asset_id", F.to_date("payment_date").alias("day")).agg(
        F.count(F.lit(1)).alias("same_day_postings")
    )
    rows = paid.withColumn("day", F.to_date("payment_date")).join(typical, "asset_id").join(
        same_day, ["asset_id", "day"]
    )
    ratio = F.col("amount") / F.col("typical_amount")
    far_flag = (ratio > far) | (ratio < 1.0 / far)
    burst = F.col("same_day_postings") > 1
    flags = F.filter(
        F.array(F.when(far_flag, F.lit("amount_far_from_typical")), F.when(burst, F.lit("same_day_burst"))),
        lambda x: x.isNotNull(),
    )
    return rows.select(
        "asset_id", "payment_date", "amount", "receipt_no", "typical_amount", ratio.alias("amount_ratio"),
        "same_day_postings", flags.alias("flags"),
    ).where(F.size("flags") > 0)


def curve_shape_clusters(moic: DataFrame, k: int = 3, max_mob: int = 24, seed: int = 11) -> DataFrame:
    """K-means families of cohorts whose cumulative MOIC curves look alike.

    Each cohort becomes a vector of its cumulative MOIC at ages 0..max_mob,
    0 before its first paid age and carried flat after its last.
    """
    rows = moic.where(F.col("cumulative_moic").isNotNull())
    cohorts = rows.select("cohort").distinct()
    spine = cohorts.select("cohort", F.explode(F.sequence(F.lit(0), F.lit(max_mob))).alias(MOB))
    filled = spine.join(rows.select("cohort", MOB, "cumulative_moic"), ["cohort", MOB], "left")
    carried = F.last("cumulative_moic", ignorenulls=True).over(
        Window.partitionBy("cohort").orderBy(MOB).rowsBetween(Window.unboundedPreceding, 0)
    )
    points = filled.select("cohort", MOB, F.coalesce(carried, F.lit(0.0)).alias("v"))
    vectors = points.groupBy("cohort").agg(
        F.sort_array(F.collect_list(F.struct(MOB, "v"))).alias("pts")
    ).select("cohort", array_to_vector(F.transform("pts", lambda p: p["v"])).alias("features"))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    out = model.transform(vectors)
    center_col = F.array(*[F.array(*[F.lit(x) for x in c]) for c in centers])
    arr = vector_to_array("features")
    dist = F.sqrt(F.aggregate(
        F.zip_with(arr, F.element_at(center_col, F.col("cluster") + 1), lambda a, b: (a - b) * (a - b)),
        F.lit(0.0), lambda acc, x: acc + x,
    ))
    return out.select("cohort", F.col("cluster").cast("int"), dist.alias("distance_to_center"),
                      F.element_at(arr, max_mob + 1).alias("moic_at_max_age"))
