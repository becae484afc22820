"""Expected collections of hand-made loans of 12 slots and 1,200 in all."""

from __future__ import annotations

from cohortlens.operators.models import collection_forecast


def test_forecast_of_hand_made_loans(spark):
    loans = [("steady", 4.0, 400.0, "active", 800.0), ("half paid", 4.0, 200.0, "active", 400.0),
             ("paid ahead", 4.0, 1000.0, "active", 200.0), ("never paid", 4.0, 0.0, None, 0.0),
             ("overpaid", 4.0, 1300.0, "active", 0.0), ("written off", 4.0, 400.0, "written_off", 0.0)]
    features = spark.createDataFrame([(a, "2024-01", n, 12.0, c) for a, n, c, _, _ in loans],
                                     "asset_id string, cohort string, slots double, tenure_slots double, collected double")
    register = spark.createDataFrame([(x[0], 1200) for x in loans], "asset_id string, total_emi long")
    status = spark.createDataFrame([(x[0], x[3]) for x in loans if x[3]], "asset_id string, status string")
    got = {r["asset_id"]: (r["expected_remaining"], r["forecast_total"]) for r in collection_forecast(features, register, status).collect()}
    assert got == {a: (left, c + left) for a, _, c, _, left in loans}
