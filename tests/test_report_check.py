"""Comparison of published and recomputed figures; all figures are made up for the tests."""

from __future__ import annotations

import os
import tempfile

import pytest

from cohortlens.operators.report_check import differing_figures
from cohortlens.plans.ledger import LedgerFrames
from cohortlens.sources.report_store import MissingTablesError, find_published
from tests.oracle import assert_same_rows_frames


def test_only_differing_figures_are_listed(spark):
    new = spark.createDataFrame(
        [("a", 1, 0.1 + 0.2, True, "x"), ("b", 2, None, False, "y"), ("c", 3, 5.0, None, None)],
        "cohort string, n long, share double, ripe boolean, label string")
    old = spark.createDataFrame(
        [("False", " 0.3", "a", "1.0", "other"), ("false", "7", "b", "2", "y"), ("true", None, "d", "", "z")],
        "RIPE string, ` Share` string, Cohort string, n string, label string")
    got = {(r.row_key, r.column_name): (r.published, r.recomputed) for r in differing_figures(old, new, "t", "cohort").collect()}
    assert got == {("a", "ripe"): (0, 1), ("b", "share"): (7, None), ("c", "n"): (None, 3), ("c", "share"): (None, 5), ("d", "ripe"): (1, None)}
    text = new.selectExpr(*[f"cast({c} as string) {c.upper()}" for c in reversed(new.columns)])
    assert differing_figures(text, new, "t", "cohort").count() == 0


def test_missing_tables_are_named(spark):
    folder = tempfile.mkdtemp(prefix="published-")
    os.mkdir(f"{folder}/one")
    open(f"{folder}/two.csv", "w").close()
    assert [p.rsplit("/", 1)[1] for p in find_published(spark, folder, ["one", "two"]).values()] == ["one", "two.csv"]
    with pytest.raises(MissingTablesError) as err:
        find_published(spark, folder, ["one", "three", "four"])
    assert err.value.missing == ["three", "four"]


def test_stored_curves_equal_the_ledgers_own(spark, odd_dir):
    frames = LedgerFrames.from_dir(spark, odd_dir)
    kept = frames.with_stored_curves()
    assert_same_rows_frames(kept.capital, frames.capital)
    assert_same_rows_frames(kept.moic, frames.moic)
