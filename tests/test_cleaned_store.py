"""The stored ledger holds the kept and the quarantined rows and counts both."""

from __future__ import annotations

import pytest

from cohortlens.plans import core
from cohortlens.plans.ledger import LedgerFrames
from cohortlens.session import new_work_dir
from cohortlens.sources.cleaned_store import write_cleaned_store
from cohortlens.sources.tables import read_installments
from tests.oracle import assert_same_rows_frames


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_tables_and_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    store = write_cleaned_store(LedgerFrames.from_dir(spark, data_dir).counted, new_work_dir(spark, "store-test"))
    assert_same_rows_frames(store.counts, core.cleaning_audit(spark, data_dir))
    assert_same_rows_frames(store.excluded, core.excluded_rows(spark, data_dir))
    assert_same_rows_frames(store.cleaned, core.cleaned_installments(spark, data_dir))


def test_empty_ledger(spark, small_dir):
    none = read_installments(spark, small_dir).limit(0)
    store = write_cleaned_store(LedgerFrames(none).counted, new_work_dir(spark, "store-test"))
    assert store.labelled.count() == 0 and list(store.counts.first()) == [0] * 6
