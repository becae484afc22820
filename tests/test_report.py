"""The report folder holds eight whole tables after every run, also after a stopped
one; a ledger missing a required column writes nothing."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortlens.plans import core, report
from cohortlens.sources import report_store
from cohortlens.sources.tables import read_installments

# Made up for the test: a note as a collector might type it.
NOTE = 'promised "Friday",\n  then\nMonday '


def _tables(spark, out):
    return {name: report_store.read_report_table(spark, out, name).count() for name in report_store.report_tables(spark, out)}


def test_report_is_replaced_whole(spark, small_dir, monkeypatch):
    out = os.path.join(tempfile.mkdtemp(prefix="report-"), "vintage")
    raw = read_installments(spark, small_dir).withColumn("remarks", F.coalesce("remarks", F.lit(NOTE)))
    first = {r.table_name: r.row_count for r in report.run_report(spark, raw, out).collect()}
    assert list(first) == [name for name, _ in report.REPORT_TABLES]
    assert first["cleaned_installments"] == core.cleaned_installments(spark, small_dir).count()
    assert first["moic_table"] == core.moic_table(spark, small_dir).count()
    assert first["portfolio_summary"] == 6
    assert _tables(spark, out) == first
    notes = report_store.read_report_table(spark, out, "cleaned_installments").where(F.col("remarks") == NOTE)
    assert notes.count() == core.cleaned_installments(spark, small_dir).where("remarks is null").count() > 0

    # A run over fewer rows that is stopped before its last table leaves the report as it was.
    fewer = raw.where("asset_id like '%7'")
    whole, written = report_store.write_csv_table, []

    def stop_at_last(df, path, **options):
        written.append(path)
        if len(written) == len(report.REPORT_TABLES):
            raise InterruptedError
        return whole(df, path, **options)

    with monkeypatch.context() as m, pytest.raises(InterruptedError):
        m.setattr(report_store, "write_csv_table", stop_at_last)
        report.run_report(spark, fewer, out)
    assert _tables(spark, out) == first

    second = {r.table_name: r.row_count for r in report.run_report(spark, fewer, out).collect()}
    assert _tables(spark, out) == second and second["cleaned_installments"] < first["cleaned_installments"]
    insights = report_store.read_report_table(spark, out, "executive_insights").collect()
    assert [int(r.insight_rank) for r in insights] == list(range(1, len(insights) + 1))


def test_cohort_tables_do_not_read_the_ledger_again(spark, small_dir, monkeypatch):
    whole, files = report_store.write_csv_table, {}

    def watched(df, path, **options):
        files[os.path.basename(path)] = df.inputFiles()
        return whole(df, path, **options)

    monkeypatch.setattr(report_store, "write_csv_table", watched)
    report.run_report(spark, read_installments(spark, small_dir), os.path.join(tempfile.mkdtemp(prefix="report-once-"), "vintage"))
    again = {name for name, read in files.items() if any("/report-ledger-" in f for f in read)}
    assert again == {name for name, ledger_sized in report.REPORT_TABLES if ledger_sized}
