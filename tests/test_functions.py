"""Column expressions: money, dates, ids, months on book, status text."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cohortlens.functions import (
    clean_asset_id,
    cohort_label,
    months_on_book,
    normalise_status,
    parse_date,
    parse_money,
)

MONEY_CASES = [
    (" 17,160 ", Decimal("17160")),
    ("1,00,000", Decimal("100000")),
    ("17160.0", Decimal("17160")),
    ("-500", Decimal("500")),
    ("1-2", Decimal("12")),
    ("1e-3", Decimal("1000")),
    (" - ", Decimal("0")),
    ("—", Decimal("0")),
    (" – ", Decimal("0")),
    ("−", Decimal("0")),
    (".", Decimal("0")),
    ("", Decimal("0")),
    (" ", Decimal("0")),
    ("+5", Decimal("5")),
    ("5.", Decimal("5")),
    (".5", Decimal("0.5")),
    ("1e3", Decimal("1000")),
    ("1E+2", Decimal("100")),
    ("0.12345", Decimal("0.1235")),
    ("\t5 ", Decimal("5")),
    ("  3190\t", Decimal("3190")),
    ("abc", None),
    ("$5", None),
    ("(500)", None),
    ("Rs.500", None),
    ("500/-", None),
    ("12d", None),
    ("NaN", None),
    ("inf", None),
    ("1_000", None),
    ("1e20", None),
    ("99999999999999.99995", None),
    (None, None),
]


def test_parse_money(spark):
    df = spark.createDataFrame([(t,) for t, _ in MONEY_CASES], "t string")
    got = {r.t: r.v for r in df.select("t", parse_money("t").alias("v")).collect()}
    for text, want in MONEY_CASES:
        assert got[text] == want, (text, got[text], want)


DATE_CASES = [
    ("2024-01-31", dt.datetime(2024, 1, 31)),
    (" 2024-01-31 ", dt.datetime(2024, 1, 31)),
    ("\t2024-01-15 ", dt.datetime(2024, 1, 15)),
    ("1/31/2024", dt.datetime(2024, 1, 31)),
    ("01/02/2024", dt.datetime(2024, 1, 2)),
    ("12/5/2024", dt.datetime(2024, 12, 5)),
    ("2024-01-31 10:00:00", dt.datetime(2024, 1, 31, 10)),
    ("2024-02-29 23:59:59", dt.datetime(2024, 2, 29, 23, 59, 59)),
    ("1970-01-01", dt.datetime(1970, 1, 1)),
    ("31/01/2024", None),
    ("31/02/2025", None),
    ("2024-13-45", None),
    ("2025-02-30", None),
    ("2024-1-5", None),
    ("2024", None),
    ("unknown", None),
    ("#N/A", None),
    ("00/00/0000", None),
    ("45/13/2024", None),
    ("2024-01-31 24:00:00", None),
    ("2024-01-31 10:00", None),
    ("1/31/2024 10:00:00", None),
    ("", None),
    (None, None),
]


def test_parse_date(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATE_CASES], "t string")
    got = {r.t: r.v for r in df.select("t", parse_date("t").alias("v")).collect()}
    for text, want in DATE_CASES:
        assert got[text] == want, (text, got[text], want)
    assert dict(df.select(parse_date("t").alias("v")).dtypes)["v"] == "timestamp_ntz"


def test_parse_date_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2024-03-10 02:30:00",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        value = df.select(parse_date("t").alias("v")).first().v
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert value == dt.datetime(2024, 3, 10, 2, 30)


@pytest.mark.parametrize(
    "origination, payment, mob",
    [
        ("2024-01-31", "2024-02-07", 1),
        ("2024-02-01", "2024-02-28", 0),
        ("2024-02-01", "2026-02-28", 24),
        ("2024-03-15", "2024-03-14", 0),
        ("2024-05-01", "2024-03-31", -2),
    ],
)
def test_months_on_book(spark, origination, payment, mob):
    df = spark.createDataFrame([(origination, payment)], "o string, p string")
    row = df.select(
        months_on_book(parse_date("o"), parse_date("p")).alias("m"),
        cohort_label(parse_date("o")).alias("c"),
    ).first()
    assert row.m == mob
    assert row.c == origination[:7]


def test_clean_asset_id(spark):
    cases = {" 1000001 ": "1000001", "NA": None, "N/A": None, "null": None, "NULL": None,
             "NaN": None, "None": None, "": None, "  ": None, None: None, "264": "264", '""': '""'}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.v for r in df.select("t", clean_asset_id("t").alias("v")).collect()}
    assert got == cases


def test_normalise_status(spark):
    cases = {" Written Off": "written_off", "WRITTEN_OFF": "written_off", "written_off ": "written_off",
             "Active": "active", "closed ": "closed", "Repossessed": "repossessed", None: None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.v for r in df.select("t", normalise_status("t").alias("v")).collect()}
    assert got == cases


def test_parsers_stay_jvm_side(spark):
    df = spark.createDataFrame([("1",)], "t string")
    plan = df.select(parse_money("t"), parse_date("t"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert F is not None
