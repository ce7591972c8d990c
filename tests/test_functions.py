"""Cleaning rules on small hand-made cells, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from souqline.functions import dates, numbers, phones, text


def values(spark, expr_fn, inputs, schema="x string"):
    df = spark.createDataFrame([(v,) for v in inputs], schema)
    return [r[0] for r in df.select(expr_fn(F.col("x"))).collect()]


def test_norm_trims_collapses_and_uppercases(spark):
    got = values(spark, text.norm, [" won ", "super\thot", None, "whats  app engage", "\n"])
    assert got == ["WON", "SUPER HOT", "", "WHATS APP ENGAGE", ""]


def test_read_date_day_first_and_strict(spark):
    got = values(spark, dates.read_date,
                 ["7/4/2026", "31/02/2026", "'05/05/2026", "2026-06-18", "09-06-2026",
                  "07/01/2026 ", "soon", None, "1/2/26", "20266-01-01"])
    assert got == [dt.date(2026, 4, 7), None, dt.date(2026, 5, 5), dt.date(2026, 6, 18),
                   dt.date(2026, 6, 9), dt.date(2026, 1, 7), None, None, None, None]


def test_amount_text_digit_runs(spark):
    got = values(spark, numbers.amount_text,
                 ["150+200", "150200", "1,200", "99.50", "1200", "-50", "", None, "AED 300",
                  "١٥٠"])
    assert got == [350, 350, 201, 149, 1200, 50, 0, 0, 300, 150]


def test_plain_decimal_rejects_text(spark):
    got = values(spark, numbers.plain_decimal, ["150", " 99.50 ", "1,200", "AED 300", "nan",
                                                "12d", "-50", None])
    assert [None if v is None else float(v) for v in got] == [150.0, 99.5, None, None, None,
                                                              None, -50.0, None]


def test_phone_digits_and_clean(spark):
    # Made-up phone numbers for the test.
    got = values(spark, phones.clean_phone,
                 ["050 000 0001 ext 12", "050/000/0001", "call 0500000001 or 0500000002",
                  "0500000001 0500000002", "none", "nan", "  ", None, "+971 50-000 0001",
                  "٠٥٠٠٦٥٦٥٠٣"])
    assert got == ["0500000001", "0500000001", "0500000001", None, None, None, None, None,
                   "971500000001", "0500656503"]


def test_audit_key_and_category(spark):
    keys = values(spark, phones.audit_key, ["00971500000001", "971500000001.0", ""])
    assert keys == ["971500000001", "971500000001", ""]
    cats = values(spark, phones.phone_category,
                  ["910000000001", "9715000001", "971500000001", ""])
    assert cats == ["Indian", "Indian", "Excluded", "Other"]


def test_local_part_lenient_rules(spark):
    df = spark.createDataFrame([("00966500000001", "KSA"), ("97430000001", "QATAR"),
                                ("12-345", "UAE"), ("nan", "UAE"), ("", "KSA")], "x string, c string")
    got = [r[0] for r in df.select(phones.local_part("x", F.col("c"))).collect()]
    assert got == ["500000001", "30000001", "12345", None, None]


def test_strict_local_part(spark):
    df = spark.createDataFrame([("0510000001", "UAE"), ("0097430000001", "QATAR"),
                                ("0500000001", "UAE"), ("97330000001", "BAHRAIN")],
                               "x string, c string")
    got = [r[0] for r in df.select(phones.strict_local_part(F.col("x"), F.col("c"))).collect()]
    assert got == [None, None, "500000001", "30000001"]


def test_repaired_time_and_business_day(spark):
    df = spark.createDataFrame([("07/04/20266:59 PM",), ("07/04/20267:00 PM",), ("junk",)],
                               "x string")
    ts = dates.read_12h_time("x")
    got = [tuple(r) for r in df.select(dates.business_day(ts)).collect()]
    assert got == [(dt.date(2026, 4, 7),), (dt.date(2026, 4, 8),), (None,)]


def test_week_of_month(spark):
    df = spark.createDataFrame([(dt.date(2026, 3, d),) for d in (7, 8, 29)], "d date")
    assert [r[0] for r in df.select(dates.week_of_month("d")).collect()] == \
        ["WEEK 1", "WEEK 2", "WEEK 5"]


def test_hms_seconds_and_ratio(spark):
    assert values(spark, numbers.hms_seconds, ["00:02:30", "25:00:00", "", "x", None]) == \
        [150, 90000, None, None, None]
    df = spark.createDataFrame([(1.0, 0.0), (3.0, 2.0)], "a double, b double")
    assert [r[0] for r in df.select(numbers.safe_ratio(F.col("a"), F.col("b"))).collect()] == \
        [0.0, 1.5]


def test_round_half_even_matches_pandas(spark):
    import numpy as np
    xs = [1.015, 0.125, 2.675, 0.285, 10.0 / 3]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(numbers.round_half_even(F.col("x"))).collect()]
    assert got == [float(np.round(x, 2)) for x in xs]


def test_reformat_date(spark):
    got = values(spark, dates.reformat_date,
                 ["03/04/2026", "07/21/2025", "'2025-07-21", "soon", "", "21 Jul 2025"])
    assert got == ["04/03/2026", "07/21/2025", "07/21/2025", "soon", "", "07/21/2025"]
