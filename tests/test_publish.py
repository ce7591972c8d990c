"""Every publishing job writes its outputs from the smallest sample tables."""

from __future__ import annotations

import os

import pytest

from souqline import publish
from souqline.plans import leads
from souqline.publish import PUBLISHERS


@pytest.mark.parametrize("name", sorted(set(PUBLISHERS) - {"sheet_exports", "crm_reports", "call_exports"}))
def test_publisher_writes(spark, sf0001, scratch, name):
    out = os.path.join(scratch, "out")
    PUBLISHERS[name](spark, sf0001, out)
    written = [f for _, _, fs in os.walk(out) for f in fs if not f.startswith((".", "_"))]
    assert written


def test_call_history_rerun_adds_nothing(spark, sf0001, scratch):
    out = os.path.join(scratch, "out")
    PUBLISHERS["call_history"](spark, sf0001, out)
    first = spark.read.parquet(os.path.join(out, "call_history")).count()
    PUBLISHERS["call_history"](spark, sf0001, out)
    assert spark.read.parquet(os.path.join(out, "call_history")).count() == first


def test_routed_queues_keep_their_order(spark, sf001, scratch):
    import glob

    import pandas as pd
    out = os.path.join(scratch, "out")
    PUBLISHERS["lead_status_queues"](spark, sf001, out)
    for route in ("UNATTENDED_LEADS", "COLD"):
        files = sorted(glob.glob(os.path.join(out, "lead_status_queues", f"route={route}", "*.parquet")))
        rows = pd.concat([pd.read_parquet(f) for f in files])
        assert "route" not in rows.columns and len(rows) > 0
        keys = list(zip(rows["agent"].fillna("") if route == "UNATTENDED_LEADS" else [""] * len(rows),
                        rows["date"].isna(), rows["date"].fillna(pd.Timestamp(0).date()),
                        rows["row_seq"]))
        assert keys == sorted(keys)


def test_routes_without_rows_lose_their_old_ones(spark, scratch):
    from souqline.sources.sinks import write_routed
    out = os.path.join(scratch, "routed")
    write_routed(spark.createDataFrame([(1, "A"), (2, "B")], "x int, route string"), out)
    write_routed(spark.createDataFrame([(3, "B")], "x int, route string"), out)
    assert [(r.x, r.route) for r in spark.read.parquet(out).collect()] == [(3, "B")]


def test_an_order_goes_once_to_each_manifest(spark):
    # Made up: a KSA order whose product two UAE vendors sell.
    from souqline.plans.logistics import manifest_routes
    orders = spark.createDataFrame(
        [(1, "KSA", None, "", "EM1", "OUD ROYAL", "CAMELEX"), (2, "UAE", None, "", "EM2", "OUD ROYAL", "")],
        "row_seq long, tab string, tracking_number string, status string, em_number string, product1 string, delivery_agent string")
    from souqline.plans.logistics import UAE_MANIFEST_VENDORS
    vendors = spark.createDataFrame([("OUD ROYAL", v) for v in list(UAE_MANIFEST_VENDORS)[:2]], "product string, vendor string")
    routes = [r.row_seq for r in manifest_routes(orders, vendors).collect()]
    assert sorted(routes) == [1, 2, 2]


def test_a_sale_is_one_row_and_its_flags_are_never_null(spark, sf001):
    from pyspark.sql import functions as F
    from souqline.plans.warehouse import fact_sales
    rows = fact_sales(spark, sf001)
    found = rows.agg(F.count("*"), F.countDistinct("row_seq"), F.count("conflict"), F.count("leakage")).first()
    assert found[0] == found[1] == found[2] == found[3] > 0


def test_tag_sheet_shows_each_date_once(spark, sf0001, scratch):
    publish.tag_report(spark, sf0001, scratch)
    sheet = spark.read.option("header", "true").csv(os.path.join(scratch, "tag_report"))
    report = leads.tag_report(spark, sf0001)
    dates = [r.date for r in sheet.filter("date is not null").collect()]
    assert dates == sorted(str(r.date) for r in report.select("date").distinct().collect())
    assert sheet.count() == report.count()
