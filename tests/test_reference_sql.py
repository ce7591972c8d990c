"""Jobs compared row for row with their DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from souqline.plans import (calendar, calls, cash, crm, identity, landing, leads, logistics, quality, references,
                            scorecard, tracking, warehouse)

CASES = [
    (leads, "daily_lead_report"), (leads, "lead_report_by_date"), (leads, "team_dashboard"),
    (leads, "lead_quality_report"), (leads, "language_mix"), (leads, "daily_funnel"),
    (leads, "duplicate_leads"), (leads, "late_landed_leads"), (leads, "won_register"),
    (leads, "agent_conversion_rates"),
    (logistics, "logistics_summary"), (logistics, "order_status_queues"),
    (logistics, "product_financials"), (logistics, "order_reference_dedupe"),
    (logistics, "rto_rate_by_courier"), (logistics, "amount_text_totals"),
    (logistics, "shipment_aging_dispatched"), (logistics, "courier_lead_times"),
    (calls, "call_summary"), (calls, "wrong_number_calls"), (calls, "call_destination_count"),
    (calls, "call_history"),
    (crm, "leads_in_crm"), (crm, "untracked_leads"),
    (warehouse, "sales_quarantine"), (warehouse, "fact_dispatch"),
    (warehouse, "status_value_counts"), (warehouse, "dim_courier"),
    (warehouse, "won_not_dispatched"),
    (leads, "other_language_leads"),
    (leads, "lead_status_queues"),
    (leads, "tag_report"),
    (leads, "lead_value_report"),
    (leads, "manager_dispatch_feed"),
    (leads, "manager_lead_feed"),
    (leads, "order_day_session"),
    (logistics, "dispatch_register"),
    (logistics, "shipment_aging"),
    (logistics, "product_daily_sales"),
    (logistics, "product_sold_since"),
    (logistics, "repeat_customers"),
    (logistics, "fill_missing_country"),
    (logistics, "conform_orders"),
    (logistics, "validated_manifests"),
    (logistics, "tracked_orders_summary"),
    (crm, "crm_owner_mismatch"),
    (crm, "crm_remarks_update"),
    (crm, "assign_leads"),
    (calls, "missing_leads"),
    (calls, "conform_calls"),
    (calls, "call_lead_audit"),
    (warehouse, "lead_stage_scores"),
    (warehouse, "won_value_imputation"),
    (warehouse, "sales_forecast"),
    (warehouse, "dim_agent"),
    (warehouse, "dim_product"),
    (warehouse, "executive_kpis"),
    (tracking, "land_waybills"),
    (leads, "lead_business_day"),
    (scorecard, "agent_scorecard"),
    (tracking, "tracking_from_array"), (tracking, "tracking_from_json"),
    (tracking, "latest_shipment_status"), (tracking, "tracking_reconciliation"),
    (leads, "clean_lead_phones"), (leads, "conform_leads"), (leads, "weekly_funnel"),
    (warehouse, "phone_quality"), (calendar, "dim_date"), (logistics, "order_contact_numbers"),
    (identity, "customer_identity_groups"), (warehouse, "fact_sales"),
    (references, "order_trail"), (references, "lead_source_outcomes"), (cash, "courier_cash_due"),
    (quality, "unrecognised_values"), (calls, "lead_response_times"), (identity, "customer_profile"),
    (landing, "land_raw_tabs"),
]


def canon(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


def rows_of(records):
    return sorted((tuple(canon(x) for x in r) for r in records), key=repr)


def duck_on(root: str):
    con = duckdb.connect()
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_reference_sql(spark, folder, module, name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = getattr(module, name)(spark, root)
    rel = duck_on(root).sql(getattr(module, name.upper() + "_SQL"))
    assert df.columns == rel.columns
    assert rows_of(df.collect()) == rows_of(rel.fetchall())


@pytest.mark.parametrize("module,name", [(leads, "lead_business_day"), (leads, "team_dashboard"),
                                         (leads, "tag_report"), (calls, "missing_leads")],
                         ids=["lead_business_day", "team_dashboard", "tag_report", "missing_leads"])
def test_wall_clock_jobs_ignore_session_time_zone(spark, module, name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = rows_of(getattr(module, name)(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == rows_of(duck_on(root).sql(getattr(module, name.upper() + "_SQL")).fetchall())
