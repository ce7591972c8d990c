"""Job-level laws and edge cases: totals, partitions, tolerances, payload shapes."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import pandas as pd
from pyspark.sql import functions as F

from souqline.operators.tracking import flatten_array_payloads, poll_observations
from souqline.plans import calls, crm, identity, leads, logistics, tracking, warehouse
from souqline.sources.tables import Tables


def pdf(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def test_daily_report_total_row_is_column_sums(spark, sf001):
    rows = leads.daily_lead_report(spark, sf001, "2026-06-15").collect()
    assert rows and rows[-1].agent == "TOTAL"
    body = rows[:-1]
    for col in ["landed", "won", "super_hot", "hot", "warm", "cold", "booking",
                "whats_app_engage", "unattended"]:
        assert rows[-1][col] == sum(r[col] for r in body)


def test_daily_report_empty_day_has_no_rows(spark, sf001):
    assert leads.daily_lead_report(spark, sf001, "2030-01-01").count() == 0


def test_value_report_totals(spark, sf001):
    rows = leads.lead_value_report(spark, sf001).collect()
    per_agent = {r.agent: r for r in rows if r.price is None}
    for agent, r in per_agent.items():
        prices = [x for x in rows if x.agent == agent and x.price is not None]
        assert r.leads == sum(x.leads for x in prices)
        assert r.revenue == sum(x.price * x.leads for x in prices)


def test_quarantine_and_clean_rows_partition_the_input(spark, odd):
    t = Tables(spark, odd)
    quarantined = warehouse.quarantine_rows(t.leads).select("row_seq")
    clean = warehouse.clean_sales(t.leads).select("row_seq")
    assert quarantined.count() + clean.count() == t.leads.count()
    assert quarantined.intersect(clean).count() == 0


def test_leads_in_crm_partitions_leads(spark, odd):
    out = crm.leads_in_crm(spark, odd)
    assert out.count() == Tables(spark, odd).leads.count()
    assert out.filter(F.col("in_crm").isNull()).count() == 0


def test_assign_leads_round_robin(spark, sf001):
    got = crm.assign_leads(spark, sf001).toPandas()
    a = pdf(sf001, "assignments")
    trans = str.maketrans("٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹", "01234567890123456789")
    a["digits"] = a.lead_phone.fillna("").map(lambda s: "".join(ch for ch in s.translate(trans)
                                                                if ch.isascii() and ch.isdigit()))
    a = a[a.digits.str.len().between(7, 15)].sort_values("row_seq")
    first = a.drop_duplicates("digits")
    r = pdf(sf001, "agent_roster")
    agents = sorted(r[(r.department == "SALES") & r.resign_date.isna()].agent)
    want = {row.digits: (row.row_seq, agents[i % len(agents)])
            for i, row in enumerate(first.itertuples())}
    assert {x.digits: (x.row_seq, x.agent) for x in got.itertuples()} == want
    loads = got.agent.value_counts()
    assert loads.max() - loads.min() <= 1


def test_weekly_sums_equal_daily_sums(spark, sf001):
    daily = leads.daily_funnel(spark, sf001).toPandas()
    weekly = leads.weekly_funnel(spark, sf001).toPandas()
    for m in leads.FUNNEL_MEASURES:
        assert daily[m].sum() == weekly[m].sum()


def _rank_ok(values, got, q, tol=0.01):
    s = sorted(values)
    n = len(s)
    exact = max(1, math.ceil(q * n))
    ranks = [i + 1 for i, v in enumerate(s) if v == got]
    return any(abs(r - exact) <= max(tol * n, 0) or s[exact - 1] == got for r in ranks)


def test_talk_time_quantiles_within_tolerance(spark, sf001):
    got = calls.approx_talk_time_quantiles(spark, sf001).collect()
    c = pdf(sf001, "calls")
    c = c[c.status == "Answered"].copy()
    c["sec"] = c.talking.str.extract(r"^\s*(\d+):([0-5]\d):([0-5]\d)\s*$").astype(float).apply(
        lambda r: r[0] * 3600 + r[1] * 60 + r[2], axis=1)
    c = c.dropna(subset=["sec"])
    c["month"] = c.call_time.dt.strftime("%Y-%m")
    groups = {k: list(g.sec) for k, g in c.groupby(["from_party", "month"])}
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.from_party, r.month)]
        assert r.calls == len(vals)
        assert _rank_ok(vals, r.p50_seconds, 0.5)
        assert _rank_ok(vals, r.p90_seconds, 0.9)


def test_distinct_customers_within_tolerance(spark, sf001):
    got = leads.approx_distinct_customers(spark, sf001).collect()
    t = Tables(spark, sf001).leads
    from souqline.functions.dates import month_of, read_date
    from souqline.functions.phones import phone_key
    from souqline.functions.text import norm
    ex = (t.select(read_date("date").alias("d"), norm("agent").alias("agent"),
                   phone_key("phone_1").alias("k"))
           .filter(F.col("d").isNotNull() & F.col("k").isNotNull())
           .groupBy(month_of("d").alias("month"), "agent")
           .agg(F.countDistinct("k").alias("n")).collect())
    exact = {(r.month, r.agent): r.n for r in ex}
    assert len(got) == len(exact)
    for r in got:
        n = exact[(r.month, r.agent)]
        assert r.customers <= r.rows
        assert abs(r.customers - n) <= (2 if n < 40 else 0.05 * n)


def test_tracking_json_shapes(spark, sf001):
    # Made-up courier answers for the test.
    payloads = spark.createDataFrame([
        (1, "object", dt.datetime(2026, 5, 1, 9), None, '{"1":{"Status":"D"},"2":"bad"}'),
        (1, "object", dt.datetime(2026, 5, 1, 9), None, '{"1":{"Status":"D"},"2":"bad"}'),
        (2, "object", dt.datetime(2026, 5, 2, 9), "HTTP_502", "[1]"),
        (3, "object", dt.datetime(2026, 5, 3, 9), "LOGIN_FAILED", "Unauthorized"),
        (4, "object", dt.datetime(2026, 5, 4, 9), None,
         '{"7":{"ShipmentReference":"EM1","date":"03/04/2026","time":"10:00"}}'),
    ], "batch_id long, format string, polled_at timestamp_ntz, error string, body string")
    waybills = spark.createDataFrame([(4, 10, [" 7 ", "21/03/2026", "X", "Name", "050"]),
                                      (4, 9, ["7", "20/03/2026"])],
                                     "batch_id long, row_seq long, cells array<string>")
    got = sorted(tuple(r) for r in tracking.json_tracking_rows(payloads, waybills)
                 .select("awb", "status", "comment", "reference", "date_api", "date", "name")
                 .collect())
    assert got == [("1", "D", "", "", "", "", ""), ("2", "ERROR", "bad", "", "", "", ""),
                   ("7", "N/A", "", "EM1", "04/03/2026", "20/03/2026", "")]


def test_tracking_array_positions(spark):
    # Made-up courier answer for the test.
    body = json.dumps([{"airwaybillNumber": "A1", "lastStatus": "Delivered"}, 5,
                       {"airwaybillNumber": "A2", "origin": None}])
    payloads = spark.createDataFrame([(1, "array", dt.datetime(2026, 5, 1), None, body)],
                                     "batch_id long, format string, polled_at timestamp_ntz, "
                                     "error string, body string")
    got = sorted((r.position, r.awb, r.last_status, r.origin)
                 for r in flatten_array_payloads(payloads).collect())
    assert got == [(0, "A1", "Delivered", "N/A"), (2, "A2", "N/A", "N/A")]


def test_page_fields_examples(spark):
    from souqline.operators.tracking import page_fields
    # Made-up page text for the test.
    df = spark.createDataFrame([("DESTINATION:\nPICKUP DATE: 1",),
                                ("SHIPMENT NO: 1\nreturned, not delivered",)], "t string")
    fields = page_fields(F.col("t"))
    got = [tuple(r) for r in df.select(fields["destination"], fields["status"]).collect()]
    assert got == [("PICKUP DATE: 1", "N/A"), ("N/A", "Delivered")]


def test_page_tracking_assigns_every_request(spark, sf001):
    rows = tracking.tracking_from_pages(spark, sf001)
    per_poll = rows.groupBy("batch_id", "polled_at", "waybill").count()
    assert per_poll.filter(F.col("waybill").isNull()).count() == 0
    assert rows.filter(F.col("status").isNull()).count() == 0


def test_latest_status_matches_brute_force(spark, sf001):
    got = {r.awb: (r.status, r.observations) for r in
           tracking.latest_shipment_status(spark, sf001).collect()}
    p = pdf(sf001, "tracking_payloads").drop_duplicates(["batch_id", "format", "polled_at",
                                                          "error", "body"])
    obs = []
    for r in p.itertuples():
        try:
            body = json.loads(r.body) if r.body else None
        except ValueError:
            body = None
        if r.format == "object" and isinstance(body, dict):
            for k, v in body.items():
                st = (v.get("Status") or "N/A") if isinstance(v, dict) else "ERROR"
                obs.append((k, r.polled_at, st))
        if r.format == "array" and isinstance(body, list):
            for item in body:
                if isinstance(item, dict):
                    obs.append((item.get("airwaybillNumber") or "N/A", r.polled_at,
                                item.get("lastStatus") or "N/A"))
    want = {}
    for awb, ts, st in obs:
        cur = want.get(awb)
        want[awb] = (max(cur[0], (ts, st)) if cur else (ts, st), (cur[1] + 1) if cur else 1)
    assert got == {k: (v[0][1], v[1]) for k, v in want.items()}


def test_manifest_lines_second_product(spark):
    # Made-up order rows for the test.
    cols = ("row_seq long, workbook string, tab string, agent string, date string, "
            "tracking_number string, em_number string, name string, number1 string, "
            "number2 string, state_city string, address string, customer_path string, "
            "status string, dispatched_date string, reason string, delivery_agent string, "
            "product1 string, qty string, product2 string, qty2 string, total string, "
            "payment_method string, remarks string, zone string, wilayat string, "
            "national_code string")
    base = [None] * 27
    row = list(base)
    row[0], row[2], row[6], row[8], row[9] = 1, "QATAR", "EM1", "910000000001", "97430000001"
    row[17], row[18], row[19], row[20], row[21] = "AMBER", "1", "OUD", "2", "250"
    row[13] = "ORDER CONFIRMED"
    orders = spark.createDataFrame([tuple(row)], cols)
    vendors = spark.createDataFrame([("AMBER", "V")], "product string, vendor string")
    lines = logistics.manifest_lines(orders, vendors).orderBy("line_no").collect()
    assert [(r.manifest, r.line_no, r.em_number, r.product, r.total) for r in lines] == \
        [("QATAR_FALCON", 1, "EM1", "AMBER", "250"), ("QATAR_FALCON", 2, "", "OUD", "250")]
    contact = logistics.contact_numbers(orders).first()
    assert (contact.number1_out, contact.number2_out, contact.contact) == \
        ("97430000001", "910000000001", "30000001")


def test_kpi_days_to_ship_equals_pairwise_mean(spark, sf001):
    t = Tables(spark, sf001)
    got = warehouse.kpi_table(t.leads, t.dispatch).first()
    from souqline.functions.dates import read_date
    sales = (warehouse.clean_sales(t.leads)
             .select(F.upper(F.trim("ref_no")).alias("ref"), read_date("date").alias("d")))
    ship = warehouse.dispatch_facts(t.dispatch).select(F.upper("em_number").alias("ref"),
                                                       "dispatch_date")
    pairs = (sales.filter(F.col("ref") != "").join(ship, "ref")
             .select(F.datediff("dispatch_date", "d").alias("x")))
    want = pairs.agg(F.avg("x")).first()[0]
    assert abs(got.avg_days_to_ship - want) < 1e-9


def test_phone_quality_law(spark, odd):
    r = warehouse.phone_quality(spark, odd).first()
    assert r.valid + r.unusable + r.blank == warehouse.clean_sales(Tables(spark, odd).leads).count()
    assert len(r.rescued) <= 10 and len(r.cleared) <= 10


def test_dimensions_are_dense_and_unique(spark, sf001):
    for df, key, idc in [(warehouse.dim_product(spark, sf001), "product", "product_id"),
                         (warehouse.dim_agent(spark, sf001), "agent_name", "agent_id"),
                         (warehouse.dim_courier(spark, sf001), "courier_name", "courier_id")]:
        rows = df.collect()
        ids = sorted(r[idc] for r in rows)
        assert ids == list(range(1, len(rows) + 1))
        assert len({r[key] for r in rows}) == len(rows)


def test_remarks_update_keeps_every_row(spark, odd):
    crm_df = Tables(spark, odd).crm_export
    out = crm.crm_remarks_update(spark, odd)
    assert out.count() == crm_df.filter(F.col("export_name") == "crm_report_1").count()


def test_identity_groups_match_union_find(spark, sf0001):
    got = {r.phone_key: (r.group_id, r.group_size) for r in
           identity.customer_identity_groups(spark, sf0001).collect()}
    trans = str.maketrans("٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹", "01234567890123456789")

    def key(x):
        if x is None:
            return None
        d = "".join(ch for ch in x.translate(trans) if ch.isascii() and ch.isdigit()).lstrip("0")
        return d if len(d) >= 7 else None

    pairs = [(key(a), key(b)) for a, b in
             pdf(sf0001, "leads")[["phone_1", "phone_2"]].itertuples(index=False)]
    pairs += [(key(a), key(b)) for a, b in
              pdf(sf0001, "order_list")[["number1", "number2"]].itertuples(index=False)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        for n in (a, b):
            if n:
                find(n)
        if a and b and a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in parent:
        comp.setdefault(find(n), []).append(n)
    want = {n: (min(g), len(g)) for g in comp.values() for n in g}
    assert got == want


def test_result_does_not_depend_on_partitioning(spark, sf001):
    before = sorted(map(tuple, leads.team_dashboard(spark, sf001).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        after = sorted(map(tuple, leads.team_dashboard(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert before == after


def test_calendar_counts(spark):
    from souqline.plans.calendar import calendar_rows
    days = spark.sql("SELECT explode(sequence(DATE '2026-01-01', DATE '2026-12-31')) AS date")
    rows = calendar_rows(days).collect()
    assert len(rows) == 365
    assert sum(r.is_weekend for r in rows) == 104
    assert sum(r.is_peak_season for r in rows) == 26
    assert sum(r.is_peak_month for r in rows) == 151
    first = rows[0]
    assert (first.month_name, first.quarter, first.week_no) == ("January", 1, 1)


def test_transit_quantiles_within_tolerance(spark, sf001):
    from souqline.functions.text import collapse_ws
    got = {r.courier: r for r in warehouse.approx_delivery_days_median(spark, sf001).collect()}
    d = Tables(spark, sf001).dispatch
    facts = (warehouse.dispatch_facts(d)
             .join(d.select("row_seq", F.upper(collapse_ws(F.coalesce("delivery_agents", F.lit(""))))
                            .alias("courier")), "row_seq")
             .filter(F.col("days_in_transit").isNotNull()))
    groups = {r.courier: r.v for r in
              facts.groupBy("courier").agg(F.collect_list("days_in_transit").alias("v")).collect()}
    assert set(got) == set(groups)
    for courier, vals in groups.items():
        r = got[courier]
        assert r.n == len(vals)
        assert _rank_ok(vals, r.p50_days, 0.5) and _rank_ok(vals, r.p90_days, 0.9)


def test_page_tracking_paths(spark):
    # Made-up courier pages and requests for the test.
    page = ("TRACKING RESULTS\n7000000005 in transit\n7000000006\nSTATUS: Delivered\n\nSHIPMENT NO: 7000000001\nDESTINATION: RIYADH\n"
            "EXPECTED DELIVERY: 01/07/2026\nPICKUP DATE: 28/06/2026\nCURRENT STATUS: In transit\n\n"
            "SHIPMENT NO: 7000000002\nDESTINATION:\nPICKUP DATE: 29/06/2026\n"
            "customer returned, not delivered\n\nNote: 7000000003 is on hold at JEDDAH\n")
    payloads = spark.createDataFrame(
        [(5, "page", dt.datetime(2026, 6, 30, 9), None, page),
         (5, "page", dt.datetime(2026, 6, 30, 9), None, page),
         (6, "page", dt.datetime(2026, 6, 30, 10), "TIMEOUT", None)],
        "batch_id long, format string, polled_at timestamp_ntz, error string, body string")
    waybills = spark.createDataFrame(
        [(5, 1, ["7000000001"]), (5, 2, ["7000000002"]), (5, 3, ["7000000003"]),
         (5, 4, ["7000000004"]), (6, 5, ["7000000009"]), (5, 6, ["7000000005"]),
         (5, 7, ["7000000006"])],
        "batch_id long, row_seq long, cells array<string>")
    rows = {r.waybill: r for r in tracking.page_tracking_rows(payloads, waybills).collect()}
    assert (rows["7000000001"].status, rows["7000000001"].destination,
            rows["7000000001"].source) == ("In transit", "RIYADH", "block")
    assert (rows["7000000002"].status, rows["7000000002"].destination) == \
        ("Delivered", "PICKUP DATE: 29/06/2026")
    # Named in the block of a delivered parcel, whose status it must not take.
    assert (rows["7000000003"].source, rows["7000000003"].status) == ("text", "N/A")
    assert (rows["7000000005"].source, rows["7000000005"].status) == ("text", "In Transit")
    assert (rows["7000000006"].source, rows["7000000006"].status) == ("text", "Delivered")
    assert (rows["7000000004"].source, rows["7000000004"].status) == ("not_found", "NOT_FOUND")
    assert (rows["7000000009"].source, rows["7000000009"].status) == ("error", "TIMEOUT")
    assert len(rows) == 7


def test_json_answers_with_odd_bodies(spark):
    # Made-up courier answers for the test.
    bodies = [("object", '{"A1": {"Status": "old"}, "A2": "{not an object", "A1": {"Status": "new"}}'),
              ("object", '{"A3": {"Status": "x"}} trailing'), ("object", '{"A4": {}}, {"A5": {}}'),
              ("object", '{"A6": {"Status": "cut'), ("object", "null"), ("object", None),
              ("array", '["{text", {"airwaybillNumber": "B1", "lastStatus": "ok"}, 3]'),
              ("array", '[{"airwaybillNumber": "B2"}] trailing')]
    payloads = spark.createDataFrame(
        [(i, f, dt.datetime(2026, 6, 30, 9), None, b) for i, (f, b) in enumerate(bodies)],
        "batch_id long, format string, polled_at timestamp_ntz, error string, body string")
    waybills = spark.createDataFrame([], "batch_id long, row_seq long, cells array<string>")
    objects = {(r.awb, r.status, r.comment)
               for r in tracking.json_tracking_rows(payloads, waybills).collect()}
    assert objects == {("A1", "new", ""), ("A2", "ERROR", "{not an object")}
    latest = {(r.awb, r.status, r.observations)
              for r in tracking.latest_status_rows(payloads).collect()}
    assert latest == {("A1", "new", 1), ("A2", "ERROR", 1), ("B1", "ok", 1)}
    streamed = {(r.awb, r.status) for r in poll_observations(payloads, per_waybill=True).collect()}
    assert streamed == {("A1", "new"), ("A2", "ERROR"), ("B1", "ok")}


def test_remarks_of_a_mobile_repeated_in_both_reports(spark):
    # Made-up CRM rows: the first mobile fills thousands of rows of both reports.
    n = 5000
    hot = [(i, "crm_report_1", "050", "Amal", None) for i in range(n)]
    hot += [(n + i, "crm_report_2", "050", "AMAL" if i else "Badr", None) for i in range(n)]
    few = [(20001, "crm_report_1", "051", "Amal", "kept"), (20002, "crm_report_2", "051", "amal", None),
           (20003, "crm_report_1", "052", "Amal", "old"), (20004, "crm_report_1", None, "Amal", "null")]
    crm_export = spark.createDataFrame(
        hot + few, "row_seq long, export_name string, mobile string, agent_name string, remarks string")
    out = {r.row_seq: r.remarks for r in crm.remarks_update_rows(crm_export).collect()}
    assert len(out) == n + 3 and {out[i] for i in range(n)} == {"BADR"}
    assert (out[20001], out[20003], out[20004]) == ("kept", "NOT IN REPORT 2", "null")


def test_call_team_routes(spark):
    # Made-up phone log and staff list for the test.
    log = [("Ana - Sales", "ANSWERED"), ("ana - sales", "ANSWERED"), ("Bo - sales (102)", "UNANSWERED"),
           ("Cy - sales", "ANSWERED"), ("Di - sales", "ANSWERED"), ("Eve - sales", "ANSWERED")]
    roster = spark.createDataFrame(
        [(" ANA ", "BDM 1", "SALES"), ("Bo", "BDM 2", "SALES"), ("Cy", "", "LOGISTICS"),
         ("Di", "", "MANAGEMENT")], "agent string, team string, department string")
    schema = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "calls.parquet")).schema
    rows = [tuple({"call_id": str(i), "from_party": caller, "to_party": "0500000001", "status": status,
                   "call_time": dt.datetime(2026, 6, 30, 9), "direction": "Outbound"}.get(f.name)
                  for f in schema) for i, (caller, status) in enumerate(log)]
    calls_log = spark.createDataFrame(rows, schema)
    summary = {r.caller for r in calls.call_summary_table(calls_log).collect()}
    got = {(r.route, r.caller) for r in calls.call_team_table(calls_log, roster).collect()}

    def named(*names):
        return {c for c in summary if c.lower().startswith(names)}

    want = {("BDM 1", c) for c in named("ana")} | {("BDM 2", c) for c in named("bo")}
    want |= {("LOGISTICS", c) for c in named("cy")}
    want |= {("ALL", c) for c in summary - named("di")}
    assert len(summary) >= 5 and got == want


def test_vendor_matches_equal_brute_force(spark, odd):
    from difflib import SequenceMatcher

    def names(values):
        return {" ".join(v.split()).upper() for v in values if v and v.strip()}

    products = names(pdf(odd, "order_list")["product1"])
    want = {}
    for vendor, entries in pdf(odd, "product_vendors").groupby("vendor")["product"]:
        for product in products:
            score = max((1.0 if e == product else SequenceMatcher(None, e, product, autojunk=False).ratio()
                         for e in names(entries)), default=0)
            if score >= 0.82:
                want[product, vendor] = round(score, 9)
    got = {(r.product, r.vendor): round(r.score, 9)
           for r in logistics.fuzzy_vendor_match(spark, odd).collect()}
    assert want and got == want


def test_reconciliation_flags_disagreement(spark):
    # Made-up dispatch rows and courier answers for the test.
    dispatch = spark.createDataFrame(
        [(1, " 7001 ", "Delivered"), (2, "7002", "RTO"), (3, "7003", "dispatched"), (4, None, "x")],
        "row_seq long, tracking_num string, status string")
    body = json.dumps({"7001": {"Status": "Delivered"}, "7002": {"Status": "In transit"}})
    payloads = spark.createDataFrame([(1, "object", dt.datetime(2026, 6, 30), None, body)],
                                     "batch_id long, format string, polled_at timestamp_ntz, error string, body string")
    got = {r.row_seq: (r.sheet_class, r.courier_class, r.mismatch)
           for r in tracking.reconciliation_rows(dispatch, payloads).collect()}
    assert got == {1: ("DELIVERED", "DELIVERED", False), 2: ("RETURNED", "OPEN", True)}


def test_headline_figures_read_each_table_once(spark, sf0001):
    from souqline.plans import warehouse
    for job, files in ((warehouse.executive_kpis, 2), (warehouse.phone_quality, 1)):
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan parquet") == files
