"""Stalled shipments against a plain reading of the same polls, and on made-up runs of statuses."""

from __future__ import annotations

import datetime as dt
import json
from itertools import groupby

import pytest

from souqline.plans import tracking
from souqline.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stalled_shipments_match_plain_reading(spark, folder, request):
    root = request.getfixturevalue(folder)
    t = Tables(spark, root)
    failed = {(r.batch_id, r.polled_at) for r in t.tracking_payloads.filter("error IS NOT NULL").collect()}
    seen: dict = {}
    for job, awb, status in ((tracking.tracking_from_json, "awb", "status"), (tracking.tracking_from_array, "awb", "last_status"),
                             (tracking.tracking_from_pages, "waybill", "status")):
        for r in job(spark, root).collect():
            text = r[status].strip().lower()
            if (r.batch_id, r.polled_at) not in failed and text not in ("error", "n/a", "not_found") and r.polled_at < dt.datetime(2026, 7, 1):
                polls = seen.setdefault(r[awb], {})
                polls[r.polled_at] = max(polls.get(r.polled_at, ""), text)
    shipped = {}
    for r in sorted(t.tracked_dispatch.filter("tracking_num IS NOT NULL").collect(), key=lambda r: r.row_seq):
        shipped[r.tracking_num.strip()] = (r.em_number, r.agent)
    want = set()
    for awb, polls in seen.items():
        runs = [(status, next(run)[0]) for status, run in groupby(sorted(polls.items()), key=lambda p: p[1])]
        status, since = runs[-1]
        days = (dt.date(2026, 6, 30) - since.date()).days
        if awb in shipped and days > 7 and status not in ("delivered", "cancelled") and "returned" not in status:
            want.add((awb, *shipped[awb], status, since, days))
    got = tracking.stalled_shipments(spark, root).collect()
    assert want and len(got) == len(want) and {tuple(r) for r in got} == want


def test_status_that_came_back_starts_a_new_run(spark):
    # Made-up polls of one parcel for the test.
    polls = [(1, "array", dt.datetime(2026, 6, day), None, json.dumps([{"airwaybillNumber": "7", "lastStatus": status}]))
             for day, status in ((1, "On Hold"), (3, "In Transit"), (5, "on hold "), (9, "ON HOLD"))]
    payloads = spark.createDataFrame(polls, "batch_id long, format string, polled_at timestamp_ntz, error string, body string")
    waybills = spark.createDataFrame([], "batch_id long, row_seq long, cells array<string>")
    dispatch = spark.createDataFrame([(1, " 7 ", "EM1", "A"), (2, "7", "EM2", "B")], "row_seq long, tracking_num string, em_number string, agent string")
    rows = tracking.stalled_rows(dispatch, payloads, waybills).collect()
    assert [tuple(r) for r in rows] == [("7", "EM2", "B", "on hold", dt.datetime(2026, 6, 5), 25)]
