"""Reports of a few days on tables stored by day."""

from __future__ import annotations

import os
import re

import pytest

from souqline.operators.period import DAY_COLUMN, in_period
from souqline.plans import leads
from souqline.plans.crm import untracked_rows
from souqline.publish import PUBLISHERS
from souqline.sources.tables import Tables


@pytest.fixture(scope="module")
def by_day(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("by-day"))
    PUBLISHERS["leads_by_day"](spark, sf001, root)
    return root


def rows_of(frame):
    return sorted(map(str, frame.collect()))


def plan_of(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_reports_equal_those_on_the_landed_table(spark, sf001, by_day):
    for report in (leads.daily_lead_report, leads.lead_value_report, leads.other_language_leads, leads.lead_quality_report):
        assert rows_of(report(spark, by_day)) == rows_of(report(spark, sf001))
    crm = Tables(spark, sf001).crm_export
    untracked = [untracked_rows(Tables(spark, root).leads, crm) for root in (by_day, sf001)]
    assert rows_of(untracked[0]) == rows_of(untracked[1])
    assert Tables(spark, by_day).leads.count() == Tables(spark, sf001).leads.count()


def test_one_day_reads_the_files_of_that_day(spark, by_day):
    report = leads.daily_lead_report(spark, by_day, "2026-03-05")
    assert re.search(rf"PartitionFilters: \[[^]]*{DAY_COLUMN}", plan_of(report))
    own = os.listdir(os.path.join(by_day, "leads.parquet", f"{DAY_COLUMN}=2026-03-05"))
    assert own
    assert in_period(Tables(spark, by_day).leads, "2026-03-05").select("_metadata.file_path").distinct().count() == len([f for f in own if f.endswith(".parquet")])


def test_value_report_of_several_days_adds_them_up(spark, sf001):
    total = lambda day, days: next(r.leads for r in leads.lead_value_report(spark, sf001, day, days).collect() if r.agent == "TOTAL" and r.price is None)
    assert total("2026-06-30", 3) == sum(total(f"2026-06-{d}", 1) for d in (28, 29, 30))
