"""Publishing jobs: the writes each report needs, in one place.

Every function takes ``(spark, root, out)``: it computes the report from the
tables under ``root`` and writes it below ``out`` the way the report is
consumed (replacing snapshots, one folder per route, appended history).
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from souqline.operators.conform import blank_repeats, render_text, stamp_run
from souqline.operators.period import write_by_day
from souqline.plans import calls, crm, landing, leads, logistics, warehouse
from souqline.plans.common import DEFAULT_DAY
from souqline.sources.sinks import export_csv, write_routed, write_snapshot
from souqline.sources.tables import Tables, table_path


def daily_lead_report(spark: SparkSession, root: str, out: str, day: str = DEFAULT_DAY) -> None:
    """Replace the daily lead report snapshot, stamped with the run date and time."""
    report = stamp_run(leads.daily_lead_report(spark, root, day))
    write_snapshot(report.coalesce(1), os.path.join(out, "daily_lead_report"), fmt="csv")


def won_register(spark: SparkSession, root: str, out: str) -> None:
    """Replace the won register in both of its targets (one plan run, persisted once)."""
    write_snapshot(leads.won_register(spark, root),
                   [os.path.join(out, "won_register", "sales"),
                    os.path.join(out, "won_register", "logistics")])


def funnel_master_tables(spark: SparkSession, root: str, out: str, channel: str = "LEAD") -> None:
    """Save the daily and weekly funnels and the two master tables they are built from."""
    t = Tables(spark, root)
    write_snapshot(leads.conformed_leads(t.leads), os.path.join(out, "master_leads"))
    write_snapshot(t.dispatch.filter(F.upper(F.trim("customer_path")) == channel),
                   os.path.join(out, "master_dispatch"))
    daily = leads.daily_funnel(spark, root, channel)
    write_snapshot(daily, os.path.join(out, "daily_funnel"))
    write_snapshot(leads.weekly_funnel_table(daily), os.path.join(out, "weekly_funnel"))


def lead_status_queues(spark: SparkSession, root: str, out: str) -> None:
    """One call list per queue."""
    leads.write_status_queues(spark, root, os.path.join(out, "lead_status_queues"))


def call_team_reports(spark: SparkSession, root: str, out: str) -> None:
    """One call report per team route, stamped in the call team's time zone."""
    write_routed(calls.call_team_reports(spark, root), os.path.join(out, "call_team_reports"))


def call_history(spark: SparkSession, root: str, out: str) -> None:
    """Append new snapshot dates to the call history (a rerun adds nothing twice)."""
    calls.append_call_history(spark, root, os.path.join(out, "call_history"))


def order_status_queues(spark: SparkSession, root: str, out: str) -> None:
    """One work queue per route, each replacing its previous contents."""
    write_routed(logistics.order_status_queues(spark, root),
                 os.path.join(out, "order_status_queues"))


def dispatch_register(spark: SparkSession, root: str, out: str) -> None:
    """The full register to every target, and the current month separately."""
    rows = logistics.dispatch_register(spark, root)
    write_snapshot(rows.filter(F.col("route") == "FULL").drop("route"),
                   [os.path.join(out, "dispatch_register", "sales"),
                    os.path.join(out, "dispatch_register", "logistics")])
    write_snapshot(rows.filter(F.col("route") == "CURRENT_MONTH").drop("route"),
                   os.path.join(out, "dispatch_register", "current_month"))


def shipment_aging(spark: SparkSession, root: str, out: str) -> None:
    """One output per age bucket and one of all open shipments."""
    write_routed(logistics.shipment_aging(spark, root), os.path.join(out, "shipment_aging"))


def courier_manifests(spark: SparkSession, root: str, out: str) -> None:
    """Every courier manifest in its upload layout."""
    logistics.write_courier_manifests(spark, root, os.path.join(out, "courier_manifests"))


def crm_report_update(spark: SparkSession, root: str, out: str) -> None:
    """The first CRM report with remarks updated; same rows, nothing added or removed."""
    write_snapshot(crm.crm_remarks_update(spark, root), os.path.join(out, "crm_report_1"))


def lead_assignment(spark: SparkSession, root: str, out: str) -> None:
    """Deal new customers to agents and report the load per agent.

    Stops with an error when there are no customers or no active sales agents.
    """
    assigned = crm.assign_leads(spark, root).persist()
    try:
        loads = crm.agent_loads(assigned)
        if loads.limit(1).count() == 0:
            raise RuntimeError("no customers or no active sales agents to assign")
        write_snapshot(assigned, os.path.join(out, "lead_assignment"))
        write_snapshot(loads, os.path.join(out, "lead_assignment_loads"))
    finally:
        assigned.unpersist()


def error_log(spark: SparkSession, root: str, out: str) -> None:
    """Quarantined lead rows with all their columns."""
    warehouse.write_error_log(spark, root, os.path.join(out, "error_log"))


def star_schema(spark: SparkSession, root: str, out: str) -> None:
    """Facts and dimensions for BI."""
    warehouse.write_star_schema(spark, root, os.path.join(out, "star_schema"))


def conformed_tables(spark: SparkSession, root: str, out: str) -> None:
    """Typed lead, order and call tables, partitioned for pruning."""
    leads.write_conformed_leads(spark, root, os.path.join(out, "leads"))
    logistics.write_conformed_orders(spark, root, os.path.join(out, "orders"))
    calls.write_conformed_calls(spark, root, os.path.join(out, "calls"))


def leads_by_day(spark: SparkSession, root: str, out: str) -> None:
    """The ``leads`` table stored by day, so that reports of a few days read those days only."""
    write_by_day(Tables(spark, root).leads, table_path(out, "leads"))


def sheet_exports(spark: SparkSession, root: str, out: str) -> None:
    """Land the CSV tabs in ``lead_tabs`` and ``order_tabs`` as the tables ``leads`` and ``order_list``."""
    write_by_day(landing.landed_leads(spark, os.path.join(root, "lead_tabs")), table_path(out, "leads"))
    write_snapshot(landing.landed_orders(spark, os.path.join(root, "order_tabs")),
                   table_path(out, "order_list"))


def raw_tabs(spark: SparkSession, root: str, out: str) -> None:
    """Land the table ``sheet_exports``: order-list tabs as one order table, all other tabs as one lead table."""
    rows = landing.land_raw_tabs(spark, root)
    is_order = F.col("tab").startswith(landing.ORDER_TAB_PREFIX)
    write_snapshot(rows.filter(is_order), os.path.join(out, "raw_orders"))
    write_snapshot(rows.filter(~is_order), os.path.join(out, "raw_leads"))


def crm_reports(spark: SparkSession, root: str, out: str) -> None:
    """Land the CRM reports in ``crm_reports`` as the table ``crm_export``."""
    write_snapshot(landing.landed_crm_reports(spark, os.path.join(root, "crm_reports")), table_path(out, "crm_export"))


def call_exports(spark: SparkSession, root: str, out: str) -> None:
    """Land the call logs in ``call_exports`` as the table ``calls``."""
    write_snapshot(landing.landed_calls(spark, os.path.join(root, "call_exports")), table_path(out, "calls"))


def tag_report(spark: SparkSession, root: str, out: str) -> None:
    """The tag report as a CSV sheet in date order that shows each date on its first row only."""
    rows = leads.tag_report(spark, root)
    sheet = blank_repeats(rows, "date", ["source", "agent"], "shown").orderBy("date", "source", "agent")
    export_csv(render_text(sheet.select(F.col("shown").alias("date"),
                                        *[c for c in rows.columns if c != "date"])),
               os.path.join(out, "tag_report"))


PUBLISHERS = {
    "tag_report": tag_report,
    "sheet_exports": sheet_exports,
    "raw_tabs": raw_tabs,
    "crm_reports": crm_reports,
    "call_exports": call_exports,
    "leads_by_day": leads_by_day,
    "daily_lead_report": daily_lead_report,
    "won_register": won_register,
    "funnel_master_tables": funnel_master_tables,
    "lead_status_queues": lead_status_queues,
    "call_team_reports": call_team_reports,
    "call_history": call_history,
    "order_status_queues": order_status_queues,
    "dispatch_register": dispatch_register,
    "shipment_aging": shipment_aging,
    "courier_manifests": courier_manifests,
    "crm_report_update": crm_report_update,
    "lead_assignment": lead_assignment,
    "error_log": error_log,
    "star_schema": star_schema,
    "conformed_tables": conformed_tables,
}
