"""Reconciling the lead tabs with CRM exports, and dealing new customers to agents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souqline.functions.phones import digits
from souqline.functions.text import norm, trim_ws
from souqline.operators.joins import small_side
from souqline.operators.ordering import first_per_key, global_row_number
from souqline.operators.period import in_period
from souqline.plans import duck
from souqline.plans.common import DEFAULT_DAY
from souqline.sources.tables import Tables


def crm_mobiles(crm: DataFrame) -> DataFrame:
    """Distinct trimmed mobiles of every CRM export (blank ones left out)."""
    m = trim_ws("mobile")
    return crm.select(m.alias("phone")).filter(m.isNotNull() & (m != "")).distinct()


def untracked_rows(leads: DataFrame, crm: DataFrame, day: str | dt.date = DEFAULT_DAY) -> DataFrame:
    """The day's leads with a name and phone that no CRM export holds; first row per phone."""
    rows = (in_period(leads, day)
                 .filter(F.col("name").isNotNull() & (F.col("name") != "")
                         & F.col("phone_1").isNotNull() & (F.col("phone_1") != ""))
                 .select(trim_ws("phone_1").alias("phone"), "row_seq", "name", "agent",
                         "status", "product_1"))
    untracked = rows.join(crm_mobiles(crm), "phone", "left_anti")
    return first_per_key(untracked, ["phone"], "row_seq",
                         ["name", "agent", "status", "product_1"])


def untracked_leads(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    """One day's leads missing from every CRM export, first row per phone."""
    t = Tables(spark, root)
    return untracked_rows(t.leads, t.crm_export, day)


def lead_crm_flags(leads: DataFrame, crm: DataFrame) -> DataFrame:
    flagged = crm_mobiles(crm).withColumn("in_crm", F.lit(True))
    rows = leads.select("row_seq", trim_ws("phone_1").alias("phone"))
    return (rows.join(flagged, "phone", "left")
                .select("row_seq", "phone", F.coalesce("in_crm", F.lit(False)).alias("in_crm")))


def leads_in_crm(spark: SparkSession, root: str) -> DataFrame:
    """Each lead flagged by whether its phone appears in any CRM export."""
    t = Tables(spark, root)
    return lead_crm_flags(t.leads, t.crm_export)


def owner_mismatch_rows(crm: DataFrame) -> DataFrame:
    """Report-1 contacts whose agent differs in report 2, or that report 2 lacks."""
    def report(name, suffix):
        m = trim_ws("mobile")
        return crm.filter(F.col("export_name") == name).select(
            F.col("row_seq").alias("row_seq" + suffix), m.alias("mobile" + suffix),
            norm("agent_name").alias("agent" + suffix))

    r1, r2 = report("crm_report_1", "_1"), report("crm_report_2", "_2")
    usable = r2.filter(F.col("mobile_2").isNotNull() & (F.col("mobile_2") != ""))
    joined = r1.join(usable, F.col("mobile_1") == F.col("mobile_2"), "left")
    unmatched = F.col("row_seq_2").isNull()
    return (joined.filter(unmatched | (F.col("agent_1") != F.col("agent_2")))
                  .select(F.col("row_seq_1").alias("row_seq"), "row_seq_2",
                          F.col("mobile_1").alias("mobile"),
                          F.col("agent_1").alias("agent_report_1"),
                          F.when(unmatched, F.lit("NOT IN REPORT 2"))
                           .otherwise(F.col("agent_2")).alias("agent_report_2")))


def crm_owner_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Contacts whose owning agent differs between two CRM reports, or missing in the second."""
    return owner_mismatch_rows(Tables(spark, root).crm_export).orderBy(
        "agent_report_1", "mobile", "row_seq", "row_seq_2")


def remarks_update_rows(crm: DataFrame) -> DataFrame:
    """Report 1 with remarks set to report 2's agent where a mismatch row shares the mobile.

    Nothing is inserted or deleted.  Among several mismatch rows for one mobile
    the greatest report-2 row wins.  Each report is first reduced to its owners per
    mobile, so a mobile repeated in both never makes all pairs of its rows.
    """
    phone, owner = trim_ws("mobile"), norm("agent_name")
    first = (crm.filter(F.col("export_name") == "crm_report_1")
                .groupBy(phone.alias("_m")).agg(F.min(owner).alias("_low"), F.max(owner).alias("_high"))
                .filter(F.col("_m").isNotNull()))
    second = (crm.filter((F.col("export_name") == "crm_report_2") & (phone != ""))
                 .groupBy(phone.alias("_m"), owner.alias("_owner"))
                 .agg(F.max("row_seq").alias("_seq")))
    # An owner in report 2 mismatches unless every report-1 row of the mobile has the same one.
    differs = (F.col("_owner") != F.col("_low")) | (F.col("_owner") != F.col("_high"))
    source = (first.join(second, "_m", "left").filter(F.col("_seq").isNull() | differs)
                   .groupBy("_m").agg(F.max(F.struct("_seq", "_owner")).alias("_w"))
                   .select("_m", F.coalesce("_w._owner", F.lit("NOT IN REPORT 2")).alias("_new")))
    target = crm.filter(F.col("export_name") == "crm_report_1").select(
        "row_seq", "mobile", "agent_name", "remarks")
    joined = target.join(source, trim_ws("mobile") == F.col("_m"), "left")
    return joined.select("row_seq", "mobile", "agent_name",
                         F.when(F.col("_m").isNotNull(), F.col("_new"))
                          .otherwise(F.col("remarks")).alias("remarks"))


def crm_remarks_update(spark: SparkSession, root: str) -> DataFrame:
    """Report 1 with report 2's agent written into the remarks of mismatching contacts."""
    return remarks_update_rows(Tables(spark, root).crm_export)


def assignment_rows(assignments: DataFrame, roster: DataFrame) -> DataFrame:
    """Deal the first row of each cleaned customer phone to active sales agents in turn.

    Customers are numbered globally by ``row_seq`` (range partitions plus
    offsets, never one task), and customer i goes to agent i mod n, agents in
    name order.  No customers or no agents gives no rows.
    """
    d = digits("lead_phone")
    customers = (assignments.select(d.alias("digits"), "row_seq")
                            .filter(F.length("digits").between(7, 15))
                            .groupBy("digits").agg(F.min("row_seq").alias("row_seq")))
    numbered = global_row_number(customers, ["row_seq"], "_i")
    agents = roster.filter((F.col("department") == "SALES") & F.col("resign_date").isNull())
    n_agents = agents.count()
    if n_agents == 0:
        return customers.limit(0).select("digits", "row_seq", F.lit(None).cast("string").alias("agent"))
    slots = small_side(agents.select(
        "agent", (F.row_number().over(Window.orderBy("agent")) - 1).alias("_slot")))
    return (numbered.withColumn("_slot", F.pmod(F.col("_i"), F.lit(n_agents)))
                    .join(slots, "_slot")
                    .select("digits", "row_seq", "agent"))


def assign_leads(spark: SparkSession, root: str) -> DataFrame:
    """Clean customer phones, keep the first of each and deal them to sales agents in turn."""
    t = Tables(spark, root)
    return assignment_rows(t.assignments, t.agent_roster)


def agent_loads(assigned: DataFrame) -> DataFrame:
    """Customers per agent of an assignment."""
    return assigned.groupBy("agent").agg(F.count(F.lit(1)).alias("customers"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating the results of the jobs above
# ---------------------------------------------------------------------------

def _build_leads_in_crm_sql() -> str:
    m = duck.trim("mobile")
    return f"""
SELECT row_seq, phone, phone IN (SELECT {m} FROM crm_export WHERE {m} <> '') IS TRUE AS in_crm
FROM (SELECT row_seq, {duck.trim('phone_1')} AS phone FROM leads)
"""


def _build_untracked_leads_sql() -> str:
    m = duck.trim("mobile")
    return f"""
SELECT phone, min(row_seq) AS row_seq, arg_min_null(name, row_seq) AS name,
       arg_min_null(agent, row_seq) AS agent, arg_min_null(status, row_seq) AS status,
       arg_min_null(product_1, row_seq) AS product_1
FROM (SELECT {duck.trim('phone_1')} AS phone, row_seq, name, agent, status, product_1
      FROM leads
      WHERE {duck.read_date('date')} = DATE '{DEFAULT_DAY}' AND name IS NOT NULL AND name <> ''
        AND phone_1 IS NOT NULL AND phone_1 <> '')
WHERE phone NOT IN (SELECT {m} FROM crm_export WHERE {m} IS NOT NULL AND {m} <> '')
GROUP BY phone
"""


LEADS_IN_CRM_SQL = _build_leads_in_crm_sql()
UNTRACKED_LEADS_SQL = _build_untracked_leads_sql()


def _mismatch_sql() -> str:

    def report(name):
        m = duck.trim("mobile")
        return (f"SELECT row_seq, {m} AS mobile, {duck.norm('agent_name')} AS agent "
                f"FROM crm_export WHERE export_name = '{name}'")

    return f"""
SELECT r1.row_seq, r2.row_seq AS row_seq_2, r1.mobile, r1.agent AS agent_report_1,
       CASE WHEN r2.row_seq IS NULL THEN 'NOT IN REPORT 2' ELSE r2.agent END AS agent_report_2
FROM ({report('crm_report_1')}) r1
LEFT JOIN ({report('crm_report_2')}) r2
  ON r1.mobile = r2.mobile AND r2.mobile IS NOT NULL AND r2.mobile <> ''
WHERE r2.row_seq IS NULL OR r1.agent <> r2.agent
"""


def _build_crm_remarks_update_sql() -> str:
    return f"""
WITH src AS (
  SELECT mobile, agent_report_2 FROM (
    SELECT *, row_number() OVER (PARTITION BY mobile
                                 ORDER BY row_seq_2 DESC NULLS LAST, row_seq DESC) AS rn
    FROM ({_mismatch_sql()}) WHERE mobile IS NOT NULL)
  WHERE rn = 1
)
SELECT t.row_seq, t.mobile, t.agent_name,
       CASE WHEN src.mobile IS NOT NULL THEN src.agent_report_2 ELSE t.remarks END AS remarks
FROM crm_export t LEFT JOIN src ON {duck.trim('t.mobile')} = src.mobile
WHERE t.export_name = 'crm_report_1'
"""


def _build_assign_leads_sql() -> str:
    return f"""
WITH c AS (
  SELECT digits, min(row_seq) AS row_seq FROM (
    SELECT {duck.digits('lead_phone')} AS digits, row_seq FROM assignments)
  WHERE length(digits) BETWEEN 7 AND 15 GROUP BY digits
), ci AS (SELECT *, row_number() OVER (ORDER BY row_seq) - 1 AS i FROM c),
a AS (SELECT agent, row_number() OVER (ORDER BY agent) - 1 AS slot, count(*) OVER () AS n
      FROM agent_roster WHERE department = 'SALES' AND resign_date IS NULL)
SELECT ci.digits, ci.row_seq, a.agent FROM ci JOIN a ON ci.i % a.n = a.slot
"""


CRM_OWNER_MISMATCH_SQL = _mismatch_sql()
CRM_REMARKS_UPDATE_SQL = _build_crm_remarks_update_sql()
ASSIGN_LEADS_SQL = _build_assign_leads_sql()
