"""Lead and sales reports over the agents' lead tabs.

Each report is one aggregate over the lead table: the cleaning rules are
Column expressions, the counts are ``count_if`` columns of a single
``groupBy``, and TOTAL rows come from ``rollup``/``cube`` grouping sets, so a
report reads the table once and shuffles only partial aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souqline.functions.dates import (as_date, business_day, month_of, read_12h_time,
                                      read_date, read_dmy_time, week_of_month)
from souqline.functions.numbers import amount_text, count_if, plain_decimal
from souqline.functions.phones import clean_phone, phone_key
from souqline.functions.text import SENTINELS, has_value, norm, trim_ws
from souqline.operators.asof import team_at
from souqline.operators.joins import small_side
from souqline.operators.period import between_days, in_period
from souqline.plans import duck
from souqline.plans.common import (CALL_STATUSES, DEFAULT_DAY, LANGUAGES, LEAD_STATUSES,
                                   POTENTIAL_STATUSES, agent_name_map, status_counts,
                                   valid_lead)
from souqline.sources.tables import Tables

STATUS_COLS = [name for name, _ in LEAD_STATUSES]


# ---------------------------------------------------------------------------
# Landing
# ---------------------------------------------------------------------------

def conformed_leads(leads: DataFrame) -> DataFrame:
    """Typed lead table: normalised keys, parsed dates, cleaned phones, numbers."""
    ref = norm("ref_no")
    return leads.select(
        "row_seq", "workbook", "tab", "landed_at",
        F.when(ref != "", ref).alias("ref_no"),
        read_date("date").alias("date"),
        *[norm(c).alias(c) for c in ("agent", "customer_path", "status", "call_status",
                                      "language", "country", "product_1", "product_2")],
        clean_phone("phone_1").alias("phone_1_clean"),
        clean_phone("phone_2").alias("phone_2_clean"),
        plain_decimal("qty_1").alias("qty_1"),
        plain_decimal("qty_2").alias("qty_2"),
        plain_decimal("value").alias("value_num"),
        F.col("phone_1").alias("raw_phone_1"),
        F.col("status").alias("raw_status"),
    )


def conform_leads(spark: SparkSession, root: str) -> DataFrame:
    """Land all agent tabs as one typed lead table (one row per lead row)."""
    return conformed_leads(Tables(spark, root).leads)


def write_conformed_leads(spark: SparkSession, root: str, out: str) -> None:
    """Write the typed lead table partitioned by workbook, replacing it."""
    (conform_leads(spark, root).write.mode("overwrite")
        .partitionBy("workbook").parquet(out))


def lead_phones(leads: DataFrame) -> DataFrame:
    return leads.select("row_seq", "phone_1", clean_phone("phone_1").alias("phone_1_clean"),
                        "phone_2", clean_phone("phone_2").alias("phone_2_clean"))


def clean_lead_phones(spark: SparkSession, root: str) -> DataFrame:
    """Usable phone numbers extracted from the free-text phone cells."""
    return lead_phones(Tables(spark, root).leads)


# ---------------------------------------------------------------------------
# Agent status reports
# ---------------------------------------------------------------------------

def _status_measures(status, call_status) -> list:
    return [count_if(F.lit(True)).alias("landed"), *status_counts(status),
            count_if(call_status.isin(*SENTINELS["unattended"])).alias("unattended")]


def daily_lead_counts(leads: DataFrame, day: str | dt.date = DEFAULT_DAY) -> DataFrame:
    """Per-agent landed, status and unattended counts for one day, with a TOTAL row."""
    day = as_date(day)
    rows = (in_period(leads, day).filter(valid_lead(True, "strict"))
                 .select(norm("agent").alias("agent"), norm("status").alias("_status"),
                         norm("call_status").alias("_call")))
    agg = rows.rollup("agent").agg(*_status_measures(F.col("_status"), F.col("_call")),
                                   F.grouping("agent").alias("_total"))
    return (agg.select(F.lit(day).alias("report_date"),
                       F.when(F.col("_total") == 1, F.lit("TOTAL"))
                        .otherwise(F.col("agent")).alias("agent"),
                       "landed", *STATUS_COLS, "unattended", "_total")
               .orderBy("_total", "agent").drop("_total"))


def daily_lead_report(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    """How many valid leads each agent got on ``day``, in what state, and how many were never called."""
    return daily_lead_counts(Tables(spark, root).leads, day)


def lead_counts_by_date(leads: DataFrame) -> DataFrame:
    """Status counts per typed date and agent over all readable dates (agent not checked)."""
    rows = (leads.select(read_date("date").alias("date"), norm("agent").alias("agent"),
                         norm("status").alias("_status"), norm("call_status").alias("_call"),
                         "customer_path", "phone_1")
                 .filter(F.col("date").isNotNull() & valid_lead(False, "strict")))
    return rows.groupBy("date", "agent").agg(*_status_measures(F.col("_status"), F.col("_call")))


def lead_report_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Lead status counts per date and agent over all dates, as the management view runs it."""
    return lead_counts_by_date(Tables(spark, root).leads)


def team_dashboard_table(leads: DataFrame, assignments: DataFrame,
                         roster: DataFrame) -> DataFrame:
    """Daily per-team, per-agent dashboard.

    Base rows are valid leads (dashboard sentinels); wins and won value cover
    every WON row of the same date and agent; landed comes from the
    assignment log by business day.  Wins and landed leads of agents without a
    base row that day are not shown.
    """
    typed = leads.select(read_date("date").alias("date"), norm("agent").alias("agent"),
                         norm("status").alias("_status"), norm("call_status").alias("_call"),
                         "customer_path", "phone_1", "value").filter(F.col("date").isNotNull())
    base_cond = (norm("customer_path") == "LEAD") & has_value("phone_1", "dashboard")
    is_won = F.col("_status") == "WON"
    agg = typed.groupBy("date", "agent").agg(
        count_if(base_cond).alias("assigned"),
        *[count_if(base_cond & (F.col("_status") == v)).alias(n) for n, v in LEAD_STATUSES],
        count_if(base_cond & F.col("_call").isin(*SENTINELS["unattended"])).alias("unattended"),
        count_if(is_won).alias("total_won"),
        F.sum(F.when(is_won, F.coalesce(plain_decimal("value"), F.lit(0))))
         .cast("decimal(18,2)").alias("won_value"),
    ).filter(F.col("assigned") > 0)

    names = small_side(agent_name_map(roster))
    landed = (assignments.select(norm("agent_name").alias("name"),
                                 business_day(read_12h_time("assigned_at")).alias("date"))
                         .filter(F.col("date").isNotNull())
                         .join(names, "name")
                         .groupBy("date", "agent").agg(F.count(F.lit(1)).alias("landed")))

    out = agg.join(landed, ["date", "agent"], "left")
    out = team_at(out, "agent", "date", roster)
    return out.select(
        "date", "team", "agent",
        F.coalesce("landed", F.lit(0)).cast("bigint").alias("landed"),
        "assigned",
        (F.col("super_hot") + F.col("hot") + F.col("warm")).alias("potential"),
        "total_won", *STATUS_COLS, "unattended",
        F.coalesce("won_value", F.lit(0)).cast("decimal(18,2)").alias("won_value"))


def team_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Daily dashboard per team and agent: landed, worked, status mix, potential and wins."""
    t = Tables(spark, root)
    return team_dashboard_table(t.leads, t.assignments, t.agent_roster)


def lead_quality_table(leads: DataFrame, start: str = "2026-06-01",
                       end: str = "2026-06-30") -> DataFrame:
    """Lead counts per region and product by status, language and call status."""
    def marked(c):
        n = norm(c)
        return F.when(n.isin(*SENTINELS["category"]), F.lit("UNMARKED")).otherwise(n)

    rows = (between_days(leads, start, end).filter(valid_lead(True, "strict"))
                 .select(marked("country").alias("region"), marked("product_1").alias("product"),
                         marked("status").alias("_status"), marked("language").alias("_lang"),
                         marked("call_status").alias("_call")))
    return rows.groupBy("region", "product").agg(
        count_if(F.lit(True)).alias("total"),
        *status_counts(F.col("_status")),
        *[count_if(F.col("_lang") == lang).alias(lang.lower()) for lang in LANGUAGES],
        *[count_if(F.col("_call") == v).alias(n) for n, v in CALL_STATUSES])


def lead_quality_report(spark: SparkSession, root: str, start: str = "2026-06-01",
                        end: str = "2026-06-30") -> DataFrame:
    """Lead counts per region and product by status, language and call status, both days included."""
    return lead_quality_table(Tables(spark, root).leads, start, end)


def lead_value_table(leads: DataFrame, day: str | dt.date = DEFAULT_DAY, days: int = 1) -> DataFrame:
    """Leads and revenue per agent and price point over the ``days`` days up to ``day``.

    One ``cube(agent, price)`` gives all four grouping sets in one aggregate.
    """
    rows = (in_period(leads, day, days).filter(has_value("phone_1", "strict"))
                 .select(norm("agent").alias("agent"),
                         F.coalesce(plain_decimal("value"), F.lit(0).cast("decimal(18,2)"))
                          .alias("price")))
    agg = rows.cube("agent", "price").agg(
        F.count(F.lit(1)).alias("leads"), F.sum("price").alias("_rev"),
        F.grouping("agent").alias("_ga"), F.grouping("price").alias("_gp"))
    return (agg.select(
                F.when(F.col("_ga") == 1, F.lit("TOTAL")).otherwise(F.col("agent")).alias("agent"),
                F.when(F.col("_gp") == 0, F.col("price")).alias("price"),
                F.col("leads").cast("bigint").alias("leads"),
                F.when(F.col("_gp") == 1, F.col("_rev")).cast("decimal(18,2)").alias("revenue"),
                "_ga")
            .orderBy("_ga", "agent", F.col("price").asc_nulls_last()).drop("_ga"))


def lead_value_report(spark: SparkSession, root: str, day: str = DEFAULT_DAY, days: int = 1) -> DataFrame:
    """Per agent for one day, or the last few: leads with a phone, revenue and a count per price point."""
    return lead_value_table(Tables(spark, root).leads, day, days)


def status_queue_rows(leads: DataFrame) -> DataFrame:
    """Route leads with a phone to UNATTENDED_LEADS or to their status queue."""
    call = norm("call_status")
    status = norm("status")
    route = (F.when(call.isin(*SENTINELS["unattended_wide"]), F.lit("UNATTENDED_LEADS"))
              .when(status.isin(*[v for _, v in LEAD_STATUSES]),
                    F.regexp_replace(status, " ", "_")))
    return (leads.filter(has_value("phone_1", "queue"))
                 .select(route.alias("route"), "row_seq", norm("agent").alias("agent"),
                         read_date("date").alias("date"), "phone_1",
                         status.alias("status"), call.alias("call_status"))
                 .filter(F.col("route").isNotNull()))


def lead_status_queues(spark: SparkSession, root: str) -> DataFrame:
    """Call lists for agents: each lead with a phone in the unattended queue or its status queue."""
    return status_queue_rows(Tables(spark, root).leads)


def write_status_queues(spark: SparkSession, root: str, out: str) -> None:
    """Write one sorted output per queue (by date; unattended leads by agent, then date)."""
    from souqline.sources.sinks import write_routed
    unattended_agent = F.when(F.col("route") == "UNATTENDED_LEADS", F.col("agent"))
    write_routed(lead_status_queues(spark, root), out,
                 order_by=[unattended_agent, F.col("date").asc_nulls_last(), F.col("row_seq")])


WON_REGISTER_COLUMNS = ("ref_no", "agent", "name", "phone_1", "product_1", "qty_1", "value",
                        "country", "customer_path", "payment_method")


def won_rows(leads: DataFrame, status_rule=None) -> DataFrame:
    """All won lead rows with the source tab and the raw register columns."""
    cond = status_rule if status_rule is not None else (norm("status") == "WON")
    return leads.filter(cond).select("row_seq", F.col("tab").alias("source_tab"),
                                     read_date("date").alias("date"), *WON_REGISTER_COLUMNS)


def won_register(spark: SparkSession, root: str) -> DataFrame:
    """Register of all won leads from every agent tab, newest tabs first within a date."""
    return (won_rows(Tables(spark, root).leads)
            .orderBy(F.col("date").asc_nulls_last(), F.col("source_tab").desc(), "row_seq"))


def manager_lead_rows(leads: DataFrame, roster: DataFrame) -> DataFrame:
    rows = (leads.filter(has_value("agent", "feed") & has_value("phone_1", "feed"))
                 .select("row_seq", read_date("date").alias("date"), norm("agent").alias("agent"),
                         "phone_1", "status", "customer_path", "product_1", "value")
                 .filter(F.col("date").isNotNull()))
    out = team_at(rows, "agent", "date", roster)
    return out.select("row_seq", "date", "agent", "team", "phone_1", "status",
                      "customer_path", "product_1", "value")


def manager_lead_feed(spark: SparkSession, root: str) -> DataFrame:
    """Lead feed for managers with ISO dates and the agent's team on that date."""
    t = Tables(spark, root)
    return manager_lead_rows(t.leads, t.agent_roster)


def manager_dispatch_rows(dispatch: DataFrame, channel: str = "LEAD") -> DataFrame:
    return (dispatch.filter(norm("customer_path") == channel)
                    .select("row_seq", read_date("date").alias("date"),
                            read_date("dispatched_date").alias("dispatched_date"),
                            norm("country").alias("country"), norm("agent").alias("agent"),
                            norm("delivery_agents").alias("courier"), norm("status").alias("status"),
                            "em_number", "tracking_num", "value"))


def manager_dispatch_feed(spark: SparkSession, root: str, channel: str = "LEAD") -> DataFrame:
    """Dispatch feed of one sales channel for managers, with ISO dates."""
    return manager_dispatch_rows(Tables(spark, root).dispatch, channel)


def language_counts(leads: DataFrame) -> DataFrame:
    rows = leads.select(read_date("date").alias("date"), "tab",
                        F.coalesce(trim_ws("language"), F.lit("")).alias("language"))
    return (rows.filter(F.col("date").isNotNull())
                .groupBy("date", "tab", "language").agg(F.count(F.lit(1)).alias("leads")))


def language_mix(spark: SparkSession, root: str) -> DataFrame:
    """Leads per date and source tab for each language value as typed."""
    return language_counts(Tables(spark, root).leads)


def other_language_rows(leads: DataFrame, day: str | dt.date = DEFAULT_DAY,
                        main_language: str = "MALAYALAM") -> DataFrame:
    lang = norm("language")
    return (in_period(leads, day)
            .filter(valid_lead(False, "strict") & ~lang.isin("", "NAN") & ~lang.contains(main_language))
            .select("row_seq", "name", "phone_1", "language", "agent"))


def other_language_leads(spark: SparkSession, root: str, day: str = DEFAULT_DAY,
                         main_language: str = "MALAYALAM") -> DataFrame:
    """One day's valid leads whose language is not the main one, for reassignment."""
    return other_language_rows(Tables(spark, root).leads, day, main_language)


def tag_counts(legacy: DataFrame, leads: DataFrame) -> DataFrame:
    """Status counts per date and agent from the legacy log and the lead tabs, stacked."""
    def status_of(c):
        s = norm(c)
        return F.when(s == "WHATSAPP ENGAGE", F.lit("WHATS APP ENGAGE")).otherwise(s)

    old = legacy.select(F.lit("legacy").alias("source"),
                        F.to_date(read_dmy_time("timestamp")).alias("date"),
                        norm("name_of_bde").alias("agent"), status_of("status").alias("_s"))
    new = leads.select(F.lit("current").alias("source"), read_date("date").alias("date"),
                       norm("agent").alias("agent"), status_of("status").alias("_s"))
    rows = old.unionByName(new).filter(F.col("date").isNotNull())
    return rows.groupBy("source", "date", "agent").agg(
        *status_counts(F.col("_s")), count_if(F.col("_s") == "").alias("unattended"))


def tag_report(spark: SparkSession, root: str) -> DataFrame:
    """Legacy and current status counts per date and agent on one fixed layout."""
    t = Tables(spark, root)
    return tag_counts(t.legacy_sales, t.leads).orderBy("date", "source", "agent")


# ---------------------------------------------------------------------------
# Funnel
# ---------------------------------------------------------------------------

PHONE_MISSING = ("", "0", "NAN", "NONE", "nan")


def daily_funnel_table(leads: DataFrame, dispatch: DataFrame, channel: str = "LEAD") -> DataFrame:
    """Per date and agent: leads, contacted, pending, follow-ups, plus channel orders and sales."""
    p = trim_ws("phone_1")
    has_phone = ~(p.isNull() | p.isin(*PHONE_MISSING))
    path = norm("customer_path")
    lead_rows = (leads.select(read_date("date").alias("date"), norm("agent").alias("agent"),
                              path.alias("_path"), has_phone.alias("_phone"),
                              norm("status").alias("_status"))
                      .filter(F.col("date").isNotNull()))
    is_lead = F.col("_path") == "LEAD"
    is_missed = F.col("_path") == "MISSED LEAD"
    daily = lead_rows.groupBy("date", "agent").agg(
        count_if(is_lead).alias("total_lead"),
        count_if(is_lead & F.col("_phone")).alias("contacted"),
        count_if(is_lead & ~F.col("_phone")).alias("pending"),
        count_if(is_missed).alias("follow_up_leads"),
        count_if(is_missed & (F.col("_status") == "WON")).alias("follow_up_converted"))
    orders = (dispatch.filter(norm("customer_path") == channel)
                      .select(read_date("date").alias("date"), norm("agent").alias("agent"),
                              "status", amount_text("value").alias("_amount"))
                      .filter(F.col("date").isNotNull())
                      .groupBy("date", "agent")
                      .agg(F.count("status").alias("orders"),
                           F.sum("_amount").alias("sales_amount")))
    return (daily.join(orders, ["date", "agent"], "left")
                 .select("date", "agent", "total_lead", "contacted", "pending",
                         "follow_up_leads", "follow_up_converted",
                         F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                         F.coalesce("sales_amount", F.lit(0)).cast("bigint").alias("sales_amount")))


def daily_funnel(spark: SparkSession, root: str, channel: str = "LEAD") -> DataFrame:
    """Daily funnel per agent with the orders and sales of one dispatch channel."""
    t = Tables(spark, root)
    return daily_funnel_table(t.leads, t.dispatch, channel)


FUNNEL_MEASURES = ("total_lead", "contacted", "pending", "follow_up_leads",
                   "follow_up_converted", "orders", "sales_amount")


def weekly_funnel_table(daily: DataFrame) -> DataFrame:
    """The daily funnel summed per month, week of month and agent, with the dates seen."""
    rows = daily.withColumn("month", month_of("date")).withColumn("week", week_of_month("date"))
    agg = rows.groupBy("month", "week", "agent").agg(
        F.min("date").alias("_first"), F.max("date").alias("_last"),
        *[F.sum(m).cast("bigint").alias(m) for m in FUNNEL_MEASURES])
    return agg.select("month", "week", "agent",
                      F.concat(F.date_format("_first", "dd/MM"), F.lit(" - "),
                               F.date_format("_last", "dd/MM")).alias("date_range"),
                      *FUNNEL_MEASURES)


def weekly_funnel(spark: SparkSession, root: str, channel: str = "LEAD") -> DataFrame:
    """The daily funnel's measures per month, week of month and agent."""
    return weekly_funnel_table(daily_funnel(spark, root, channel))


# ---------------------------------------------------------------------------
# Lead hygiene and freshness
# ---------------------------------------------------------------------------

def duplicate_phone_rows(leads: DataFrame) -> DataFrame:
    rows = leads.select(phone_key("phone_1").alias("phone_key"), norm("agent").alias("_agent"),
                        read_date("date").alias("_date"), "row_seq")
    return (rows.filter(F.col("phone_key").isNotNull())
                .groupBy("phone_key")
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.countDistinct("_agent").alias("agents"),
                     F.countDistinct("_date").alias("dates"),
                     F.min("row_seq").alias("first_row_seq"))
                .filter(F.col("rows") >= 2))


def duplicate_leads(spark: SparkSession, root: str) -> DataFrame:
    """Phones entered more than once across the lead tabs."""
    return duplicate_phone_rows(Tables(spark, root).leads)


def late_rows(leads: DataFrame) -> DataFrame:
    rows = leads.select("row_seq", read_date("date").alias("date"),
                        F.to_date("landed_at").alias("landed_date"), "agent")
    lag = F.datediff("landed_date", "date")
    return (rows.filter(F.col("date").isNotNull() & (lag > 1))
                .select("row_seq", "date", "landed_date", lag.alias("lag_days"), "agent"))


def late_landed_leads(spark: SparkSession, root: str) -> DataFrame:
    """Lead rows that reached the store more than a day after their typed date."""
    return late_rows(Tables(spark, root).leads)


def conversion_table(leads: DataFrame) -> DataFrame:
    rows = (leads.select(read_date("date").alias("date"), norm("agent").alias("agent"),
                         norm("lead_source").alias("source"), norm("status").alias("_s"),
                         "customer_path", "phone_1")
                 .filter(F.col("date").isNotNull() & valid_lead(True, "strict"))
                 .withColumn("month", month_of("date")))
    agg = rows.groupBy("month", "agent", "source").agg(
        F.count(F.lit(1)).alias("leads"), count_if(F.col("_s") == "WON").alias("won"),
        count_if(F.col("_s").isin(*POTENTIAL_STATUSES)).alias("potential"))
    return agg.withColumn("conversion", F.col("won") / F.col("leads"))


def agent_conversion_rates(spark: SparkSession, root: str) -> DataFrame:
    """Monthly lead-to-win conversion per agent and lead source over valid leads."""
    return conversion_table(Tables(spark, root).leads)


def distinct_customers_table(leads: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customer phones per agent and month (HyperLogLog++)."""
    rows = (leads.select(read_date("date").alias("date"), norm("agent").alias("agent"),
                         phone_key("phone_1").alias("_key"))
                 .filter(F.col("date").isNotNull() & F.col("_key").isNotNull())
                 .withColumn("month", month_of("date")))
    agg = rows.groupBy("month", "agent").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("_key", rsd).alias("_est"))
    return agg.select("month", "agent", "rows",
                      F.least("_est", "rows").cast("bigint").alias("customers"))


def approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customer phones per agent and month in the lead tabs."""
    return distinct_customers_table(Tables(spark, root).leads)


def day_sessions(leads: DataFrame) -> DataFrame:
    h = F.hour("landed_at")
    session = (F.when(h.between(10, 11), F.lit("AM"))
                .when(h.between(12, 23), F.lit("PM")))
    return leads.select("row_seq", "landed_at", session.alias("session"))


def order_day_session(spark: SparkSession, root: str) -> DataFrame:
    """AM or PM working session of each lead's landing time."""
    return day_sessions(Tables(spark, root).leads)


def assignment_days(assignments: DataFrame) -> DataFrame:
    parsed = assignments.select("row_seq", read_12h_time("assigned_at").alias("assigned_ts"))
    return parsed.select("row_seq", "assigned_ts", business_day("assigned_ts").alias("business_day"))


def lead_business_day(spark: SparkSession, root: str) -> DataFrame:
    """Repaired assignment timestamps and the business day each counts for (19:00 cut-off)."""
    return assignment_days(Tables(spark, root).assignments)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating the results of the reports above
# ---------------------------------------------------------------------------

def _strict_ok(col: str) -> str:
    return f"{duck.norm(col)} NOT IN {duck.in_list(SENTINELS['strict'])}"


def _status_sql(status_expr: str, call_expr: str) -> str:
    parts = [f"{duck.count_if('TRUE')} AS landed"]
    parts += [f"{duck.count_if(f'{status_expr} = ' + repr(v))} AS {n}" for n, v in LEAD_STATUSES]
    parts.append(f"{duck.count_if(f'{call_expr} IN ' + duck.in_list(SENTINELS['unattended']))}"
                 " AS unattended")
    return ", ".join(parts)


def _build_daily_lead_report_sql() -> str:
    measures = _status_sql("s", "c")
    sums = ", ".join(f"CAST(sum({c}) AS BIGINT)" for c in ["landed", *STATUS_COLS, "unattended"])
    return f"""
WITH rows AS (
  SELECT {duck.norm('agent')} AS agent, {duck.norm('status')} AS s, {duck.norm('call_status')} AS c
  FROM leads
  WHERE {duck.read_date('date')} = DATE '{DEFAULT_DAY}'
    AND {duck.norm('customer_path')} = 'LEAD' AND {_strict_ok('agent')} AND {_strict_ok('phone_1')}
), per_agent AS (
  SELECT agent, {measures} FROM rows GROUP BY agent
)
SELECT DATE '{DEFAULT_DAY}' AS report_date, * FROM per_agent
UNION ALL
SELECT DATE '{DEFAULT_DAY}', 'TOTAL', {sums} FROM per_agent HAVING count(*) > 0
"""


def _build_lead_report_by_date_sql() -> str:
    return f"""
SELECT d AS date, agent, {_status_sql('s', 'c')}
FROM (SELECT {duck.read_date('date')} AS d, {duck.norm('agent')} AS agent,
             {duck.norm('status')} AS s, {duck.norm('call_status')} AS c
      FROM leads
      WHERE {duck.norm('customer_path')} = 'LEAD' AND {_strict_ok('phone_1')})
WHERE d IS NOT NULL
GROUP BY d, agent
"""


def _build_lead_quality_report_sql() -> str:

    def marked(c):
        return (f"CASE WHEN {duck.norm(c)} IN {duck.in_list(SENTINELS['category'])} "
                f"THEN 'UNMARKED' ELSE {duck.norm(c)} END")

    cols = [f"{duck.count_if('TRUE')} AS total"]
    cols += [f"{duck.count_if(f's = {v!r}')} AS {n}" for n, v in LEAD_STATUSES]
    cols += [f"{duck.count_if(f'l = {v!r}')} AS {v.lower()}" for v in LANGUAGES]
    cols += [f"{duck.count_if(f'c = {v!r}')} AS {n}" for n, v in CALL_STATUSES]
    return f"""
SELECT region, product, {', '.join(cols)}
FROM (SELECT {marked('country')} AS region, {marked('product_1')} AS product,
             {marked('status')} AS s, {marked('language')} AS l, {marked('call_status')} AS c
      FROM leads
      WHERE {duck.read_date('date')} BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'
        AND {duck.norm('customer_path')} = 'LEAD' AND {_strict_ok('agent')}
        AND {_strict_ok('phone_1')})
GROUP BY region, product
"""


def _build_language_mix_sql() -> str:
    return f"""
SELECT d AS date, tab, language, CAST(count(*) AS BIGINT) AS leads
FROM (SELECT {duck.read_date('date')} AS d, tab,
             coalesce({duck.trim('language')}, '') AS language FROM leads)
WHERE d IS NOT NULL
GROUP BY d, tab, language
"""


def _build_daily_funnel_sql() -> str:
    phone = duck.trim("phone_1")
    return f"""
WITH l AS (
  SELECT {duck.read_date('date')} AS date, {duck.norm('agent')} AS agent,
         {duck.norm('customer_path')} AS p,
         NOT ({phone} IS NULL OR {phone} IN {duck.in_list(PHONE_MISSING)}) AS has_phone,
         {duck.norm('status')} AS s
  FROM leads
), daily AS (
  SELECT date, agent,
         {duck.count_if("p = 'LEAD'")} AS total_lead,
         {duck.count_if("p = 'LEAD' AND has_phone")} AS contacted,
         {duck.count_if("p = 'LEAD' AND NOT has_phone")} AS pending,
         {duck.count_if("p = 'MISSED LEAD'")} AS follow_up_leads,
         {duck.count_if("p = 'MISSED LEAD' AND s = 'WON'")} AS follow_up_converted
  FROM l WHERE date IS NOT NULL GROUP BY date, agent
), o AS (
  SELECT date, agent, CAST(count(status) AS BIGINT) AS orders,
         CAST(sum(amount) AS BIGINT) AS sales_amount
  FROM (SELECT {duck.read_date('date')} AS date, {duck.norm('agent')} AS agent, status,
               {duck.amount('value')} AS amount
        FROM dispatch WHERE {duck.norm('customer_path')} = 'LEAD')
  WHERE date IS NOT NULL GROUP BY date, agent
)
SELECT daily.*, coalesce(o.orders, 0) AS orders, coalesce(o.sales_amount, 0) AS sales_amount
FROM daily LEFT JOIN o USING (date, agent)
"""


def _build_duplicate_leads_sql() -> str:
    return f"""
SELECT phone_key, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT agent) AS BIGINT) AS agents,
       CAST(count(DISTINCT d) AS BIGINT) AS dates, min(row_seq) AS first_row_seq
FROM (SELECT {duck.phone_key('phone_1')} AS phone_key, {duck.norm('agent')} AS agent,
             {duck.read_date('date')} AS d, row_seq FROM leads)
WHERE phone_key IS NOT NULL
GROUP BY phone_key HAVING count(*) >= 2
"""


def _build_late_landed_leads_sql() -> str:
    return f"""
SELECT row_seq, d AS date, CAST(landed_at AS DATE) AS landed_date,
       CAST(CAST(landed_at AS DATE) - d AS INTEGER) AS lag_days, agent
FROM (SELECT row_seq, {duck.read_date('date')} AS d, landed_at, agent FROM leads)
WHERE d IS NOT NULL AND CAST(landed_at AS DATE) - d > 1
"""


def _build_won_register_sql() -> str:
    cols = ", ".join(WON_REGISTER_COLUMNS)
    return f"""
SELECT row_seq, tab AS source_tab, {duck.read_date('date')} AS date, {cols}
FROM leads WHERE {duck.norm('status')} = 'WON'
"""


def _build_agent_conversion_rates_sql() -> str:
    return f"""
SELECT month, agent, source, CAST(count(*) AS BIGINT) AS leads,
       {duck.count_if("s = 'WON'")} AS won,
       {duck.count_if("s IN ('SUPER HOT', 'HOT', 'WARM')")} AS potential,
       count_if(s = 'WON') / count(*) AS conversion
FROM (SELECT strftime({duck.read_date('date')}, '%Y-%m') AS month, {duck.norm('agent')} AS agent,
             {duck.norm('lead_source')} AS source, {duck.norm('status')} AS s
      FROM leads
      WHERE {duck.read_date('date')} IS NOT NULL AND {duck.norm('customer_path')} = 'LEAD'
        AND {_strict_ok('agent')} AND {_strict_ok('phone_1')})
GROUP BY month, agent, source
"""


DAILY_LEAD_REPORT_SQL = _build_daily_lead_report_sql()
LEAD_REPORT_BY_DATE_SQL = _build_lead_report_by_date_sql()
LEAD_QUALITY_REPORT_SQL = _build_lead_quality_report_sql()
LANGUAGE_MIX_SQL = _build_language_mix_sql()
DAILY_FUNNEL_SQL = _build_daily_funnel_sql()
DUPLICATE_LEADS_SQL = _build_duplicate_leads_sql()
LATE_LANDED_LEADS_SQL = _build_late_landed_leads_sql()
WON_REGISTER_SQL = _build_won_register_sql()
AGENT_CONVERSION_RATES_SQL = _build_agent_conversion_rates_sql()


def _build_team_dashboard_sql() -> str:
    repaired = f"regexp_replace({duck.trim('assigned_at')}, '([0-9]{{4}})([0-9])', '\\1 \\2')"
    ts = (f"(CASE WHEN regexp_full_match({repaired}, "
          f"'[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}} ?[AaPp][Mm]') "
          f"THEN try_strptime(upper(regexp_replace({repaired}, ' ?([AaPp][Mm])$', ' \\1')), "
          f"'%d/%m/%Y %I:%M %p') END)")
    base_ok = (f"{duck.norm('customer_path')} = 'LEAD' AND {duck.norm('phone_1')} NOT IN "
               f"{duck.in_list(SENTINELS['dashboard'])}")
    statuses = ", ".join(f"{duck.count_if('base AND s = ' + repr(v))} AS {n}"
                         for n, v in LEAD_STATUSES)
    return f"""
WITH l AS (
  SELECT {duck.read_date('date')} AS date, {duck.norm('agent')} AS agent, {duck.norm('status')} AS s,
         {duck.norm('call_status')} AS c, {base_ok} AS base,
         coalesce({duck.plain_decimal('value')}, 0) AS v
  FROM leads
), agg AS (
  SELECT date, agent, {duck.count_if('base')} AS assigned, {statuses},
         {duck.count_if("base AND c IN ('', 'NAN')")} AS unattended,
         {duck.count_if("s = 'WON'")} AS total_won,
         CAST(coalesce(sum(CASE WHEN s = 'WON' THEN v END), 0) AS DECIMAL(18,2)) AS won_value
  FROM l WHERE date IS NOT NULL GROUP BY date, agent HAVING count_if(base) > 0
), names AS (
  SELECT name, min(agent) AS agent FROM (
    SELECT {duck.norm('agent')} AS name, agent FROM agent_roster
    UNION SELECT {duck.norm('alias')} AS name, agent
          FROM (SELECT unnest(aliases) AS alias, agent FROM agent_roster))
  WHERE name <> '' GROUP BY name HAVING count(DISTINCT agent) = 1
), landed AS (
  SELECT CAST(ts + INTERVAL 5 HOUR AS DATE) AS date, n.agent, CAST(count(*) AS BIGINT) AS landed
  FROM (SELECT {duck.norm('agent_name')} AS name, {ts} AS ts FROM assignments) a
  JOIN names n USING (name) WHERE ts IS NOT NULL GROUP BY 1, 2
), hist AS (
  SELECT agent, coalesce(h.start, DATE '1900-01-01') AS start, h.team, pos
  FROM (SELECT agent, unnest(team_history) AS h,
               generate_subscripts(team_history, 1) AS pos FROM agent_roster)
)
SELECT a.date,
       coalesce((SELECT h.team FROM hist h WHERE h.agent = a.agent AND h.start <= a.date
                 ORDER BY h.start DESC, h.pos ASC LIMIT 1), '') AS team,
       a.agent, coalesce(ld.landed, 0) AS landed, a.assigned,
       a.super_hot + a.hot + a.warm AS potential, a.total_won,
       {', '.join('a.' + n for n, _ in LEAD_STATUSES)}, a.unattended, a.won_value
FROM agg a LEFT JOIN landed ld USING (date, agent)
"""


TEAM_DASHBOARD_SQL = _build_team_dashboard_sql()


def _build_other_language_leads_sql() -> str:
    lang = duck.norm("language")
    return f"""
SELECT row_seq, name, phone_1, language, agent FROM leads
WHERE {duck.read_date('date')} = DATE '{DEFAULT_DAY}' AND {duck.norm('customer_path')} = 'LEAD'
  AND {_strict_ok('phone_1')} AND {lang} NOT IN ('', 'NAN') AND {lang} NOT LIKE '%MALAYALAM%'
"""


def _build_lead_status_queues_sql() -> str:
    statuses = duck.in_list([v for _, v in LEAD_STATUSES])
    return f"""
SELECT * FROM (
  SELECT CASE WHEN c IN {duck.in_list(SENTINELS['unattended_wide'])} THEN 'UNATTENDED_LEADS'
              WHEN s IN {statuses} THEN replace(s, ' ', '_') END AS route,
         row_seq, agent, date, phone_1, s AS status, c AS call_status
  FROM (SELECT row_seq, {duck.norm('agent')} AS agent, {duck.read_date('date')} AS date, phone_1,
               {duck.norm('status')} AS s, {duck.norm('call_status')} AS c
        FROM leads WHERE {duck.norm('phone_1')} NOT IN {duck.in_list(SENTINELS['queue'])}))
WHERE route IS NOT NULL
"""


def _build_tag_report_sql() -> str:

    def status(c):
        return f"(CASE WHEN {duck.norm(c)} = 'WHATSAPP ENGAGE' THEN 'WHATS APP ENGAGE' ELSE {duck.norm(c)} END)"

    ts = ("CASE WHEN regexp_full_match(timestamp, "
          "'[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') "
          "THEN CAST(try_strptime(timestamp, '%d/%m/%Y %H:%M:%S') AS DATE) END")
    counts = ", ".join(f"{duck.count_if(f's = {v!r}')} AS {n}" for n, v in LEAD_STATUSES)
    return f"""
SELECT source, date, agent, {counts}, {duck.count_if("s = ''")} AS unattended
FROM (SELECT 'legacy' AS source, {ts} AS date, {duck.norm('name_of_bde')} AS agent,
             {status('status')} AS s FROM legacy_sales
      UNION ALL
      SELECT 'current', {duck.read_date('date')}, {duck.norm('agent')}, {status('status')} FROM leads)
WHERE date IS NOT NULL
GROUP BY source, date, agent
"""


def _build_lead_value_report_sql() -> str:
    return f"""
WITH r AS (
  SELECT {duck.norm('agent')} AS agent, coalesce({duck.plain_decimal('value')}, 0) AS price
  FROM leads
  WHERE {duck.read_date('date')} = DATE '{DEFAULT_DAY}' AND {_strict_ok('phone_1')}
)
SELECT agent, price, CAST(count(*) AS BIGINT) AS leads, CAST(NULL AS DECIMAL(18,2)) AS revenue
  FROM r GROUP BY agent, price
UNION ALL
SELECT agent, NULL, CAST(count(*) AS BIGINT), CAST(sum(price) AS DECIMAL(18,2)) FROM r GROUP BY agent
UNION ALL
SELECT 'TOTAL', price, CAST(count(*) AS BIGINT), NULL FROM r GROUP BY price
UNION ALL
SELECT 'TOTAL', NULL, CAST(count(*) AS BIGINT), CAST(sum(price) AS DECIMAL(18,2)) FROM r
  HAVING count(*) > 0
"""


def _build_manager_dispatch_feed_sql() -> str:
    return f"""
SELECT row_seq, {duck.read_date('date')} AS date, {duck.read_date('dispatched_date')} AS dispatched_date,
       {duck.norm('country')} AS country, {duck.norm('agent')} AS agent,
       {duck.norm('delivery_agents')} AS courier, {duck.norm('status')} AS status,
       em_number, tracking_num, value
FROM dispatch WHERE {duck.norm('customer_path')} = 'LEAD'
"""


def _build_manager_lead_feed_sql() -> str:
    feed = duck.in_list(SENTINELS["feed"])
    return f"""
WITH hist AS (
  SELECT agent, coalesce(h.start, DATE '1900-01-01') AS start, h.team, pos
  FROM (SELECT agent, unnest(team_history) AS h,
               generate_subscripts(team_history, 1) AS pos FROM agent_roster)
), r AS (
  SELECT row_seq, {duck.read_date('date')} AS date, {duck.norm('agent')} AS agent, phone_1, status,
         customer_path, product_1, value
  FROM leads WHERE {duck.norm('agent')} NOT IN {feed} AND {duck.norm('phone_1')} NOT IN {feed}
)
SELECT row_seq, date, agent,
       coalesce((SELECT h.team FROM hist h WHERE h.agent = r.agent AND h.start <= r.date
                 ORDER BY h.start DESC, h.pos ASC LIMIT 1), '') AS team,
       phone_1, status, customer_path, product_1, value
FROM r WHERE date IS NOT NULL
"""


def _build_order_day_session_sql() -> str:
    return """
SELECT row_seq, landed_at, CASE WHEN hour(landed_at) BETWEEN 10 AND 11 THEN 'AM'
                                WHEN hour(landed_at) BETWEEN 12 AND 23 THEN 'PM' END AS session
FROM leads
"""


OTHER_LANGUAGE_LEADS_SQL = _build_other_language_leads_sql()
LEAD_STATUS_QUEUES_SQL = _build_lead_status_queues_sql()
TAG_REPORT_SQL = _build_tag_report_sql()
LEAD_VALUE_REPORT_SQL = _build_lead_value_report_sql()
MANAGER_DISPATCH_FEED_SQL = _build_manager_dispatch_feed_sql()
MANAGER_LEAD_FEED_SQL = _build_manager_lead_feed_sql()
ORDER_DAY_SESSION_SQL = _build_order_day_session_sql()


def _build_lead_business_day_sql() -> str:
    return f"""
SELECT row_seq, ts AS assigned_ts, CAST(ts + INTERVAL 5 HOUR AS DATE) AS business_day
FROM (SELECT row_seq, {duck.read_12h_time('assigned_at')} AS ts FROM assignments)
"""


LEAD_BUSINESS_DAY_SQL = _build_lead_business_day_sql()


def _build_clean_lead_phones_sql() -> str:
    return f"""
SELECT row_seq, phone_1, {duck.clean_phone('phone_1')} AS phone_1_clean,
       phone_2, {duck.clean_phone('phone_2')} AS phone_2_clean
FROM leads
"""


def _build_conform_leads_sql() -> str:
    norms = ", ".join(f"{duck.norm(c)} AS {c}" for c in
                      ("agent", "customer_path", "status", "call_status", "language", "country",
                       "product_1", "product_2"))
    return f"""
SELECT row_seq, workbook, tab, landed_at, nullif({duck.norm('ref_no')}, '') AS ref_no,
       {duck.read_date('date')} AS date, {norms},
       {duck.clean_phone('phone_1')} AS phone_1_clean, {duck.clean_phone('phone_2')} AS phone_2_clean,
       {duck.plain_decimal('qty_1')} AS qty_1, {duck.plain_decimal('qty_2')} AS qty_2,
       {duck.plain_decimal('value')} AS value_num, phone_1 AS raw_phone_1, status AS raw_status
FROM leads
"""


def _build_weekly_funnel_sql() -> str:
    sums = ", ".join(f"CAST(sum({m}) AS BIGINT) AS {m}" for m in FUNNEL_MEASURES)
    return f"""
SELECT strftime(date, '%Y-%m') AS month, 'WEEK ' || CAST(ceil(day(date) / 7) AS INTEGER) AS week,
       agent, strftime(min(date), '%d/%m') || ' - ' || strftime(max(date), '%d/%m') AS date_range,
       {sums}
FROM ({_build_daily_funnel_sql()})
GROUP BY 1, 2, agent
"""


CLEAN_LEAD_PHONES_SQL = _build_clean_lead_phones_sql()
CONFORM_LEADS_SQL = _build_conform_leads_sql()
WEEKLY_FUNNEL_SQL = _build_weekly_funnel_sql()
