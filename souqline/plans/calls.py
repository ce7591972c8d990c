"""Phone-system call log and daily call snapshot jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souqline.functions.dates import (month_of, read_12h_time, read_dd_mm_yy, read_dmy_hm, wall_clock_literal,
                                      week_of_month)
from souqline.functions.numbers import count_if, hms_seconds, plain_decimal, round_half_even
from souqline.functions.phones import GULF_CODES, audit_key, digits, phone_category, without_gulf_code
from souqline.functions.text import agent_part, caller_name, is_blank, norm, trim_ws
from souqline.operators.joins import small_side
from souqline.plans import duck
from souqline.sources.tables import Tables

CALL_COLUMNS = ("call_time", "call_id", "from_party", "to_party", "direction", "status",
                "talking", "call_activity_details")

# Shortest phone key that identifies a number.
MIN_KEY_DIGITS = 7

# Time zone the call team reads its reports in.
REPORT_ZONE = "Asia/Kolkata"


def staff_calls(calls: DataFrame, suffix: str = "sales") -> DataFrame:
    """Calls made by sales staff: the user name before ' (' ends with ``suffix``, any case."""
    return calls.filter(F.lower(caller_name("from_party")).endswith(suffix.lower()))


def conformed_calls(calls: DataFrame) -> DataFrame:
    """Typed call table; exact repeats from overlapping exports collapse, counted in ``copies``."""
    distinct = calls.groupBy(*CALL_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    inner = F.regexp_extract("from_party", r"\(([^()]*)\)[^()]*$", 1)
    ext = digits(inner)
    return distinct.select(
        "call_time", F.to_date("call_time").alias("call_date"), "call_id", "from_party",
        caller_name("from_party").alias("caller_name"),
        F.when(ext != "", ext).alias("extension"),
        "to_party", F.coalesce(digits("to_party"), F.lit("")).alias("dest_digits"),
        "direction", "status", F.lower(trim_ws("status")).alias("status_norm"),
        "talking", hms_seconds("talking").alias("talk_seconds"),
        "call_activity_details", "copies")


def conform_calls(spark: SparkSession, root: str) -> DataFrame:
    """Land the phone-system log as a typed call table."""
    return conformed_calls(Tables(spark, root).calls)


def write_conformed_calls(spark: SparkSession, root: str, out: str) -> None:
    """Write the typed call table partitioned by call date."""
    conform_calls(spark, root).write.mode("overwrite").partitionBy("call_date").parquet(out)


def call_summary_table(calls: DataFrame, suffix: str = "sales") -> DataFrame:
    """Per sales caller: dialled, answered, unanswered, talk minutes, minutes per answered call."""
    rows = staff_calls(calls, suffix).select(
        "from_party", "status", hms_seconds("talking").alias("_sec"))
    agg = rows.groupBy("from_party").agg(
        count_if(F.col("status") == "Answered").alias("answered"),
        count_if(F.col("status") == "Unanswered").alias("unanswered"),
        F.coalesce(F.sum("_sec"), F.lit(0)).alias("_seconds"))
    minutes = F.col("_seconds") / 60.0
    per_answered = F.when(F.col("answered") > 0, minutes / F.col("answered")).otherwise(0.0)
    return agg.select(
        F.col("from_party").alias("caller"),
        (F.col("answered") + F.col("unanswered")).alias("dialled"),
        "answered", "unanswered",
        round_half_even(minutes).alias("talk_minutes"),
        round_half_even(per_answered).alias("minutes_per_answered"))


def call_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per sales caller in the phone log: calls dialled, answered, unanswered and talk time."""
    return call_summary_table(Tables(spark, root).calls)


def _roster_match(df: DataFrame, party_col: str, roster: DataFrame) -> DataFrame:
    """Attach the roster row whose agent equals the caller's name part, ignoring case."""
    r = small_side(roster.select(F.upper(trim_ws("agent")).alias("_ragent"),
                                 F.col("agent").alias("roster_agent"),
                                 F.col("team").alias("roster_team"),
                                 F.col("department").alias("roster_department")))
    key = F.upper(trim_ws(agent_part(party_col)))
    return df.join(r, key == F.col("_ragent"), "left").drop("_ragent")


def call_team_table(calls: DataFrame, roster: DataFrame, suffix: str = "sales") -> DataFrame:
    """The call summary split by sales team, logistics staff and everyone not in management."""
    summary = call_summary_table(calls, suffix)
    matched = _roster_match(summary, "caller", roster)
    dept = F.col("roster_department")
    routes = F.array_compact(F.array(
        F.when((dept == "SALES") & (F.col("roster_team") != ""), F.col("roster_team")),
        F.when(dept == "LOGISTICS", F.lit("LOGISTICS")),
        F.when(dept.isNull() | (dept != "MANAGEMENT"), F.lit("ALL"))))
    local = F.convert_timezone(None, F.lit(REPORT_ZONE), F.localtimestamp())
    return (matched.select(F.explode(routes).alias("route"), "caller", "dialled", "answered",
                           "unanswered", "talk_minutes", "minutes_per_answered")
                   .withColumn("report_date", F.date_format(local, "yyyy-MM-dd"))
                   .withColumn("report_time", F.date_format(local, "HH:mm")))


def call_team_reports(spark: SparkSession, root: str) -> DataFrame:
    """One call report per sales team, one for logistics and one of all callers not blocked."""
    t = Tables(spark, root)
    return call_team_table(t.calls, t.agent_roster)


def wrong_number_rows(calls: DataFrame, suffix: str = "sales") -> DataFrame:
    dest = trim_ws(F.regexp_replace("to_party", r"\+", ""))
    return (staff_calls(calls, suffix)
            .select("call_time", caller_name("from_party").alias("user"),
                    dest.alias("dest"), "call_id")
            .filter(F.col("dest").startswith("91") | F.col("dest").startswith("0091")))


def wrong_number_calls(spark: SparkSession, root: str) -> DataFrame:
    """Staff calls dialled to Indian numbers, treated as wrong numbers."""
    return wrong_number_rows(Tables(spark, root).calls)


SNAPSHOT_MEASURES = (("dialled", "dailed_count"), ("answered", "answered"),
                     ("unanswered", "unanswered"), ("total_minutes", "total_duration_minutes"),
                     ("avg_minutes", "avg_minutes_per_answered_call"))


def call_history_rows(snapshots: DataFrame) -> DataFrame:
    """Typed daily call summaries: date from the tab name, week of month, numeric measures."""
    date = read_dd_mm_yy(F.regexp_extract("tab", r"_([0-9]{2}-[0-9]{2}-[0-9]{2})$", 1))
    bde = F.upper(trim_ws("bde"))
    return (snapshots.filter((F.col("sheet_row") > 3) & ~is_blank("bde")
                             & ~bde.isin("BDE", "TOTAL"))
                     .select("workbook", date.alias("date"), "sheet_row", bde.alias("agent"),
                             *[plain_decimal(src, "double").alias(name)
                               for name, src in SNAPSHOT_MEASURES])
                     .filter(F.col("date").isNotNull())
                     .select("workbook", "date", "sheet_row",
                             week_of_month("date", "Week").alias("week"), "agent",
                             *[name for name, _ in SNAPSHOT_MEASURES]))


def call_history(spark: SparkSession, root: str) -> DataFrame:
    """Typed history of the daily call snapshots, in date and agent order."""
    return call_history_rows(Tables(spark, root).call_snapshots).orderBy(
        "date", "agent", "workbook", "sheet_row")


def append_call_history(spark: SparkSession, root: str, history_path: str) -> None:
    """Add snapshot dates to the history; a rerun replaces the same dates, adding nothing twice."""
    from souqline.sources.sinks import append_partitions
    append_partitions(call_history_rows(Tables(spark, root).call_snapshots),
                      history_path, ["workbook", "date"],
                      order_by=["agent", "sheet_row"])


def call_audit_table(calls: DataFrame, crm: DataFrame, roster: DataFrame) -> DataFrame:
    """Per agent: calls to numbers that are no lead, and calls to Indian or other leads."""
    lead_keys = (crm.filter(F.col("export_name") == "lead_export")
                    .select(audit_key("mobile").alias("_key"))
                    .filter(F.col("_key") != "").distinct()
                    .withColumn("_is_lead", F.lit(True)))
    mapped = _roster_match(calls.select("from_party", "to_party"), "from_party", roster)
    rows = (mapped.filter(F.col("roster_agent").isNotNull())
                  .select(F.col("roster_agent").alias("agent"), audit_key("to_party").alias("_key"))
                  .join(lead_keys, "_key", "left"))
    is_lead = F.coalesce(F.col("_is_lead"), F.lit(False))
    cat = phone_category(F.col("_key"))
    return rows.groupBy("agent").agg(
        count_if(~is_lead).alias("calls_to_non_leads"),
        count_if(is_lead & (cat == "Indian")).alias("indian_lead_calls"),
        count_if(is_lead & (cat == "Other")).alias("other_lead_calls"))


def call_lead_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per agent: calls to non-leads, and calls to leads that look Indian or foreign."""
    t = Tables(spark, root)
    return call_audit_table(t.calls, t.crm_export, t.agent_roster)


def missing_lead_rows(leads: DataFrame, crm: DataFrame,
                      as_of: dt.datetime = dt.datetime(2026, 6, 30, 10, 0)) -> DataFrame:
    """Lead rows whose phone is not in the lead export received since 15:30 the day before."""
    start = dt.datetime.combine(as_of.date() - dt.timedelta(days=1), dt.time(15, 30))
    recent = (crm.filter((F.col("export_name") == "lead_export")
                         & (read_dmy_hm("exported_at") >= wall_clock_literal(start)))
                 .select(trim_ws("mobile").alias("phone"))
                 .filter(F.col("phone").isNotNull()).distinct())
    rows = (leads.select("row_seq", trim_ws("phone_1").alias("phone"), "agent", "date")
                 .filter(F.col("phone").isNotNull() & (F.col("phone") != "")))
    return rows.join(recent, "phone", "left_anti").select("row_seq", "phone", "agent", "date")


def missing_leads(spark: SparkSession, root: str) -> DataFrame:
    """Lead rows whose phone is absent from the recent CRM lead export."""
    t = Tables(spark, root)
    return missing_lead_rows(t.leads, t.crm_export)


def destination_counts(calls: DataFrame, suffix: str = "sales") -> DataFrame:
    """Each staff call row with the number of distinct destinations of its call and caller."""
    staff = staff_calls(calls, suffix).select("call_id", "from_party", "to_party", "status",
                                              "direction")
    per_call = (staff.groupBy("call_id", "from_party")
                     .agg(F.countDistinct("to_party").alias("destinations")))
    return staff.join(per_call, ["call_id", "from_party"]).select(
        "call_id", "from_party", "to_party", "status", "direction", "destinations")


def call_destination_count(spark: SparkSession, root: str) -> DataFrame:
    """Staff call rows with the distinct destinations dialled within the call."""
    return destination_counts(Tables(spark, root).calls)


def talk_time_quantiles(calls: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of answered talk time per caller and month."""
    rows = (calls.filter(F.col("status") == "Answered")
                 .select("from_party", month_of("call_time").alias("month"),
                         hms_seconds("talking").alias("_sec"))
                 .filter(F.col("_sec").isNotNull()))
    return rows.groupBy("from_party", "month").agg(
        F.count(F.lit(1)).alias("calls"),
        F.percentile_approx("_sec", 0.5, accuracy).cast("bigint").alias("p50_seconds"),
        F.percentile_approx("_sec", 0.9, accuracy).cast("bigint").alias("p90_seconds"))


def approx_talk_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate talk-time quantiles per caller and month for answered calls."""
    return talk_time_quantiles(Tables(spark, root).calls)


def response_time_rows(assignments: DataFrame, calls: DataFrame) -> DataFrame:
    """Each assignment with its lead's first outbound call, and first answered one, from then on.

    A lead's and a call's number match when they are equal, or equal once one
    of them loses its Gulf country code.  Assignment times have no seconds, so
    calls are first reduced to the earliest of each number and minute: a number
    that very many rows share still brings few rows to the running minimum.
    """
    def numbered(rows: DataFrame, phone: str, *keep: Column | str) -> DataFrame:
        return rows.select(audit_key(phone).alias("key"), *keep).filter(F.length("key") >= MIN_KEY_DIGITS)

    def both_forms(rows: DataFrame) -> DataFrame:
        forms = F.array(F.struct(F.col("key").alias("number"), F.lit(True).alias("whole")),
                        F.struct(without_gulf_code(F.col("key")).alias("number"), F.lit(False).alias("whole")))
        return rows.select("*", F.inline(forms)).filter("number IS NOT NULL")

    leads = assignments.select("row_seq", norm("agent_name").alias("agent"), read_12h_time("assigned_at").alias("assigned_ts"),
                               audit_key("lead_phone").alias("key"))
    asked = both_forms(leads.filter((F.length("key") >= MIN_KEY_DIGITS) & F.col("assigned_ts").isNotNull())
                       .select("key", F.col("assigned_ts").alias("minute")).distinct())
    answered = F.when(F.lower("status") == "answered", F.col("call_time"))
    seconds = F.make_dt_interval(secs=F.extract(F.lit("SECOND"), "call_time"))
    dialled = both_forms(numbered(calls.filter("direction = 'Outbound'"), "to_party", "call_time", answered.alias("answered_at"))
                         .groupBy("key", (F.col("call_time") - seconds).alias("minute"))
                         .agg(F.min("call_time").alias("call_time"), F.min("answered_at").alias("answered_at")))
    times = ("call_time", "answered_at")
    # A whole number meets whole and shortened ones, a shortened one only whole ones.
    events = dialled.select("number", "minute", F.lit(None).cast("string").alias("key"), F.lit(None).cast("boolean").alias("whole"),
                            *times, *[F.when(F.col("whole"), F.col(c)).alias(f"whole_{c}") for c in times])
    events = events.unionByName(asked, allowMissingColumns=True)
    later = Window.partitionBy("number").orderBy(F.desc("minute")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    firsts = (events.select("key", "minute", *[
                  F.when(F.col("whole"), F.min(c).over(later)).otherwise(F.min(f"whole_{c}").over(later)).alias(c) for c in times])
              .filter("key IS NOT NULL").groupBy("key", F.col("minute").alias("assigned_ts"))
              .agg(F.min("call_time").alias("first_call_at"), F.min("answered_at").alias("first_answered_at")))
    waited = F.expr("CAST(CAST(first_call_at - assigned_ts AS INTERVAL MINUTE) AS BIGINT)")
    return leads.join(firsts, ["key", "assigned_ts"], "left").select(
        "row_seq", "agent", "assigned_ts", "first_call_at", "first_answered_at", waited.alias("minutes_waited"))


def lead_response_times(spark: SparkSession, root: str) -> DataFrame:
    """How long each assigned lead waited for its first outbound call and its first answered one."""
    t = Tables(spark, root)
    return response_time_rows(t.assignments, t.calls)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating the results of the jobs above
# ---------------------------------------------------------------------------

def _staff_sql() -> str:
    return "lower(split_part(from_party, ' (', 1)) LIKE '%sales'"


def _build_call_summary_sql() -> str:
    return f"""
SELECT caller, answered + unanswered AS dialled, answered, unanswered,
       round_even(secs / 60.0, 2) AS talk_minutes,
       CASE WHEN answered > 0 THEN round_even(secs / 60.0 / answered, 2) ELSE 0.0 END
         AS minutes_per_answered
FROM (SELECT from_party AS caller, {duck.count_if("status = 'Answered'")} AS answered,
             {duck.count_if("status = 'Unanswered'")} AS unanswered,
             coalesce(sum({duck.hms_seconds('talking')}), 0) AS secs
      FROM calls WHERE {_staff_sql()} GROUP BY from_party)
"""


def _build_wrong_number_calls_sql() -> str:
    dest = duck.trim("replace(to_party, '+', '')")
    return f"""
SELECT call_time, split_part(from_party, ' (', 1) AS user, {dest} AS dest, call_id
FROM calls
WHERE {_staff_sql()} AND ({dest} LIKE '91%' OR {dest} LIKE '0091%')
"""


def _build_call_destination_count_sql() -> str:
    return f"""
SELECT call_id, from_party, to_party, status, direction,
       CAST(count(DISTINCT to_party) OVER (PARTITION BY call_id, from_party) AS BIGINT)
         AS destinations
FROM calls WHERE {_staff_sql()}
"""


def _build_call_history_sql() -> str:
    bde = f"upper({duck.trim('bde')})"
    suffix = "regexp_extract(tab, '_([0-9]{2}-[0-9]{2}-[0-9]{2})$', 1)"
    date = f"CAST(try_strptime(CASE WHEN {suffix} <> '' THEN {suffix} END, '%d-%m-%y') AS DATE)"
    measures = ", ".join(f"CAST({duck.plain_decimal(src)} AS DOUBLE) AS {name}"
                         for name, src in SNAPSHOT_MEASURES)
    return f"""
SELECT workbook, date, sheet_row, 'Week ' || CAST(ceil(day(date) / 7) AS INTEGER) AS week,
       agent, {', '.join(name for name, _ in SNAPSHOT_MEASURES)}
FROM (SELECT workbook, {date} AS date, sheet_row, {bde} AS agent, {measures}
      FROM call_snapshots
      WHERE sheet_row > 3 AND bde IS NOT NULL AND {duck.trim('bde')} <> ''
        AND {bde} NOT IN ('BDE', 'TOTAL'))
WHERE date IS NOT NULL
"""


CALL_SUMMARY_SQL = _build_call_summary_sql()
WRONG_NUMBER_CALLS_SQL = _build_wrong_number_calls_sql()
CALL_DESTINATION_COUNT_SQL = _build_call_destination_count_sql()
CALL_HISTORY_SQL = _build_call_history_sql()


def _build_conform_calls_sql() -> str:
    inner = "regexp_extract(from_party, '\\(([^()]*)\\)[^()]*$', 1)"
    return f"""
SELECT call_time, CAST(call_time AS DATE) AS call_date, call_id, from_party,
       split_part(from_party, ' (', 1) AS caller_name, nullif({duck.digits(inner)}, '') AS extension,
       to_party, coalesce({duck.digits('to_party')}, '') AS dest_digits, direction, status,
       lower({duck.trim('status')}) AS status_norm, talking,
       {duck.hms_seconds('talking')} AS talk_seconds, call_activity_details,
       CAST(count(*) AS BIGINT) AS copies
FROM calls
GROUP BY call_time, call_id, from_party, to_party, direction, status, talking, call_activity_details
"""


def _roster_agent_sql(party: str) -> str:
    part = f"regexp_replace({party}, '(?s)( - | \\().*$', '')"
    return f"upper({duck.trim(part)})"


def _build_call_lead_audit_sql() -> str:

    def key(x):
        return f"regexp_replace({duck.digits(f'regexp_replace({x}, {chr(39)}[.]0${chr(39)}, {chr(39)}{chr(39)})')}, '^0+', '')"

    cat = ("CASE WHEN length(k) = 10 OR k LIKE '91%' THEN 'Indian' "
           "WHEN substr(k, 1, 3) IN ('971', '973', '966', '974') THEN 'Excluded' ELSE 'Other' END")
    return f"""
WITH lk AS (
  SELECT DISTINCT {key('mobile')} AS k FROM crm_export
  WHERE export_name = 'lead_export' AND {key('mobile')} <> ''
), c AS (
  SELECT r.agent, {key('to_party')} AS k
  FROM calls JOIN agent_roster r ON {_roster_agent_sql('from_party')} = upper({duck.trim('r.agent')})
)
SELECT agent, {duck.count_if('lk.k IS NULL')} AS calls_to_non_leads,
       {duck.count_if(f"lk.k IS NOT NULL AND ({cat.replace('k', 'c.k')}) = 'Indian'")} AS indian_lead_calls,
       {duck.count_if(f"lk.k IS NOT NULL AND ({cat.replace('k', 'c.k')}) = 'Other'")} AS other_lead_calls
FROM c LEFT JOIN lk ON c.k = lk.k
GROUP BY agent
"""


def _build_missing_leads_sql() -> str:
    e = duck.trim("exported_at")
    ts = (f"CASE WHEN regexp_full_match({e}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} "
          f"[0-9]{{1,2}}:[0-9]{{1,2}}') THEN try_strptime({e}, '%d/%m/%Y %H:%M') END")
    return f"""
SELECT row_seq, phone, agent, date FROM (
  SELECT row_seq, {duck.trim('phone_1')} AS phone, agent, date FROM leads)
WHERE phone IS NOT NULL AND phone <> ''
  AND phone NOT IN (SELECT {duck.trim('mobile')} FROM crm_export
                    WHERE export_name = 'lead_export' AND {ts} >= TIMESTAMP '2026-06-29 15:30:00'
                      AND mobile IS NOT NULL)
"""


CONFORM_CALLS_SQL = _build_conform_calls_sql()
MISSING_LEADS_SQL = _build_missing_leads_sql()
CALL_LEAD_AUDIT_SQL = _build_call_lead_audit_sql()


def _build_lead_response_times_sql() -> str:
    cut = lambda key: f"CASE WHEN {key}[:3] IN {duck.in_list(GULF_CODES)} THEN {key}[4:] END"
    return f"""
WITH l AS (SELECT row_seq, {duck.norm('agent_name')} AS agent, {duck.read_12h_time('assigned_at')} AS assigned_ts,
                  {duck.audit_key('lead_phone')} AS key FROM assignments),
c AS (SELECT call_time, lower(status) = 'answered' AS answered, {duck.audit_key('to_party')} AS key
      FROM calls WHERE direction = 'Outbound'),
met AS (SELECT row_seq, min(call_time) AS first_call_at, min(call_time) FILTER (answered) AS first_answered_at
        FROM l JOIN c ON call_time >= assigned_ts AND length(l.key) >= {MIN_KEY_DIGITS} AND length(c.key) >= {MIN_KEY_DIGITS}
          AND (l.key = c.key OR l.key = {cut('c.key')} OR {cut('l.key')} = c.key) GROUP BY row_seq)
SELECT row_seq, agent, assigned_ts, first_call_at, first_answered_at,
       CAST(floor(epoch(first_call_at - assigned_ts) / 60) AS BIGINT) AS minutes_waited
FROM l LEFT JOIN met USING (row_seq)
"""


LEAD_RESPONSE_TIMES_SQL = _build_lead_response_times_sql()
