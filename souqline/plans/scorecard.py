"""Monthly agent scorecard across leads, calls and dispatch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souqline.functions.dates import month_of, read_date
from souqline.functions.numbers import count_if, hms_seconds
from souqline.functions.text import agent_part, norm, trim_ws
from souqline.plans import duck
from souqline.plans.common import valid_lead
from souqline.plans.logistics import delivered_status
from souqline.sources.tables import Tables

# Months the scorecard covers.
SCORECARD_MONTHS = ("2026-01", "2026-02", "2026-03", "2026-04", "2026-05", "2026-06")


def scorecard_table(leads: DataFrame, calls: DataFrame, dispatch: DataFrame,
                    roster: DataFrame, months=SCORECARD_MONTHS) -> DataFrame:
    """One row per sales agent and month: leads and wins, call effort, dispatch outcomes.

    Each part is aggregated to (month, agent) on its own before the three are
    joined to the agent-month frame, so no fact row is ever multiplied.
    """
    frame = (roster.filter(F.col("department") == "SALES")
                   .select(F.col("agent"), F.explode(F.array(*[F.lit(m) for m in months]))
                           .alias("month")))
    lead_part = (leads.select(read_date("date").alias("_d"), norm("agent").alias("agent"),
                              norm("status").alias("_s"), "customer_path", "phone_1")
                      .filter(F.col("_d").isNotNull() & valid_lead(True, "strict"))
                      .groupBy(month_of("_d").alias("month"), "agent")
                      .agg(F.count(F.lit(1)).alias("leads"),
                           count_if(F.col("_s") == "WON").alias("won")))
    call_part = (calls.select(F.upper(trim_ws(agent_part("from_party"))).alias("agent"),
                              month_of("call_time").alias("month"), "status",
                              hms_seconds("talking").alias("_sec"))
                      .groupBy("month", "agent")
                      .agg(count_if(F.col("status").isin("Answered", "Unanswered"))
                           .alias("dialled"),
                           (F.coalesce(F.sum("_sec"), F.lit(0)) / 60.0).alias("talk_minutes")))
    s = norm("status")
    ship_part = (dispatch.select(read_date("date").alias("_d"), norm("agent").alias("agent"),
                                 s.alias("_s"))
                         .filter(F.col("_d").isNotNull())
                         .groupBy(month_of("_d").alias("month"), "agent")
                         .agg(F.count(F.lit(1)).alias("orders"),
                              count_if(delivered_status(F.col("_s"))).alias("delivered"),
                              count_if(F.col("_s").contains("RTO")).alias("rto")))
    out = (frame.join(lead_part, ["month", "agent"], "left")
                .join(call_part, ["month", "agent"], "left")
                .join(ship_part, ["month", "agent"], "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "month", "agent",
        *[F.coalesce(c, zero).alias(c) for c in ("leads", "won", "dialled")],
        F.coalesce("talk_minutes", F.lit(0.0)).alias("talk_minutes"),
        *[F.coalesce(c, zero).alias(c) for c in ("orders", "delivered", "rto")])


def agent_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Monthly scorecard of every sales agent: leads, wins, calls, talk time, orders and outcomes."""
    t = Tables(spark, root)
    return scorecard_table(t.leads, t.calls, t.dispatch, t.agent_roster)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating the result of the scorecard
# ---------------------------------------------------------------------------

def _build_agent_scorecard_sql() -> str:
    from souqline.plans.calls import _roster_agent_sql
    from souqline.plans.leads import _strict_ok
    months = ", ".join(f"('{m}')" for m in SCORECARD_MONTHS)
    delivered = ("((s LIKE '%DELIVERED%' AND s NOT LIKE '%UNDELIVERED%') "
                 "OR s IN ('DELIVERD/UNPAID', 'SALE CLOSED'))")
    return f"""
WITH frame AS (
  SELECT m.month, r.agent FROM agent_roster r, (VALUES {months}) m(month)
  WHERE r.department = 'SALES'
), lp AS (
  SELECT strftime(d, '%Y-%m') AS month, agent, CAST(count(*) AS BIGINT) AS leads,
         {duck.count_if("s = 'WON'")} AS won
  FROM (SELECT {duck.read_date('date')} AS d, {duck.norm('agent')} AS agent,
               {duck.norm('status')} AS s FROM leads
        WHERE {duck.norm('customer_path')} = 'LEAD' AND {_strict_ok('agent')}
          AND {_strict_ok('phone_1')})
  WHERE d IS NOT NULL GROUP BY 1, 2
), cp AS (
  SELECT strftime(call_time, '%Y-%m') AS month, {_roster_agent_sql('from_party')} AS agent,
         {duck.count_if("status IN ('Answered', 'Unanswered')")} AS dialled,
         coalesce(sum({duck.hms_seconds('talking')}), 0) / 60.0 AS talk_minutes
  FROM calls GROUP BY 1, 2
), dp AS (
  SELECT strftime(d, '%Y-%m') AS month, agent, CAST(count(*) AS BIGINT) AS orders,
         {duck.count_if(delivered)} AS delivered, {duck.count_if("s LIKE '%RTO%'")} AS rto
  FROM (SELECT {duck.read_date('date')} AS d, {duck.norm('agent')} AS agent,
               {duck.norm('status')} AS s FROM dispatch)
  WHERE d IS NOT NULL GROUP BY 1, 2
)
SELECT f.month, f.agent, coalesce(lp.leads, 0) AS leads, coalesce(lp.won, 0) AS won,
       coalesce(cp.dialled, 0) AS dialled, coalesce(cp.talk_minutes, 0.0) AS talk_minutes,
       coalesce(dp.orders, 0) AS orders, coalesce(dp.delivered, 0) AS delivered,
       coalesce(dp.rto, 0) AS rto
FROM frame f LEFT JOIN lp USING (month, agent) LEFT JOIN cp USING (month, agent)
LEFT JOIN dp USING (month, agent)
"""


AGENT_SCORECARD_SQL = _build_agent_scorecard_sql()
