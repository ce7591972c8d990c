"""Orders followed by their reference through the lead tabs, the order list and the dispatch register."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souqline.functions.numbers import amount_text, count_if
from souqline.functions.text import SENTINELS, norm
from souqline.plans import duck
from souqline.plans.tracking import SHEET_CLASS_SQL, sheet_class
from souqline.sources.tables import Tables

# The sheets an order passes through, each with its reference and amount columns.
SHEETS = (("lead", "leads", "ref_no", "value"), ("order", "order_list", "em_number", "total"),
          ("dispatch", "dispatch", "em_number", "value"))


def usable(value: Column) -> Column:
    """``value``, or null when it is a word for a missing value."""
    return F.when(~value.isin(*SENTINELS["strict"]), value)


def _several(*values: Column) -> Column:
    return F.size(F.array_distinct(F.array_compact(F.array(*values)))) > 1


def order_trail_rows(leads: DataFrame, orders: DataFrame, dispatch: DataFrame) -> DataFrame:
    """One row per order reference with its rows, latest status and amount in each sheet.

    The sheets are stacked and reduced by reference in one aggregate, so a
    reference pasted many times never multiplies rows.
    """
    stacked = None
    for (name, _, ref, amount), rows in zip(SHEETS, (leads, orders, dispatch)):
        rows = rows.select(F.lit(name).alias("sheet"), usable(norm(ref)).alias("ref"), F.struct(
            "row_seq", norm("status").alias("status"), amount_text(amount).alias("amount"),
            usable(norm("agent")).alias("agent")).alias("row")).filter("ref IS NOT NULL")
        stacked = rows if stacked is None else stacked.unionByName(rows)
    names = [name for name, *_ in SHEETS]
    trail = stacked.groupBy("ref").agg(
        *[count_if(F.col("sheet") == name).alias(f"{name}_rows") for name in names],
        *[F.max(F.when(F.col("sheet") == name, F.col("row"))).alias(name) for name in names])
    return trail.select(
        "ref", *[f"{name}_rows" for name in names],
        *[F.col(f"{name}.{field}").alias(f"{name}_{field}") for field in ("status", "amount") for name in names],
        _several(*[F.col(f"{name}.agent") for name in names]).alias("agents_differ"),
        _several(*[F.col(f"{name}.amount") for name in names]).alias("amounts_differ"))


def order_trail(spark: SparkSession, root: str) -> DataFrame:
    """Where the lead tabs, the order list and the dispatch register disagree on an order."""
    t = Tables(spark, root)
    return order_trail_rows(t.leads, t.order_list, t.dispatch)


def source_outcome_rows(leads: DataFrame, dispatch: DataFrame) -> DataFrame:
    """Per lead source: leads, orders, and how those orders ended in the dispatch register.

    An order belongs to the source of its first lead row; its latest dispatch
    row says how it ended.  Leads are first counted by reference and source, so
    the many leads without a reference meet as one row per source.
    """
    counted = (leads.groupBy(usable(norm("ref_no")).alias("ref"), norm("lead_source").alias("source"))
               .agg(F.count(F.lit(1)).alias("leads"), F.min("row_seq").alias("first")))
    owner = F.row_number().over(Window.partitionBy("ref").orderBy("first")) == 1
    counted = counted.withColumn("order", F.when(owner, F.col("ref")))
    ended = (dispatch.select(usable(norm("em_number")).alias("order"), F.struct(
                "row_seq", sheet_class(norm("status")).alias("outcome"), amount_text("value").alias("amount")).alias("row"))
             .filter("order IS NOT NULL").groupBy("order").agg(F.max("row").alias("last")))
    outcome = F.col("last.outcome")
    return counted.join(ended, "order", "left").groupBy("source").agg(
        F.sum("leads").alias("leads"), F.count("order").alias("orders"), F.count("last").alias("shipped"),
        count_if(outcome == "DELIVERED").alias("delivered"), count_if(outcome == "RETURNED").alias("returned"),
        F.coalesce(F.sum(F.when(outcome == "DELIVERED", F.col("last.amount"))), F.lit(0)).alias("delivered_amount"))


def lead_source_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Which lead sources bring delivered orders and money, and not just wins."""
    t = Tables(spark, root)
    return source_outcome_rows(t.leads, t.dispatch)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating the results of the jobs above
# ---------------------------------------------------------------------------

_MISSING = duck.in_list(SENTINELS["strict"])


def _build_order_trail_sql() -> str:
    sheets = ", ".join(
        f"{name} AS (SELECT {duck.norm(ref)} AS ref, count(*) AS n, arg_max({duck.norm('status')}, row_seq) AS status, "
        f"arg_max({duck.norm('agent')}, row_seq) AS agent, arg_max({duck.amount(amount)}, row_seq) AS amount "
        f"FROM {table} GROUP BY 1 HAVING {duck.norm(ref)} NOT IN {_MISSING})"
        for name, table, ref, amount in [(f"{n}_sheet", *rest) for n, *rest in SHEETS])
    names = [name for name, *_ in SHEETS]
    each = lambda text: ", ".join(text.format(n=name) for name in names)
    agents = f"list_filter([{each('{n}_sheet.agent')}], lambda a: a IS NOT NULL AND a NOT IN {_MISSING})"
    return f"""
WITH {sheets}
SELECT ref, {each('coalesce({n}_sheet.n, 0) AS {n}_rows')}, {each('{n}_sheet.status AS {n}_status')},
       {each('{n}_sheet.amount AS {n}_amount')}, list_unique({agents}) > 1 AS agents_differ,
       list_unique([{each('{n}_sheet.amount')}]) > 1 AS amounts_differ
FROM lead_sheet FULL JOIN order_sheet USING (ref) FULL JOIN dispatch_sheet USING (ref)
"""


def _build_lead_source_outcomes_sql() -> str:
    return f"""
WITH l AS (SELECT row_seq, {duck.norm('ref_no')} AS ref, {duck.norm('lead_source')} AS source FROM leads),
orders AS (SELECT ref, arg_min(source, row_seq) AS source FROM l WHERE ref NOT IN {_MISSING} GROUP BY ref),
d AS (SELECT ref, arg_max(outcome, row_seq) AS outcome, arg_max(amount, row_seq) AS amount FROM (
        SELECT row_seq, ref, {SHEET_CLASS_SQL} AS outcome, amount FROM (
          SELECT row_seq, {duck.norm('em_number')} AS ref, {duck.norm('status')} AS sheet_status,
                 {duck.amount('value')} AS amount FROM dispatch)) GROUP BY ref),
ends AS (SELECT o.source, count(*) AS orders, count(d.ref) AS shipped, count_if(outcome = 'DELIVERED') AS delivered,
                count_if(outcome = 'RETURNED') AS returned,
                coalesce(sum(CASE WHEN outcome = 'DELIVERED' THEN amount END), 0) AS amount
         FROM orders o LEFT JOIN d ON d.ref = o.ref GROUP BY o.source)
SELECT source, leads, coalesce(orders, 0) AS orders, coalesce(shipped, 0) AS shipped, coalesce(delivered, 0) AS delivered,
       coalesce(returned, 0) AS returned, coalesce(amount, 0) AS delivered_amount
FROM (SELECT source, count(*) AS leads FROM l GROUP BY source) LEFT JOIN ends USING (source)
"""


ORDER_TRAIL_SQL = _build_order_trail_sql()
LEAD_SOURCE_OUTCOMES_SQL = _build_lead_source_outcomes_sql()
