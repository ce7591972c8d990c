"""Cash that couriers collected on delivery and owe the seller."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souqline.functions.dates import as_date, read_date
from souqline.functions.numbers import amount_text, count_if, unclear_amount
from souqline.functions.text import norm
from souqline.plans import duck
from souqline.plans.common import DEFAULT_DAY
from souqline.sources.tables import Tables

# Days after delivery within which a courier pays over what it collected.
PAYMENT_DAYS = 7


def cash_due_rows(dispatch: DataFrame, as_of: str | dt.date = DEFAULT_DAY, days: int = PAYMENT_DAYS) -> DataFrame:
    """Per courier: unpaid shipments and amounts, and those delivered over ``days`` days before ``as_of``.

    Dispatch rows that differ in nothing but ``row_seq`` were pasted twice and count once.
    """
    unpaid = dispatch.filter(norm("status").contains("UNPAID"))
    rows = unpaid.dropDuplicates([c for c in dispatch.columns if c != "row_seq"]).select(
        norm("delivery_agents").alias("courier"), amount_text("value").alias("amount"),
        unclear_amount("value").alias("unclear"), read_date("delivered_cancelled_date_rto").alias("delivered_on"))
    overdue = F.coalesce(F.datediff(F.lit(as_date(as_of)), "delivered_on") > days, F.lit(False))
    return rows.groupBy("courier").agg(
        F.count(F.lit(1)).alias("shipments"), F.sum("amount").alias("amount_due"), F.max("amount").alias("largest_amount"),
        count_if(F.col("unclear")).alias("unclear_amounts"), count_if(overdue).alias("overdue_shipments"),
        F.coalesce(F.sum(F.when(overdue, F.col("amount"))), F.lit(0)).alias("overdue_amount"),
        count_if(F.col("delivered_on").isNull()).alias("undated_shipments"), F.min("delivered_on").alias("oldest"))


def courier_cash_due(spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_DAY) -> DataFrame:
    """How much cash each courier has collected and not yet paid over, and how much is overdue."""
    return cash_due_rows(Tables(spark, root).dispatch, as_of)


def _build_courier_cash_due_sql() -> str:
    plain, amount = duck.plain_decimal("value"), duck.amount("value")
    return f"""
WITH due AS (
  SELECT {duck.norm('delivery_agents')} AS courier, {amount} AS amount,
         CASE WHEN value IS NULL OR {duck.trim('value')} = '' THEN FALSE
              ELSE coalesce({plain} <> {amount}, TRUE) END AS unclear,
         {duck.read_date('delivered_cancelled_date_rto')} AS delivered_on
  FROM (SELECT DISTINCT * EXCLUDE (row_seq) FROM dispatch) WHERE contains({duck.norm('status')}, 'UNPAID'))
SELECT courier, count(*) AS shipments, CAST(sum(amount) AS BIGINT) AS amount_due, max(amount) AS largest_amount,
       count_if(unclear) AS unclear_amounts, count_if(late) AS overdue_shipments,
       CAST(coalesce(sum(amount) FILTER (late), 0) AS BIGINT) AS overdue_amount,
       count_if(delivered_on IS NULL) AS undated_shipments, min(delivered_on) AS oldest
FROM (SELECT *, DATE '{DEFAULT_DAY}' - delivered_on > {PAYMENT_DAYS} AS late FROM due) GROUP BY courier
"""


COURIER_CASH_DUE_SQL = _build_courier_cash_due_sql()
