"""Typed values that the reports don't recognise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souqline.functions.text import norm
from souqline.operators.joins import small_side
from souqline.plans import duck
from souqline.plans.common import LEAD_STATUSES
from souqline.plans.logistics import COURIERS, QUEUE_STATUSES
from souqline.sources.tables import Tables

AGENTS, PRODUCTS = "agents", "products"
# Checked columns of each table: a tuple of known values, or the list that holds them.
CHECKED_FIELDS = {
    "leads": {"agent": AGENTS, "status": tuple(status for _, status in LEAD_STATUSES)},
    "order_list": {"agent": AGENTS, "status": ("DISPATCHED", *QUEUE_STATUSES), "delivery_agent": COURIERS,
                   "product1": PRODUCTS, "product2": PRODUCTS},
    "dispatch": {"agent": AGENTS},
}


def _unlisted(field: str, known: str | tuple[str, ...]) -> Column:
    """The cell with the list to look it up in; null when it is blank or one of ``known``."""
    in_list = isinstance(known, str)
    value = norm(field)
    return F.struct(F.lit(field).alias("field"), F.lit(known if in_list else "").alias("list"),
                    F.when(~value.isin("", *(() if in_list else known)), value).alias("value"))


def unrecognised_rows(tables: dict[str, DataFrame], roster: DataFrame, vendors: DataFrame) -> DataFrame:
    """(source, field, value, rows, last_row_seq) of typed values that are on no list.

    ``tables`` maps the names in CHECKED_FIELDS to their rows.  Each table is
    read once and reduced to its distinct values before any of them is looked up.
    """
    found = None
    for source, fields in CHECKED_FIELDS.items():
        cells = F.array(*[_unlisted(field, known) for field, known in fields.items()])
        rows = (tables[source].select("row_seq", F.inline(cells)).filter("value IS NOT NULL")
                .groupBy(F.lit(source).alias("source"), "field", "list", "value")
                .agg(F.count(F.lit(1)).alias("rows"), F.max("row_seq").alias("last_row_seq")))
        found = rows if found is None else found.unionByName(rows)
    listed = (roster.select(F.lit(AGENTS).alias("list"), norm("agent").alias("value"))
              .unionByName(vendors.select(F.lit(PRODUCTS).alias("list"), norm("product").alias("value"))).distinct())
    return found.join(small_side(listed), ["list", "value"], "left_anti").select("source", "field", "value", "rows", "last_row_seq")


def unrecognised_values(spark: SparkSession, root: str) -> DataFrame:
    """Agents, statuses, couriers and products to mend in the sheets or to add to the lists."""
    t = Tables(spark, root)
    return unrecognised_rows({name: t.read(name) for name in CHECKED_FIELDS}, t.agent_roster, t.product_vendors)


def _build_unrecognised_values_sql() -> str:
    lists = {AGENTS: f"(SELECT {duck.norm('agent')} FROM agent_roster)",
             PRODUCTS: f"(SELECT {duck.norm('product')} FROM product_vendors)"}
    return " UNION ALL ".join(
        f"SELECT '{source}' AS source, '{field}' AS field, value, count(*) AS rows, max(row_seq) AS last_row_seq "
        f"FROM (SELECT row_seq, {duck.norm(field)} AS value FROM {source}) "
        f"WHERE value <> '' AND value NOT IN {lists[known] if isinstance(known, str) else duck.in_list(known)} GROUP BY value"
        for source, fields in CHECKED_FIELDS.items() for field, known in fields.items())


UNRECOGNISED_VALUES_SQL = _build_unrecognised_values_sql()
