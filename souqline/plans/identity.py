"""Customer identity: phone numbers that belong to one customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souqline.functions.numbers import count_if
from souqline.functions.phones import GULF_CODES, audit_key, phone_key, without_gulf_code
from souqline.functions.text import let, norm
from souqline.operators.graph import connected_components
from souqline.plans import duck
from souqline.session import shared_dir
from souqline.sources.tables import Tables


def phone_pairs(df: DataFrame, first: str, second: str) -> DataFrame:
    """(a, b) matching keys of the two phones given on one row (either may be null)."""
    return df.select(phone_key(first).alias("a"), phone_key(second).alias("b"))


def identity_groups(leads: DataFrame, orders: DataFrame) -> DataFrame:
    """Group phone keys linked by appearing together on a lead or an order.

    Nodes are every kept key of both phone columns of leads and orders; two
    keys given on the same row are linked.  Groups are the connected
    components, named by their smallest key.
    """
    # The pairs feed both the node and the edge list; cut them out of the two
    # tables once (a reliable checkpoint in the shared folder) instead of twice.
    shared_dir(leads.sparkSession)
    pairs = (phone_pairs(leads, "phone_1", "phone_2")
             .unionByName(phone_pairs(orders, "number1", "number2"))
             .filter(F.col("a").isNotNull() | F.col("b").isNotNull())
             .distinct().checkpoint())
    nodes = (pairs.select(F.explode(F.array("a", "b")).alias("node"))
                  .filter(F.col("node").isNotNull()).distinct())
    edges = (pairs.filter(F.col("a").isNotNull() & F.col("b").isNotNull()
                          & (F.col("a") != F.col("b")))
                  .select(F.col("a").alias("u"), F.col("b").alias("v")))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("phone_key"), F.col("component").alias("group_id"), "group_size")


def customer_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Phone keys grouped into customers by the two numbers given on leads and orders."""
    t = Tables(spark, root)
    return identity_groups(t.leads, t.order_list)


def customer_key(phone: str) -> Column:
    """Matching key of a phone without its Gulf country code; null when it has under 7 digits."""
    key = audit_key(phone)
    local = F.when(F.length(key) >= 11, F.regexp_replace(without_gulf_code(key), "^0+", ""))
    return let(F.coalesce(local, key), lambda k: F.when(F.length(k) >= 7, k))


def customer_rows(leads: DataFrame, orders: DataFrame, calls: DataFrame) -> DataFrame:
    """One row per customer, over all their phone numbers: leads, calls, orders and returns.

    Every table is first reduced by phone (and call or order), so a number that
    very many rows share joins its customer once.
    """
    shared_dir(leads.sparkSession)
    status, a, b = norm("status"), F.col("a"), F.col("b")
    lead_rows = (leads.select(customer_key("phone_1").alias("a"), customer_key("phone_2").alias("b"),
                              (status == "WON").alias("won"), F.struct("row_seq", norm("agent").alias("agent")).alias("row"))
                 .groupBy("a", "b").agg(F.count(F.lit(1)).alias("leads"), count_if(F.col("won")).alias("won"), F.max("row").alias("last"))
                 .filter(F.coalesce(a, b).isNotNull()).checkpoint())
    order_rows = (orders.select(customer_key("number1").alias("a"), customer_key("number2").alias("b"), norm("em_number").alias("id"),
                                status.isin("DELIVERED", "DELIVERED AND UNPAID").alias("good"), (status == "RTO").alias("bad"))
                  .groupBy("a", "b", "id").agg(F.max("good").alias("good"), F.max("bad").alias("bad"))
                  .filter(F.coalesce(a, b).isNotNull()).checkpoint())
    call_rows = (calls.filter("direction = 'Outbound'")
                 .select(customer_key("to_party").alias("a"), F.col("call_id").alias("id"), (status == "ANSWERED").alias("good"))
                 .groupBy("a", "id").agg(F.max("good").alias("good")))

    pairs = lead_rows.select("a", "b").unionByName(order_rows.select("a", "b")).distinct()
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).filter("node IS NOT NULL")
    members = connected_components(nodes, pairs.filter("a <> b").select(a.alias("u"), b.alias("v"))).checkpoint()

    def of_customer(rows: DataFrame, key: Column) -> DataFrame:
        return rows.withColumn("node", key).join(members, "node").withColumnRenamed("component", "customer")

    def per_customer(rows: DataFrame, flags: dict[str, str], count: str) -> DataFrame:
        """Distinct ids of each customer, and how many of them have a row with each flag."""
        ids = rows.groupBy("customer", "id").agg(*[F.max(flag).alias(flag) for flag in flags])
        return ids.groupBy("customer").agg(F.count(F.lit(1)).alias(count),
                                           *[count_if(F.col(flag)).alias(name) for flag, name in flags.items()])

    asked = of_customer(lead_rows, F.coalesce(a, b)).groupBy("customer").agg(
        F.sum("leads").alias("leads"), F.sum("won").alias("won"), F.max("last").alias("last"))
    called = per_customer(of_customer(call_rows, a), {"good": "answered"}, "calls")
    bought = per_customer(of_customer(order_rows.filter("id <> ''"), F.coalesce(a, b)), {"good": "delivered", "bad": "returned"}, "orders")
    counts = ("leads", "won"), ("calls", "answered", "orders", "delivered", "returned")
    zero = lambda names: [F.coalesce(name, F.lit(0)).alias(name) for name in names]
    return (members.groupBy(F.col("component").alias("customer")).agg(F.count(F.lit(1)).alias("phones"))
            .join(asked, "customer", "left").join(called, "customer", "left").join(bought, "customer", "left")
            .select("customer", "phones", *zero(counts[0]), F.col("last.agent").alias("last_agent"), *zero(counts[1])))


def customer_profile(spark: SparkSession, root: str) -> DataFrame:
    """What is known of each customer before the next call: past leads, calls, orders and returns."""
    t = Tables(spark, root)
    return customer_rows(t.leads, t.order_list, t.calls)


def _build_customer_identity_groups_sql() -> str:
    pairs = (f"SELECT {duck.phone_key('phone_1')} AS a, {duck.phone_key('phone_2')} AS b FROM leads "
             f"UNION ALL SELECT {duck.phone_key('number1')}, {duck.phone_key('number2')} FROM order_list")
    return f"""
WITH RECURSIVE pairs AS ({pairs}),
nodes AS (SELECT a AS node FROM pairs WHERE a IS NOT NULL
          UNION SELECT b FROM pairs WHERE b IS NOT NULL),
edges AS (SELECT a AS u, b AS v FROM pairs WHERE a IS NOT NULL AND b IS NOT NULL AND a <> b
          UNION SELECT b, a FROM pairs WHERE a IS NOT NULL AND b IS NOT NULL AND a <> b),
reach(node, origin) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT e.v, r.origin FROM reach r JOIN edges e ON e.u = r.node
),
comp AS (SELECT node, min(origin) AS group_id FROM reach GROUP BY node)
SELECT node AS phone_key, group_id, CAST(count(*) OVER (PARTITION BY group_id) AS BIGINT) AS group_size
FROM comp
"""


CUSTOMER_IDENTITY_GROUPS_SQL = _build_customer_identity_groups_sql()


def _build_customer_profile_sql() -> str:
    def key(x: str) -> str:
        k = duck.audit_key(x)
        local = f"regexp_replace({k}[4:], '^0+', '')"
        k = f"(CASE WHEN length({k}) >= 11 AND {k}[:3] IN {duck.in_list(GULF_CODES)} THEN {local} ELSE {k} END)"
        return f"(CASE WHEN length({k}) >= 7 THEN {k} END)"

    status = duck.norm("status")
    return f"""
WITH RECURSIVE l AS (SELECT row_seq, {key('phone_1')} AS a, {key('phone_2')} AS b, {status} AS status, {duck.norm('agent')} AS agent FROM leads),
o AS (SELECT {key('number1')} AS a, {key('number2')} AS b, {status} AS status, {duck.norm('em_number')} AS id FROM order_list),
c AS (SELECT {key('to_party')} AS a, {status} AS status, call_id FROM calls WHERE direction = 'Outbound'),
pairs AS (SELECT a, b FROM l UNION SELECT a, b FROM o),
edges AS (SELECT a AS u, b AS v FROM pairs WHERE a <> b UNION SELECT b, a FROM pairs WHERE a <> b),
reach(node, origin) AS (
  SELECT node, node FROM (SELECT a AS node FROM pairs UNION SELECT b FROM pairs) WHERE node IS NOT NULL
  UNION SELECT e.v, r.origin FROM reach r JOIN edges e ON e.u = r.node),
m AS (SELECT node, min(origin) AS customer FROM reach GROUP BY node)
SELECT customer, phones, coalesce(leads, 0) AS leads, coalesce(won, 0) AS won, last_agent, coalesce(calls, 0) AS calls,
       coalesce(answered, 0) AS answered, coalesce(orders, 0) AS orders, coalesce(delivered, 0) AS delivered, coalesce(returned, 0) AS returned
FROM (SELECT customer, count(*) AS phones FROM m GROUP BY customer)
LEFT JOIN (SELECT customer, count(*) AS leads, count_if(status = 'WON') AS won, arg_max(agent, row_seq) AS last_agent
           FROM l JOIN m ON node = coalesce(a, b) GROUP BY customer) USING (customer)
LEFT JOIN (SELECT customer, count(DISTINCT call_id) AS calls, count(DISTINCT call_id) FILTER (status = 'ANSWERED') AS answered
           FROM c JOIN m ON node = a GROUP BY customer) USING (customer)
LEFT JOIN (SELECT customer, count(DISTINCT id) AS orders,
                  count(DISTINCT id) FILTER (status IN ('DELIVERED', 'DELIVERED AND UNPAID')) AS delivered,
                  count(DISTINCT id) FILTER (status = 'RTO') AS returned
           FROM o JOIN m ON node = coalesce(a, b) WHERE id <> '' GROUP BY customer) USING (customer)
"""


CUSTOMER_PROFILE_SQL = _build_customer_profile_sql()
