"""Order list and dispatch register jobs: summaries, queues, aging and courier manifests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souqline.functions.dates import as_date, month_of, read_date
from souqline.functions.numbers import amount_text, count_if, plain_decimal, sum_if, unclear_amount
from souqline.functions.phones import (digits, is_indian, local_part, phone_key,
                                       strict_local_part)
from souqline.functions.text import norm, trim_ws
from souqline.operators.fuzzy import fuzzy_catalog_match
from souqline.operators.joins import small_side
from souqline.operators.ordering import fill_down_up
from souqline.plans import duck
from souqline.plans.common import DEFAULT_DAY, ORDER_COUNTRIES
from souqline.sources.tables import Tables

# Couriers and the (country, courier) lanes the daily summary counts.
COURIERS = ("SWIFTWAY", "DUNELINK", "CAMELEX", "FALCON KSA", "FALCON QATAR",
            "FALCON BAHRAIN", "JETPOST")
LANES = (("KSA", "DUNELINK"), ("KSA", "CAMELEX"), ("KSA", "FALCON KSA"),
         ("UAE", "SWIFTWAY"), ("QATAR", "FALCON QATAR"), ("BAHRAIN", "FALCON BAHRAIN"))
# Order statuses in summary order.
SUMMARY_STATUSES = ("DELIVERED AND UNPAID", "OUT FOR DELIVERY", "RTO", "ON HOLD",
                    "NO ANSWER", "CANCELLED", "ORDER CONFIRMED", "DISPATCHED")
# Statuses that get their own work queue.
QUEUE_STATUSES = ("DELIVERED AND UNPAID", "OUT FOR DELIVERY", "RTO", "ON HOLD", "NO ANSWER",
                  "CANCELLED", "ORDER CONFIRMED", "REJECTED", "BACK TO HUB", "DELIVERED")
# Statuses after which a dispatched order is no longer pending delivery.
SETTLED_STATUSES = ("RTO", "DELIVERED AND UNPAID", "CANCELLED")
# Dispatch-register statuses that close a shipment (spelled as the sheet spells them).
REGISTER_CLOSED = ("SALE CLOSED", "DELIVERD/UNPAID", "RTO-ASSIGNED", "CANCELLD&RETURN")
# Statuses that close a shipment in the dispatch notebook's aging view.
DISPATCH_CLOSED = ("DELIVERED", "DELIVERED AND UNPAID", "RTO", "CANCELLED")
UNKNOWN_VENDOR = "UNKNOWN VENDOR"
# UAE vendors that each have their own courier manifest.
UAE_MANIFEST_VENDORS = ("NOIR ATELIER", "OUD HOUSE", "SCENT ROYALE", "DESERT BLOOM", "MUSK LANE")
KSA_MANIFESTS = (("DUNELINK", "KSA_DUNELINK"), ("CAMELEX", "KSA_CAMELEX"),
                 ("FALCON KSA", "KSA_FALCON"))
ALL_MANIFESTS = (*[m for _, m in KSA_MANIFESTS], "QATAR_FALCON", "BAHRAIN_FALCON",
                 *["UAE_" + v.replace(" ", "_") for v in UAE_MANIFEST_VENDORS])


def _slug(text: str) -> str:
    return text.lower().replace(" ", "_")


# ---------------------------------------------------------------------------
# Typed orders
# ---------------------------------------------------------------------------

def _nonempty_or_null(c: Column) -> Column:
    return F.when(c != "", c)


def conformed_orders(orders: DataFrame) -> DataFrame:
    """Typed order table, one row per order-list row."""
    agent, em, product1 = norm("agent"), norm("em_number"), norm("product1")
    return orders.select(
        "row_seq", F.col("tab").alias("country"), agent.alias("agent"),
        read_date("date").alias("date"), read_date("dispatched_date").alias("dispatched_date"),
        _nonempty_or_null(em).alias("em_number"),
        _nonempty_or_null(trim_ws("tracking_number")).alias("tracking_number"),
        norm("status").alias("status"), norm("delivery_agent").alias("courier"),
        product1.alias("product1"), norm("product2").alias("product2"),
        plain_decimal("qty").alias("qty"), plain_decimal("qty2").alias("qty2"),
        amount_text("total").alias("total_amount"),
        ((agent != "") & (em != "") & (product1 != "")).alias("valid"))


def conform_orders(spark: SparkSession, root: str) -> DataFrame:
    """Land the country tabs of the order list as one typed order table."""
    return conformed_orders(Tables(spark, root).order_list)


def write_conformed_orders(spark: SparkSession, root: str, out: str) -> None:
    conform_orders(spark, root).write.mode("overwrite").partitionBy("country").parquet(out)


def valid_orders(orders: DataFrame, need_date: bool = True) -> DataFrame:
    """Orders with an agent, reference and first product (and a readable date)."""
    typed = orders.select(
        "row_seq", F.col("tab").alias("country"), read_date("date").alias("date"),
        norm("agent").alias("agent"), norm("em_number").alias("em_norm"), "em_number",
        norm("product1").alias("product"), norm("product2").alias("product2"),
        norm("delivery_agent").alias("courier"), norm("status").alias("status"),
        "tracking_number", "qty", "qty2", "total")
    cond = (F.col("agent") != "") & (F.col("em_norm") != "") & (F.col("product") != "")
    if need_date:
        cond = cond & F.col("date").isNotNull()
    return typed.filter(cond)


def vendor_lookup(vendors: DataFrame) -> DataFrame:
    """(product, vendor): normalised product to its vendor; several vendors take the smallest."""
    return (vendors.select(norm("product").alias("product"), "vendor")
                   .filter(F.col("product") != "")
                   .groupBy("product").agg(F.min("vendor").alias("vendor")))


def with_vendor(orders: DataFrame, vendors: DataFrame) -> DataFrame:
    lookup = small_side(vendor_lookup(vendors))
    return (orders.join(lookup, "product", "left")
                  .withColumn("vendor", F.coalesce("vendor", F.lit(UNKNOWN_VENDOR))))


# ---------------------------------------------------------------------------
# Summaries
# ---------------------------------------------------------------------------

def logistics_summary_table(orders: DataFrame, dispatched: Column | None = None) -> DataFrame:
    """Per order date: totals per country, courier, lane and status in one aggregate.

    ``dispatched`` is what the column of that name counts (default: status DISPATCHED).
    """
    o = valid_orders(orders)
    country, courier, status = F.col("country"), F.col("courier"), F.col("status")
    measures = [count_if(F.lit(True)).alias("total_orders")]
    measures += [count_if(country == c).alias(_slug(c)) for c in ORDER_COUNTRIES]
    measures += [count_if(courier == c).alias(_slug(c)) for c in COURIERS]
    measures += [count_if((country == a) & (courier == b)).alias(f"{_slug(a)}_{_slug(b)}")
                 for a, b in LANES]
    measures += [count_if(status == s).alias(_slug(s)) for s in SUMMARY_STATUSES[:-1]]
    measures.append(count_if(status == "DISPATCHED" if dispatched is None else dispatched)
                    .alias("dispatched"))
    return o.groupBy("date").agg(*measures).orderBy("date")


def logistics_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily orders in total and per country, courier, country-courier lane and status."""
    return logistics_summary_table(Tables(spark, root).order_list)


def tracked_orders_summary(spark: SparkSession, root: str) -> DataFrame:
    """The daily summary of orders that have a tracking number.

    Such an order counts as dispatched until it is delivered, cancelled or returned.
    """
    tracked = Tables(spark, root).order_list.filter(trim_ws("tracking_number") != "")
    return logistics_summary_table(tracked, ~F.col("status").isin(*SETTLED_STATUSES))


def product_financials_table(orders: DataFrame, vendors: DataFrame) -> DataFrame:
    o = with_vendor(valid_orders(orders), vendors).withColumn("_rev", amount_text("total"))
    status = F.col("status")
    measures = [count_if(F.lit(True)).alias("total_orders"),
                F.sum("_rev").cast("bigint").alias("total_revenue")]
    for name, value in (("delivered", "DELIVERED AND UNPAID"), ("rto", "RTO"),
                        ("cancelled", "CANCELLED")):
        measures += [count_if(status == value).alias(f"{name}_orders"),
                     sum_if(status == value, F.col("_rev")).cast("bigint")
                     .alias(f"{name}_revenue")]
    return o.groupBy("country", "courier", "vendor", "product").agg(*measures)


def product_financials(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per country, courier, vendor and first product, by outcome."""
    t = Tables(spark, root)
    return product_financials_table(t.order_list, t.product_vendors)


def order_lines(orders: DataFrame) -> DataFrame:
    """Both product slots of each valid order as lines (product, units); empty or non-positive dropped."""
    zero = F.lit(0).cast("decimal(18,2)")
    lines = F.array(
        F.struct(F.col("product").alias("line_product"),
                 F.coalesce(plain_decimal("qty"), zero).alias("units")),
        F.struct(F.col("product2").alias("line_product"),
                 F.coalesce(plain_decimal("qty2"), zero).alias("units")))
    return (orders.select("*", F.inline(lines))
                  .filter((F.col("line_product") != "") & (F.col("units") > 0)))


def product_daily_sales_table(orders: DataFrame, vendors: DataFrame) -> DataFrame:
    lines = order_lines(with_vendor(valid_orders(orders), vendors))
    return (lines.groupBy("date", "country", "vendor", "courier",
                          F.col("line_product").alias("product"))
                 .agg(F.sum("units").cast("decimal(18,2)").alias("units")))


def product_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per date, country, vendor, courier and product over both product slots."""
    t = Tables(spark, root)
    return product_daily_sales_table(t.order_list, t.product_vendors)


def product_sold_since_table(orders: DataFrame, opening: str | dt.date = "2026-03-04") -> DataFrame:
    lines = order_lines(valid_orders(orders)).filter(F.col("date") >= F.lit(as_date(opening)))
    return (lines.groupBy("country", "status", F.col("line_product").alias("product"))
                 .agg(F.sum("units").cast("decimal(18,2)").alias("units")))


def product_sold_since(spark: SparkSession, root: str, opening: str = "2026-03-04") -> DataFrame:
    """Units per country, status and product since the stock-opening date."""
    return product_sold_since_table(Tables(spark, root).order_list, opening)


# ---------------------------------------------------------------------------
# Work queues and registers
# ---------------------------------------------------------------------------

def order_queue_rows(orders: DataFrame) -> DataFrame:
    """Valid orders in every queue they belong to (all, status, dispatched, pending)."""
    o = valid_orders(orders, need_date=False)
    tracking = trim_ws("tracking_number")
    dispatched = F.coalesce(tracking != "", F.lit(False))
    status = F.col("status")
    routes = F.array_compact(F.array(
        F.lit("ALL"),
        F.when(status.isin(*QUEUE_STATUSES), F.regexp_replace(status, " ", "_")),
        F.when(dispatched, F.lit("DISPATCHED")),
        F.when(dispatched & ~status.isin(*SETTLED_STATUSES), F.lit("PENDING"))))
    return o.select(F.explode(routes).alias("route"), "row_seq", "em_number", "status",
                    tracking.alias("tracking_number"))


def order_status_queues(spark: SparkSession, root: str) -> DataFrame:
    """Overlapping work queues of valid orders: all, per status, dispatched and pending."""
    return order_queue_rows(Tables(spark, root).order_list)


def tracked_channel_rows(dispatch: DataFrame, channel: str = "LEAD") -> DataFrame:
    t = trim_ws("tracking_num")
    return (dispatch.filter((norm("customer_path") == channel) & t.isNotNull() & (t != ""))
                    .select("row_seq", read_date("date").alias("date"),
                            t.alias("tracking_num"), "em_number", "status"))


def dispatch_register_rows(dispatch: DataFrame, channel: str = "LEAD",
                           as_of: str | dt.date = DEFAULT_DAY) -> DataFrame:
    """The channel's tracked dispatch rows (FULL) and those of the as-of month (CURRENT_MONTH)."""
    day = as_date(as_of)
    rows = tracked_channel_rows(dispatch, channel)
    this_month = (F.year("date") == day.year) & (F.month("date") == day.month)
    routes = F.array_compact(F.array(F.lit("FULL"),
                                     F.when(this_month, F.lit("CURRENT_MONTH"))))
    return rows.select(F.explode(routes).alias("route"), "row_seq", "date", "tracking_num",
                       "em_number", "status")


def dispatch_register(spark: SparkSession, root: str) -> DataFrame:
    """Tracked dispatch rows of the LEAD channel, in full and for the current month."""
    return dispatch_register_rows(Tables(spark, root).dispatch)


def age_bucket(age: Column) -> Column:
    """1-2 DAYS, 3-4 DAYS, 5-6 DAYS, '7 Days' or Alert; no bucket for ages <= 0 or null."""
    return (F.when(age.between(1, 2), F.lit("1-2 DAYS"))
             .when(age.between(3, 4), F.lit("3-4 DAYS"))
             .when(age.between(5, 6), F.lit("5-6 DAYS"))
             .when(age == 7, F.lit("7 Days"))
             .when(age > 7, F.lit("Alert")))


def shipment_aging_rows(dispatch: DataFrame, channel: str = "LEAD",
                        as_of: str | dt.date = DEFAULT_DAY) -> DataFrame:
    """Open tracked shipments: every open row in PENDING and in its age bucket."""
    rows = tracked_channel_rows(dispatch, channel).filter(~norm("status").isin(*REGISTER_CLOSED))
    age = F.datediff(F.lit(as_date(as_of)), F.col("date"))
    routes = F.array_compact(F.array(F.lit("PENDING"), age_bucket(age)))
    return rows.select(F.explode(routes).alias("route"), "row_seq",
                       age.alias("age_days"), "status", "tracking_num")


def shipment_aging(spark: SparkSession, root: str) -> DataFrame:
    """Open tracked shipments by age since the order date."""
    return shipment_aging_rows(Tables(spark, root).dispatch)


def dispatched_aging_rows(dispatch: DataFrame, as_of: str | dt.date = DEFAULT_DAY) -> DataFrame:
    t = trim_ws("tracking_num")
    status = norm("status")
    age = F.datediff(F.lit(as_date(as_of)), read_date("dispatched_date"))
    rows = (dispatch.filter(t.isNotNull() & (t != "") & (status != "")
                            & ~status.isin(*DISPATCH_CLOSED))
                    .select("row_seq", age_bucket(age).alias("bucket"), age.alias("age_days"),
                            status.alias("status"), norm("delivery_agents").alias("courier")))
    return rows.filter(F.col("bucket").isNotNull())


def shipment_aging_dispatched(spark: SparkSession, root: str) -> DataFrame:
    """Open tracked shipments by age since their dispatch date."""
    return dispatched_aging_rows(Tables(spark, root).dispatch)


def filled_countries(dispatch: DataFrame) -> DataFrame:
    c = F.col("country")
    blank = c.isNull() | (trim_ws(c) == "")
    out = fill_down_up(dispatch.select("row_seq", "workbook", "tab", "country"), "country",
                       ["workbook", "tab"], "row_seq", "country_filled", blank=blank)
    return out.select("row_seq", "workbook", "tab", "country_filled")


def fill_missing_country(spark: SparkSession, root: str) -> DataFrame:
    """Blank dispatch countries filled from the nearest earlier row of the tab, else the next."""
    return filled_countries(Tables(spark, root).dispatch)


# ---------------------------------------------------------------------------
# Customers and references
# ---------------------------------------------------------------------------

def repeat_customer_rows(orders: DataFrame) -> DataFrame:
    em = norm("em_number")
    status = norm("status")
    rows = (orders.filter(em != "")
                  .select(phone_key("number1").alias("customer"), em.alias("_em"),
                          status.alias("_status"), "tab")
                  .filter(F.col("customer").isNotNull()))
    agg = rows.groupBy("customer").agg(
        F.countDistinct("_em").alias("orders"), F.count(F.lit(1)).alias("rows"),
        count_if(F.col("_status").isin("DELIVERED", "DELIVERED AND UNPAID")).alias("delivered"),
        count_if(F.col("_status") == "RTO").alias("returned"),
        F.sort_array(F.collect_set("tab")).alias("countries"))
    return agg.filter(F.col("orders") >= 2)


def repeat_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers (by phone) with more than one order, and how their orders ended."""
    return repeat_customer_rows(Tables(spark, root).order_list)


def latest_order_per_reference(orders: DataFrame) -> DataFrame:
    em = norm("em_number")
    rows = (orders.filter(em != "")
                  .select(em.alias("reference"), "row_seq", F.col("tab").alias("country"),
                          norm("status").alias("status"),
                          trim_ws("tracking_number").alias("tracking_number")))
    agg = rows.groupBy("reference").agg(
        F.max(F.struct("row_seq", "country", "status", "tracking_number")).alias("_last"),
        F.count(F.lit(1)).alias("copies"))
    return agg.select("reference", "_last.row_seq", "_last.country", "_last.status",
                      "_last.tracking_number", "copies")


def order_reference_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """One order-list row per order reference: the last one entered."""
    return latest_order_per_reference(Tables(spark, root).order_list)


def amount_text_rows(orders: DataFrame) -> DataFrame:
    return orders.select("row_seq", "total", amount_text("total").alias("digit_total"),
                         plain_decimal("total").alias("plain_total"), unclear_amount("total").alias("disagree"))


def amount_text_totals(spark: SparkSession, root: str) -> DataFrame:
    """Order totals read by the digit-run rule and as plain numbers, with disagreements flagged."""
    return amount_text_rows(Tables(spark, root).order_list)


# ---------------------------------------------------------------------------
# Courier performance
# ---------------------------------------------------------------------------

def courier_lead_time_table(dispatch: DataFrame) -> DataFrame:
    rows = dispatch.select(
        norm("delivery_agents").alias("courier"), read_date("date").alias("_order"),
        read_date("dispatched_date").alias("_shipped"),
        read_date("delivered_cancelled_date_rto").alias("_outcome"),
        read_date("del_unpaid_date").alias("_closed")).filter(F.col("_order").isNotNull())
    measures = {"days_to_dispatch": F.datediff("_shipped", "_order"),
                "days_in_transit": F.datediff("_outcome", "_order"),
                "days_to_close": F.datediff("_closed", "_outcome")}
    rows = rows.select("courier", month_of("_order").alias("month"),
                       *[v.alias(k) for k, v in measures.items()])
    aggs = [F.count(F.lit(1)).alias("shipments")]
    for k in measures:
        aggs += [F.avg(k).alias(f"avg_{k}"), F.count(k).alias(f"n_{k}")]
    return rows.groupBy("courier", "month").agg(*aggs)


def courier_lead_times(spark: SparkSession, root: str) -> DataFrame:
    """Mean days to dispatch, in transit and to close per courier and month."""
    return courier_lead_time_table(Tables(spark, root).dispatch)


def delivered_status(s: Column) -> Column:
    return ((s.contains("DELIVERED") & ~s.contains("UNDELIVERED"))
            | s.isin("DELIVERD/UNPAID", "SALE CLOSED"))


def rto_rate_table(dispatch: DataFrame) -> DataFrame:
    t = trim_ws("tracking_num")
    rows = (dispatch.filter(t.isNotNull() & (t != ""))
                    .select(norm("delivery_agents").alias("courier"), norm("country").alias("country"),
                            read_date("date").alias("_d"), norm("status").alias("_s"))
                    .filter(F.col("_d").isNotNull())
                    .withColumn("month", month_of("_d")))
    s = F.col("_s")
    agg = rows.groupBy("courier", "country", "month").agg(
        F.count(F.lit(1)).alias("shipments"), count_if(s.contains("RTO")).alias("rto"),
        count_if(delivered_status(s)).alias("delivered"),
        count_if(s.contains("CANCELL")).alias("cancelled"))
    return (agg.withColumn("rto_rate", F.col("rto") / F.col("shipments"))
               .withColumn("delivered_rate", F.col("delivered") / F.col("shipments")))


def rto_rate_by_courier(spark: SparkSession, root: str) -> DataFrame:
    """Return, delivered and cancelled rates of tracked shipments per courier, country and month."""
    return rto_rate_table(Tables(spark, root).dispatch)


# ---------------------------------------------------------------------------
# Courier manifests
# ---------------------------------------------------------------------------

def ready_orders(orders: DataFrame) -> DataFrame:
    """Orders not yet shipped: no tracking number, status blank or ORDER CONFIRMED, a reference."""
    t = trim_ws("tracking_number")
    return orders.filter((t.isNull() | (t == "")) & norm("status").isin("", "ORDER CONFIRMED")
                         & (norm("em_number") != ""))


def product_vendor_matches(orders: DataFrame, vendors: DataFrame,
                           cutoff: float = 0.82) -> DataFrame:
    """Distinct ordered products matched to vendor catalogues exactly or by similarity."""
    observed = orders.select(norm("product1").alias("product"))
    catalogue = vendors.select(norm("product").alias("entry"), "vendor")
    return fuzzy_catalog_match(observed, "product", catalogue, "entry", "vendor", cutoff)


def fuzzy_vendor_match(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct ordered product with the vendors whose catalogue holds it (score >= 0.82)."""
    t = Tables(spark, root)
    return product_vendor_matches(t.order_list, t.product_vendors)


def _routes_of(ready: DataFrame, vendors: DataFrame) -> DataFrame:
    """``ready`` with a ``manifest`` column, one row per manifest an order goes to.

    KSA, Qatar and Bahrain orders are routed by column values; UAE orders
    join the fuzzy matches of their product (one row per matching vendor).
    Orders that reach no manifest are dropped.
    """
    courier = F.col("_courier")
    ksa = None
    for name, manifest in KSA_MANIFESTS:
        ksa = (F.when(courier == name, F.lit(manifest)) if ksa is None
               else ksa.when(courier == name, F.lit(manifest)))
    catalogue = vendors.select(norm("product").alias("entry"), "vendor").filter(
        F.col("vendor").isin(*UAE_MANIFEST_VENDORS))
    uae_products = ready.filter(F.col("country") == "UAE").select("product")
    matches = (fuzzy_catalog_match(uae_products, "product", catalogue, "entry", "vendor")
               .select("product", F.concat(F.lit("UAE_"), F.regexp_replace("vendor", " ", "_"))
                       .alias("_vendor_manifest"), F.lit("UAE").alias("country")))
    routed = ready.join(matches, ["product", "country"], "left").withColumn(
        "manifest",
        F.when(F.col("country") == "KSA", ksa)
         .when(F.col("country") == "QATAR", F.lit("QATAR_FALCON"))
         .when(F.col("country") == "BAHRAIN", F.lit("BAHRAIN_FALCON"))
         .when(F.col("country") == "UAE", F.col("_vendor_manifest")))
    return routed.filter(F.col("manifest").isNotNull()).drop("_vendor_manifest")


def _ready_frame(orders: DataFrame) -> DataFrame:
    return ready_orders(orders).select(
        "row_seq", F.col("tab").alias("country"), norm("delivery_agent").alias("_courier"),
        norm("product1").alias("product"), trim_ws("em_number").alias("em_number"))


def manifest_routes(orders: DataFrame, vendors: DataFrame) -> DataFrame:
    """(row_seq, manifest, em_number) for every courier manifest a ready order goes to.

    A product matches a vendor exactly as ``fuzzy_vendor_match`` decides;
    only the ready UAE orders' distinct products are scored, against the
    catalogues of the vendors that have a manifest.
    """
    return _routes_of(_ready_frame(orders), vendors).select("row_seq", "manifest", "em_number")


def manifest_routing(spark: SparkSession, root: str) -> DataFrame:
    """Which courier manifests each ready order goes to."""
    t = Tables(spark, root)
    return manifest_routes(t.order_list, t.product_vendors)


def contact_numbers(orders: DataFrame, keep: bool = False) -> DataFrame:
    """Courier contact number per order: avoid Indian first numbers, cut the local part.

    With ``keep`` the order's own columns are kept beside the contact.
    """
    country = F.col("tab")
    n1, n2 = F.col("number1"), F.col("number2")
    swap1 = is_indian(n1)
    a = F.when(swap1, n2).otherwise(n1)
    b = F.when(swap1, n1).otherwise(n2)
    swap2 = is_indian(a)
    p = F.when(swap2, b).otherwise(a)
    q = F.when(swap2, a).otherwise(b)
    fallback = (F.when(q.isNull() | F.lower(q).isin("nan", "none", ""), F.lit(""))
                 .otherwise(trim_ws(q)))
    contact = F.coalesce(local_part(p, country), local_part(q, country), fallback)
    if keep:
        return orders.withColumn("contact", contact)
    return orders.select("row_seq", a.alias("number1_out"), b.alias("number2_out"),
                         contact.alias("contact"))


def order_contact_numbers(spark: SparkSession, root: str) -> DataFrame:
    """The courier contact number chosen for each order."""
    return contact_numbers(Tables(spark, root).order_list)


def validated_manifest_rows(orders: DataFrame) -> DataFrame:
    t = trim_ws("tracking_number")
    rows = orders.filter(F.col("tab").isin("UAE", "QATAR", "BAHRAIN")
                         & read_date("date").isNotNull() & (t.isNull() | (t == "")))
    local = strict_local_part(digits("number1"), F.col("tab"))
    return (rows.select("row_seq", F.col("tab").alias("country"), "em_number",
                        local.alias("local"), "number1")
                .filter(F.col("local").isNotNull())
                .select("row_seq", "country", "em_number", "local",
                        F.when(F.col("country") == "BAHRAIN", F.col("local"))
                         .otherwise(F.col("number1")).alias("phone_out")))


def validated_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Manifest lines of untracked Gulf orders outside KSA whose first phone passes the strict check."""
    return validated_manifest_rows(Tables(spark, root).order_list)


# Column layout of the manifest lines: the fields every courier sheet takes.
MANIFEST_FIELDS = ("em_number", "name", "contact", "state_city", "address", "product",
                   "qty", "total", "payment_method", "remarks")


def manifest_lines(orders: DataFrame, vendors: DataFrame, full: bool = False) -> DataFrame:
    """Manifest lines of ready orders, each in its courier manifest.

    The first product of an order is its first line.  A second product adds a
    line right after it holding that product, the order total and the
    remarks, with every other field blank (the courier sheets' convention; the
    total is repeated, so manifest amounts are never summed).  Routing and
    lines come from the same ready-order frame.
    """
    ready = (contact_numbers(ready_orders(orders).select(
                 "row_seq", "tab", "number1", "number2", "delivery_agent", "product1",
                 "em_number", "name", "state_city", "address", "product2", "qty", "qty2",
                 "total", "payment_method", "remarks", "zone", "wilayat", "national_code"),
                 keep=True)
             .select("row_seq", F.col("tab").alias("country"),
                     norm("delivery_agent").alias("_courier"), norm("product1").alias("product"),
                     trim_ws("em_number").alias("em_number"), "name", "state_city", "address",
                     trim_ws("product1").alias("product1"), trim_ws("product2").alias("product2"),
                     "qty", "qty2", "total", "payment_method", "remarks", "contact",
                     "number2", "zone", "wilayat", "national_code",
                     F.col("delivery_agent").alias("courier_raw")))
    first = F.struct(F.lit(1).alias("line_no"), F.col("em_number"), F.col("name"),
                     F.col("contact"), F.col("state_city"), F.col("address"),
                     F.col("product1").alias("product"), F.col("qty"), F.col("total"),
                     F.col("payment_method"), F.col("remarks"))
    second = F.struct(F.lit(2).alias("line_no"), F.lit("").alias("em_number"),
                      F.lit("").alias("name"), F.lit("").alias("contact"),
                      F.lit("").alias("state_city"), F.lit("").alias("address"),
                      F.col("product2").alias("product"), F.col("qty2").alias("qty"),
                      F.col("total"), F.lit("").alias("payment_method"), F.col("remarks"))
    if full:
        extra_first = [F.col("country"), F.col("number2"), F.col("courier_raw").alias("courier"),
                       F.col("national_code"), F.col("zone"), F.col("wilayat")]
        extra_second = [F.lit("").alias(n) for n in ("country", "number2", "courier",
                                                      "national_code", "zone", "wilayat")]
        first = F.struct(*[first[f] .alias(f) for f in ("line_no", *MANIFEST_FIELDS)],
                         *extra_first)
        second = F.struct(*[second[f].alias(f) for f in ("line_no", *MANIFEST_FIELDS)],
                          *extra_second)
    has_second = F.coalesce(F.col("product2") != "", F.lit(False))
    lines = F.when(has_second, F.array(first, second)).otherwise(F.array(first))
    out = _routes_of(ready, vendors).select("manifest", "row_seq", F.inline(lines))
    if full:
        return out
    return out.select("manifest", "row_seq", "line_no", *MANIFEST_FIELDS)


def courier_manifests(spark: SparkSession, root: str) -> DataFrame:
    """The ten courier manifests of ready orders, second products on their own lines."""
    t = Tables(spark, root)
    return manifest_lines(t.order_list, t.product_vendors).orderBy("manifest", "row_seq", "line_no")


# Upload layouts of the courier manifests: output header and the manifest-line
# field it takes, or a constant.  KSA couriers share one layout, the UAE
# vendors' courier another, and the Qatar and Bahrain courier a third that also
# carries the sales source and price list it was told to use.
KSA_LAYOUT = (
    ("Shipment Reference", "em_number"), ("Customer Country", "country"),
    ("Customer Name", "name"), ("Contact Number", "contact"), ("Complete Address", "address"),
    ("Customer City", "state_city"), ("COD Amount", "total"), ("Email", ""),
    ("Description/Content", "product"), ("Branded", "NO"), ("Location Cordinates", ""),
    ("Whatsapp Number", "number2"), ("Insurance", "NO"), ("Deliver Service", "courier"),
    ("Warehouse Location", ""), ("National Address", "national_code"), ("Remarks", "remarks"),
)
UAE_LAYOUT = (
    ("CUSTOMER_NAME", "name"), ("MOBILE_NO", "contact"), ("LANDLINE_NO", "number2"),
    ("ADDRESS_1", "address"), ("ADDRESS_2", ""), ("ADDRESS_3", ""), ("FLAT/VILLA_NO", ""),
    ("DELIVERY_CITY", "state_city"), ("COD_AMOUNT", "total"), ("PRODUCT", "product"),
    ("QTY", "qty"), ("REFERENCE_NO", "em_number"), ("OTHER_REMARKS", "remarks"),
)
GULF_LAYOUT = (
    ("client_order_ref", "em_number"), ("customer_name", "name"), ("partner_id", "contact"),
    ("whatsapp_no", "number2"), ("source_id", "@source"), ("Pricelist Name", "@price_list"),
    ("street_no", "address"), ("building_no", ""), ("zone_id (governarate)", "zone"),
    ("wilayat_id", "wilayat"), ("city_id", "state_city"), ("order_line/product_id", "product"),
    ("order_line/product_uom", "qty"), ("order_line/price_unit", "total"),
    ("order_line/product_uom_qty remarks", "remarks"),
)
LINE_FIELDS = ("em_number", "country", "name", "contact", "number2", "address", "state_city",
               "total", "product", "qty", "courier", "national_code", "remarks", "zone",
               "wilayat")


def manifest_layout_for(manifest: str) -> tuple:
    if manifest.startswith("KSA_"):
        return KSA_LAYOUT
    if manifest.startswith("UAE_"):
        return UAE_LAYOUT
    return GULF_LAYOUT


def layout_rows(lines: DataFrame, layout: tuple, constants: dict[str, str]) -> DataFrame:
    """Manifest lines projected onto a courier layout.

    A field name takes the line's value; ``@name`` takes a caller constant on
    an order's first line and '' on its second; anything else is a literal.
    """
    from souqline.operators.conform import project_template
    template = []
    for header, source in layout:
        if source in LINE_FIELDS:
            template.append((header, F.coalesce(F.col(source).cast("string"), F.lit(""))))
        elif source.startswith("@"):
            value = constants.get(source[1:], "")
            template.append((header, F.when(F.col("line_no") == 1, F.lit(value))
                                      .otherwise(F.lit(""))))
        else:
            template.append((header, F.when(F.col("line_no") == 1, F.lit(source))
                                      .otherwise(F.lit(""))))
    return project_template(lines, [("manifest", "manifest"), ("row_seq", "row_seq"),
                                    ("line_no", "line_no"), *template])


def write_courier_manifests(spark: SparkSession, root: str, out: str,
                            constants: dict[str, dict[str, str]] | None = None) -> None:
    """Write each manifest in its courier's layout, replacing the previous one.

    ``constants`` gives per-manifest values for layout constants (the sales
    source and price list of the Qatar and Bahrain manifests).  Lines keep
    their order: an order's second line follows its first.
    """
    import os
    from functools import reduce
    t = Tables(spark, root)
    lines = manifest_lines(t.order_list, t.product_vendors, full=True).persist()
    try:
        for label, layout in (("ksa", KSA_LAYOUT), ("uae", UAE_LAYOUT), ("gulf", GULF_LAYOUT)):
            names = [m for m in ALL_MANIFESTS if manifest_layout_for(m) is layout]
            parts = [layout_rows(lines.filter(F.col("manifest") == name), layout,
                                 (constants or {}).get(name, {})) for name in names]
            rows = reduce(DataFrame.unionByName, parts)
            # Range partitions keep each manifest's lines in order across its
            # part files, so no manifest has to pass through a single task.
            (rows.repartitionByRange("manifest", "row_seq", "line_no")
                 .sortWithinPartitions("manifest", "row_seq", "line_no")
                 .drop("row_seq", "line_no")
                 .write.mode("overwrite").option("header", "true").option("escape", '"')
                 .partitionBy("manifest").csv(os.path.join(out, label)))
    finally:
        lines.unpersist()


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating the results of the jobs above
# ---------------------------------------------------------------------------

def _valid_orders_sql(need_date: bool = True) -> str:
    date_cond = f" AND {duck.read_date('date')} IS NOT NULL" if need_date else ""
    return (f"{duck.norm('agent')} <> '' AND {duck.norm('em_number')} <> '' "
            f"AND {duck.norm('product1')} <> ''{date_cond}")


def _build_logistics_summary_sql(tracked: bool = False) -> str:
    cols = [f"{duck.count_if('TRUE')} AS total_orders"]
    cols += [f"{duck.count_if(f'country = {c!r}')} AS {_slug(c)}" for c in ORDER_COUNTRIES]
    cols += [f"{duck.count_if(f'courier = {c!r}')} AS {_slug(c)}" for c in COURIERS]
    cols += [f"{duck.count_if(f'country = {a!r} AND courier = {b!r}')} AS {_slug(a)}_{_slug(b)}"
             for a, b in LANES]
    cols += [f"{duck.count_if(f'status = {s!r}')} AS {_slug(s)}" for s in SUMMARY_STATUSES[:-1]]
    dispatched = f"status NOT IN {SETTLED_STATUSES}" if tracked else "status = 'DISPATCHED'"
    cols.append(f"{duck.count_if(dispatched)} AS dispatched")
    chosen = f"{duck.trim('tracking_number')} <> ''" if tracked else "TRUE"
    return f"""
SELECT date, {', '.join(cols)}
FROM (SELECT {duck.read_date('date')} AS date, tab AS country,
             {duck.norm('delivery_agent')} AS courier, {duck.norm('status')} AS status
      FROM order_list WHERE {_valid_orders_sql()} AND {chosen})
GROUP BY date
"""


def _build_order_status_queues_sql() -> str:
    t = duck.trim("tracking_number")
    return f"""
WITH o AS (
  SELECT row_seq, em_number, {duck.norm('status')} AS status, {t} AS tracking_number,
         coalesce({t} <> '', FALSE) AS dispatched
  FROM order_list WHERE {_valid_orders_sql(False)}
)
SELECT 'ALL' AS route, row_seq, em_number, status, tracking_number FROM o
UNION ALL
SELECT replace(status, ' ', '_'), row_seq, em_number, status, tracking_number FROM o
 WHERE status IN {duck.in_list(QUEUE_STATUSES)}
UNION ALL
SELECT 'DISPATCHED', row_seq, em_number, status, tracking_number FROM o WHERE dispatched
UNION ALL
SELECT 'PENDING', row_seq, em_number, status, tracking_number FROM o
 WHERE dispatched AND status NOT IN {duck.in_list(SETTLED_STATUSES)}
"""


def _build_product_financials_sql() -> str:
    parts = [f"{duck.count_if('TRUE')} AS total_orders",
             "CAST(sum(rev) AS BIGINT) AS total_revenue"]
    for name, value in (("delivered", "DELIVERED AND UNPAID"), ("rto", "RTO"),
                        ("cancelled", "CANCELLED")):
        parts += [f"{duck.count_if(f'status = {value!r}')} AS {name}_orders",
                  f"CAST(sum(CASE WHEN status = {value!r} THEN rev ELSE 0 END) AS BIGINT)"
                  f" AS {name}_revenue"]
    return f"""
WITH v AS (
  SELECT {duck.norm('product')} AS product, min(vendor) AS vendor FROM product_vendors
  WHERE {duck.norm('product')} <> '' GROUP BY 1
), o AS (
  SELECT tab AS country, {duck.norm('delivery_agent')} AS courier, {duck.norm('product1')} AS product,
         {duck.norm('status')} AS status, {duck.amount('total')} AS rev
  FROM order_list WHERE {_valid_orders_sql()}
)
SELECT country, courier, coalesce(v.vendor, '{UNKNOWN_VENDOR}') AS vendor, o.product, {', '.join(parts)}
FROM o LEFT JOIN v USING (product)
GROUP BY country, courier, coalesce(v.vendor, '{UNKNOWN_VENDOR}'), o.product
"""


def _build_order_reference_dedupe_sql() -> str:
    return f"""
SELECT reference, max(row_seq) AS row_seq, arg_max_null(tab, row_seq) AS country,
       arg_max_null(status, row_seq) AS status, arg_max_null(tracking_number, row_seq) AS tracking_number,
       CAST(count(*) AS BIGINT) AS copies
FROM (SELECT {duck.norm('em_number')} AS reference, row_seq, tab,
             {duck.norm('status')} AS status, {duck.trim('tracking_number')} AS tracking_number
      FROM order_list)
WHERE reference <> ''
GROUP BY reference
"""


def _build_rto_rate_by_courier_sql() -> str:
    t = duck.trim("tracking_num")
    delivered = ("((s LIKE '%DELIVERED%' AND s NOT LIKE '%UNDELIVERED%') "
                 "OR s IN ('DELIVERD/UNPAID', 'SALE CLOSED'))")
    return f"""
SELECT courier, country, month, CAST(count(*) AS BIGINT) AS shipments,
       {duck.count_if("s LIKE '%RTO%'")} AS rto, {duck.count_if(delivered)} AS delivered,
       {duck.count_if("s LIKE '%CANCELL%'")} AS cancelled,
       count_if(s LIKE '%RTO%') / count(*) AS rto_rate,
       count_if({delivered}) / count(*) AS delivered_rate
FROM (SELECT {duck.norm('delivery_agents')} AS courier, {duck.norm('country')} AS country,
             strftime({duck.read_date('date')}, '%Y-%m') AS month, {duck.norm('status')} AS s
      FROM dispatch
      WHERE {t} IS NOT NULL AND {t} <> '' AND {duck.read_date('date')} IS NOT NULL)
GROUP BY courier, country, month
"""


def _build_amount_text_totals_sql() -> str:
    return f"""
SELECT row_seq, total, {duck.amount('total')} AS digit_total,
       {duck.plain_decimal('total')} AS plain_total,
       CASE WHEN total IS NULL OR {duck.trim('total')} = '' THEN FALSE
            ELSE coalesce({duck.plain_decimal('total')} <> {duck.amount('total')}, TRUE) END AS disagree
FROM order_list
"""


def _build_shipment_aging_dispatched_sql() -> str:
    t = duck.trim("tracking_num")
    return f"""
SELECT row_seq, bucket, age_days, status, courier FROM (
  SELECT row_seq, CAST(DATE '{DEFAULT_DAY}' - {duck.read_date('dispatched_date')} AS INTEGER) AS age_days,
         {duck.norm('status')} AS status, {duck.norm('delivery_agents')} AS courier
  FROM dispatch
  WHERE {t} IS NOT NULL AND {t} <> '' AND {duck.norm('status')} <> ''
    AND {duck.norm('status')} NOT IN {duck.in_list(DISPATCH_CLOSED)}
) x, LATERAL (SELECT CASE WHEN age_days BETWEEN 1 AND 2 THEN '1-2 DAYS'
                          WHEN age_days BETWEEN 3 AND 4 THEN '3-4 DAYS'
                          WHEN age_days BETWEEN 5 AND 6 THEN '5-6 DAYS'
                          WHEN age_days = 7 THEN '7 Days'
                          WHEN age_days > 7 THEN 'Alert' END AS bucket)
WHERE bucket IS NOT NULL
"""


def _build_courier_lead_times_sql() -> str:
    return f"""
SELECT courier, strftime(o, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS shipments,
       avg(s - o) AS avg_days_to_dispatch, CAST(count(s - o) AS BIGINT) AS n_days_to_dispatch,
       avg(r - o) AS avg_days_in_transit, CAST(count(r - o) AS BIGINT) AS n_days_in_transit,
       avg(c - r) AS avg_days_to_close, CAST(count(c - r) AS BIGINT) AS n_days_to_close
FROM (SELECT {duck.norm('delivery_agents')} AS courier, {duck.read_date('date')} AS o,
             {duck.read_date('dispatched_date')} AS s,
             {duck.read_date('delivered_cancelled_date_rto')} AS r,
             {duck.read_date('del_unpaid_date')} AS c FROM dispatch)
WHERE o IS NOT NULL
GROUP BY courier, strftime(o, '%Y-%m')
"""


LOGISTICS_SUMMARY_SQL = _build_logistics_summary_sql()
TRACKED_ORDERS_SUMMARY_SQL = _build_logistics_summary_sql(tracked=True)
ORDER_STATUS_QUEUES_SQL = _build_order_status_queues_sql()
PRODUCT_FINANCIALS_SQL = _build_product_financials_sql()
ORDER_REFERENCE_DEDUPE_SQL = _build_order_reference_dedupe_sql()
RTO_RATE_BY_COURIER_SQL = _build_rto_rate_by_courier_sql()
AMOUNT_TEXT_TOTALS_SQL = _build_amount_text_totals_sql()
SHIPMENT_AGING_DISPATCHED_SQL = _build_shipment_aging_dispatched_sql()
COURIER_LEAD_TIMES_SQL = _build_courier_lead_times_sql()


def _tracked_lead_dispatch_sql() -> str:
    t = duck.trim("tracking_num")
    return (f"SELECT row_seq, {duck.read_date('date')} AS date, {t} AS tracking_num, em_number, "
            f"status FROM dispatch WHERE {duck.norm('customer_path')} = 'LEAD' "
            f"AND {t} IS NOT NULL AND {t} <> ''")


def _build_dispatch_register_sql() -> str:
    return f"""
WITH r AS ({_tracked_lead_dispatch_sql()})
SELECT 'FULL' AS route, * FROM r
UNION ALL
SELECT 'CURRENT_MONTH', * FROM r WHERE strftime(date, '%Y-%m') = '{DEFAULT_DAY[:7]}'
"""


def _build_shipment_aging_sql() -> str:
    return f"""
WITH r AS (
  SELECT row_seq, CAST(DATE '{DEFAULT_DAY}' - date AS INTEGER) AS age_days, status, tracking_num
  FROM ({_tracked_lead_dispatch_sql()})
  WHERE {duck.norm('status')} NOT IN {duck.in_list(REGISTER_CLOSED)}
)
SELECT 'PENDING' AS route, * FROM r
UNION ALL
SELECT CASE WHEN age_days BETWEEN 1 AND 2 THEN '1-2 DAYS' WHEN age_days BETWEEN 3 AND 4 THEN '3-4 DAYS'
            WHEN age_days BETWEEN 5 AND 6 THEN '5-6 DAYS' WHEN age_days = 7 THEN '7 Days'
            ELSE 'Alert' END, * FROM r WHERE age_days >= 1
"""


def _order_lines_sql() -> str:
    return f"""
WITH v AS (
  SELECT {duck.norm('product')} AS product, min(vendor) AS vendor FROM product_vendors
  WHERE {duck.norm('product')} <> '' GROUP BY 1
), o AS (
  SELECT {duck.read_date('date')} AS date, tab AS country, {duck.norm('delivery_agent')} AS courier,
         {duck.norm('status')} AS status, {duck.norm('product1')} AS p1,
         {duck.norm('product2')} AS p2, coalesce({duck.plain_decimal('qty')}, 0) AS q1,
         coalesce({duck.plain_decimal('qty2')}, 0) AS q2
  FROM order_list WHERE {_valid_orders_sql()}
), lines AS (
  SELECT date, country, courier, status, coalesce(v.vendor, '{UNKNOWN_VENDOR}') AS vendor,
         l.product, l.units
  FROM o LEFT JOIN v ON v.product = o.p1,
       LATERAL (SELECT p1 AS product, q1 AS units UNION ALL SELECT p2, q2) l
  WHERE l.product <> '' AND l.units > 0
)
"""


def _build_product_daily_sales_sql() -> str:
    return _order_lines_sql() + """
SELECT date, country, vendor, courier, product, CAST(sum(units) AS DECIMAL(18,2)) AS units
FROM lines GROUP BY date, country, vendor, courier, product
"""


def _build_product_sold_since_sql() -> str:
    return _order_lines_sql() + """
SELECT country, status, product, CAST(sum(units) AS DECIMAL(18,2)) AS units
FROM lines WHERE date >= DATE '2026-03-04' GROUP BY country, status, product
"""


def _build_repeat_customers_sql() -> str:
    return f"""
SELECT customer, CAST(count(DISTINCT em) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS rows,
       {duck.count_if("s IN ('DELIVERED', 'DELIVERED AND UNPAID')")} AS delivered,
       {duck.count_if("s = 'RTO'")} AS returned, list_sort(list_distinct(list(tab))) AS countries
FROM (SELECT {duck.phone_key('number1')} AS customer, {duck.norm('em_number')} AS em,
             {duck.norm('status')} AS s, tab FROM order_list WHERE {duck.norm('em_number')} <> '')
WHERE customer IS NOT NULL
GROUP BY customer HAVING count(DISTINCT em) >= 2
"""


def _build_fill_missing_country_sql() -> str:
    val = f"CASE WHEN country IS NULL OR {duck.trim('country')} = '' THEN NULL ELSE country END"
    return f"""
SELECT row_seq, workbook, tab,
       coalesce(v,
                last_value(v IGNORE NULLS) OVER (PARTITION BY workbook, tab ORDER BY row_seq
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                first_value(v IGNORE NULLS) OVER (PARTITION BY workbook, tab ORDER BY row_seq
                    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)) AS country_filled
FROM (SELECT row_seq, workbook, tab, {val} AS v FROM dispatch)
"""


def _build_conform_orders_sql() -> str:
    return f"""
SELECT row_seq, tab AS country, {duck.norm('agent')} AS agent, {duck.read_date('date')} AS date,
       {duck.read_date('dispatched_date')} AS dispatched_date,
       nullif({duck.norm('em_number')}, '') AS em_number,
       nullif({duck.trim('tracking_number')}, '') AS tracking_number,
       {duck.norm('status')} AS status, {duck.norm('delivery_agent')} AS courier,
       {duck.norm('product1')} AS product1, {duck.norm('product2')} AS product2,
       {duck.plain_decimal('qty')} AS qty, {duck.plain_decimal('qty2')} AS qty2,
       {duck.amount('total')} AS total_amount,
       {duck.norm('agent')} <> '' AND {duck.norm('em_number')} <> '' AND {duck.norm('product1')} <> ''
         AS valid
FROM order_list
"""


def _build_validated_manifests_sql() -> str:
    t = duck.trim("tracking_number")
    from souqline.functions.phones import STRICT_LOCAL_RULES
    rules = " ".join(f"WHEN tab = '{c}' AND regexp_full_match(d, '{p[1:-1]}') "
                     f"THEN regexp_extract(d, '{p}', 1)" for c, p in STRICT_LOCAL_RULES.items())
    return f"""
SELECT row_seq, country, em_number, local,
       CASE WHEN country = 'BAHRAIN' THEN local ELSE number1 END AS phone_out
FROM (SELECT row_seq, tab AS country, em_number, number1, CASE {rules} END AS local
      FROM (SELECT *, {duck.digits('number1')} AS d FROM order_list)
      WHERE tab IN ('UAE', 'QATAR', 'BAHRAIN') AND {duck.read_date('date')} IS NOT NULL
        AND ({t} IS NULL OR {t} = ''))
WHERE local IS NOT NULL
"""


DISPATCH_REGISTER_SQL = _build_dispatch_register_sql()
SHIPMENT_AGING_SQL = _build_shipment_aging_sql()
PRODUCT_DAILY_SALES_SQL = _build_product_daily_sales_sql()
PRODUCT_SOLD_SINCE_SQL = _build_product_sold_since_sql()
REPEAT_CUSTOMERS_SQL = _build_repeat_customers_sql()
FILL_MISSING_COUNTRY_SQL = _build_fill_missing_country_sql()
CONFORM_ORDERS_SQL = _build_conform_orders_sql()
VALIDATED_MANIFESTS_SQL = _build_validated_manifests_sql()


def _build_order_contact_numbers_sql() -> str:
    from souqline.functions.phones import LOCAL_RULES

    def indian(x):
        return f"coalesce({duck.digits(x)} LIKE '91%' AND length({duck.digits(x)}) >= 11, FALSE)"

    def local(x):
        d = duck.digits(x)
        rules = " ".join(f"WHEN tab = '{c}' AND regexp_full_match({d}, '{p[1:-1]}') "
                         f"THEN regexp_extract({d}, '{p}', 1)" for c, p in LOCAL_RULES.items())
        return (f"(CASE WHEN {x} IS NULL OR {duck.trim(x)} IN ('', 'nan', 'None') OR {d} = '' "
                f"THEN NULL ELSE (CASE {rules} ELSE {d} END) END)")

    return f"""
WITH s1 AS (
  SELECT row_seq, tab,
         CASE WHEN {indian('number1')} THEN number2 ELSE number1 END AS a,
         CASE WHEN {indian('number1')} THEN number1 ELSE number2 END AS b
  FROM order_list
), s2 AS (
  SELECT *, CASE WHEN {indian('a')} THEN b ELSE a END AS p,
            CASE WHEN {indian('a')} THEN a ELSE b END AS q FROM s1
)
SELECT row_seq, a AS number1_out, b AS number2_out,
       coalesce({local('p')}, {local('q')},
                CASE WHEN q IS NULL OR lower(q) IN ('nan', 'none', '') THEN '' ELSE {duck.trim('q')} END)
         AS contact
FROM s2
"""


ORDER_CONTACT_NUMBERS_SQL = _build_order_contact_numbers_sql()
