"""Star schema for BI: sales and dispatch facts, dimensions and headline KPIs.

Clean sales rows are lead rows with an order reference, date, agent and
status.  Every dimension is a distinct-then-number plan (partial aggregates
first, then a distributed global numbering), and every KPI is a global
aggregate whose inputs are reduced per key before any join, so no key's rows
are ever multiplied.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souqline.functions.dates import month_of, read_date
from souqline.functions.numbers import count_if, plain_decimal
from souqline.functions.phones import clean_phone
from souqline.functions.text import collapse_ws, is_blank, lower_collapse, trim_ws, upper_trim
from souqline.operators.joins import small_side
from souqline.operators.ordering import dense_ids_by_first_seen, dense_ids_by_value
from souqline.plans import duck
from souqline.plans.logistics import vendor_lookup
from souqline.sources.tables import Tables

# Fields a sales row must have, in the order they are reported when missing.
REQUIRED_FIELDS = ("ref_no", "date", "agent", "status")

# Status spellings folded into one canonical sales stage.
STAGE_SYNONYMS = {
    "whats app engage": "whatsapp engaged",
    "whatsapp engage": "whatsapp engaged",
    "whatsapp engaged": "whatsapp engaged",
    "missed lead": "cold",
    "lead": "new enquiry",
}
# Position of each stage in the sales funnel (anything else is 0).
FUNNEL_RANK = {"new enquiry": 1, "whatsapp engaged": 2, "warm": 3, "hot": 4,
               "super hot": 5, "won": 6}
# Probability that a lead in each stage is won (anything else is 0.05).
WIN_PROBABILITY = {"won": 1.0, "booking": 0.9, "super hot": 0.8, "hot": 0.5, "warm": 0.2,
                   "whatsapp engaged": 0.1, "cold": 0.0}
DEFAULT_PROBABILITY = 0.05
# Stages counted in the weighted open pipeline.
PIPELINE_STAGES = ("super hot", "hot", "warm", "whatsapp engaged")
# Customer-path labels of the sales fact.
SOURCE_LABELS = {"LEAD": "Lead", "MISSED LEAD": "Missed Lead", "NEW ENQUIRY": "New Enquiry"}
# Country spellings to canonical country, and AED conversion rates.
COUNTRY_NAMES = {"KSA": "Saudi Arabia", "SAUDI": "Saudi Arabia", "SAUDI ARABIA": "Saudi Arabia",
                 "UAE": "UAE", "OMAN": "Oman", "KUWAIT": "Kuwait", "BAHRAIN": "Bahrain",
                 "QATAR": "Qatar"}
AED_RATES = {"UAE": 1.000, "Saudi Arabia": 0.978, "Oman": 9.530, "Kuwait": 11.950,
             "Bahrain": 9.750, "Qatar": 1.010}
DEFAULT_COUNTRY = "UAE"


def _lookup(c: Column, mapping: dict, default: Column) -> Column:
    out = None
    for k, v in mapping.items():
        out = F.when(c == k, F.lit(v)) if out is None else out.when(c == k, F.lit(v))
    return out.otherwise(default)


def missing_fields(row_cols=REQUIRED_FIELDS) -> Column:
    return F.array_compact(F.array(*[F.when(is_blank(c), F.lit(c)) for c in row_cols]))


def clean_sales(leads: DataFrame) -> DataFrame:
    """Lead rows with an order reference, date, agent and status (blank means missing)."""
    cond = None
    for c in REQUIRED_FIELDS:
        ok = ~is_blank(c)
        cond = ok if cond is None else cond & ok
    return leads.filter(cond)


def quarantine_rows(leads: DataFrame) -> DataFrame:
    """Lead rows missing a required field, with the list of the missing ones."""
    return (leads.select("row_seq", missing_fields().alias("missing"))
                 .filter(F.size("missing") > 0))


def sales_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Lead rows quarantined for a missing reference, date, agent or status."""
    return quarantine_rows(Tables(spark, root).leads)


def write_error_log(spark: SparkSession, root: str, out: str) -> None:
    """Write the quarantined rows with all their columns to an error log."""
    leads = Tables(spark, root).leads
    (leads.withColumn("missing", missing_fields()).filter(F.size("missing") > 0)
          .write.mode("overwrite").parquet(out))


def stage_of(status: Column) -> Column:
    s = lower_collapse(status)
    return _lookup(s, STAGE_SYNONYMS, s)


def scored_sales(leads: DataFrame) -> DataFrame:
    """Clean sales rows with stage, funnel rank, win probability, source and flags."""
    path = upper_trim("customer_path")
    rows = clean_sales(leads).withColumn("stage", stage_of(F.col("status")))
    stage = F.col("stage")
    return rows.select(
        "*",
        _lookup(stage, FUNNEL_RANK, F.lit(0)).cast("int").alias("funnel_rank"),
        _lookup(stage, WIN_PROBABILITY, F.lit(DEFAULT_PROBABILITY)).cast("double")
         .alias("probability"),
        _lookup(path, SOURCE_LABELS, F.col("customer_path")).alias("source"),
        F.when((stage == "won") & (path == "MISSED LEAD"), 1).otherwise(0).alias("conflict"),
        F.when(stage == "cold", 1).otherwise(0).alias("leakage"))


def lead_stage_scores(spark: SparkSession, root: str) -> DataFrame:
    """Canonical sales stage of each clean sales row with rank, probability and flags."""
    return scored_sales(Tables(spark, root).leads).select(
        "row_seq", "stage", "funnel_rank", "probability", "source", "conflict", "leakage")


def priced_sales(leads: DataFrame) -> DataFrame:
    """Scored sales rows with the value in AED, null where none can be read."""
    country = _lookup(upper_trim("country"), COUNTRY_NAMES, F.lit(DEFAULT_COUNTRY))
    country = F.when(F.col("country").isNull(), F.lit(DEFAULT_COUNTRY)).otherwise(country)
    return (scored_sales(leads).withColumn("country_c", country)
            .withColumn("value_num", plain_decimal("value"))
            .withColumn("value_aed", F.col("value_num").cast("double")
                        * _lookup(F.col("country_c"), AED_RATES, F.lit(1.0))))


def valued_sales(leads: DataFrame) -> DataFrame:
    """Scored sales rows with the value in AED, imputed from the mean won value when missing.

    The mean is one scalar aggregate over the clean rows; it is read once and
    applied as a literal, so no row is joined to it.
    """
    rows = priced_sales(leads)
    mean_won = (rows.filter(F.col("stage") == "won")
                    .agg(F.avg("value_aed").alias("m")).first()["m"])
    mean_won = float(mean_won) if mean_won is not None else 0.0
    return (rows.withColumn("is_estimated", F.col("value_aed").isNull().cast("int"))
                .withColumn("value_filled", F.coalesce(F.col("value_aed"), F.lit(mean_won))))


def won_value_imputation(spark: SparkSession, root: str) -> DataFrame:
    """AED value of each clean sales row, missing values filled with the mean won value."""
    return valued_sales(Tables(spark, root).leads).select(
        "row_seq", "country_c", "value_num", "value_aed", "is_estimated", "value_filled")


def status_counts_table(leads: DataFrame) -> DataFrame:
    return (scored_sales(leads).groupBy("stage").agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.col("rows").desc(), F.col("stage")))


def status_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of each canonical sales stage among clean sales rows, largest first."""
    return status_counts_table(Tables(spark, root).leads)


def forecast_table(leads: DataFrame) -> DataFrame:
    rows = (valued_sales(leads)
            .withColumn("_date", read_date("date"))
            .filter(F.col("_date").isNotNull())
            .select(month_of("_date").alias("month"),
                    F.upper(collapse_ws("agent")).alias("agent"), "stage", "probability",
                    "value_filled"))
    stage, v = F.col("stage"), F.col("value_filled")
    return rows.groupBy("month", "agent").agg(
        F.count(F.lit(1)).alias("leads"), count_if(stage == "won").alias("won"),
        F.coalesce(F.sum(F.when(stage == "won", v)), F.lit(0.0)).alias("won_revenue"),
        F.coalesce(F.sum(F.when(stage.isin(*PIPELINE_STAGES), v * F.col("probability"))),
                   F.lit(0.0)).alias("weighted_forecast"),
        F.coalesce(F.sum(F.when(stage == "cold", v)), F.lit(0.0)).alias("leakage"))


def sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Monthly won revenue, weighted open forecast and leaked value in AED per agent."""
    return forecast_table(Tables(spark, root).leads)


def reference_key(c) -> Column:
    """Order reference as compared across lead tabs and dispatch: trimmed, upper-cased."""
    return upper_trim(c)


def won_not_dispatched_rows(leads: DataFrame, dispatch: DataFrame) -> DataFrame:
    won = (scored_sales(leads).filter(F.col("stage") == "won")
           .select("row_seq", reference_key("ref_no").alias("ref"),
                   upper_trim("agent").alias("agent"), read_date("date").alias("date"), "value"))
    shipped = (dispatch.select(reference_key("em_number").alias("ref"))
                       .filter(F.col("ref").isNotNull()).distinct())
    return won.join(shipped, "ref", "left_anti").select("row_seq", "ref", "agent", "date", "value")


def won_not_dispatched(spark: SparkSession, root: str) -> DataFrame:
    """Won sales whose order reference never reached the dispatch register."""
    t = Tables(spark, root)
    return won_not_dispatched_rows(t.leads, t.dispatch)


# ---------------------------------------------------------------------------
# Dispatch fact
# ---------------------------------------------------------------------------

def dispatch_facts(dispatch: DataFrame) -> DataFrame:
    """Typed dispatch fact: parsed dates, delivery flags and transit durations."""
    status = F.coalesce(upper_trim("status"), F.lit(""))
    rows = dispatch.select(
        "row_seq", trim_ws("em_number").alias("em_number"),
        read_date("date").alias("dispatch_date"),
        read_date("delivered_cancelled_date_rto").alias("delivered_cancelled_rto_date"),
        read_date("del_unpaid_date").alias("del_unpaid_date"),
        read_date("dateshipment_date").alias("dateshipment_date"),
        read_date("followup_assigned_date").alias("followup_assigned_date"),
        status.alias("delivery_status"))
    s = F.col("delivery_status")
    return rows.select(
        "*",
        s.contains("RTO").cast("int").alias("rto_flag"),
        s.contains("DELIVERED").cast("int").alias("is_delivered"),
        s.contains("UNPAID").cast("int").alias("is_cod_unpaid"),
        s.contains("SALE CLOSED").cast("int").alias("is_sales_closed"),
        F.datediff("delivered_cancelled_rto_date", "dispatch_date").alias("days_in_transit"),
        F.datediff("del_unpaid_date", "delivered_cancelled_rto_date")
         .alias("days_delivered_to_closed"))


def fact_dispatch(spark: SparkSession, root: str) -> DataFrame:
    """Typed dispatch fact with delivery flags and durations, one row per dispatch row."""
    return dispatch_facts(Tables(spark, root).dispatch)


def delivery_days_quantiles(dispatch: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate transit-day quantiles per courier (one pass, one aggregate)."""
    transit = F.datediff(read_date("delivered_cancelled_date_rto"), read_date("date"))
    facts = (dispatch.select(F.upper(collapse_ws(F.coalesce("delivery_agents", F.lit(""))))
                             .alias("courier"), transit.alias("days_in_transit"))
                     .filter(F.col("days_in_transit").isNotNull()))
    return facts.groupBy("courier").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("days_in_transit", 0.5, accuracy).cast("int").alias("p50_days"),
        F.percentile_approx("days_in_transit", 0.9, accuracy).cast("int").alias("p90_days"))


def approx_delivery_days_median(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of transit days per courier."""
    return delivery_days_quantiles(Tables(spark, root).dispatch)


# ---------------------------------------------------------------------------
# Sales fact and KPIs
# ---------------------------------------------------------------------------

def sales_facts(leads: DataFrame, dispatch: DataFrame) -> DataFrame:
    """Sales fact: valued, scored clean rows with a usable phone, joined to dispatch facts.

    The join is on the trimmed, upper-cased order reference; blank references
    never match.  One row per sale: of a reference dispatched several times it
    takes the latest row, and ``dispatches`` says how many there were.
    """
    sales = (valued_sales(leads)
             .withColumn("phone_clean", clean_phone("phone_1"))
             .filter(F.col("phone_clean").isNotNull())
             .select("row_seq", reference_key("ref_no").alias("ref"),
                     read_date("date").alias("sale_date"),
                     F.upper(collapse_ws("agent")).alias("agent"),
                     F.col("phone_1").alias("raw_phone"), "phone_clean",
                     F.col("status").alias("raw_status"), "stage", "funnel_rank", "probability",
                     "source", "country_c", "value_num", "value_aed", "is_estimated",
                     "value_filled",
                     (F.col("value_filled") * F.col("probability")).alias("weighted_value"),
                     "conflict", "leakage"))
    facts = (dispatch_facts(dispatch)
             .select(F.upper(F.col("em_number")).alias("ref"),
                     F.col("row_seq").alias("dispatch_row_seq"), "dispatch_date",
                     "delivery_status", "rto_flag", "is_delivered", "is_cod_unpaid",
                     "is_sales_closed", "days_in_transit", "days_delivered_to_closed")
             .filter(F.col("ref").isNotNull() & (F.col("ref") != "")))
    latest = ["dispatch_date", "dispatch_row_seq", *[c for c in facts.columns if c not in ("ref", "dispatch_date", "dispatch_row_seq")]]
    facts = (facts.groupBy("ref").agg(F.max(F.struct(*latest)).alias("_latest"), F.count(F.lit(1)).alias("dispatches"))
             .select("ref", *[F.col(f"_latest.{c}") for c in facts.columns if c != "ref"], "dispatches"))
    return (sales.join(facts, "ref", "left").withColumn("dispatches", F.coalesce("dispatches", F.lit(0).cast("long")))
                 .withColumn("days_to_ship", F.datediff("dispatch_date", "sale_date")))


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales fact of clean leads with phones, stage, AED value, forecast and dispatch outcome."""
    t = Tables(spark, root)
    return sales_facts(t.leads, t.dispatch)


def kpi_table(leads: DataFrame, dispatch: DataFrame) -> DataFrame:
    """One row of headline figures, from one read of each table.

    Both tables are first added up by reference, so a reference repeated many
    times on both sides never multiplies rows: the mean days to ship over all
    its (sale, dispatch) pairs follows from counts and sums of dates.  Missing
    values count as the mean won value, which the same totals give.
    """
    epoch = F.lit("1970-01-01").cast("date")
    stage, value, missing = F.col("stage"), F.col("value_aed"), F.col("value_aed").isNull()
    weight = {"won": F.when(stage == "won", 1.0), "pipeline": F.when(stage.isin(*PIPELINE_STAGES), F.col("probability")),
              "cold": F.when(stage == "cold", 1.0)}
    day = F.datediff(read_date("date"), epoch)
    reference = reference_key("ref_no")
    sales = priced_sales(leads).groupBy(F.when(reference != "", reference).alias("ref")).agg(
        # As decimals, so that the sums don't depend on the order of the rows.
        *[F.sum((w * value).cast("decimal(28,9)")).alias(f"{name}_value") for name, w in weight.items()],
        *[F.sum(F.when(missing, w)).alias(f"{name}_missing") for name, w in weight.items()],
        count_if((stage == "won") & ~missing).alias("won_priced"), count_if(F.col("conflict") == 1).alias("conflicts"),
        F.count(day).alias("sales"), F.sum(day).alias("sale_days"))

    day = F.datediff("dispatch_date", epoch)
    durations = ("days_in_transit", "days_delivered_to_closed")
    reference = F.upper("em_number")
    shipped = dispatch_facts(dispatch).groupBy(F.when(reference != "", reference).alias("ref")).agg(
        count_if(F.col("rto_flag") == 1).alias("rto_orders"), count_if(F.col("is_cod_unpaid") == 1).alias("unpaid_orders"),
        *[f(d).alias(f"{d}_{name}") for d in durations for name, f in (("sum", F.sum), ("n", F.count))],
        F.count(day).alias("ships"), F.sum(day).alias("ship_days"))

    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    totals = sales.join(shipped, "ref", "full").agg(
        *[total(f"{name}_{kind}").cast("double").alias(f"{name}_{kind}") for name in weight for kind in ("value", "missing")],
        *[total(c).cast("long").alias(c) for c in ("won_priced", "conflicts", "rto_orders", "unpaid_orders")],
        *[F.sum(f"{d}_{kind}").alias(f"{d}_{kind}") for d in durations for kind in ("sum", "n")],
        F.sum(F.col("sales") * F.col("ship_days") - F.col("ships") * F.col("sale_days")).alias("apart"),
        F.sum(F.col("sales") * F.col("ships")).alias("pairs"))
    mean_won = F.when(F.col("won_priced") > 0, F.col("won_value") / F.col("won_priced")).otherwise(0.0)
    filled = lambda name: F.col(f"{name}_value") + F.col(f"{name}_missing") * mean_won
    mean = lambda above, below: F.when(F.col(below) > 0, F.col(above) / F.col(below)).cast("double")
    return totals.select(
        filled("won").alias("won_revenue"), filled("pipeline").alias("weighted_forecast"), filled("cold").alias("leakage"),
        "conflicts", "rto_orders", "unpaid_orders", *[mean(f"{d}_sum", f"{d}_n").alias(f"avg_{d}") for d in durations],
        mean("apart", "pairs").alias("avg_days_to_ship"))


def executive_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline KPIs: won revenue, weighted pipeline, leakage, conflicts, returns and durations."""
    t = Tables(spark, root)
    return kpi_table(t.leads, t.dispatch)


# ---------------------------------------------------------------------------
# Phone quality
# ---------------------------------------------------------------------------

def _phone_summary(samples: int):
    """Per task: how many phones of each kind, and the first examples of each by row_seq."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, kept = {}, None
        for batch in batches:
            for kind in pc.value_counts(batch.column("kind")).to_pylist():
                counts[kind["values"]] = counts.get(kind["values"], 0) + kind["counts"]
            rows = pa.Table.from_batches([batch.filter(pc.not_equal(batch.column("example"), ""))])
            rows = (pa.concat_tables([kept, rows]) if kept else rows).sort_by("row_seq")
            kept = pa.concat_tables([rows.filter(pc.field("example") == name).slice(0, samples) for name in ("rescued", "cleared")])
        if kept:
            yield pa.RecordBatch.from_pylist([{"kinds": list(counts.items()), "examples": kept.select(["example", "row_seq", "phone_1"]).to_pylist()}], schema=pa.schema([
                ("kinds", pa.map_(pa.string(), pa.int64())),
                ("examples", pa.list_(pa.struct([("example", pa.string()), ("row_seq", pa.int64()), ("phone_1", pa.string())])))]))
    return summarise


def phone_quality_table(leads: DataFrame, samples: int = 10) -> DataFrame:
    """Counts of valid, unusable and blank first phones of clean rows, with examples.

    The table is read once: every task sends its counts and its first examples only.
    """
    raw, clean = F.col("phone_1"), F.col("_clean")
    # The text "nan" is what an empty cell becomes once a sheet is exported as
    # text, so it counts as blank; valid + unusable + blank is every clean row.
    blank = raw.isNull() | (trim_ws(raw) == "") | (F.lower(trim_ws(raw)) == "nan")
    kind = F.when(clean.isNotNull(), "valid").when(blank, "blank").otherwise("unusable")
    example = F.when(clean.isNotNull() & raw.rlike("[A-Za-z]"), "rescued").when(clean.isNull() & ~blank, "cleared").otherwise("")
    parts = (clean_sales(leads).select("row_seq", "phone_1", clean_phone("phone_1").alias("_clean"))
             .select("row_seq", "phone_1", kind.alias("kind"), example.alias("example"))
             .mapInArrow(_phone_summary(samples), "kinds map<string,long>, examples array<struct<example:string,row_seq:long,phone_1:string>>"))
    found = parts.agg(*[F.coalesce(F.sum(F.col("kinds")[name]), F.lit(0)).alias(name) for name in ("valid", "unusable", "blank")],
                      F.sort_array(F.flatten(F.collect_list("examples"))).alias("_examples"))
    first = lambda name: F.transform(F.slice(F.filter("_examples", lambda e: e["example"] == name), 1, samples), lambda e: e["phone_1"])
    return found.select("valid", "unusable", "blank", first("rescued").alias("rescued"), first("cleared").alias("cleared"))


def phone_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of the first phone of clean sales rows, with rescued and cleared examples."""
    return phone_quality_table(Tables(spark, root).leads)


# ---------------------------------------------------------------------------
# Dimensions
# ---------------------------------------------------------------------------

def agent_dimension(leads: DataFrame, roster: DataFrame) -> DataFrame:
    rows = clean_sales(leads).select("row_seq", F.upper(collapse_ws("agent")).alias("agent_name"))
    ids = dense_ids_by_first_seen(rows, "agent_name", "row_seq", "agent_id")
    details = small_side(roster.select(
        F.col("agent").alias("agent_name"), "resign_date", "bdm_name", "team",
        F.col("monthly_salary").cast("string").alias("monthly_salary"),
        F.col("joining_date").cast("string").alias("joining_date")))
    return (ids.join(details, "agent_name", "left")
               .select("agent_name", "agent_id",
                       F.when(F.col("resign_date").isNotNull(), F.lit("Resigned"))
                        .otherwise(F.lit("Active")).alias("employment_status"),
                       "resign_date", "bdm_name", "team", "monthly_salary", "joining_date"))


def dim_agent(spark: SparkSession, root: str) -> DataFrame:
    """Agent dimension with IDs by first appearance, employment status and roster details."""
    t = Tables(spark, root)
    return agent_dimension(t.leads, t.agent_roster)


def product_dimension(leads: DataFrame, dispatch: DataFrame, vendors: DataFrame) -> DataFrame:
    def products(df: DataFrame) -> DataFrame:
        return df.select(F.explode(F.array(
            F.upper(collapse_ws("product_1")), F.upper(collapse_ws("product_2")))).alias("product"))

    names = (products(clean_sales(leads)).unionByName(products(dispatch))
             .filter(F.col("product").isNotNull() & (F.col("product") != "")))
    ids = dense_ids_by_value(names, "product", "product_id")
    return (ids.join(small_side(vendor_lookup(vendors)), "product", "left")
               .select("product", "product_id", "vendor"))


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension over both product columns of sales and dispatch, numbered by name."""
    t = Tables(spark, root)
    return product_dimension(t.leads, t.dispatch, t.product_vendors)


def courier_dimension(dispatch: DataFrame) -> DataFrame:
    rows = (dispatch.select("row_seq", F.col("delivery_agents").alias("courier_name"))
                    .filter(F.col("courier_name").isNotNull()))
    return dense_ids_by_first_seen(rows, "courier_name", "row_seq", "courier_id")


def dim_courier(spark: SparkSession, root: str) -> DataFrame:
    """Courier dimension: distinct courier names as typed, numbered by first appearance."""
    return courier_dimension(Tables(spark, root).dispatch)


def write_star_schema(spark: SparkSession, root: str, out: str) -> None:
    """Write the sales and dispatch facts and the four dimensions as Parquet tables."""
    import os
    from souqline.plans.calendar import dim_date
    tables = {
        "fact_sales": fact_sales(spark, root), "fact_dispatch": fact_dispatch(spark, root),
        "dim_agent": dim_agent(spark, root), "dim_product": dim_product(spark, root),
        "dim_courier": dim_courier(spark, root), "dim_date": dim_date(spark, root),
    }
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(out, name))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating the results of the jobs above
# ---------------------------------------------------------------------------

def _blank_sql(c: str) -> str:
    return f"({c} IS NULL OR {duck.trim(c)} = '')"


def _build_sales_quarantine_sql() -> str:
    items = ", ".join(f"CASE WHEN {_blank_sql(c)} THEN '{c}' END" for c in REQUIRED_FIELDS)
    return f"""
SELECT row_seq, missing FROM (
  SELECT row_seq, list_filter([{items}], lambda x: x IS NOT NULL) AS missing FROM leads)
WHERE len(missing) > 0
"""


def _build_fact_dispatch_sql() -> str:
    s = f"coalesce(upper({duck.trim('status')}), '')"
    return f"""
SELECT row_seq, em_number, dispatch_date, delivered_cancelled_rto_date, del_unpaid_date,
       dateshipment_date, followup_assigned_date, delivery_status,
       CAST(delivery_status LIKE '%RTO%' AS INTEGER) AS rto_flag,
       CAST(delivery_status LIKE '%DELIVERED%' AS INTEGER) AS is_delivered,
       CAST(delivery_status LIKE '%UNPAID%' AS INTEGER) AS is_cod_unpaid,
       CAST(delivery_status LIKE '%SALE CLOSED%' AS INTEGER) AS is_sales_closed,
       CAST(delivered_cancelled_rto_date - dispatch_date AS INTEGER) AS days_in_transit,
       CAST(del_unpaid_date - delivered_cancelled_rto_date AS INTEGER) AS days_delivered_to_closed
FROM (SELECT row_seq, {duck.trim('em_number')} AS em_number,
             {duck.read_date('date')} AS dispatch_date,
             {duck.read_date('delivered_cancelled_date_rto')} AS delivered_cancelled_rto_date,
             {duck.read_date('del_unpaid_date')} AS del_unpaid_date,
             {duck.read_date('dateshipment_date')} AS dateshipment_date,
             {duck.read_date('followup_assigned_date')} AS followup_assigned_date,
             {s} AS delivery_status
      FROM dispatch)
"""


def _stage_sql() -> str:
    s = f"lower({duck.trim(f'regexp_replace(status, {chr(39)}{duck.WS}+{chr(39)}, {chr(39)} {chr(39)}, {chr(39)}g{chr(39)})')})"
    cases = " ".join(f"WHEN {s} = '{k}' THEN '{v}'" for k, v in STAGE_SYNONYMS.items())
    return f"(CASE {cases} ELSE {s} END)"


def _clean_sql() -> str:
    return " AND ".join(f"NOT {_blank_sql(c)}" for c in REQUIRED_FIELDS)


def _build_status_value_counts_sql() -> str:
    return f"""
SELECT stage, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT {_stage_sql()} AS stage FROM leads WHERE {_clean_sql()})
GROUP BY stage
"""


def _build_dim_courier_sql() -> str:
    return """
SELECT courier_name, CAST(row_number() OVER (ORDER BY first_seen, courier_name) AS BIGINT) AS courier_id
FROM (SELECT delivery_agents AS courier_name, min(row_seq) AS first_seen
      FROM dispatch WHERE delivery_agents IS NOT NULL GROUP BY delivery_agents)
"""


def _build_won_not_dispatched_sql() -> str:
    return f"""
SELECT row_seq, upper({duck.trim('ref_no')}) AS ref, upper({duck.trim('agent')}) AS agent,
       {duck.read_date('date')} AS date, value
FROM leads
WHERE {_clean_sql()} AND {_stage_sql()} = 'won'
  AND upper({duck.trim('ref_no')}) NOT IN (
      SELECT upper({duck.trim('em_number')}) FROM dispatch WHERE em_number IS NOT NULL)
"""


SALES_QUARANTINE_SQL = _build_sales_quarantine_sql()
FACT_DISPATCH_SQL = _build_fact_dispatch_sql()
STATUS_VALUE_COUNTS_SQL = _build_status_value_counts_sql()
DIM_COURIER_SQL = _build_dim_courier_sql()
WON_NOT_DISPATCHED_SQL = _build_won_not_dispatched_sql()


def _case_sql(expr: str, mapping: dict, default: str) -> str:
    whens = " ".join(f"WHEN {expr} = {k!r} THEN {v!r}" for k, v in mapping.items())
    return f"(CASE {whens} ELSE {default} END)"


def _scored_sql() -> str:
    path = f"upper({duck.trim('customer_path')})"
    country = _case_sql(f"upper({duck.trim('country')})", COUNTRY_NAMES, f"'{DEFAULT_COUNTRY}'")
    return f"""
SELECT *, {_case_sql('stage', FUNNEL_RANK, '0')} AS funnel_rank,
       CAST({_case_sql('stage', WIN_PROBABILITY, str(DEFAULT_PROBABILITY))} AS DOUBLE) AS probability,
       CAST(CASE WHEN stage = 'won' AND path = 'MISSED LEAD' THEN 1 ELSE 0 END AS INTEGER) AS conflict,
       CAST(CASE WHEN stage = 'cold' THEN 1 ELSE 0 END AS INTEGER) AS leakage,
       CAST(value_num AS DOUBLE) * {_case_sql('country_c', AED_RATES, '1.0')} AS value_aed
FROM (SELECT row_seq, ref_no, date, agent, customer_path, {path} AS path, value, phone_1, status,
             {_stage_sql()} AS stage,
             {_case_sql(path, SOURCE_LABELS, 'customer_path')} AS source,
             CASE WHEN country IS NULL THEN '{DEFAULT_COUNTRY}' ELSE {country} END AS country_c,
             {duck.plain_decimal('value')} AS value_num
      FROM leads WHERE {_clean_sql()})
"""


def _valued_sql() -> str:
    return f"""
WITH s AS ({_scored_sql()}),
m AS (SELECT coalesce(favg(value_aed) FILTER (WHERE stage = 'won'), 0) AS mean_won FROM s),
v AS (SELECT s.*, CAST(value_aed IS NULL AS INTEGER) AS is_estimated,
             coalesce(value_aed, m.mean_won) AS value_filled FROM s, m)
"""


def _build_lead_stage_scores_sql() -> str:
    return f"""
SELECT row_seq, stage, CAST(funnel_rank AS INTEGER) AS funnel_rank, probability, source, conflict, leakage
FROM ({_scored_sql()})
"""


def _build_won_value_imputation_sql() -> str:
    return _valued_sql() + """
SELECT row_seq, country_c, value_num, value_aed, is_estimated, value_filled FROM v
"""


def _build_sales_forecast_sql() -> str:
    pipeline = duck.in_list(PIPELINE_STAGES)
    return _valued_sql() + f"""
SELECT strftime(d, '%Y-%m') AS month, agent_c AS agent, CAST(count(*) AS BIGINT) AS leads,
       {duck.count_if("stage = 'won'")} AS won,
       coalesce(sum(value_filled) FILTER (WHERE stage = 'won'), 0.0) AS won_revenue,
       coalesce(sum(value_filled * probability) FILTER (WHERE stage IN {pipeline}), 0.0)
         AS weighted_forecast,
       coalesce(sum(value_filled) FILTER (WHERE stage = 'cold'), 0.0) AS leakage
FROM (SELECT *, {duck.read_date('date')} AS d,
             upper({duck.trim(f"regexp_replace(agent, '{duck.WS}+', ' ', 'g')")}) AS agent_c FROM v)
WHERE d IS NOT NULL
GROUP BY 1, 2
"""


def _build_dim_agent_sql() -> str:
    name = f"upper({duck.trim(f'regexp_replace(agent, {chr(39)}{duck.WS}+{chr(39)}, {chr(39)} {chr(39)}, {chr(39)}g{chr(39)})')})"
    return f"""
SELECT a.agent_name, CAST(row_number() OVER (ORDER BY first_seen, a.agent_name) AS BIGINT) AS agent_id,
       CASE WHEN r.resign_date IS NOT NULL THEN 'Resigned' ELSE 'Active' END AS employment_status,
       r.resign_date, r.bdm_name, r.team, CAST(r.monthly_salary AS VARCHAR) AS monthly_salary,
       CAST(r.joining_date AS VARCHAR) AS joining_date
FROM (SELECT {name} AS agent_name, min(row_seq) AS first_seen FROM leads WHERE {_clean_sql()}
      GROUP BY 1) a
LEFT JOIN agent_roster r ON r.agent = a.agent_name
"""


def _build_dim_product_sql() -> str:

    def n(c):
        return f"upper({duck.trim(f'regexp_replace({c}, {chr(39)}{duck.WS}+{chr(39)}, {chr(39)} {chr(39)}, {chr(39)}g{chr(39)})')})"

    return f"""
WITH p AS (
  SELECT {n('product_1')} AS product FROM leads WHERE {_clean_sql()}
  UNION SELECT {n('product_2')} FROM leads WHERE {_clean_sql()}
  UNION SELECT {n('product_1')} FROM dispatch UNION SELECT {n('product_2')} FROM dispatch
), v AS (
  SELECT {n('product')} AS product, min(vendor) AS vendor FROM product_vendors GROUP BY 1
)
SELECT p.product, CAST(row_number() OVER (ORDER BY p.product) AS BIGINT) AS product_id,
       v.vendor
FROM p LEFT JOIN v USING (product) WHERE p.product IS NOT NULL AND p.product <> ''
"""


def _build_executive_kpis_sql() -> str:
    pipeline = duck.in_list(PIPELINE_STAGES)
    return _valued_sql() + f""",
f AS ({FACT_DISPATCH_SQL}),
pairs AS (
  SELECT f.dispatch_date - {duck.read_date('v.date')} AS d
  FROM v JOIN f ON upper({duck.trim('v.ref_no')}) = upper(f.em_number)
  WHERE upper(f.em_number) <> ''
)
SELECT coalesce((SELECT fsum(value_filled) FROM v WHERE stage = 'won'), 0.0) AS won_revenue,
       coalesce((SELECT fsum(value_filled * probability) FROM v WHERE stage IN {pipeline}), 0.0)
         AS weighted_forecast,
       coalesce((SELECT fsum(value_filled) FROM v WHERE stage = 'cold'), 0.0) AS leakage,
       (SELECT CAST(count(*) AS BIGINT) FROM v WHERE conflict = 1) AS conflicts,
       (SELECT CAST(count(*) AS BIGINT) FROM f WHERE rto_flag = 1) AS rto_orders,
       (SELECT CAST(count(*) AS BIGINT) FROM f WHERE is_cod_unpaid = 1) AS unpaid_orders,
       (SELECT avg(days_in_transit) FROM f) AS avg_days_in_transit,
       (SELECT avg(days_delivered_to_closed) FROM f) AS avg_days_delivered_to_closed,
       (SELECT CAST(avg(d) AS DOUBLE) FROM pairs) AS avg_days_to_ship
"""


LEAD_STAGE_SCORES_SQL = _build_lead_stage_scores_sql()
WON_VALUE_IMPUTATION_SQL = _build_won_value_imputation_sql()
SALES_FORECAST_SQL = _build_sales_forecast_sql()
DIM_AGENT_SQL = _build_dim_agent_sql()
DIM_PRODUCT_SQL = _build_dim_product_sql()
EXECUTIVE_KPIS_SQL = _build_executive_kpis_sql()


def _build_phone_quality_sql() -> str:
    raw = "phone_1"
    blank = f"({raw} IS NULL OR {duck.trim(raw)} = '' OR lower({duck.trim(raw)}) = 'nan')"
    return f"""
WITH r AS (SELECT row_seq, phone_1, {duck.clean_phone('phone_1')} AS c FROM leads WHERE {_clean_sql()})
SELECT {duck.count_if('c IS NOT NULL')} AS valid,
       {duck.count_if(f'c IS NULL AND NOT {blank}')} AS unusable,
       {duck.count_if(blank)} AS blank,
       coalesce(list_slice(list(phone_1 ORDER BY row_seq)
                           FILTER (WHERE c IS NOT NULL AND regexp_matches(phone_1, '[A-Za-z]')), 1, 10),
                []) AS rescued,
       coalesce(list_slice(list(phone_1 ORDER BY row_seq) FILTER (WHERE c IS NULL AND NOT {blank}),
                           1, 10), []) AS cleared
FROM r
"""


PHONE_QUALITY_SQL = _build_phone_quality_sql()


def _build_fact_sales_sql() -> str:
    agent = f"upper({duck.trim(f'regexp_replace(agent, {chr(39)}{duck.WS}+{chr(39)}, {chr(39)} {chr(39)}, {chr(39)}g{chr(39)})')})"
    return _valued_sql() + f""",
f AS (SELECT *, count(*) OVER (PARTITION BY upper(em_number)) AS dispatches,
             row_number() OVER (PARTITION BY upper(em_number)
                                ORDER BY dispatch_date DESC NULLS LAST, row_seq DESC) AS newest
      FROM ({FACT_DISPATCH_SQL})),
sales AS (
  SELECT upper({duck.trim('ref_no')}) AS ref, row_seq, {duck.read_date('date')} AS sale_date,
         {agent} AS agent, phone_1 AS raw_phone, {duck.clean_phone('phone_1')} AS phone_clean,
         status AS raw_status, stage, funnel_rank, probability, source, country_c, value_num,
         value_aed, is_estimated, value_filled, value_filled * probability AS weighted_value,
         conflict, leakage
  FROM v
)
SELECT sales.*, f.row_seq AS dispatch_row_seq, f.dispatch_date, f.delivery_status, f.rto_flag,
       f.is_delivered, f.is_cod_unpaid, f.is_sales_closed, f.days_in_transit,
       f.days_delivered_to_closed, coalesce(f.dispatches, 0) AS dispatches,
       CAST(f.dispatch_date - sales.sale_date AS INTEGER) AS days_to_ship
FROM sales LEFT JOIN f ON upper(f.em_number) = sales.ref AND upper(f.em_number) <> '' AND f.newest = 1
WHERE sales.phone_clean IS NOT NULL
"""


FACT_SALES_SQL = _build_fact_sales_sql()
