"""Courier tracking: requests, flattened answers, current status and reconciliation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souqline.functions.dates import as_date, wall_clock_literal
from souqline.functions.text import norm, trim_ws
from souqline.operators.ordering import first_per_key
from souqline.operators.tracking import (flatten_array_payloads, flatten_object_payloads,
                                         numbers_in, page_fields, shipment_number,
                                         split_shipment_blocks, text_about)
from souqline.plans import duck
from souqline.plans.common import DEFAULT_DAY
from souqline.plans.logistics import delivered_status
from souqline.sources.tables import Tables

WAYBILL_FIELDS = ("waybill", "date", "description", "name", "phone", "courier")
# Status texts of answers that tell nothing about the shipment.
NO_STATUS = ("error", "n/a", "not_found")
# Days without a change after which an open shipment counts as stalled.
STALLED_DAYS = 7


def cell(i: int):
    """Cell ``i`` (1-based) of a ragged request row, trimmed; '' when the row is shorter."""
    return F.coalesce(trim_ws(F.try_element_at("cells", F.lit(i))), F.lit(""))


def landed_waybills(waybills: DataFrame, courier: str | None = None) -> DataFrame:
    """Ragged request rows padded to six cells; blank waybills dropped; optionally one courier."""
    rows = waybills.select("batch_id", "row_seq",
                           *[cell(i + 1).alias(name) for i, name in enumerate(WAYBILL_FIELDS)])
    rows = rows.filter(F.col("waybill") != "")
    if courier:
        rows = rows.filter(F.lower("courier") == courier.lower())
    return rows


def land_waybills(spark: SparkSession, root: str, courier: str | None = None) -> DataFrame:
    """Typed waybill requests, short rows padded and blank waybills dropped."""
    return landed_waybills(Tables(spark, root).waybills, courier)


def raw_cell(i: int):
    """Cell ``i`` (1-based) as given; '' when the row is shorter or the cell is null."""
    return F.coalesce(F.try_element_at("cells", F.lit(i)), F.lit(""))


def first_requests(waybills: DataFrame) -> DataFrame:
    """Per batch and waybill, the request row with the smallest row_seq (cells as given)."""
    rows = (waybills.select("batch_id", "row_seq", cell(1).alias("waybill"),
                            raw_cell(2).alias("date"), raw_cell(4).alias("name"),
                            raw_cell(5).alias("phone"))
                    .filter(F.col("waybill") != ""))
    return first_per_key(rows, ["batch_id", "waybill"], "row_seq", ["date", "name", "phone"])


def json_tracking_rows(payloads: DataFrame, waybills: DataFrame) -> DataFrame:
    """JSON-object answers flattened and joined to the date, name and phone of their request."""
    answers = flatten_object_payloads(payloads)
    requests = first_requests(waybills).select(
        "batch_id", F.col("waybill").alias("awb"), F.col("date").alias("_date"),
        F.col("name").alias("_name"), F.col("phone").alias("_phone"))
    return (answers.join(requests, ["batch_id", "awb"], "left")
                   .select("batch_id", "polled_at", "awb", "reference", "status", "date_api",
                           "time", "comment",
                           F.coalesce("_date", F.lit("")).alias("date"),
                           F.coalesce("_name", F.lit("")).alias("name"),
                           F.coalesce("_phone", F.lit("")).alias("phone"),
                           F.lit("KSA").alias("country")))


def tracking_from_json(spark: SparkSession, root: str) -> DataFrame:
    """One tracking row per waybill per poll of the JSON-object courier."""
    t = Tables(spark, root)
    return json_tracking_rows(t.tracking_payloads, t.waybills)


def tracking_from_array(spark: SparkSession, root: str) -> DataFrame:
    """One row per returned shipment per poll of the JSON-array courier."""
    return flatten_array_payloads(Tables(spark, root).tracking_payloads)


def page_tracking_rows(payloads: DataFrame, waybills: DataFrame) -> DataFrame:
    """Status, destination and dates of each requested waybill per poll of the page courier.

    A shipment block speaks for the number in its own ``SHIPMENT NO`` line (the
    first block, where a page repeats one).  A requested waybill without a
    block is read from the text that follows its number: up to the next number
    of that length before the first block, and to the end of the line within
    another shipment's block, so it never takes another parcel's status.
    One that the page doesn't name is NOT_FOUND, and a failed poll gives every
    requested waybill its error code.  ``source`` says which case applied:
    block, text, not_found or error.
    """
    poll, key = ["batch_id", "polled_at"], ["batch_id", "polled_at", "waybill"]
    pages = payloads.filter(F.col("format") == "page")
    requests = landed_waybills(waybills).select("batch_id", "waybill").distinct()
    polls = pages.groupBy(*poll).agg(F.min("error").alias("error"),
                                     F.max(F.col("body").isNotNull()).alias("answered"))
    blocks = (pages.select(*poll, F.posexplode(split_shipment_blocks(F.col("body")))
                                   .alias("block_no", "block"))
                   .withColumn("owner", shipment_number(F.col("block"))))

    def first_fields(rows, text, name):
        fields = F.struct("block_no", *[v.alias(k) for k, v in page_fields(text).items()])
        return rows.groupBy(*key).agg(F.min(fields).alias(name))

    own = first_fields(blocks.filter("owner <> ''").withColumn("waybill", F.col("owner")),
                       F.col("block"), "_own")
    named = (blocks.select(*poll, "block_no", "owner",
                           F.explode(numbers_in(F.col("block"))).alias("waybill"))
                   .filter("waybill <> owner")
                   .join(requests, ["batch_id", "waybill"])
                   .groupBy(*key).agg(F.min("block_no").alias("block_no")))
    about = text_about(F.col("waybill"), F.col("block"))
    about = F.when(F.col("owner") == "", about).otherwise(F.substring_index(about, "\n", 1))
    text = first_fields(named.join(blocks, [*poll, "block_no"]).withColumn("_about", about),
                        F.col("_about"), "_text")

    rows = (requests.join(polls, "batch_id").join(own, key, "left").join(text, key, "left")
                    .withColumn("_found", F.when(F.col("answered"), F.coalesce("_own", "_text"))))
    missing = F.when(F.col("answered"), F.lit("NOT_FOUND")).otherwise(
        F.coalesce("error", F.lit("ERROR")))
    return rows.select(
        *key, F.coalesce("_found.status", missing).alias("status"),
        *[F.coalesce(f"_found.{c}", F.lit("N/A")).alias(c)
          for c in ("destination", "expected_delivery", "pickup_date")],
        F.when(~F.col("answered"), "error").when(F.col("_own").isNotNull(), "block")
         .when(F.col("_text").isNotNull(), "text").otherwise("not_found").alias("source"))


def tracking_from_pages(spark: SparkSession, root: str) -> DataFrame:
    """Status, destination and dates of each requested waybill read from tracking-page text."""
    t = Tables(spark, root)
    return page_tracking_rows(t.tracking_payloads, t.waybills)


def tracking_observations(payloads: DataFrame) -> DataFrame:
    """(awb, status, polled_at, batch_id, format) from JSON-object and JSON-array answers."""
    obj = flatten_object_payloads(payloads).select(
        "awb", "status", "polled_at", "batch_id", F.lit("object").alias("format"))
    arr = flatten_array_payloads(payloads).select(
        "awb", F.col("last_status").alias("status"), "polled_at", "batch_id",
        F.lit("array").alias("format"))
    return obj.unionByName(arr)


def latest_status_rows(payloads: DataFrame) -> DataFrame:
    """Per waybill, the status of its latest poll (ties: the status that sorts last)."""
    obs = tracking_observations(payloads)
    agg = obs.groupBy("awb").agg(F.max(F.struct("polled_at", "status")).alias("_last"),
                                 F.count(F.lit(1)).alias("observations"))
    return agg.select("awb", "_last.status", "_last.polled_at", "observations")


def latest_shipment_status(spark: SparkSession, root: str) -> DataFrame:
    """Current courier status of each waybill from its latest JSON poll."""
    return latest_status_rows(Tables(spark, root).tracking_payloads)


def sheet_class(s):
    return (F.when(delivered_status(s), F.lit("DELIVERED"))
             .when(s.contains("RTO") | (s == "CANCELLD&RETURN"), F.lit("RETURNED"))
             .when(s.contains("CANCELL"), F.lit("CANCELLED"))
             .otherwise(F.lit("OPEN")))


def courier_class(status):
    s = F.lower(status)
    return (F.when(s == "delivered", F.lit("DELIVERED"))
             .when(s.contains("returned"), F.lit("RETURNED"))
             .when(s == "cancelled", F.lit("CANCELLED"))
             .otherwise(F.lit("OPEN")))


def reconciliation_rows(dispatch: DataFrame, payloads: DataFrame) -> DataFrame:
    """Tracked dispatch rows with the sheet and courier outcome classes side by side."""
    latest = latest_status_rows(payloads).select(F.col("awb").alias("tracking_num"),
                                                 F.col("status").alias("courier_status"))
    sheet = dispatch.select("row_seq", trim_ws("tracking_num").alias("tracking_num"),
                            norm("status").alias("sheet_status"))
    rows = sheet.join(latest, "tracking_num")
    return (rows.select("row_seq", "tracking_num", "sheet_status", "courier_status",
                        sheet_class(F.col("sheet_status")).alias("sheet_class"),
                        courier_class(F.col("courier_status")).alias("courier_class"))
                .withColumn("mismatch", F.col("sheet_class") != F.col("courier_class")))


def tracking_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Sheet status of each tracked dispatch row against the courier's latest status."""
    t = Tables(spark, root)
    return reconciliation_rows(t.dispatch, t.tracking_payloads)


def courier_reports(payloads: DataFrame, waybills: DataFrame) -> DataFrame:
    """(awb, polled_at, status) from all answers of successful polls that name a status.

    Statuses are trimmed and lower-cased; of several in one poll the one that sorts last counts.
    """
    answered = payloads.filter("error IS NULL")
    pages = page_tracking_rows(answered, waybills).select(F.col("waybill").alias("awb"), "status", "polled_at")
    rows = tracking_observations(answered).select("awb", "status", "polled_at").unionByName(pages)
    return (rows.withColumn("status", F.lower(trim_ws("status"))).filter(~F.col("status").isin(*NO_STATUS))
                .groupBy("awb", "polled_at").agg(F.max("status").alias("status")))


def stalled_rows(dispatch: DataFrame, payloads: DataFrame, waybills: DataFrame,
                 as_of: str | dt.date = DEFAULT_DAY, days: int = STALLED_DAYS) -> DataFrame:
    """Open shipments whose courier status has stayed the same for more than ``days`` days before ``as_of``.

    ``since`` is the first poll of the last unbroken run of that status.
    """
    as_of = as_date(as_of)
    end = dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time())
    reports = courier_reports(payloads.filter(F.col("polled_at") < wall_clock_literal(end)), waybills)
    before = F.lag("status").over(Window.partitionBy("awb").orderBy("polled_at"))
    runs = (reports.withColumn("starts", ~F.col("status").eqNullSafe(before)).groupBy("awb")
            .agg(F.max_by("status", "polled_at").alias("status"), F.max(F.when(F.col("starts"), F.col("polled_at"))).alias("since"))
            .withColumn("since", F.col("since").cast("timestamp_ntz"))
            .withColumn("days", F.datediff(F.lit(as_of), F.to_date("since"))))
    status = F.col("status")
    stalled = runs.filter((F.col("days") > days) & ~status.isin("delivered", "cancelled") & ~status.contains("returned"))
    shipped = (dispatch.select(trim_ws("tracking_num").alias("awb"), F.struct("row_seq", "em_number", "agent").alias("row"))
               .groupBy("awb").agg(F.max("row").alias("row")))
    return stalled.join(shipped, "awb").select("awb", "row.em_number", "row.agent", "status", "since", "days")


def stalled_shipments(spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_DAY) -> DataFrame:
    """Dispatched shipments to chase with the courier, as their status has not moved for over a week."""
    t = Tables(spark, root)
    return stalled_rows(t.tracked_dispatch, t.tracking_payloads, t.waybills, as_of)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating the results of the jobs above
# ---------------------------------------------------------------------------

def _build_land_waybills_sql() -> str:
    cells = ", ".join(f"coalesce({duck.trim(f'cells[{i + 1}]')}, '') AS {n}"
                      for i, n in enumerate(WAYBILL_FIELDS))
    return f"""
SELECT * FROM (SELECT batch_id, row_seq, {cells} FROM waybills) WHERE waybill <> ''
"""


LAND_WAYBILLS_SQL = _build_land_waybills_sql()


_POLLS_SQL = ("SELECT DISTINCT batch_id, format, polled_at, error, body FROM tracking_payloads "
              "WHERE format = '{fmt}' AND json_valid(body) AND json_type(body) = '{kind}'")

# Shapes re-printed as MM/dd/yyyy, in the order they are tried (DuckDB formats).
_REFORMAT_SQL_SHAPES = (
    ("[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "%Y-%m-%d"),
    ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%d/%m/%Y"),
    ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y"),
    ("[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}", "%d-%m-%Y"),
    ("[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}", "%Y/%m/%d"),
    ("[0-9]{1,2} [A-Za-z]{3} [0-9]{4}", "%d %b %Y"),
    ("[0-9]{1,2} [A-Za-z]+ [0-9]{4}", "%d %B %Y"),
    ("[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}", "%b %d, %Y"),
    ("[A-Za-z]+ [0-9]{1,2}, [0-9]{4}", "%B %d, %Y"),
    ("[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}", "%Y-%m-%dT%H:%M:%S"),
    ("[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}", "%Y-%m-%d %H:%M:%S"),
)


def _reformat_sql(x: str) -> str:
    s = f"regexp_replace({duck.trim(x)}, '^''+', '')"
    tries = ", ".join(f"CASE WHEN regexp_full_match({s}, '{shape}') THEN "
                      f"strftime(try_strptime({s}, '{fmt}'), '%m/%d/%Y') END"
                      for shape, fmt in _REFORMAT_SQL_SHAPES)
    return f"(CASE WHEN {duck.trim(x)} = '' THEN {x} ELSE coalesce({tries}, {x}) END)"


def _build_tracking_from_array_sql() -> str:
    fields = ", ".join(f"coalesce(e.value->>'{src}', 'N/A') AS {out}" for src, out in
                       (("airwaybillNumber", "awb"), ("lastStatus", "last_status"),
                        ("lastUpdateDate", "last_update"), ("origin", "origin"),
                        ("destination", "destination")))
    return f"""
SELECT p.batch_id, p.polled_at, CAST(e.key AS INTEGER) AS position, {fields},
       p.polled_at AS synced_at
FROM ({_POLLS_SQL.format(fmt='array', kind='ARRAY')}) p, json_each(p.body) e
WHERE e.type = 'OBJECT'
"""


def _object_entries_sql() -> str:
    return f"""
SELECT p.batch_id, p.polled_at, e.key AS awb, e.type AS t, e.value AS v
FROM ({_POLLS_SQL.format(fmt='object', kind='OBJECT')}) p, json_each(p.body) e
"""


def _build_tracking_from_json_sql() -> str:
    date = "v->>'date'"
    return f"""
WITH e AS ({_object_entries_sql()}),
req AS (
  SELECT batch_id, waybill, arg_min_null(date, row_seq) AS date, arg_min_null(name, row_seq) AS name,
         arg_min_null(phone, row_seq) AS phone
  FROM (SELECT batch_id, row_seq, coalesce({duck.trim('cells[1]')}, '') AS waybill,
               coalesce(cells[2], '') AS date, coalesce(cells[4], '') AS name,
               coalesce(cells[5], '') AS phone FROM waybills)
  WHERE waybill <> '' GROUP BY batch_id, waybill
)
SELECT e.batch_id, e.polled_at, e.awb,
       CASE WHEN t = 'OBJECT' THEN coalesce(v->>'ShipmentReference', '') ELSE '' END AS reference,
       CASE WHEN t = 'OBJECT' THEN coalesce(v->>'Status', 'N/A') ELSE 'ERROR' END AS status,
       CASE WHEN t = 'OBJECT' AND {date} IS NOT NULL THEN {_reformat_sql(date)} ELSE '' END
         AS date_api,
       CASE WHEN t = 'OBJECT' THEN coalesce(v->>'time', '') ELSE '' END AS time,
       CASE WHEN t = 'OBJECT' THEN coalesce(v->>'comment', '') ELSE coalesce(v->>'$', '') END
         AS comment,
       coalesce(r.date, '') AS date, coalesce(r.name, '') AS name, coalesce(r.phone, '') AS phone,
       'KSA' AS country
FROM e LEFT JOIN req r ON r.batch_id = e.batch_id AND r.waybill = e.awb
"""


def _build_latest_shipment_status_sql() -> str:
    return f"""
WITH obs AS (
  SELECT awb, CASE WHEN t = 'OBJECT' THEN coalesce(v->>'Status', 'N/A') ELSE 'ERROR' END AS status,
         polled_at FROM ({_object_entries_sql()})
  UNION ALL
  SELECT awb, last_status, polled_at FROM ({_build_tracking_from_array_sql()})
)
SELECT awb, status, polled_at, observations FROM (
  SELECT awb, status, polled_at, CAST(count(*) OVER (PARTITION BY awb) AS BIGINT) AS observations,
         row_number() OVER (PARTITION BY awb ORDER BY polled_at DESC, status DESC) AS rn
  FROM obs)
WHERE rn = 1
"""


TRACKING_FROM_ARRAY_SQL = _build_tracking_from_array_sql()
TRACKING_FROM_JSON_SQL = _build_tracking_from_json_sql()
LATEST_SHIPMENT_STATUS_SQL = _build_latest_shipment_status_sql()


# Outcome class of a normalised sheet status in the column ``sheet_status``.
SHEET_CLASS_SQL = ("CASE WHEN (sheet_status LIKE '%DELIVERED%' AND sheet_status NOT LIKE '%UNDELIVERED%') "
                   "OR sheet_status IN ('DELIVERD/UNPAID', 'SALE CLOSED') THEN 'DELIVERED' "
                   "WHEN sheet_status LIKE '%RTO%' OR sheet_status = 'CANCELLD&RETURN' THEN 'RETURNED' "
                   "WHEN sheet_status LIKE '%CANCELL%' THEN 'CANCELLED' ELSE 'OPEN' END")


def _build_tracking_reconciliation_sql() -> str:
    c = "lower(courier_status)"
    courier = (f"CASE WHEN {c} = 'delivered' THEN 'DELIVERED' WHEN {c} LIKE '%returned%' "
               f"THEN 'RETURNED' WHEN {c} = 'cancelled' THEN 'CANCELLED' ELSE 'OPEN' END")
    return f"""
SELECT row_seq, tracking_num, sheet_status, courier_status, sheet_class, courier_class,
       sheet_class <> courier_class AS mismatch
FROM (SELECT *, {SHEET_CLASS_SQL} AS sheet_class, {courier} AS courier_class FROM (
  SELECT d.row_seq, d.tracking_num, d.sheet_status, l.status AS courier_status
  FROM (SELECT row_seq, {duck.trim('tracking_num')} AS tracking_num,
               {duck.norm('status')} AS sheet_status FROM dispatch) d
  JOIN ({_build_latest_shipment_status_sql()}) l ON l.awb = d.tracking_num))
"""


TRACKING_RECONCILIATION_SQL = _build_tracking_reconciliation_sql()
