"""Flattening courier answers landed as JSON objects, JSON arrays or page text.

Payloads are parsed with ``from_json`` into maps and arrays of raw JSON text,
so an odd value (a message string instead of an object, a number in a list)
is classified per element instead of failing the whole payload.  Page text is
cut into shipment blocks with a look-ahead split and read with regular
expressions; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souqline.functions.dates import reformat_date
from souqline.functions.text import trim_ws

OBJECT_SCHEMA = ("struct<ShipmentReference:string,Status:string,date:string,"
                 "time:string,comment:string>")
ARRAY_ITEM_SCHEMA = ("struct<airwaybillNumber:string,lastStatus:string,lastUpdateDate:string,"
                     "origin:string,destination:string>")

# Status words looked for, in this order, when a page block has no status label.
PAGE_STATUS_KEYWORDS = ("Delivered", "In Transit", "Picked Up", "Out for Delivery",
                        "Returned", "Cancelled", "Pending")
# Labels read from a page block; the first label with a value wins.
PAGE_LABELS = {
    "status": ("CURRENT STATUS", "STATUS"),
    "destination": ("DESTINATION",),
    "expected_delivery": ("EXPECTED DELIVERY",),
    "pickup_date": ("PICKUP DATE",),
}
NOT_AVAILABLE = "N/A"


def _complete_json(body: Column) -> Column:
    """``body`` when it is one JSON value and nothing else, otherwise null.

    The parser ignores text after the first value, so the body is read as one
    item of a longer array, where such text breaks the array or adds items.
    """
    items = F.from_json(F.concat(F.lit("["), body, F.lit(",0]")), "array<string>")
    return F.when(F.size(items) == 2, body)


def _is_json_object(value: Column) -> Column:
    """Whether a variant holds an object (a text that looks like one does not count)."""
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))


def _object_entries(polls: DataFrame, *keep: str) -> DataFrame:
    """(``keep``..., awb, _value, _is_obj): one row per key of JSON-object bodies.

    Of a key repeated within one body, the last value counts.
    """
    body = _complete_json(F.col("body"))
    text = F.from_json(body, "map<string,string>")
    kinds = F.from_json(body, "map<string,variant>")
    entries = polls.select(*keep, F.arrays_zip(
        F.map_keys(text).alias("awb"), F.map_values(text).alias("value"),
        F.transform(F.map_values(kinds), _is_json_object).alias("is_obj")).alias("_entries"))
    awbs = F.col("_entries.awb")
    last = F.filter("_entries", lambda e, i: ~F.array_contains(
        F.slice(awbs, i + 2, F.size(awbs)), e["awb"]))
    repeated = F.size(F.array_distinct(awbs)) < F.size(awbs)
    return (entries.select(*keep, F.explode(F.when(repeated, last).otherwise(F.col("_entries")))
                           .alias("_e"))
                   .select(*keep, F.col("_e.awb").alias("awb"), F.col("_e.value").alias("_value"),
                           F.col("_e.is_obj").alias("_is_obj")))


def _array_entries(body: Column) -> Column:
    """Text and kind of every item of a JSON-array body."""
    whole = _complete_json(body)
    return F.arrays_zip(
        F.from_json(whole, "array<string>").alias("text"),
        F.transform(F.from_json(whole, "array<variant>"), _is_json_object).alias("is_obj"))


def distinct_polls(payloads: DataFrame, fmt: str) -> DataFrame:
    """Payloads of one format, with identical re-landed polls counted once."""
    return (payloads.filter(F.col("format") == fmt)
                    .select("batch_id", "format", "polled_at", "error", "body").distinct())


def flatten_object_payloads(payloads: DataFrame) -> DataFrame:
    """One row per (batch_id, polled_at, awb) of JSON-object answers.

    An object value gives reference, status (N/A when missing), date, time and
    comment; any other value gives status ERROR with the value as comment.
    Bodies that are not JSON objects give no rows.
    """
    polls = distinct_polls(payloads, "object")
    entries = _object_entries(polls, "batch_id", "polled_at")
    obj = F.from_json("_value", OBJECT_SCHEMA)
    is_obj = F.col("_is_obj")
    return (entries.withColumn("_obj", F.when(is_obj, obj))
                   .select(
        "batch_id", "polled_at", "awb",
        F.when(is_obj, F.coalesce("_obj.ShipmentReference", F.lit(""))).otherwise(F.lit(""))
         .alias("reference"),
        F.when(is_obj, F.coalesce("_obj.Status", F.lit(NOT_AVAILABLE))).otherwise(F.lit("ERROR"))
         .alias("status"),
        F.when(is_obj & F.col("_obj.date").isNotNull(), reformat_date(F.col("_obj.date")))
         .otherwise(F.lit("")).alias("date_api"),
        F.when(is_obj, F.coalesce("_obj.time", F.lit(""))).otherwise(F.lit("")).alias("time"),
        F.when(is_obj, F.coalesce("_obj.comment", F.lit("")))
         .otherwise(F.coalesce("_value", F.lit(""))).alias("comment")))


def flatten_array_payloads(payloads: DataFrame) -> DataFrame:
    """One row per object item of JSON-array answers, with its 0-based position."""
    polls = distinct_polls(payloads, "array")
    items = polls.select("batch_id", "polled_at",
                         F.posexplode(_array_entries(F.col("body"))).alias("position", "_item"))
    items = items.filter("_item.is_obj").withColumn(
        "_obj", F.from_json("_item.text", ARRAY_ITEM_SCHEMA))

    def field(name):
        return F.coalesce(F.col(f"_obj.{name}"), F.lit(NOT_AVAILABLE))

    return items.select("batch_id", "polled_at", F.col("position").cast("int"),
                        field("airwaybillNumber").alias("awb"),
                        field("lastStatus").alias("last_status"),
                        field("lastUpdateDate").alias("last_update"),
                        field("origin").alias("origin"),
                        field("destination").alias("destination"),
                        F.col("polled_at").alias("synced_at"))


def split_shipment_blocks(body: Column) -> Column:
    """Page text cut before every ``SHIPMENT NO: <digit>`` (any case)."""
    return F.split(body, r"(?i)(?=SHIPMENT NO\s*:\s*[0-9])")


def shipment_number(block: Column) -> Column:
    """Number in the ``SHIPMENT NO`` line that opens a block; '' for text before the first one."""
    return F.regexp_extract(block, r"(?i)^SHIPMENT NO\s*:\s*([0-9][0-9A-Za-z]*)", 1)


def numbers_in(text: Column) -> Column:
    """Distinct words of ``text`` that hold a digit, as waybill numbers do."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("[A-Za-z]*[0-9][0-9A-Za-z]*"), F.lit(0)))


def text_about(number: Column, text: Column) -> Column:
    """What follows ``number`` in ``text``, up to the next number with as many characters."""
    def word(pattern):
        return F.concat(F.lit("(?<![0-9A-Za-z])"), pattern, F.lit("(?![0-9A-Za-z])"))

    after = F.get(F.split(text, word(number), 2), F.lit(1))
    alike = F.concat(F.lit("[0-9]{"), F.length(number).cast("string"), F.lit("}"))
    return F.get(F.split(after, word(alike), 2), F.lit(0))


def labelled_value(text: Column, labels: tuple[str, ...]) -> Column:
    """Text after the first label that has a value (the value may sit on the next line)."""
    out = None
    for label in labels:
        pattern = r"(?iU)" + label.replace(" ", r"\ ") + r"\s*:?\s*([^\n]+)"
        v = trim_ws(F.regexp_extract(text, pattern, 1))
        v = F.when(v != "", v)
        out = v if out is None else F.coalesce(out, v)
    return F.coalesce(out, F.lit(NOT_AVAILABLE))


def keyword_status(text: Column) -> Column:
    low = F.lower(text)
    out = None
    for kw in PAGE_STATUS_KEYWORDS:
        out = (F.when(low.contains(kw.lower()), F.lit(kw)) if out is None
               else out.when(low.contains(kw.lower()), F.lit(kw)))
    return out


def page_fields(text: Column) -> dict[str, Column]:
    """Status, destination, expected delivery and pickup date read from page text."""
    labelled = labelled_value(text, PAGE_LABELS["status"])
    status = F.when(labelled == NOT_AVAILABLE,
                    F.coalesce(keyword_status(text), F.lit(NOT_AVAILABLE))).otherwise(labelled)
    return {"status": status,
            "destination": labelled_value(text, PAGE_LABELS["destination"]),
            "expected_delivery": labelled_value(text, PAGE_LABELS["expected_delivery"]),
            "pickup_date": labelled_value(text, PAGE_LABELS["pickup_date"])}


def _array_items(body: Column) -> Column:
    """(awb, status) of the object items of a JSON-array answer, N/A when absent."""
    items = F.filter(_array_entries(body), lambda x: x["is_obj"])
    return F.transform(items, lambda x: F.struct(
        F.coalesce(F.from_json(x["text"], ARRAY_ITEM_SCHEMA)["airwaybillNumber"],
                   F.lit(NOT_AVAILABLE)).alias("awb"),
        F.coalesce(F.from_json(x["text"], ARRAY_ITEM_SCHEMA)["lastStatus"],
                   F.lit(NOT_AVAILABLE)).alias("status")))


def poll_observations(polls: DataFrame, per_waybill: bool = False) -> DataFrame:
    """(batch_id, polled_at, format, awb, status) of JSON answers, without joins or state.

    Each poll row is flattened on its own: object answers give one row per
    key; array answers give one row per distinct (awb, status) of the poll, or
    with ``per_waybill`` one row per awb holding the status that sorts last.
    The work per row is bounded by the size of one courier batch.
    """
    obj = _object_entries(polls.filter(F.col("format") == "object"),
                          "batch_id", "polled_at", "format")
    obj = obj.select("batch_id", "polled_at", "format", "awb",
                     F.when(F.col("_is_obj"),
                            F.coalesce(F.from_json("_value", OBJECT_SCHEMA)["Status"],
                                       F.lit(NOT_AVAILABLE)))
                      .otherwise(F.lit("ERROR")).alias("status"))
    pairs = F.array_distinct(_array_items(F.col("body")))
    if per_waybill:
        pairs = F.transform(
            F.array_distinct(F.transform(pairs, lambda p: p["awb"])),
            lambda a: F.struct(a.alias("awb"),
                               F.array_max(F.transform(F.filter(pairs, lambda p: p["awb"] == a),
                                                       lambda p: p["status"])).alias("status")))
    arr = (polls.filter(F.col("format") == "array")
                .select("batch_id", "polled_at", "format", F.explode(pairs).alias("_p"))
                .select("batch_id", "polled_at", "format", F.col("_p.awb").alias("awb"),
                        F.col("_p.status").alias("status")))
    return obj.unionByName(arr)
