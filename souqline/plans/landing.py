"""Landing the sheet exports of agents and warehouses as the tables that the reports read."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souqline.functions.dates import read_dmy_hm
from souqline.functions.text import is_blank, trim_ws
from souqline.operators.conform import conform_schema, dedupe_headers, normalize_headers, require_nonblank
from souqline.operators.joins import small_side
from souqline.plans import duck
from souqline.sources.files import scan_csv, scan_tabs, scan_with_preamble, tag_lineage
from souqline.sources.tables import Tables

LEAD_COLUMNS = ("ref_no", "country", "date", "agent", "customer_path", "name", "phone_1", "phone_2",
                "product_1", "qty_1", "call_status", "notes", "status", "gender", "language", "city",
                "address", "product_2", "qty_2", "value", "payment_method", "lead_source")
# Other headers that agents' tabs use for a column, in order of preference.
LEAD_ALIASES = {
    "ref_no": ("em_number", "emnumber"),
    "customer_path": ("path",),
    "phone_1": ("phone_no_1", "phone_no", "phone", "number1"),
    "phone_2": ("phone_no_2", "phone_no.1", "phone.1", "number2"),
    "product_1": ("product1", "product"),
    "product_2": ("product2", "product.1"),
    "qty_1": ("qty1", "qty"),
    "qty_2": ("qty2", "qty.1"),
    "value": ("amount", "total"),
    "lead_source": ("source",),
}
ORDER_COLUMNS = ("agent", "date", "tracking_number", "em_number", "name", "number1", "number2",
                 "state_city", "address", "customer_path", "status", "dispatched_date", "reason",
                 "delivery_agent", "product1", "qty", "product2", "qty2", "total", "payment_method",
                 "remarks", "zone", "wilayat", "national_code")
ORDER_ALIASES = {
    "tracking_number": ("tracking_num",),
    "em_number": ("emnumber", "ref_no"),
    "number1": ("phone_no_1", "phone_no", "number"),
    "number2": ("phone_no_2", "phone_no.1", "number.1"),
    "product1": ("product_1", "product"),
    "product2": ("product_2", "product.1"),
    "qty": ("qty1", "qty_1"),
    "qty2": ("qty_2", "qty.1"),
    "total": ("value", "amount"),
}

# Report exports of the CRM have four title rows.
CRM_HEADER_ROW = 5
CRM_COLUMNS = ("mobile", "agent_name", "remarks", "exported_at")
CRM_ALIASES = {
    "mobile": ("mobile_no", "mobile_number", "phone", "phone_no"),
    "agent_name": ("agent", "owner"),
    "remarks": ("remark", "notes"),
    "exported_at": ("export_date", "created_date", "date"),
}
CALL_COLUMNS = ("call_time", "call_id", "from_party", "to_party", "direction", "status", "talking", "call_activity_details")
CALL_ALIASES = {"from_party": ("from",), "to_party": ("to",)}


def landed_rows(spark: SparkSession, folder: str, columns: Iterable[str],
                aliases: Mapping[str, Iterable[str]]) -> DataFrame:
    """Rows of every tab below ``folder`` that have any text, numbered by ``row_seq``.

    The numbers are unique and rise with the rows of each tab.
    """
    columns = list(columns)
    rows = scan_tabs(spark, folder, columns, aliases)
    rows = rows.withColumn("row_seq", F.monotonically_increasing_id())
    return require_nonblank(rows, columns, how="any").select(
        "row_seq", "workbook", "tab", *columns, "landed_at")


def landed_leads(spark: SparkSession, folder: str) -> DataFrame:
    """The ``leads`` table from the CSV exports of agents' tabs."""
    return landed_rows(spark, folder, LEAD_COLUMNS, LEAD_ALIASES)


def landed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The ``order_list`` table from the CSV exports of order tabs."""
    return landed_rows(spark, folder, ORDER_COLUMNS, ORDER_ALIASES).drop("landed_at")


def landed_crm_reports(spark: SparkSession, folder: str, header_row: int = CRM_HEADER_ROW,
                       name_pattern: str = r"/([^/]*)\.csv$") -> DataFrame:
    """The ``crm_export`` table from CRM reports, CSV files with title rows above the header.

    ``export_name`` is what ``name_pattern`` finds in a file's path.  Reports with a
    ROW_SEQ column keep its numbers.  Rows with neither such a number nor a mobile are
    footers and are left out.
    """
    rows = tag_lineage(scan_with_preamble(spark, folder, header_row, style="snake"), name_pattern, "export_name")
    named = conform_schema(rows, ["export_name", "row_seq", *CRM_COLUMNS], CRM_ALIASES)
    number = F.col("row_seq").try_cast("long")
    return named.filter(number.isNotNull() | ~is_blank("mobile")).select(
        F.coalesce(number, F.monotonically_increasing_id()).alias("row_seq"), "export_name", *CRM_COLUMNS)


def typed_contacts(crm_export: DataFrame) -> DataFrame:
    """Contacts with texts as typed ('' for none) and the export time, null unless it is dd/MM/yyyy HH:mm."""
    two_digits = trim_ws("exported_at").rlike("^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$")
    return crm_export.select("export_name", "row_seq", *[F.coalesce(c, F.lit("")).alias(c) for c in ("mobile", "agent_name", "remarks")],
                             F.when(two_digits, read_dmy_hm("exported_at")).alias("exported_at"))


def landed_calls(spark: SparkSession, folder: str) -> DataFrame:
    """The ``calls`` table from the CSV exports of the phone system; overlapping exports repeat rows."""
    rows = dedupe_headers(normalize_headers(scan_csv(spark, folder), "snake"), sep=".")
    named = require_nonblank(conform_schema(rows, CALL_COLUMNS, CALL_ALIASES), ["call_id"])
    return named.withColumn("call_time", F.try_to_timestamp("call_time").cast("timestamp_ntz"))


# ---------------------------------------------------------------------------
# Raw tabs: rows of cells by position, as the sheet tool exports them
# ---------------------------------------------------------------------------

# Output columns, each with the headings it is taken from, in order of preference.
RAW_HEADINGS = {
    "country": ("COUNTRY",), "agent": ("AGENT",), "date": ("DATE",),
    "tracking_number": ("TRACKINGNUMBER", "TRACKINGNUM"), "em_number": ("EMNUMBER", "REFNO"), "name": ("NAME",),
    "number1": ("NUMBER1", "PHONENO", "PHONENO1"), "number2": ("NUMBER2", "PHONENO2"), "customer_path": ("CUSTOMERPATH",),
    "status": ("STATUS",), "delivery_agent": ("DELIVERYAGENT",), "product1": ("PRODUCT1",), "qty": ("QTY", "QTY1"),
    "product2": ("PRODUCT2",), "qty2": ("QTY2",), "total": ("TOTAL", "VALUE", "AMOUNT"), "remarks": ("REMARKS",),
}
ORDER_TAB_PREFIX = "ORDER LIST - "


def heading(cell: Column) -> Column:
    """A heading as it is compared: upper case, letters A-Z and digits only."""
    return F.regexp_replace(F.upper(F.coalesce(cell, F.lit(""))), "[^A-Z0-9]", "")


def raw_tab_rows(exports: DataFrame) -> DataFrame:
    """Rows of every tab in one fixed set of columns, whatever headings the tab uses.

    A tab starts at its first row that has the headings AGENT and STATUS; tabs
    without one (notes, for instance) give nothing.  Blank rows and repeated
    heading rows are left out.  Cells stay as typed, '' where there is none.
    The position of each column is worked out once per tab and joined to its rows.
    """
    headings = F.transform("cells", heading)
    first = (exports.select("workbook", "tab", "sheet_row", headings.alias("headings"))
             .filter(F.array_contains("headings", "AGENT") & F.array_contains("headings", "STATUS"))
             .groupBy("workbook", "tab").agg(F.min(F.struct("sheet_row", "headings")).alias("first")))
    place = lambda name: F.nullif(F.array_position("first.headings", name), F.lit(0)).cast("int")
    layout = first.select("workbook", "tab", F.col("first.sheet_row").alias("heading_row"), F.struct(
        *[F.coalesce(*[place(name) for name in names]).alias(column) for column, names in RAW_HEADINGS.items()]).alias("place"))
    cells = {column: F.coalesce(F.try_element_at("cells", F.col(f"place.{column}")), F.lit("")) for column in RAW_HEADINGS}
    cells["country"] = F.when(F.col("tab").startswith(ORDER_TAB_PREFIX), F.substr("tab", F.lit(len(ORDER_TAB_PREFIX) + 1))).otherwise(cells["country"])
    return (exports.join(small_side(layout), ["workbook", "tab"])
            .filter((F.col("sheet_row") > F.col("heading_row")) & F.exists("cells", lambda c: ~is_blank(c))
                    & (heading(cells["agent"]) != "AGENT"))
            .select("workbook", "tab", "sheet_row", *[cell.alias(column) for column, cell in cells.items()]))


def land_raw_tabs(spark: SparkSession, root: str) -> DataFrame:
    """Every exported sheet tab as rows with one fixed set of columns."""
    return raw_tab_rows(Tables(spark, root).sheet_exports)


def _build_land_raw_tabs_sql() -> str:
    shown = lambda x: f"regexp_replace(upper(coalesce({x}, '')), '[^A-Z0-9]', '', 'g')"
    cells = {column: f"coalesce(cells[coalesce({', '.join(f'list_position(h, {name!r})' for name in names)})], '')"
             for column, names in RAW_HEADINGS.items()}
    agent = cells["agent"]
    cells["country"] = f"CASE WHEN tab LIKE '{ORDER_TAB_PREFIX}%' THEN tab[{len(ORDER_TAB_PREFIX) + 1}:] ELSE {cells['country']} END"
    return f"""
WITH e AS (SELECT *, list_transform(cells, lambda c: {shown('c')}) AS headings FROM sheet_exports),
first AS (SELECT workbook, tab, min(sheet_row) AS heading_row, arg_min(headings, sheet_row) AS h
          FROM e WHERE list_contains(headings, 'AGENT') AND list_contains(headings, 'STATUS') GROUP BY workbook, tab)
SELECT workbook, tab, sheet_row, {', '.join(f'{cell} AS {column}' for column, cell in cells.items())}
FROM e JOIN first USING (workbook, tab)
WHERE sheet_row > heading_row AND {shown(agent)} <> 'AGENT'
  AND len(list_filter(cells, lambda c: {duck.trim("coalesce(c, '')")} <> '')) > 0
"""


LAND_RAW_TABS_SQL = _build_land_raw_tabs_sql()
