"""Calendar dimension for the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souqline.functions.dates import read_date
from souqline.plans import duck
from souqline.sources.tables import Tables

# Peak sales days of the 2026 trading calendar (festivals and campaign days).
PEAK_DAYS_2026 = (
    "2026-02-13", "2026-02-14", "2026-02-15",
    "2026-03-20", "2026-03-21", "2026-03-22", "2026-03-23",
    "2026-05-27", "2026-05-28", "2026-05-29", "2026-05-30",
    "2026-07-17", "2026-07-18",
    "2026-09-23", "2026-09-26", "2026-09-27",
    "2026-12-01", "2026-12-02", "2026-12-03",
    "2026-12-20", "2026-12-21", "2026-12-22",
    "2026-12-23", "2026-12-24", "2026-12-25",
    "2026-12-31",
)
# Months with peak trading (February, March, May, September, December).
PEAK_MONTHS = (2, 3, 5, 9, 12)


def calendar_rows(days: DataFrame, peak_days=PEAK_DAYS_2026,
                  peak_months=PEAK_MONTHS) -> DataFrame:
    """Calendar attributes of a one-column (``date``) frame of days.

    The weekend is Friday and Saturday.
    """
    d = F.col("date")
    return days.select(
        d, F.dayofmonth(d).alias("day"), F.month(d).alias("month_num"),
        F.date_format(d, "MMMM").alias("month_name"), F.quarter(d).alias("quarter"),
        F.year(d).alias("year"), F.weekofyear(d).alias("week_no"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.dayofweek(d).isin(6, 7).cast("int").alias("is_weekend"),
        F.date_format(d, "yyyy-MM-dd").isin(*peak_days).cast("int").alias("is_peak_season"),
        F.month(d).isin(*peak_months).cast("int").alias("is_peak_month"))


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Calendar of the whole years spanned by the readable lead dates."""
    span = (Tables(spark, root).leads.select(read_date("date").alias("_d"))
            .agg(F.min("_d").alias("_lo"), F.max("_d").alias("_hi"))
            .filter(F.col("_lo").isNotNull()))
    days = span.select(F.explode(F.sequence(
        F.make_date(F.year("_lo"), F.lit(1), F.lit(1)),
        F.make_date(F.year("_hi"), F.lit(12), F.lit(31)))).alias("date"))
    return calendar_rows(days)


def _build_dim_date_sql() -> str:
    peaks = duck.in_list(PEAK_DAYS_2026)
    months = ", ".join(str(m) for m in PEAK_MONTHS)
    return f"""
WITH span AS (SELECT min(d) AS lo, max(d) AS hi
              FROM (SELECT {duck.read_date('date')} AS d FROM leads) WHERE d IS NOT NULL),
days AS (SELECT CAST(x AS DATE) AS date
         FROM span, range(make_date(year(lo), 1, 1), make_date(year(hi), 12, 31) + 1,
                          INTERVAL 1 DAY) t(x)
         WHERE lo IS NOT NULL)
SELECT date, day(date) AS day, month(date) AS month_num, strftime(date, '%B') AS month_name,
       quarter(date) AS quarter, year(date) AS year, weekofyear(date) AS week_no,
       strftime(date, '%Y-%m') AS year_month, CAST(dayofweek(date) IN (5, 6) AS INTEGER) AS is_weekend,
       CAST(strftime(date, '%Y-%m-%d') IN {peaks} AS INTEGER) AS is_peak_season,
       CAST(month(date) IN ({months}) AS INTEGER) AS is_peak_month
FROM days
"""


DIM_DATE_SQL = _build_dim_date_sql()
