"""Rows of a period, by hand-typed dates, without reading the others where the table allows it.

Sheet dates are text, so a filter on them must read every row.  A table that is stored by
the day its dates read as (``write_by_day``) has that day in its folder names, and the same
filter then opens only the folders of the period.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souqline.functions.dates import as_date, read_date

# Partition column of tables stored by day; null where the date can't be read.
DAY_COLUMN = "typed_day"


def write_by_day(rows: DataFrame, path: str, column: str = "date", order_by: str = "row_seq") -> None:
    """Replace the table at ``path`` by ``rows``, one folder per day that ``column`` reads as.

    Rows are range partitioned by day and ``order_by``: a day has few files, and one with
    very many rows is still written by several tasks.
    """
    (rows.withColumn(DAY_COLUMN, read_date(column)).repartitionByRange(DAY_COLUMN, order_by).sortWithinPartitions(DAY_COLUMN, order_by)
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(DAY_COLUMN).parquet(path))


def in_period(rows: DataFrame, last: str | dt.date, days: int = 1, column: str = "date") -> DataFrame:
    """Rows whose date reads as one of the ``days`` days up to and including ``last``."""
    last = as_date(last)
    return between_days(rows, last - dt.timedelta(days=days - 1), last, column)


def between_days(rows: DataFrame, first: str | dt.date, last: str | dt.date, column: str = "date") -> DataFrame:
    """Rows whose date reads as a day from ``first`` to ``last``, both included."""
    day = F.col(DAY_COLUMN).cast("date") if DAY_COLUMN in rows.columns else read_date(column)
    return rows.filter(day.between(F.lit(as_date(first)), F.lit(as_date(last))))
