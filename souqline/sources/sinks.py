"""Writing reports: replacing snapshots, one output per route, dated histories.

Spreadsheet tabs of the original process become Parquet (or CSV) folders.  A
report that fills several tabs is one DataFrame with a ``route`` column written
with ``partitionBy('route')``, so Spark writes every route in one pass instead of
one job per tab.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route_name(c: Column, max_len: int = 31) -> Column:
    """Output name of a route: spaces become ``_``, cut to ``max_len`` characters."""
    return F.substring(F.regexp_replace(c, " ", "_"), 1, max_len)


def write_snapshot(df: DataFrame, targets: list[str] | str, fmt: str = "parquet",
                   skip_empty: bool = False) -> int:
    """Replace the report at every target path with ``df``.

    With several targets the frame is persisted once so the plan runs once.
    ``skip_empty`` keeps the old contents when the new report has no rows.
    Returns the number of rows written.
    """
    paths = [targets] if isinstance(targets, str) else list(targets)
    cached = df.persist() if len(paths) > 1 else df
    try:
        n = cached.count() if (skip_empty or len(paths) > 1) else None
        if skip_empty and n == 0:
            return 0
        for path in paths:
            cached.write.mode("overwrite").format(fmt).option("header", "true").save(path)
        return n if n is not None else -1
    finally:
        if cached is not df:
            cached.unpersist()


def write_routed(df: DataFrame, path: str, route_col: str = "route",
                 fmt: str = "parquet", order_by: list | None = None) -> None:
    """Write one output folder per route value (``<path>/route=<name>``).

    The whole output is replaced, so a route without rows today keeps none of
    its old ones.  With ``order_by`` the rows are range
    partitioned on (route, order) and sorted within partitions, so each
    route's files, taken in part order, hold its rows in that order and a
    large route is still written by many tasks.
    """
    out = df
    if order_by:
        out = (df.repartitionByRange(F.col(route_col), *order_by)
                 .sortWithinPartitions(F.col(route_col), *order_by))
    (out.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(route_col)
        .format(fmt)
        .save(path))


def append_partitions(df: DataFrame, path: str, partition_cols: list[str],
                      fmt: str = "parquet", order_by: list[str] | None = None) -> None:
    """Add dated snapshots to a history; rerunning a date replaces only that date.

    With ``order_by`` the files of a partition, taken in order, hold its rows so.
    """
    if order_by:
        df = (df.repartitionByRange(*partition_cols, *order_by)
                .sortWithinPartitions(*partition_cols, *order_by))
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols)
       .format(fmt)
       .save(path))


def export_csv(df: DataFrame, path: str, order_by: list[str] | None = None) -> None:
    """Export a report as CSV with a header row, optionally in a stated order."""
    out = df.orderBy(*order_by) if order_by else df
    out.write.mode("overwrite").option("header", "true").option("escape", '"').csv(path)
