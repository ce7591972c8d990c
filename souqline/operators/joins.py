"""Join helpers: size-guarded broadcast and lookup maps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table shipped to every executor, by Catalyst's size estimate.
# Rosters, vendor lists and route tables are far below it; anything bigger is
# joined by shuffle.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's estimate of the size of ``df`` (no job runs), or None if unavailable.

    For scans, filters, projections and aggregates it is an upper bound: it
    starts from the files' size and never shrinks below what could remain.
    """
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    except AttributeError:
        return None
    return int(size if isinstance(size, int) else size.toString())


def small_side(df: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """``broadcast(df)`` when its estimated size is at most ``max_bytes``, else ``df``.

    Beyond the limit, or without an estimate, Spark plans the join itself
    (sort-merge, or AQE's runtime choice), so what is broadcast never grows
    with the data.
    """
    size = estimated_bytes(df)
    return F.broadcast(df) if size is not None and size <= max_bytes else df


def unique_lookup(df: DataFrame, key: str, value: str) -> DataFrame:
    """Keys that map to exactly one value, as (key, value).

    A key listed for several different values maps to none of them.
    """
    return (df.groupBy(key)
              .agg(F.min(value).alias(value), F.countDistinct(value).alias("_n"))
              .filter(F.col("_n") == 1)
              .drop("_n"))
