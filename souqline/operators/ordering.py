"""Operators that depend on row order.

Sheets have an implicit order that the landing step keeps as ``row_seq``.  These
operators use it without ever funnelling a whole table (or a whole hot tab)
through one task: ordered fills run as a two-level parallel prefix over row
chunks, and global numbering uses range partitions plus per-partition offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souqline.session import shared_dir

# Rows of one fill chunk: row_seq values [k * CHUNK, (k + 1) * CHUNK).
FILL_CHUNK = 1 << 16


def first_per_key(df: DataFrame, keys: list[str], order_col: str,
                  cols: list[str], last: bool = False) -> DataFrame:
    """Keep, per key, the row with the smallest (or largest) ``order_col``.

    Runs as an aggregate of ``min``/``max`` over a struct, so Spark combines
    map-side and a hot key never gathers its rows in one task.
    """
    fields = [order_col] + [c for c in cols if c != order_col and c not in keys]
    picker = F.max if last else F.min
    agg = df.groupBy(*keys).agg(picker(F.struct(*fields)).alias("_pick"))
    return agg.select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in fields])


def fill_down_up(df: DataFrame, value_col: str, partition_cols: list[str],
                 order_col: str, out_col: str, blank: Column | None = None,
                 chunk: int = FILL_CHUNK) -> DataFrame:
    """Fill blank values from the nearest earlier row, else the nearest later one.

    Within each partition (e.g. one sheet tab) ordered by ``order_col``.  The
    tab is cut into chunks of ``order_col`` values; each chunk is filled
    locally, and the carries across chunks come from a per-chunk summary that
    is ``chunk`` times smaller than the data.  A tab holding a third of all
    rows is therefore still spread over many tasks.
    """
    v = F.col(value_col)
    is_blank = blank if blank is not None else (v.isNull() | (F.trim(v) == ""))
    keyed = (df.withColumn("_chunk", F.floor(F.col(order_col) / chunk))
               .withColumn("_val", F.when(~is_blank, v)))
    local_keys = partition_cols + ["_chunk"]

    w_prev = (Window.partitionBy(*local_keys).orderBy(order_col)
                    .rowsBetween(Window.unboundedPreceding, -1))
    # "Nearest later value" is the nearest earlier value in descending order:
    # frames that end at the current row are evaluated incrementally, while a
    # frame running to the end of the partition would be rescanned per row.
    w_next = (Window.partitionBy(*local_keys).orderBy(F.col(order_col).desc())
                    .rowsBetween(Window.unboundedPreceding, -1))
    local = (keyed.withColumn("_prev", F.last("_val", ignorenulls=True).over(w_prev))
                  .withColumn("_next", F.last("_val", ignorenulls=True).over(w_next)))

    # One summary row per chunk (chunks without values included): its last and
    # first value; the carries come from the nearest such chunks on each side.
    picked = F.when(F.col("_val").isNotNull(), F.struct(F.col(order_col), F.col("_val")))
    summary = keyed.groupBy(*local_keys).agg(F.max(picked).alias("_last"),
                                             F.min(picked).alias("_first"))
    wa_prev = (Window.partitionBy(*partition_cols).orderBy("_chunk")
                     .rowsBetween(Window.unboundedPreceding, -1))
    wa_next = (Window.partitionBy(*partition_cols).orderBy(F.col("_chunk").desc())
                     .rowsBetween(Window.unboundedPreceding, -1))
    all_chunks = summary.select(
        *local_keys,
        F.last(F.col("_last._val"), ignorenulls=True).over(wa_prev).alias("_carry_prev"),
        F.last(F.col("_first._val"), ignorenulls=True).over(wa_next).alias("_carry_next"))

    filled = local.join(all_chunks, local_keys, "left")
    out = F.coalesce(F.col("_val"), F.col("_prev"), F.col("_carry_prev"),
                     F.col("_next"), F.col("_carry_next"))
    return (filled.withColumn(out_col, F.when(~is_blank, v).otherwise(out))
                  .drop("_chunk", "_val", "_prev", "_next", "_carry_prev", "_carry_next"))


def global_row_number(df: DataFrame, order_cols: list[str], out_col: str = "idx",
                      partitions: int | None = None) -> DataFrame:
    """Number all rows 0..n-1 in the total order of ``order_cols``.

    The rows are range-partitioned, sorted and checkpointed with their place in
    their partition; the sizes of the partitions (one row each) then give each
    partition its offset.  The rows are shuffled once, and no step puts the
    whole table in one task.  ``order_cols`` must be a total order.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The generated id holds the partition above bit 33 and the row's place in it below.
    placed = (df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
                .withColumn("_place", F.monotonically_increasing_id()).checkpoint(eager=True)
                .withColumn("_pid", F.shiftright("_place", 33)))
    counts = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    w_off = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(w_off), F.lit(0))
                            .cast("bigint").alias("_off"))
    return (placed.join(F.broadcast(offsets), "_pid")
                  .withColumn(out_col, F.col("_off") + F.col("_place").bitwiseAND((1 << 33) - 1))
                  .drop("_pid", "_off", "_place"))


def dense_ids_by_first_seen(df: DataFrame, value_col: str, order_col: str,
                            id_col: str) -> DataFrame:
    """Number the distinct values of ``value_col`` 1..n by first appearance.

    First appearance = smallest ``order_col``; the distinct values are reduced
    by a partial aggregate before any ordering happens.
    """
    firsts = df.groupBy(value_col).agg(F.min(order_col).alias("_first"))
    numbered = global_row_number(firsts, ["_first", value_col], "_idx")
    return numbered.select(value_col, (F.col("_idx") + 1).alias(id_col))


def dense_ids_by_value(df: DataFrame, value_col: str, id_col: str) -> DataFrame:
    """Number the distinct values 1..n in ascending value order."""
    distinct = df.select(value_col).distinct()
    numbered = global_row_number(distinct, [value_col], "_idx")
    return numbered.select(value_col, (F.col("_idx") + 1).alias(id_col))
