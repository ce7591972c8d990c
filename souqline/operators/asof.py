"""Effective-dated lookups: the team an agent belonged to on a given day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souqline.operators.joins import small_side

# A history entry without a start date counts as valid since this day.
SINCE_ALWAYS = "1900-01-01"


def team_intervals(roster: DataFrame) -> DataFrame:
    """Turn each roster row's ``team_history`` list into validity intervals.

    Output (agent, valid_from, valid_to, team): an entry is valid from its start
    (null start = 1900-01-01) until the next later start.  When a start is
    listed twice the first listed entry wins.  The result is one row per history
    entry, so it is as small as the roster.
    """
    entries = (roster.select("agent", F.posexplode("team_history").alias("pos", "entry"))
                     .select("agent", "pos",
                             F.coalesce(F.col("entry.start"), F.lit(SINCE_ALWAYS).cast("date"))
                              .alias("valid_from"),
                             F.col("entry.team").alias("team")))
    first_per_start = (entries.groupBy("agent", "valid_from")
                              .agg(F.min_by("team", "pos").alias("team")))
    w = Window.partitionBy("agent").orderBy("valid_from")
    return first_per_start.withColumn("valid_to", F.lead("valid_from").over(w))


def team_at(df: DataFrame, agent_col: str, date_col: str, roster: DataFrame,
            out_col: str = "team") -> DataFrame:
    """Add the team of ``agent_col`` on ``date_col`` from the roster's history.

    The latest history entry starting on or before the date wins; no roster row
    or no entry gives ''.  The interval table is broadcast (its size is checked)
    and joined on agent plus the date range, so the row count never changes.
    """
    iv = small_side(team_intervals(roster).select(
        F.col("agent").alias("_iv_agent"), F.col("valid_from").alias("_iv_from"),
        F.col("valid_to").alias("_iv_to"), F.col("team").alias("_iv_team")))
    d = F.col(date_col)
    cond = ((F.col(agent_col) == F.col("_iv_agent"))
            & (d >= F.col("_iv_from"))
            & (F.col("_iv_to").isNull() | (d < F.col("_iv_to"))))
    joined = df.join(iv, cond, "left")
    return (joined.withColumn(out_col, F.coalesce(F.col("_iv_team"), F.lit("")))
                  .drop("_iv_agent", "_iv_from", "_iv_to", "_iv_team"))
