"""Fuzzy matching of typed product names against vendor catalogues.

Similarity is the Ratcliff-Obershelp ratio 2M / (len a + len b) of the
standard library's ``difflib.SequenceMatcher`` (catalogue entry first,
observed value second).  Only distinct observed values are scored, and only
against catalogue entries that share enough character pairs to reach the cut-off.

If M characters match, they form at most la + lb - 2M + 1 blocks, as something
unmatched lies between two blocks, and a block of n characters has n - 1 pairs.  With
2M >= cutoff * (la + lb) that leaves (1.5 * cutoff - 1) * (la + lb) - 1 common pairs at
least.  Where this is no more than zero (very short names, or a low cut-off) names
are compared if their lengths allow it.
"""

from __future__ import annotations

import difflib
import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from souqline.operators.joins import small_side

DEFAULT_CUTOFF = 0.82


def ratcliff_ratio(a: str, b: str) -> float:
    """Ratcliff-Obershelp similarity of two strings (no junk heuristic)."""
    if not a and not b:
        return 1.0
    return difflib.SequenceMatcher(None, a, b, autojunk=False).ratio()


def _similarity_udf():
    """The batch scorer as a closure, so executors receive it by value.

    Workers then need only the standard library and pandas, not this package.
    """
    def score(catalogue: pd.Series, observed: pd.Series) -> pd.Series:
        import difflib as _difflib
        import pandas as _pd
        out = [1.0 if not c and not o
               else _difflib.SequenceMatcher(None, c, o, autojunk=False).ratio()
               for c, o in zip(catalogue, observed)]
        return _pd.Series(out, dtype="float64")

    return F.pandas_udf(score, DoubleType())


def length_band(length: int, cutoff: float) -> tuple[int, int]:
    """Observed lengths that can reach ``cutoff`` against a catalogue entry of ``length``."""
    lo = math.ceil(length * cutoff / (2 - cutoff) - 1e-9)
    hi = math.floor(length * (2 - cutoff) / cutoff + 1e-9)
    return max(lo, 1), hi


def common_pairs_needed(length: Column, cutoff: float) -> Column:
    """Character pairs that two names of ``length`` characters together must share to reach ``cutoff``."""
    return F.ceil(length * F.lit(1.5 * cutoff - 1) - F.lit(1 + 1e-9))


def _pairs_of(names: DataFrame, name: str) -> DataFrame:
    """Each name's character pairs and how often it has them."""
    pairs = F.transform(F.sequence(F.lit(1), F.length(name) - 1), lambda at: F.substring(F.col(name), at, F.lit(2)))
    return (names.select(name).distinct().filter(F.length(name) > 1)
            .select(name, F.explode(pairs).alias("_pair")).groupBy(name, "_pair").agg(F.count(F.lit(1)).alias(f"{name}_n")))


def candidate_pairs(values: DataFrame, entries: DataFrame, cutoff: float) -> DataFrame:
    """(_value, _entry, _group) for all names that can be similar enough.

    ``values`` has distinct names ``_value``, ``entries`` has ``_entry`` and ``_group``.
    """
    length = F.length("_value") + F.length("_entry")
    needed = common_pairs_needed(length, cutoff)
    alike = F.least(F.length("_value"), F.length("_entry")) * 2 >= length * F.lit(cutoff - 1e-9)
    sharing = (_pairs_of(values, "_value").join(small_side(_pairs_of(entries, "_entry")), "_pair").filter(alike)
               .groupBy("_value", "_entry").agg(F.sum(F.least("_value_n", "_entry_n")).alias("_common"))
               .filter((needed > 0) & (F.col("_common") >= needed)).drop("_common"))
    lo = F.ceil(F.length("_entry") * F.lit(cutoff) / F.lit(2 - cutoff) - F.lit(1e-9))
    hi = F.floor(F.length("_entry") * F.lit(2 - cutoff) / F.lit(cutoff) + F.lit(1e-9))
    shortest = F.length("_entry") + F.greatest(lo, F.lit(1))
    bands = (entries.filter(common_pairs_needed(shortest, cutoff) <= 0).select("_entry").distinct()
             .select("_entry", F.explode(F.sequence(F.greatest(lo, F.lit(1)), hi)).alias("_len")))
    short = (values.withColumn("_len", F.length("_value")).join(small_side(bands), "_len")
             .filter(needed <= 0).select("_value", "_entry"))
    return sharing.unionByName(short).join(small_side(entries), "_entry")


def fuzzy_catalog_match(observed: DataFrame, value_col: str, catalogue: DataFrame,
                        entry_col: str, group_col: str,
                        cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """(value, group, score) for every catalogue group matching a distinct observed value.

    A value matches a group when it equals one of the group's entries or scores
    at least ``cutoff`` against one; score is the best over the group's entries
    (1.0 for an exact match).  Blank values never match.
    """
    values = (observed.select(F.col(value_col).alias("_value"))
                      .filter(F.col("_value").isNotNull() & (F.col("_value") != ""))
                      .distinct())
    entries = (catalogue.select(F.col(entry_col).alias("_entry"), F.col(group_col).alias("_group"))
                        .filter(F.col("_entry").isNotNull() & (F.col("_entry") != ""))
                        .distinct())
    scored = candidate_pairs(values, entries, cutoff).withColumn(
        "_score", F.when(F.col("_entry") == F.col("_value"), F.lit(1.0))
                   .otherwise(_similarity_udf()(F.col("_entry"), F.col("_value"))))
    return (scored.filter(F.col("_score") >= cutoff)
                  .groupBy("_value", "_group").agg(F.max("_score").alias("score"))
                  .select(F.col("_value").alias(value_col), F.col("_group").alias(group_col),
                          "score"))
