"""Numbers typed as text: amounts, plain decimals, durations and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from souqline.functions.text import ascii_digits, col_of, trim_ws

PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
MONEY = "decimal(18,2)"


def amount_text(c: Column | str) -> Column:
    """Sum of the digit runs of an amount cell, as a long.

    Sheet users type ``150+200`` or ``150200`` for two items, so a run longer
    than three digits whose length divides by three adds up its three-digit
    chunks (``150200`` gives 350, ``1,200`` gives 1 + 200 = 201).  Signs and
    decimal points are ignored; blank or null gives 0.  An amount too large for
    a long gives null.
    """
    runs = F.regexp_extract_all(ascii_digits(F.coalesce(col_of(c), F.lit(""))),
                                F.lit("([0-9]+)"), 1)

    def run_value(r: Column) -> Column:
        n = F.length(r)
        chunks = F.aggregate(
            F.sequence(F.lit(0), (n / 3).cast("int") - 1),
            F.lit(0).cast("bigint"),
            lambda acc, i: acc + r.substr(i * 3 + 1, F.lit(3)).cast("bigint"))
        return F.when((n > 3) & (n % 3 == 0), chunks).otherwise(
            r.try_cast("bigint"))

    return F.aggregate(F.transform(runs, run_value), F.lit(0).cast("bigint"),
                       lambda acc, v: F.try_add(acc, v))


def plain_decimal(c: Column | str, dtype: str = MONEY) -> Column:
    """The trimmed text read as a plain decimal number, else null.

    Only digits with an optional sign and decimal point are numbers: ``1,200``,
    ``AED 300``, ``12d`` and ``nan`` read as null.
    """
    s = trim_ws(c)
    return F.when(s.rlike(PLAIN_NUMBER), s.try_cast(dtype))


def unclear_amount(c: Column | str) -> Column:
    """Whether an amount cell holds text that isn't a plain number equal to its digit-run sum."""
    plain = plain_decimal(c)
    blank = col_of(c).isNull() | (trim_ws(c) == "")
    return F.when(blank, F.lit(False)).otherwise(plain.isNull() | (plain != amount_text(c)))


def hms_seconds(c: Column | str) -> Column:
    """Seconds of an ``H:mm:ss`` duration (hours may exceed 23); null if unreadable."""
    s = trim_ws(c)
    pattern = r"^([0-9]+):([0-5][0-9]):([0-5][0-9])$"
    h = F.regexp_extract(s, pattern, 1).try_cast("bigint")
    m = F.regexp_extract(s, pattern, 2).try_cast("bigint")
    sec = F.regexp_extract(s, pattern, 3).try_cast("bigint")
    return F.when(s.rlike(pattern), h * 3600 + m * 60 + sec)


def round_half_even(x: Column, scale: int = 2) -> Column:
    """Round a double the way pandas rounds floats: ``rint(x * 10^s) / 10^s`` (half to even)."""
    factor = 10 ** scale
    return F.rint(x * factor) / factor


def safe_ratio(a: Column, b: Column) -> Column:
    """a / b as a double, 0 when b is 0 or null."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def count_if(cond: Column) -> Column:
    """Number of rows meeting ``cond`` as a long (0 for an empty group)."""
    return F.count_if(cond).cast("bigint")


def sum_if(cond: Column, value: Column) -> Column:
    return F.sum(F.when(cond, value).otherwise(F.lit(0)))


def row_sum(df_columns: list[str], cols: list[str]) -> Column:
    """Sum of whichever listed columns exist in the frame, nulls as 0."""
    present = [c for c in cols if c in df_columns]
    total = F.lit(0)
    for c in present:
        total = total + F.coalesce(F.col(c), F.lit(0))
    return total
