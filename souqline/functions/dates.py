"""Reading hand-typed dates and times.

Sheet dates are day-first text with many spellings.  Each value is parsed on
its own against an ordered list of shapes (a regular-expression guard plus a
strict ``try_to_date``), so impossible days such as 31/02 read as null instead
of rolling over, and one odd cell never changes how the rest of a column reads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from souqline.functions.text import WS, col_of, let, trim_ws

# Day-first shapes accepted for sheet dates: d/M/yyyy, d-M-yyyy, yyyy-M-d.
DAY_FIRST_SHAPES = (
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "d/M/yyyy"),
    (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "d-M-yyyy"),
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
)


def strip_date_text(c: Column | str) -> Column:
    """Trim, then drop the leading apostrophes that force text in a sheet (one pass)."""
    return F.regexp_replace(col_of(c), r"(?U)^" + WS + r"*'*|" + WS + r"+$", "")


# Any of the accepted shapes, as one expression.
_DAY_FIRST_ANY = "^(" + "|".join(shape[1:-1] for shape, _ in DAY_FIRST_SHAPES) + ")$"


def read_date(c: Column | str) -> Column:
    """Day-first date of a sheet cell, or null when it names no real day.

    The shape is checked once and the date is built from its parts, so it is
    strict (31/02 is null, never rolled over) whatever the session's parser
    settings.
    """
    def from_text(s: Column) -> Column:
        def from_parts(p: Column) -> Column:
            year_first = F.length(F.element_at(p, 1)) == 4
            y = F.when(year_first, F.element_at(p, 1)).otherwise(F.element_at(p, 3)).cast("int")
            d = F.when(year_first, F.element_at(p, 3)).otherwise(F.element_at(p, 1)).cast("int")
            m = F.element_at(p, 2).cast("int")
            return F.to_date(F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0)))

        return F.when(s.rlike(_DAY_FIRST_ANY), let(F.split(s, "[/-]"), from_parts))

    return let(strip_date_text(c), from_text)


def _wall_clock(text: Column, pattern: str, with_seconds: bool, twelve_hour: bool = False) -> Column:
    """A ``timestamp_ntz`` from text matching ``pattern`` (day, month, year, hour, minute[, second]).

    The shape is checked once; the fields come from one split on non-digits.
    The value is the wall-clock time as typed, independent of the session time
    zone; impossible dates or times give null.
    """
    def build(s: Column) -> Column:
        def from_parts(parts: Column) -> Column:
            def part(i):
                return F.element_at(parts, i).cast("int")

            hour = part(4)
            if twelve_hour:
                pm = F.upper(s).endswith("PM")
                hour = F.when(hour.between(1, 12),
                              F.pmod(hour, F.lit(12)) + F.when(pm, 12).otherwise(0))
            seconds = part(6) if with_seconds else F.lit(0)
            return F.try_make_timestamp_ntz(part(3), part(2), part(1), hour, part(5),
                                            seconds.cast("decimal(8,6)"))

        parts = F.split(F.regexp_replace(s, r"^[^0-9]+|[^0-9]+$", ""), r"[^0-9]+")
        return F.when(s.rlike(pattern), let(parts, from_parts))

    return let(text, build)


def read_dmy_time(c: Column | str) -> Column:
    """A ``dd/MM/yyyy HH:mm:ss`` cell (one- or two-digit fields) as a wall-clock timestamp."""
    return _wall_clock(col_of(c),
                       r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$", True)


def read_dmy_hm(c: Column | str) -> Column:
    """A ``dd/MM/yyyy HH:mm`` cell as a wall-clock timestamp; null when unreadable."""
    return _wall_clock(trim_ws(c), r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}$", False)


def repair_year_gap(c: Column | str) -> Column:
    """Put back the space lost between a four-digit year and the hour."""
    return F.regexp_replace(trim_ws(c), r"([0-9]{4})([0-9])", "$1 $2")


def read_12h_time(c: Column | str) -> Column:
    """``dd/MM/yyyy h:mm AM`` (missing space after the year repaired) as a wall-clock timestamp."""
    return _wall_clock(repair_year_gap(c),
                       r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2} ?[AaPp][Mm]$", False,
                       twelve_hour=True)


def business_day(ts: Column | str, cutoff_hour: int = 19) -> Column:
    """Date a lead counts for: at or after the cut-off hour it belongs to the next day."""
    shift = 24 - cutoff_hour
    return F.to_date(col_of(ts) + F.expr(f"INTERVAL {shift} HOURS"))


def week_of_month(d: Column | str, word: str = "WEEK") -> Column:
    """``WEEK n`` with n = ceil(day of month / 7)."""
    return F.concat(F.lit(word + " "), F.ceil(F.dayofmonth(col_of(d)) / 7).cast("int"))


def month_of(d: Column | str) -> Column:
    """``yyyy-MM`` of a date or timestamp."""
    return F.date_format(col_of(d), "yyyy-MM")


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def wall_clock_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal of a wall-clock time (no time zone is involved)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


# Shapes tried, in order, to re-print courier dates as MM/dd/yyyy.  Numeric
# shapes get a guard so that a wider year or day is never read.
REFORMAT_SHAPES = (
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "d/M/yyyy"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "d-M-yyyy"),
    (r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$", "yyyy/M/d"),
    (r"^[0-9]{1,2} [A-Za-z]{3} [0-9]{4}$", "d MMM yyyy"),
    (r"^[0-9]{1,2} [A-Za-z]+ [0-9]{4}$", "d MMMM yyyy"),
    (r"^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}$", "MMM d, yyyy"),
    (r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$", "MMMM d, yyyy"),
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$", "yyyy-M-d'T'H:m:s"),
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$", "yyyy-M-d H:m:s"),
)


def date_of_parts(year: Column, month: Column, day: Column) -> Column:
    """The date of integer parts, or null when they name no real day."""
    return F.to_date(F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0)))


def read_dd_mm_yy(c: Column | str) -> Column:
    """A ``dd-MM-yy`` text (two-digit year in 2000-2099) as a date; null when no real day."""
    s = col_of(c)
    return F.when(s.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{2}$"), let(F.split(s, "-"), lambda p: date_of_parts(
        F.element_at(p, 3).cast("int") + 2000, F.element_at(p, 2).cast("int"),
        F.element_at(p, 1).cast("int"))))


# Numeric shapes of courier dates: the guard and the (year, month, day) positions
# of the digit groups; tried in order, before the shapes with month names.
_NUMERIC_REFORMAT = (
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", (1, 2, 3)),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", (3, 2, 1)),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", (3, 1, 2)),
    (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", (3, 2, 1)),
    (r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$", (1, 2, 3)),
)


def reformat_date(c: Column | str) -> Column:
    """Re-print a courier date as ``MM/dd/yyyy``; text that reads as no date is kept as given.

    Numeric shapes are read from their digit groups (strict under any parser
    setting); shapes with month names or a time of day use the parser.
    """
    c = col_of(c)

    def reprint(s: Column) -> Column:
        def numeric(p: Column) -> Column:
            def part(i):
                return F.element_at(p, i).cast("int")
            return F.coalesce(*[F.when(s.rlike(shape), date_of_parts(part(y), part(m), part(d)))
                                for shape, (y, m, d) in _NUMERIC_REFORMAT])

        by_parts = let(F.split(s, "[/-]"), numeric)
        by_name = F.coalesce(*[F.when(s.rlike(shape), F.try_to_timestamp(s, F.lit(fmt)))
                               for shape, fmt in REFORMAT_SHAPES[5:]])
        return F.coalesce(F.date_format(F.coalesce(by_parts, F.to_date(by_name)), "MM/dd/yyyy"), c)

    return F.when(trim_ws(c) == "", c).otherwise(
        let(F.regexp_replace(trim_ws(c), r"^'+", ""), reprint))
