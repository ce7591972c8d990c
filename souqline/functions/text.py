"""Text normalisation for hand-typed sheet cells.

All helpers return Spark Columns, so they compile into whole-stage code and run
on the executors.  White space follows Python's notion of it (Unicode white
space plus the ASCII separators), because the sheets were cleaned with Python
``strip``/``split`` before.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Arabic-Indic digits (U+0660..U+0669) and extended Arabic-Indic digits
# (U+06F0..U+06F9), each followed by the ASCII digit it stands for.
ARABIC_INDIC_DIGITS = "٠١٢٣٤٥٦٧٨٩"
EXTENDED_ARABIC_INDIC_DIGITS = "۰۱۲۳۴۵۶۷۸۹"
ASCII_DIGITS = "0123456789"

# One white space character, Unicode-aware.
WS = r"[\s\x1c-\x1f]"
_WS_RUN = r"(?U)" + WS + "+"
_WS_EDGES = r"(?U)^" + WS + "+|" + WS + "+$"

# Sentinel words that mean "missing", per report family, compared after norm().
# The empty string is always one of them, and a null cell reads as ''.
SENTINELS = {
    "strict": ("", "NAN", "NONE", "N/A", "UNKNOWN", "0"),
    "dashboard": ("", "NAN", "NONE", "N/A", "0"),
    "feed": ("", "NAN", "NONE", "N/A", "0", "0.0", "NAT", "<NA>"),
    "queue": ("", "NAN", "0"),
    "category": ("", "NAN", "NONE", "N/A", "UNKNOWN"),
    "unattended": ("", "NAN"),
    "unattended_wide": ("", "NAN", "NONE", "N/A", "UNMARKED"),
}


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body`` (a Column function).

    Spark does not share a subexpression that appears inside several branches
    of a ``when``/``coalesce``, so a cleaned value used by every branch would be
    recomputed per branch; binding it as the variable of a one-element
    ``transform`` computes it once.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def ascii_digits(c: Column | str) -> Column:
    """Map Arabic-Indic digits to ASCII digits."""
    return F.translate(col_of(c), ARABIC_INDIC_DIGITS + EXTENDED_ARABIC_INDIC_DIGITS,
                       ASCII_DIGITS + ASCII_DIGITS)


def trim_ws(c: Column | str) -> Column:
    """Strip leading and trailing white space of any kind; null stays null."""
    return F.regexp_replace(col_of(c), _WS_EDGES, "")


def collapse_ws(c: Column | str) -> Column:
    """Trim and collapse inner white space runs to one space; null stays null.

    After every run becomes one plain space, the edges can only be plain
    spaces, so one regular expression pass and a plain trim suffice.
    """
    return F.trim(F.regexp_replace(col_of(c), _WS_RUN, " "))


def norm(c: Column | str) -> Column:
    """Trim, collapse inner white space and upper-case; null reads as ''."""
    return F.upper(collapse_ws(F.coalesce(col_of(c), F.lit(""))))


def upper_trim(c: Column | str) -> Column:
    """Trim and upper-case, keeping null; inner spaces are left alone."""
    return F.upper(trim_ws(c))


def lower_collapse(c: Column | str) -> Column:
    """Lower-case, trim and collapse inner white space; null stays null."""
    return F.lower(collapse_ws(c))


def is_blank(c: Column | str) -> Column:
    """True when the cell is null or only white space."""
    c = col_of(c)
    return c.isNull() | (trim_ws(c) == "")


def nonblank_or_null(c: Column | str) -> Column:
    """The trimmed text, or null when it is empty."""
    t = trim_ws(c)
    return F.when(t != "", t)


def is_sentinel(c: Column | str, profile: str) -> Column:
    """True when norm(c) is one of the profile's missing-value words."""
    return norm(c).isin(*SENTINELS[profile])


def has_value(c: Column | str, profile: str) -> Column:
    return ~is_sentinel(c, profile)


def caller_name(c: Column | str) -> Column:
    """The user part of ``Name (extension)``: the text before the first ' ('."""
    return F.substring_index(col_of(c), " (", 1)


def agent_part(c: Column | str) -> Column:
    """The agent name in ``Name - Team (ext)``: text before the first ' - ' or ' ('."""
    return F.regexp_replace(col_of(c), r"(?s)( - | \().*$", "")


def route_label(c: Column | str) -> Column:
    """A status turned into a route name: spaces become underscores."""
    return F.regexp_replace(col_of(c), " ", "_")
