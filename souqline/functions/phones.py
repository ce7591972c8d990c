"""Phone numbers typed as free text.

Phones are identifiers: they stay strings.  Every rule maps Arabic-Indic digits
to ASCII first, then works on the digit string with built-in regular
expressions, so the cleaning runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from souqline.functions.text import WS, ascii_digits, col_of, let, trim_ws

# Local-number rules per order country, on the digit string: an optional
# international or trunk prefix, then the captured local part.
LOCAL_RULES = {
    "KSA": r"^(?:966|00966|0)?(5[0-9]{8})$",
    "UAE": r"^(?:971|00971|0)?(5[0-9]{8})$",
    "QATAR": r"^(?:974|00974|0)?([3567][0-9]{7})$",
    "BAHRAIN": r"^(?:973|00973|0)?([136][0-9]{7})$",
}

# Strict rules used before a manifest is sent: the 00 prefix is rejected and
# UAE mobiles need a known second digit.
STRICT_LOCAL_RULES = {
    "UAE": r"^(?:971|0)?(5[024568][0-9]{7})$",
    "QATAR": r"^(?:974|0)?([3567][0-9]{7})$",
    "BAHRAIN": r"^(?:973|0)?([136][0-9]{7})$",
}

# Country codes whose numbers the call audit treats as foreign Gulf numbers.
GULF_CODES = ("971", "973", "966", "974")


def digits(c: Column | str) -> Column:
    """Only the digits of a cell (Arabic-Indic mapped to ASCII); '' when none."""
    return F.regexp_replace(ascii_digits(col_of(c)), r"[^0-9]", "")


def phone_key(c: Column | str, min_len: int = 7) -> Column:
    """Matching key of a phone: digits without leading zeros, null if shorter than ``min_len``."""
    k = F.regexp_replace(digits(c), r"^0+", "")
    return F.when(F.length(k) >= min_len, k)


def audit_key(c: Column | str) -> Column:
    """Key used to compare dialled numbers with lead exports.

    A trailing ``.0`` left by a spreadsheet float is dropped, then non-digits,
    then leading zeros.
    """
    s = F.regexp_replace(col_of(c), r"\.0$", "")
    return F.regexp_replace(digits(s), r"^0+", "")


def without_gulf_code(key: Column) -> Column:
    """``key`` without its leading Gulf country code, null when it has none."""
    return F.when(F.substring(key, 1, 3).isin(*GULF_CODES), F.substr(key, F.lit(4)))


def phone_category(key: Column) -> Column:
    """Indian (10 digits or prefix 91), Excluded (a Gulf code) or Other."""
    return (F.when((F.length(key) == 10) | key.startswith("91"), F.lit("Indian"))
             .when(F.substring(key, 1, 3).isin(*GULF_CODES), F.lit("Excluded"))
             .otherwise(F.lit("Other")))


def clean_phone(c: Column | str) -> Column:
    """A usable phone number out of a free-text cell, or null.

    An extension (``ext 12``, ``x 3``) is cut off.  If only digits remain once
    separators are removed they are the number; otherwise the first run of 7 to
    13 digits, or failing that all digit runs joined.  The result must be 7 to 13
    digits long.
    """
    raw = col_of(c)

    def from_cut(cut: Column) -> Column:
        compact = F.regexp_replace(cut, r"(?U)[\s\-.()+]", "")
        groups = F.regexp_extract_all(cut, F.lit("([0-9]+)"), 1)

        def pick(g: Column) -> Column:
            lone = F.filter(g, lambda x: F.length(x).between(7, 13))
            return (F.when(compact.rlike(r"^[0-9]+$"), compact)
                     .when(F.size(lone) > 0, F.element_at(lone, 1))
                     .when(F.size(g) > 0, F.array_join(g, "")))

        return let(pick(groups), lambda p: F.when(F.length(p).between(7, 13), p))

    def from_trimmed(s: Column) -> Column:
        cut = trim_ws(F.regexp_replace(
            s, r"(?isU)" + WS + r"+(?:ext|extension|x|extn)[\s.\-#]*[0-9].*$", ""))
        missing = (s == "") | (F.lower(s) == "nan")
        return F.when(~missing, let(cut, from_cut))

    return F.when(raw.isNotNull(), let(trim_ws(ascii_digits(raw)), from_trimmed))


def is_indian(c: Column | str) -> Column:
    """Digits start with 91 and are at least 11 long."""
    d = digits(c)
    return F.coalesce(d.startswith("91") & (F.length(d) >= 11), F.lit(False))


def local_part(c: Column | str, country: Column) -> Column:
    """Local part of a number under its country's rule, else all its digits.

    Null when the cell is empty, ``nan``/``None`` or has no digits.
    """
    raw = col_of(c)

    def from_digits(d: Column) -> Column:
        value = None
        for name, pattern in LOCAL_RULES.items():
            branch = F.when(d.rlike(pattern), F.regexp_extract(d, pattern, 1)).otherwise(d)
            value = (F.when(country == name, branch) if value is None
                     else value.when(country == name, branch))
        return F.when(d != "", value.otherwise(d))

    missing = raw.isNull() | trim_ws(raw).isin("", "nan", "None")
    return F.when(~missing, let(digits(raw), from_digits))


def strict_local_part(d: Column, country: Column) -> Column:
    """Local part under the strict manifest rule of the country; null when it fails."""
    out = None
    for name, pattern in STRICT_LOCAL_RULES.items():
        branch = F.when(d.rlike(pattern), F.regexp_extract(d, pattern, 1))
        out = F.when(country == name, branch) if out is None else out.when(country == name, branch)
    return out
