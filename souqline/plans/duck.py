"""The cleaning rules written as DuckDB SQL, for reference queries that state results.

Each helper returns SQL text for one expression over a column, mirroring the
Spark Column rules in ``souqline.functions``.  The reference queries built from
them run on DuckDB over the same Parquet tables and are compared with the
Spark jobs in the tests.
"""

from __future__ import annotations

# One white space character, as Python counts white space.
WS = (r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
      r"\x{202f}\x{205f}\x{3000}]")


def trim(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def norm(x: str) -> str:
    collapsed = f"regexp_replace(coalesce({x}, ''), '{WS}+', ' ', 'g')"
    return f"upper({trim(collapsed)})"


def ascii_digits(x: str) -> str:
    return f"translate({x}, '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹', '01234567890123456789')"


def read_date(x: str) -> str:
    s = f"regexp_replace({trim(x)}, '^''+', '')"
    return (f"(CASE WHEN regexp_full_match({s}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({s}, '%d/%m/%Y') AS DATE) "
            f"WHEN regexp_full_match({s}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') "
            f"THEN CAST(try_strptime({s}, '%d-%m-%Y') AS DATE) "
            f"WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN CAST(try_strptime({s}, '%Y-%m-%d') AS DATE) END)")


def plain_decimal(x: str) -> str:
    s = trim(x)
    return (f"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
            f"THEN TRY_CAST({s} AS DECIMAL(18,2)) END)")


def amount(x: str) -> str:
    runs = f"regexp_extract_all({ascii_digits(f'coalesce({x}, {chr(39) * 2})')}, '[0-9]+')"
    chunked = ("list_sum(list_transform(range(0, length(r) // 3), "
               "lambda i: CAST(substr(r, i * 3 + 1, 3) AS BIGINT)))")
    value = (f"CASE WHEN length(r) > 3 AND length(r) % 3 = 0 THEN {chunked} "
             f"ELSE coalesce(TRY_CAST(r AS BIGINT), 0) END")
    return f"CAST(coalesce(list_sum(list_transform({runs}, lambda r: {value})), 0) AS BIGINT)"


def in_list(values) -> str:
    return "(" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + ")"


def count_if(cond: str) -> str:
    return f"CAST(count_if({cond}) AS BIGINT)"


def digits(x: str) -> str:
    return f"regexp_replace({ascii_digits(x)}, '[^0-9]', '', 'g')"


def phone_key(x: str) -> str:
    k = f"regexp_replace({digits(x)}, '^0+', '')"
    return f"(CASE WHEN length({k}) >= 7 THEN {k} END)"


def audit_key(x: str) -> str:
    return f"regexp_replace({digits(f"regexp_replace({x}, '[.]0$', '')")}, '^0+', '')"


def read_12h_time(x: str) -> str:
    repaired = f"regexp_replace({trim(x)}, '([0-9]{{4}})([0-9])', '\\1 \\2')"
    return (f"(CASE WHEN regexp_full_match({repaired}, "
            f"'[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}} ?[AaPp][Mm]') "
            f"THEN try_strptime(upper(regexp_replace({repaired}, ' ?([AaPp][Mm])$', ' \\1')), "
            f"'%d/%m/%Y %I:%M %p') END)")


def hms_seconds(x: str) -> str:
    s = trim(x)
    pat = "'([0-9]+):([0-5][0-9]):([0-5][0-9])'"
    return (f"(CASE WHEN regexp_full_match({s}, {pat}) THEN "
            f"CAST(regexp_extract({s}, {pat}, 1) AS BIGINT) * 3600 + "
            f"CAST(regexp_extract({s}, {pat}, 2) AS BIGINT) * 60 + "
            f"CAST(regexp_extract({s}, {pat}, 3) AS BIGINT) END)")


def clean_phone(x: str) -> str:
    """The phone-extraction rule (see ``souqline.functions.phones.clean_phone``)."""
    s = trim(ascii_digits(x))
    cut = trim(f"(regexp_split_to_array({s}, '(?i){WS}+(?:ext|extension|x|extn)[{WS[1:-1]}.#-]*[0-9]'))[1]")
    compact = f"regexp_replace({cut}, '[{WS[1:-1]}().+-]', '', 'g')"
    groups = f"regexp_extract_all({cut}, '[0-9]+')"
    lone = f"list_filter({groups}, lambda g: length(g) BETWEEN 7 AND 13)"
    picked = (f"(CASE WHEN regexp_full_match({compact}, '[0-9]+') THEN {compact} "
              f"WHEN len({lone}) > 0 THEN {lone}[1] "
              f"WHEN len({groups}) > 0 THEN array_to_string({groups}, '') END)")
    missing = f"({x} IS NULL OR {s} = '' OR lower({s}) = 'nan')"
    return f"(CASE WHEN NOT {missing} AND length({picked}) BETWEEN 7 AND 13 THEN {picked} END)"
