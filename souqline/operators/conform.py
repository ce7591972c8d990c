"""Conforming hand-kept sheets: headers, schemas, blank rows, and the layout of written sheets.

Sheet exports drift: headers repeat, carry newlines, are blank or numeric, and
a tab may lack a column another tab has.  These operators bring such frames
to one fixed shape with plain ``select``/``toDF`` projections and built-in
expressions, so they cost nothing beyond the scan.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable, Mapping
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souqline.functions.dates import wall_clock_literal
from souqline.functions.text import is_blank, trim_ws

_JUNK_HEADER = re.compile(r"^[0-9.]*$")


# ---------------------------------------------------------------------------
# Headers and schemas
# ---------------------------------------------------------------------------

def header_name(name: str, style: str = "upper") -> str:
    """Normalised header: ``upper`` trims, upper-cases and turns newlines (and
    any white space run) into one space, so ``TRACKING \\nNUMBER`` matches
    ``TRACKING NUMBER``; ``snake`` lower-cases, trims and turns white space runs
    and ``/`` into ``_``."""
    if style == "upper":
        return re.sub(r"\s+", " ", name).strip().upper()
    if style == "snake":
        return re.sub(r"[\s/]+", "_", name.strip().lower())
    raise ValueError(f"unknown header style {style!r}")


def normalize_headers(df: DataFrame, style: str = "upper") -> DataFrame:
    """Rename every column to its normalised header (positional, so repeats survive)."""
    return df.toDF(*[header_name(c, style) for c in df.columns])


def dedupe_headers(df: DataFrame, mode: str = "suffix", sep: str = "_") -> DataFrame:
    """Make repeated headers unique: ``suffix`` gives X, X_1, X_2; ``first`` keeps the first.

    A suffixed name that another column already has is passed over.
    """
    if mode not in ("suffix", "first"):
        raise ValueError(f"unknown dedupe mode {mode!r}")
    taken, seen = set(df.columns), set()
    names = {}
    for i, c in enumerate(df.columns):
        if c not in seen:
            names[i] = c
        elif mode == "suffix":
            names[i] = next(n for n in (f"{c}{sep}{k}" for k in count(1)) if n not in taken)
            taken.add(names[i])
        seen.add(c)
    positional = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    return positional.select(*[F.col(f"_c{i}").alias(n) for i, n in names.items()])


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def drop_junk_columns(df: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """Drop columns whose header is blank, only digits and dots, or listed in ``extra``."""
    extra = set(extra)
    keep = [c for c in df.columns if not _JUNK_HEADER.match(c.strip()) and c not in extra]
    return df.select(*[_quoted(c) for c in keep])


def resolve_column(df: DataFrame, candidates: Iterable[str], substring: bool = False) -> str | None:
    """The first column matching a candidate name (case-insensitive), or containing it."""
    lower = {c.lower(): c for c in df.columns}
    for cand in candidates:
        if cand.lower() in lower:
            return lower[cand.lower()]
    if substring:
        for cand in candidates:
            for c in df.columns:
                if cand.lower() in c.lower():
                    return c
    return None


def conform_schema(df: DataFrame, required: Iterable[str],
                   aliases: Mapping[str, Iterable[str]] | None = None,
                   on_missing: str = "pad") -> DataFrame | None:
    """Select, rename and order the required columns.

    A column may be found under any of its aliases (case-insensitive).  A
    missing one is padded with null (``pad``), makes the whole source be
    skipped (``skip``, returns None) or raises (``raise``).
    """
    aliases = aliases or {}
    out = []
    for name in required:
        found = resolve_column(df, [name, *aliases.get(name, ())])
        if found is None:
            if on_missing == "skip":
                return None
            if on_missing == "raise":
                raise ValueError(f"required column {name!r} is missing")
            out.append(F.lit(None).cast("string").alias(name))
        else:
            out.append(_quoted(found).alias(name))
    return df.select(*out)


def union_sources(frames: Iterable[DataFrame | None]) -> DataFrame:
    """Bag union by column name; missing columns become null and duplicates stay."""
    frames = [f for f in frames if f is not None]
    if not frames:
        raise ValueError("no sources to union")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


# ---------------------------------------------------------------------------
# Row filters
# ---------------------------------------------------------------------------

def require_nonblank(df: DataFrame, cols: Iterable[str], how: str = "all",
                     header_words: Mapping[str, str] | None = None) -> DataFrame:
    """Keep rows whose listed columns are all (or any) non-blank.

    ``header_words`` maps a column to its header text; rows repeating the
    header inside the data are dropped too.
    """
    checks = [~is_blank(c) for c in cols]
    cond = checks[0]
    for c in checks[1:]:
        cond = (cond & c) if how == "all" else (cond | c)
    for col, word in (header_words or {}).items():
        cond = cond & (F.upper(trim_ws(col)) != word.upper())
    return df.filter(cond)


# ---------------------------------------------------------------------------
# Presentation
# ---------------------------------------------------------------------------

def blank_repeats(df: DataFrame, col: str, order_by: list[str], out_col: str | None = None) -> DataFrame:
    """Show ``col`` on the first row of each run of equal values only ('' elsewhere).

    Rows are numbered within each value, so a value's rows are compared only
    with each other; the window never spans the whole table.
    """
    w = Window.partitionBy(col).orderBy(*order_by)
    shown = F.when(F.row_number().over(w) == 1, F.col(col).cast("string")).otherwise(F.lit(""))
    return df.withColumn(out_col or col, shown)


def stamp_run(df: DataFrame, as_of: dt.datetime | None = None, zone: str = "UTC",
              names: tuple[str, str] = ("run_date", "run_time")) -> DataFrame:
    """Prepend the date (yyyy-MM-dd) and time (HH:mm) of the run in ``zone``.

    ``as_of`` is a UTC wall-clock instant; without it the current time is used.
    """
    if as_of is not None:
        local = F.convert_timezone(F.lit("UTC"), F.lit(zone), wall_clock_literal(as_of))
    else:
        local = F.convert_timezone(None, F.lit(zone), F.localtimestamp())
    return df.select(F.date_format(local, "yyyy-MM-dd").alias(names[0]),
                     F.date_format(local, "HH:mm").alias(names[1]), "*")


def render_text(df: DataFrame, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Every column as text: dates formatted, nulls printed as ''."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        kind = f.dataType.typeName()
        if kind == "date":
            c = F.date_format(c, date_format)
        elif kind in ("timestamp", "timestamp_ntz"):
            c = F.date_format(c, date_format + " HH:mm:ss")
        out.append(F.coalesce(c.cast("string"), F.lit("")).alias(f.name))
    return df.select(*out)


def project_template(df: DataFrame, template: Iterable[tuple[str, str | Column]]) -> DataFrame:
    """Project rows onto an output layout: each output column is a source column
    (given by name) or a literal (given as a Column)."""
    cols = []
    for out_name, source in template:
        cols.append((source if isinstance(source, Column) else F.col(source)).alias(out_name))
    return df.select(*cols)
