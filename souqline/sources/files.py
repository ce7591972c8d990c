"""Scanning sheet exports: CSV files, many tabs of many workbooks, and reports with a preamble."""

from __future__ import annotations

import csv
import re
from collections.abc import Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from souqline.functions.text import trim_ws
from souqline.operators.conform import (conform_schema, dedupe_headers, drop_junk_columns, header_name,
                                        normalize_headers, union_sources)
from souqline.operators.joins import small_side
from souqline.sources.records import csv_headers, csv_records

def scan_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """A CSV export with a header row; quoted cells may span lines.

    Without a schema every column is read as text (no type inference), which is
    what sheet cells are.
    """
    reader = (spark.read.option("header", "true").option("multiLine", "true")
                   .option("escape", '"').option("inferSchema", "false"))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def scan_tabs(spark: SparkSession, root: str, columns: Iterable[str],
              aliases: Mapping[str, Iterable[str]] | None = None,
              include: Iterable[str] | None = None, exclude: Iterable[str] | None = None,
              prefix: str | None = None) -> DataFrame:
    """CSV exports of many tabs of many workbooks as one table of text ``columns``.

    ``root`` holds ``workbook=<name>/tab=<name>/`` folders; tabs are chosen by
    allow-list, deny-list or case-insensitive prefix.  Columns are matched by
    name, so tabs may order, repeat or lack headers as they like: names are
    compared in snake case, a second QTY is ``qty.1``, and a missing column is
    null.  Tabs with the same header are read together.  Only the headers pass
    through the driver, read by one job for all files.  Empty files are skipped.
    The result also has ``workbook``, ``tab`` and ``landed_at``, when the file was written.
    """
    include = None if include is None else set(include)
    exclude = set(exclude or ())
    reader = (spark.read.option("header", "true").option("multiLine", "true")
                   .option("escape", '"').option("basePath", root))
    layouts: dict[tuple[str, ...], list[str]] = {}
    for uri, header in csv_headers(spark, root):
        path = unquote(uri)
        tab = unquote(re.search(r"/tab=([^/]*)/", path).group(1))
        if (tab in exclude or (include is not None and tab not in include)
                or not tab.lower().startswith((prefix or "").lower())):
            continue
        layouts.setdefault(header, []).append(re.sub(r"([\\\[\]{}*?])", r"\\\1", path))

    columns, lineage = list(columns), ["workbook", "tab", "landed_at"]
    frames = [spark.createDataFrame([], ", ".join(f"{c} string" for c in [*columns, "workbook", "tab"])
                                    + ", landed_at timestamp_ntz")]
    for header, paths in layouts.items():
        cells = [f"_c{i}" for i in range(len(header))]
        schema = ", ".join(f"{c} string" for c in [*cells, "workbook", "tab"])
        rows = reader.schema(schema).csv(paths).select(
            *cells, "workbook", "tab",
            F.col("_metadata.file_modification_time").cast("timestamp_ntz"))
        named = normalize_headers(rows.toDF(*header, *[f"_{c}" for c in lineage]), "snake")
        named = drop_junk_columns(dedupe_headers(named, sep="."))
        frames.append(conform_schema(named, [*columns, *lineage],
                                     {**(aliases or {}), **{c: [f"_{c}"] for c in lineage}}))
    return union_sources(frames)


def scan_with_preamble(spark: SparkSession, path: str, header_row: int,
                       style: str = "upper") -> DataFrame:
    """Report exports whose header is record ``header_row`` (1-based) under title rows.

    Quoted cells may span lines, and every cell stays text (phone numbers too).
    Each file is read by its own header; files are joined by column name.  The
    file and record number of each row are kept.  Only the distinct headers
    pass through the driver, and a large file is read by several tasks.  Without
    any text at ``path`` there are no rows.
    """
    records = csv_records(spark, path)
    headers = records.filter(F.col("record_no") == header_row).select("source_file", F.col("record").alias("_header"))
    layouts = sorted(h for h, in headers.select("_header").distinct().collect() if h)
    if not layouts and records.isEmpty():
        return spark.createDataFrame([], "source_file string, line_no long")
    if not layouts:
        raise ValueError(f"no record {header_row} in {path}")
    rows = (records.filter((F.col("record_no") > header_row) & (trim_ws("record") != ""))
                   .join(small_side(headers), "source_file"))
    frames = []
    for header in layouts:
        names = [header_name(h, style) or f"_c{i}"
                 for i, h in enumerate(next(csv.reader(header.splitlines(keepends=True))))]
        cells = ", ".join(f"_c{i} string" for i in range(len(names)))
        parsed = (rows.filter(F.col("_header") == header)
                      .select("source_file", F.col("record_no").alias("line_no"),
                              F.from_csv("record", cells, {"escape": '"', "multiLine": "true"}).alias("_r"))
                      .select("source_file", "line_no", "_r.*"))
        frames.append(dedupe_headers(parsed.toDF("source_file", "line_no", *names)))
    return union_sources(frames)


def tag_lineage(df: DataFrame, pattern: str | None = None, out_col: str = "source_tag") -> DataFrame:
    """Add the source file of each row and, with ``pattern``, the value it encodes.

    ``pattern`` is a regular expression with one group over the file path, e.g.
    ``Summary_([0-9-]+)`` for the date in a tab name.
    """
    out = df if "source_file" in df.columns else df.withColumn("source_file", F.col("_metadata.file_path"))
    if pattern:
        out = out.withColumn(out_col, F.regexp_extract("source_file", pattern, 1))
    return out
