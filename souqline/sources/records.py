"""Records of CSV files, also where a large file is read by several tasks.

A quoted cell may hold line breaks, so a line is a record only if an even number of quotes
stands before it.  Every part of a file counts its own quotes; the sums of the parts before
it tell whether it begins inside a cell.  So no task needs more than its part of a file.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souqline.operators.joins import small_side

# A quoted header cell may hold line breaks; the whole header lies within these lines of a file.
HEADER_LINES = 100


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(source_file, record_no, record) of all CSV files at ``path``; numbers start at 1 in each file.

    Blank lines are records too.  Line breaks inside a record stay, its own is removed.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("at"), "value",
        (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"))
    before = Window.partitionBy("source_file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = lambda name: F.coalesce(F.sum(name).over(before), F.lit(0))
    parts = lines.groupBy("source_file", "part").agg(F.sum("quotes").alias("own")).select("source_file", "part", earlier("own").alias("quotes_before"))
    in_part = Window.partitionBy("source_file", "part").orderBy("at")
    quotes = F.col("quotes_before") + F.coalesce(F.sum("quotes").over(in_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    begun = (lines.join(small_side(parts), ["source_file", "part"])
             .withColumn("begins", (quotes % 2 == 0).cast("int"))
             .withColumn("number", F.sum("begins").over(in_part.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    # The first lines of a part may end the last record of an earlier one.
    counts = begun.groupBy("source_file", "part").agg(F.sum("begins").alias("own")).select("source_file", "part", earlier("own").alias("records_before"))
    text = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("part", "at", "value"))), lambda line: line["value"]), "\n")
    return (begun.join(small_side(counts), ["source_file", "part"])
            .groupBy("source_file", (F.col("records_before") + F.col("number")).alias("record_no"))
            .agg(F.regexp_replace(text, r"\r\z", "").alias("record")))


def _headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first record of each file, from the lines of file beginnings in order."""
    current, lines = None, []

    def parsed() -> Iterator[pa.RecordBatch]:
        header = next(csv.reader([f"{line}\n" for line in lines]), None)
        if header:
            yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([[h.lstrip("\ufeff") for h in header]])], names=["file", "header"])

    for batch in batches:
        files = batch.column("file").dictionary_encode()
        codes = files.indices.to_numpy()
        start = 0
        while start < len(codes):
            # Lines of a file stand together, so all beyond its first ones are skipped at once.
            rest = (codes[start:] != codes[start]).nonzero()[0]
            end = start + int(rest[0]) if len(rest) else len(codes)
            name = files.dictionary[int(codes[start])].as_py()
            if name != current:
                yield from parsed()
                current, lines = name, []
            lines += batch.column("value").slice(start, min(end - start, HEADER_LINES - len(lines))).to_pylist()
            start = end
    yield from parsed()


def csv_headers(spark: SparkSession, root: str) -> list[tuple[str, tuple[str, ...]]]:
    """(file, header cells) of every CSV file below ``root`` that isn't empty, read by one job."""
    lines = spark.read.option("recursiveFileLookup", "true").text(root).filter("_metadata.file_block_start = 0").select(F.col("_metadata.file_path").alias("file"), "value")
    return sorted((row.file, tuple(row.header)) for row in lines.mapInArrow(_headers, "file string, header array<string>").collect())
