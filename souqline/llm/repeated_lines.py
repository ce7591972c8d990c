"""Remove lines that an earlier document already has.

Most lines occur once, and those never leave their task.  Two Bloom filters over
line hashes tell which may occur again: one holds what was seen at least once, the
other what was seen again.  Every task fills its own pair; merging two pairs moves
what both have seen once into the second filter.  Only lines that the merged second
filter knows are shuffled, as texts, and a group-by finds the document that keeps
each of them.  A filter never misses a repeat, so wrong hits cost work, not results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souqline.llm.sieve import may_be_wanted
from souqline.llm.textbytes import mix, slices, span_hashes
from souqline.session import shared_dir
from souqline.sources.tables import read_table

# Code points below which a line is never removed.
LEAST_LENGTH = 10
# Lines for each 64-bit word of a filter; a line sets three bits of its word.
WORD_LINES = 4
# Words of a filter at most (64 MB).  A corpus of more than 33 million lines fills it further,
# so that more lines than need be are shuffled.
MOST_WORDS = 1 << 23
# Words that are merged at once.
PART_WORDS = 1 << 12

_SPACES = " \t\n\x0b\x0c\r"


@dataclass
class Lines:
    """All lines of some texts, and what is compared of those that are long enough."""

    lists: pa.Array  # the lines of each text
    long: np.ndarray  # places of the long ones among all lines
    rows: np.ndarray  # their texts
    keys: pa.Array  # without white space around them, A-Z as a-z
    hashes: np.ndarray


def lines_of(texts: pa.Array, least: int) -> Lines:
    """Split texts (null: empty) at line feeds; lines of ``least`` code points or more are long."""
    lists = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), "\n")
    keys = pc.ascii_lower(pc.utf8_trim(lists.flatten(), characters=_SPACES))
    long = pc.greater_equal(pc.utf8_length(keys), least)
    keys = pa.concat_arrays([keys.filter(long)])
    offsets = np.frombuffer(keys.buffers()[1], np.int64)[:len(keys) + 1] if len(keys) else np.zeros(1, np.int64)
    data = np.frombuffer(keys.buffers()[2], np.uint8) if offsets[-1] else np.zeros(0, np.uint8)
    return Lines(lists, np.flatnonzero(long.to_numpy(zero_copy_only=False)), pc.list_parent_indices(lists).filter(long).to_numpy(),
                 keys, span_hashes(data, offsets[:-1], offsets[1:]))


class SeenFilters:
    """Two Bloom filters: hashes seen at least once, and those seen again."""

    def __init__(self, words: int):
        self.once = np.zeros(words, np.uint64)
        self.again = np.zeros(words, np.uint64)

    @staticmethod
    def place(hashes: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
        """The word of each hash and its three bits there."""
        one = np.uint64(1)
        bits = [one << ((hashes >> np.uint64(shift)) & np.uint64(63)) for shift in (0, 6, 12)]
        return (hashes >> np.uint64(20)) & np.uint64(words - 1), bits[0] | bits[1] | bits[2]

    def add(self, rows: np.ndarray, hashes: np.ndarray) -> None:
        """Add the lines of some documents; a line repeated within one document counts once."""
        order = np.lexsort((rows, hashes))
        rows, hashes = rows[order], hashes[order]
        same = hashes[1:] == hashes[:-1]
        new = np.append(True, ~same | (rows[1:] != rows[:-1]))[:len(hashes)]
        hashes = hashes[new]
        at, bits = self.place(hashes, len(self.once))
        known = (self.once[at] & bits) == bits
        known[1:] |= hashes[1:] == hashes[:-1]
        np.bitwise_or.at(self.again, at[known], bits[known])
        np.bitwise_or.at(self.once, at, bits)


def _fill(words: int, least: int):
    """The filters of one task, in parts; parts without a line are left out."""
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = SeenFilters(words)
        for rows, _, _ in slices(batches):
            lines = lines_of(rows.column("text"), least)
            seen.add(lines.rows, lines.hashes)
        once, again = (x.reshape(-1, min(words, PART_WORDS)) for x in (seen.once, seen.again))
        for part in np.flatnonzero(once.any(axis=1)):
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([once[part].tobytes()], pa.binary()),
                                              pa.array([again[part].tobytes()], pa.binary())], names=["part", "once", "again"])
    return fill


def _merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The second filter over all tasks, from rows sorted by part."""
    current, once, again = None, None, None
    for batch in batches:
        for part, more_once, more_again in batch.itertuples(index=False):
            more_once, more_again = (np.frombuffer(x, np.uint64) for x in (more_once, more_again))
            if part == current:
                again = again | more_again | (once & more_once)
                once = once | more_once
            else:
                if current is not None:
                    yield pd.DataFrame({"part": [current], "again": [again.tobytes()]})
                current, once, again = part, more_once, more_again
    if current is not None:
        yield pd.DataFrame({"part": [current], "again": [again.tobytes()]})


def repeated_hashes(texts: DataFrame, least: int = LEAST_LENGTH) -> np.ndarray:
    """Bloom filter of the hashes of all lines that several documents may have."""
    lines = texts.agg(F.sum(F.regexp_count("text", F.lit("\n")) + 1)).first()[0] or 0
    words = min(MOST_WORDS, 1 << max(6, (lines // WORD_LINES).bit_length()))
    parts = (texts.select("text").mapInArrow(_fill(words, least), "part int, once binary, again binary")
             .repartition("part").sortWithinPartitions("part")
             .mapInPandas(_merge, "part int, again binary").toPandas())
    again = np.zeros(words, np.uint64).reshape(-1, min(words, PART_WORDS))
    for part, bits in zip(parts["part"], parts["again"]):
        again[part] = np.frombuffer(bits, np.uint64)
    return again.ravel()


def _suspects(shared, least: int):
    """Each document's distinct lines that may occur in another document."""
    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        again = shared.value
        for rows, _, _ in slices(batches):
            lines = lines_of(rows.column("text"), least)
            at, bits = SeenFilters.place(lines.hashes, len(again))
            hit = np.flatnonzero((again[at] & bits) == bits)
            found = pa.table({"doc_id": rows.column("doc_id").take(pa.array(lines.rows[hit])), "hash": lines.hashes[hit].view(np.int64),
                              "line": lines.keys.take(pa.array(hit)).cast(pa.string())})
            yield from found.group_by(["doc_id", "hash", "line"]).aggregate([]).to_batches()
    return suspects


def _cut(least: int):
    """Texts without the lines whose hashes are listed beside them."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in slices(batches):
            lines = lines_of(rows.column("text"), least)
            gone = rows.column("gone")
            in_text = lambda hashes, owners: mix(hashes + mix(owners))
            stays = np.ones(len(lines.lists.flatten()), bool)
            stays[lines.long[np.isin(in_text(lines.hashes, lines.rows),
                                     in_text(gone.flatten().to_numpy().view(np.uint64), pc.list_parent_indices(gone).to_numpy()))]] = False
            ends = np.append(0, np.cumsum(stays))[np.append(0, np.cumsum(pc.list_value_length(lines.lists).to_numpy()))]
            kept = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), lines.lists.flatten().filter(pa.array(stays)).cast(pa.string()))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pc.binary_join(kept, "\n"), pc.list_value_length(lines.lists).cast(pa.int64()),
                                              pa.array(np.diff(ends))], names=["doc_id", "text", "n_lines", "n_kept"])
    return cut


def drop_repeated_lines(documents: DataFrame, least: int = LEAST_LENGTH) -> DataFrame:
    """Texts without the lines that a document with a smaller doc_id has too.

    ``documents`` needs doc_id (integer) and text; other columns are ignored.
    Lines end at a line feed and are compared without the white space around them,
    A-Z as a-z; shorter ones than ``least`` code points always stay, and so do all
    repeats within the document that keeps a line.  Returns one row per input row:
    doc_id, text (the lines that stay, joined by line feeds), n_lines, n_dropped.
    A null text is one empty line.  Rows with the same doc_id are one document;
    those without any are one as well, which comes last.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    again = spark.sparkContext.broadcast(repeated_hashes(texts, least))
    suspects = texts.mapInArrow(_suspects(again, least), "doc_id long, hash long, line string").checkpoint()
    owner = F.struct(F.col("doc_id").isNull(), F.col("doc_id"))
    # Written out, so that the join can split a line that very many documents have.
    repeated = (suspects.groupBy("line").agg(F.min(owner).alias("first"), F.max(owner).alias("last"))
                .filter("first != last").select("line", F.col("first.doc_id").alias("keeper")).checkpoint())
    gone = (suspects.join(repeated, "line").filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
            .groupBy("doc_id").agg(F.collect_set("hash").alias("gone")).checkpoint())
    flagged = may_be_wanted(texts, gone, "doc_id", "touched")
    gone = gone.withColumnRenamed("doc_id", "owner")
    touched = (flagged.filter("touched").join(gone, F.col("doc_id").eqNullSafe(F.col("owner")), "left")
               .select("doc_id", "text", F.coalesce("gone", F.array().cast("array<long>")).alias("gone"))
               .mapInArrow(_cut(least), "doc_id long, text string, n_lines long, n_kept long")
               .select("doc_id", "text", "n_lines", (F.col("n_lines") - F.col("n_kept")).alias("n_dropped")))
    text = F.coalesce("text", F.lit(""))
    return touched.unionByName(flagged.filter("NOT touched").select(
        "doc_id", text.alias("text"), (F.regexp_count(text, F.lit("\n")) + 1).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped")))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Repeated lines among all rows of ``documents``, and a digest of what is left of each text."""
    return drop_repeated_lines(read_table(spark, root, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
