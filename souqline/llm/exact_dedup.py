"""Exact duplicates of whole texts, found by exchanging compressed fingerprints.

Texts are equal when they are identical after every run of white space (space,
tab, line feed, vertical tab, form feed, carriage return) is read as one space.
The exchange keeps whole texts out of the shuffle until they are suspects:

1. Each chunk of rows sorts its distinct 64-bit fingerprints, splits them by
   owner (equal ranges of the fingerprint space) and sends every owner one
   Golomb-Rice coded message: about 2 bits more per fingerprint than the
   entropy of a sorted random set.
2. Each owner decodes its messages and answers every chunk with a bitmap of the
   fingerprints that also came from elsewhere.
3. Rows whose fingerprint is marked, or repeats within its chunk, are suspects.
   Only their texts are shuffled, and a group-by on the full text decides.

A chunk sends a fingerprint once however many of its rows carry it, and the
final group-by combines before its shuffle, so a text held by a third of all
rows costs one row per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souqline.llm.sieve import may_be_wanted, packed, sieve
from souqline.session import shared_dir
from souqline.sources.tables import read_table

# Rows whose fingerprints are packed together; bounds the memory of one message.
CHUNK_ROWS = 1 << 16
# Fingerprints one owner decodes at once.
OWNER_PRINTS = 1 << 20

PACKED_SCHEMA = "chunk long, ids binary, id_null binary, digests binary, messages array<struct<owner:int,n:int,low:int,quotients:binary,remainders:binary>>"


def collapse_spaces(text: Column | str) -> Column:
    """The text with each run of white space as one space; null is the empty text."""
    column = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(column, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def rice_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Golomb-Rice code of ascending distinct uint64 values, as (low bits, quotients, remainders).

    Gaps are split at the bit where a geometric distribution of their mean is
    coded best; quotients are unary, remainders have a fixed width.
    """
    if not len(values):
        return 0, b"", b""
    gaps = np.diff(values, prepend=np.uint64(0))
    mean = float(values[-1]) / len(values)
    low = max(0, int(np.floor(np.log2(max(mean * np.log(2), 1.0)))))
    quotients = (gaps >> np.uint64(low)).astype(np.int64)
    unary = np.zeros(int(quotients.sum()) + len(values), dtype=np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    shifts = np.arange(low, dtype=np.uint64)
    rest = ((gaps[:, None] >> shifts) & np.uint64(1)).astype(np.uint8)
    return low, np.packbits(unary).tobytes(), np.packbits(rest).tobytes()


def rice_decode(n: int, low: int, quotients: bytes, remainders: bytes) -> np.ndarray:
    """The values that :func:`rice_encode` was given."""
    if not n:
        return np.zeros(0, dtype=np.uint64)
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)))[:n]
    gaps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(low)
    if low:
        rest = np.unpackbits(np.frombuffer(remainders, np.uint8), count=n * low).reshape(n, low)
        gaps += rest.astype(np.uint64) @ (np.uint64(1) << np.arange(low, dtype=np.uint64))
    return np.cumsum(gaps)


def _prints(digests: np.ndarray) -> np.ndarray:
    """The first eight bytes of each 32-byte digest as an unsigned number."""
    return digests.reshape(-1, 32)[:, :8].copy().view(">u8").ravel().astype(np.uint64)


def _pack(owner_bits: int):
    """Rows to one packed row per chunk, with a coded message for each owner."""
    def emit(chunk: int, parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).combine_chunks()
        ids = table.column("doc_id").combine_chunks() if table.num_rows else pa.array([], pa.int64())
        digests = np.frombuffer(b"".join(table.column("digest").to_pylist()), np.uint8)
        prints = np.unique(_prints(digests))
        shift = np.uint64(64 - owner_bits)
        owners = (prints >> shift).astype(np.int64) if owner_bits else np.zeros(len(prints), np.int64)
        messages = []
        for owner in np.unique(owners):
            own = prints[owners == owner]
            base = np.uint64(owner) << shift if owner_bits else np.uint64(0)
            low, quotients, remainders = rice_encode(own - base)
            messages.append({"owner": int(owner), "n": len(own), "low": low,
                             "quotients": quotients, "remainders": remainders})
        row = {"chunk": chunk, "ids": ids.fill_null(0).to_numpy(zero_copy_only=False).astype("<i8").tobytes(),
               "id_null": np.packbits(ids.is_null().to_numpy(zero_copy_only=False)).tobytes(),
               "digests": digests.tobytes(), "messages": messages}
        return pa.RecordBatch.from_pylist([row], schema=pa.schema([
            ("chunk", pa.int64()), ("ids", pa.binary()), ("id_null", pa.binary()), ("digests", pa.binary()),
            ("messages", pa.list_(pa.struct([("owner", pa.int32()), ("n", pa.int32()), ("low", pa.int32()),
                                             ("quotients", pa.binary()), ("remainders", pa.binary())])))]))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, rows, chunk = [], 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            chunk = batch.column("part")[0].as_py() << 32 if chunk is None else chunk
            parts.append(batch)
            rows += batch.num_rows
            if rows >= CHUNK_ROWS:
                yield emit(chunk, parts)
                parts, rows, chunk = [], 0, chunk + 1
        if parts:
            yield emit(chunk, parts)
    return pack


def _answer(messages: pd.DataFrame) -> pd.DataFrame:
    """For one owner: a bitmap per chunk of the fingerprints that other chunks sent too."""
    sets = [rice_decode(*row) for row in
            zip(messages["n"], messages["low"], messages["quotients"], messages["remainders"])]
    values = np.concatenate(sets)
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    shared = counts[inverse] > 1
    ends = np.cumsum([len(x) for x in sets])
    return pd.DataFrame({"chunk": messages["chunk"], "owner": messages["owner"],
                         "bitmap": [np.packbits(x).tobytes() for x in np.split(shared, ends[:-1])]})


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed chunks and the bitmaps they received to one row per document."""
    for batch in batches:
        for row in batch.to_pylist():
            digests = np.frombuffer(row["digests"], np.uint8)
            prints, inverse, counts = np.unique(_prints(digests), return_inverse=True, return_counts=True)
            answers = sorted(row["answers"], key=lambda a: a["owner"])
            shared = np.concatenate([np.unpackbits(np.frombuffer(a["bitmap"], np.uint8), count=a["n"])
                                     for a in answers]).astype(bool)
            n = len(inverse)
            nulls = np.unpackbits(np.frombuffer(row["id_null"], np.uint8), count=n).astype(bool)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.frombuffer(row["ids"], "<i8"), pa.int64(), mask=nulls),
                pa.array(np.full(n, row["chunk"], np.int64)), pa.array(np.arange(n)),
                pa.FixedSizeBinaryArray.from_buffers(pa.binary(32), n, [None, pa.py_buffer(row["digests"])]).cast(pa.binary()),
                pa.array((shared | (counts > 1))[inverse])], names=["doc_id", "chunk", "place", "digest", "suspect"])


def suspects(prints: DataFrame, owners: int) -> DataFrame:
    """(doc_id, chunk, place, digest, suspect) for every row of ``prints`` (doc_id, digest).

    ``chunk`` and ``place`` together are unique.  Rows with equal digests are always suspects; others
    are only where the leading 64 bits of two digests agree.
    """
    owner_bits = max(0, int(owners - 1).bit_length())
    packed = (prints.select(F.spark_partition_id().cast("long").alias("part"), "doc_id", "digest")
              .mapInArrow(_pack(owner_bits), PACKED_SCHEMA).checkpoint())
    answers = (packed.select("chunk", F.inline("messages"))
               .groupBy("owner").applyInPandas(_answer, "chunk long, owner int, bitmap binary"))
    counts = packed.select("chunk", F.inline("messages")).select("chunk", "owner", "n")
    received = (answers.join(counts, ["chunk", "owner"]).groupBy("chunk")
                .agg(F.collect_list(F.struct("owner", "n", "bitmap")).alias("answers")))
    return (packed.drop("messages").join(received, "chunk")
            .mapInArrow(_mark, "doc_id long, chunk long, place long, digest binary, suspect boolean"))


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Which documents repeat an earlier text.

    ``documents`` needs ``doc_id`` (integer) and ``text``; other columns are
    ignored.  Returns one row per input row: doc_id, keep_id (smallest doc_id of
    the equal texts), group_size, kept, text_sha256 (of the text with collapsed
    white space).  Null texts equal empty ones.  A row that occurs twice with
    the same doc_id and text is kept once; a null doc_id is kept only if its
    group has no other.  An empty table gives an empty result.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    texts = documents.select(F.col("doc_id").cast("long"), collapse_spaces("text").alias("text"))
    prints = texts.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest")).checkpoint()
    owners = max(int(spark.conf.get("spark.sql.shuffle.partitions")), prints.count() // OWNER_PRINTS)
    rows = suspects(prints, owners).checkpoint()
    marked = rows.filter("suspect")
    verified = (sieve(texts, marked).groupBy("text")
                .agg(F.count(F.lit(1)).alias("group_size"))
                .filter("group_size > 1")
                .select(F.unhex(F.sha2("text", 256)).alias("digest"), "group_size"))
    keepers = (marked.groupBy("digest")
               .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "chunk", "place")).alias("first")))
    # Written out, so that the join below can split the digest of a hot text.
    groups = verified.join(keepers, "digest").checkpoint()
    repeated = marked.join(groups, "digest", "left").select(
        "doc_id", F.coalesce("first.doc_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce((F.col("chunk") == F.col("first.chunk")) & (F.col("place") == F.col("first.place")), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
    single = rows.filter(~F.col("suspect")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
    return repeated.unionByName(single)


def drop_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each text, the one with the smallest doc_id.

    All columns are kept.  Only rows that may belong to a group of copies are
    shuffled with their texts.
    """
    verdicts = exact_duplicates(documents).select("doc_id", "group_size", "kept", F.col("text_sha256").alias("digest")).checkpoint()
    rows = packed(documents).withColumn("doc_id", F.col("document.doc_id"))
    flagged = may_be_wanted(rows, verdicts.filter("group_size > 1").select("doc_id"), "doc_id", "copied")
    keepers = verdicts.filter("kept").select(F.col("doc_id").alias("kept_id"), F.col("digest").alias("kept_digest"))
    first = (flagged.filter("copied").withColumn("digest", F.sha2(collapse_spaces("document.text"), 256))
             .join(keepers, F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("digest") == F.col("kept_digest")), "left_semi")
             .dropDuplicates(["doc_id", "digest"]))
    return flagged.filter("NOT copied").select("document").unionByName(first.select("document")).select("document.*")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates among all rows of ``documents``."""
    return exact_duplicates(read_table(spark, root, "documents"))
