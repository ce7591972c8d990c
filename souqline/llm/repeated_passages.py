"""Remove passages that already occurred earlier in the corpus, byte by byte.

Every 100-byte string has an anchor: the piece of it with the smallest hash.
Neighbouring strings with one anchor make a run of text.  Equal strings have
equal anchors, so a shuffle by anchor brings their runs together, and a run
whose anchor occurs only once never enters it.  Inside a repeated passage whole
runs are equal; those travel as hashes.  Where runs of one anchor differ, as at
the edges of a passage, their text goes along, and each shard sorts its suffixes
(see :mod:`souqline.llm.suffix_sort`).  Equal strings then stand side by side,
and all but the earliest are repeats.

An anchor with too many differing runs for one shard is divided: its strings are
told apart by where in them the anchor stands, in halves, and by the bytes that
all strings of a half have in common.  Halves are divided again where needed, down
to single strings, so no phrase is too common to sort.

A run that a task meets several times is sent once, so one that a third of
all documents share costs one entry per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souqline.llm.sieve import SIEVE_BITS, may_be_wanted
from souqline.llm.suffix_sort import suffix_order
from souqline.llm.textbytes import INVERSE, MULTIPLIER, mix, power_table, slices
from souqline.session import shared_dir
from souqline.sources.tables import read_table

LENGTH = 100
ANCHOR_BYTES = 32
# Text that is sorted at once; a shard is cut between anchors.
SHARD_BYTES = 1 << 22
# Runs that may share an anchor if they differ; about one shard of text.
SHARED_RUNS = 1 << 14

RANGE = "doc_id long, start long, end long"


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with one anchor: document, first start, last start, anchor hash, anchor place.

    Starts count from the beginning of ``data``.  Strings within one document only.
    """
    gram, count = min(ANCHOR_BYTES, length), len(data)
    none = np.zeros(0, np.int64)
    if count < length:
        return none, none, none, none.view(np.uint64), none
    sums = np.zeros(count + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power_table(MULTIPLIER, count), out=sums[1:])
    hashes = mix((sums[gram:] - sums[:-gram]) * power_table(INVERSE, count)[:count - gram + 1])
    # Smallest of each window, as hash and place in one number, from minima within blocks.
    width = length - gram + 1
    packed = np.full(-(-len(hashes) // width) * width + width, np.iinfo(np.uint64).max, np.uint64)
    packed[:len(hashes)] = hashes >> np.uint64(32) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    blocks = packed.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:count - length + 1], ahead[width - 1:width + count - length]) & np.uint64(0xFFFFFFFF)
    sizes = np.maximum(np.diff(offsets) - length + 1, 0)
    owners = np.repeat(np.arange(len(sizes)), sizes)
    starts = np.repeat(offsets[:-1] - np.cumsum(sizes) + sizes, sizes) + np.arange(len(owners))
    places = least[starts].astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (owners[1:] != owners[:-1]) | (places[1:] != places[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts))[:len(first)] - 1
    return owners[first], starts[first], starts[last], hashes[places[first]], places[first]


def _contents(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each piece, equal for equal pieces."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power_table(MULTIPLIER, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[begins]) * power_table(INVERSE, len(data) + 1)[begins] + (ends - begins).astype(np.uint64))


def divided_runs(data: np.ndarray, offsets: np.ndarray, length: int, crowded: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs as from :func:`anchored_runs`, divided while their anchor is ``crowded``.

    Returns document, first start, last start, anchor hash, and the hash that
    the anchor was divided from (0: none).  Equal strings still get equal anchors.
    """
    owners, first, last, anchors, places = anchored_runs(data, offsets, length)
    # Least and most bytes that the strings of a run may have ahead of the anchor.
    low, high = np.zeros(len(first), np.int64), np.full(len(first), length - min(ANCHOR_BYTES, length))
    runs, done = (owners, first, last, anchors, np.zeros(len(first), np.uint64), places, low, high), []
    while len(crowded):
        divide = np.isin(runs[3], crowded) & (runs[6] < runs[7])
        done.append([x[~divide] for x in runs])
        if not divide.any():
            break
        owners, first, last, anchors, _, places, low, high = (x[divide] for x in runs)
        middle = (low + high) // 2
        halves = [(owners, np.maximum(first, places - middle), last, anchors, places, low, middle),
                  (owners, first, np.minimum(last, places - middle - 1), anchors, places, middle + 1, high)]
        owners, first, last, origins, places, low, high = (np.concatenate(x) for x in zip(*halves))
        owners, first, last, origins, places, low, high = (x[first <= last] for x in (owners, first, last, origins, places, low, high))
        common = _contents(data, places - low, places - high + length)
        runs = owners, first, last, mix(common + (low * length + high + 1).astype(np.uint64)), origins, places, low, high
    return tuple(np.concatenate(x) for x in zip(*done))[:5] if done else runs[:5]


def _count_runs(length: int, crowded: np.ndarray, latest: np.ndarray):
    """Distinct runs of each slice; only those divided from the ``latest`` crowded anchors, if there are any."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in slices(batches):
            _, first, last, anchors, origins = divided_runs(data, offsets, length, crowded)
            if len(latest):
                first, last, anchors = (x[np.isin(origins, latest)] for x in (first, last, anchors))
            contents, at, counts = np.unique(_contents(data, first, last + length), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchors[at].view(np.int64)), pa.array(contents.view(np.int64)),
                                              pa.array(counts > 1)], names=["anchor", "content", "again"])
    return count


def _shared_runs(texts: DataFrame, length: int) -> tuple[DataFrame, np.ndarray]:
    """Contents of runs that are equal to others or differ from others of their anchor, and all crowded anchors."""
    around = Window.partitionBy("anchor")
    crowded = latest = np.zeros(0, np.uint64)
    shared = None
    # After so many halvings every string is on its own, and its runs cannot differ.
    for left in range(length.bit_length(), -1, -1):
        runs = (texts.mapInArrow(_count_runs(length, crowded, latest), "anchor long, content long, again boolean")
                .repartition("anchor").groupBy("anchor", "content")
                .agg(F.count(F.lit(1)).alias("n"), F.max("again").alias("again"))
                .withColumn("differing", F.min("content").over(around) != F.max("content").over(around))
                .withColumn("crowded", F.when(F.col("differing") & (F.sum("n").over(around) > SHARED_RUNS) & F.lit(left > 0), F.col("anchor")))
                .select("content", ((F.col("n") > 1) | F.col("again")).alias("equal"), "differing", "crowded")
                .filter("equal OR differing").checkpoint())
        kept = runs.filter("crowded IS NULL").drop("crowded")
        shared = kept if shared is None else shared.unionByName(kept)
        latest = runs.filter("crowded IS NOT NULL").select("crowded").distinct().toPandas()["crowded"].to_numpy(dtype=np.int64).view(np.uint64)
        if not len(latest):
            break
        crowded = np.concatenate([crowded, latest])
    return shared, crowded


_SLOT_SHIFT = 64 - (SIEVE_BITS - 1).bit_length()


def _bitmap(rows: DataFrame) -> np.ndarray:
    """The leading bits of ``content`` as a bitmap of SIEVE_BITS bits."""
    slot = F.shiftrightunsigned("content", _SLOT_SHIFT) + 1
    parts = (rows.groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).toPandas())
    bits = np.zeros(SIEVE_BITS // 8, np.uint8)
    for bucket, part in zip(parts["bucket"], parts["bits"]):
        bits[(bucket - 1) * 4096:bucket * 4096] = np.frombuffer(part, np.uint8)
    return bits


def _marked(bits: np.ndarray, contents: np.ndarray) -> np.ndarray:
    slots = (contents >> np.uint64(_SLOT_SHIFT)).astype(np.int64)
    return (bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def _send(shared, length: int):
    """Runs that may repeat, with text where other runs share their anchor.

    A run that this task has already sent from an earlier place is a repeat for
    certain; it goes without its content.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        equal, differing, crowded = shared.value
        sent: dict[int, tuple[int, int]] = {}
        for rows, data, offsets in slices(batches):
            owners, first, last, anchors, _ = divided_runs(data, offsets, length, crowded)
            contents = _contents(data, first, last + length)
            compare = _marked(differing, contents)
            kept = compare | _marked(equal, contents)
            owners, first, last, anchors, contents, compare = (x[kept] for x in (owners, first, last, anchors, contents, compare))
            ids = rows.column("doc_id").to_numpy()[owners]
            starts, ends = first - offsets[owners], last + length
            raw, texts, known = data.tobytes(), [], np.zeros(len(ids), bool)
            for row, (content, owner, a, b, whole) in enumerate(zip(
                    contents.tolist(), zip(ids.tolist(), starts.tolist()), first.tolist(), ends.tolist(), compare.tolist())):
                if sent.get(content, owner) < owner:
                    known[row] = True
                    texts.append(None)
                else:
                    sent[content] = owner
                    texts.append(raw[a:b] if whole else None)
            # Certain repeats meet no others, so they need not go where their anchor does.
            anchors[known] = mix(ids[known] + starts[known])
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors.view(np.int64)), pa.array(contents.view(np.int64), mask=known), pa.array(ids),
                 pa.array(starts), pa.array(starts + ends - first), pa.array(texts, pa.binary())],
                names=["anchor", "content", "doc_id", "start", "end", "text"])
    return send


def _ranges(documents: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(documents), pa.array(starts), pa.array(ends)], names=["doc_id", "start", "end"])


def _later(groups: np.ndarray, documents: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first entry of each group by document and place, and all that come after it.

    Entries at the very place of the first, from a repeated row, are neither.
    """
    order = np.lexsort((places, documents, groups))
    new = np.ones(len(order), bool)
    new[1:] = groups[order[1:]] != groups[order[:-1]]
    first = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    return order[new], order[(documents[order] != documents[first]) | (places[order] != places[first])]


def repeated_ranges(anchors: np.ndarray, contents: np.ndarray, documents: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                    data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges (document, start, end) that strings with an earlier equal one cover."""
    sizes = np.diff(offsets)
    # Equal runs: the earliest stands for all, the others are repeats as a whole.
    single, copies = _later(contents, documents, starts)
    single = np.sort(single[sizes[single] > 0])
    _, group, in_group = np.unique(anchors[single], return_inverse=True, return_counts=True)
    single = single[in_group[group] > 1]
    found = [(documents[copies], starts[copies], ends[copies])]
    if len(single):
        # One text: pieces as letters from 2 on, a 1 after each, a 0 at the end.
        lengths = sizes[single]
        begins = np.cumsum(lengths + 1) - lengths - 1
        text = np.ones(int((lengths + 1).sum()) + 1, np.uint16)
        text[-1] = 0
        inner = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        text[np.repeat(begins, lengths) + inner] = data[np.repeat(offsets[single], lengths) + inner].astype(np.uint16) + 2
        piece = np.repeat(np.arange(len(single)), lengths + 1)
        whole = np.append(np.arange(len(text) - 1) - begins[piece] + length <= lengths[piece], False)
        order = suffix_order(text, length)
        order = order[whole[order]]
        # Length of the common prefix of neighbours, as far as it matters.
        four = text.astype(np.uint64)
        for k in (1, 2, 3):
            four[:-k] |= text[k:].astype(np.uint64) << np.uint64(16 * k)
        alike = np.arange(1, len(order))
        for step in [*range(0, length - 3, 4), length - 4]:
            alike = alike[four[order[alike] + step] == four[order[alike - 1] + step]]
        new = np.ones(len(order), bool)
        new[alike] = False
        group = np.cumsum(new)
        owners = single[piece[order]]
        places = starts[owners] + order - begins[piece[order]]
        at = np.sort(order[_later(group, documents[owners], places)[1]])
        if len(at):
            cut = np.flatnonzero(np.append(True, np.diff(at) != 1))
            first, last = at[cut], at[np.append(cut[1:], len(at)) - 1]
            owners = single[piece[first]]
            begin = starts[owners] + first - begins[piece[first]]
            found.append((documents[owners], begin, begin + last - first + length))
    return tuple(np.concatenate(part) for part in zip(*found))


def _judge(length: int):
    """Shards of whole anchors, in order, to the ranges that repeat."""
    def sort(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        texts = rows.column("text").to_pylist()
        offsets = np.cumsum([0, *[len(t or b"") for t in texts]])
        data = np.frombuffer(b"".join(t for t in texts if t), np.uint8)
        columns = [rows.column(c).to_numpy() for c in ("anchor", "content", "doc_id", "start", "end")]
        return _ranges(*repeated_ranges(*columns, data, offsets, length))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            known = batch.column("content").is_null()
            repeats = batch.filter(known)
            yield _ranges(*[repeats.column(c) for c in ("doc_id", "start", "end")])
            batch = batch.filter(pc.invert(known))
            if not batch.num_rows:
                continue
            held.append(batch)
            size += batch.nbytes
            if size >= SHARD_BYTES:
                table = pa.Table.from_batches(held)
                anchors = table.column("anchor").to_numpy()
                cut = int(np.searchsorted(anchors, anchors[-1]))
                if cut:
                    yield sort(table.slice(0, cut))
                    held = table.slice(cut).combine_chunks().to_batches()
                    size = sum(b.nbytes for b in held)
        if held:
            yield sort(pa.Table.from_batches(held))
    return judge


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the ranges out of each text."""
    for rows, data, offsets in slices(batches):
        kept, spans = [], []
        for row, ranges in enumerate(rows.column("ranges").to_pylist()):
            text = data[offsets[row]:offsets[row + 1]]
            steps = np.zeros(len(text) + 1, np.int64)
            for r in ranges or ():
                steps[min(r["start"], len(text))] += 1
                steps[min(r["end"], len(text))] -= 1
            gone = np.cumsum(steps)[:-1] > 0
            edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
            kept.append(text[~gone].tobytes())
            spans.append([{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])])
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(np.diff(offsets)), pa.array(kept, pa.binary()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], names=["doc_id", "n_bytes", "kept", "spans"])


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Take out every byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier is in a document with a smaller doc_id, or further ahead in the same
    one; overlaps count, and strings are compared as given, not after removal.
    ``documents`` needs doc_id (integer) and text (null: empty); other columns
    are ignored.  Returns one row per input row: doc_id, n_bytes, kept (the
    remaining bytes, which may end inside a character) and spans (start and end
    of each removed run).  Rows that share a doc_id are read as one document, so
    they don't repeat each other at equal places; rows without one stay whole.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    long_enough = texts.filter(F.col("doc_id").isNotNull() & (F.octet_length("text") >= length))
    runs, crowded = _shared_runs(long_enough, length)
    bits = spark.sparkContext.broadcast((_bitmap(runs.filter("equal")), _bitmap(runs.filter("differing")), crowded))
    ranges = (long_enough.mapInArrow(_send(bits, length), "anchor long, content long, doc_id long, start long, end long, text binary")
              .repartition("anchor").sortWithinPartitions("anchor")
              .mapInArrow(_judge(length), RANGE).checkpoint())
    flagged = may_be_wanted(texts, ranges.select("doc_id"), "doc_id", "touched")
    by_document = ranges.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    schema = "doc_id long, n_bytes long, kept binary, spans array<struct<start:long,end:long>>"
    cut = flagged.filter("touched").join(by_document, "doc_id", "left").select("doc_id", "text", "ranges").mapInArrow(_cut, schema)
    whole = flagged.filter(~F.col("touched")).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.col("text").cast("binary").alias("kept"),
        F.array().cast("array<struct<start:long,end:long>>").alias("spans"))
    return cut.unionByName(whole)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What remains of all rows of ``documents`` without repeated passages of 100 bytes."""
    return remove_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
