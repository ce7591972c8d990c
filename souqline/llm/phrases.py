"""Find phrases whose words occur together more often than apart.

Phrases are counted by dynamic itemset counting (Brin, Motwani, Ullman and Tsur 1997).
The words of the corpus are written once, as hashes, in a few shards that are then
scanned in turn, over and over.  All single words are counted from the first shard on.
A longer phrase is counted as soon as both phrases that are one word shorter have
reached the threshold, whichever shard that happens in, and for as many scans as there
are shards.  So phrases of all lengths are counted side by side, each over one full
cycle, and every count is exact.

Tasks look up in tables of fixed size in which scan a phrase reached the threshold.
Phrases that share a slot there are counted from the earliest scan of any of them, which
may count too many phrases but never miscounts one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souqline.llm.textbytes import _LOWER, mix, slices, span_hashes
from souqline.session import run_dir
from souqline.sources.tables import read_table

LONGEST = 3
LEAST_COUNT = 10
# A phrase is left out if this share (per cent) of its occurrences lies in one longer phrase.
ABSORBED = 50
SHARDS = 2
UNKNOWN_LANGUAGE = "und"
# Slots of the tables of scans at most, one byte each.
SLOTS = 1 << 24
# Words whose phrases are counted together before they leave Python.
COUNTED_WORDS = 1 << 19
# Words in a row of a shard, but for the rest of its last piece.  Readers and writers hold thousands of rows at once.
ROW_WORDS = 1 << 8
# Counts that leave Python together.
SENT_COUNTS = 1 << 16
# Parts in which the phrases of a language are ranked before the best of each part are ranked together.
RANKED_PARTS = 64

_NEVER = 255
_BITMAP_BITS = 1 << 15  # of one bitmap, as bitmap_or_agg merges them
_BREAK = np.zeros(256, dtype=bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_OUTSIDE = _BREAK.copy()
_OUTSIDE[[0x20, 0x09]] = True

SHARD_SCHEMA = "shard int, lang string, code long, n long, words binary"


def language(column: Column | str = "lang") -> Column:
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(UNKNOWN_LANGUAGE))


def _salt(name: str) -> int:
    """What tells the words of a language from those of others."""
    return int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little")


def _words_of(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hash (of word and language, never 0), piece, document, start and end of every word."""
    inside = ~_OUTSIDE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    owners = np.searchsorted(offsets, starts, side="right") - 1
    # Both grow along the text, so their sum tells pieces apart.
    pieces = np.cumsum(_BREAK[data])[starts] + owners if len(data) else starts
    codes = rows.column("lang").dictionary_encode()
    salts = np.array([_salt(name) for name in codes.dictionary.to_pylist()], np.uint64)[codes.indices.to_numpy()]
    hashes = mix(span_hashes(_LOWER[data], starts, ends) ^ salts[owners])
    return np.maximum(hashes, np.uint64(1)), pieces, owners, starts, ends


def _write_words(shards: int):
    """Rows of about ``ROW_WORDS`` words of one language, with a 0 before each piece; no piece is cut."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for rows, data, offsets in slices(batches):
            shard = rows.column("part")[0].as_py() % shards if shard is None else (shard + 1) % shards
            hashes, pieces, owners, _, _ = _words_of(rows, data, offsets)
            names = rows.column("lang").dictionary_encode()
            spoken = names.indices.to_numpy()[owners]
            for number, name in enumerate(names.dictionary.to_pylist()):
                own = np.flatnonzero(spoken == number)
                if len(own):
                    before = np.cumsum(np.append(True, pieces[own[1:]] != pieces[own[:-1]]))
                    words = np.zeros(len(own) + before[-1], np.uint64)
                    words[np.arange(len(own)) + before] = hashes[own]
                    pieces_at = np.flatnonzero(words == 0)
                    rows_at = pieces_at[np.unique(pieces_at // ROW_WORDS, return_index=True)[1]]
                    parts = np.split(words, rows_at[1:])
                    size = len(parts)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(size, shard, np.int32)), pa.array([name] * size, pa.string()), pa.array(np.full(size, np.uint64(_salt(name)).view(np.int64))),
                         pa.array(np.add.reduceat(words != 0, rows_at, dtype=np.int64)), pa.array([part.tobytes() for part in parts], pa.binary())],
                        names=["shard", "lang", "code", "n", "words"])
    return write


def _extend(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hash of phrases with one more word at the end."""
    return mix(hashes * np.uint64(3) + words)


def _slots(hashes: np.ndarray, slots: int) -> np.ndarray:
    """Slot of each hash in a table whose size is a power of two."""
    return (hashes >> np.uint64(65 - slots.bit_length())).astype(np.int64)


def _scan(shared, number: int, shards: int):
    """Counts of the phrases that scan ``number`` has to count, by their word hashes."""
    def count(held: list[tuple[int, np.ndarray]], reached: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        words = np.concatenate([own for _, own in held])
        codes, ends = np.array([code for code, _ in held]), np.cumsum([len(own) for _, own in held])
        longest = len(reached) + 1
        # Where phrases of the current size start, their hashes and the scan since which they are due.
        at = np.flatnonzero(words)
        hashes, since = words[at], np.full(len(at), -1, np.int16)
        for size in range(1, longest + 1):
            if size > 1:
                # Phrases that both begin and end with one that has reached the threshold.
                table = reached[size - 2]
                slots = table[_slots(hashes, len(table))].astype(np.int16)
                followed = np.flatnonzero(at[1:] == at[:-1] + 1)
                since = np.maximum(slots[followed], slots[followed + 1])
                at = at[followed]
                hashes = _extend(hashes[followed], words[at + size - 1])
            due = np.flatnonzero((since < number) & (number <= since + shards))
            due = at[due[np.argsort(hashes[due])]]
            new = np.zeros(len(due), bool)
            new[:1] = True
            for k in range(size):
                column = words[due + k]
                new[1:] |= column[1:] != column[:-1]
            first = np.flatnonzero(new)
            times, due = np.diff(np.append(first, len(due))), due[first]
            for start in range(0, len(due), SENT_COUNTS):
                sent = due[start:start + SENT_COUNTS]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(codes[np.searchsorted(ends, sent, side="right")], pa.int64()), *[pa.array(words[sent + k].view(np.int64)) for k in range(size)],
                     *[pa.array(np.zeros(len(sent), np.int64))] * (longest - size), pa.array(times[start:start + SENT_COUNTS])],
                    names=["code", *[f"w{k}" for k in range(longest)], "n"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for code, words in zip(batch.column("code").to_pylist(), batch.column("words")):
                held.append((code, np.frombuffer(words.as_buffer(), np.uint64)))
                size += len(held[-1][1])
                if size >= COUNTED_WORDS:
                    yield from count(held, shared.value)
                    held, size = [], 0
        if size:
            yield from count(held, shared.value)
    return scan


def _hash_of(batch: pa.RecordBatch, size: int) -> np.ndarray:
    """Hashes of phrases whose words are in columns."""
    words = [batch.column(f"w{k}").to_numpy().view(np.uint64) for k in range(size)]
    hashes = words[0]
    for word in words[1:]:
        hashes = _extend(hashes, word)
    return hashes


def _mark(size: int, slots: int):
    """Bitmaps of the slots that phrases of ``size`` words have."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(-(-slots // _BITMAP_BITS) * _BITMAP_BITS, bool)
        for batch in batches:
            seen[_slots(_hash_of(batch, size), slots)] = True
        bits = np.packbits(seen).reshape(-1, _BITMAP_BITS // 8)
        parts = np.flatnonzero(bits.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int32)), pa.array([bits[p].tobytes() for p in parts], pa.binary())], names=["part", "bits"])
    return mark


def _marked(phrases: DataFrame, size: int, slots: int) -> np.ndarray:
    """Which slots the phrases of ``size`` words have; what comes to the driver has a fixed size."""
    parts = phrases.mapInArrow(_mark(size, slots), "part int, bits binary").groupBy("part").agg(F.expr("bitmap_or_agg(bits)").alias("bits")).toPandas()
    marked = np.zeros((-(-slots // _BITMAP_BITS), _BITMAP_BITS), bool)
    for part, bits in zip(parts["part"], parts["bits"]):
        marked[part] = np.unpackbits(np.frombuffer(bits, np.uint8))
    return marked.ravel()[:slots]


def _of_size(counts: DataFrame, size: int) -> DataFrame:
    """Counts of the phrases of ``size`` words."""
    longest = len(counts.columns) - 2
    counts = counts.filter(F.col(f"w{size - 1}") != 0)
    return counts.filter(F.col(f"w{size}") == 0) if size < longest else counts


def _with_marked(shared, size: int):
    """Rows of the phrases of ``size`` words whose slots are marked."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = shared.value
        for batch in batches:
            yield batch.filter(pa.array(marked[_slots(_hash_of(batch, size), len(marked))]))
    return choose


def _frequent(counts: DataFrame, size: int, least: int, scans: int, slots: int) -> DataFrame:
    """Phrases of ``size`` words whose counts from at most ``scans`` scans add up to ``least``.

    One of the counts must then be a fair share of ``least``, so others need not be added up.
    """
    own = _of_size(counts, size)
    likely = counts.sparkSession.sparkContext.broadcast(_marked(own.filter(F.col("n") >= -(-least // scans)), size, slots))
    return (own.mapInArrow(_with_marked(likely, size), own.schema).groupBy(*own.columns[:-1])
            .agg(F.sum("n").alias("n")).filter(F.col("n") >= least))


def count_phrases(spark: SparkSession, folder: str, longest: int, least: int, shards: int, slots: int) -> DataFrame:
    """Phrases of up to ``longest`` words that occur ``least`` times: code of the language, word hashes w0, w1, ... (0: none) and n.

    ``folder`` holds the shards below ``words`` and takes the counts of each scan.
    """
    words = spark.read.schema(SHARD_SCHEMA).parquet(f"{folder}/words")
    names = ["code", *[f"w{k}" for k in range(longest)]]
    schema = ", ".join(f"{name} long" for name in [*names, "n"])
    reached = [np.full(slots, _NEVER, np.uint8) for _ in range(longest - 1)]
    latest = [-1] * (longest + 1)  # the last scan in which a phrase of this size reached the threshold
    found: list[DataFrame] = []
    number, paths = 0, []
    while len(found) < longest:
        shared = spark.sparkContext.broadcast(reached)
        paths.append(f"{folder}/counts/{number}")
        (words.filter(F.col("shard") == number % shards).select("code", "words").mapInArrow(_scan(shared, number, shards), schema)
         .groupBy(*names).agg(F.sum("n").alias("n")).write.parquet(paths[-1]))
        shared.destroy()
        for size in range(1, longest + 1):
            if size == len(found) + 1 and number >= latest[size - 1] + shards:
                # All phrases of this size have been through a full cycle.
                found.append(_frequent(spark.read.schema(schema).parquet(*paths), size, least, shards, slots).checkpoint())
                frequent = found[-1]
            elif size > len(found):
                # Until then, those that this scan alone has counted often enough make longer ones count.
                frequent = _of_size(spark.read.schema(schema).parquet(paths[-1]), size).filter(F.col("n") >= least)
            else:
                continue
            if size < longest:
                new = _marked(frequent, size, slots) & (reached[size - 1] == _NEVER)
                if new.any():
                    reached[size - 1][new] = number
                    latest[size] = number
        number += 1
    return reduce(DataFrame.unionByName, found)


def _spell(shared):
    """Texts of the words whose slots are marked, once for each task."""
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, known = shared.value, np.zeros(0, np.uint64)
        for rows, data, offsets in slices(batches):
            hashes, _, _, starts, ends = _words_of(rows, data, offsets)
            hashes, first = np.unique(hashes, return_index=True)
            new = wanted[_slots(hashes, len(wanted))] & ~np.isin(hashes, known, assume_unique=True)
            hashes, first = hashes[new], first[new]
            known = np.concatenate([known, hashes])
            text = _LOWER[data].tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array([text[a:b] for a, b in zip(starts[first], ends[first])], pa.binary()).cast(pa.string())],
                names=["word", "text"])
    return spell


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * a * a / (left * right)), exact for counts up to 10**15."""
    whole = lambda c: c.cast("decimal(16,0)")
    above = F.lit(1_000_000).cast("decimal(7,0)") * (whole(a) * whole(a)).cast("decimal(31,0)")
    return F.call_function("div", above, whole(left) * whole(right))


def _leaders(scored: DataFrame, most: int) -> DataFrame:
    """Rows that fewer than ``most`` others of their code beat by score and then count.

    A row beaten so often within a part of its code is out already, so no task sorts a whole language.
    """
    order = [F.desc("score"), F.desc("a")]
    part = F.pmod(F.xxhash64("words"), F.lit(RANKED_PARTS))
    for keys in (["code", "part"], ["code"]):
        scored = (scored.withColumn("part", part).withColumn("place", F.rank().over(Window.partitionBy(*keys).orderBy(*order)))
                  .filter(F.col("place") <= most).drop("part", "place"))
    return scored


def collocations(documents: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, absorbed: int = ABSORBED,
                 most: int | None = None, shards: int = SHARDS, slots: int = SLOTS) -> DataFrame:
    """Phrases of 2 to ``longest`` words that occur at least ``least`` times in a language.

    ``documents`` needs text (null: empty) and lang (null: ``und``); other columns are
    ignored.  Texts are cut at ``. , ; : ! ?`` and line ends, words at spaces and tabs;
    A-Z is read as a-z.  Returns lang, phrase (words joined by spaces), a (its count), l
    and r (counts of its two parts where it is cut), n (all words of the language) and
    score: floor(1000000 a a / (l r)) at the cut that makes it least, of equal cuts the
    first.  A phrase is left out if a longer one that contains it is frequent enough and
    has at least ``absorbed`` per cent of its count.  With ``most``, rows that at least so
    many of their language beat by score and then count are left out.  ``shards`` and ``slots`` (a power of
    two) never change the result.  No text, no rows.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "collocations")
    texts = documents.select("text", language().alias("lang"))
    (texts.withColumn("part", F.spark_partition_id()).mapInArrow(_write_words(shards), SHARD_SCHEMA)
     .write.partitionBy("shard").option("compression", "zstd").parquet(f"{folder}/words"))
    sizes = (spark.read.schema(SHARD_SCHEMA).parquet(f"{folder}/words")
             .groupBy("lang", "code").agg(F.sum("n").alias("n")).checkpoint())
    slots = min(slots, 1 << (4 * (sizes.agg(F.sum("n")).first()[0] or 1)).bit_length())
    counts = count_phrases(spark, folder, longest, least, shards, slots)
    names = [f"w{k}" for k in range(longest)]
    counts = counts.select("code", F.filter(F.array(*names), lambda w: w != 0).alias("words"), "n").checkpoint()
    longer = counts.filter(F.size("words") > 1)

    part = lambda start, size: F.slice("words", start, size)
    inner = (longer.filter(F.size("words") > 2)
             .select("words", "n", F.explode(F.expr("sequence(2, size(words) - 1)")).alias("size"))
             .select("n", F.explode(F.expr("transform(sequence(1, size(words) - size + 1), i -> slice(words, i, size))")).alias("words"))
             .groupBy("words").agg(F.max("n").alias("most")))
    kept = longer.join(inner, "words", "left").filter(F.col("most").isNull() | (100 * F.col("most") < absorbed * F.col("n")))
    cuts = kept.select("code", "words", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size(words) - 1)")).alias("cut")).select(
        "code", "words", "a", "cut", part(1, F.col("cut")).alias("left"), part(F.col("cut") + 1, F.size("words")).alias("right"))
    count_of = lambda side, name: counts.select(F.col("words").alias(side), F.col("n").alias(name))
    scored = (cuts.join(count_of("left", "l"), "left").join(count_of("right", "r"), "right")
              .withColumn("score", _score(F.col("a"), F.col("l"), F.col("r")))
              .groupBy("code", "words", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
              .select("code", "words", "a", "best.l", "best.r", "best.score"))
    if most is not None:
        scored = _leaders(scored, most)
    scored = scored.checkpoint()

    singles = scored.select(F.explode("words").alias("w0")).distinct()
    wanted = spark.sparkContext.broadcast(_marked(singles, 1, slots))
    spelled = texts.mapInArrow(_spell(wanted), "word long, text string").groupBy("word").agg(F.min("text").alias("text")).checkpoint()
    spoken = scored.withColumn("phrase", F.lit(""))
    for k in range(longest):
        word = spelled.select(F.col("word").alias("next"), F.col("text").alias("more"))
        spoken = (spoken.withColumn("next", F.get("words", F.lit(k))).join(word, "next", "left")
                  .withColumn("phrase", F.concat_ws(" ", F.nullif("phrase", F.lit("")), "more")).drop("next", "more"))
    return spoken.join(sizes, "code").select("lang", "phrase", "a", "l", "r", "n", "score")


def best_phrases(documents: DataFrame, most: int, **options) -> DataFrame:
    """The ``most`` best :func:`collocations` of each language by score, count and phrase, with their rank from 1."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (collocations(documents, most=most, **options).withColumn("rank", F.row_number().over(order).cast("long"))
            .filter(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 best phrases of each language over all rows of ``documents``."""
    return best_phrases(read_table(spark, root, "documents"), 2000)
