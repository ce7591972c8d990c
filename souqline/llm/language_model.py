"""Score texts by how well a byte model and a word model of the corpus predict them.

The byte model is prediction by partial matching (Cleary and Witten 1984) with
escape method C: the probability of a byte comes from the longest context in
the trie that has seen it, and every context passed on the way costs an escape.
Bytes that a longer context could have predicted are excluded from the shorter
ones, so the probabilities of all 256 bytes sum to one.  The trie is counted
over all training texts, then fixed.  It stays distributed: all contexts that
end in the same two bytes are in one task, which with the few shortest contexts
is all that their bytes' probabilities depend on.

The word model adds one to every count.

Frequent words and bytes in context are looked up in tables of fixed size that
every task holds; the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souqline.llm.textbytes import HashedKeys, slices, word_hashes
from souqline.session import shared_dir
from souqline.sources.tables import read_table

# Bytes of context.
ORDER = 5
# Bytes in context whose probabilities every task holds (8 MB and an index).
COMMON_GRAMS = 1 << 19
# Bytes in context that are coded at once; a batch is cut between pairs of last context bytes.
CODED_GRAMS = 1 << 17
# Words whose counts every task holds (2 MB).
COMMON_WORDS = 1 << 17
# Documents whose crc32 of doc_id leaves this remainder are never learned from.
FOLDS, HELD_OUT = 7, 2
# Bytes that UTF-8 never uses stand for what comes before a text and for its end.
_BEFORE, _END = 0xFE, 0xFF
# Slices whose counts are merged before they leave Python.
_MERGED_SLICES = 8


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is left out of the training texts (null: no)."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string")) % FOLDS == HELD_OUT, F.lit(False))


def context_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the ORDER bytes before it as one number, and the offsets of each text.

    A text starts after ORDER start marks and ends with an end mark, which is
    predicted like any byte.
    """
    sizes = np.diff(offsets)
    begins = offsets[:-1] + (ORDER + 1) * np.arange(len(sizes)) + ORDER
    padded = np.full(len(data) + (ORDER + 1) * len(sizes), _BEFORE, np.uint8)
    real = np.ones(len(padded), bool)
    for k in range(1, ORDER + 1):
        real[begins - k] = False
    padded[begins + sizes] = _END
    inner = real.copy()
    inner[begins + sizes] = False
    padded[inner] = data
    grams = padded.astype(np.uint64)
    for k in range(1, ORDER + 1):
        grams[k:] |= padded[:-k].astype(np.uint64) << np.uint64(8 * k)
    return grams[real], offsets + np.arange(len(offsets))


def _count(kind: int, values: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
    keys, inverse = np.unique(np.concatenate(values), return_inverse=True)
    totals = np.bincount(inverse, np.concatenate(counts), len(keys)).astype(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)),
                                       pa.array(totals)], names=["kind", "key", "n"])


def _count_corpus(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words (kind 0) and of bytes in context (kind 1)."""
    kept: tuple[list, list, list, list] = ([], [], [], [])

    def flush() -> Iterator[pa.RecordBatch]:
        for kind in (0, 1):
            if kept[2 * kind]:
                yield _count(kind, kept[2 * kind], kept[2 * kind + 1])
        for part in kept:
            part.clear()

    for _, data, offsets in slices(batches):
        for kind, values in enumerate((word_hashes(data, offsets)[0], context_grams(data, offsets)[0])):
            keys, counts = np.unique(values, return_counts=True)
            kept[2 * kind].append(keys)
            kept[2 * kind + 1].append(counts)
        if len(kept[0]) == _MERGED_SLICES:
            yield from flush()
    yield from flush()


class Trie:
    """Code lengths of bytes in context from the counts of all nodes."""

    def __init__(self, order: np.ndarray, grams: np.ndarray, counts: np.ndarray):
        """``grams`` hold ``order`` context bytes and the byte that follows them."""
        grams = grams.astype(np.uint64)
        self.nodes, self.counts, self.contexts, self.facts = [], [], [], []
        for level in range(ORDER + 1):
            here = order == level
            nodes = HashedKeys(grams[here])
            sizes = counts[here][nodes.order].astype(float)
            own = nodes.keys[:-1] >> np.uint64(8)
            names, back = np.unique(own, return_inverse=True)
            contexts = HashedKeys(names)
            total = np.bincount(back, sizes, len(names))
            symbols = np.bincount(back, minlength=len(names)).astype(float)
            # What its symbols count for in the context one byte shorter.
            shorter = np.zeros(len(names))
            if level:
                mask = np.uint64((1 << (8 * level)) - 1)
                parents = self.nodes[-1].find(nodes.keys[:-1] & mask)
                shorter = np.bincount(back, self.counts[-1][parents], len(names))
            self.nodes.append(nodes)
            self.counts.append(sizes)
            self.contexts.append(contexts)
            # The last column is for contexts that were never seen.
            self.facts.append(np.pad(np.stack([total, symbols, shorter])[:, contexts.order], ((0, 0), (0, 1))))

    def code(self, grams: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each gram, from the longest context down."""
        result = np.zeros(len(grams))
        open_ = np.arange(len(grams))
        gone, gone_symbols = np.zeros(len(grams)), np.zeros(len(grams))
        for level in range(ORDER, -1, -1):
            own = grams[open_] & np.uint64((1 << (8 * (level + 1))) - 1)
            context = self.contexts[level].find(own >> np.uint64(8))
            seen = context >= 0
            total, symbols, shorter = self.facts[level][:, context]
            left, left_symbols = total - gone, symbols - gone_symbols
            node = self.nodes[level].find(own)
            hit = node >= 0
            result[open_[hit]] += np.log10(self.counts[level][node[hit]] / (left + left_symbols)[hit])
            escape = ~hit & seen & (left_symbols > 0)
            result[open_[escape]] += np.log10(left_symbols[escape] / (left + left_symbols)[escape])
            gone, gone_symbols = shorter[~hit], symbols[~hit]
            open_ = open_[~hit]
        result[open_] -= np.log10(256 - gone_symbols)
        return result


def _code(shared):
    """Probabilities of the wanted grams, from rows sorted by the last two context bytes."""
    def code(rows: pa.Table) -> pa.RecordBatch:
        lower, lower_counts = shared.value
        keys, counts = rows.column("key").to_numpy().view(np.uint64), rows.column("n").to_numpy()
        seen = counts > 0
        orders, grams, sizes = [np.ones(len(lower), int)], [lower], [lower_counts]
        for order, of, n in ((0, lower, lower_counts), *((k, keys[seen], counts[seen]) for k in range(2, ORDER + 1))):
            names, back = np.unique(of & np.uint64((1 << (8 * (order + 1))) - 1), return_inverse=True)
            orders.append(np.full(len(names), order))
            grams.append(names)
            sizes.append(np.bincount(back, n, len(names)))
        wanted = keys[rows.column("wanted").to_numpy()]
        codes = Trie(np.concatenate(orders), np.concatenate(grams), np.concatenate(sizes)).code(wanted)
        return pa.RecordBatch.from_arrays([pa.array(wanted.view(np.int64)), pa.array(codes)], names=["key", "code"])

    def code_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= CODED_GRAMS:
                table = pa.Table.from_batches(held)
                pairs = table.column("pair").to_numpy()
                cut = int(np.searchsorted(pairs, pairs[-1]))
                if cut:
                    yield code(table.slice(0, cut))
                    held, size = table.slice(cut).to_batches(), size - cut
        if size:
            yield code(pa.Table.from_batches(held))
    return code_all


@dataclass
class CorpusModel:
    """What the training texts say: common grams and words, all others, and the totals of the word model."""

    common: HashedKeys
    codes: np.ndarray  # log10 probabilities of the common grams
    grams: DataFrame  # counts of all bytes in their longest context: key, n
    lower: Broadcast  # counts of all bytes after one byte: grams, counts
    words: HashedKeys
    word_counts: np.ndarray
    texts: int
    tokens: int
    distinct: int
    rare: DataFrame  # counts of the other words: key, n

    def shared(self) -> tuple:
        return self.common, self.codes, self.words, self.word_counts

    def code(self, wanted: DataFrame) -> DataFrame:
        """log10 probability (key, code) of every gram in column ``key``, seen in training or not."""
        return _coded(self.grams.withColumn("wanted", F.lit(False)).unionByName(
            wanted.select("key", F.lit(0).cast("long").alias("n"), F.lit(True).alias("wanted"))), self.lower)


def _coded(grams: DataFrame, lower: Broadcast) -> DataFrame:
    pair = F.shiftright("key", 8).bitwiseAND(F.lit(0xFFFF)).cast("int")
    return (grams.select(pair.alias("pair"), "key", "n", "wanted").repartition("pair").sortWithinPartitions("pair")
            .mapInArrow(_code(lower), "key long, code double"))


def _least_count(counts: DataFrame, most: int) -> int:
    """The smallest power of two that at most ``most`` of the counts ``n`` reach."""
    sizes = counts.agg(*[F.count_if(F.col("n") >= (1 << k)).alias(str(k)) for k in range(63)]).first()
    return next((1 << k for k in range(63) if sizes[k] <= most), 1 << 62)


def learn_corpus(texts: DataFrame, common_grams: int = COMMON_GRAMS, common_words: int = COMMON_WORDS) -> CorpusModel:
    """Count the words and bytes of every whole text in column ``text`` (null: empty).

    Only common grams and words come to the driver, both bounded by the
    arguments, which never change a score, and the 2**16 pairs of bytes.  The end
    of a text counts as a token.
    """
    spark = texts.sparkSession
    shared_dir(spark)
    counted = (texts.select("text").mapInArrow(_count_corpus, "kind int, key long, n long")
               .groupBy("kind", "key").agg(F.sum("n").alias("n")).checkpoint())
    words, grams = (counted.filter(F.col("kind") == kind).select("key", "n") for kind in (0, 1))
    pairs = grams.groupBy(F.col("key").bitwiseAND(F.lit(0xFFFF)).alias("key")).agg(F.sum("n").alias("n")).toPandas()
    lower = spark.sparkContext.broadcast((pairs["key"].to_numpy(dtype=np.int64).view(np.uint64), pairs["n"].to_numpy(dtype=np.int64)))
    least = _least_count(grams, common_grams)
    codes = _coded(grams.withColumn("wanted", F.col("n") >= least), lower).toPandas()
    common = HashedKeys(codes["key"].to_numpy(dtype=np.int64).view(np.uint64))
    number, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("key")).first()
    least = _least_count(words, common_words)
    frequent = words.filter(F.col("n") >= least).toPandas()
    table = HashedKeys(frequent["key"].to_numpy(dtype=np.int64).view(np.uint64))
    ends = texts.count()
    return CorpusModel(common, codes["code"].to_numpy(dtype=float)[common.order], grams, lower,
                       table, frequent["n"].to_numpy(dtype=float)[table.order], ends, int(number) + ends,
                       distinct + (ends > 0), words.filter(F.col("n") < least))


def _score(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, codes, table, counts = shared.value
        codes = np.append(codes, 0.0)
        gain = np.append(np.log10(counts + 1), 0.0)
        for rows, data, offsets in slices(batches):
            words, ends = word_hashes(data, offsets)
            at = table.find(words)
            known = at >= 0
            running = np.concatenate([[0], np.cumsum(known)])
            owners = np.repeat(np.arange(rows.num_rows), np.diff(ends))
            base = np.bincount(owners, gain[at], rows.num_rows).astype(float)  # without words they would be integers
            others = np.concatenate([[0], np.cumsum(~known)])[ends].astype(np.int32)
            grams, places = context_grams(data, offsets)
            at = common.find(grams)
            code = np.add.reduceat(codes[at], places[:-1])
            # Each text's other grams once, with how often they occur.
            left = np.flatnonzero(at < 0)
            texts, left = np.searchsorted(places, left, side="right") - 1, grams[left]
            order = np.lexsort((left, texts))
            texts, left = texts[order], left[order]
            first = np.flatnonzero(np.append(True, (texts[1:] != texts[:-1]) | (left[1:] != left[:-1]))[:len(left)])
            times = np.diff(np.append(first, len(left))).astype(np.int32)
            missed = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(texts[first], np.arange(rows.num_rows + 1)).astype(np.int32)),
                pa.StructArray.from_arrays([pa.array(left[first].view(np.int64)), pa.array(times)], names=["key", "times"]))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(ends) + 1), pa.array(running[ends[1:]] - running[ends[:-1]]),
                 pa.array(base), pa.array(code), pa.ListArray.from_arrays(pa.array(others), pa.array(words[~known].view(np.int64))), missed],
                names=["doc_id", "n_tokens", "n_common", "gain", "score", "others", "grams"])
    return score


def score_texts(documents: DataFrame, model: CorpusModel) -> DataFrame:
    """Word and byte scores of every whole text (null: empty).

    ``documents`` needs doc_id and text; other columns are ignored.  Returns one
    row per input row: doc_id, n_tokens (words and the end), n_known (those seen
    in training), base_score (sum of log10((count + 1) / (tokens + distinct + 1)))
    and score (log10 probability of the text under the byte model).  With no
    training text all bytes are equally likely.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model.shared())
    scored = (documents.select("doc_id", "text")
              .mapInArrow(_score(shared), "doc_id long, n_tokens long, n_common long, gain double, score double, "
                                          "others array<long>, grams array<struct<key:long,times:int>>")
              .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    rare = (scored.select("row", F.explode("others").alias("key")).join(model.rare, "key")
            .select("row", F.lit(1).alias("n_rare"), F.log10(F.col("n") + 1).alias("rare_gain"), F.lit(0.0).alias("code")))
    missed = scored.select("row", F.inline("grams"))
    coded = (missed.join(model.code(missed.select("key").distinct()), "key")
             .select("row", F.lit(0).alias("n_rare"), F.lit(0.0).alias("rare_gain"), (F.col("times") * F.col("code")).alias("code")))
    rest = rare.unionByName(coded).groupBy("row").agg(*[F.sum(c).alias(c) for c in ("n_rare", "rare_gain", "code")])
    return scored.drop("others", "grams").join(rest, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0)) + F.lit(int(model.texts > 0))).alias("n_known"),
        (F.col("gain") + F.coalesce("rare_gain", F.lit(0.0)) + F.lit(float(np.log10(model.texts + 1)))
         - F.col("n_tokens") * F.lit(float(np.log10(model.tokens + model.distinct + 1)))).alias("base_score"),
        (F.col("score") + F.coalesce("code", F.lit(0.0))).alias("score"))


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all rows of ``documents``, learned from those outside the held-out fold."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    model = learn_corpus(documents.filter(~held_out("doc_id")))
    return score_texts(documents, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
