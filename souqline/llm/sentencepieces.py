"""Encode texts with a SentencePiece model, and decode them, in numpy batches.

A text falls into words that no piece crosses.  Distinct words of equal length
advance together through one Viterbi pass: for each end position the hashes of
all substrings that end there probe the sorted keys of the pieces, the best
candidate is kept and a back pointer stored.

What "best" means depends on the model.  For a unigram model it is the largest
sum of piece scores.  A BPE model has merge priorities instead, whose sums mean
nothing; there a candidate counts only if merging would have left it apart from
the piece before it.  Exactly one candidate per position passes, and following
the back pointers gives the pieces that merging gives.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from souqline.llm.textbytes import INVERSE, MULTIPLIER, buffer_of, mix, power_table, slices
from souqline.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
# Encoded words a task remembers; it starts anew beyond them.
REMEMBERED_WORDS = 1 << 18
# Bytes of words that go through the Viterbi pass at once.
WORD_BYTES = 1 << 17
# Pieces turned into text at once.
DECODED_AT_ONCE = 1 << 19

NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6
UNIGRAM, BPE = 1, 2
_START, _NONE = -2, -1


class SortedKeys:
    """Look up many 64-bit keys at once; a bitmap of their leading bits turns most misses away."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        self.shift = np.uint64(64 - max(16, len(keys).bit_length() + 5))
        self.seen = np.zeros(1 << (64 - int(self.shift)), bool)
        self.seen[self._slot(self.keys)] = True

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(MULTIPLIER)) >> self.shift

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Value of each key, or -1."""
        found = np.full(keys.shape, _NONE, np.int32)
        likely = np.nonzero(self.seen[self._slot(keys)])
        probes = keys[likely]
        at = np.minimum(np.searchsorted(self.keys, probes), len(self.keys) - 1)
        found[likely] = np.where(self.keys[at] == probes, self.values[at], _NONE)
        return found


def _key(piece: bytes) -> int:
    values = np.frombuffer(piece, np.uint8).astype(np.uint64) + np.uint64(1)
    return int((values * power_table(MULTIPLIER, len(piece))).sum())


class Pieces:
    """The tables of one model: sorted piece keys, scores, merge halves, piece bytes."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        if proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only models that leave the text as it is can be decoded exactly")
        self.model = model
        self.encoder = None
        self.bpe = proto.trainer_spec.model_type == BPE
        self.prefix = proto.normalizer_spec.add_dummy_prefix
        texts = [p.piece.replace("▁", " ") for p in proto.pieces]
        kinds = np.array([p.type for p in proto.pieces])
        self.scores = np.array([p.score for p in proto.pieces])
        usable = [i for i, k in enumerate(kinds) if k in (NORMAL, USER_DEFINED)]
        ids = {texts[i]: i for i in usable}
        self.bytes = np.full(256, int(np.flatnonzero(kinds == UNKNOWN)[0]), np.int32)
        for i in np.flatnonzero(kinds == BYTE):
            self.bytes[int(texts[i][3:5], 16)] = i
        self.fallback = bool((kinds == BYTE).any())
        self.halves = np.full((len(texts), 2), _NONE, np.int32)
        if self.bpe:
            usable = [i for i in usable if self._merge(texts[i], ids)]
            pairs = [(ids[t[:k]], ids[t[k:]], i) for i in usable for t in [texts[i]]
                     for k in range(1, len(t)) if t[:k] in ids and t[k:] in ids]
            pairs = np.array(pairs, dtype=np.uint64).reshape(-1, 3)
            self.merges = SortedKeys(pairs[:, 0] << np.uint64(32) | pairs[:, 1], pairs[:, 2].astype(np.int32))
        # When a piece is formed: pieces of higher score first, characters are there from the start.
        self.rank = np.where(self.halves[:, 0] == _NONE, -1.0, -self.scores)
        keys = np.array([_key(texts[i].encode()) for i in usable], dtype=np.uint64)
        self.keys = SortedKeys(keys, np.array(usable, dtype=np.int32))
        self.longest = max((len(texts[i].encode()) for i in usable), default=1)
        self.newline_alone = not any("\n" in texts[i] and len(texts[i]) > 1 for i in usable)
        self.words_apart = not any(" " in texts[i].lstrip(" ") for i in usable)
        shown = [bytes([int(t[3:5], 16)]) if k == BYTE else t.encode() if k in (NORMAL, USER_DEFINED)
                 else " ⁇ ".encode() if k == UNKNOWN else b"" for t, k in zip(texts, kinds)]
        self.shown = np.frombuffer(b"".join(shown), np.uint8)
        self.shown_at = np.cumsum([0, *map(len, shown)])

    def _merge(self, text: str, ids: dict[str, int]) -> bool:
        """Note the last merge that forms ``text``; False if merging never ends in this piece."""
        parts = list(text)
        while len(parts) > 1:
            best = max(((self.scores[ids[a + b]], -k) for k, (a, b) in enumerate(zip(parts, parts[1:]))
                        if a + b in ids), default=None)
            if best is None:
                return False
            k = -best[1]
            if len(parts) == 2:
                self.halves[ids[text]] = [ids.get(parts[0], _NONE), ids.get(parts[1], _NONE)]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return True

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves these neighbours as two pieces.

        Goes back in time at the border between them: the side formed last is
        split again, and a merge across the border that would have come before
        that step rules the pair out.  Equal merges happen from left to right.
        """
        result = np.ones(len(left), dtype=bool)
        at = np.flatnonzero(left >= 0)
        left, right = left[at].astype(np.int64), right[at].astype(np.int64)
        limit = np.full(len(at), np.inf)
        while len(at):
            merged = self.merges.find((left << 32 | right).astype(np.uint64))
            crossed = (merged >= 0) & (-self.scores[merged] < limit)
            result[at[crossed]] = False
            undo_left = self.rank[left] > self.rank[right]
            go_on = ~crossed & (np.maximum(self.rank[left], self.rank[right]) >= 0)
            limit = np.where(undo_left, self.rank[left], np.nextafter(self.rank[right], np.inf))[go_on]
            left, right = (np.where(undo_left, self.halves[left, 1], left)[go_on],
                           np.where(undo_left, right, self.halves[right, 0])[go_on])
            at = at[go_on]
        return result

    def encode_words(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of words of one length (a row of bytes each): ids one after another, and counts."""
        count, length = words.shape
        rows = np.arange(count)
        sums = np.zeros((count, length + 1), np.uint64)
        np.cumsum((words.astype(np.uint64) + np.uint64(1)) * power_table(MULTIPLIER, length), axis=1, out=sums[:, 1:])
        inverse = power_table(INVERSE, length)
        best = np.full((count, length + 1), -np.inf)
        best[:, 0] = 0
        last = np.full((count, length + 1), _START, np.int32)
        token = np.zeros((count, length + 1), np.int32)
        back = np.zeros((count, length + 1), np.int32)
        character = np.zeros(count, np.int64)
        worst = self.scores.min() - 10
        for end in range(1, length + 1):
            low = max(0, end - self.longest)
            found = self.keys.find((sums[:, end, None] - sums[:, low:end]) * inverse[low:end])
            word, start = np.nonzero((found >= 0) & (best[:, low:end] > -np.inf))
            piece = found[word, start]
            value = np.full(found.shape, -np.inf)
            if self.bpe:
                kept = self.apart(last[word, start + low], piece)
                value[word[kept], start[kept]] = 0
            else:
                value[word, start] = best[word, start + low] + self.scores[piece]
            chosen = value.argmax(axis=1)
            best[:, end] = value[rows, chosen]
            token[:, end] = last[:, end] = found[rows, chosen]
            back[:, end] = chosen + low
            whole = np.ones(count, bool) if end == length else (words[:, end] & 0xC0) != 0x80
            unknown = np.flatnonzero(whole & (best[:, end] == -np.inf))
            if len(unknown):
                begin = character[unknown]
                best[unknown, end] = 0 if self.bpe else best[unknown, begin] + worst
                last[unknown, end] = _START
                token[unknown, end] = self.bytes[words[unknown, end - 1]]
                back[unknown, end] = end - 1 if self.fallback else begin
                for step in range(1, min(4, end) if self.fallback else 1):
                    more = unknown[end - step > begin]
                    token[more, end - step] = self.bytes[words[more, end - step - 1]]
                    back[more, end - step] = end - step - 1
            character[whole] = end
        pieces = np.full((count, length), _NONE, np.int32)
        at = np.full(count, length)
        for column in range(length - 1, -1, -1):
            going = at > 0
            if not going.any():
                break
            pieces[going, column] = token[rows[going], at[going]]
            at[going] = back[rows[going], at[going]]
        return pieces[pieces >= 0], (pieces >= 0).sum(axis=1)


class Encoder:
    """Encodes batches of texts and remembers the words it has seen."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.library = None
        self._forget()

    def _forget(self) -> None:
        self.words = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _learn(self, hashes: np.ndarray, data: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> None:
        """Encode new distinct words and remember them."""
        ids, counts, order = [self.ids], [], []
        # Pieces of several spaces share one priority, so their merges depend on more than neighbours.
        tied = self.pieces.bpe & (lengths > 1) & (data[begins] == 32) & (data[np.minimum(begins + 1, len(data) - 1)] == 32)
        for at in np.flatnonzero(tied):
            self.library = self.library or SentencePieceProcessor(model_proto=self.pieces.model)
            word = data[begins[at] + self.pieces.prefix:begins[at] + lengths[at]].tobytes().decode()
            found = self.library.encode(word)
            ids.append(np.array(found, np.int32))
            counts.append([len(found)])
            order.append([at])
        for length in np.unique(lengths[~tied]):
            same = np.flatnonzero((lengths == length) & ~tied)
            step = max(1, WORD_BYTES // int(length))
            for first in range(0, len(same), step):
                part = same[first:first + step]
                found, n = self.pieces.encode_words(data[begins[part, None] + np.arange(length)])
                ids.append(found)
                counts.append(n)
                order.append(part)
        counts, order = np.concatenate(counts).astype(np.int64), np.concatenate(order)
        starts = len(self.ids) + np.cumsum(counts) - counts
        by_hash = np.argsort(order)  # the hashes came in ascending order
        places = np.searchsorted(self.words, hashes)
        self.words = np.insert(self.words, places, hashes)
        self.starts = np.insert(self.starts, places, starts[by_hash])
        self.counts = np.insert(self.counts, places, counts[by_hash])
        self.ids = np.concatenate(ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the offsets of each text (null: empty)."""
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), "▁", " ")
        if self.pieces.prefix:
            filled = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string()))
            texts = pc.if_else(pc.equal(texts, ""), texts, filled)
        data, offsets = buffer_of(texts)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        begin = np.zeros(len(data), bool)
        begin[offsets[:-1][np.diff(offsets) > 0]] = True
        if self.pieces.words_apart:
            space = data == 32
            begin[1:] |= space[1:] & ~space[:-1]
            if self.pieces.newline_alone:
                line = data == 10
                begin |= line
                begin[1:] |= line[:-1]
        begins = np.flatnonzero(begin)
        ends = np.append(begins[1:], len(data))
        values = (data.astype(np.uint64) + np.uint64(1)) * power_table(MULTIPLIER, len(data))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
        hashes = mix((sums[ends] - sums[begins]) * power_table(INVERSE, len(data))[begins])
        distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.words) > REMEMBERED_WORDS:
            self._forget()
        new = ~np.isin(distinct, self.words, assume_unique=True)
        if new.any():
            self._learn(distinct[new], data, begins[first[new]], (ends - begins)[first[new]])
        at = np.searchsorted(self.words, distinct)[inverse]
        counts = self.counts[at]
        total = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.repeat(self.starts[at] - total[:-1], counts) + np.arange(total[-1])]
        return ids, total[np.searchsorted(begins, offsets)]


def decode(pieces: Pieces, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Texts of the ids between the offsets; undoes the space put before each text."""
    lengths = np.diff(pieces.shown_at)[ids]
    total = np.concatenate([[0], np.cumsum(lengths)])
    source = np.repeat((pieces.shown_at[ids] - total[:-1]).astype(np.int32), lengths)
    source += np.arange(total[-1], dtype=np.int32)
    data = pieces.shown[source]
    at = total[offsets]
    if pieces.prefix and len(data):
        filled = np.flatnonzero(np.diff(at) > 0)
        padded = filled[data[at[filled]] == 32]
        data = np.delete(data, at[padded])
        gone = np.zeros(len(at), np.int64)
        gone[padded + 1] = 1
        at = at - np.cumsum(gone)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(at.astype(np.int64).tobytes()),
                                            pa.py_buffer(data.tobytes()))


def load_pieces(path: str) -> Pieces:
    """Read a SentencePiece model file on the machine that plans the job."""
    with open(path, "rb") as file:
        return Pieces(file.read())


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_texts(documents: DataFrame, pieces: Pieces, text: str = "text", name: str = "ids",
                 restored: str | None = None) -> DataFrame:
    """``documents`` with the piece ids of every whole text in column ``name``.

    With ``restored``, a column of that name tells whether decoding the ids
    gives the text back.  Null and empty texts have no ids.  All columns are
    kept, except that new ones replace those of the same name.  The character
    U+2581 stands for a space in the model, so it comes back as one.
    """
    documents = documents.drop(name, *([restored] if restored else []))
    shared = documents.sparkSession.sparkContext.broadcast(pieces)
    added = [StructField(name, ArrayType(IntegerType()))] + ([StructField(restored, BooleanType())] if restored else [])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        known.encoder = known.encoder or Encoder(known)  # the next tasks of this worker go on with its words
        for rows, _, _ in slices(batches, text):
            ids, offsets = known.encoder.encode(rows.column(text))
            new = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))]
            if restored:
                texts = pc.fill_null(rows.column(text).cast(pa.large_string()), "")
                new.append(pc.equal(decode(known, ids, offsets), texts))
            yield pa.RecordBatch.from_arrays([*rows.columns, *new], names=[*rows.schema.names, *[f.name for f in added]])

    return documents.mapInArrow(encode, StructType([*documents.schema, *added]))


def decode_texts(encoded: DataFrame, pieces: Pieces, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its piece ids in column ``name`` (null ids: empty)."""
    encoded = encoded.drop(name)
    shared = encoded.sparkSession.sparkContext.broadcast(pieces)

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pc.fill_null(pc.list_value_length(batch.column(ids)), 0).to_numpy(zero_copy_only=False)
            ends = np.cumsum(counts)
            first = 0
            while first < batch.num_rows:  # runs of rows, so that the working arrays stay small
                done = ends[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(ends, done + DECODED_AT_ONCE, side="right")))
                rows = batch.slice(first, last - first)
                flat = rows.column(ids).flatten().to_numpy(zero_copy_only=False)
                offsets = np.concatenate([[0], ends[first:last] - done]).astype(np.int64)
                texts = decode(shared.value, flat, offsets).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*rows.columns, texts], names=[*rows.schema.names, name])
                first = last

    return encoded.mapInArrow(restore, StructType([*encoded.schema, StructField(name, StringType())]))


def load_pieces(path: str) -> Pieces:
    """Read a SentencePiece model file on the machine that plans the job."""
    with open(path, "rb") as file:
        return Pieces(file.read())


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of all rows of ``documents``, and whether decoding them gives the text back."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return encode_texts(documents, load_pieces(default_model()), restored="restored").select(
        "doc_id", F.size("ids").alias("n_pieces"), "ids", "restored")
