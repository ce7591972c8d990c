"""Toxicity scores from a sparse logistic regression trained with FTRL-proximal.

A text is the set of its hashed words, word pairs and pairs that skip one word.
FTRL-proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches",
KDD 2013) gives every feature its own learning rate and an L1 penalty, so almost
all weights end as exact zeros and the few others travel to every task as one
small broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from souqline.llm.textbytes import mix, slices, word_hashes
from souqline.sources.tables import read_table

# Features are hashed to this many places, which bounds the model (float32: 4 MB).
FEATURE_BITS = 20
# Labelled documents to learn from; more hardly move the weights.  The one task
# that trains holds their features, about 6 KB each.
TRAINING_DOCUMENTS = 8_192
# Every document whose crc32 of doc_id leaves 0 modulo this is held out.
HELD_OUT_FOLD = 5


@dataclass(frozen=True)
class Ftrl:
    """Settings of the learner: per-coordinate rate alpha / (beta + sqrt(sum of squares))."""

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 10.0
    l2: float = 0.0
    epochs: int = 12
    batch: int = 16


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(document, feature) of every word, word pair and pair around one word; may repeat."""
    words, at = word_hashes(data, offsets, letters_only=True)
    documents = np.repeat(np.arange(len(at) - 1), np.diff(at))
    shift = np.uint64(64 - FEATURE_BITS)
    owners, features = [documents], [(words >> shift).astype(np.int32)]
    for gap in (1, 2):
        if len(words) > gap:
            same = documents[gap:] == documents[:-gap]
            pairs = mix(words[:-gap] * np.uint64(2 * gap + 1) + (words[gap:] >> np.uint64(1)))
            owners.append(documents[gap:][same])
            features.append((pairs[same] >> shift).astype(np.int32))
    return np.concatenate(owners), np.concatenate(features)


def _distinct(documents: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.unique((documents.astype(np.int64) << FEATURE_BITS) | features)
    return keys >> FEATURE_BITS, (keys & ((1 << FEATURE_BITS) - 1)).astype(np.int32)


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in slices(batches):
        documents, features = _distinct(*text_features(data, offsets))
        cuts = np.searchsorted(documents, np.arange(rows.num_rows + 1))
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), rows.column("toxic"),
             pa.array([features[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())],
            names=["doc_id", "toxic", "features"])


def train_ftrl(features: list[np.ndarray], labels: np.ndarray, settings: Ftrl = Ftrl()) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression on sets of features."""
    size = 1 << FEATURE_BITS
    z, n = np.zeros(size), np.zeros(size)
    bias, bias_squares = 0.0, 0.0
    order = np.random.default_rng(0)

    def weights(at: np.ndarray) -> np.ndarray:
        pull = np.sign(z[at]) * settings.l1 - z[at]
        rate = (settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2
        return np.where(np.abs(z[at]) <= settings.l1, 0.0, pull / rate)

    for _ in range(settings.epochs):
        shuffled = order.permutation(len(labels))
        for start in range(0, len(labels), settings.batch):
            chosen = shuffled[start:start + settings.batch]
            lengths = np.array([len(features[i]) for i in chosen])
            flat = np.concatenate([features[i] for i in chosen])
            at, back = np.unique(flat, return_inverse=True)
            w = weights(at)
            rows = np.repeat(np.arange(len(chosen)), lengths)
            margins = np.clip(bias + np.bincount(rows, w[back], len(chosen)), -35, 35)
            errors = 1 / (1 + np.exp(-margins)) - labels[chosen]
            gradient = np.bincount(back, errors[rows], len(at))
            rate_change = (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / settings.alpha
            z[at] += gradient - rate_change * w
            n[at] += gradient ** 2
            bias_squares += errors.sum() ** 2
            bias -= settings.alpha * errors.sum() / (settings.beta + np.sqrt(bias_squares))
    return weights(np.arange(size)).astype(np.float32), float(bias)


def _train(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["doc_id", "features"])  # one order, so that a retry learns the same
    features = [np.frombuffer(x, np.int32) for x in rows["features"]]
    weights, bias = train_ftrl(features, rows["toxic"].to_numpy(dtype=float))
    used = np.flatnonzero(weights)
    return pd.DataFrame({"feature": np.append(used, -1), "weight": np.append(weights[used].astype(float), bias)})


def fit_toxicity(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> tuple[np.ndarray, float]:
    """Learn from at most ``limit`` labelled documents, chosen by a hash of doc_id.

    ``documents`` needs doc_id and text, ``labels`` doc_id and toxic (0 or 1;
    other values are left out, and a document with both counts as toxic).  A
    document whose held-out remainder is 0 is never used.  Without any label
    the model scores every text 0.5.
    """
    known = (labels.filter(F.col("toxic").isin(0, 1) & ~held_out("doc_id"))
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    rows = documents.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    learned = (rows.select("doc_id", "toxic", "text")
               .mapInArrow(_training_rows, "doc_id long, toxic int, features binary")
               .groupBy().applyInPandas(_train, "feature int, weight double")
               .toPandas())  # one row for each nonzero weight, 2**FEATURE_BITS at most
    weights = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
    used = learned[learned["feature"] >= 0]
    weights[used["feature"].to_numpy(dtype=int)] = used["weight"]
    return weights, float(learned.loc[learned["feature"] < 0, "weight"].sum())


def held_out(doc_id: str):
    """Whether a document belongs to the fold that no model learns from (null: no)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % HELD_OUT_FOLD == 0, F.lit(False))


def with_toxicity(documents: DataFrame, model: tuple[np.ndarray, float], name: str = "toxicity") -> DataFrame:
    """``documents`` with a score between 0 and 1 for every whole text (null: empty).

    All columns are kept; one that is already called ``name`` is replaced.
    """
    documents = documents.drop(name)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value
        for rows, data, offsets in slices(batches):
            owners, features = text_features(data, offsets)
            counted = weights[features] != 0
            owners, features = _distinct(owners[counted], features[counted])
            margins = bias + np.bincount(owners, weights[features], rows.num_rows)
            scores = 1 / (1 + np.exp(-np.clip(margins, -35, 35)))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(scores)], names=[*rows.schema.names, name])

    return documents.mapInArrow(score, StructType([*documents.schema, StructField(name, DoubleType())]))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all rows of ``documents``, learned from ``labels`` outside the held-out fold."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    model = fit_toxicity(documents, read_table(spark, root, "labels"))
    return with_toxicity(documents, model, "score").select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
