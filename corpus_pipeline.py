"""Prepare a text corpus for training: filter, deduplicate, mix and encode it.

Each stage reads what the one before it kept, as Parquet, so no stage repeats the
work of another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souqline.llm.exact_dedup import drop_copies
from souqline.llm.mixing import sample_documents
from souqline.llm.near_copies import drop_near_copies
from souqline.llm.sentencepieces import default_model, encode_texts, load_pieces
from souqline.llm.toxicity import fit_toxicity, with_toxicity
from souqline.session import run_dir
from souqline.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the model learned from ``labels`` scores below one half."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return with_toxicity(docs, model, "_toxicity").filter("_toxicity < 0.5").drop("_toxicity")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample whose tokens are spread over sources, languages and topics as targeted."""
    return sample_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    return encode_texts(docs, load_pieces(default_model()), restored="restored").select(
        "doc_id", "source", "lang", F.size("ids").alias("n_pieces"), "ids", "restored")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_similar),
    ("mixing", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written below ``spark.checkpoint.dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
