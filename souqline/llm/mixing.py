"""Mix a corpus to target weights by iterative proportional fitting.

Documents fall into cells (source, language, topic) holding a number of tokens.
Raking scales the cell weights until the totals by source, by language and by
topic all match their targets; a document is then sampled with the probability
its cell needs.  Only cell totals are ever shuffled more than once, and there
are no more of them than combinations of the three values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souqline.llm.sieve import packed
from souqline.session import shared_dir
from souqline.sources.tables import read_table

MARGINS = ("source", "lang", "topic")

# Topics told apart by wording, first match wins; other texts are "general".
TOPIC_PATTERNS = {
    "licence": r"(?:[Ll]icen[cs]ed? under|[Rr]eleased under)",
    "contact": r"[A-Za-z0-9]@[A-Za-z0-9]",
    "credential": r"(?:token|secret|password|api_?key) ?[:=]",
}
# Targets between the observed shares (1) and equal shares (0).
TARGET_EXPONENT = 0.9
# Share of all tokens that the sample is to hold.  Below 1, scarce values can
# gain weight without any document being repeated.
BUDGET = 0.6
TOLERANCE = 1e-4
# Raking stops here at the latest; without a solution (a target for an empty
# combination) the margin raked last still matches.
MAX_SWEEPS = 60
SWEEPS_PER_JOB = 3


def text_topic(text: Column | str) -> Column:
    """Topic of a text by :data:`TOPIC_PATTERNS`; null and empty texts are "general"."""
    column = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    topic = F.lit("general")
    for name, pattern in reversed(TOPIC_PATTERNS.items()):
        topic = F.when(column.rlike(pattern), name).otherwise(topic)
    return topic


def token_count(text: Column | str) -> Column:
    """Number of words (runs of characters other than white space)."""
    column = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    flat = F.translate(column, "\t\n\x0b\x0c\r", "     ")
    # A word starts at the beginning or after a space: count spaces before words.
    padded = F.concat(F.lit(" "), flat)
    return (F.length(F.regexp_replace(padded, " +", " "))
            - F.length(F.replace(padded, F.lit(" "), F.lit("")))
            - F.when(padded.endswith(" "), 1).otherwise(0)).cast("long")


def smoothed_targets(cells: DataFrame, margin: str, exponent: float = TARGET_EXPONENT) -> DataFrame:
    """(margin, share): observed token shares raised to ``exponent`` and scaled to sum to 1."""
    totals = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(exponent)).alias("share"))
    return totals.withColumn("share", F.col("share") / F.sum("share").over(Window.partitionBy()))


def rake(cells: DataFrame, targets: dict[str, DataFrame], budget: float = BUDGET,
         tolerance: float = TOLERANCE, max_sweeps: int = MAX_SWEEPS) -> DataFrame:
    """Cells with a ``weight``, the tokens to take, whose margin totals match the targets.

    ``cells`` has one row per combination of the keys of ``targets``, and
    ``tokens`` > 0; each target table holds a margin value and its ``share`` of
    the budget.  Null is a value like any other; a value without a target gets
    weight 0.  No weight exceeds the tokens there are: a value too scarce for
    its target gives all it has.
    """
    shared_dir(cells.sparkSession)
    aim = F.sum("tokens").over(Window.partitionBy()) * budget
    current = cells.withColumn("weight", F.col("tokens") * F.lit(budget)).withColumn("_aim", aim)
    for name, target in targets.items():
        shares = target.select(F.col(name).alias("_value"), F.col("share").cast("double").alias(f"_{name}"))
        current = (current.join(shares, F.col(name).eqNullSafe(F.col("_value")), "left").drop("_value")
                   .withColumn(f"_{name}", F.coalesce(f"_{name}", F.lit(0.0)) * F.col("_aim")))
    current = current.checkpoint()
    free = (F.col("weight") > 0) & (F.col("weight") < F.col("tokens"))
    for _ in range(0, max_sweeps, SWEEPS_PER_JOB):
        for _ in range(SWEEPS_PER_JOB):
            current = current.withColumn("_off", F.lit(0.0))
            for name in targets:
                total = F.sum("weight").over(Window.partitionBy(name))
                current = (current.withColumn("_scale", F.when(total > 0, F.col(f"_{name}") / total).otherwise(0.0))
                           .withColumn("_off", F.greatest("_off", F.when(free, F.abs(F.col("_scale") - 1)).otherwise(0.0)))
                           .withColumn("weight", F.least(F.col("weight") * F.col("_scale"), F.col("tokens").cast("double"))))
        current = current.checkpoint()
        # One number comes back: the largest correction of the last sweep.
        worst = current.agg(F.max("_off")).first()[0]
        if worst is None or worst <= tolerance:
            break
    return current.drop("_scale", "_off", "_aim", *[f"_{name}" for name in targets])


def cell_rates(facts: DataFrame, exponent: float, budget: float) -> DataFrame:
    """Sampling probability of every cell, from rows with the three margins and ``n_tokens``."""
    cells = facts.filter("n_tokens > 0").groupBy(*MARGINS).agg(F.sum("n_tokens").alias("tokens")).checkpoint()
    raked = rake(cells, {m: smoothed_targets(cells, m, exponent) for m in MARGINS}, budget)
    return raked.select(*[F.col(m).alias(f"_{m}") for m in MARGINS],
                        (F.col("weight") / F.col("tokens")).alias("_probability")).checkpoint()


def _drawn(seed: int) -> Column:
    """A number between 0 and 1 that depends on doc_id and ``seed`` alone."""
    return F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))


def _same_cell(topic: str) -> list[Column]:
    return [F.col(column).eqNullSafe(F.col(f"_{m}")) for column, m in zip(("source", "lang", topic), MARGINS)]


def _facts(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", "source", "lang", text_topic("text").alias("topic"), token_count("text").alias("n_tokens"))


def sampling_plan(documents: DataFrame, exponent: float = TARGET_EXPONENT,
                  budget: float = BUDGET, seed: int = 17) -> DataFrame:
    """Calibrated sampling probability and decision for every document.

    ``documents`` needs doc_id, text, source and lang; further columns are
    ignored.  Returns one row per input row: doc_id, source, lang, topic,
    n_tokens, probability (share of the document's cell that the mix takes) and
    sampled.  The decision depends on doc_id and ``seed`` alone: it is the same
    after a retry, and for repeated rows.  Documents without words add no tokens
    to any mix; they have probability 0.
    """
    shared_dir(documents.sparkSession)
    facts = _facts(documents).checkpoint()
    return (facts.join(cell_rates(facts, exponent, budget), _same_cell("topic"), "left")
            .withColumn("probability", F.when(F.col("n_tokens") > 0, F.coalesce("_probability", F.lit(0.0))).otherwise(0.0))
            .withColumn("sampled", _drawn(seed) < F.col("probability"))
            .select("doc_id", *MARGINS, "n_tokens", "probability", "sampled"))


def sample_documents(documents: DataFrame, exponent: float = TARGET_EXPONENT,
                     budget: float = BUDGET, seed: int = 17) -> DataFrame:
    """The documents that :func:`sampling_plan` samples, with all their columns."""
    rates = cell_rates(_facts(documents), exponent, budget)
    rows = packed(documents.filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))).select(
        "document", "document.doc_id", "document.source", "document.lang", text_topic("document.text").alias("topic"))
    return rows.join(rates, _same_cell("topic")).filter(_drawn(seed) < F.col("_probability")).select("document.*")


def corpus_mix(spark: SparkSession, root: str) -> DataFrame:
    """Sampling plan of all rows of ``documents``."""
    return sampling_plan(read_table(spark, root, "documents"))
