"""Predictive scoring: which open leads will be won, which new orders will come back.

Both models are Spark ML pipelines: categorical columns go through a
``FeatureHasher`` (no vocabulary is collected on the driver, so the feature
space does not grow with the data) and a logistic regression trained with
distributed gradient aggregation.  Scoring trains on every row with a known
outcome; to measure a model, rows are split into training and held-out folds by
a hash of their ``row_seq``, so the split is reproducible and needs no sampling
pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souqline.functions.dates import as_date, read_date
from souqline.functions.numbers import amount_text, count_if, plain_decimal
from souqline.functions.phones import clean_phone
from souqline.functions.text import norm, trim_ws
from souqline.operators.ordering import global_row_number
from souqline.plans.logistics import delivered_status, ready_orders
from souqline.plans.tracking import sheet_class
from souqline.plans.warehouse import stage_of
from souqline.sources.tables import Tables

HASH_FEATURES = 1 << 12
HOLDOUT_BUCKETS = 5
# Backtests learn from what came before this day and score the rest.
BACKTEST_START = "2026-06-01"


def holdout_flag(key: str = "row_seq") -> F.Column:
    """True for the deterministic fifth of rows kept out of training."""
    return F.pmod(F.xxhash64(key), F.lit(HOLDOUT_BUCKETS)) == 0


def _pipeline(categorical: list[str], numeric: list[str]) -> Pipeline:
    hasher = FeatureHasher(inputCols=categorical + numeric, outputCol="features",
                           numFeatures=HASH_FEATURES, categoricalCols=categorical)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=30,
                               regParam=0.01)
    return Pipeline(stages=[hasher, model])


def _probability(scored: DataFrame) -> F.Column:
    return vector_to_array("probability")[1]


def _fit_or_base_rate(pipeline: Pipeline, labelled: DataFrame, rows: DataFrame,
                      out_col: str) -> DataFrame:
    """Score ``rows`` with a model fitted on ``labelled``.

    A model needs both outcomes; when the labelled rows hold only one (or
    none), every row gets the observed rate instead (null without outcomes).
    """
    stats = labelled.agg(F.countDistinct("label").alias("classes"),
                         F.avg("label").alias("rate")).first()
    if stats["classes"] < 2:
        return rows.withColumn(out_col, F.lit(stats["rate"]).cast("double"))
    scored = pipeline.fit(labelled).transform(rows)
    return scored.withColumn(out_col, _probability(scored))


def held_out_auc(model: PipelineModel, holdout: DataFrame) -> float:
    """Area under the ROC curve on held-out rows (0.5 is chance)."""
    evaluator = BinaryClassificationEvaluator(labelCol="label",
                                              rawPredictionCol="rawPrediction")
    return evaluator.evaluate(model.transform(holdout))


# ---------------------------------------------------------------------------
# Lead win propensity
# ---------------------------------------------------------------------------

LEAD_CATEGORICAL = ["agent", "source", "language", "country", "product", "call_status",
                    "path", "gender", "payment_method"]
LEAD_NUMERIC = ["value", "landed_hour", "landed_weekday", "has_phone", "has_second_phone"]
# Stages whose outcome is known (won = 1, the rest = 0) and stages still open.
CLOSED_STAGES = ("won", "cold")
OPEN_STAGES = ("new enquiry", "whatsapp engaged", "warm", "hot", "super hot", "booking")


def lead_features(leads: DataFrame) -> DataFrame:
    return leads.select(
        "row_seq", stage_of(F.col("status")).alias("stage"),
        norm("agent").alias("agent"), norm("lead_source").alias("source"),
        norm("language").alias("language"), norm("country").alias("country"),
        norm("product_1").alias("product"), norm("call_status").alias("call_status"),
        norm("customer_path").alias("path"), norm("gender").alias("gender"),
        norm("payment_method").alias("payment_method"),
        F.coalesce(plain_decimal("value").cast("double"), F.lit(0.0)).alias("value"),
        F.hour("landed_at").cast("double").alias("landed_hour"),
        F.dayofweek("landed_at").cast("double").alias("landed_weekday"),
        clean_phone("phone_1").isNotNull().cast("double").alias("has_phone"),
        clean_phone("phone_2").isNotNull().cast("double").alias("has_second_phone"))


def closed_leads(features: DataFrame) -> DataFrame:
    """Leads with a known outcome, labelled won (1) or not (0)."""
    return (features.filter(F.col("stage").isin(*CLOSED_STAGES))
                    .withColumn("label", (F.col("stage") == "won").cast("double")))


def train_win_model(features: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Fit on closed leads outside the hold-out fold; returns the model and the held-out rows.

    Used to measure the model; scoring trains on every closed lead.
    """
    closed = closed_leads(features)
    model = _pipeline(LEAD_CATEGORICAL, LEAD_NUMERIC).fit(closed.filter(~holdout_flag()))
    return model, closed.filter(holdout_flag())


def win_propensity_scores(leads: DataFrame) -> DataFrame:
    """Open leads scored by the probability that they will be won (trained on all closed leads)."""
    features = lead_features(leads)
    open_leads = features.filter(F.col("stage").isin(*OPEN_STAGES))
    scored = _fit_or_base_rate(_pipeline(LEAD_CATEGORICAL, LEAD_NUMERIC), closed_leads(features),
                               open_leads, "win_probability")
    return scored.select("row_seq", "agent", "stage", "win_probability")


def lead_win_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Open leads with their learned probability of being won, for prioritised calling."""
    return win_propensity_scores(Tables(spark, root).leads)


def score_bands(scored: DataFrame, score: str, rows: str, hits: str, bands: int) -> DataFrame:
    """(band, ``rows``, ``hits``, mean of ``score``): rows cut into bands of equal size, highest scores first.

    ``label`` tells which rows are hits.  Sizes differ by one at most, larger
    bands first; ``row_seq`` breaks ties.  The ranks come from a distributed
    numbering, so no task sorts all rows.
    """
    ranked = global_row_number(scored.select("row_seq", "label", score, (-F.col(score)).alias("_order")), ["_order", "row_seq"], "_rank")
    size, larger = divmod(ranked.count(), bands)
    edge, rank = larger * (size + 1), F.col("_rank")
    band = F.when(rank < edge, F.floor(rank / (size + 1))).otherwise(larger + F.floor((rank - edge) / max(size, 1)))
    return ranked.groupBy((band + 1).cast("int").alias("band")).agg(
        F.count(F.lit(1)).alias(rows), count_if(F.col("label") == 1).alias(hits),
        # Rounded, so that bands of equal scores have equal means.
        F.round(F.avg(score), 12).alias(f"mean_{score}"))


def win_backtest(leads: DataFrame, since: str | dt.date = BACKTEST_START, bands: int = 10) -> DataFrame:
    """Learn from leads that landed before ``since`` and score the later ones, as bands of falling scores."""
    def labelled(rows: DataFrame) -> DataFrame:
        return lead_features(rows).withColumn("label", F.coalesce(F.col("stage") == "won", F.lit(False)).cast("double"))

    later = F.col("landed_at") >= F.lit(as_date(since)).cast("timestamp_ntz")
    scored = _fit_or_base_rate(_pipeline(LEAD_CATEGORICAL, LEAD_NUMERIC), labelled(leads.filter(~later)),
                               labelled(leads.filter(later)), "score")
    return score_bands(scored, "score", "leads", "won", bands)


def lead_score_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Whether win scores learnt from earlier leads put the later winners first."""
    return win_backtest(Tables(spark, root).past_leads)


# ---------------------------------------------------------------------------
# Return-to-origin risk
# ---------------------------------------------------------------------------

ORDER_CATEGORICAL = ["courier", "country", "product", "payment_method", "agent", "channel"]
ORDER_NUMERIC = ["amount", "has_second_product"]


def dispatch_training_rows(dispatch: DataFrame) -> DataFrame:
    """Dispatched orders with a known outcome: returned (1) or delivered (0)."""
    s = norm("status")
    returned = s.contains("RTO") | s.contains("CANCELLD&RETURN")
    return dispatch_features(dispatch.filter(returned | delivered_status(s)), returned)


def dispatch_features(dispatch: DataFrame, returned: Column) -> DataFrame:
    """What is known of a shipment before it leaves, labelled by ``returned``."""
    return dispatch.select(
        "row_seq", returned.cast("double").alias("label"),
        norm("delivery_agents").alias("courier"), norm("country").alias("country"),
        norm("product_1").alias("product"), norm("payment_method").alias("payment_method"),
        norm("agent").alias("agent"), norm("customer_path").alias("channel"),
        amount_text("value").cast("double").alias("amount"),
        (norm("product_2") != "").cast("double").alias("has_second_product"))


def order_features(orders: DataFrame) -> DataFrame:
    """The same features for order-list rows (country from the tab)."""
    return orders.select(
        "row_seq", trim_ws("em_number").alias("em_number"),
        norm("delivery_agent").alias("courier"), F.col("tab").alias("country"),
        norm("product1").alias("product"), norm("payment_method").alias("payment_method"),
        norm("agent").alias("agent"), norm("customer_path").alias("channel"),
        amount_text("total").cast("double").alias("amount"),
        (norm("product2") != "").cast("double").alias("has_second_product"),
        read_date("date").alias("order_date"))


def train_rto_model(dispatch: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Fit outside the hold-out fold; returns the model and the held-out rows (for measuring)."""
    rows = dispatch_training_rows(dispatch)
    model = _pipeline(ORDER_CATEGORICAL, ORDER_NUMERIC).fit(rows.filter(~holdout_flag()))
    return model, rows.filter(holdout_flag())


def rto_risk_scores(dispatch: DataFrame, orders: DataFrame) -> DataFrame:
    """Ready (not yet shipped) orders scored by their risk of coming back (trained on all outcomes)."""
    new_orders = order_features(ready_orders(orders))
    scored = _fit_or_base_rate(_pipeline(ORDER_CATEGORICAL, ORDER_NUMERIC),
                               dispatch_training_rows(dispatch), new_orders, "rto_risk")
    return scored.select("row_seq", "em_number", "country", "courier", "product", "rto_risk")


def rto_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """New orders with their learned risk of return to origin, to hold or confirm first."""
    t = Tables(spark, root)
    return rto_risk_scores(t.dispatch, t.order_list)


def return_backtest(dispatch: DataFrame, since: str | dt.date = BACKTEST_START, bands: int = 5) -> DataFrame:
    """Learn from closed shipments dated before ``since`` and score the later ones, as bands of falling risk."""
    outcome = sheet_class(norm("status"))
    closed = dispatch.filter(outcome != "OPEN")
    later = read_date("date") >= F.lit(as_date(since))
    scored = _fit_or_base_rate(_pipeline(ORDER_CATEGORICAL, ORDER_NUMERIC), dispatch_features(closed.filter(~later), outcome == "RETURNED"),
                               dispatch_features(closed.filter(later), outcome == "RETURNED"), "risk")
    return score_bands(scored, "risk", "shipments", "returned", bands)


def return_risk_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Whether return risks learnt from earlier shipments single out the later parcels that came back."""
    return return_backtest(Tables(spark, root).tracked_dispatch)
