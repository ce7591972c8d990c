"""Predictive jobs: they learn a planted signal and score every open row."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from souqline.plans import models
from souqline.sources.tables import Tables


def test_win_model_learns_planted_signal(spark):
    # Made-up leads for the test: source TIKTOK leads are mostly won, others mostly cold.
    rnd = random.Random(5)
    rows = []
    for i in range(3000):
        source = rnd.choice(["TIKTOK", "FACEBOOK", "SNAPCHAT"])
        won = rnd.random() < (0.85 if source == "TIKTOK" else 0.1)
        rows.append((i, "WON" if won else "COLD", "AGENT", source, "ARABIC", "UAE", "OUD",
                     "ANSWERED", "LEAD", "F", "COD", "150", "0500000001", None))
    schema = ("row_seq long, status string, agent string, lead_source string, language string, "
              "country string, product_1 string, call_status string, customer_path string, "
              "gender string, payment_method string, value string, phone_1 string, "
              "phone_2 string")
    leads = spark.createDataFrame(rows, schema).withColumn(
        "landed_at", F.lit("2026-05-01 10:00:00").cast("timestamp_ntz"))
    model, holdout = models.train_win_model(models.lead_features(leads))
    assert models.held_out_auc(model, holdout) > 0.8


def test_win_scores_cover_open_leads(spark, sf001):
    scores = models.lead_win_propensity(spark, sf001)
    rows = scores.collect()
    assert rows and all(0.0 <= r.win_probability <= 1.0 for r in rows)
    assert {r.stage for r in rows} <= set(models.OPEN_STAGES)
    assert len({r.row_seq for r in rows}) == len(rows)


def test_rto_scores_cover_ready_orders(spark, sf001):
    from souqline.plans.logistics import ready_orders
    from souqline.sources.tables import Tables
    scores = models.rto_risk_model(spark, sf001).collect()
    assert len(scores) == ready_orders(Tables(spark, sf001).order_list).count()
    assert all(0.0 <= r.rto_risk <= 1.0 for r in scores)


def band_laws(rows, count, hits, score, bands):
    """Bands run from the highest scores down, in sizes that differ by one at most."""
    rows = sorted(rows, key=lambda r: r.band)
    sizes = [r[count] for r in rows]
    assert [r.band for r in rows] == list(range(1, min(bands, sum(sizes)) + 1))
    assert sizes == sorted(sizes, reverse=True) and max(sizes) - min(sizes) <= 1
    means = [r[score] for r in rows]
    assert means == sorted(means, reverse=True) and all(0 <= m <= 1 for m in means)
    return sum(sizes), sum(r[hits] for r in rows)


def test_win_backtest_puts_winners_first(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = models.lead_score_backtest(spark, root).collect()
    leads, won = band_laws(rows, "leads", "won", "mean_score", 10)
    later = Tables(spark, root).past_leads.filter("landed_at >= '2026-06-01'")
    assert (leads, won) == (later.count(), later.filter("upper(trim(status)) = 'WON'").count())
    first = min(rows, key=lambda r: r.band)
    assert first.won / first.leads >= 2 * won / leads
    assert abs(sum(r.mean_score * r.leads for r in rows) / leads - won / leads) < 0.05


def test_return_backtest_singles_out_returns(spark):
    rows = models.return_risk_backtest(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")).collect()
    shipments, returned = band_laws(rows, "shipments", "returned", "mean_risk", 5)
    first = min(rows, key=lambda r: r.band)
    assert first.returned / first.shipments >= 1.4 * returned / shipments
    assert abs(sum(r.mean_risk * r.shipments for r in rows) / shipments - returned / shipments) < 0.1


@pytest.mark.parametrize("n", [0, 1, 4, 5, 13])
def test_score_bands_of_any_number_of_rows(spark, n):
    rows = [(i, float(i % 2), (i * 7 % 5) / 5) for i in range(n)]
    got = models.score_bands(spark.createDataFrame(rows, "row_seq long, label double, risk double"), "risk", "rows", "hits", 5).collect()
    if n:
        assert band_laws(got, "rows", "hits", "mean_risk", 5) == (n, n // 2)
    else:
        assert got == []
