"""Learned models: planted signal is found, splits and scales are exact, and the stated laws of each job hold."""

import math
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import metrics
from ledgerlens.plans import growth as growth_jobs
from ledgerlens.plans import models as model_jobs
from ledgerlens.session import table_path
from ledgerlens.sources.tables import load


def test_aml_isolation_forest_finds_injected_cases(spark, sf001):
    scores = model_jobs.aml_isolation_forest(spark, sf001)
    lab = load(spark, sf001, "aml_txns").select("tx_id", F.col("label_suspicious_injected").alias("label"))
    auc = metrics.roc_auc(scores.join(lab, "tx_id").withColumnRenamed("iforest_score", "score")).first()[0]
    assert auc >= 0.6


def test_hybrid_queue_laws(spark, sf001):
    q = model_jobs.aml_hybrid_alert_queue(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in q] == list(range(1, 26))
    assert all(a["hybrid_score"] >= b["hybrid_score"] for a, b in zip(q, q[1:]))
    for r in q:
        rest = r["hybrid_score"] - 0.4 * r["rule_score"]
        assert 0.0 < rest <= 0.6 + 1e-12
        assert rest == pytest.approx(0.6 * r["iforest_score"])


@pytest.fixture(scope="module")
def growth_run(spark, sf001):
    pred = growth_jobs.train_uplift(spark, sf001)
    risk = growth_jobs.train_risk(spark, sf001)
    policy = growth_jobs.optimize_policy(spark, sf001, pred=pred, risk=risk)
    return pred, risk, policy


def test_feature_table_has_109_columns(spark, sf001):
    feats = growth_jobs.feature_table(spark, sf001)
    assert len(feats.columns) == 109
    assert feats.agg(F.min("week")).first()[0] >= 2


def test_risk_laws(spark, growth_run):
    _, risk, _ = growth_run
    r = risk.agg(F.min("risk_supervised"), F.max("risk_supervised"), F.min("risk_anomaly_norm"),
                 F.max("risk_anomaly_norm"), F.max(F.abs(F.col("risk_blend") - 0.7 * F.col("risk_supervised")
                                                        - 0.3 * F.col("risk_anomaly_norm")))).first()
    assert 0.0 <= r[0] and r[1] <= 1.0 and 0.0 <= r[2] and r[3] <= 1.0 and r[4] < 1e-12
    rep = spark.read.json(table_path(spark, "growth", "risk_training_report")).first()
    prevalence = risk.agg(F.avg("label_risk_any")).first()[0]
    assert rep["average_precision"] > prevalence


def test_policy_report_query(spark, sf001, growth_run):
    _, _, policy = growth_run
    rows = policy.count()
    rep = growth_jobs.growth_policy_report(spark, sf001).first()
    assert rep["rows"] == rows
    assert rep["risk_guardrail_ok"] == (rep["mean_risk"] <= 0.08)
    assert rep["bonus_guardrail_ok"] == (rep["mean_bonus_cost"] <= 0.5)
    assert sum(v for v in rep["arm_shares"].asDict().values() if v is not None) == pytest.approx(1.0)


def test_points_are_sent_to_few_tiles():
    assert metrics.tile_count(300_000) == 16
    assert metrics.tile_count(5_000) == 3
    assert metrics.tile_count(2_000_000) * 20_000 >= 2_000_000
