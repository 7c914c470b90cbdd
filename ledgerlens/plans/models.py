"""Model jobs: the AML anomaly model and hybrid alert queue, and the wallet fraud baseline with its split and scaling."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import label01, micros
from ..operators import aml, metrics, models
from ..session import prepare, table_path
from ..sources.io import save_and_reload, write_table
from ..sources.tables import load

TRAIN_BEFORE = dt.date(2025, 5, 1)


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    prepare(spark)
    return load(spark, base, name)


def _aml_features(spark: SparkSession, base: str) -> DataFrame:
    feats = aml.score_rules(aml.build_features(_t(spark, base, "aml_txns"), _t(spark, base, "country_risk")))
    return save_and_reload(spark, feats, "aml", "features")


def aml_isolation_forest(spark: SparkSession, base: str) -> DataFrame:
    """Isolation forest of 200 trees on the sixteen monitoring features; every transaction scored."""
    feats = _aml_features(spark, base)
    forest = models.fit_isolation_forest(feats, aml.MODEL_FEATURES, "tx_id", trees=200, sample_size=256, seed=42)
    write_table(forest.to_frame(spark), table_path(spark, "aml", "iforest_model"))
    return models.score_isolation_forest(feats, forest, ["tx_id"])


def aml_hybrid_alert_queue(spark: SparkSession, base: str, alpha: float = 0.6, k: int = 25) -> DataFrame:
    """Blend the anomaly score with the rule score, write all scored transactions, and queue the top k."""
    feats = _aml_features(spark, base)
    forest = models.fit_isolation_forest(feats, aml.MODEL_FEATURES, "tx_id", trees=200, sample_size=256, seed=42)
    write_table(forest.to_frame(spark), table_path(spark, "aml", "iforest_model"))
    scores = models.score_isolation_forest(feats, forest, ["tx_id"])
    scored = aml.combine_scores(feats.join(scores, "tx_id"), alpha=alpha)
    scored = save_and_reload(spark, scored, "aml", "hybrid_scored_transactions")
    queue = aml.alert_queue(scored, "hybrid_score", k=k).select(
        F.col("rank").cast("int"), "tx_id", "client_id", "rule_score", "iforest_score", "hybrid_score")
    return save_and_reload(spark, queue, "aml", "alert_queue")


def _labelled(spark: SparkSession, base: str) -> DataFrame:
    return _t(spark, base, "wallet_txns").withColumn("label", label01("is_fraud"))


def stratified_split(spark: SparkSession, base: str) -> DataFrame:
    out = models.stratified_split(_labelled(spark, base), "txn_id", "label", test_share=0.2, seed=42)
    return out.select("txn_id", "label", "split")


def standardize_features(spark: SparkSession, base: str) -> DataFrame:
    tx = _t(spark, base, "wallet_txns").withColumn("hour", F.hour("txn_ts"))
    stats = models.fit_standardizer(tx.where(F.col("txn_date") < F.lit(TRAIN_BEFORE)), ["amount", "hour"])
    return models.standardize(tx, stats).select("txn_id", "amount_z", "hour_z")


def naive_baseline_metrics(spark: SparkSession, base: str) -> DataFrame:
    d = _labelled(spark, base).select("label", F.lit(0.0).alias("score"), F.lit(0).alias("pred"))
    return _score_report(d).drop("model")


def _score_report(d: DataFrame, model: str = "naive") -> DataFrame:
    """ROC-AUC, average precision, and precision, recall, F1 and accuracy of ``pred`` for one model's scores."""
    curves = metrics.auc_and_average_precision(d, "label", "score")
    cls = metrics.classification_metrics(d, "label", "pred").where(F.col("average") == "binary")
    return curves.crossJoin(cls).select(
        F.lit(model).alias("model"), "roc_auc", "average_precision", "precision", "recall", "f1", "accuracy")


def fraud_logistic_baseline(spark: SparkSession, base: str) -> DataFrame:
    """Class-weighted logistic model on standardised amount and time against an all-zero baseline, on the test split."""
    tx = _labelled(spark, base)
    t0 = tx.agg(F.min(micros("txn_ts")).alias("t0"))
    tx = tx.crossJoin(F.broadcast(t0)).withColumn("seconds", (micros("txn_ts") - F.col("t0")) / 1e6).drop("t0")
    split = models.stratified_split(tx, "txn_id", "label", 0.2, 42)
    split = save_and_reload(spark, split.select("txn_id", "label", "amount", "seconds", "split"), "wallet", "model_split")
    train = split.where(F.col("split") == "train")
    stats = models.fit_standardizer(train, ["amount", "seconds"])
    z = models.assemble(models.standardize(split, stats), ["amount_z", "seconds_z"])
    z = models.balanced_weights(z, "label")
    train_z = z.where(F.col("split") == "train").cache()
    n_train = train_z.count()
    fitted = models.fit_logistic(train_z, "features", "label", "weight", n_train)
    fitted.write().overwrite().save(table_path(spark, "wallet", "fraud_logistic_model"))
    test = z.where(F.col("split") == "test")
    pred = models.positive_probability(fitted.transform(test)).select(
        "label", F.col("prob").alias("score"), (F.col("prob") >= 0.5).cast("int").alias("pred"))
    naive = test.select("label", F.lit(0.0).alias("score"), F.lit(0).alias("pred"))
    out = _score_report(naive, "naive").unionByName(_score_report(pred, "logistic")).drop("accuracy")
    train_z.unpersist()
    return out


STRATIFIED_SPLIT_TEST_SHARE_SQL = """
SELECT CAST(COALESCE(is_fraud, 0) AS INT) AS label, COUNT(*) AS n FROM wallet_txns GROUP BY 1"""

STANDARDIZE_FEATURES_SQL = """
WITH t AS (SELECT *, CAST(hour(txn_ts) AS DOUBLE) AS hr FROM wallet_txns),
s AS (SELECT AVG(amount) AS ma, STDDEV_POP(amount) AS sa, AVG(hr) AS mh, STDDEV_POP(hr) AS sh
  FROM t WHERE txn_date < DATE '2025-05-01')
SELECT txn_id, CASE WHEN sa > 0 THEN (amount - ma) / sa END AS amount_z,
  CASE WHEN sh > 0 THEN (hr - mh) / sh END AS hour_z FROM t, s"""

NAIVE_BASELINE_METRICS_SQL = """
SELECT 0.5 AS roc_auc, AVG(CAST(COALESCE(is_fraud, 0) AS DOUBLE)) AS average_precision, 0.0 AS precision,
  0.0 AS recall, 0.0 AS f1, AVG(CASE WHEN COALESCE(is_fraud, 0) = 0 THEN 1.0 ELSE 0.0 END) AS accuracy
FROM wallet_txns"""
