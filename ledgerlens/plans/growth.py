"""Growth-against-risk jobs over the experiment panel (behavior_weekly, growth_users)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import boosting, growth, metrics, models
from ..session import prepare, table_path
from ..sources.io import save_and_reload, write_report, write_table
from ..sources.tables import load


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    prepare(spark)
    return load(spark, base, name)


def growth_weekly_labels(spark: SparkSession, base: str) -> DataFrame:
    out = growth.weekly_labels(_t(spark, base, "behavior_weekly"))
    return out.select("user_id", "week", *growth.TARGETS)


def growth_account_signals(spark: SparkSession, base: str) -> DataFrame:
    out = growth.account_signals(_t(spark, base, "behavior_weekly"), _t(spark, base, "growth_users"))
    return out.select("user_id", "week", "account_age_days", "shared_device_users", "velocity_deposits_24h",
                      "kyc_mismatch_flag")


def growth_net_revenue(spark: SparkSession, base: str) -> DataFrame:
    return growth.net_revenue(_t(spark, base, "behavior_weekly")).select("user_id", "week", "revenue_gross",
                                                                        "net_revenue")


def growth_derived_metrics(spark: SparkSession, base: str) -> DataFrame:
    out = growth.derived_metrics(_t(spark, base, "behavior_weekly"))
    return out.select("user_id", "week", "active_flag", "gmv_proxy", "loss_rate_gmv")


def growth_arm_one_hot(spark: SparkSession, base: str) -> DataFrame:
    out = growth.one_hot_arm(_t(spark, base, "behavior_weekly"))
    return out.select("user_id", "week", *[f"arm__{a}" for a in growth.ARMS])


def feature_table(spark: SparkSession, base: str, min_weeks: int = 2) -> DataFrame:
    """The 109-column user-week feature table, written once and read back for the model jobs."""
    feats = growth.user_week_features(_t(spark, base, "behavior_weekly"), _t(spark, base, "growth_users"), min_weeks)
    return save_and_reload(spark, feats, "growth", "features_user_week")


def growth_feature_build(spark: SparkSession, base: str) -> DataFrame:
    return feature_table(spark, base)


def growth_kpis(spark: SparkSession, base: str) -> DataFrame:
    return growth.growth_kpis(_t(spark, base, "behavior_weekly"))


_NET = "num_trades * (avg_trade_size * 0.0008 + 0.02)"

GROWTH_WEEKLY_LABELS_SQL = """
SELECT user_id, week,
  CAST(COALESCE(deposit_success_amt > LAG(deposit_success_amt) OVER w, FALSE) AS INT) AS dep_increase_7d,
  CAST(COALESCE(loss_fraud > 0 OR LAG(loss_fraud) OVER w > 0, FALSE) AS INT) AS fraud_flag_14d,
  CAST(COALESCE(loss_bonus_abuse > 0 OR LAG(loss_bonus_abuse) OVER w > 0, FALSE) AS INT) AS abuse_flag_14d
FROM behavior_weekly WINDOW w AS (PARTITION BY user_id ORDER BY week)"""

GROWTH_ACCOUNT_SIGNALS_SQL = """
WITH d AS (SELECT device_id_hash, COUNT(*) AS n FROM growth_users GROUP BY 1)
SELECT b.user_id, b.week,
  CAST(CASE WHEN u.user_id IS NOT NULL THEN GREATEST(date_diff('day', u.signup_date, b.week_start), 0) END AS INT)
    AS account_age_days,
  d.n AS shared_device_users,
  CAST(b.deposit_attempts > 3 AS INT) AS velocity_deposits_24h,
  CAST(CASE WHEN u.user_id IS NOT NULL THEN COALESCE(u.kyc_score < 0.45, FALSE) END AS INT) AS kyc_mismatch_flag
FROM behavior_weekly b LEFT JOIN growth_users u ON b.user_id = u.user_id
LEFT JOIN d ON d.device_id_hash = u.device_id_hash"""

GROWTH_NET_REVENUE_SQL = f"""
SELECT user_id, week, {_NET} AS revenue_gross,
  {_NET} - loss_fraud - loss_bonus_abuse - bonus_cost AS net_revenue
FROM behavior_weekly"""

GROWTH_DERIVED_METRICS_SQL = """
SELECT user_id, week, CAST(logins > 0 OR num_trades > 0 OR deposit_attempts > 0 AS INT) AS active_flag,
  num_trades * GREATEST(avg_trade_size, 0) AS gmv_proxy,
  CASE WHEN num_trades * GREATEST(avg_trade_size, 0) > 0
    THEN (loss_fraud + loss_bonus_abuse) / (num_trades * GREATEST(avg_trade_size, 0)) ELSE 0 END AS loss_rate_gmv
FROM behavior_weekly"""

GROWTH_ARM_ONE_HOT_SQL = """
SELECT user_id, week,
  CAST(COALESCE(arm, 'control') = 'control' AS INT) AS arm__control,
  CAST(COALESCE(arm, 'control') = 'education_nudge' AS INT) AS arm__education_nudge,
  CAST(COALESCE(arm, 'control') = 'personalized_reco' AS INT) AS arm__personalized_reco,
  CAST(COALESCE(arm, 'control') = 'reco_small_bonus' AS INT) AS arm__reco_small_bonus
FROM behavior_weekly"""

GROWTH_KPIS_SQL = f"""
WITH d AS (SELECT *, {_NET} - loss_fraud - loss_bonus_abuse - bonus_cost AS net FROM behavior_weekly WHERE week >= 2)
SELECT 100.0 * AVG(CASE WHEN deposit_success_amt > 0 THEN 1.0 ELSE 0.0 END) AS pct_with_deposit,
  AVG(net) AS mean_net_revenue,
  CASE WHEN SUM(net) = 0 THEN 0 ELSE 100.0 * SUM(loss_fraud) / SUM(net) END AS fraud_loss_pct_net
FROM d"""


# Models and policy

FEATURE_EXCLUDE = {"user_id", "week", "week_start", "risk_tier", "arm", *growth.TARGETS, "net_revenue"}


def _model_features(feats: DataFrame) -> list[str]:
    return models.numeric_features(feats, FEATURE_EXCLUDE)


def train_uplift(spark: SparkSession, base: str, min_rows: int = 20, seed: int = 42, feats: DataFrame | None = None) -> DataFrame:
    """T-learner: one boosted net-revenue model per arm, every model scoring every user-week.

    Each arm's rows are split 80/20 by a seeded hash of (user, week); the
    hold-out MAE of each model and of predicting the training mean are
    written as a report, and arms with fewer than ``min_rows`` rows are
    reported and skipped. Models and the prediction table are written.
    """
    feats = feats if feats is not None else feature_table(spark, base)
    cols = _model_features(feats)
    held_out = models.unit_hash("user_id", "week", seed=seed) >= F.lit(0.8)
    known = feats.where(F.col("net_revenue").isNotNull())
    sizes = {r["arm"]: r for r in known.groupBy("arm").agg(F.count(F.lit(1)).alias("n"), F.avg(F.when(~held_out, F.col("net_revenue"))).alias("mean")).collect()}
    fitted = [a for a in growth.ARMS if a in sizes and sizes[a]["n"] >= min_rows]
    model = boosting.fit_boosted_trees(known.where(~held_out), cols, "net_revenue", "arm", fitted)
    write_table(model.to_frame(spark), table_path(spark, "growth", "uplift_models"), partition_by=["group"])

    scored = feats.withColumn("_yhat", model.predictions(cols)).withColumns(
        {f"yhat_{a}": F.col("_yhat")[fitted.index(a)] if a in fitted else F.lit(None).cast("double") for a in growth.ARMS})
    pred = growth.uplift_vs_control(scored).select(
        "user_id", "week", "arm", "net_revenue", "bonus_cost", *[f"yhat_{a}" for a in growth.ARMS],
        *[f"uplift_vs_control__{a}" for a in growth.ARMS if a != "control"], "best_arm_naive")
    stored = save_and_reload(spark, pred, "growth", "uplift_predictions")
    own = F.coalesce(*[F.when(F.col("arm") == a, F.abs(F.col(f"yhat_{a}") - F.col("net_revenue"))) for a in growth.ARMS])
    off_mean = F.coalesce(*[F.when(F.col("arm") == a, F.abs(F.col("net_revenue") - sizes[a]["mean"])) for a in fitted], F.lit(None).cast("double"))
    errors = {r["arm"]: r for r in stored.where(held_out).groupBy("arm").agg(F.avg(own).alias("mae"), F.avg(off_mean).alias("mae_mean")).collect()}
    report = [(a, n := sizes[a]["n"] if a in sizes else 0, *((errors[a]["mae"], errors[a]["mae_mean"]) if a in errors and a in fitted else (None, None)),
               "trained" if a in fitted else f"skipped: {n} rows") for a in growth.ARMS]
    rep = spark.createDataFrame(report, "arm string, rows bigint, holdout_mae double, mean_baseline_mae double, status string")
    write_report(rep, table_path(spark, "growth", "uplift_training_report"))
    return stored


def growth_uplift_training(spark: SparkSession, base: str) -> DataFrame:
    pred = train_uplift(spark, base)
    return pred.select("user_id", "week", "arm", *[f"yhat_{a}" for a in growth.ARMS],
                       *[f"uplift_vs_control__{a}" for a in growth.ARMS if a != "control"], "best_arm_naive")


def train_risk(spark: SparkSession, base: str, seed: int = 42, weight_supervised: float = 0.7, feats: DataFrame | None = None) -> DataFrame:
    """Fraud-or-abuse risk per user-week: a class-balanced forest, an isolation forest and their blend.

    The forest trains on a stratified 80/20 split; its hold-out average
    precision, precision, recall and F1 at 0.5 are written as a report. The
    isolation forest trains on the same training rows and scores all rows;
    its score is min-max scaled over all rows. Both models are written.
    """
    feats = feats if feats is not None else feature_table(spark, base)
    cols = _model_features(feats)
    label = ((F.col("fraud_flag_14d") > 0) | (F.col("abuse_flag_14d") > 0)).cast("int")
    data = feats.withColumn("label_risk_any", label)
    classes = data.select("label_risk_any").distinct().count()
    if classes < 2:
        raise ValueError("risk labels hold a single class; the supervised model cannot be trained")
    data = models.stratified_split(data, ["user_id", "week"], "label_risk_any", 0.2, seed)
    train = data.where(F.col("split") == "train")
    weighted = models.balanced_weights(data, "label_risk_any").where(F.col("split") == "train")
    # The forest reads its rows often, so they are kept in memory, without the columns that it doesn't need.
    vectors = models.assemble(weighted, cols).select("features", "label_risk_any", "weight").cache()
    forest = models.fit_random_forest(vectors, "features", "label_risk_any", "weight", trees=200, seed=seed)
    vectors.unpersist()
    forest.write().overwrite().save(table_path(spark, "growth", "risk_supervised_model"))
    iso = models.fit_isolation_forest(train.withColumn("_row", F.xxhash64("user_id", "week")), cols, "_row",
                                      trees=200, sample_size=256, seed=seed)
    write_table(iso.to_frame(spark), table_path(spark, "growth", "risk_isoforest_model"))
    sup = models.positive_probability(forest.transform(models.assemble(data, cols))).select(
        "user_id", "week", "split", "label_risk_any", *cols, F.col("prob").alias("risk_supervised"))
    anom = models.score_isolation_forest(sup, iso, ["user_id", "week", "split", "label_risk_any", "risk_supervised"],
                                         out_col="_anom")
    anom = save_and_reload(spark, anom, "growth", "risk_stage")
    rng = anom.agg(F.min("_anom").alias("lo"), F.max("_anom").alias("hi"))
    scored = anom.crossJoin(F.broadcast(rng)).withColumn(
        "risk_anomaly_norm", (F.col("_anom") - F.col("lo")) / (F.col("hi") - F.col("lo") + F.lit(1e-9)))
    scored = scored.withColumn(
        "risk_blend", F.lit(weight_supervised) * F.col("risk_supervised")
        + F.lit(1 - weight_supervised) * F.col("risk_anomaly_norm"))
    out = scored.select("user_id", "week", "risk_supervised", "risk_anomaly_norm", "risk_blend", "label_risk_any",
                        "split")
    stored = save_and_reload(spark, out, "growth", "risk_scores")
    test = stored.where(F.col("split") == "test").select(
        F.col("label_risk_any").alias("label"), F.col("risk_supervised").alias("score"),
        (F.col("risk_supervised") > 0.5).cast("int").alias("pred"))
    ap = metrics.average_precision(test)
    cls = metrics.classification_metrics(test).where(F.col("average") == "binary").select("precision", "recall", "f1")
    write_report(ap.crossJoin(cls), table_path(spark, "growth", "risk_training_report"))
    return stored.drop("split")


def growth_risk_training(spark: SparkSession, base: str) -> DataFrame:
    return train_risk(spark, base)


def optimize_policy(spark: SparkSession, base: str, pred: DataFrame | None = None, risk: DataFrame | None = None,
                    lambda_risk: float = 2.0, max_avg_risk: float = 0.08, max_avg_bonus: float = 0.5,
                    max_moves: int | None = 1000) -> DataFrame:
    """Risk-adjusted arm choice per user-week, repaired to the risk and bonus guardrails; table and report written.

    Trains the revenue and risk models unless their tables are passed in.
    """
    feats = feature_table(spark, base) if pred is None or risk is None else None
    pred = pred if pred is not None else train_uplift(spark, base, feats=feats)
    risk = risk if risk is not None else train_risk(spark, base, feats=feats)
    util = growth.arm_utilities(pred, risk, lambda_risk=lambda_risk)
    util = save_and_reload(spark, util, "growth", "policy_utilities")
    counts = util.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("arm_initial") == "reco_small_bonus").alias("b"),
                      F.avg("risk_blend").alias("r")).first()
    moves = growth.policy_moves(counts["n"], counts["b"], counts["r"] or 0.0, max_avg_risk, max_avg_bonus,
                                max_moves=max_moves)
    policy = save_and_reload(spark, growth.repair_policy(util, moves), "growth", "policy_recommendations")
    params = {"lambda_risk": lambda_risk, "max_avg_risk": max_avg_risk, "max_avg_bonus": max_avg_bonus,
              "max_moves": max_moves, "moves_planned": moves}
    write_report(growth.policy_report(policy, params, max_avg_risk=max_avg_risk, max_avg_bonus=max_avg_bonus),
                 table_path(spark, "growth", "policy_report"))
    return policy


def growth_policy_optimization(spark: SparkSession, base: str) -> DataFrame:
    return optimize_policy(spark, base).select("user_id", "week", "risk_blend", "arm_initial", "arm_choice", "moved")


def growth_policy_report(spark: SparkSession, base: str) -> DataFrame:
    """The one-row report of the policy run: final mean risk and bonus cost, moves, arm shares, guardrails, parameters."""
    optimize_policy(spark, base)
    return spark.read.json(table_path(spark, "growth", "policy_report"))


def risk_reward_frontier(spark: SparkSession, base: str) -> DataFrame:
    return growth.risk_reward_frontier(optimize_policy(spark, base))


def growth_uplift_evaluation(spark: SparkSession, base: str, arm: str = "personalized_reco") -> DataFrame:
    """Uplift at 30% and the approximate Qini area of one arm's predicted uplift against realised net revenue."""
    pred = train_uplift(spark, base).select("user_id", "week", "arm", f"uplift_vs_control__{arm}")
    realised = growth.net_revenue(_t(spark, base, "behavior_weekly")).select("user_id", "week", "arm", "net_revenue")
    j = pred.join(realised, ["user_id", "week", "arm"], "left").withColumn("_treated", (F.col("arm") == arm).cast("int"))
    j = j.where(F.col(f"uplift_vs_control__{arm}").isNotNull() & F.col("net_revenue").isNotNull())
    up = metrics.uplift_at_k(j, f"uplift_vs_control__{arm}", "net_revenue", ["user_id", "week"], k=0.3)
    qini = metrics.qini_approx(j, f"uplift_vs_control__{arm}", "_treated", "net_revenue", bins=10)
    out = up.crossJoin(qini).select("n_rows", "uplift_at_k", "qini_area")
    write_report(out, table_path(spark, "growth", "uplift_evaluation_report"))
    return out
