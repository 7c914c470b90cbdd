"""Daily KPI monitoring jobs over the wallet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import monitoring as mon
from ..session import prepare
from ..sources.io import save_and_reload
from ..sources.tables import load


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    prepare(spark)
    return load(spark, base, name)


def _txn_long(spark: SparkSession, base: str) -> DataFrame:
    daily = mon.daily_txn_kpis(_t(spark, base, "wallet_txns"))
    return mon.to_long(daily, "txn_date", mon.TXN_METRICS)


def daily_txn_kpis(spark: SparkSession, base: str) -> DataFrame:
    return mon.daily_txn_kpis(_t(spark, base, "wallet_txns"))


def daily_new_users(spark: SparkSession, base: str) -> DataFrame:
    return mon.daily_new_users(_t(spark, base, "wallet_users"))


def daily_kyc_funnel(spark: SparkSession, base: str) -> DataFrame:
    return mon.daily_kyc_funnel(_t(spark, base, "kyc_events"))


def daily_login_health(spark: SparkSession, base: str) -> DataFrame:
    return mon.daily_login_health(_t(spark, base, "login_events"))


def daily_multi_account_rate(spark: SparkSession, base: str) -> DataFrame:
    return mon.daily_multi_account_rate(_t(spark, base, "device_links"), min_users=3)


def daily_kpi_table(spark: SparkSession, base: str) -> DataFrame:
    """Whole monitoring run: one KPI row per transaction day with trailing anomaly columns, written as a table."""
    daily = mon.daily_kpis(
        _t(spark, base, "wallet_txns"), _t(spark, base, "wallet_users"), _t(spark, base, "device_links"),
        _t(spark, base, "kyc_events"), _t(spark, base, "login_events"),
    )
    daily = save_and_reload(spark, daily, "monitoring", "daily_kpis")
    flags = mon.anomaly_flags(mon.to_long(daily, "txn_date", mon.CORE_METRICS))
    wide = flags.groupBy("txn_date").pivot("metric", mon.CORE_METRICS).agg(
        F.first("zscore").alias("zscore"), F.first("delta_pct").alias("delta_pct"), F.first("is_anomaly").alias("is_anomaly")
    )
    renamed = wide.select("txn_date", *[
        F.col(f"{m}_{k}").alias(f"{m}_{k}") for m in mon.CORE_METRICS for k in ("zscore", "delta_pct", "is_anomaly")
    ])
    out = daily.join(renamed, "txn_date", "left")
    return save_and_reload(spark, out, "monitoring", "daily_risk_metrics")


def kpi_anomaly_flags(spark: SparkSession, base: str) -> DataFrame:
    return mon.anomaly_flags(_txn_long(spark, base))


def kpi_latest_vs_baseline(spark: SparkSession, base: str) -> DataFrame:
    return mon.latest_vs_baseline(_txn_long(spark, base))


def kpi_anomaly_narrative(spark: SparkSession, base: str) -> DataFrame:
    return mon.anomaly_narrative(_txn_long(spark, base))


def kpi_anomaly_list(spark: SparkSession, base: str) -> DataFrame:
    return mon.list_anomalies(mon.anomaly_flags(_txn_long(spark, base)), "fraud_loss_amount")


def segment_drilldown(spark: SparkSession, base: str) -> DataFrame:
    return mon.segment_drilldown(_t(spark, base, "wallet_txns"), "country", days=14, metric="loss").select(
        "country", "latest_value", "baseline", "delta", "delta_pct"
    )


DAILY_TXN_KPIS_SQL = """SELECT txn_date, COUNT(*) AS total_txn_count, SUM(amount) AS total_txn_amount,
  COUNT(*) FILTER (WHERE COALESCE(is_fraud, 0) = 1) AS fraud_txn_count,
  COALESCE(SUM(amount) FILTER (WHERE COALESCE(is_fraud, 0) = 1), 0) AS fraud_loss_amount,
  COUNT(*) FILTER (WHERE COALESCE(is_fraud, 0) = 1) / COUNT(*) AS fraud_txn_rate,
  COUNT(*) FILTER (WHERE txn_type = 'topup') AS topup_count,
  COALESCE(SUM(amount) FILTER (WHERE txn_type = 'topup'), 0) AS topup_amount,
  COALESCE(AVG(CAST(status = 'failed' AS DOUBLE)) FILTER (WHERE txn_type = 'topup'), 0) AS topup_failure_rate,
  COUNT(*) FILTER (WHERE txn_type = 'p2p_transfer') AS p2p_count,
  COALESCE(SUM(amount) FILTER (WHERE txn_type = 'p2p_transfer'), 0) AS p2p_amount,
  COUNT(*) FILTER (WHERE txn_type = 'merchant_payment') AS merchant_count,
  COALESCE(SUM(amount) FILTER (WHERE txn_type = 'merchant_payment'), 0) AS merchant_amount,
  COALESCE(AVG(CAST(is_chargeback AS DOUBLE)) FILTER (WHERE txn_type = 'merchant_payment'), 0) AS merchant_dispute_rate
FROM wallet_txns GROUP BY txn_date"""
DAILY_NEW_USERS_SQL = "SELECT CAST(signup_ts AS DATE) AS signup_date, COUNT(*) AS new_users FROM wallet_users GROUP BY 1"
DAILY_KYC_FUNNEL_SQL = """SELECT CAST(event_ts AS DATE) AS event_date,
  COUNT(*) FILTER (WHERE event_type = 'kyc_submitted') AS kyc_submitted,
  COUNT(*) FILTER (WHERE event_type = 'kyc_approved') AS kyc_approved,
  COUNT(*) FILTER (WHERE event_type = 'kyc_rejected') AS kyc_rejected,
  COUNT(*) FILTER (WHERE event_type = 'kyc_approved') / NULLIF(COUNT(*) FILTER (WHERE event_type = 'kyc_submitted'), 0) AS approval_rate,
  COUNT(*) FILTER (WHERE event_type = 'kyc_rejected') / NULLIF(COUNT(*) FILTER (WHERE event_type = 'kyc_submitted'), 0) AS rejection_rate
FROM kyc_events GROUP BY 1"""
DAILY_LOGIN_HEALTH_SQL = """SELECT CAST(login_ts AS DATE) AS login_date, COUNT(*) AS login_count,
  AVG(CAST(COALESCE(login_result = 'failed', FALSE) AS DOUBLE)) AS failed_login_rate FROM login_events GROUP BY 1"""
DAILY_MULTI_ACCOUNT_RATE_SQL = """WITH m AS (SELECT device_id FROM device_links GROUP BY device_id HAVING COUNT(DISTINCT user_id) >= 3)
SELECT CAST(first_seen_ts AS DATE) AS first_seen_date,
  COUNT(*) FILTER (WHERE device_id IN (SELECT device_id FROM m)) AS multi_rows, COUNT(DISTINCT device_id) AS devices,
  COUNT(*) FILTER (WHERE device_id IN (SELECT device_id FROM m)) / COUNT(DISTINCT device_id) AS multi_account_rate
FROM device_links GROUP BY 1"""
TXN_LONG_SQL = f"""SELECT txn_date, metric, value FROM (UNPIVOT (SELECT txn_date, CAST(total_txn_count AS DOUBLE) AS total_txn_count,
  CAST(total_txn_amount AS DOUBLE) AS total_txn_amount, CAST(fraud_txn_count AS DOUBLE) AS fraud_txn_count,
  CAST(fraud_loss_amount AS DOUBLE) AS fraud_loss_amount, CAST(fraud_txn_rate AS DOUBLE) AS fraud_txn_rate
  FROM ({DAILY_TXN_KPIS_SQL}) d) ON total_txn_count, total_txn_amount, fraud_txn_count, fraud_loss_amount, fraud_txn_rate
  INTO NAME metric VALUE value)"""
KPI_ANOMALY_FLAGS_SQL = f"""WITH l AS ({TXN_LONG_SQL}),
w AS (SELECT metric, txn_date, value, COUNT(value) OVER r AS n, AVG(value) OVER r AS m, STDDEV_SAMP(value) OVER r AS s
  FROM l WINDOW r AS (PARTITION BY metric ORDER BY txn_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
z AS (SELECT metric, txn_date, value, CASE WHEN n >= 5 AND s <> 0 THEN (value - m) / s END AS zscore,
  CASE WHEN n >= 5 AND m <> 0 THEN (value - m) / m END AS delta_pct FROM w)
SELECT *, CAST(COALESCE(ABS(zscore) >= 2 AND ABS(delta_pct) >= 0.3, FALSE) AS INT) AS is_anomaly FROM z"""
KPI_LATEST_VS_BASELINE_SQL = f"""WITH l AS ({TXN_LONG_SQL}), mx AS (SELECT MAX(txn_date) AS d FROM l),
a AS (SELECT metric, MAX(value) FILTER (WHERE txn_date = (SELECT d FROM mx)) AS latest_value,
  AVG(value) FILTER (WHERE txn_date >= (SELECT d FROM mx) - 7 AND txn_date < (SELECT d FROM mx)) AS baseline FROM l GROUP BY metric),
c AS (SELECT metric, (SELECT d FROM mx) AS latest_date, latest_value, baseline,
  CASE WHEN latest_value IS NOT NULL AND baseline IS NOT NULL AND baseline <> 0 THEN (latest_value - baseline) / baseline END AS change_pct FROM a)
SELECT *, CASE WHEN change_pct IS NULL THEN 'neutral' WHEN change_pct > 0.1 THEN 'up' WHEN change_pct < -0.1 THEN 'down' ELSE 'flat' END AS direction FROM c"""
KPI_ANOMALY_LIST_SQL = f"""SELECT CAST(ROW_NUMBER() OVER (ORDER BY txn_date DESC) AS INT) AS rank, txn_date, value, zscore, delta_pct
FROM ({KPI_ANOMALY_FLAGS_SQL}) f WHERE metric = 'fraud_loss_amount' AND is_anomaly = 1"""
SEGMENT_DRILLDOWN_SQL = """WITH mx AS (SELECT MAX(txn_date) AS d FROM wallet_txns),
d AS (SELECT country, txn_date, SUM(amount) AS v FROM wallet_txns WHERE is_fraud = 1 AND country IS NOT NULL
  AND txn_date BETWEEN (SELECT d FROM mx) - 14 AND (SELECT d FROM mx) GROUP BY 1, 2),
s AS (SELECT country, MAX(v) FILTER (WHERE txn_date = (SELECT d FROM mx)) AS latest_value,
  AVG(v) FILTER (WHERE txn_date < (SELECT d FROM mx)) AS baseline FROM d GROUP BY country)
SELECT country, latest_value, baseline, latest_value - baseline AS delta, (latest_value - baseline) / NULLIF(baseline, 0) AS delta_pct
FROM s WHERE latest_value IS NOT NULL AND baseline IS NOT NULL ORDER BY delta_pct DESC NULLS LAST, country LIMIT 10"""
