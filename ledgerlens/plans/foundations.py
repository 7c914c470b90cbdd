"""Login, transaction, outlier, chargeback and slice jobs over the wallet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import label01
from ..functions.quantiles import exact_quantiles
from ..operators import activity, chargebacks, explore, stats
from ..session import prepare
from ..sources.tables import load


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    prepare(spark)
    return load(spark, base, name)


# Logins and transactions


def failed_login_count(spark: SparkSession, base: str) -> DataFrame:
    return activity.failed_login_count(_t(spark, base, "login_events"))


def top_failed_users(spark: SparkSession, base: str) -> DataFrame:
    return activity.top_failed_users(_t(spark, base, "login_events"), n=5)


def fraud_rate_by_payment_method(spark: SparkSession, base: str) -> DataFrame:
    return activity.fraud_rate_by(_t(spark, base, "wallet_txns"), "payment_method")


def hourly_failure_bursts(spark: SparkSession, base: str) -> DataFrame:
    return activity.hourly_failure_bursts(_t(spark, base, "login_events"), more_than=5)


def weekly_fraud_rate(spark: SparkSession, base: str) -> DataFrame:
    return activity.weekly_fraud_rate(_t(spark, base, "wallet_txns"))


def top_spenders(spark: SparkSession, base: str) -> DataFrame:
    return activity.top_spenders(_t(spark, base, "wallet_txns"), n=10)


def fraud_users_with_chargebacks(spark: SparkSession, base: str) -> DataFrame:
    return activity.fraud_users_with_chargebacks(_t(spark, base, "chargebacks"), _t(spark, base, "wallet_txns"))


def multi_ip_days(spark: SparkSession, base: str) -> DataFrame:
    return activity.multi_ip_days(_t(spark, base, "login_events"), more_than=3)


def daily_failure_trend(spark: SparkSession, base: str) -> DataFrame:
    return activity.daily_failure_trend(_t(spark, base, "login_events"))


def user_fraud_profile(spark: SparkSession, base: str) -> DataFrame:
    return activity.user_fraud_profile(_t(spark, base, "wallet_txns"), n=10)


def login_features(spark: SparkSession, base: str) -> DataFrame:
    return activity.login_features(_t(spark, base, "login_events"))


def login_fraud_correlation(spark: SparkSession, base: str) -> DataFrame:
    return activity.login_fraud_correlation(_t(spark, base, "login_events"), _t(spark, base, "wallet_txns"))


# Outliers and profiles


def daily_amount_sigma_peaks(spark: SparkSession, base: str) -> DataFrame:
    daily = _t(spark, base, "wallet_txns").groupBy("txn_date").agg(F.sum("amount").alias("total_amount"))
    return stats.sigma_peaks(daily, "total_amount", k=3.0)


def login_count_iqr_outliers(spark: SparkSession, base: str) -> DataFrame:
    per_user = _t(spark, base, "login_events").groupBy("user_id").agg(F.count(F.lit(1)).alias("login_cnt")).cache()
    return stats.iqr_outliers(per_user, "login_cnt", mult=1.5)


def ip_fanout_outliers(spark: SparkSession, base: str) -> DataFrame:
    return stats.ip_fanout(_t(spark, base, "login_events"))


def amount_histogram(spark: SparkSession, base: str) -> DataFrame:
    tx = _t(spark, base, "wallet_txns").select("amount", label01("is_fraud").alias("_y"))
    overall = stats.histogram(tx, "amount", 50)
    by_label = stats.histogram(tx.withColumn("_g", F.concat(F.lit("label_"), F.col("_y").cast("string"))),
                               "amount", 50, group_col="_g")
    return overall.unionByName(by_label).withColumnRenamed("grp_key", "grp")


def clipped_amount_distribution(spark: SparkSession, base: str, q: float = 0.995) -> DataFrame:
    tx = _t(spark, base, "wallet_txns")
    cap = exact_quantiles(tx, "amount", [q])[0]
    capped = tx.select(F.least(F.col("amount"), F.lit(cap)).alias("amount"), label01("is_fraud").alias("label"))
    hist = stats.histogram(capped, "amount", 50, group_col="label")
    return hist.select(F.col("grp_key").cast("int").alias("label"), "bin", "lo", "hi", "cnt",
                       F.lit(float(cap)).alias("cap"))


def amount_describe(spark: SparkSession, base: str) -> DataFrame:
    return stats.describe(_t(spark, base, "wallet_txns"), "amount")


def label_shares(spark: SparkSession, base: str) -> DataFrame:
    return stats.value_shares(_t(spark, base, "wallet_txns"), "is_fraud")


def user_amount_sigma_outliers(spark: SparkSession, base: str) -> DataFrame:
    out = stats.entity_sigma_outliers(_t(spark, base, "wallet_txns"), "user_id", "amount", k=2.0)
    return out.select("txn_id", "user_id", "amount", "user_mean", "user_std")


# Chargebacks


def _linked(spark: SparkSession, base: str) -> DataFrame:
    return chargebacks.link_chargebacks(_t(spark, base, "wallet_txns"), _t(spark, base, "chargebacks"))


def chargeback_link(spark: SparkSession, base: str) -> DataFrame:
    return _linked(spark, base)


def chargeback_kpis(spark: SparkSession, base: str) -> DataFrame:
    return chargebacks.chargeback_kpis(_linked(spark, base))


def chargeback_trend(spark: SparkSession, base: str) -> DataFrame:
    linked = _linked(spark, base)
    return chargebacks.chargeback_trend(linked, "day").unionByName(chargebacks.chargeback_trend(linked, "week"))


def chargebacks_by_payment_method(spark: SparkSession, base: str) -> DataFrame:
    out = chargebacks.chargebacks_by(_linked(spark, base), "payment_method")
    return out.select("payment_method", "tx_total", "cb_count", "cb_amount_sum", "cb_amount_mean", "cb_rate")


def chargeback_delay_buckets(spark: SparkSession, base: str) -> DataFrame:
    return chargebacks.chargeback_delay_buckets(_linked(spark, base))


def chargeback_avg_by_delay(spark: SparkSession, base: str) -> DataFrame:
    return chargebacks.chargeback_avg_by_delay(_t(spark, base, "chargebacks"))


def top_chargeback_users(spark: SparkSession, base: str) -> DataFrame:
    return chargebacks.top_chargeback_users(_linked(spark, base), n=10)


# Analyst slices


def txn_slice_filter(spark: SparkSession, base: str) -> DataFrame:
    import datetime as _dt

    out = explore.filter_slice(
        _t(spark, base, "wallet_txns"),
        ranges={"txn_date": (_dt.date(2025, 2, 1), _dt.date(2025, 3, 31)), "amount": (10, 5000)},
        values={"txn_type": ["p2p_transfer", "withdrawal"]},
    )
    return out.select("txn_id", "user_id", "txn_date", "txn_type", "amount")


def txn_filter_domain(spark: SparkSession, base: str) -> DataFrame:
    return explore.filter_domain(
        _t(spark, base, "wallet_txns"), "txn_date", {"txn_type": "txn_types", "payment_method": "payment_methods"},
        "amount",
    )


def txn_sample(spark: SparkSession, base: str) -> DataFrame:
    out = explore.sample_rows(_t(spark, base, "wallet_txns"), "txn_id", n=500, seed=42)
    return out.select("txn_id", "user_id", "txn_ts", "amount", "is_fraud")


FAIL = "login_result = 'failed'"

FAILED_LOGIN_COUNT_SQL = f"SELECT COUNT(*) FILTER (WHERE {FAIL}) AS failed_count FROM login_events"
TOP_FAILED_USERS_SQL = f"""SELECT user_id, COUNT(*) AS failed_count FROM login_events WHERE {FAIL}
GROUP BY user_id ORDER BY failed_count DESC, user_id LIMIT 5"""
FRAUD_RATE_BY_PAYMENT_METHOD_SQL = """SELECT payment_method, COUNT(*) AS total_txn,
  CAST(SUM(COALESCE(is_fraud, 0)) AS BIGINT) AS fraud_txn,
  ROUND(100.0 * SUM(COALESCE(is_fraud, 0)) / COUNT(*), 2) AS fraud_rate_pct
FROM wallet_txns GROUP BY payment_method"""
HOURLY_FAILURE_BURSTS_SQL = f"""SELECT user_id, date_trunc('hour', login_ts) AS hour_start, COUNT(*) AS failed_count
FROM login_events WHERE {FAIL} GROUP BY 1, 2 HAVING COUNT(*) > 5"""
WEEKLY_FRAUD_RATE_SQL = """SELECT CAST(date_trunc('week', CAST(txn_ts AS DATE)) AS DATE) AS week_start, COUNT(*) AS total_txn,
  CAST(SUM(COALESCE(is_fraud, 0)) AS BIGINT) AS fraud_txn,
  ROUND(100.0 * SUM(COALESCE(is_fraud, 0)) / COUNT(*), 2) AS fraud_rate_pct
FROM wallet_txns GROUP BY 1"""
TOP_SPENDERS_SQL = """SELECT user_id, COUNT(*) AS txn_count, SUM(amount) AS total_amount,
  COUNT(*) FILTER (WHERE COALESCE(is_fraud, 0) = 1) AS fraud_count,
  COALESCE(SUM(amount) FILTER (WHERE COALESCE(is_fraud, 0) = 1), 0) AS fraud_amount,
  CASE WHEN SUM(amount) = 0 THEN NULL ELSE
    ROUND(100.0 * COALESCE(SUM(amount) FILTER (WHERE COALESCE(is_fraud, 0) = 1), 0) / SUM(amount), 2) END AS fraud_share_pct
FROM wallet_txns GROUP BY user_id ORDER BY total_amount DESC, user_id LIMIT 10"""
FRAUD_USERS_WITH_CHARGEBACKS_SQL = """SELECT user_id FROM chargebacks
WHERE user_id IN (SELECT user_id FROM wallet_txns WHERE is_fraud = 1)"""
MULTI_IP_DAYS_SQL = """SELECT user_id, CAST(login_ts AS DATE) AS login_date, COUNT(DISTINCT ip) AS ip_count
FROM login_events GROUP BY 1, 2 HAVING COUNT(DISTINCT ip) > 3"""
DAILY_FAILURE_TREND_SQL = f"""WITH d AS (SELECT CAST(login_ts AS DATE) AS login_date, COUNT(*) AS total_logins,
  COUNT(*) FILTER (WHERE {FAIL}) AS failed_logins FROM login_events GROUP BY 1)
SELECT login_date, total_logins, failed_logins, failed_logins / total_logins AS fail_rate,
  AVG(failed_logins) OVER w AS failed_7d_mean, AVG(failed_logins / total_logins) OVER w AS fail_rate_7d_mean
FROM d WINDOW w AS (ORDER BY login_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)"""
USER_FRAUD_PROFILE_SQL = """SELECT user_id, COUNT(*) AS txn_count, SUM(amount) AS total_spend,
  CAST(SUM(COALESCE(is_fraud, 0)) AS BIGINT) AS fraud_count, SUM(COALESCE(is_fraud, 0)) / COUNT(*) AS fraud_rate
FROM wallet_txns GROUP BY user_id ORDER BY fraud_rate DESC, total_spend DESC, user_id LIMIT 10"""
LOGIN_FEATURES_SQL = f"""SELECT user_id, COUNT(*) AS login_cnt, COUNT(*) FILTER (WHERE {FAIL}) AS fail_cnt,
  COUNT(DISTINCT ip) AS ip_nuniq, COUNT(*) FILTER (WHERE {FAIL}) / COUNT(*) AS fail_rate
FROM login_events GROUP BY user_id"""
LOGIN_FRAUD_CORRELATION_SQL = f"""WITH u AS (SELECT l.user_id, l.fail_rate, l.ip_nuniq, t.fraud_rate FROM ({LOGIN_FEATURES_SQL}) l
  JOIN (SELECT user_id, SUM(COALESCE(is_fraud, 0)) / COUNT(*) AS fraud_rate FROM wallet_txns GROUP BY user_id) t USING (user_id)),
v AS (SELECT * FROM (VALUES ('fail_rate'), ('ip_nuniq'), ('fraud_rate')) v(name)),
long AS (SELECT user_id, 'fail_rate' AS name, fail_rate AS x FROM u UNION ALL SELECT user_id, 'ip_nuniq', ip_nuniq FROM u
  UNION ALL SELECT user_id, 'fraud_rate', fraud_rate FROM u)
SELECT a.name AS var_a, b.name AS var_b,
  CASE WHEN stddev_samp(a.x) = 0 OR stddev_samp(b.x) = 0 OR COUNT(*) < 2 THEN NULL
       WHEN a.name = b.name THEN 1.0 ELSE covar_samp(a.x, b.x) / (stddev_samp(a.x) * stddev_samp(b.x)) END AS corr
FROM long a JOIN long b USING (user_id) GROUP BY a.name, b.name"""

DAILY_AMOUNT_SIGMA_PEAKS_SQL = """WITH d AS (SELECT txn_date, SUM(amount) AS total_amount FROM wallet_txns GROUP BY 1),
s AS (SELECT AVG(total_amount) AS m, STDDEV_SAMP(total_amount) AS sd FROM d)
SELECT txn_date, total_amount, m AS mean_total, sd AS std_total FROM d, s WHERE total_amount > m + 3 * sd"""
LOGIN_COUNT_IQR_OUTLIERS_SQL = """WITH u AS (SELECT user_id, COUNT(*) AS login_cnt FROM login_events GROUP BY 1),
q AS (SELECT quantile_cont(login_cnt, 0.25) AS q1, quantile_cont(login_cnt, 0.75) AS q3 FROM u)
SELECT user_id, login_cnt, q3 + 1.5 * (q3 - q1) AS fence FROM u, q WHERE login_cnt > q3 + 1.5 * (q3 - q1)"""
IP_FANOUT_OUTLIERS_SQL = """WITH pu AS (SELECT 'user' AS grain, user_id, CAST(NULL AS DATE) AS login_date, COUNT(DISTINCT ip) AS ip_count
    FROM login_events GROUP BY user_id),
  pd AS (SELECT 'user_day' AS grain, user_id, CAST(login_ts AS DATE) AS login_date, COUNT(DISTINCT ip) AS ip_count
    FROM login_events GROUP BY 2, 3),
  a AS (SELECT * FROM pu UNION ALL SELECT * FROM pd),
  t AS (SELECT grain, quantile_cont(ip_count, 0.75) + 1.5 * (quantile_cont(ip_count, 0.75) - quantile_cont(ip_count, 0.25)) AS iqr,
    quantile_cont(ip_count, 0.99) AS p99 FROM a GROUP BY grain)
SELECT a.grain, 'iqr' AS method, user_id, login_date, ip_count, t.iqr AS threshold FROM a JOIN t USING (grain) WHERE ip_count > t.iqr
UNION ALL
SELECT a.grain, 'p99', user_id, login_date, ip_count, t.p99 FROM a JOIN t USING (grain) WHERE ip_count > t.p99"""


def _hist_sql(data_sql: str, bins: int = 50) -> str:
    return f"""WITH d AS ({data_sql}),
b AS (SELECT grp, MIN(v) AS lo, MAX(v) AS hi FROM d GROUP BY grp),
g AS (SELECT b.grp, CAST(i AS INT) AS bin, b.lo + (i - 1) * (b.hi - b.lo) / {bins} AS lo,
  CASE WHEN i = {bins} THEN b.hi ELSE b.lo + i * (b.hi - b.lo) / {bins} END AS hi FROM b, range(1, {bins + 1}) t(i)),
c AS (SELECT d.grp, CASE WHEN b.hi = b.lo THEN 1 ELSE LEAST(CAST(FLOOR((d.v - b.lo) / (b.hi - b.lo) * {bins}) AS INT) + 1, {bins}) END AS bin,
  COUNT(*) AS cnt FROM d JOIN b USING (grp) GROUP BY 1, 2)
SELECT g.grp, g.bin, g.lo, g.hi, COALESCE(c.cnt, 0) AS cnt FROM g LEFT JOIN c USING (grp, bin)"""


AMOUNT_HISTOGRAM_SQL = _hist_sql("""SELECT 'all' AS grp, amount AS v FROM wallet_txns
  UNION ALL SELECT 'label_' || CAST(COALESCE(is_fraud, 0) AS VARCHAR), amount FROM wallet_txns""")
CLIPPED_AMOUNT_DISTRIBUTION_SQL = f"""WITH cap AS (SELECT quantile_cont(amount, 0.995) AS cap FROM wallet_txns),
h AS ({_hist_sql("SELECT CAST(COALESCE(is_fraud, 0) AS VARCHAR) AS grp, LEAST(amount, (SELECT cap FROM cap)) AS v FROM wallet_txns")})
SELECT CAST(grp AS INT) AS label, bin, lo, hi, cnt, (SELECT cap FROM cap) AS cap FROM h"""
AMOUNT_DESCRIBE_SQL = """SELECT COUNT(amount) AS cnt, AVG(amount) AS mean, STDDEV_SAMP(amount) AS std, MIN(amount) AS min,
  quantile_cont(amount, 0.25) AS p25, quantile_cont(amount, 0.5) AS p50, quantile_cont(amount, 0.75) AS p75, MAX(amount) AS max
FROM wallet_txns WHERE amount IS NOT NULL"""
LABEL_SHARES_SQL = """SELECT is_fraud, COUNT(*) AS cnt, COUNT(*) / SUM(COUNT(*)) OVER () AS share FROM wallet_txns GROUP BY is_fraud"""
USER_AMOUNT_SIGMA_OUTLIERS_SQL = """WITH s AS (SELECT user_id, AVG(amount) AS m, STDDEV_SAMP(amount) AS sd, COUNT(amount) AS n
  FROM wallet_txns GROUP BY user_id)
SELECT t.txn_id, t.user_id, t.amount, s.m AS user_mean, s.sd AS user_std FROM wallet_txns t JOIN s USING (user_id)
WHERE s.n > 1 AND s.sd > 0 AND t.amount > s.m + 2 * s.sd"""

LINKED_SQL = """SELECT t.txn_id, t.user_id, t.payment_method, t.txn_date AS purchase_date,
  CAST(date_trunc('week', t.txn_date) AS DATE) AS purchase_week, t.amount,
  CASE WHEN c.transaction_id IS NULL THEN 0 ELSE 1 END AS has_cb, c.amount AS amount_cb, c.days_after_purchase
FROM wallet_txns t LEFT JOIN chargebacks c ON t.txn_id = c.transaction_id
WHERE c.days_after_purchase IS NULL OR c.days_after_purchase >= 0"""
CHARGEBACK_LINK_SQL = LINKED_SQL
CHARGEBACK_KPIS_SQL = f"""SELECT COUNT(*) AS tx_total, COUNT(*) FILTER (WHERE has_cb = 1) AS cb_count,
  COALESCE(COUNT(*) FILTER (WHERE has_cb = 1) / NULLIF(COUNT(*), 0), 0) AS cb_rate,
  COALESCE(SUM(amount_cb) FILTER (WHERE has_cb = 1), 0) AS cb_amount_sum,
  COALESCE(AVG(amount_cb) FILTER (WHERE has_cb = 1), 0) AS cb_amount_mean FROM ({LINKED_SQL}) l"""
CHARGEBACK_TREND_SQL = f"""SELECT 'day' AS grain, purchase_date AS period_start, COUNT(*) AS tx_total,
  COUNT(*) FILTER (WHERE has_cb = 1) AS cb_count, COUNT(*) FILTER (WHERE has_cb = 1) / COUNT(*) AS cb_rate
FROM ({LINKED_SQL}) l GROUP BY 2
UNION ALL SELECT 'week', purchase_week, COUNT(*), COUNT(*) FILTER (WHERE has_cb = 1),
  COUNT(*) FILTER (WHERE has_cb = 1) / COUNT(*) FROM ({LINKED_SQL}) l GROUP BY 2"""
CHARGEBACKS_BY_PAYMENT_METHOD_SQL = f"""SELECT payment_method, COUNT(*) AS tx_total, COUNT(*) FILTER (WHERE has_cb = 1) AS cb_count,
  COALESCE(SUM(amount_cb) FILTER (WHERE has_cb = 1), 0) AS cb_amount_sum, AVG(amount_cb) FILTER (WHERE has_cb = 1) AS cb_amount_mean,
  COUNT(*) FILTER (WHERE has_cb = 1) / COUNT(*) AS cb_rate
FROM ({LINKED_SQL}) l WHERE payment_method IS NOT NULL GROUP BY payment_method"""
CHARGEBACK_DELAY_BUCKETS_SQL = f"""WITH m AS (SELECT CASE WHEN days_after_purchase <= 10 THEN '0-10' WHEN days_after_purchase <= 30 THEN '11-30'
  WHEN days_after_purchase <= 60 THEN '31-60' ELSE '>60' END AS bucket, amount_cb FROM ({LINKED_SQL}) l
  WHERE has_cb = 1 AND days_after_purchase IS NOT NULL AND days_after_purchase >= 0),
b AS (SELECT * FROM (VALUES ('0-10'), ('11-30'), ('31-60'), ('>60')) b(bucket))
SELECT b.bucket, COUNT(m.amount_cb) AS cb_count, COALESCE(SUM(m.amount_cb), 0) AS cb_amount_sum, AVG(m.amount_cb) AS cb_amount_avg
FROM b LEFT JOIN m USING (bucket) GROUP BY b.bucket"""
CHARGEBACK_AVG_BY_DELAY_SQL = """SELECT CASE WHEN days_after_purchase BETWEEN 0 AND 10 THEN '0-10 days'
  WHEN days_after_purchase BETWEEN 11 AND 30 THEN '11-30 days' WHEN days_after_purchase BETWEEN 31 AND 60 THEN '31-60 days'
  ELSE '> 60 days' END AS bucket, COUNT(*) AS chargeback_count, ROUND(AVG(amount), 2) AS avg_amount
FROM chargebacks GROUP BY 1"""
TOP_CHARGEBACK_USERS_SQL = f"""WITH u AS (SELECT user_id, COUNT(*) AS cb_count, SUM(amount_cb) AS cb_amount_sum,
  AVG(amount_cb) AS cb_amount_mean, MAX(purchase_date) AS last_cb_date FROM ({LINKED_SQL}) l WHERE has_cb = 1 GROUP BY user_id)
SELECT * FROM (SELECT 'amount' AS ranking, CAST(ROW_NUMBER() OVER (ORDER BY cb_amount_sum DESC, user_id) AS INT) AS rank, * FROM u)
  WHERE rank <= 10
UNION ALL
SELECT * FROM (SELECT 'count' AS ranking, CAST(ROW_NUMBER() OVER (ORDER BY cb_count DESC, user_id) AS INT) AS rank, * FROM u)
  WHERE rank <= 10"""

TXN_SLICE_FILTER_SQL = """SELECT txn_id, user_id, txn_date, txn_type, amount FROM wallet_txns
WHERE txn_date BETWEEN DATE '2025-02-01' AND DATE '2025-03-31' AND amount BETWEEN 10 AND 5000
  AND txn_type IN ('p2p_transfer', 'withdrawal')"""
TXN_FILTER_DOMAIN_SQL = """SELECT COUNT(*) AS n_rows, MIN(txn_date) AS min_date, MAX(txn_date) AS max_date,
  list_sort(list_distinct(list(txn_type))) AS txn_types, list_sort(list_distinct(list(payment_method))) AS payment_methods,
  MIN(amount) AS amount_min, quantile_cont(amount, 0.01) AS amount_p01, quantile_cont(amount, 0.99) AS amount_p99,
  MAX(amount) AS amount_max FROM wallet_txns"""
