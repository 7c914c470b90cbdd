"""Linkage and event-sequence jobs over the wallet tables (device_links, wallet_users, wallet_txns)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import linkage
from ..session import prepare
from ..sources.tables import load


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    prepare(spark)
    return load(spark, base, name)


def top_shared_devices(spark: SparkSession, base: str) -> DataFrame:
    return linkage.top_shared_devices(_t(spark, base, "device_links"), n=10)


def shared_payout_pairs(spark: SparkSession, base: str) -> DataFrame:
    return linkage.shared_attribute_pairs(_t(spark, base, "wallet_users"), "user_id", "payout_account")


def user_device_components(spark: SparkSession, base: str) -> DataFrame:
    return linkage.user_components(_t(spark, base, "device_links"))


def running_totals(spark: SparkSession, base: str) -> DataFrame:
    out = linkage.running_totals(_t(spark, base, "wallet_txns"), "user_id", ["txn_ts", "amount", "txn_id"], "amount")
    return out.select("txn_id", "user_id", "running_amount")


def bursty_users(spark: SparkSession, base: str) -> DataFrame:
    return linkage.bursty_users(_t(spark, base, "wallet_txns"), "user_id", "txn_ts", k=3, minutes=5)


def top_k_per_key(spark: SparkSession, base: str) -> DataFrame:
    return linkage.top_k_per_key(_t(spark, base, "wallet_txns"), "user_id", "amount", "txn_id", k=2)


TOP_SHARED_DEVICES_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY user_count DESC, device_id) AS INT) AS rank, device_id, user_count
FROM (SELECT device_id, COUNT(DISTINCT user_id) AS user_count FROM device_links GROUP BY device_id) d
ORDER BY user_count DESC, device_id LIMIT 10"""

SHARED_PAYOUT_PAIRS_SQL = """
SELECT DISTINCT a.user_id AS user_a, b.user_id AS user_b
FROM wallet_users a JOIN wallet_users b ON a.payout_account = b.payout_account AND a.user_id < b.user_id"""

USER_DEVICE_COMPONENTS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT user_id, device_id FROM device_links),
uu AS (SELECT DISTINCT a.user_id AS u, b.user_id AS v FROM e a JOIN e b USING (device_id)),
reach(u, v) AS (SELECT u, v FROM uu UNION SELECT r.u, uu.v FROM reach r JOIN uu ON r.v = uu.u),
comp AS (SELECT u AS user_id, MIN(v) AS component_id FROM reach GROUP BY u)
SELECT user_id, component_id, COUNT(*) OVER (PARTITION BY component_id) AS component_size FROM comp"""

RUNNING_TOTALS_SQL = """
SELECT txn_id, user_id,
  SUM(amount) OVER (PARTITION BY user_id ORDER BY txn_ts, amount, txn_id ROWS UNBOUNDED PRECEDING) AS running_amount
FROM wallet_txns"""

BURSTY_USERS_SQL = """
SELECT user_id, MAX(n) AS max_in_window FROM (
  SELECT user_id, COUNT(*) OVER (PARTITION BY user_id ORDER BY txn_ts
    RANGE BETWEEN INTERVAL 5 MINUTE PRECEDING AND CURRENT ROW) AS n FROM wallet_txns) x
GROUP BY user_id HAVING MAX(n) > 3"""

TOP_K_PER_KEY_SQL = """
SELECT user_id, CAST(rank AS INT) AS rank, txn_id, amount FROM (
  SELECT user_id, txn_id, amount, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY amount DESC, txn_id) AS rank
  FROM wallet_txns) x WHERE rank <= 2"""
