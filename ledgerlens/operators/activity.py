"""Login and transaction analytics: failure counts and bursts, fraud rates, spenders, IP fan-out, correlations."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import label01, monday_of, ratio, round_half_up

FAILED = "failed"


def is_failure(result_col: str = "login_result", failed_value: str = FAILED):
    """A failed login is an exact match of the result text; other spellings do not count."""
    return F.coalesce(F.col(result_col) == failed_value, F.lit(False))


def failed_login_count(logins: DataFrame, failed_value: str = FAILED) -> DataFrame:
    return logins.agg(F.count_if(is_failure(failed_value=failed_value)).alias("failed_count"))


def top_failed_users(logins: DataFrame, n: int = 5) -> DataFrame:
    """Users with the most failures, ties by user_id."""
    return (
        logins.where(is_failure())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("failed_count"))
        .orderBy(F.col("failed_count").desc(), F.col("user_id").asc())
        .limit(n)
    )


def fraud_rate_by(tx: DataFrame, key: str = "payment_method", label: str = "is_fraud") -> DataFrame:
    """Rows, fraud rows and fraud percentage (2 places) per key value; a null key is its own group."""
    return tx.groupBy(key).agg(
        F.count(F.lit(1)).alias("total_txn"),
        F.sum(label01(label)).cast("long").alias("fraud_txn"),
    ).withColumn("fraud_rate_pct", round_half_up(F.lit(100.0) * F.col("fraud_txn") / F.col("total_txn"), 2))


def hourly_failure_bursts(logins: DataFrame, more_than: int = 5) -> DataFrame:
    """User and clock hour with more than ``more_than`` failures (tumbling hours)."""
    return (
        logins.where(is_failure())
        .groupBy("user_id", F.date_trunc("hour", "login_ts").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("failed_count"))
        .where(F.col("failed_count") > more_than)
    )


def weekly_fraud_rate(tx: DataFrame, ts_col: str = "txn_ts", label: str = "is_fraud") -> DataFrame:
    return (
        tx.groupBy(monday_of(F.to_date(ts_col)).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("total_txn"), F.sum(label01(label)).cast("long").alias("fraud_txn"))
        .withColumn("fraud_rate_pct", round_half_up(F.lit(100.0) * F.col("fraud_txn") / F.col("total_txn"), 2))
    )


def top_spenders(tx: DataFrame, n: int = 10) -> DataFrame:
    """Users with the largest amount sum and their fraud exposure."""
    fraud = label01("is_fraud") == 1
    agg = tx.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").alias("total_amount"),
        F.count_if(fraud).alias("fraud_count"),
        F.coalesce(F.sum(F.when(fraud, F.col("amount"))), F.lit(0.0)).alias("fraud_amount"),
    )
    agg = agg.withColumn(
        "fraud_share_pct",
        F.when(F.col("total_amount") == 0, F.lit(None).cast("double")).otherwise(
            round_half_up(F.lit(100.0) * F.col("fraud_amount") / F.col("total_amount"), 2)
        ),
    )
    return agg.orderBy(F.col("total_amount").desc(), F.col("user_id").asc()).limit(n)


def fraud_users_with_chargebacks(cb: DataFrame, tx: DataFrame) -> DataFrame:
    """user_id of every chargeback row whose user has a fraudulent transaction (a semi join; not distinct)."""
    fraud_users = tx.where(label01("is_fraud") == 1).select("user_id")
    return cb.join(fraud_users, "user_id", "left_semi").select("user_id")


def multi_ip_days(logins: DataFrame, more_than: int = 3) -> DataFrame:
    return (
        logins.groupBy("user_id", F.to_date("login_ts").alias("login_date"))
        .agg(F.countDistinct("ip").alias("ip_count"))
        .where(F.col("ip_count") > more_than)
    )


def daily_failure_trend(logins: DataFrame, days: int = 7) -> DataFrame:
    """Daily totals and failure rate, with plain means over the dates present in the trailing ``days`` days.

    The trailing window runs over the one-row-per-day table, whose size is
    bounded by the calendar, so a single ordered window is cheap.
    """
    daily = logins.groupBy(F.to_date("login_ts").alias("login_date")).agg(
        F.count(F.lit(1)).alias("total_logins"), F.count_if(is_failure()).alias("failed_logins")
    )
    daily = daily.withColumn("fail_rate", F.col("failed_logins") / F.col("total_logins"))
    w = Window.orderBy(F.unix_date("login_date")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "login_date", "total_logins", "failed_logins", "fail_rate",
        F.avg("failed_logins").over(w).alias("failed_7d_mean"),
        F.avg("fail_rate").over(w).alias("fail_rate_7d_mean"),
    )


def user_fraud_totals(tx: DataFrame) -> DataFrame:
    return tx.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").alias("total_spend"),
        F.sum(label01("is_fraud")).cast("long").alias("fraud_count"),
    ).withColumn("fraud_rate", F.col("fraud_count") / F.col("txn_count"))


def user_fraud_profile(tx: DataFrame, n: int = 10) -> DataFrame:
    return (
        user_fraud_totals(tx)
        .orderBy(F.col("fraud_rate").desc(), F.col("total_spend").desc(), F.col("user_id").asc())
        .limit(n)
    )


def login_features(logins: DataFrame) -> DataFrame:
    return logins.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("login_cnt"),
        F.count_if(is_failure()).alias("fail_cnt"),
        F.countDistinct("ip").alias("ip_nuniq"),
    ).withColumn("fail_rate", F.col("fail_cnt") / F.col("login_cnt"))


def pearson_matrix(df: DataFrame, variables: list[str]) -> DataFrame:
    """All ordered pairs (var_a, var_b) with their Pearson correlation; null for a constant variable.

    One aggregation computes every sample covariance and deviation, so a
    constant column gives null instead of a division error.
    """
    aggs = []
    for a, b in product(variables, variables):
        cov = F.covar_samp(F.col(a).cast("double"), F.col(b).cast("double"))
        den = F.stddev_samp(F.col(a).cast("double")) * F.stddev_samp(F.col(b).cast("double"))
        value = F.try_divide(cov, den)
        if a == b:
            value = F.when(value.isNotNull(), F.lit(1.0))
        aggs.append(value.alias(f"{a}__{b}"))
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{a}', '{b}', `{a}__{b}`" for a, b in product(variables, variables))
    return wide.selectExpr(f"stack({len(variables) ** 2}, {pairs}) as (var_a, var_b, corr)")


def login_fraud_correlation(logins: DataFrame, tx: DataFrame) -> DataFrame:
    """Correlations of fail_rate, ip_nuniq and fraud_rate across users present in both tables."""
    per_user = login_features(logins).join(user_fraud_totals(tx).select("user_id", "fraud_rate"), "user_id", "inner")
    return pearson_matrix(per_user, ["fail_rate", "ip_nuniq", "fraud_rate"])
