"""Chargeback analytics over transactions linked to their chargebacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import monday_of, ratio, round_half_up

DELAY_BUCKETS = ["0-10", "11-30", "31-60", ">60"]


def link_chargebacks(tx: DataFrame, cb: DataFrame) -> DataFrame:
    """Left join of transactions to chargebacks on the transaction id.

    A transaction with j chargebacks gives j rows; rows whose matched delay is
    negative are removed (the transaction with them); a null delay stays.
    """
    c = cb.select(
        F.col("transaction_id"),
        F.col("amount").alias("amount_cb"),
        F.col("days_after_purchase"),
        F.lit(1).alias("_matched"),
    )
    linked = tx.join(c, tx["txn_id"] == c["transaction_id"], "left")
    linked = linked.where(F.col("days_after_purchase").isNull() | (F.col("days_after_purchase") >= 0))
    return linked.select(
        "txn_id", "user_id", "payment_method",
        F.col("txn_date").alias("purchase_date"),
        monday_of("txn_date").alias("purchase_week"),
        "amount",
        F.coalesce(F.col("_matched"), F.lit(0)).cast("int").alias("has_cb"),
        "amount_cb", "days_after_purchase",
    )


def chargeback_kpis(linked: DataFrame) -> DataFrame:
    out = linked.agg(
        F.count(F.lit(1)).alias("tx_total"),
        F.count_if(F.col("has_cb") == 1).alias("cb_count"),
        F.sum(F.when(F.col("has_cb") == 1, F.col("amount_cb"))).alias("_sum"),
        F.avg(F.when(F.col("has_cb") == 1, F.col("amount_cb"))).alias("_mean"),
    )
    return out.select(
        "tx_total", "cb_count",
        F.coalesce(ratio("cb_count", "tx_total"), F.lit(0.0)).alias("cb_rate"),
        F.coalesce(F.col("_sum"), F.lit(0.0)).alias("cb_amount_sum"),
        F.coalesce(F.col("_mean"), F.lit(0.0)).alias("cb_amount_mean"),
    )


def chargeback_trend(linked: DataFrame, grain: str = "day") -> DataFrame:
    period = F.col("purchase_date") if grain == "day" else F.col("purchase_week")
    return linked.groupBy(period.alias("period_start")).agg(
        F.count(F.lit(1)).alias("tx_total"), F.count_if(F.col("has_cb") == 1).alias("cb_count")
    ).select(F.lit(grain).alias("grain"), "period_start", "tx_total", "cb_count",
             (F.col("cb_count") / F.col("tx_total")).alias("cb_rate"))


def chargebacks_by(linked: DataFrame, key: str = "payment_method") -> DataFrame:
    """Per non-null key: rows, chargebacks, amount sum (0 if none) and mean, rate."""
    return linked.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("tx_total"),
        F.count_if(F.col("has_cb") == 1).alias("cb_count"),
        F.coalesce(F.sum(F.when(F.col("has_cb") == 1, F.col("amount_cb"))), F.lit(0.0)).alias("cb_amount_sum"),
        F.avg(F.when(F.col("has_cb") == 1, F.col("amount_cb"))).alias("cb_amount_mean"),
    ).withColumn("cb_rate", F.col("cb_count") / F.col("tx_total"))


def _delay_bucket(days):
    return (
        F.when(days <= 10, "0-10").when(days <= 30, "11-30").when(days <= 60, "31-60").otherwise(">60")
    )


def chargeback_delay_buckets(linked: DataFrame) -> DataFrame:
    """Count, amount sum and mean per delay bucket over matched rows; all four buckets always present."""
    matched = linked.where((F.col("has_cb") == 1) & F.col("days_after_purchase").isNotNull()
                           & (F.col("days_after_purchase") >= 0))
    agg = matched.groupBy(_delay_bucket(F.col("days_after_purchase")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("cb_count"), F.sum("amount_cb").alias("cb_amount_sum"),
        F.avg("amount_cb").alias("cb_amount_avg"),
    )
    spark = linked.sparkSession
    buckets = spark.createDataFrame([(b,) for b in DELAY_BUCKETS], "bucket string")
    return F.broadcast(buckets).join(agg, "bucket", "left").select(
        "bucket", F.coalesce(F.col("cb_count"), F.lit(0)).cast("long").alias("cb_count"),
        F.coalesce(F.col("cb_amount_sum"), F.lit(0.0)).alias("cb_amount_sum"), "cb_amount_avg",
    )


def chargeback_avg_by_delay(cb: DataFrame) -> DataFrame:
    """On the raw chargeback table: count and mean amount (2 places) per bucket; negative and null delays go to '> 60 days'."""
    d = F.col("days_after_purchase")
    bucket = (
        F.when(d.between(0, 10), "0-10 days").when(d.between(11, 30), "11-30 days")
        .when(d.between(31, 60), "31-60 days").otherwise("> 60 days")
    )
    return cb.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("chargeback_count"), round_half_up(F.avg("amount"), 2).alias("avg_amount")
    )


def top_chargeback_users(linked: DataFrame, n: int = 10) -> DataFrame:
    """Top n users by chargeback amount and by chargeback count, ties by user_id, rank 1..n in each."""
    per_user = linked.where(F.col("has_cb") == 1).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("cb_count"), F.sum("amount_cb").alias("cb_amount_sum"),
        F.avg("amount_cb").alias("cb_amount_mean"), F.max("purchase_date").alias("last_cb_date"),
    )
    parts = []
    for ranking, metric in (("amount", "cb_amount_sum"), ("count", "cb_count")):
        order = [F.col(metric).desc(), F.col("user_id").asc()]
        top = per_user.orderBy(*order).limit(n)
        parts.append(top.select(F.lit(ranking).alias("ranking"),
                                F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                                "user_id", "cb_count", "cb_amount_sum", "cb_amount_mean", "last_cb_date"))
    return parts[0].unionByName(parts[1])
