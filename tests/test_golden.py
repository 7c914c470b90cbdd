"""Small hand-built cases with known answers, including the boundaries each operator must get right."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.rules import apply_rules
from ledgerlens.operators import aml, linkage, metrics, stats

T0 = dt.datetime(2025, 1, 6, 9, 0, 0)


def rows(df, *cols):
    return [tuple(r) for r in df.select(*cols).orderBy(*cols).collect()]


def test_top_shared_devices(spark):
    links = spark.createDataFrame([(1, 10), (2, 10), (2, 11), (3, 11), (4, 10)], "user_id long, device_id long")
    out = linkage.top_shared_devices(links, n=2)
    assert rows(out, "rank", "device_id", "user_count") == [(1, 10, 3), (2, 11, 2)]


def test_top_shared_devices_counts_repeated_links_once(spark):
    links = spark.createDataFrame([(1, 10), (1, 10), (2, 10)], "user_id long, device_id long")
    assert rows(linkage.top_shared_devices(links), "device_id", "user_count") == [(10, 2)]


def test_shared_attribute_pairs(spark):
    users = spark.createDataFrame([(1, "bA"), (2, "bA"), (3, "bB"), (4, "bA"), (5, None), (6, None)],
                                  "user_id long, payout_account string")
    out = linkage.shared_attribute_pairs(users, "user_id", "payout_account")
    assert rows(out, "user_a", "user_b") == [(1, 2), (1, 4), (2, 4)]


def test_shared_attribute_pairs_split_groups(spark):
    # A group far larger than one cell is cut into cell pairs; every pair still appears exactly once.
    users = spark.createDataFrame([(i, "hot") for i in range(60)] + [(100, "x"), (101, "x")],
                                  "user_id long, payout_account string")
    out = linkage.shared_attribute_pairs(users, "user_id", "payout_account", cell_size=7)
    got = rows(out, "user_a", "user_b")
    want = sorted([(a, b) for a in range(60) for b in range(a + 1, 60)] + [(100, 101)])
    assert got == want


def test_user_components(spark):
    links = spark.createDataFrame([(1, 1), (2, 1), (3, 2), (4, 3), (3, 3)], "user_id long, device_id long")
    out = linkage.user_components(links)
    assert rows(out, "user_id", "component_id", "component_size") == [(1, 1, 2), (2, 1, 2), (3, 3, 2), (4, 3, 2)]


def test_running_totals_ties_get_separate_totals(spark):
    tx = spark.createDataFrame(
        [(1, 1, 100.0, T0), (2, 1, 50.0, T0 + dt.timedelta(minutes=1)), (3, 2, 500.0, T0),
         (4, 1, 10.0, T0 + dt.timedelta(minutes=2)), (5, 1, 5.0, T0 + dt.timedelta(minutes=2))],
        "txn_id long, user_id long, amount double, txn_ts timestamp")
    out = linkage.running_totals(tx, "user_id", ["txn_ts", "amount", "txn_id"], "amount")
    assert rows(out, "txn_id", "running_amount") == [(1, 100.0), (2, 150.0), (3, 500.0), (4, 165.0), (5, 155.0)]


def test_bursty_users_window_is_closed(spark):
    times = [T0, T0 + dt.timedelta(minutes=1), T0 + dt.timedelta(minutes=2), T0 + dt.timedelta(minutes=5)]
    tx = spark.createDataFrame([(1, t) for t in times] + [(2, T0)], "user_id long, txn_ts timestamp")
    assert rows(linkage.bursty_users(tx, "user_id", "txn_ts", k=3, minutes=5), "user_id", "max_in_window") == [(1, 4)]


def test_bursty_users_across_block_edge(spark):
    # The burst straddles a clock hour, the block edge of the windowed count.
    base = dt.datetime(2025, 1, 6, 9, 58)
    times = [base + dt.timedelta(minutes=m) for m in (0, 1, 2, 3)]
    tx = spark.createDataFrame([(1, t) for t in times], "user_id long, txn_ts timestamp")
    assert rows(linkage.bursty_users(tx, "user_id", "txn_ts"), "user_id", "max_in_window") == [(1, 4)]


def test_top_k_per_key(spark):
    tx = spark.createDataFrame([(1, 1, 0.7), (2, 1, 0.9), (3, 1, 0.85), (4, 2, 0.6), (5, 2, 0.95), (6, 2, 0.95)],
                               "txn_id long, user_id long, amount double")
    out = linkage.top_k_per_key(tx, "user_id", "amount", "txn_id", k=2)
    assert rows(out, "user_id", "rank", "txn_id", "amount") == [
        (1, 1, 2, 0.9), (1, 2, 3, 0.85), (2, 1, 5, 0.95), (2, 2, 6, 0.95)]


def test_entity_sigma_outliers_follows_the_code(spark):
    tx = spark.createDataFrame([(1, "u1", 100.0), (2, "u1", 110.0), (3, "u1", 500.0), (4, "u2", 50.0), (5, "u2", 49.0),
                                (6, "u3", 7.0)], "txn_id long, user_id string, amount double")
    assert stats.entity_sigma_outliers(tx, "user_id", "amount", k=2.0).count() == 0
    assert rows(stats.entity_sigma_outliers(tx, "user_id", "amount", k=1.0), "user_id", "amount") == [("u1", 500.0)]


def _aml_tx(spark, days, amounts=None, channel="wire"):
    amounts = amounts or [100.0] * len(days)
    data = [(i + 1, 7, dt.datetime(2025, 1, 1) + dt.timedelta(days=d), Decimal(str(a)), channel, "transfer", "out",
             "US") for i, (d, a) in enumerate(zip(days, amounts))]
    return spark.createDataFrame(data, "tx_id long, client_id long, ts timestamp, amount_usd decimal(18,2), "
                                       "channel string, tx_type string, direction string, counterparty_country string")


def test_rolling_count_excludes_later_tied_rows(spark):
    tx = _aml_tx(spark, [0, 3, 3, 7, 10])
    cr = spark.createDataFrame([("US", 5, 0)], "country string, risk_score int, is_high_risk int")
    out = aml.rolling_features(aml.add_basic_flags(tx, cr))
    assert [r[0] for r in out.orderBy("tx_id").select("roll_cnt_7D").collect()] == [1, 2, 3, 3, 2]


def test_amount_zscore_single_row_is_zero(spark):
    z = aml.amount_zscore(_aml_tx(spark, [0])).first()["amt_z"]
    assert z == 0.0


def test_unknown_counterparty_gets_defaults(spark):
    tx = _aml_tx(spark, [0])
    cr = spark.createDataFrame([("DE", 9, 1)], "country string, risk_score int, is_high_risk int")
    r = aml.add_basic_flags(tx, cr).first()
    assert (r["counterparty_risk"], r["counterparty_is_high_risk"]) == (5, 0)


def test_cash_structuring_band(spark):
    tx = _aml_tx(spark, [0, 1, 2, 3], [7999.99, 8000, 9999, 9999.50], channel="cash").select(
        "*", F.lit(0).alias("counterparty_is_high_risk"), F.lit(0.0).alias("amt_z"), F.lit(1).alias("roll_cnt_7D"),
        F.lit(0).alias("roll_hrc_cnt_30D"))
    out = aml.score_rules(tx)
    assert [r[0] for r in out.orderBy("tx_id").select("rule__cash_structuring").collect()] == [0, 1, 1, 0]


def test_rule_null_input_does_not_fire(spark):
    df = spark.createDataFrame([(1, None)], "id long, amt_z double").select(
        "*", F.lit(1.0).alias("amount_usd"), F.lit("wire").alias("channel"), F.lit("in").alias("direction"),
        F.lit(0).alias("counterparty_is_high_risk"), F.lit(None).cast("long").alias("roll_cnt_7D"),
        F.lit(None).cast("long").alias("roll_hrc_cnt_30D"))
    r = aml.score_rules(df).first()
    assert r["rule__amount_spike"] == 0 and r["rule_score"] == 0.0


def test_roc_auc_and_average_precision_example(spark):
    d = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], "label int, score double")
    assert metrics.roc_auc(d).first()[0] == pytest.approx(0.75)
    assert metrics.average_precision(d).first()[0] == pytest.approx(0.8333333)


def test_rules_score_is_exact_decimal_sum(spark):
    from ledgerlens.functions.rules import Rule

    df = spark.createDataFrame([(1,)], "x int")
    out = apply_rules(df, [Rule("a", F.lit(True), "1.5"), Rule("b", F.lit(True), "1.8")])
    assert out.first()["rule_score"] == 3.3
