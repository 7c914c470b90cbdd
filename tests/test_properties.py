"""Distributed operators against plain-Python brute force on random rows, for several partition counts."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from pyspark.sql import functions as F

from ledgerlens.operators import aml, linkage, metrics

T0 = dt.datetime(2025, 3, 1)


def _random_txns(seed, n=400, users=6, minutes=3000):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        # One user takes half of the rows, like a busy account.
        u = 0 if rnd.random() < 0.5 else rnd.randrange(1, users)
        t = T0 + dt.timedelta(minutes=rnd.randrange(minutes), seconds=rnd.choice([0, 0, 30]))
        out.append((1000 + i, u, t, float(rnd.choice([5, 10, 10, 25, 100, 250]))))
    return out


@pytest.mark.parametrize("parts", [1, 7])
@pytest.mark.parametrize("seed", [1, 2])
def test_running_totals_brute_force(spark, seed, parts):
    data = _random_txns(seed)
    df = spark.createDataFrame(data, "txn_id long, user_id long, txn_ts timestamp, amount double").repartition(parts)
    got = {r["txn_id"]: r["running_amount"] for r in
           linkage.running_totals(df, "user_id", ["txn_ts", "amount", "txn_id"], "amount").collect()}
    want, acc = {}, defaultdict(float)
    for tid, u, t, a in sorted(data, key=lambda r: (r[1], r[2], r[3], r[0])):
        acc[u] += a
        want[tid] = acc[u]
    assert got == pytest.approx(want)


@pytest.mark.parametrize("seed", [3, 4])
def test_bursty_users_brute_force(spark, seed):
    data = _random_txns(seed, n=300, minutes=600)
    df = spark.createDataFrame(data, "txn_id long, user_id long, txn_ts timestamp, amount double")
    got = {r["user_id"]: r["max_in_window"] for r in linkage.bursty_users(df, "user_id", "txn_ts", k=3).collect()}
    best = defaultdict(int)
    for _, u, t, _ in data:
        n = sum(1 for _, v, s, _ in data if v == u and t - dt.timedelta(minutes=5) <= s <= t)
        best[u] = max(best[u], n)
    assert got == {u: n for u, n in best.items() if n > 3}


@pytest.mark.parametrize("seed", [5, 6])
def test_components_brute_force(spark, seed):
    rnd = random.Random(seed)
    edges = [(rnd.randrange(60), rnd.randrange(45)) for _ in range(70)]
    df = spark.createDataFrame(edges, "user_id long, device_id long")
    got = {r["user_id"]: (r["component_id"], r["component_size"]) for r in linkage.user_components(df).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, d in edges:
        parent[find(("u", u))] = find(("d", d))
    groups = defaultdict(list)
    for u in {u for u, _ in edges}:
        groups[find(("u", u))].append(u)
    want = {u: (min(g), len(g)) for g in groups.values() for u in g}
    assert got == want


@pytest.mark.parametrize("seed", [7, 8])
def test_roc_auc_and_ap_brute_force(spark, seed):
    rnd = random.Random(seed)
    data = [(rnd.random() < 0.3 and 1 or 0, float(rnd.choice(range(12)))) for _ in range(250)]
    df = spark.createDataFrame(data, "label int, score double").repartition(5)
    pos = [s for y, s in data if y == 1]
    neg = [s for y, s in data if y == 0]
    auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert metrics.roc_auc(df).first()[0] == pytest.approx(auc)
    ap, prev_recall = 0.0, 0.0
    for t in sorted({s for _, s in data}, reverse=True):
        tp = sum(1 for y, s in data if s >= t and y == 1)
        fp = sum(1 for y, s in data if s >= t and y == 0)
        recall = tp / len(pos)
        ap += (recall - prev_recall) * tp / (tp + fp)
        prev_recall = recall
    assert metrics.average_precision(df).first()[0] == pytest.approx(ap)


def test_ranking_metrics_brute_force(spark):
    import math

    rnd = random.Random(9)
    data = [(rnd.randrange(5), i, float(rnd.randrange(8)), int(rnd.random() < 0.3)) for i in range(120)]
    df = spark.createDataFrame(data, "lst long, id long, s double, rel int").repartition(3)
    got = {r["lst"]: r for r in metrics.ranking_metrics_at_k(df, "lst", "s", "id", "rel", k=5).collect()}
    for lst in {d[0] for d in data}:
        items = sorted([d for d in data if d[0] == lst], key=lambda d: (-d[2], d[1]))
        rel = [d[3] for d in items]
        top = rel[:5]
        hits = sum(rel)
        ap = sum(sum(rel[: i + 1]) / (i + 1) for i in range(len(rel)) if rel[i]) / max(1, hits)
        dcg = sum((2 ** r - 1) / math.log2(i + 2) for i, r in enumerate(top))
        ideal = sum((2 ** r - 1) / math.log2(i + 2) for i, r in enumerate(sorted(rel, reverse=True)[:5]))
        r = got[lst]
        assert r["precision_at_k"] == pytest.approx(sum(top) / min(5, len(rel)))
        assert r["recall_at_k"] == pytest.approx(sum(top) / hits if hits else 0.0)
        assert r["ap"] == pytest.approx(ap)
        assert r["dcg_at_k"] == pytest.approx(dcg)
        assert r["ndcg_at_k"] == pytest.approx(dcg / ideal if ideal else 0.0)


@pytest.mark.parametrize("parts", [1, 6])
def test_rolling_features_brute_force(spark, parts):
    from decimal import Decimal

    rnd = random.Random(11)
    data = []
    for i in range(250):
        c = rnd.choice([1, 1, 1, 2, 3])
        t = dt.datetime(2025, 1, 1) + dt.timedelta(hours=rnd.randrange(24 * 60))
        data.append((i, c, t, Decimal(rnd.choice(["10.00", "9500.00", "120000.00"])), rnd.choice(["cash", "swift", "wire"]),
                     "transfer", "out", rnd.choice(["DE", "IR", None])))
    tx = spark.createDataFrame(data, "tx_id long, client_id long, ts timestamp, amount_usd decimal(18,2), "
                                     "channel string, tx_type string, direction string, counterparty_country string")
    cr = spark.createDataFrame([("DE", 5, 0), ("IR", 10, 1)], "country string, risk_score int, is_high_risk int")
    out = aml.rolling_features(aml.add_basic_flags(tx.repartition(parts), cr))
    got = {r["tx_id"]: r for r in out.collect()}
    for tid, c, t, a, ch, _, _, cc in data:
        for w, days in (("1D", 1), ("7D", 7), ("30D", 30)):
            peers = [d for d in data if d[1] == c and t - dt.timedelta(days=days) < d[2] <= t
                     and (d[2] < t or d[0] <= tid)]
            r = got[tid]
            assert r[f"roll_cnt_{w}"] == len(peers)
            assert r[f"roll_amt_sum_{w}"] == pytest.approx(float(sum(d[3] for d in peers)))
            assert r[f"roll_hrc_cnt_{w}"] == sum(1 for d in peers if d[7] == "IR")
            assert r[f"roll_cash_cnt_{w}"] == sum(1 for d in peers if d[4] == "cash")


def test_pairs_brute_force(spark):
    rnd = random.Random(12)
    data = [(i, rnd.choice(["a", "b", "c", None])) for i in range(80)]
    df = spark.createDataFrame(data, "user_id long, acct string")
    got = {(r[0], r[1]) for r in linkage.shared_attribute_pairs(df, "user_id", "acct", cell_size=9).collect()}
    want = {(a, b) for a, x in data for b, y in data if x is not None and x == y and a < b}
    assert got == want


def test_top_k_partition_invariant(spark):
    data = _random_txns(13)
    df = spark.createDataFrame(data, "txn_id long, user_id long, txn_ts timestamp, amount double")
    a = linkage.top_k_per_key(df.repartition(1), "user_id", "amount", "txn_id").orderBy("user_id", "rank").collect()
    b = linkage.top_k_per_key(df.repartition(9), "user_id", "amount", "txn_id").orderBy("user_id", "rank").collect()
    assert a == b


@pytest.fixture()
def tiny_blocks(monkeypatch):
    """Blocks of a few rows, so that every key, the busy one most, spans many blocks."""
    from ledgerlens.functions import windows

    monkeypatch.setattr(windows, "ROWS_PER_BLOCK", 16)


def test_running_totals_many_blocks(spark, tiny_blocks):
    test_running_totals_brute_force(spark, 21, 4)


def test_rolling_features_many_blocks(spark, tiny_blocks):
    test_rolling_features_brute_force(spark, 3)


def test_curves_and_ranks_many_blocks(spark, tiny_blocks):
    test_roc_auc_and_ap_brute_force(spark, 22)
    test_ranking_metrics_brute_force(spark)


def test_bursty_users_of_dense_rows_brute_force(spark):
    data = _random_txns(41, n=300, minutes=120)
    df = spark.createDataFrame(data, "txn_id long, user_id long, txn_ts timestamp, amount double")
    got = {r["user_id"]: r["max_in_window"] for r in
           linkage.bursty_users(df, "user_id", "txn_ts", k=3).collect()}
    best = defaultdict(int)
    for _, u, t, _ in data:
        best[u] = max(best[u], sum(1 for _, v, s, _ in data if v == u and t - dt.timedelta(minutes=5) <= s <= t))
    assert got == {u: n for u, n in best.items() if n > 3}


def test_join_back_of_statistics_splits_a_busy_client(spark):
    from ledgerlens.operators.aml import amount_zscore

    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        tx = spark.range(0, 60_000, 1, 8).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("client_id"), F.rand(1).alias("amount_usd"))
        out = amount_zscore(tx)
        out.collect()
        assert "skew=true" in out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
