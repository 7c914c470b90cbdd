"""Streaming monitors equal their batch twins on small streams, across batch boundaries and a restart."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import activity, linkage
from ledgerlens.plans.ingest import ingest_login_stream
from ledgerlens.streaming import operators as ops
from ledgerlens.streaming.sinks import append_to_table, append_updates

T0 = dt.datetime(2025, 2, 1)
WEEK_US = 7 * 24 * 3600 * 1_000_000
TX_SCHEMA = "txn_id long, user_id long, txn_ts timestamp, amount double, ingest_ts timestamp"
LOGIN_SCHEMA = "login_id long, user_id long, login_ts timestamp, login_result string, ingest_ts timestamp"


def _txns(n=300, seed=5):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        t = T0 + dt.timedelta(minutes=rnd.randrange(60 * 24 * 20))
        # A few rows arrive days late.
        late = dt.timedelta(days=rnd.choice([0, 0, 0, 0, 2])) + dt.timedelta(seconds=rnd.randrange(600))
        out.append((i, rnd.choice([1, 1, 2, 3]), t, float(rnd.choice([5, 20, 20, 300])), t + late))
    return out


def _logins(n=400, seed=6):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        t = T0 + dt.timedelta(minutes=rnd.randrange(60 * 24 * 3), seconds=rnd.randrange(60))
        late = dt.timedelta(hours=rnd.choice([0, 0, 0, 30]))
        row = (i, rnd.choice([1, 2, 2, 3]), t, rnd.choice(["failed", "failed", "success", "FAILED"]), t + late)
        out.append(row)
        if rnd.random() < 0.1:
            out.append(row)
    return out


def _land(spark, rows, schema, landing, parts, which):
    df = spark.createDataFrame(rows, schema)
    order = sorted(rows, key=lambda r: r[-1])
    cut = [order[(len(order) * i) // parts][-1] for i in range(1, parts)]
    for i in which:
        lo = cut[i - 1] if i > 0 else None
        hi = cut[i] if i < len(cut) else None
        part = df
        if lo is not None:
            part = part.where(F.col("ingest_ts") >= F.lit(lo))
        if hi is not None:
            part = part.where(F.col("ingest_ts") < F.lit(hi))
        part.coalesce(1).write.parquet(os.path.join(landing, f"part-{i:03d}"))


def _replay(spark, rows, schema, scratch, start, parts=6):
    landing, sink, ckpt = (os.path.join(scratch, x) for x in ("landing", "sink", "ckpt"))
    for which in (range(0, parts // 2), range(parts // 2, parts)):
        _land(spark, rows, schema, landing, parts, which)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*/*.parquet")
        q = start(stream, sink, ckpt)
        q.awaitTermination()
        assert q.exception() is None
    return sink


def test_stream_top_k_equals_batch(spark, scratch):
    rows = _txns()
    sink = _replay(spark, rows, TX_SCHEMA, scratch,
                   lambda s, out, ck: append_updates(ops.stream_top_k(s, "user_id", "amount", "txn_id", 2), out, ck))
    got = ops.latest_versions(spark.read.parquet(sink).drop("batch"), "user_id").select("user_id", "rank", "txn_id", "amount")
    want = linkage.top_k_per_key(spark.createDataFrame(rows, TX_SCHEMA), "user_id", "amount", "txn_id", 2)
    assert sorted(got.collect()) == sorted(want.collect())


def test_stream_running_totals_equals_batch(spark, scratch):
    rows = _txns()
    sink = _replay(spark, rows, TX_SCHEMA, scratch, lambda s, out, ck: append_to_table(
        ops.stream_running_totals(s, "user_id", "txn_ts", "amount", "txn_id", delay="3 days"), out, ck))
    src = spark.createDataFrame(rows, TX_SCHEMA)
    emitted = spark.read.parquet(sink)
    assert emitted.count() > 0
    closed = ops.close_running_totals(src, emitted, "user_id", "txn_ts", "amount", "txn_id")
    got = {r["txn_id"]: r["running_amount"] for r in emitted.unionByName(closed).collect()}
    want = {r["txn_id"]: r["running_amount"] for r in
            linkage.running_totals(src, "user_id", ["txn_ts", "amount", "txn_id"], "amount").collect()}
    assert got == pytest.approx(want)


def test_closing_running_totals_finds_the_waiting_rows_once(spark):
    day = dt.timedelta(days=1)
    # One user's totals go on, one has no total yet, and rows without a user have none.
    src = spark.createDataFrame([(1, 7, T0, 2.0), (2, 7, T0 + day, 3.0), (3, 7, T0 + 2 * day, 4.0), (4, 7, T0 + 2 * day, 4.0), (5, 8, T0, 1.0),
                                 (6, None, T0, 1.0)], "txn_id long, user_id long, txn_ts timestamp, amount double")
    emitted = spark.createDataFrame([(1, 7, 2.0, 0), (2, 7, 5.0, 1)], "txn_id long, user_id long, running_amount double, batch int")
    closed = ops.close_running_totals(src, emitted, "user_id", "txn_ts", "amount", "txn_id")
    assert sorted(map(tuple, closed.collect())) == [(3, 7, 9.0, None), (4, 7, 13.0, None), (5, 8, 1.0, None)]
    # The running sum reads its rows more than once, and the search for them is no part of it.
    assert "LeftAnti" not in closed._jdf.queryExecution().optimizedPlan().toString()


def test_stream_bursts_equals_batch(spark, scratch):
    rows = _logins()
    sink = _replay(spark, rows, LOGIN_SCHEMA, scratch, lambda s, out, ck: append_to_table(
        ops.stream_bursts(s.where(F.col("login_result") == "failed"), "user_id", "login_ts", k=3, minutes=5), out, ck))
    src = spark.createDataFrame(rows, LOGIN_SCHEMA).where(F.col("login_result") == "failed")
    want = {r[0] for r in linkage.bursty_users(src, "user_id", "login_ts", k=3, minutes=5).collect()}
    got = [r[0] for r in spark.read.parquet(sink).collect()]
    assert sorted(got) == sorted(want) and len(got) == len(set(got))


def test_stream_bursts_across_hours_are_emitted_once_without_a_call_per_key(spark, scratch):
    minute = dt.timedelta(minutes=1)
    at = {
        1: [58, 59, 61, 63],  # exactly five minutes, across the hour
        2: [58, 59, 61, 63 + 1 / 60],
        3: [10, 10, 10, 10, 4000, 4001, 4001, 4002],  # bursts again days later
        4: [10, 11, 12],
        None: [119, 119, 120, 124],
    }
    rows = [(i, user, T0 + m * minute, "failed", T0 + m * minute) for user, times in at.items() for i, m in enumerate(times)]
    made = []

    def start(stream, out, ck):
        made.append(ops.stream_bursts(stream, "user_id", "login_ts", k=3, minutes=5))
        return append_to_table(made[-1], out, ck)

    sink = _replay(spark, rows, LOGIN_SCHEMA, scratch, start)
    assert sorted((r["user_id"] for r in spark.read.parquet(sink).collect()), key=str) == [1, 3, None]
    assert "Pandas" not in made[0].rows._jdf.queryExecution().toString()


def test_stream_hourly_counts_equal_batch(spark, scratch):
    rows = _logins()
    sink = _replay(spark, rows, LOGIN_SCHEMA, scratch, lambda s, out, ck: append_to_table(
        ops.hourly_counts(s.where(F.col("login_result") == "failed"), "user_id", "login_ts", 5, delay="1 day"), out, ck))
    src = spark.createDataFrame(rows, LOGIN_SCHEMA)
    failed = src.where(F.col("login_result") == "failed")
    closed = ops.close_hourly_counts(failed, "user_id", "login_ts", 24 * 3600 * 1_000_000, 5)
    got = spark.read.parquet(sink).unionByName(closed).distinct()
    want = activity.hourly_failure_bursts(src, more_than=5)
    assert sorted(got.collect()) == sorted(want.select("user_id", "hour_start", "failed_count").collect())


def test_login_ingest_drops_only_repeats(spark, scratch):
    rows = _logins()
    sink = _replay(spark, rows, LOGIN_SCHEMA, scratch, ingest_login_stream)
    got = spark.read.parquet(sink)
    assert got.count() == len({r[0] for r in rows})
    assert sorted(got.collect()) == sorted(set(spark.createDataFrame(rows, LOGIN_SCHEMA).collect()))


def test_cost_of_keyed_streams_does_not_grow_with_the_keys(spark, scratch):
    """Many users with one row each: two micro-batches end soon, since no user costs a call of its own."""
    rows = spark.range(60_000).select(
        F.col("id").alias("txn_id"), F.col("id").alias("user_id"), F.timestamp_seconds(F.lit(1_738_000_000) + F.col("id") * 60).alias("txn_ts"),
        F.lit(5.0).alias("amount"), F.timestamp_seconds(F.lit(1_738_000_000) + F.col("id") * 60).alias("ingest_ts"))
    for part in ("txn_id < 50000", "txn_id >= 50000"):
        rows.where(part).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
    stream = spark.readStream.schema(TX_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/landing")
    for name, q in {"top": append_updates(ops.stream_top_k(stream, "user_id", "amount", "txn_id", 2), f"{scratch}/top", f"{scratch}/ck-top"),
                    "totals": append_to_table(ops.stream_running_totals(stream, "user_id", "txn_ts", "amount", "txn_id"), f"{scratch}/totals", f"{scratch}/ck-totals")}.items():
        assert q.awaitTermination(60), f"{name} takes too long"
        assert q.exception() is None
    assert spark.read.parquet(f"{scratch}/top").count() == 60_000
    assert spark.read.parquet(f"{scratch}/totals").count() == 50_000 - 7 * 24 * 60 - 1
