"""Account investigation, partner files, drift, experiment read-out and screening against plain versions on small rows."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.windows import running_state
from ledgerlens.operators import  metrics
from ledgerlens.sources.io import parse_txn_lines
from ledgerlens.sources.tables import load


def test_partner_lines_are_typed_and_bad_values_become_null(spark):
    # Lines made up for this test, as partners might garble them.
    lines = ['transaction_id,user_id,timestamp,amount,payment_method,is_fraud', '', '   ', None,
             '1,2,2025-03-01 10:00:00,12.5,card,1', ' 2 , 3 ,2025-03-01T10:00:00+08:00, 1e2 ,"card, ""gold""",0,extra',
             '3,x,2025-02-30 10:00:00,"1,000.00",,yes', '4', 'N/A,1,2025-03-01 10:00:00,1,card,1', '5,6,2025-03-01T10:00:00Z,-.5, " qr " ,1']
    rows = parse_txn_lines(spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string"))
    got = {r["line_id"]: tuple(r)[2:] for r in rows.withColumn("txn_ts", F.col("txn_ts").cast("string")).collect()}
    assert got == {
        4: (1, 2, "2025-03-01 10:00:00", 12.5, "card", 1), 5: (2, 3, "2025-03-01 02:00:00", 100.0, 'card, "gold"', 0),
        6: (3, None, None, None, None, 0), 7: (4, None, None, None, None, 0), 8: (None, 1, "2025-03-01 10:00:00", 1.0, "card", 1),
        9: (5, 6, "2025-03-01 10:00:00", -0.5, "qr", 1)}


def test_running_state_equals_plain_sums_also_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr("ledgerlens.functions.windows.ROWS_PER_BLOCK", 20)
    rng = np.random.default_rng(1)
    rows = [(int(u), int(t), int(v)) for u, t, v in zip(rng.integers(0, 3, 300), rng.integers(0, 90, 300), rng.integers(-5, 9, 300), strict=True)]
    got = running_state(spark.createDataFrame(rows, "k bigint, at bigint, v bigint"), "k", "at", ["v"]).collect()
    assert {(r["k"], r["at"]) for r in got} == {r[:2] for r in rows}
    assert all(r["v"] == sum(v for k, t, v in rows if k == r["k"] and t <= r["at"]) for r in got)


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_silhouette_is_the_same_in_one_tile_and_in_many(spark, monkeypatch):
    rng = np.random.default_rng(2)
    points = [(int(k), float(x), float(y)) for k, x, y in zip(rng.integers(0, 3, 60), rng.integers(0, 6, 60), rng.integers(0, 6, 60), strict=True)]
    points.append((3, 9.0, 9.0))
    df = spark.createDataFrame(points, "k int, x double, y double")
    whole = metrics.cluster_quality(df, ["x", "y"], "k").first()
    monkeypatch.setattr(metrics, "TILE", 9)
    assert tuple(metrics.cluster_quality(df, ["x", "y"], "k").first()) == pytest.approx(tuple(whole))
    scores = []
    for i, (k, *p) in enumerate(points):
        away = {c: [math.dist(p, q) for j, (d, *q) in enumerate(points) if d == c and j != i] for c in range(4)}
        a, b = (np.mean(away[k]) if away[k] else None), min(np.mean(v) for c, v in away.items() if c != k)
        scores.append(0.0 if a is None or max(a, b) == 0 else (b - a) / max(a, b))
    assert whole["silhouette"] == pytest.approx(np.mean(scores)) and (whole["n_points"], whole["n_clusters"]) == (61, 4)
