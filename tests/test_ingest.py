"""Ingest jobs: required columns, label coercion, replacing outputs and idempotent keyed merges."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.columns import require_columns
from ledgerlens.plans import ingest
from ledgerlens.session import table_path
from ledgerlens.sources.io import merge_by_key, read_csv, write_csv
from ledgerlens.sources.tables import load


def test_require_columns_names_every_missing_column(spark):
    df = spark.createDataFrame([(1, 2.0)], "txn_id long, amount double")
    with pytest.raises(ValueError) as err:
        require_columns(df, ingest.WALLET_REQUIRED)
    for c in ("user_id", "txn_ts", "txn_type", "status", "is_fraud"):
        assert c in str(err.value)


def test_ingest_wallet_txns_keeps_rows_and_zeroes_unknown_labels(spark, odd_dir):
    raw = load(spark, odd_dir, "wallet_txns")
    out = ingest.ingest_wallet_txns(spark, odd_dir)
    assert out.count() == raw.count()
    assert out.where(F.col("is_fraud").isNull()).count() == 0
    assert out.where(F.col("is_fraud") == 1).count() == raw.where(F.col("is_fraud") == 1).count()
    first = sorted(out.collect())
    again = ingest.ingest_wallet_txns(spark, odd_dir)
    assert sorted(again.collect()) == first


def test_ingest_stops_on_missing_columns(spark, scratch):
    base = os.path.join(scratch, "base")
    spark.createDataFrame([(1, 2.0)], "txn_id long, amount double").write.parquet(f"{base}/wallet_txns.parquet")
    with pytest.raises(ValueError, match="is_fraud"):
        ingest.ingest_wallet_txns(spark, base)


def test_merge_replaces_and_inserts_by_key(spark, scratch):
    target = os.path.join(scratch, "kyc")
    first = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "event_id long, v string")
    out = merge_by_key(spark, first, target, ["event_id"])
    assert sorted(out.collect()) == [(1, "a"), (2, "b")]
    second = spark.createDataFrame([(2, "B"), (3, "c")], "event_id long, v string")
    out = merge_by_key(spark, second, target, ["event_id"])
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a"), (2, "B"), (3, "c")]
    again = merge_by_key(spark, second, target, ["event_id"])
    assert sorted(again.collect()) == sorted(out.collect())


def test_upsert_kyc_events_is_idempotent(spark, odd_dir):
    events = load(spark, odd_dir, "kyc_events")
    once = ingest.upsert_kyc_events(spark, odd_dir)
    assert once.count() == events.select("event_id").distinct().count()
    twice = ingest.upsert_kyc_events(spark, odd_dir)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_csv_files_keep_every_value(spark, scratch):
    texts = [None, "", " ", "  a ", "a,b", 'q"x""y', '"', '""', "\\", '\\"', "a\nb", "a\r\nb", "a\rb", "\r", "é", "null", "N/A", "1.0", "#x", "\t", "\\N"]
    frame = spark.createDataFrame([(k, t, t) for k, t in enumerate(texts)], "i int, v string, w string")
    rows, rejects = read_csv(spark, write_csv(frame, os.path.join(scratch, "csv")), frame.schema)
    assert sorted(rows.collect()) == sorted(frame.collect())
    assert rejects.count() == 0


def test_clients_exchange_returns_the_book_and_sets_bad_records_aside(spark, odd_dir, scratch):
    for _ in range(2):  # a rerun replaces the tables
        found = ingest.clients_csv_exchange(spark, odd_dir)
        book = load(spark, odd_dir, "holders")
        assert found.schema == book.schema
        assert sorted(found.collect(), key=str) == sorted(book.collect(), key=str)
    header = ",".join(book.columns)
    good = '7,"Ann, B",GB,0,1980,2020-01-01,Nurse,salary,10.25'
    bad = ["x,Bob,GB,0,1980,2020-01-01,Nurse,salary,1.00", "8,Bob,GB", good + ",more", "9,Bob,GB,0,1980,2020-01-01,Nurse,salary,ten"]
    with open(os.path.join(scratch, "partner.csv"), "w") as f:  # made-up clients
        f.write("\n".join([header, good, *bad]) + "\n")
    loaded = ingest.load_clients_csv(spark, scratch, "test_partner")
    assert [(r.client_id, r.client_name, str(r.starting_balance_usd)) for r in loaded.collect()] == [(7, "Ann, B", "10.25")]
    rejects = spark.read.parquet(table_path(spark, "test_partner", "rejects"))
    assert sorted(r.record.strip() for r in rejects.collect()) == sorted(bad)
