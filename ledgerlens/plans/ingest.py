"""Ingest jobs: typed wallet transactions, keyed KYC event merges and the deduplicated login stream."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import label01, require_columns
from ..session import fresh_path, prepare, table_path
from ..sources.io import merge_by_key, parse_txn_lines, read_csv, write_csv, write_table
from ..sources.tables import SCHEMAS, load, table_location
from ..streaming.operators import dedupe_by_key
from ..streaming.sinks import append_to_table

WALLET_REQUIRED = ["txn_id", "user_id", "txn_ts", "amount", "txn_type", "status", "is_fraud"]


def ingest_wallet_txns(spark: SparkSession, base: str) -> DataFrame:
    """Check the raw file's columns, read it under the fixed schema, set unknown labels to 0, write the typed table.

    The required-column check reads only the file footers. The output path
    is fixed, so a rerun replaces the earlier table.
    """
    prepare(spark)
    path = table_location(base, "wallet_txns")
    require_columns(spark.read.parquet(path), WALLET_REQUIRED)
    raw = load(spark, base, "wallet_txns")
    typed = raw.select(*[label01(c).alias(c) if c == "is_fraud" else c for c in raw.columns])
    out = fresh_path(spark, "tables", "wallet", "txns_typed")
    write_table(typed, out)
    return spark.read.schema(SCHEMAS["wallet_txns"]).parquet(out)


def load_txn_lines(spark: SparkSession, base: str) -> DataFrame:
    """Parse partner CSV lines into a typed table; lines without a readable transaction id go to a rejects table.

    Both tables have a fixed place for each source folder, so a rerun replaces them.
    """
    prepare(spark)
    source = sha256(base.encode()).hexdigest()[:16]
    rows = parse_txn_lines(load(spark, base, "txn_lines"))
    usable = F.col("transaction_id").isNotNull()
    write_table(rows.where(~usable).select("line_id", "line"), table_path(spark, "partners", source, "rejects"))
    typed = rows.where(usable).drop("line")
    return spark.read.schema(typed.schema).parquet(write_table(typed, table_path(spark, "partners", source, "txns")))


def load_clients_csv(spark: SparkSession, path: str, *table: str) -> DataFrame:
    """Load client files handed over as CSV into the typed table ``table``; records that don't fit go to a rejects table beside it."""
    clients, rejects = read_csv(spark, path, SCHEMAS["holders"])
    write_table(rejects, table_path(spark, *table, "rejects"))
    return spark.read.schema(clients.schema).parquet(write_table(clients, table_path(spark, *table, "clients")))


def clients_csv_exchange(spark: SparkSession, base: str) -> DataFrame:
    """Hand the client book over as CSV files and load it back; a rerun replaces the files and both tables of this source folder."""
    prepare(spark)
    place = "client_exchange", sha256(base.encode()).hexdigest()[:16]
    return load_clients_csv(spark, write_csv(load(spark, base, "holders"), table_path(spark, *place, "files")), *place)


def upsert_kyc_events(spark: SparkSession, base: str) -> DataFrame:
    """Merge the KYC events into the table keyed by event id; a rerun leaves it unchanged. Each source folder has its own table."""
    prepare(spark)
    return merge_by_key(spark, load(spark, base, "kyc_events"), table_path(spark, "wallet", "kyc_events", sha256(base.encode()).hexdigest()[:16]), ["event_id"])


def ingest_login_stream(stream: DataFrame, table: str, checkpoint: str):
    """Append login events to ``table`` with redelivered ones dropped; resumable from ``checkpoint``."""
    return append_to_table(dedupe_by_key(stream, "login_id", "ingest_ts"), table, checkpoint)


UPSERT_KYC_EVENTS_SQL = "SELECT DISTINCT * FROM kyc_events"

INGEST_WALLET_TXNS_SQL = """
SELECT txn_id, user_id, device_id, counterparty_id, txn_ts, txn_date, txn_type, amount, currency, channel, status,
  payment_method, country, risk_segment, is_chargeback, fraud_scenario, CAST(COALESCE(is_fraud, 0) AS INT) AS is_fraud,
  ingest_ts
FROM wallet_txns"""

CLIENTS_CSV_EXCHANGE_SQL = "SELECT * FROM holders"
