"""Schemas of the fraud and risk tables and a typed loader.

Each table is read with its explicit schema, never an inferred one. Money in
the AML book is decimal(18,2); wallet and growth money is double; flags are
0/1 integers; times are UTC timestamps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
TS, DT, MONEY = T.TimestampType(), T.DateType(), T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "country_risk": _schema(("country", S), ("risk_score", I), ("is_high_risk", I)),
    "watchlist_entries": _schema(("name", S), ("alias_1", S), ("alias_2", S), ("type", S), ("country", S)),
    "holders": _schema(
        ("client_id", L), ("client_name", S), ("residency_country", S), ("pep_flag", I), ("birth_year", I),
        ("onboard_date", S), ("occupation", S), ("source_of_funds", S), ("starting_balance_usd", MONEY),
    ),
    "aml_txns": _schema(
        ("tx_id", L), ("client_id", L), ("ts", TS), ("amount_usd", MONEY), ("currency", S), ("channel", S),
        ("tx_type", S), ("direction", S), ("counterparty_country", S), ("is_international", I),
        ("label_suspicious_injected", I),
    ),
    "wallet_users": _schema(
        ("user_id", L), ("signup_ts", TS), ("country", S), ("channel", S), ("risk_segment", S),
        ("kyc_status", S), ("payout_account", S),
    ),
    "device_links": _schema(
        ("user_id", L), ("device_id", L), ("first_seen_ts", TS), ("last_seen_ts", TS), ("num_sessions", I),
    ),
    "wallet_txns": _schema(
        ("txn_id", L), ("user_id", L), ("device_id", L), ("counterparty_id", L), ("txn_ts", TS), ("txn_date", DT),
        ("txn_type", S), ("amount", D), ("currency", S), ("channel", S), ("status", S), ("payment_method", S),
        ("country", S), ("risk_segment", S), ("is_chargeback", I), ("fraud_scenario", S), ("is_fraud", I),
        ("ingest_ts", TS),
    ),
    "chargebacks": _schema(
        ("transaction_id", L), ("user_id", L), ("amount", D), ("days_after_purchase", I), ("reason_code", S),
    ),
    "login_events": _schema(
        ("login_id", L), ("user_id", L), ("device_id", L), ("login_ts", TS), ("ip", S), ("ip_country", S),
        ("login_result", S), ("reason_failure", S), ("ingest_ts", TS),
    ),
    "kyc_events": _schema(
        ("event_id", L), ("user_id", L), ("event_ts", TS), ("event_type", S), ("reason_code", S),
        ("doc_country", S), ("doc_type", S),
    ),
    "growth_users": _schema(
        ("user_id", L), ("signup_date", DT), ("country", S), ("channel_src", S), ("device_type", S),
        ("device_id_hash", L), ("kyc_score", D), ("risk_tier", S),
    ),
    "behavior_weekly": _schema(
        ("user_id", L), ("week", I), ("week_start", DT), ("arm", S), ("logins", I), ("sessions", I),
        ("watchlist_events", I), ("education_clicks", I), ("num_trades", I), ("deposit_attempts", I),
        ("bonus_redeem_cnt", I), ("avg_trade_size", D), ("portfolio_value", D), ("realized_pnl", D),
        ("deposit_success_amt", D), ("withdrawal_amt", D), ("bonus_cost", D), ("loss_fraud", D),
        ("loss_bonus_abuse", D), ("impossible_travel_flag", I),
    ),
    "account_events": _schema(
        ("event_id", L), ("user_id", L), ("event_ts", TS), ("event_type", S), ("device_id", L), ("lat", D), ("lon", D),
        ("amount", D),
    ),
    "txn_lines": _schema(("line_id", L), ("line", S)),
}


def table_location(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet below ``base_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_location(base_dir, name))


def load_many(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [load(spark, base_dir, n) for n in names]
