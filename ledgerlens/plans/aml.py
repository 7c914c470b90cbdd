"""AML monitoring jobs over the bank book (aml_txns, country_risk)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import aml
from ..session import prepare
from ..sources.io import save_and_reload
from ..sources.tables import load

ROLL_COLS = [f"roll_{v}_{w}" for w in ("1D", "7D", "30D") for v in ("cnt", "amt_sum", "amt_mean", "hrc_cnt", "cash_cnt", "swift_cnt")]
RULE_NAMES = ["large_value", "swift_out_high_risk", "cash_structuring", "amount_spike", "burst_activity_7d", "hrc_exposure_30d"]


def _features(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return aml.build_features(load(spark, base, "aml_txns"), load(spark, base, "country_risk"))


def aml_basic_flags(spark: SparkSession, base: str) -> DataFrame:
    """Counterparty risk and channel flags per transaction."""
    prepare(spark)
    out = aml.add_basic_flags(load(spark, base, "aml_txns"), load(spark, base, "country_risk"))
    return out.select("tx_id", "client_id", "counterparty_risk", "counterparty_is_high_risk",
                      "is_large_tx_abs", "is_cash", "is_swift", "is_transfer")


def aml_rolling_features(spark: SparkSession, base: str) -> DataFrame:
    """Trailing 1-, 7- and 30-day client activity per transaction."""
    prepare(spark)
    flagged = aml.add_basic_flags(load(spark, base, "aml_txns"), load(spark, base, "country_risk"))
    return aml.rolling_features(flagged).select("tx_id", "client_id", *ROLL_COLS)


def aml_amount_zscore(spark: SparkSession, base: str) -> DataFrame:
    """Amount z-score against the client's whole history."""
    prepare(spark)
    return aml.amount_zscore(load(spark, base, "aml_txns")).select("tx_id", "client_id", "amt_z")


def scored_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Features plus rule flags and score, written once as the scored transaction table."""
    scored = aml.score_rules(_features(spark, base))
    return save_and_reload(spark, scored, "aml", "scored_transactions")


def aml_rule_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Flagship AML job: features, six weighted rules on every transaction, scored table written."""
    scored = scored_transactions(spark, base)
    return scored.select("tx_id", "client_id", *[f"rule__{r}" for r in RULE_NAMES], "rule_score")


def aml_top_rule_alerts(spark: SparkSession, base: str, k: int = 25) -> DataFrame:
    """The k transactions with the highest rule score, ties by tx_id."""
    scored = aml.score_rules(_features(spark, base))
    top = aml.alert_queue(scored, "rule_score", k=k)
    return top.select(F.col("rank").cast("int"), "tx_id", "client_id", "ts", "amount_usd", "channel", "rule_score")


def aml_filtered_alert_queue(spark: SparkSession, base: str, k: int = 100, min_rule: float = 1.5,
                             channels: tuple[str, ...] = ("swift", "wire"), directions: tuple[str, ...] = ("out",)
                             ) -> DataFrame:
    """The investigator's view: outgoing wire and SWIFT transactions scoring at least 1.5, top k by rule score."""
    scored = aml.score_rules(_features(spark, base))
    top = aml.alert_queue(scored, "rule_score", k=k, min_rule=min_rule, channels=list(channels),
                          directions=list(directions))
    return top.select(F.col("rank").cast("int"), "tx_id", "client_id", "ts", "amount_usd", "channel", "direction",
                      "rule_score")


def aml_client_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per-client activity profile for investigators."""
    return aml.client_profile(_features(spark, base))


AML_FLAGGED_SQL = """
SELECT t.*,
  COALESCE(c.risk_score, 5) AS counterparty_risk,
  COALESCE(c.is_high_risk, 0) AS counterparty_is_high_risk,
  CAST(t.amount_usd >= 100000 AS INT) AS is_large_tx_abs,
  CAST(t.channel = 'cash' AS INT) AS is_cash,
  CAST(t.channel = 'swift' AS INT) AS is_swift,
  CAST(t.tx_type = 'transfer' AS INT) AS is_transfer
FROM aml_txns t LEFT JOIN country_risk c ON t.counterparty_country = c.country
"""

AML_BASIC_FLAGS_SQL = f"""
SELECT tx_id, client_id, counterparty_risk, counterparty_is_high_risk, is_large_tx_abs, is_cash, is_swift, is_transfer
FROM ({AML_FLAGGED_SQL}) f
"""


def _roll_sql_cols() -> str:
    parts = []
    for w in (1, 7, 30):
        cond = f"b.ts > a.ts - INTERVAL {w} DAY"
        parts += [
            f"COUNT(*) FILTER (WHERE {cond}) AS roll_cnt_{w}D",
            f"CAST(SUM(b.amount_usd) FILTER (WHERE {cond}) AS DOUBLE) AS roll_amt_sum_{w}D",
            f"CAST(SUM(b.amount_usd) FILTER (WHERE {cond}) AS DOUBLE) / COUNT(*) FILTER (WHERE {cond}) AS roll_amt_mean_{w}D",
            f"SUM(b.counterparty_is_high_risk) FILTER (WHERE {cond}) AS roll_hrc_cnt_{w}D",
            f"COUNT(*) FILTER (WHERE {cond} AND b.channel = 'cash') AS roll_cash_cnt_{w}D",
            f"COUNT(*) FILTER (WHERE {cond} AND b.channel = 'swift') AS roll_swift_cnt_{w}D",
        ]
    return ",\n  ".join(parts)


AML_ROLLING_SQL = f"""
WITH f AS ({AML_FLAGGED_SQL})
SELECT a.tx_id, a.client_id,
  {_roll_sql_cols()}
FROM f a JOIN f b
  ON a.client_id = b.client_id AND b.ts <= a.ts AND b.ts > a.ts - INTERVAL 30 DAY
  AND (b.ts < a.ts OR b.tx_id <= a.tx_id)
GROUP BY a.tx_id, a.client_id
"""

AML_ROLLING_FEATURES_SQL = f"SELECT tx_id, client_id, {', '.join(ROLL_COLS)} FROM ({AML_ROLLING_SQL}) r"

AML_ZSCORE_SQL = """
WITH s AS (
  SELECT client_id, AVG(CAST(amount_usd AS DOUBLE)) AS m, STDDEV_POP(CAST(amount_usd AS DOUBLE)) AS sd
  FROM aml_txns GROUP BY client_id)
SELECT t.tx_id, t.client_id,
  LEAST(GREATEST((CAST(t.amount_usd AS DOUBLE) - s.m) / CASE WHEN s.sd = 0 THEN 1 ELSE s.sd END, -5), 10) AS amt_z
FROM aml_txns t JOIN s USING (client_id)
"""

AML_SCORED_SQL = f"""
WITH f AS ({AML_FLAGGED_SQL}), r AS ({AML_ROLLING_SQL}), z AS ({AML_ZSCORE_SQL}),
x AS (
  SELECT f.tx_id, f.client_id, f.ts, f.amount_usd, f.channel,
    CAST(f.amount_usd >= 100000 AS INT) AS rule__large_value,
    CAST(f.channel = 'swift' AND f.direction = 'out' AND f.counterparty_is_high_risk = 1 AS INT) AS rule__swift_out_high_risk,
    CAST(f.channel = 'cash' AND f.amount_usd BETWEEN 8000 AND 9999 AS INT) AS rule__cash_structuring,
    CAST(COALESCE(z.amt_z >= 3, FALSE) AS INT) AS rule__amount_spike,
    CAST(r.roll_cnt_7D >= 10 AS INT) AS rule__burst_activity_7d,
    CAST(r.roll_hrc_cnt_30D >= 3 AS INT) AS rule__hrc_exposure_30d
  FROM f JOIN r USING (tx_id) JOIN z USING (tx_id))
SELECT *, CAST(2.0 * rule__large_value + 3.0 * rule__swift_out_high_risk + 1.5 * rule__cash_structuring
  + 2.0 * rule__amount_spike + 1.5 * rule__burst_activity_7d + 1.8 * rule__hrc_exposure_30d AS DOUBLE) AS rule_score
FROM x
"""

AML_RULE_ALERTS_SQL = f"""
SELECT tx_id, client_id, {', '.join('rule__' + r for r in RULE_NAMES)}, rule_score FROM ({AML_SCORED_SQL}) s
"""

AML_TOP_RULE_ALERTS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY rule_score DESC, tx_id) AS INT) AS rank,
  tx_id, client_id, ts, amount_usd, channel, rule_score
FROM ({AML_SCORED_SQL}) s ORDER BY rule_score DESC, tx_id LIMIT 25
"""

AML_CLIENT_PROFILE_SQL = f"""
WITH r AS ({AML_ROLLING_SQL}), j AS (SELECT t.tx_id, t.client_id, t.ts, t.counterparty_country, r.roll_cnt_30D,
  r.roll_hrc_cnt_30D, r.roll_cash_cnt_7D FROM aml_txns t JOIN r USING (tx_id))
SELECT client_id,
  CAST(arg_max(roll_cnt_30D, (ts, tx_id)) AS BIGINT) AS latest_cnt_30d,
  CAST(TRUNC(AVG(roll_cnt_30D)) AS BIGINT) AS mean_cnt_30d,
  CAST(arg_max(roll_hrc_cnt_30D, (ts, tx_id)) AS BIGINT) AS latest_hrc_30d,
  CAST(MAX(roll_hrc_cnt_30D) AS BIGINT) AS max_hrc_30d,
  CAST(arg_max(roll_cash_cnt_7D, (ts, tx_id)) AS BIGINT) AS latest_cash_7d,
  COUNT(*) AS n_tx,
  COUNT(DISTINCT counterparty_country) AS n_countries
FROM j GROUP BY client_id
"""

AML_FILTERED_ALERT_QUEUE_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY s.rule_score DESC, s.tx_id) AS INT) AS rank,
  s.tx_id, s.client_id, s.ts, s.amount_usd, s.channel, t.direction, s.rule_score
FROM ({AML_SCORED_SQL}) s JOIN aml_txns t USING (tx_id)
WHERE s.channel IN ('swift', 'wire') AND t.direction = 'out' AND s.rule_score >= 1.5
ORDER BY s.rule_score DESC, s.tx_id LIMIT 100
"""
