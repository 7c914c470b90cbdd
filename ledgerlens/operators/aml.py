"""AML transaction monitoring: counterparty flags, trailing client activity, amount z-scores and rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import MICROS_PER_DAY, bounded_broadcast, clip, flag, micros
from ..functions.rules import Rule, apply_rules
from ..functions.windows import trailing_sums
from ..sources.io import stored

ROLL_WINDOWS = {"1D": 1 * MICROS_PER_DAY, "7D": 7 * MICROS_PER_DAY, "30D": 30 * MICROS_PER_DAY}
DEFAULT_COUNTERPARTY_RISK = 5

# The sixteen monitoring features the anomaly model reads, in this order.
MODEL_FEATURES = [
    "amount_usd", "amt_z", "counterparty_risk", "counterparty_is_high_risk", "is_large_tx_abs", "is_cash",
    "is_swift", "is_transfer", "roll_cnt_7D", "roll_amt_sum_7D", "roll_hrc_cnt_7D", "roll_cnt_30D",
    "roll_amt_sum_30D", "roll_hrc_cnt_30D", "roll_cash_cnt_7D", "roll_swift_cnt_7D",
]


def add_basic_flags(tx: DataFrame, country_risk: DataFrame, large_amount: float = 100000) -> DataFrame:
    """Counterparty risk from the country table (exact, case-sensitive match; 5 and 0 when unknown) and channel flags."""
    cr = bounded_broadcast(
        country_risk.select(
            F.col("country").alias("_cr_country"),
            F.col("risk_score").alias("_cr_score"),
            F.col("is_high_risk").alias("_cr_high"),
        )
    )
    joined = tx.join(cr, tx["counterparty_country"] == cr["_cr_country"], "left")
    return joined.select(
        *[tx[c] for c in tx.columns],
        F.coalesce(F.col("_cr_score"), F.lit(DEFAULT_COUNTERPARTY_RISK)).cast("int").alias("counterparty_risk"),
        F.coalesce(F.col("_cr_high"), F.lit(0)).cast("int").alias("counterparty_is_high_risk"),
        flag(F.col("amount_usd") >= large_amount).alias("is_large_tx_abs"),
        flag(F.col("channel") == "cash").alias("is_cash"),
        flag(F.col("channel") == "swift").alias("is_swift"),
        flag(F.col("tx_type") == "transfer").alias("is_transfer"),
    )


def rolling_features(flagged: DataFrame, windows: dict[str, int] | None = None) -> DataFrame:
    """Per client, trailing counts and sums over (t - W, t] with same-time rows counted up to this tx_id.

    Needs ``counterparty_is_high_risk`` from :func:`add_basic_flags`. Adds
    ``roll_{cnt,amt_sum,amt_mean,hrc_cnt,cash_cnt,swift_cnt}_{W}``.
    """
    windows = windows or ROLL_WINDOWS
    df = flagged.withColumn("_us", micros("ts"))
    values = {
        "roll_cnt": F.lit(1).cast("long"),
        "roll_amt_sum": F.col("amount_usd"),
        "roll_hrc_cnt": F.col("counterparty_is_high_risk").cast("long"),
        "roll_cash_cnt": F.when(F.col("channel") == "cash", 1).otherwise(0).cast("long"),
        "roll_swift_cnt": F.when(F.col("channel") == "swift", 1).otherwise(0).cast("long"),
    }
    out = trailing_sums(df, "client_id", "_us", "tx_id", windows, values)
    cols = []
    for w in windows:
        cols += [
            F.col(f"roll_cnt_{w}"),
            F.col(f"roll_amt_sum_{w}").cast("double").alias(f"roll_amt_sum_{w}"),
            (F.col(f"roll_amt_sum_{w}").cast("double") / F.col(f"roll_cnt_{w}")).alias(f"roll_amt_mean_{w}"),
            F.col(f"roll_hrc_cnt_{w}"),
            F.col(f"roll_cash_cnt_{w}"),
            F.col(f"roll_swift_cnt_{w}"),
        ]
    generated = {f"{v}_{w}" for v in values for w in windows}
    keep = [c for c in out.columns if c not in generated and c != "_us"]
    return out.select(*keep, *cols)


def amount_zscore(tx: DataFrame, lo: float = -5.0, hi: float = 10.0) -> DataFrame:
    """``amt_z`` against the client's whole history with population std (1 when 0), clipped to [lo, hi].

    Uses later rows too, so it is a batch feature, not a point-in-time one.
    The per-client statistics are stored before they are joined back, so that
    adaptive execution can split a very busy client.
    """
    amt = F.col("amount_usd").cast("double")
    stats = tx.groupBy("client_id").agg(F.avg(amt).alias("_m"), F.stddev_pop(amt).alias("_s"))
    sd = F.when(F.col("_s") == 0, F.lit(1.0)).otherwise(F.col("_s"))
    return (
        tx.join(stored(stats), "client_id", "left")
        .withColumn("amt_z", clip((amt - F.col("_m")) / sd, lo, hi))
        .drop("_m", "_s")
    )


def build_features(tx: DataFrame, country_risk: DataFrame) -> DataFrame:
    """Flags, trailing client activity and the amount z-score in one chain."""
    return tx.transform(lambda d: add_basic_flags(d, country_risk)).transform(rolling_features).transform(amount_zscore)


def default_rules() -> list[Rule]:
    """The six weighted AML monitoring rules."""
    c = F.col
    return [
        Rule("large_value", c("amount_usd") >= 100000, "2.0"),
        Rule(
            "swift_out_high_risk",
            (c("channel") == "swift") & (c("direction") == "out") & (c("counterparty_is_high_risk") == 1),
            "3.0",
        ),
        Rule("cash_structuring", (c("channel") == "cash") & c("amount_usd").between(8000, 9999), "1.5"),
        Rule("amount_spike", c("amt_z") >= 3, "2.0"),
        Rule("burst_activity_7d", c("roll_cnt_7D") >= 10, "1.5"),
        Rule("hrc_exposure_30d", c("roll_hrc_cnt_30D") >= 3, "1.8"),
    ]


def score_rules(features: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    return apply_rules(features, rules or default_rules(), prefix="rule__", score_col="rule_score")


def combine_scores(df: DataFrame, alpha: float = 0.6) -> DataFrame:
    """hybrid_score = alpha * iforest_score + (1 - alpha) * rule_score; the rule score is not rescaled."""
    return df.withColumn(
        "hybrid_score", F.lit(alpha) * F.col("iforest_score") + F.lit(1 - alpha) * F.col("rule_score")
    )


def alert_queue(
    scored: DataFrame,
    score_col: str,
    k: int = 25,
    min_rule: float | None = None,
    min_model: float | None = None,
    countries: list[str] | None = None,
    channels: list[str] | None = None,
    directions: list[str] | None = None,
) -> DataFrame:
    """The k highest-scoring transactions after optional filters, ties by tx_id, with rank 1..k."""
    df = scored
    if countries:
        df = df.where(F.col("counterparty_country").isin(countries))
    if channels:
        df = df.where(F.col("channel").isin(channels))
    if directions:
        df = df.where(F.col("direction").isin(directions))
    if min_rule is not None:
        df = df.where(F.col("rule_score") >= min_rule)
    if min_model is not None:
        df = df.where(F.col("iforest_score") >= min_model)
    top = df.orderBy(F.col(score_col).desc(), F.col("tx_id").asc()).limit(k)
    rank_w = Window.orderBy(F.col(score_col).desc(), F.col("tx_id").asc())
    return top.withColumn("rank", F.row_number().over(rank_w))


def client_profile(features: DataFrame) -> DataFrame:
    """Per client: latest and truncated mean 30-day count, latest and max 30-day high-risk count, latest 7-day cash count."""
    order = F.struct("ts", "tx_id")
    return features.groupBy("client_id").agg(
        F.max_by("roll_cnt_30D", order).cast("long").alias("latest_cnt_30d"),
        F.avg("roll_cnt_30D").cast("long").alias("mean_cnt_30d"),
        F.max_by("roll_hrc_cnt_30D", order).cast("long").alias("latest_hrc_30d"),
        F.max("roll_hrc_cnt_30D").cast("long").alias("max_hrc_30d"),
        F.max_by("roll_cash_cnt_7D", order).cast("long").alias("latest_cash_7d"),
        F.count(F.lit(1)).alias("n_tx"),
        F.countDistinct("counterparty_country").alias("n_countries"),
    )
