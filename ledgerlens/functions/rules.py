"""One rule evaluator for AML, wallet and KYC scorecards.

A rule is a named predicate with a weight and an optional reason text. The
evaluator adds a 0/1 column per rule and the weighted sum of fired rules,
computed in decimals so that sums such as 1.5 + 1.8 are exact.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import flag, weight_literal


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: Column
    weight: float | Decimal | str
    reason: str | None = None


def apply_rules(
    df: DataFrame,
    rules: list[Rule],
    prefix: str = "rule__",
    score_col: str = "rule_score",
    reasons_col: str | None = None,
    reasons_sep: str = ", ",
) -> DataFrame:
    """Add ``prefix + name`` flags, the weighted ``score_col`` and optionally the joined fired reasons."""
    flags = {r.name: flag(r.predicate) for r in rules}
    out = df.select("*", *[c.alias(prefix + n) for n, c in flags.items()])
    score = sum(
        (F.when(F.col(prefix + r.name) == 1, weight_literal(r.weight)).otherwise(weight_literal(0)) for r in rules),
        weight_literal(0),
    )
    extra = [score.cast("double").alias(score_col)]
    if reasons_col:
        extra.append(
            F.concat_ws(
                reasons_sep, *[F.when(F.col(prefix + r.name) == 1, F.lit(r.reason or r.name)) for r in rules]
            ).alias(reasons_col)
        )
    return out.select("*", *extra)
