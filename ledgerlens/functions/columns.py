"""Column helpers shared by the operators; all of them stay inside Spark's code generation."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(cond: Column) -> Column:
    """0/1 integer of a condition; a null condition gives 0."""
    return F.coalesce(cond, F.lit(False)).cast("int")


def label01(c: str | Column) -> Column:
    """A 0/1 label where null counts as 0."""
    return F.coalesce(col(c).cast("int"), F.lit(0))


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double; null when the denominator is 0 or null."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def ratio_or(num: str | Column, den: str | Column, default: float = 0.0) -> Column:
    return F.coalesce(ratio(num, den), F.lit(default))


def nan_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def clip(c: str | Column, lo: float, hi: float) -> Column:
    """Clip to [lo, hi] keeping nulls null (``greatest`` alone would turn a null into lo)."""
    c = col(c)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def micros(ts: str | Column) -> Column:
    return F.unix_micros(col(ts).cast("timestamp"))


def monday_of(d: str | Column) -> Column:
    """The Monday on or before a date."""
    d = col(d)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)))


def round_half_up(c: str | Column, places: int = 2) -> Column:
    """Round half away from zero through a decimal, so 0.125 gives 0.13 as in SQL engines."""
    return F.round(col(c).cast("decimal(38,10)"), places).cast("double")


def weight_literal(w: float | Decimal | str) -> Column:
    """A rule weight as an exact decimal literal, so sums of weights are exact."""
    return F.lit(Decimal(str(w))).cast("decimal(12,4)")


def exact_percentile(c: str | Column, q: float) -> Column:
    """Exact percentile with linear interpolation at q (n - 1) of the sorted values."""
    return F.percentile(col(c).cast("double"), F.lit(q))


def first_row(df: DataFrame) -> dict:
    """The only row of a one-row aggregate, as a dict (a bounded driver read)."""
    row = df.first()
    return row.asDict() if row is not None else {}


def require_columns(df: DataFrame, required: list[str] | tuple[str, ...]) -> DataFrame:
    """Stop with the names of all missing required columns."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df


def bounded_broadcast(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Broadcast a dimension only after proving it has at most ``max_rows`` rows.

    Larger inputs are returned unchanged and the planner picks a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
