"""Analyst slices: range and list filters, the filterable domain of a table, and uniform samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.quantiles import exact_quantiles


def filter_slice(
    df: DataFrame,
    ranges: dict[str, tuple] | None = None,
    values: dict[str, list] | None = None,
) -> DataFrame:
    """Inclusive ranges per column and IN lists per column; an empty list means no filter on that column.

    Rows with a null in a filtered column are excluded. The predicates are
    plain comparisons, so they reach the Parquet scan as pushed filters.
    """
    out = df
    for c, (lo, hi) in (ranges or {}).items():
        if lo is not None:
            out = out.where(F.col(c) >= F.lit(lo))
        if hi is not None:
            out = out.where(F.col(c) <= F.lit(hi))
    for c, allowed in (values or {}).items():
        if allowed:
            out = out.where(F.col(c).isin(list(allowed)))
    return out


def filter_domain(
    df: DataFrame, date_col: str, category_cols: dict[str, str], amount_col: str, lo_q: float = 0.01, hi_q: float = 0.99
) -> DataFrame:
    """Row count, date span, sorted distinct categories and amount min, percentile bounds and max.

    Category columns are low-cardinality codes, so their distinct sets are
    small; the amount percentiles are exact and bounded in memory.
    """
    amt = F.col(amount_col).cast("double")
    p_lo, p_hi = exact_quantiles(df, amount_col, [lo_q, hi_q])
    cats = [F.array_sort(F.collect_set(c)).alias(alias) for c, alias in category_cols.items()]
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(date_col).alias("min_date"), F.max(date_col).alias("max_date"),
        *cats,
        F.min(amt).alias("amount_min"),
        F.lit(p_lo).cast("double").alias("amount_p01"),
        F.lit(p_hi).cast("double").alias("amount_p99"),
        F.max(amt).alias("amount_max"),
    )


def sample_rows(df: DataFrame, key: str, n: int = 500, seed: int = 42) -> DataFrame:
    """A uniform sample of min(n, rows) distinct rows: the n smallest seeded hashes of the row key.

    Each partition keeps its own n best rows before a final merge, so only
    n rows per partition travel.
    """
    h = F.xxhash64(F.col(key), F.lit(seed))
    return df.withColumn("_h", h).orderBy("_h", key).limit(n).drop("_h")
