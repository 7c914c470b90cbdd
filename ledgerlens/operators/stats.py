"""Outliers and profiling: sigma peaks, interquartile fences, histograms, summaries and shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import exact_percentile, first_row
from ..functions.quantiles import exact_quantiles
from ..sources.io import stored


def sigma_peaks(daily: DataFrame, value_col: str, k: float = 3.0) -> DataFrame:
    """Rows whose value is strictly above the overall mean + k sample std, with that mean and std."""
    stats = first_row(daily.agg(F.avg(value_col).alias("m"), F.stddev_samp(value_col).alias("s")))
    m, s = stats.get("m"), stats.get("s")
    if m is None or s is None:
        return daily.limit(0).select("*", F.lit(None).cast("double").alias("mean_total"),
                                     F.lit(None).cast("double").alias("std_total"))
    return daily.where(F.col(value_col) > F.lit(m) + F.lit(k) * F.lit(s)).select(
        "*", F.lit(m).alias("mean_total"), F.lit(s).alias("std_total")
    )


def quartile_fence(values: DataFrame, value_col: str, mult: float = 1.5) -> float | None:
    """Q3 + mult (Q3 - Q1) with exact interpolated quartiles."""
    q = first_row(values.agg(exact_percentile(value_col, 0.25).alias("q1"), exact_percentile(value_col, 0.75).alias("q3")))
    if q.get("q1") is None:
        return None
    return q["q3"] + mult * (q["q3"] - q["q1"])


def iqr_outliers(values: DataFrame, value_col: str, mult: float = 1.5) -> DataFrame:
    """Rows strictly above the upper interquartile fence (the lower side is not tested)."""
    fence = quartile_fence(values, value_col, mult)
    if fence is None:
        return values.limit(0).withColumn("fence", F.lit(None).cast("double"))
    return values.where(F.col(value_col) > F.lit(fence)).withColumn("fence", F.lit(float(fence)))


def percentile_outliers(values: DataFrame, value_col: str, q: float = 0.99) -> DataFrame:
    t = first_row(values.agg(exact_percentile(value_col, q).alias("t"))).get("t")
    if t is None:
        return values.limit(0).withColumn("threshold", F.lit(None).cast("double"))
    return values.where(F.col(value_col) > F.lit(t)).withColumn("threshold", F.lit(float(t)))


def ip_fanout(logins: DataFrame, mult: float = 1.5, q: float = 0.99) -> DataFrame:
    """Distinct IPs per user and per user-day above the IQR fence and above the q-th percentile."""
    per_user = logins.groupBy("user_id").agg(F.countDistinct("ip").alias("ip_count")).withColumn(
        "login_date", F.lit(None).cast("date")
    )
    per_day = logins.groupBy("user_id", F.to_date("login_ts").alias("login_date")).agg(
        F.countDistinct("ip").alias("ip_count")
    )
    parts = []
    for grain, frame in (("user", per_user), ("user_day", per_day)):
        frame = frame.cache()
        iqr = iqr_outliers(frame, "ip_count", mult).withColumnRenamed("fence", "threshold")
        pct = percentile_outliers(frame, "ip_count", q)
        for method, out in (("iqr", iqr), ("p99", pct)):
            parts.append(out.select(F.lit(grain).alias("grain"), F.lit(method).alias("method"), "user_id",
                                    "login_date", "ip_count", F.col("threshold").cast("double")))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def histogram(df: DataFrame, value_col: str, bins: int = 50, group_col: str | None = None) -> DataFrame:
    """Equal-width bins between each group's min and max; left-closed, the last bin closed; empty bins kept.

    Returns ``grp_key, bin, lo, hi, cnt``. Bounds per group are a small
    aggregate joined back; bins are generated per group with ``sequence``.
    """
    g = F.col(group_col) if group_col else F.lit("all")
    data = df.where(F.col(value_col).isNotNull()).select(g.alias("grp_key"), F.col(value_col).cast("double").alias("_v"))
    bounds = data.groupBy("grp_key").agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    idx = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("_v") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * F.lit(bins)).cast("int") + 1,
                F.lit(bins))
    )
    counts = data.join(F.broadcast(bounds), "grp_key").groupBy("grp_key", idx.alias("bin")).agg(
        F.count(F.lit(1)).alias("cnt")
    )
    grid = bounds.select("grp_key", "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    grid = grid.select(
        "grp_key", F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + (F.col("bin") - 1) * width).alias("lo"),
        F.when(F.col("bin") == bins, F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * width).alias("hi"),
    )
    return grid.join(counts, ["grp_key", "bin"], "left").select(
        "grp_key", "bin", "lo", "hi", F.coalesce(F.col("cnt"), F.lit(0)).cast("long").alias("cnt")
    )


def describe(df: DataFrame, value_col: str, percentiles=(0.25, 0.5, 0.75)) -> DataFrame:
    """Count, mean, sample std, min, exact percentiles and max of the non-null values."""
    v = F.col(value_col).cast("double")
    qs = exact_quantiles(df, value_col, list(percentiles))
    pcts = [F.lit(q).cast("double").alias(f"p{int(round(p * 100)):02d}") for p, q in zip(percentiles, qs)]
    return df.where(v.isNotNull()).agg(
        F.count(v).alias("cnt"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.min(v).alias("min"),
        *pcts, F.max(v).alias("max"),
    )


def value_shares(df: DataFrame, value_col: str) -> DataFrame:
    """Rows and share of the total per stored value, null included as its own value.

    The share divides by a total taken over the grouped result, which has
    one row per distinct value.
    """
    grouped = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("cnt"))
    total = F.sum("cnt").over(Window.partitionBy())
    return grouped.withColumn("share", F.col("cnt") / total)


def entity_sigma_outliers(df: DataFrame, key: str, value_col: str, k: float = 2.0) -> DataFrame:
    """Rows strictly above their entity's mean + k sample std; entities with one row or zero std are skipped.

    The per-entity statistics are stored before they are joined back, so that
    adaptive execution can split a very busy entity.
    """
    v = F.col(value_col).cast("double")
    stats = df.groupBy(key).agg(F.avg(v).alias("user_mean"), F.stddev_samp(v).alias("user_std"), F.count(v).alias("_n"))
    stats = stats.where((F.col("_n") > 1) & (F.col("user_std") > 0)).drop("_n")
    return df.join(stored(stats), key, "inner").where(v > F.col("user_mean") + F.lit(k) * F.col("user_std"))
