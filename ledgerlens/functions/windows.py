"""Window helpers that keep one busy entity from landing in a single task.

A per-entity window partitioned by the entity alone sends all of a hot
entity's rows to one task. Two remedies are used:

* Value blocks. Rows are cut into blocks of about equal size over the whole
  table by quantiles of an ordering value (time, score). Running sums are
  computed per (entity, block) and completed with the totals of the entity's
  earlier blocks, a table of at most one row per (entity, block). A hot
  entity then spreads over as many tasks as there are blocks.
* Time blocks with context copies, for short look-backs: each row is also
  copied into the next fixed time block when it lies within the look-back of
  that block's start.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_blk"
CONTEXT = "_ctx"
# Target rows per value block; blocks are the unit of work of a hot key's running sums.
ROWS_PER_BLOCK = 1_000_000


def block_splits(df: DataFrame, value_col: str, rows_per_block: int | None = None) -> list[float]:
    """Ascending block boundaries of ``value_col``: about ``rows_per_block`` rows per block.

    Boundaries are approximate quantiles (a mergeable sketch), so the cost is
    one pass and the boundaries are a small list however large the table.
    Returns an empty list when one block suffices.
    """
    n = df.count()
    blocks = max(1, math.ceil(n / (rows_per_block or ROWS_PER_BLOCK)))
    if blocks == 1:
        return []
    qs = [i / blocks for i in range(1, blocks)]
    accuracy = max(10_000, 8 * blocks)
    bounds = df.agg(F.percentile_approx(F.col(value_col).cast("double"), qs, accuracy).alias("b")).first()["b"]
    return sorted({float(b) for b in bounds if b is not None})


def assign_blocks(df: DataFrame, value_col: str, splits: list[float], out_col: str = BLOCK) -> DataFrame:
    """Block number of ``value_col`` for the given boundaries: left-closed, non-decreasing in the value.

    Uses MLlib's bucketizer (a binary search on the JVM); nulls go to block 0.
    """
    if not splits:
        return df.withColumn(out_col, F.lit(0))
    tmp = f"{out_col}_v"
    staged = df.withColumn(tmp, F.coalesce(F.col(value_col).cast("double"), F.lit(float("-inf"))))
    full = [float("-inf"), *splits, float("inf")]
    out = Bucketizer(splits=full, inputCol=tmp, outputCol=f"{out_col}_d", handleInvalid="keep").transform(staged)
    return out.withColumn(out_col, F.col(f"{out_col}_d").cast("int")).drop(tmp, f"{out_col}_d")


def with_value_blocks(df: DataFrame, value_col: str, out_col: str = BLOCK, rows_per_block: int | None = None) -> DataFrame:
    """Tag rows with a block number that is non-decreasing in ``value_col`` (equal values share a block)."""
    return assign_blocks(df, value_col, block_splits(df, value_col, rows_per_block), out_col)


def with_time_blocks(df: DataFrame, micros_col: str, block_micros: int, lookback_micros: int) -> DataFrame:
    """Tag rows with a time block; rows within ``lookback_micros`` of the next block's start are copied there.

    The copies carry ``_ctx = 1`` and must be dropped after the window step.
    ``lookback_micros`` may not exceed ``block_micros``.
    """
    if lookback_micros > block_micros:
        raise ValueError("lookback must not exceed the block length")
    m = F.col(micros_col)
    blk = F.floor(m / F.lit(block_micros)).cast("long")
    own = F.struct(blk.alias(BLOCK), F.lit(0).alias(CONTEXT))
    nxt = F.struct((blk + 1).alias(BLOCK), F.lit(1).alias(CONTEXT))
    tags = F.when(m >= (blk + 1) * F.lit(block_micros) - F.lit(lookback_micros), F.array(own, nxt)).otherwise(
        F.array(own)
    )
    return df.select("*", F.inline(tags))


def trailing_sums(
    df: DataFrame,
    key: str,
    micros_col: str,
    tie_col: str,
    windows: dict[str, int],
    values: dict[str, Column],
    rows_per_block: int | None = None,
) -> DataFrame:
    """Per ``key``, sums of ``values`` over each trailing window (t - W, t] ending at the current row.

    Rows at the same time t count only up to the current row in ``tie_col``
    order, so a later tied row is not visible to an earlier one. Each sum is
    P(row) - Q(t - W): P is the key's running total up to the row in
    (time, tie) order and Q(s) the key's total of rows at or before time s.
    Both come from one running sum over (key, time block) partitions, where
    each row also sends a probe at t - W into the block of that time; block
    totals of earlier blocks complete both. No partition holds more than a
    block of rows, whatever the share of a single key. Output columns are
    ``{value}_{window}``; ``tie_col`` must be unique.
    """
    names = list(values)
    staged = df.select(key, micros_col, tie_col, *[values[n].alias(f"_v_{n}") for n in names])
    types = {n: staged.schema[f"_v_{n}"].dataType for n in names}
    splits = block_splits(staged, micros_col, rows_per_block)
    zero = {n: F.lit(0).cast(types[n]) for n in names}
    # Each row and its probes come out of one scan: an array of structs turned into rows.
    entries = [F.struct(F.col(micros_col).alias("_t"), F.lit(0).alias("_kind"), F.lit(None).cast("string").alias("_w"),
                        *[F.col(f"_v_{n}").alias(f"_v_{n}") for n in names])]
    entries += [F.struct((F.col(micros_col) - F.lit(w)).alias("_t"), F.lit(1).alias("_kind"), F.lit(wname).alias("_w"),
                         *[zero[n].alias(f"_v_{n}") for n in names]) for wname, w in windows.items()]
    union = staged.select(key, tie_col, F.inline(F.array(*entries)))
    union = assign_blocks(union, "_t", splits)
    run_w = Window.partitionBy(key, BLOCK).orderBy("_t", "_kind", tie_col).rowsBetween(Window.unboundedPreceding, 0)
    ran = union.select(key, BLOCK, "_kind", tie_col, "_w", *[F.sum(f"_v_{n}").over(run_w).alias(f"_r_{n}") for n in names])
    if splits:
        totals = union.groupBy(key, BLOCK).agg(*[F.sum(f"_v_{n}").alias(f"_s_{n}") for n in names])
        before = Window.partitionBy(key).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
        prior = totals.select(key, BLOCK, *[F.coalesce(F.sum(f"_s_{n}").over(before), zero[n]).alias(f"_p_{n}")
                                            for n in names])
        full = ran.join(prior, [key, BLOCK]).select(
            tie_col, "_kind", "_w", *[(F.col(f"_p_{n}") + F.col(f"_r_{n}")).alias(f"_c_{n}") for n in names])
    else:
        # One block: there are no earlier blocks to add.
        full = ran.select(tie_col, "_kind", "_w", *[F.col(f"_r_{n}").alias(f"_c_{n}") for n in names])
    aggs = []
    for n in names:
        p = F.max(F.when(F.col("_kind") == 0, F.col(f"_c_{n}")))
        for wname in windows:
            q = F.max(F.when((F.col("_kind") == 1) & (F.col("_w") == wname), F.col(f"_c_{n}")))
            aggs.append((p - q).alias(f"{n}_{wname}"))
    sums = full.groupBy(tie_col).agg(*aggs)
    return df.join(sums, tie_col)


def prefix_sums(
    df: DataFrame,
    keys: list[str],
    block_col: str,
    order_cols: list,
    values: dict[str, Column],
) -> DataFrame:
    """Inclusive running sums of ``values`` per ``keys`` in (block, order) order, as a distributed prefix sum.

    ``block_col`` must be non-decreasing along the order. Sums per
    (keys, block) are accumulated over blocks (a small table), and each row
    adds its within-block running sum, so no single task needs all rows of a
    key. With a constant key this is a global cumulative sum.
    """
    within_w = Window.partitionBy(*keys, block_col).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    names = list(values)
    staged = df.select("*", *[v.alias(f"_v_{n}") for n, v in values.items()])
    within = staged.select("*", *[F.sum(f"_v_{n}").over(within_w).alias(f"_w_{n}") for n in names])
    totals = staged.groupBy(*keys, block_col).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in names])
    prior_w = Window.partitionBy(*keys).orderBy(block_col).rowsBetween(Window.unboundedPreceding, -1)
    prior = totals.select(*keys, block_col, *[
        F.coalesce(F.sum(f"_t_{n}").over(prior_w), F.lit(0)).alias(f"_p_{n}") for n in names
    ])
    out = within.join(prior, [*keys, block_col], "inner")
    out = out.select("*", *[(F.col(f"_p_{n}") + F.col(f"_w_{n}")).alias(n) for n in names])
    return out.drop(*[f"_{p}_{n}" for p in ("v", "w", "p") for n in names])


def running_state(changes: DataFrame, key: str, micros_col: str, values: list[str]) -> DataFrame:
    """Per key and instant, the totals of all changes up to and including that instant.

    A sliding window becomes a state: what enters it adds to the totals, and
    the same amount is taken off again when it leaves. The work is linear in
    the changes, however many of them one window holds. Values should be whole
    numbers or decimals, so that nothing is left over when a window empties.
    """
    per_instant = changes.groupBy(key, micros_col).agg(*[F.sum(v).alias(f"_d_{v}") for v in values])
    out = prefix_sums(with_value_blocks(per_instant, micros_col), [key], BLOCK, [F.col(micros_col)],
                      {v: F.col(f"_d_{v}") for v in values})
    return out.select(key, micros_col, *values)
