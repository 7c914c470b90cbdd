"""Structured Streaming forms of the login and transaction monitors.

Each operator takes a streaming DataFrame and returns a stream that
:mod:`ledgerlens.streaming.sinks` writes with checkpoints, so a stopped
job resumes where it left off. State is kept per key and pruned behind the
watermark, so it stays bounded by the watermark delay, never by history.

A bounded replay stops with the rows the watermark has not yet passed still
buffered; the ``close_*`` functions finish those exactly in batch, from the
source rows at or after the final watermark, so that the stream and its
close together equal the batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import micros
from ..operators.linkage import running_totals, top_k_per_key
from ..sources.io import stored
from .sinks import Kept, StatefulStream


def dedupe_by_key(stream: DataFrame, key: str, arrival_col: str, delay: str = "1 day") -> DataFrame:
    """Drop redelivered rows: a key seen before (within the arrival-time watermark) is dropped.

    Redelivery repeats a row exactly, arrival time included, so copies always
    fall inside the watermark; state for a key is dropped once the arrival
    watermark passes it. The watermark is on arrival time, which only grows
    along the stream, so late events by event time are kept.
    """
    return stream.withWatermark(arrival_col, delay).dropDuplicatesWithinWatermark([key])


def stream_top_k(stream: DataFrame, key: str, score: str, tie: str, k: int = 2) -> StatefulStream:
    """Per key, the k highest scores (ties by ``tie``) as the table stands after each micro-batch.

    A key's current top k is emitted whenever the key receives rows, tagged
    with a version that grows with each micro-batch; the latest version per
    key is the answer (see :func:`latest_versions`). Kept are k rows per key.
    """

    def step(rows: DataFrame, kept: Kept) -> DataFrame:
        new = rows.select(key, tie, F.col(score).cast("double").alias(score))
        known = kept.last("best", new).select(new.columns)
        best = kept.keep("best", top_k_per_key(known.unionByName(new), key, score, tie, k))
        return best.join(new.select(key).distinct(), key, "left_semi").withColumn("version", F.lit(kept.batch_id + 1).cast("long"))

    return StatefulStream(stream, step)


def latest_versions(updates: DataFrame, key: str, version: str = "version") -> DataFrame:
    """Rows of each key's latest version from an append-only table of update-mode output."""
    last = updates.groupBy(key).agg(F.max(version).alias("_last"))
    return updates.join(last, key).where(F.col(version) == F.col("_last")).drop("_last")


def stream_bursts(stream: DataFrame, key: str, time_col: str, k: int = 3, minutes: int = 5,
                  delay: str = "7 days") -> StatefulStream:
    """Keys with more than k rows in some closed window [t - minutes, t], each emitted once.

    Spark's state holds the times of a key's rows by clock hour, each hour
    running on by ``minutes`` so that it holds every window that starts in it.
    It is dropped once the watermark passes its end, and a key with very many
    rows spreads over its hours. Kept are the keys already emitted.
    """
    span_us = minutes * 60 * 1_000_000
    hour = F.window(time_col, f"{60 + minutes} minutes", "1 hour")
    times = stream.withWatermark(time_col, delay).groupBy(key, hour).agg(F.sort_array(F.collect_list(micros(time_col))).alias("_times"))
    # Row i closes a burst if row i - k is within the span; the first k rows have none to compare with.
    closing = F.filter("_times", lambda at, i: at - F.get("_times", i - k) <= span_us)
    bursts = times.where(F.size(closing) > 0).select(key, F.lit(True).alias("_new"))

    def step(rows: DataFrame, kept: Kept) -> DataFrame:
        known = kept.last("found", rows).withColumn("_new", F.lit(False))
        found = kept.keep("found", known.unionByName(rows).groupBy(key).agg(F.bool_and("_new").alias("_new")))
        return found.where("_new").select(key)

    return StatefulStream(bursts, step)


def stream_running_totals(stream: DataFrame, key: str, time_col: str, amount: str, tie: str,
                          delay: str = "7 days", out_col: str = "running_amount") -> StatefulStream:
    """Running sum per key in (time, amount, tie) order, each row emitted once the watermark passes it.

    The watermark is the latest time of earlier micro-batches minus ``delay``;
    rows that arrive behind it are dropped. Kept are the rows not yet behind
    it, the latest one always among them, and the emitted total of each key.
    """

    def step(rows: DataFrame, kept: Kept) -> DataFrame:
        new = rows.select(key, time_col, F.col(amount).cast("double").alias("_amt"), tie)
        waiting = kept.last("waiting", new)
        totals = kept.last("totals", new.select(key, F.col("_amt").alias("_total")))
        watermark = waiting.agg((F.max(time_col) - F.expr(f"INTERVAL {delay}")).alias("w")).select(micros("w")).first()[0]
        passed = micros(time_col) < F.lit(watermark if watermark is not None else -2 ** 63)
        kept.keep("waiting", waiting.unionByName(new).where(~passed))
        ready = waiting.where(passed)
        kept.keep("totals", totals.unionByName(ready.select(key, F.col("_amt").alias("_total"))).groupBy(key).agg(F.sum("_total").alias("_total")))
        ran = running_totals(ready, key, [time_col, "_amt", tie], "_amt", out_col)
        return ran.join(totals, key, "left").select(tie, key, (F.coalesce("_total", F.lit(0.0)) + F.col(out_col)).alias(out_col))

    return StatefulStream(stream, step)


def hourly_counts(stream: DataFrame, key: str, time_col: str, more_than: int = 5, delay: str = "7 days",
                  out_col: str = "failed_count") -> DataFrame:
    """Tumbling clock-hour counts per key, appended once the watermark closes the hour; hours above the bar only."""
    counted = stream.withWatermark(time_col, delay).groupBy(key, F.window(time_col, "1 hour")).agg(
        F.count(F.lit(1)).alias(out_col))
    return counted.where(F.col(out_col) > more_than).select(key, F.col("window.start").alias("hour_start"), out_col)


def final_watermark(source: DataFrame, time_col: str, delay_micros: int):
    """The watermark a stream over all of ``source`` ends with: latest event time minus the delay."""
    return source.agg((F.max(micros(time_col)) - F.lit(delay_micros)).alias("wm"))


def close_hourly_counts(source: DataFrame, key: str, time_col: str, delay_micros: int, more_than: int = 5,
                        out_col: str = "failed_count") -> DataFrame:
    """Hours a finished stream may not have closed, counted in batch from the source.

    Covers every hour ending after (final watermark - delay). An hour the
    stream did close has all its rows in time, so its count here is the same
    and the union with the stream's output is deduplicated.
    """
    wm = final_watermark(source, time_col, delay_micros)
    hour = F.date_trunc("hour", time_col)
    open_rows = source.crossJoin(F.broadcast(wm)).where(
        micros(hour) + F.lit(3600 * 1_000_000) > F.col("wm") - F.lit(delay_micros))
    counted = open_rows.groupBy(key, hour.alias("hour_start")).agg(F.count(F.lit(1)).alias(out_col))
    return counted.where(F.col(out_col) > more_than)


def close_running_totals(source: DataFrame, emitted: DataFrame, key: str, time_col: str, amount: str, tie: str,
                         out_col: str = "running_amount") -> DataFrame:
    """Finish the rows a stopped stream still buffers, continuing each key from its last emitted total.

    Buffered rows are the source rows missing from the output; they all come
    after the key's emitted rows in (time, amount, tie) order, because rows
    are emitted in that order once the watermark passes them and later rows
    arrive at or after the watermark. Columns that the sink has added to the
    output, such as the number of the micro-batch, are null. The buffered rows
    are stored, since their running sum reads them several times.
    """
    pending = stored(source.select(tie, key, time_col, amount).join(emitted.select(tie), tie, "left_anti"))
    last = emitted.join(source.select(tie, time_col, amount), tie).groupBy(key).agg(
        F.max_by(out_col, F.struct(time_col, amount, tie)).alias("_base"))
    ran = running_totals(pending, key, [time_col, amount, tie], amount, out_col)
    added = [F.lit(None).cast(f.dataType).alias(f.name) for f in emitted.schema if f.name not in (tie, key, out_col)]
    return ran.join(last, key, "left").select(tie, key, (F.coalesce("_base", F.lit(0.0)) + F.col(out_col)).alias(out_col), *added)
