"""Interleaving of text sources to target weights by proportionate-fair (Pfair) scheduling.

Each source's documents are laid end to end and cut into blocks of equal size.
A source with e of E parts may place its j-th block (from 0) between slot
floor(j E / e) and slot ceil((j + 1) E / e); taking the released block with
the earliest deadline in each slot keeps every source less than one block away
from its target at all times. The order repeats every E slots, so it is worked
out once for one cycle, and each document finds its slot by arithmetic. When a
source runs out, a new cycle starts with the parts of those that remain. Every
document is placed exactly once.
"""

from __future__ import annotations

from bisect import bisect_left
from heapq import heappop, heappush
from math import gcd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import staged, whole

#: Characters per block; hash buckets whose lengths are summed before documents are placed.
BLOCK_CHARS, BUCKETS = 1 << 16, 4096


def cycle(parts: dict[int, int]) -> dict[int, list[int]]:
    """Slots of each source's blocks within one cycle, by earliest deadline among released blocks."""
    total, slots = sum(parts.values()), {k: [] for k in parts}
    waiting, ready = [(0, k) for k in sorted(parts)], []  # next blocks by release and, once released, by deadline
    for t in range(total):
        while waiting and waiting[0][0] <= t:
            k = heappop(waiting)[1]
            heappush(ready, (-(-(len(slots[k]) + 1) * total // parts[k]), k))
        k = heappop(ready)[1]
        slots[k].append(t)
        if len(slots[k]) < parts[k]:
            heappush(waiting, (len(slots[k]) * total // parts[k], k))
    return slots


def schedule(parts: dict[int, int], blocks: dict[int, int]) -> list[tuple[int, int, int, int, int, list[int]]]:
    """Rows (source, first block, end block, first slot, cycle length, slots in a cycle) that place every block."""
    left, done, start, rows = {k: n for k, n in blocks.items() if n}, dict.fromkeys(blocks, 0), 0, []
    while left:
        share = gcd(*(parts[k] for k in left))
        now = {k: parts[k] // share for k in left}
        total, slots = sum(now.values()), cycle(now)
        end = 1 + min((n - 1) // now[k] * total + slots[k][(n - 1) % now[k]] for k, n in left.items())  # a source runs out
        for k in now:
            used = end // total * now[k] + bisect_left(slots[k], end % total)
            if used:
                rows.append((k, done[k], done[k] + used, start, total, slots[k]))
            done[k] += used
            left[k] -= used
        left, start = {k: n for k, n in left.items() if n}, start + end
    return rows


def tempered_parts(docs: DataFrame, source_col: str = "source", size_col: str = "size", exponent: float = 0.5,
                   total: int = 1000, most: int = 1024) -> tuple[dict[str | None, int], int]:
    """Target parts per source in proportion to a power of its size, and those of all other sources together.

    An exponent below 1 raises small sources. Null is a source like any other. The
    ``most`` largest sources get parts of their own, at least one each; the others
    get the sum of their weights, which ``placed`` divides among them.
    """
    size = F.greatest(F.coalesce(F.sum(size_col), F.lit(0)).cast("double"), F.lit(1.0))
    weights = staged(docs.groupBy(F.col(source_col).alias("source")).agg(F.pow(size, F.lit(exponent)).alias("weight")), "source-weights")
    largest = {r[0]: r[1] for r in weights.orderBy(F.desc("weight"), "source").limit(most).collect()}
    total = max(total, 4 * len(largest))  # fine enough for many small sources
    everything, n = weights.agg(F.sum("weight"), F.count(F.lit(1))).first()
    others = everything - sum(largest.values()) if n > most else 0.0
    return {k: max(1, round(total * w / everything)) for k, w in largest.items()}, max(1, round(total * others / (everything or 1)))


def _by_deadline(rows: DataFrame, exponent: float) -> DataFrame:
    """``rows`` of many sources with ``_due``, whose order gives each source its tempered share, and buckets in that order.

    A document is due when its source, served at a rate of its weight, has
    come to the document's end.
    """
    own = Window.partitionBy("source")
    earlier = own.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("source", "_bucket").agg(F.sum("_size").alias("_sum")).select(
        F.col("source").alias("_of"), F.col("_bucket").alias("_in"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"), F.sum("_sum").over(own).alias("_all"))
    upto = Window.partitionBy("source", "_bucket").orderBy("_hash", "id", "_size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    due = rows.withColumn("_end", F.sum("_size").over(upto)).join(sums, F.col("source").eqNullSafe(F.col("_of")) & (F.col("_bucket") == F.col("_in"))).withColumn(
        "_due", (F.col("_before") + F.col("_end")) / F.pow(F.col("_all").cast("double"), F.lit(exponent)))
    # Buckets grow by the same factor, so none holds more than about a hundredth of the rows' size.
    return due.withColumn("_bucket", F.floor(F.log2(1 + F.col("_due")) * (BUCKETS // 64)).cast("int")).drop("_of", "_in", "_before", "_all", "_end")


def placed(rows: DataFrame, parts: dict[str | None, int], others: int = 10, block: int = BLOCK_CHARS, exponent: float = 0.5) -> DataFrame:
    """``rows`` (id, source, size and any more columns) with ``slot`` and ``start``; the mix is in their order.

    Sources without parts share ``others`` parts, each in proportion to the power
    ``exponent`` of its size. Within a source the order is by a hash of the id, so
    it is random but repeatable. A source that holds most rows is spread over
    ``BUCKETS`` groups, and only their sizes are summed in sequence. A null size
    counts as zero.
    """
    spark, names = rows.sparkSession, list(parts)
    kind = rows.schema["source"].dataType
    number = F.coalesce(F.array_position(F.array(*[F.lit(n).cast(kind) for n in names]), F.col("source")), F.lit(0)).cast("int") if names else F.lit(0)
    if None in parts:
        number = F.when(F.col("source").isNull(), names.index(None) + 1).otherwise(number)
    keyed = rows.withColumns({"_source": number, "_hash": F.xxhash64("id"), "_size": F.coalesce(F.col("size"), F.lit(0)) + 1}).withColumn(
        "_bucket", F.pmod("_hash", F.lit(BUCKETS)).cast("int"))
    pool = keyed.where("_source = 0")
    keyed = keyed.withColumn("_due", F.lit(0.0))
    if not pool.select("_source").isEmpty():
        keyed = keyed.where("_source > 0").unionByName(_by_deadline(pool, exponent))
    sums = keyed.groupBy("_source", "_bucket").agg(F.sum("_size").alias("_sum"))
    earlier = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
    totals = sums.groupBy("_source").agg(F.sum("_sum").alias("n")).collect()  # one row per source with parts, and one
    plan = schedule({0: others} | {k: parts[n] for k, n in enumerate(names, 1)}, {r[0]: -(-r[1] // block) for r in totals})
    plan = spark.createDataFrame(plan, "_source int, _low long, _high long, _base long, _cycle long, _slots array<int>")
    inside = Window.partitionBy("_source", "_bucket").orderBy("_due", "_hash", "id").rowsBetween(Window.unboundedPreceding, -1)
    # Both small sides are bounded: sources by buckets, and sources by the times that one runs out.
    out = keyed.withColumn("start", F.coalesce(F.sum("_size").over(inside), F.lit(0))).join(
        F.broadcast(sums.drop("_sum")), ["_source", "_bucket"]).withColumn("start", F.col("start") + F.col("_before")).withColumn(
        "_block", F.floor(F.col("start") / block))
    out = out.join(F.broadcast(plan), ["_source"]).where("_low <= _block and _block < _high")
    nth, each = F.col("_block") - F.col("_low"), F.size("_slots")
    slot = F.col("_base") + F.floor(nth / each) * F.col("_cycle") + F.get("_slots", (nth % each).cast("int"))
    return out.select(*rows.columns, slot.cast("long").alias("slot"), "start")


def mixed(docs: DataFrame, parts: dict[str | None, int], others: int = 10, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """All of ``docs`` in mixed order: written files, and rows within them, follow the schedule; columns stay as they are."""
    rows = whole(docs, id=F.col(id_col), source=F.col(source_col), size=F.length(text_col))
    return placed(rows, parts, others).repartitionByRange("slot", "start").sortWithinPartitions("slot", "start").select("doc.*")
