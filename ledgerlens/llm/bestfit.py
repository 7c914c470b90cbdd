"""Packing of documents into few fixed-length sequences by hierarchical best fit.

Pieces are dealt evenly to parts, and each part packs its own by best fit,
longest first. Nearly full sequences are done. The others are items of the next
round: parts are merged and their underfull sequences packed by best fit again,
as wholes, until one part holds all that is left or merging saves no more. A task
never holds more than about ``TOGETHER`` pieces, whatever the size of the corpus.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import staged

LENGTH, TOGETHER = 4096, 50_000
#: Share of a sequence that may stay empty without another round.
SPARE = 0.005


def best_fit(sizes: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each size: largest first, each into the fullest bin that still takes it."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    open_bins: dict[int, list[int]] = {}  # free places: bins
    free = made = 0  # bit r of free: some bin has r free places
    for k in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[k])
        if fitting := free >> size:
            left = size + (fitting & -fitting).bit_length() - 1
            at = open_bins[left].pop()
            if not open_bins[left]:
                free ^= 1 << left
        else:
            left, at, made = room, made, made + 1
        bins[k], offsets[k] = at, room - left
        if left > size:
            open_bins.setdefault(left - size, []).append(at)
            free |= 1 << left - size
    return bins, offsets


def _packed(items: DataFrame, length: int) -> DataFrame:
    """Pack the sequences of each ``part``: rows (piece, length, sequence, offset) with new places, and ``full``."""

    def pack(table: pa.Table) -> pa.Table:
        size, offset = table["length"].to_numpy(), table["offset"].to_numpy()
        names, of = np.unique(table["sequence"].to_numpy(), return_inverse=True)
        at, shift = best_fit(np.bincount(of, size).astype(np.int64), length)
        fill = np.bincount(at[of], size)
        # A sequence is named for the smallest name in it, so names stay unique in all parts and rounds.
        name = np.full(len(fill), np.iinfo(np.int64).max)
        np.minimum.at(name, at, names)
        return pa.table({"piece": table["piece"], "length": table["length"], "sequence": name[at[of]], "offset": offset + shift[of],
                         "part": table["part"], "full": (fill >= length * (1 - SPARE))[at[of]]})

    return items.groupBy("part").applyInArrow(pack, "piece long, length long, sequence long, offset long, part long, full boolean")


def assign_best_fit(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """``pieces`` (a column ``length`` of 1 to ``length`` tokens) with sequence_id and offset; other columns stay.

    Offsets leave no gap inside a sequence, and sequence ids are unique but not
    consecutive. Rows that are equal are packed one by one. An empty table gives
    an empty table.
    """
    rows = staged(pieces.select("*", F.monotonically_increasing_id().alias("_piece")), "pieces")
    items = rows.select(F.col("_piece").alias("piece"), F.col("length").cast("long").alias("length"), F.col("_piece").alias("sequence"),
                        F.lit(0).cast("long").alias("offset"))
    done = [items.where(F.col("length") >= length)]
    items = items.where(F.col("length") < length)
    n = sequences = items.count()
    while n:
        parts = -(-n // TOGETHER)
        # By a hash of the sequence, so that each part has the same mix of sizes.
        dealt = items.withColumn("part", F.pmod(F.xxhash64("sequence", F.lit(parts)), F.lit(parts)))
        packed = staged(_packed(dealt.repartition(parts, "part"), length), "packed")
        n, left, after = packed.agg(F.count_if(~F.col("full")), F.count_if(F.expr("not full and offset = 0")), F.count_if(F.col("offset") == 0)).first()
        last = parts == 1 or sequences - after < parts  # less than one sequence saved in each part
        done.append(packed if last else packed.where("full"))
        if last:
            break
        items, sequences = packed.where("not full").select("piece", "length", "sequence", "offset"), left
    placed = reduce(DataFrame.unionByName, [x.select(F.col("piece").alias("_piece"), F.col("sequence").alias("sequence_id"), "offset") for x in done])
    return rows.join(placed, "_piece").drop("_piece")
