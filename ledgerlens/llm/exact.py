"""Exact deduplication that takes frequent texts out before the shuffle.

Texts are compared by the SHA-256 digest of their normalised form. A
Misra-Gries style frequent-items sketch names the digests that may be copied
very often; one counting pass verifies them and finds each one's winner. That
list has at most ``FREQUENT`` rows, so it is broadcast and the copies are
resolved where they are read. Only the remaining digests are shuffled, and none
of them can dominate a partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import SPACE, staged, text_or_empty, whole

#: Digests resolved by broadcast, at most, and counters kept by the sketch: any digest with more than about
#: 1 / 750 of all rows is among them.
FREQUENT, COUNTERS = 100, 1000


def text_digest(text: str = "text") -> Column:
    """SHA-256 (lowercase hex) of the text with each white-space run replaced by one space; null counts as empty."""
    return F.sha2(F.regexp_replace(text_or_empty(text), SPACE, " "), 256)


def _winner() -> Column:
    """The first row of a group: smallest id, rows without an id last, then stored order."""
    return F.min(F.struct(F.col("id").isNull().alias("none"), "id", "row"))


def frequent_winners(rows: DataFrame) -> DataFrame:
    """digest, winner and size of the digests that the sketch names, with exact counts (at most ``FREQUENT`` rows)."""
    named = rows.agg(F.expr(f"approx_top_k(digest, {FREQUENT}, {COUNTERS})").alias("top")).select(
        F.explode("top").alias("top")).select("top.item")
    hits = rows.join(F.broadcast(named), F.col("digest") == F.col("item"), "left_semi")
    return hits.groupBy("digest").agg(_winner().alias("winner"), F.count(F.lit(1)).alias("size"))


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return staged(docs.select(F.col(id_col).alias("id"), text_digest(text_col).alias("digest"),
                              F.monotonically_increasing_id().alias("row")), "digests")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the smallest id is kept; of rows that repeat
    both id and text, one. Rows without an id lose to rows with one. Null and
    blank-free empty texts form one group. An empty table gives an empty table.
    """
    rows = _rows(docs, id_col, text_col)
    frequent = staged(frequent_winners(rows), "frequent")
    known = rows.join(F.broadcast(frequent), "digest")
    same = Window.partitionBy("digest")
    rest = rows.join(F.broadcast(frequent), "digest", "left_anti").select(
        "digest", "id", "row", _winner().over(same).alias("winner"), F.count(F.lit(1)).over(same).alias("size"))
    return known.unionByName(rest).select(
        F.col("id").alias(id_col), F.col("winner.id").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("row") == F.col("winner.row")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, chosen as in ``exact_copies``; all columns stay.

    Copies of frequent texts are dropped where they are read; a group limit
    drops further copies before the shuffle.
    """
    frequent = staged(frequent_winners(_rows(docs, id_col, text_col)), "frequent").select(
        F.col("digest").alias("known"), F.col("winner.id").alias("first"))
    tagged = whole(docs, id=F.col(id_col), digest=text_digest(text_col))
    first = Window.partitionBy("digest").orderBy(F.col("id").asc_nulls_last())
    return (tagged.join(F.broadcast(frequent), F.col("digest") == F.col("known"), "left")
            .where(F.col("known").isNull() | F.col("id").eqNullSafe(F.col("first")))
            .withColumn("place", F.row_number().over(first)).where("place = 1").select("doc.*"))
