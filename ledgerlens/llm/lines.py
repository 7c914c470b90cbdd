"""Removal of passages of two or more lines that repeat across documents.

Every two neighbouring lines are hashed as a pair. Lines of a pair that is found
more than once are removed everywhere but at the pair's first place, so a repeated
passage goes as a whole, whatever surrounds it. Blank lines don't separate
neighbours, and go with the line before them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import let, staged, text_or_empty, whole

#: A line feed before a line that holds a word.
BREAK = r"\n(?=[\x20\x09\x0B-\x0D]*[^\x20\x09-\x0D])"


def lines_of(text: Column) -> Column:
    """The text's lines, each with the blank lines after it; joined by line feeds they give the text back."""
    return F.split(F.coalesce(text, F.lit("")), BREAK)


def _bare(line: Column) -> Column:
    return F.rtrim(line, F.lit(" \t\n\x0b\x0c\r"))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Lines in later places of repeated pairs: id, copy (a hash of the text) and ``places``, the line numbers from 0.

    The first place is the one with the smallest id, rows without an id last.
    The first of all places of a line is never among them. Rows that repeat
    both id and text count as one document.
    """
    hashes = F.transform(lines_of(F.col(text_col)), lambda x: let(_bare(x), lambda line: F.when(line != "", F.xxhash64(line))))
    pairs = let(hashes, lambda h: F.zip_with(F.slice(h, 1, F.size(h) - 1), F.slice(h, 2, F.size(h) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b"))))
    places = staged(docs.select(F.col(id_col).alias("id"), F.xxhash64(text_or_empty(text_col)).alias("copy"), F.posexplode(pairs).alias("at", "pair")).select(
        "id", "copy", "at", "pair.*").where("a is not null"), "pairs")
    first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "copy", "at")).alias("first")
    twice = staged(places.groupBy("a", "b").agg(first, F.count(F.lit(1)).alias("n")).where("n > 1").select("a", "b", "first"), "repeated")
    # Byte comparison: all lines with one hash must be the same text. Copies merge before the shuffle, so a common line stays small.
    texts = docs.select(F.explode(lines_of(F.col(text_col))).alias("line")).select(_bare(F.col("line")).alias("line")).select(F.xxhash64("line").alias("hash"), "line").distinct()
    differing = staged(texts.groupBy("hash").count().where("count > 1").select("hash"), "differing")
    later = places.join(twice.hint("merge"), ["a", "b"]).where(~F.struct("id", "copy", "at").eqNullSafe(F.struct("first.id", "first.copy", "first.at")))
    for side in "a", "b":
        later = later.join(differing.withColumnRenamed("hash", side), side, "left_anti")
    return later.select("id", "copy", F.explode(F.array("at", F.col("at") + 1)).alias("at")).groupBy("id", "copy").agg(F.collect_set("at").alias("places"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages of lines taken out of the text; all rows and columns stay.

    Texts without a repeat stay as they are, null included. A text that consists
    of repeats becomes empty.
    """
    gone = staged(repeated_lines(docs, id_col, text_col), "removals").select(F.col("id").alias("of"), F.col("copy").alias("of_copy"), "places")
    # The removals grow with the documents, so they are never broadcast.
    rows = whole(docs, id=F.col(id_col), copy=F.xxhash64(text_or_empty(text_col))).join(
        gone.hint("merge"), F.col("id").eqNullSafe(F.col("of")) & (F.col("copy") == F.col("of_copy")), "left")
    text = F.col(f"doc.`{text_col}`")
    left = let(lines_of(text), lambda x: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(x) - 1), F.col("places")), lambda k: F.get(x, k)), "\n"))
    return rows.select(*[(F.when(F.col("places").isNull(), text).otherwise(left) if c == text_col else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])
