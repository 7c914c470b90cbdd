"""Removal of passages that repeat across documents, by hashed runs of consecutive sentences.

From every sentence, and up to every sentence, the shortest run of two or more
sentences with enough words is hashed. Runs found more than once are repeats; sentences inside a
repeat are removed unless it is the first place where the run is found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import staged, text_or_empty, whole

#: Words that a run of sentences needs.
FEWEST_WORDS = 25
#: A sentence starts after closing punctuation or a line break, or at a capitalised word, as where a passage was pasted in.
START = re.compile(r"(?<=[.!?])\s+|\n\s*|(?<=[^\s.!?])[ \t]+(?=[A-Z][a-z]+[ ,])")


def sentences(text: str) -> list[int]:
    """Offsets where sentences start; each reaches to the next one's start."""
    return [0, *[m.end() for m in START.finditer(text) if m.end() < len(text)]]


def runs(text: str, fewest: int = FEWEST_WORDS) -> list[tuple[bytes, int, int]]:
    """(128-bit hash, first sentence, end sentence) of the shortest runs of two or more sentences with ``fewest`` words, from and up to each sentence."""
    import xxhash

    starts = sentences(text)
    parts = [text[a:b].encode().split() for a, b in zip(starts, [*starts[1:], None], strict=True)]
    words = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
    ends = np.searchsorted(words, words[:-1] + fewest, "left")  # of the run from each sentence
    firsts = np.searchsorted(words, words[1:] - fewest, "right") - 1  # of the run up to each sentence
    n = len(parts)
    ends, firsts = np.maximum(ends, np.arange(n) + 2), np.minimum(firsts, np.arange(n) - 1)
    spans = {(a, b) for a, b in enumerate(ends.tolist()) if b <= n} | {(a, b) for b, a in enumerate(firsts.tolist(), 1) if a >= 0}
    joined = [b" ".join(p) for p in parts]
    return [(xxhash.xxh3_128_digest(b" ".join(filter(None, joined[a:b]))), a, b) for a, b in sorted(spans)]


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Later places of repeated runs: id, copy (a hash of the text) and ``spans`` of sentence numbers.

    The first place is the one with the smallest id, rows without an id last.
    Rows that repeat both id and text count as one document.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(k, *run) for k, text in enumerate(batch.column(2).to_pylist()) for run in runs(text)]
            if rows:
                of, *columns = zip(*rows, strict=True)
                of = pa.array(of)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(of), batch.column(1).take(of), pa.array(columns[0], pa.binary()),
                                                  pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int32())], ["id", "copy", "hash", "first", "end"])

    text = text_or_empty(text_col)
    kind = docs.schema[id_col].dataType.simpleString()
    places = staged(docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("copy"), text.alias("text")).mapInArrow(
        hashed, f"id {kind}, copy long, hash binary, first int, end int"), "runs")
    least = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "copy", "first")).alias("least")
    twice = staged(places.groupBy("hash").agg(least, F.count(F.lit(1)).alias("n")).where("n > 1").select("hash", "least"), "repeated")
    later = places.join(twice.hint("merge"), "hash").where(~F.struct("id", "copy", "first").eqNullSafe(F.struct("least.id", "least.copy", "least.first")))
    return later.groupBy("id", "copy").agg(F.collect_set(F.struct("first", "end")).alias("spans"))


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages taken out of the text, and ``removed_sentences`` beside the input's columns.

    All rows stay. Texts without a repeat stay as they are, null included. A
    text that consists of repeats becomes empty.
    """

    @F.pandas_udf("text string, removed int")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, spans, strict=True):
            if found is None or text is None:
                rows.append((text, 0))
                continue
            starts = [*sentences(text), len(text)]
            gone = np.zeros(len(starts), np.int32)
            for span in found:
                gone[span["first"]] += 1
                gone[span["end"]] -= 1
            gone = np.cumsum(gone)[:-1] > 0
            rows.append(("".join(text[a:b] for a, b, g in zip(starts, starts[1:], gone, strict=False) if not g), int(gone.sum())))
        return pd.DataFrame(rows, columns=["text", "removed"])

    gone = staged(repeated_runs(docs, id_col, text_col), "removals").select(F.col("id").alias("of"), F.col("copy").alias("of_copy"), "spans")
    # The removals grow with the documents, so they are never broadcast.
    rows = whole(docs, id=F.col(id_col), copy=F.xxhash64(text_or_empty(text_col))).join(
        gone.hint("merge"), F.col("id").eqNullSafe(F.col("of")) & (F.col("copy") == F.col("of_copy")), "left")
    rows = rows.select("doc", cut(F.col(f"doc.`{text_col}`"), "spans").alias("cut"))
    return rows.select(*[(F.col("cut.text") if c == text_col else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns],
                       F.col("cut.removed").alias("removed_sentences"))
