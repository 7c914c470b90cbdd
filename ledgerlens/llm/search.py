"""Ranked lexical search: exact whole-number term weights, multiplied as dense blocks.

The queries are cut into tiles of items whose distinct terms form a compact
vocabulary. Documents are reduced once to the counts of these terms. Each task
then spreads a block of documents over a tile's vocabulary as a dense matrix of
term impacts and multiplies it with the tile's weights. The products are whole
numbers below 2 ** 53, so double precision adds them exactly. Only the best
documents of each item leave a task, ties decided by id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import staged

#: Items of a tile; terms and documents of a dense block. A weight is below 44,400 and an impact below 10 ** 6, so the
#: sum over a block's terms stays below 2 ** 53.
ITEMS, TERMS, DOCUMENTS = 64, 4096, 1024
#: Characters of the items that share one pass over the documents, on average; more items take more passes.
PASS_CHARS = 1 << 20
#: Groups of an item's candidates that are cut down before they meet.
GROUPS = 256
#: Bytes that belong to terms keep their value, capital letters A-Z get small, all others become spaces.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(LETTERS).split()


def weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of all ``documents`` with terms have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _term_counts(docs: DataFrame, place: dict[bytes, int]) -> DataFrame:
    """Rows (id, n, terms, counts): number of all terms, and the known ones with how often they occur."""
    shared = docs.sparkSession.sparkContext.broadcast(place)  # the terms of one pass

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column(1):
                words = terms_of(text.as_py())
                found = np.fromiter((k for w in words if (k := known.get(w)) is not None), np.int32)
                distinct, times = np.unique(found, return_counts=True)
                sizes.append(len(words))
                terms.append(distinct)
                counts.append(times)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                                              pa.array(counts, pa.list_(pa.int64()))], ["id", "n", "terms", "counts"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(count, f"id {kind}, n long, terms array<int>, counts array<long>")


def _tiles(items: list[np.ndarray], weights: np.ndarray) -> list[tuple[int, list[tuple[np.ndarray, np.ndarray]]]]:
    """(first item, blocks of at most ``TERMS`` terms with the weight of each for each item of the tile)."""
    tiles = []
    for first in range(0, len(items), ITEMS):
        own = items[first:first + ITEMS]
        terms = np.unique(np.concatenate(own))
        if not len(terms):
            continue
        matrix = np.zeros((len(terms), len(own)))
        for k, x in enumerate(own):
            matrix[np.searchsorted(terms, x), k] = weights[x]
        tiles.append((first, [(terms[a:a + TERMS], matrix[a:a + TERMS]) for a in range(0, len(terms), TERMS)]))
    return tiles


def _best(found: pa.Table, most: int) -> pa.Table:
    """The first ``most`` rows of each item by falling score, then id, null last."""
    found = found.sort_by([("item", "ascending"), ("score", "descending"), ("id", "ascending")])
    item = found["item"].to_numpy()
    return found.filter(pa.array(np.arange(len(item)) - np.searchsorted(item, item) < most))


def _scored(counted: DataFrame, tiles: list, vocabulary: int, documents: int, length: int, most: int) -> DataFrame:
    """Rows (item, score, id): each task's best documents of every item."""
    shared = counted.sparkSession.sparkContext.broadcast(tiles)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, column = None, np.full(vocabulary, -1)
        for batch in batches:
            for at in range(0, len(batch), DOCUMENTS):
                part = batch.slice(at, DOCUMENTS)
                terms, counts = part.column(2).flatten().to_numpy(), part.column(3).flatten().to_numpy()
                row = np.repeat(np.arange(len(part)), np.diff(part.column(2).offsets.to_numpy()))
                long = 10 + 90 * part.column(1).to_numpy() * documents // length
                impact = 1_000_000_000 * counts // (1000 * counts + 8 * long[row])
                for first, blocks in shared.value:
                    total = np.zeros((len(part), blocks[0][1].shape[1]), np.int64)
                    for own, weights in blocks:
                        column[own] = np.arange(len(own))
                        to = column[terms]
                        column[own] = -1
                        dense = np.zeros((len(part), len(own)))
                        dense[row[to >= 0], to[to >= 0]] = impact[to >= 0]
                        total += (dense @ weights).astype(np.int64)
                    # Documents that tie with the last place of an item stay until ids decide.
                    limit = np.partition(total, len(part) - most, axis=0)[len(part) - most] if len(part) > most else 1
                    doc, item = np.nonzero(total >= np.maximum(limit, 1))
                    found = pa.table({"item": item + first, "score": total[doc, item], "id": part.column(0).take(pa.array(doc))})
                    best = found if best is None else pa.concat_tables([best, found])
                best = _best(best, most)
        if best is not None:
            yield from best.combine_chunks().to_batches()

    kind = counted.schema["id"].dataType.simpleString()
    return counted.where("size(terms) > 0").mapInArrow(score, f"item long, score long, id {kind}")


def _one_pass(docs: DataFrame, texts: list[str], most: int) -> DataFrame | None:
    """Rows (item, score, id) for the items with these texts; None if no document has a term."""
    words = [sorted({*terms_of(t)}) for t in texts]
    place = {w: k for k, w in enumerate(sorted({*chain.from_iterable(words)}))}
    counted = staged(_term_counts(docs, place), "term-counts")
    documents, length = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    if not place or not length:
        return None
    holding = np.zeros(len(place), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1))).collect():  # the items' terms only
        holding[term] = n
    weights = np.array([weight(documents, n) for n in holding.tolist()], float)
    tiles = _tiles([np.array([place[w] for w in x], np.int64) for x in words], weights)
    return _scored(counted, tiles, len(place), documents, length, most)


def search(docs: DataFrame, items: DataFrame, most: int = 10, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``most`` best documents of each item: item, rank (from 1), id and score.

    All documents are ranked by the terms they share with the item; equal scores
    go by id, null ids last. Documents without a shared term, items without a
    term and null texts are in no result. Rows that repeat an id or an item are
    ranked one by one. The items are queries: they are read in bounded groups, and
    each group takes one pass over all documents.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    queries = staged(items.select(F.monotonically_increasing_id().alias("row"), F.col(item_col).alias("name"), F.col(item_text_col).alias("text")), "items")
    passes = -(-(queries.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARS)
    found = rows.select(F.lit(0).cast("long").alias("row"), F.lit(0).cast("long").alias("score"), "id").where("false")
    for k in range(passes):
        group = queries.where(F.pmod(F.xxhash64("row"), F.lit(passes)) == k).select("row", "text").collect()
        if group and (scored := _one_pass(rows, [r["text"] for r in group], most)) is not None:
            numbers = docs.sparkSession.createDataFrame([(n, r["row"]) for n, r in enumerate(group)], "item long, row long")
            found = found.unionByName(scored.join(F.broadcast(numbers), "item").select("row", "score", "id"))
    order = F.desc("score"), F.col("id").asc_nulls_last()
    for keys in ["row", "group"], ["row"]:
        ranked = found.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(GROUPS))) if "group" in keys else found
        found = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= most)
    return found.join(queries, "row").select(F.col("name").alias(item_col), "rank", F.col("id").alias(id_col), "score")
