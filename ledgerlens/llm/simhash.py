"""Near-duplicate documents by SimHash fingerprints within a maximum bit distance.

Pairs are found by the generalised pigeonhole principle. The 64 bits are cut
into parts, correlated bits together, and each part gets a threshold of its
own: if the thresholds plus one add up to the maximum distance plus one, two
fingerprints within that distance must agree on some part up to its threshold.
A dynamic program picks the thresholds with the fewest estimated candidates
from the counts of each part's values. Every candidate is then verified on all
64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.linkage import connected_components
from .common import staged, whole

BITS, PARTS, SEED = 64, 5, 42
#: Fingerprints that one task compares, at most; larger groups are cut into tiles that meet pairwise.
TOGETHER = 100_000


def fingerprint(text: str | None, words: int) -> int:
    """Signed 64-bit SimHash of the text's word shingles, repeats included; 0 if it has no word."""
    import xxhash

    tokens = (text or "").encode().lower().split()  # bytes: ASCII letters and white space only
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = list(accumulate(len(t) + 1 for t in tokens))
    spans = zip([0, *ends], ends[min(words, len(tokens)) - 1:], strict=False)
    ones, n = np.zeros(BITS, np.int64), 0
    while len(part := np.fromiter((xxhash.xxh64_intdigest(joined[a:b - 1], SEED) for a, b in islice(spans, 1 << 16)), "<u8")):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += len(part)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, text_col: str = "text", words: int = 4, name: str = "fingerprint") -> DataFrame:
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return docs.withColumn(name, simhash(F.col(text_col)))


def bit_groups(prints: DataFrame, parts: int) -> list[list[int]]:
    """The bit positions in ``parts`` groups of about equal size, strongly correlated bits together."""

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS + 1, BITS), np.int64)
        for batch in batches:
            bits = np.unpackbits(batch.column(0).to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            both[:BITS] += (bits.T @ bits).astype(np.int64)
            both[BITS, 0] += len(bits)
        yield pa.RecordBatch.from_arrays([pa.array(range(both.size)), pa.array(both.ravel())], ["cell", "n"])

    counts = np.zeros((BITS + 1) * BITS)
    for cell, n in prints.select("fp").mapInArrow(together, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        counts[cell] = n
    n, both = max(counts[BITS * BITS], 1), counts[:BITS * BITS].reshape(BITS, BITS)
    share = both.diagonal() / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    alike = np.abs(both / n - np.outer(share, share)) / np.outer(spread, spread)
    free, groups = set(range(BITS)), []
    for left in range(parts, 0, -1):
        group = [max(free, key=lambda b: (alike[b, list(free)].sum(), -b))]
        free.discard(group[0])
        while len(group) < -(-(len(free) + len(group)) // left):
            group.append(max(free, key=lambda b: (alike[b, group].sum(), -b)))
            free.discard(group[-1])
        groups.append(sorted(group))
    return groups


def part_values(groups: list[list[int]]) -> list[Column]:
    """For each group a column with the fingerprint's bits in it, as a small number."""
    def value(bits: list[int]) -> Column:
        out = F.lit(0).cast("long")
        for k, b in enumerate(bits):
            out = out.bitwiseOR(F.shiftleft(F.shiftrightunsigned("fp", b).bitwiseAND(F.lit(1)), k))
        return out
    return [value(bits) for bits in groups]


def thresholds(counts: list[np.ndarray], distance: int) -> list[int]:
    """One threshold per part (-1: unused), together covering ``distance``, with the fewest estimated candidates.

    ``counts[i][v]`` is how many fingerprints have value v in part i. The
    estimate adds the pairs that meet to the probes that are sent.
    """
    cost = np.full((len(counts), distance + 2), np.inf)
    for i, count in enumerate(counts):
        cost[i, 0], near, width = 0, count.astype(float), int(np.log2(len(count)))
        where, probes = np.arange(len(count)), 1
        shells = [count.astype(float), *[np.zeros(len(count)) for _ in range(distance)]]
        for b in range(width):  # shells[d]: fingerprints at d differing bits among those seen so far
            shells = [s + (shells[d - 1][where ^ (1 << b)] if d else 0) for d, s in enumerate(shells)]
        for t in range(min(distance, 2) + 1):
            near = sum(shells[:t + 1])
            probes = 1 + width * (t > 0) + width * (width - 1) // 2 * (t > 1)
            cost[i, t + 1] = (count * near).sum() / 2 + count.sum() * probes
    best = {0: (0.0, [])}
    for i in range(len(counts)):
        step: dict[int, tuple[float, list[int]]] = {}
        for done, (sum_, chosen) in best.items():
            for t in range(-1, distance + 1):
                to = min(distance + 1, done + t + 1)
                if np.isfinite(cost[i, t + 1]) and (to not in step or sum_ + cost[i, t + 1] < step[to][0]):
                    step[to] = (sum_ + cost[i, t + 1], [*chosen, t])
        best = step
    return best[distance + 1][1]


def spanning_links(prints: np.ndarray, distance: int) -> list[tuple[int, np.ndarray]]:
    """Links that connect all fingerprints joined by steps of at most ``distance`` bits: fewer links than fingerprints."""
    links, rest = [], prints
    while len(rest) > 1:
        waiting, rest = [rest[0]], rest[1:]
        while waiting and len(rest):
            at = waiting.pop()
            near = np.bitwise_count(rest ^ at) <= distance
            if near.any():
                links.append((at, rest[near]))
                waiting.extend(rest[near])
                rest = rest[~near]
    return links


def near_links(prints: DataFrame, distance: int, parts: int = PARTS) -> DataFrame:
    """Links (src, dst) between distinct fingerprints ``fp`` that connect all pairs within ``distance`` bits.

    Dense groups give a spanning tree, not all pairs. A part value shared by
    more than ``TOGETHER`` fingerprints is cut into tiles, and every two
    tiles meet in a task of their own, so nothing is left out and no task
    holds more than two tiles.
    """
    groups = bit_groups(prints, parts)
    values = part_values(groups)
    counts = [np.zeros(1 << len(g), np.int64) for g in groups]
    sizes = prints.select(F.posexplode(F.array(*values)).alias("part", "value")).groupBy("part", "value").agg(F.count(F.lit(1)).alias("n"))
    for part, value, n in sizes.collect():  # at most PARTS * 2 ** (BITS / PARTS) rows
        counts[part][value] = n
    chosen = thresholds(counts, distance)
    flips = [[0, *[sum(1 << b for b in bits) for t in range(1, limit + 1) for bits in combinations(range(len(g)), t)]] if limit >= 0 else []
             for g, limit in zip(groups, chosen, strict=True)]
    def reached(part: int, value: Column, flip: list[int]) -> Column:
        return F.transform(F.array(*map(F.lit, flip)), lambda x: F.struct(
            F.lit(part).alias("part"), value.bitwiseXOR(x.cast("long")).alias("value")))

    probes = F.flatten(F.array(*[reached(i, v, flip) for i, (v, flip) in enumerate(zip(values, flips, strict=True)) if flip]))
    rows = prints.select("fp", F.explode(probes).alias("at")).select("fp", "at.*")
    total = sum(int(c.sum()) * len(f) for c, f in zip(counts, flips, strict=True))
    large = [(i, v, int(n)) for i, (c, flip) in enumerate(zip(counts, flips, strict=True)) if flip
             for v, n in enumerate(sum(c[np.arange(len(c)) ^ f] for f in flip).tolist()) if n > TOGETHER]
    rows = rows.withColumns({"low": F.pmod(F.xxhash64("part", "value"), F.lit(total // TOGETHER * 4 + 16)), "high": F.lit(-1).cast("long")})
    if large:
        hot = F.broadcast(prints.sparkSession.createDataFrame(large, "part int, value long, n long"))
        tiles = F.ceil(F.col("n") / TOGETHER)
        own = F.pmod(F.xxhash64("fp"), tiles)
        met = F.when(F.col("n").isNull(), F.array(F.struct("low", "high"))).otherwise(
            F.transform(F.sequence(F.lit(0).cast("long"), tiles - 1), lambda k: F.struct(F.least(k, own).alias("low"), F.greatest(k, own).alias("high"))))
        rows = rows.join(hot, ["part", "value"], "left").select("fp", "part", "value", F.explode(met).alias("tile")).select("fp", "part", "value", "tile.*")
        # A large value's tiles must not meet the small values dealt to the same number.
        rows = rows.withColumn("alone", F.when(F.col("high") >= 0, F.struct("part", "value")))
    else:
        rows = rows.withColumn("alone", F.lit(0))

    def verify(table: pa.Table) -> pa.Table:
        key = table["part"].to_numpy().astype(np.int64) << 48 | table["value"].to_numpy()
        order = np.argsort(key, kind="stable")
        prints_, key = table["fp"].to_numpy()[order].view(np.uint64), key[order]  # bits of signed numbers are not counted as such
        found = [x for part in np.split(prints_, np.flatnonzero(np.diff(key)) + 1) if len(part) > 1 for x in spanning_links(part, distance)]
        src = np.concatenate([np.full(len(b), a) for a, b in found]) if found else prints_[:0]
        dst = np.concatenate([b for _, b in found]) if found else prints_[:0]
        return pa.table({"src": src.view(np.int64), "dst": dst.view(np.int64)})

    return rows.groupBy("alone", "low", "high").applyInArrow(verify, "src long, dst long")


def _grouped(docs: DataFrame, id_col: str, text_col: str, words: int, distance: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rows (id, fp, copy), the group ``label`` of each fp, and each group's ``first`` row: smallest id, rows without an id last."""
    rows = staged(with_fingerprints(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text", words, "fp").select(
        "id", "fp", F.xxhash64("text").alias("copy")), "fingerprints")
    first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "copy")).alias("first")
    prints = staged(rows.groupBy("fp").agg(first), "distinct-fingerprints")
    links = staged(near_links(prints, distance).distinct(), "links")
    labels = connected_components(links).withColumnsRenamed({"node": "fp"})
    named = staged(prints.join(labels, "fp", "left").select("fp", "first", F.coalesce("label", "fp").alias("label")), "labels")
    return rows, named.select("fp", "label"), staged(named.groupBy("label").agg(F.min("first").alias("first")), "components")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, distance: int = 4) -> DataFrame:
    """One row per document: id, fingerprint (16 hex digits), component_id and ``copy``, a hash of the text.

    Documents are linked if their fingerprints differ in at most ``distance``
    bits; component_id is the smallest id that links reach. Null, empty and
    blank texts share the fingerprint zero. Rows that repeat an id are
    separate members of their components.
    """
    rows, labels, groups = _grouped(docs, id_col, text_col, words, distance)
    found = staged(labels.join(groups, "label").select("fp", F.col("first.id").alias("component_id")), "found")
    return rows.join(found, "fp").select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "copy")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id; all columns stay.

    Among rows that share this id, the one with the smallest text hash stays.
    Unlike documents are separate groups, also where they repeat an id or have none.
    """
    _, _, groups = _grouped(docs, id_col, text_col, words, distance)
    kept = groups.select(F.col("first.id").alias("kept_id"), F.col("first.copy").alias("kept_copy"))
    rows = whole(docs, id=F.col(id_col), copy=F.xxhash64(text_col)).join(
        kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("copy") == F.col("kept_copy")), "left_semi")
    return rows.withColumn("place", F.row_number().over(Window.partitionBy("id", "copy").orderBy("id"))).where("place = 1").select("doc.*")
