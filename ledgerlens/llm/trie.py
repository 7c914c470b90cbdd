"""Prefix trie of conversations: which first turns are shared, by how many, and what storing them once saves.

Turns are numbered by a dictionary, and equal conversations become one sequence
of numbers. The sequences are sorted into range shards. Each shard builds a
ternary search tree, inserting medians first to keep it balanced, and walks it in
order while it sums members, leaves and savings from the leaves up. Only nodes on
a shard's first and last path can go on in another shard: they are merged in
rounds of neighbouring shards until the root is complete.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import staged

#: Turns of a shard; shards that are merged in one task; ids that are joined into one text before they are hashed.
SHARD, MERGED, CHUNK = 200_000, 64, 50_000
ROOT = -1
FIELDS = {"level": "int", "part": "long", "place": "int", "open": "boolean", "depth": "int", "code": "long", "size": "long", "members": "long",
          "children": "long", "leaves": "long", "saved": "long", "key": "binary", "above": "binary"}


@dataclass(slots=True)
class Node:
    """A node with what its closed children add up to; ``below`` lists their rows until this node's own id is known."""

    depth: int
    code: int
    size: int
    members: int = 0
    least: object = None
    ends: object = None
    children: int = 0
    leaves: int = 0
    saved: int = 0
    key: bytes | None = None
    parent: object = None
    above: bytes | None = None
    first: bool = False
    below: list[Node] = field(default_factory=list)

    def add(self, other: Node) -> None:
        self.members += other.members
        self.least = other.least if self.least is None else self.least if other.least is None else min(self.least, other.least)
        self.leaves += other.leaves
        self.saved += other.saved


class TernaryTree:
    """Search tree over sequences of numbers; each node leads to lower, equal and higher numbers."""

    def __init__(self, sequences: list[list[int]]):
        """Insert sorted distinct sequences, the middle one of each range first."""
        self.code, self.low, self.next, self.high, self.row = [ROOT], [0], [0], [0], [-1]
        ranges = [(0, len(sequences))]
        while ranges:
            a, b = ranges.pop()
            if a < b:
                middle = (a + b) // 2
                self._insert(sequences[middle], middle)
                ranges += [(a, middle), (middle + 1, b)]

    def _insert(self, sequence: list[int], row: int) -> None:
        at = 0
        for code in sequence:
            link, below = self.next, at
            while (at := link[below]) and code != self.code[at]:
                link, below = (self.low if code < self.code[at] else self.high), at
            if not at:
                at = link[below] = len(self.code)
                self.code.append(code)
                for x, empty in (self.low, 0), (self.next, 0), (self.high, 0), (self.row, -1):
                    x.append(empty)
        self.row[at] = row

    def walk(self) -> Iterator[tuple[int, int, int]]:
        """(depth, number, row of the sequence that ends there or -1) of each node, parents first, in order."""
        waiting = [(0, 0, True)]
        while waiting:
            at, depth, enter = waiting.pop()
            if not enter:
                yield depth, self.code[at], self.row[at]
                continue
            for link, deeper in (self.high, 0), (self.next, 1):
                if link[at]:
                    waiting.append((link[at], depth + deeper, True))
            waiting.append((at, depth, False))
            if self.low[at]:
                waiting.append((self.low[at], depth, True))


def fold(nodes: Iterator[Node], last: bool) -> tuple[list[Node], list[Node]]:
    """Sum nodes up to their parents: (closed nodes, open ones in order).

    ``nodes`` come parents first and in order; a node may come again with what
    another shard adds to it. Unless this is the ``last`` merge, nodes on the
    first and last path stay open. A closed node below an open one names it by ``above``.
    """
    path, closed, first, leading = [], [], [], not last

    def close(node: Node) -> None:
        node.leaves += not node.children
        node.saved += (node.members - 1) * node.size
        for row in node.below:
            row.parent = node.least
        node.below = []
        closed.append(node)
        if path:
            path[-1].add(node)
            path[-1].children += 1
            path[-1].below.append(node)

    def leave(depth: int) -> None:
        while len(path) > depth:
            if not (node := path.pop()).first:
                close(node)

    for node in nodes:
        if node.depth < len(path) and path[node.depth].code == node.code:
            same = path[node.depth]
            same.add(node)
            same.children += node.children
            same.ends = same.ends if node.ends is None else node.ends
            continue
        leading = leading and node.depth == len(path)
        leave(node.depth)
        node.first = leading
        path.append(node)
        if leading:
            first.append(node)
    if last:
        leave(0)
        return closed, []
    still_open, keys = [*first, *(x for x in path if not x.first)], []
    for node in still_open:
        del keys[node.depth:]
        node.key = node.key or hashlib.blake2b((keys[-1] if keys else b"") + node.code.to_bytes(8, "little", signed=True), digest_size=16).digest()
        keys.append(node.key)
        for row in node.below:
            row.above = node.key
    return closed, still_open


def _rows(closed: list[Node], still_open: list[Node], level: int, part: int, schema: pa.Schema) -> pa.Table:
    nodes = [*still_open, *closed]
    columns = {"level": [level] * len(nodes), "part": [part] * len(nodes), "place": range(len(nodes)), "open": [k < len(still_open) for k in range(len(nodes))]}
    return pa.table([pa.array(columns[f.name] if f.name in columns else [getattr(x, f.name) for x in nodes], f.type) for f in schema], schema=schema)


def _sequences(turns: DataFrame, conversations: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """One row per conversation: id, ``same`` (a digest of its turns), codes and sizes of its turns in order."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    rows = staged(turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.struct(F.col(turn_col).isNotNull(), F.col(turn_col)).alias("turn"),
        F.unhex(F.sha2(F.concat(F.sha2(role, 256), text), 256)).alias("digest"), F.octet_length(text).cast("long").alias("size")), "turns")
    codes = staged(rows.select("digest").distinct().select("digest", F.monotonically_increasing_id().alias("code")), "dictionary")
    coded = rows.join(codes.hint("merge"), "digest").select("id", F.struct("turn", F.xxhash64("digest").alias("tie"), "code", "size").alias("turn"))
    alone = conversations.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.lit(None).cast(coded.schema["turn"].dataType).alias("turn"))
    whole = coded.unionByName(alone).groupBy("id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return staged(whole.select("id", F.col("turns.code").alias("codes"), F.col("turns.size").alias("sizes")).withColumn(
        "same", F.unhex(F.sha2(F.array_join(F.transform("codes", lambda c: c.cast("string")), ","), 256))), "sequences")


def _tree_rows(sequences: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(closed, open) rows of all shards and merges, as ``Node`` with the place where each was worked out.

    A node is closed once and may have been open in several places before.
    """
    kind = sequences.schema["id"].dataType.simpleString()
    types = FIELDS | {"least": kind, "ends": kind, "parent": kind}
    names = {"int": pa.int32(), "long": pa.int64(), "bigint": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary(), "string": pa.string()}
    ddl, schema = ", ".join(f"{c} {t}" for c, t in types.items()), pa.schema([(c, names[t]) for c, t in types.items()])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (rows := [r for batch in batches for r in batch.to_pylist()]):
            return
        size = {c: n for r in rows for c, n in zip(r["codes"], r["sizes"], strict=True)}
        nodes = (Node(depth, code, size.get(code, 0), *(() if row < 0 else (rows[row]["members"], rows[row]["least"], rows[row]["least"])))
                 for depth, code, row in TernaryTree([r["codes"] for r in rows]).walk())
        yield from _rows(*fold(nodes, False), 0, rows[0]["shard"], schema).to_batches()

    def merge(level: int, last: bool):
        columns = ["depth", "code", "size", "members", "least", "ends", "children", "leaves", "saved", "key"]

        def merged(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
            rows = table.sort_by([("part", "ascending"), ("place", "ascending")]).select(columns).to_pylist()
            return _rows(*fold((Node(**r) for r in rows), last), level, key[0].as_py(), schema)
        return merged

    distinct = staged(sequences.groupBy("same").agg(
        F.any_value("codes").alias("codes"), F.any_value("sizes").alias("sizes"), F.count(F.lit(1)).alias("members"), F.min("id").alias("least")), "distinct")
    shards = 1 + (distinct.agg(F.sum(F.size("codes"))).first()[0] or 0) // SHARD
    sorted_ = distinct.repartitionByRange(shards, "codes").sortWithinPartitions("codes").select("*", F.spark_partition_id().alias("shard"))
    done, last = [staged(sorted_.mapInArrow(build, ddl), "shards")], False
    while not last:
        last = (done[-1].agg(F.max("part")).first()[0] or 0) < MERGED
        groups = done[-1].where("open").groupBy(F.floor(F.col("part") / MERGED).alias("group"))
        done.append(staged(groups.applyInArrow(merge(len(done), last), ddl), "merged"))
    rows = reduce(DataFrame.unionByName, done)
    return rows.where("not open"), rows.where("open")


def _ids_digests(sequences: DataFrame) -> DataFrame:
    """(ends, ends_sha256) of each group of equal conversations: its smallest id, and a digest of all ids in order.

    The ids are sorted and joined in many tasks, also those of one large group.
    Only the texts they make are hashed in sequence, one at a time.
    """
    kind = sequences.schema["id"].dataType.simpleString()

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def text() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([same], pa.binary()), pa.array(ids[:1], batch.schema.field(1).type),
                                               pa.array([",".join(map(str, ids))])], ["same", "least", "text"])
        same, ids = None, []
        for batch in batches:
            for now, id_ in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if ids and (now != same or len(ids) == CHUNK):
                    yield text()
                    ids = []
                same = now
                ids.append(id_)
        if ids:
            yield text()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same = least = digest = None
        for batch in batches:
            ends, digests = [], []
            for now, first, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now == same:
                    digest.update(b",")
                else:
                    if digest:
                        ends.append(least)
                        digests.append(digest.hexdigest())
                    same, least, digest = now, first, hashlib.sha256()
                digest.update(text.encode())
            yield pa.RecordBatch.from_arrays([pa.array(ends, batch.schema.field(1).type), pa.array(digests, pa.string())], ["ends", "ends_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([least], batch.schema.field(1).type), pa.array([digest.hexdigest()])], ["ends", "ends_sha256"])

    texts = sequences.select("same", "id").repartitionByRange("same", "id").sortWithinPartitions("same", "id").mapInArrow(
        joined, f"same binary, least {kind}, text string")
    return texts.repartition("same").sortWithinPartitions("same", "least").mapInArrow(hashed, f"ends {kind}, ends_sha256 string")


def prefix_nodes(turns: DataFrame, conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """One row per distinct sequence of first turns that any conversation has.

    ``turns`` has one row per turn, ``conversations`` the ids of all
    conversations, those without a turn included. The columns are the smallest
    id with this beginning, its length ``depth``, the smallest id of the
    beginning one turn shorter, ``n_convs`` conversations, ``n_children``
    beginnings one turn longer, ``n_leaves`` that nothing continues,
    ``saved_tokens`` (bytes of text saved by storing shared turns once, in all
    longer beginnings too) and ``ends_sha256``, a digest of the ids that end here.

    Turns are equal if role and text are; null counts as empty. They are ordered
    by number, null first, and equal numbers in a fixed order. Rows without an
    id are no conversation and are left out. No conversation at all gives an
    empty table. A conversation's turn numbers, 8 bytes each, are held by one task.
    """
    sequences = _sequences(turns, conversations, id_col, turn_col, role_col, text_col)
    closed, still_open = _tree_rows(sequences)
    # Where a node's parent was still open, find the parent's final id by the parent's key, once for each place.
    final = closed.where("key is not null").select("key", F.col("least").alias("found"))
    parents = staged(still_open.select("level", "part", "key").join(final, "key").withColumnRenamed("key", "above"), "parents")
    nodes = closed.where("above is null").unionByName(
        closed.where("above is not null").drop("parent").join(parents, ["level", "part", "above"]).withColumnRenamed("found", "parent"))
    none = F.lit(hashlib.sha256().hexdigest())
    nodes = nodes.where("ends is null").withColumn("ends_sha256", none).unionByName(
        nodes.where("ends is not null").join(_ids_digests(sequences).hint("merge"), "ends"))
    return nodes.select(F.col("least").alias(id_col), F.col("depth").cast("long").alias("depth"), F.col("parent").alias(f"parent_{id_col}"), F.col("members").alias("n_convs"),
                        F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"), "ends_sha256")
