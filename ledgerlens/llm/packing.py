"""Packing of tokenised documents into fixed-length training sequences by cutting-stock column generation.

Every document is cut at multiples of the sequence length, so only its last
piece is shorter than a sequence. The lengths of those pieces form a histogram
of at most ``CLASSES`` size classes, whatever the size of the corpus. A linear
program chooses how often to use each pattern (a multiset of classes that fits
one sequence); a knapsack dynamic program prices new patterns until none helps.
Short neighbours are joined first, so that rounding lengths up wastes little.
Rounded-down pattern counts are then handed out to the ranked pieces of each
class, and the few pieces left are packed largest first. Pieces that stand near
each other in the input share a sequence, and the sequences keep its order.
"""

from __future__ import annotations

import itertools
import os
import string
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import staged

SEQUENCE, CLASSES, END_ID = 2048, 128, 1
STRETCHES = 64  # parts of the order in which every pattern is used in turn
TOGETHER = 4 << 20  # bytes of text that are split into words at once
PIECES = "start long, length long, ids binary, doc_tokens long"


class WordEncoder:
    """Token ids of texts as little-endian 32-bit bytes, remembered per white-space-separated word.

    Holds for tokenizers that drop white space, lower-case their input and
    split letters from other characters, so that words encode independently.
    Texts with special-token markers are encoded whole.
    """

    def __init__(self, path: str, remember: int = 600_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.remember, self.known = Tokenizer.from_file(path), remember, {}
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for piece, i in vocabulary.items() if piece.endswith(self.tokenizer.model.end_of_word_suffix)]] = True
        # Most text can be normalized faster outside the tokenizer, which keeps track of every character.
        self.normalizer, self.tokenizer.normalizer = self.tokenizer.normalizer, None

    def _whole(self, text: str) -> bytes:
        self.tokenizer.normalizer = self.normalizer  # special tokens are found before a text is normalized
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        self.tokenizer.normalizer = None
        return np.array(ids, "<u4").tobytes()

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, "<u4") for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encode new words, many at a time if they are letters with or without punctuation after them.

        The letters and the punctuation are a part each, and every part ends at an end-of-word piece.
        """
        parts = [1 if w.isalpha() else 2 * w.rstrip(string.punctuation).isalpha() for w in words]
        others = [w for w, n in zip(words, parts, strict=True) if not n]
        plain, parts = [w for w, n in zip(words, parts, strict=True) if n], np.array([n for n in parts if n], int)
        lines = [" ".join(plain[k:k + 200]) for k in range(0, len(plain), 200)]
        # Python writes a capital sigma differently at the end of a word.
        lines = [x.lower() if "\u03a3" not in x and unicodedata.is_normalized("NFC", x) else self.normalizer.normalize_str(x) for x in lines]
        for k, ids in enumerate(self._ids(lines)):
            part, ends = plain[200 * k:200 * k + 200], (np.flatnonzero(self.last[ids]) + 1) * 4
            at = parts[200 * k:200 * k + 200].cumsum()
            if len(ends) == at[-1]:
                ends = ends[at - 1].tolist()
                self.known.update(zip(part, map(ids.tobytes().__getitem__, map(slice, [0, *ends[:-1]], ends)), strict=True))
            else:
                others += part
        self.known.update(zip(others, (x.tobytes() for x in self._ids([*map(self.normalizer.normalize_str, others)])), strict=True))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Token ids of each text; null has none."""
        words = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
        each = words.flatten().dictionary_encode()
        found = each.dictionary.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist
        if new := [w for w in found if w not in self.known]:
            if len(self.known) > self.remember:  # frequent words are among those of the present texts
                self.known = {w: self.known[w] for w in found if w in self.known}
            self._learn(new)
        ids = pa.array([self.known[w] for w in found], pa.large_binary()).take(each.indices)
        starts = np.frombuffer(ids.buffers()[1], np.int64) if len(ids) else np.zeros(1, np.int64)
        ends, data = starts[words.offsets.to_numpy()].tolist(), memoryview(ids.buffers()[2] or b"")
        out = [bytes(data[a:b]) for a, b in itertools.pairwise(ends)]
        for k in np.flatnonzero(pc.match_substring(texts, "<|").fill_null(False)).tolist():
            out[k] = self._whole(texts[k].as_py())
        return out


_encoders: dict[str, WordEncoder] = {}


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices whose texts, the second column, have about ``TOGETHER`` bytes."""
    run = pc.binary_length(batch.column(1)).fill_null(0).to_numpy().cumsum(dtype=np.int64) // TOGETHER
    for a, b in itertools.pairwise([0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(batch)]):
        if b > a:
            yield batch.slice(a, b - a)


def cut_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                  length: int = SEQUENCE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Pieces of at most ``length`` tokens: id, columns to ``keep``, start, length, ids (little-endian 32-bit), doc_tokens.

    ``tokenizer`` is the path of a tokenizer file that every executor can
    read. Each document ends with the token ``END_ID``; a null text is that
    token alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _encoders:
            _encoders[tokenizer] = WordEncoder(tokenizer)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in itertools.chain.from_iterable(map(_runs, batches)):
            rows = []
            for k, ids in enumerate(_encoders[tokenizer].encode(batch.column(1))):
                ids += end
                rows += [(k, at // 4, min(length, (len(ids) - at) // 4), ids[at:at + 4 * length], len(ids) // 4)
                         for at in range(0, len(ids), 4 * length)]
            of, *columns = zip(*rows, strict=True)
            kept = [batch.column(k).take(pa.array(of)) for k in (0, *range(2, 2 + len(keep)))]
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, columns)], [id_col, *keep, "start", "length", "ids", "doc_tokens"])

    kinds = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in (id_col, *keep))
    return docs.select(id_col, text_col, *keep).mapInArrow(cut, kinds + PIECES)


def _best_pattern(sizes: np.ndarray, worth: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack: the multiset of sizes within ``room`` with the highest worth."""
    best, taken = np.zeros(room + 1), np.full(room + 1, -1)
    for r, n in enumerate(np.searchsorted(sizes, np.arange(1, room + 1), "right").tolist(), 1):  # sizes ascend
        gains = worth[:n] + best[r - sizes[:n]]
        k = int(gains.argmax()) if n else -1
        if n and gains[k] > best[r - 1] + 1e-12:
            best[r], taken[r] = gains[k], k
        else:
            best[r] = best[r - 1]
    pattern, r = np.zeros(len(sizes)), room
    while r > 0:
        if taken[r] < 0 or best[r] == best[r - 1]:
            r -= 1
        else:
            pattern[taken[r]] += 1
            r -= sizes[taken[r]]
    return best[room], pattern


def pattern_plan(demand: dict[int, int], room: int = CLASSES, gap: float = 2e-3, most_steps: int = 4000) -> list[tuple[dict[int, int], int]]:
    """Patterns ({size: pieces}) with how often to use each; together they hold exactly ``demand``.

    Column generation stops when Farley's bound proves the linear program
    within ``gap`` of its optimum.
    """
    sizes = np.array(sorted(s for s, n in demand.items() if n), int)
    if not len(sizes):
        return []
    need = np.array([demand[s] for s in sizes.tolist()], float)
    basis = np.diag((room // sizes).astype(float))
    inverse, use = np.diag(1 / np.diag(basis)), need / np.diag(basis)
    bound = 0.0
    for _ in range(most_steps):
        value, pattern = _best_pattern(sizes, inverse.sum(axis=0), room)
        bound = max(bound, use.sum() / value)
        if use.sum() <= bound * (1 + gap):
            break
        step = inverse @ pattern
        ratios = np.where(step > 1e-9, use / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratios.argmin())
        use = use - ratios[out] * step
        use[out] = ratios[out]
        basis[:, out] = pattern
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
    counts = np.floor(np.maximum(use, 0) + 1e-7)
    while (over := basis @ counts - need).max() > 0:  # rounding noise only
        counts[np.flatnonzero((basis[int(over.argmax())] > 0) & (counts > 0))[0]] -= 1
    plan = [({int(s): int(a) for s, a in zip(sizes, basis[:, k], strict=True) if a}, int(n)) for k, n in enumerate(counts) if n]
    left = {int(s): int(n) for s, n in zip(sizes, need - basis @ counts, strict=True) if n}
    while left:  # largest first, one sequence pattern at a time
        free, pattern = room, {}
        for s in sorted(left, reverse=True):
            if n := min(left[s], free // s):
                pattern[s], free = n, free - n * s
        times = min(left[s] // n for s, n in pattern.items())
        plan.append((pattern, times))
        left = {s: n for s, m in left.items() if (n := m - times * pattern.get(s, 0))}
    return plan


def bundles(lengths: np.ndarray, unit: int, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first piece, offset in the bundle, total length) for each piece; the total stands at a bundle's first piece only.

    Neighbouring short pieces join until their total is a little below a multiple
    of ``unit``, so that rounding it up costs under 1%.
    """
    first, inner, total, at = np.arange(len(lengths)), np.zeros(len(lengths), np.int64), lengths.astype(np.int64), -1
    for k in np.flatnonzero(lengths < most).tolist():
        if at >= 0 and total[at] + lengths[k] <= most:
            first[k], inner[k] = at, total[at]
            total[at] += lengths[k]
        else:
            at = k
        if -total[at] % unit * 128 <= total[at]:
            at = -1
    return first, inner, total


def _bundled(rows: DataFrame, unit: int, most: int) -> DataFrame:
    """``rows`` (columns _piece and length) with the number of their bundle, their offset in it and its length."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column(batch.schema.names.index("_piece")).to_numpy()
            first, inner, total = bundles(batch.column(batch.schema.names.index("length")).to_numpy(), unit, most)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, (number[first], inner, total))], [*batch.schema.names, "_bundle", "_inner", "_total"])

    schema = T.StructType([*rows.schema, *(T.StructField(c, T.LongType()) for c in ("_bundle", "_inner", "_total"))])
    return rows.mapInArrow(add, schema)


def assign_sequences(pieces: DataFrame, length: int = SEQUENCE, order: tuple[str, str] | None = None) -> DataFrame:
    """``pieces`` (a column ``length`` of 1 to ``length`` tokens) with sequence_id and offset; other columns stay.

    Sequences are numbered by the middle one of their pieces, with gaps. ``order`` names two
    columns that say where a piece stands: a part and a place inside it; both are
    dropped. Without them the pieces' present order counts. Offsets leave no gap
    inside a sequence. Ranks within a size class come from counts per part, so a
    class that holds a third of all pieces is still ranked by many tasks.
    """
    spark, unit = pieces.sparkSession, length // CLASSES
    rows = staged(pieces.select("*", F.monotonically_increasing_id().alias("_piece")), "pieces")
    part, at = map(F.col, order) if order else (F.shiftright("_piece", 33), F.col("_piece"))
    # Only lengths and places are packed; the token ids wait in the stored table.
    bundled = staged(_bundled(rows.select("_piece", "length", part.alias("part"), at.alias("at")), unit, length // 2), "bundles")
    sized = bundled.where("_bundle = _piece").select(  # a bundle is packed like one piece
        "_piece", F.col("_total").alias("length"), F.ceil(F.col("_total") / unit).cast("int").alias("size"), "part", "at")
    counts = staged(sized.groupBy("size", "part").agg(F.count(F.lit(1)).alias("n")), "lengths")
    plan = pattern_plan({r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("n").alias("n")).collect()})
    cells, sequences, used = [], 0, {}
    for stretch in range(STRETCHES):  # each takes about the same share of every class, so a sequence's pieces stand near each other
        for k, (pattern, all_times) in enumerate(plan):
            shift = k * 0.618 % 1  # spreads patterns that are used only a few times
            times = int(all_times * (stretch + 1) / STRETCHES + shift) - int(all_times * stretch / STRETCHES + shift)
            for size, each in pattern.items() if times else ():
                first = used.get(size, 0)
                cells.append((size, first, first + each * times, each, sequences))
                used[size] = first + each * times
            sequences += times
    # At most CLASSES patterns of at most CLASSES classes, and a few for the pieces left by rounding, in each stretch.
    cells = F.broadcast(spark.createDataFrame(cells, "size int, low long, high long, each long, base long"))
    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("size", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = sized.withColumn("place", F.row_number().over(Window.partitionBy("size", "part").orderBy("at", "_piece"))).join(
        before, ["size", "part"]).withColumn("rank", F.col("before") + F.col("place") - 1)
    placed = staged(ranked.join(cells, "size").where("rank >= low and rank < high").select(
        "_piece", "length", "part", "at", (F.col("base") + F.floor((F.col("rank") - F.col("low")) / F.col("each"))).alias("packed")), "packed")
    # At most ``length`` pieces each. An even number has two in the middle; either is taken as often.
    middle = F.get(F.array_sort("all"), ((F.size("all") - F.col("packed") % 2) / 2).cast("int"))
    middles = placed.groupBy("packed").agg(F.collect_list(F.struct("part", "at", "_piece")).alias("all")).select("packed", middle.alias("middle")).select("packed", "middle.*")
    numbers = staged(middles.repartitionByRange("part", "at", "_piece").sortWithinPartitions("part", "at", "_piece").select(
        "packed", F.monotonically_increasing_id().alias("sequence_id")), "numbers")
    inside = Window.partitionBy("packed").orderBy(F.desc("length"), "_piece").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.select("_piece", "packed", F.coalesce(F.sum("length").over(inside), F.lit(0)).alias("offset")).join(numbers, "packed")
    places = bundled.join(placed.select(F.col("_piece").alias("_bundle"), "sequence_id", "offset"), "_bundle").select(
        "_piece", "sequence_id", (F.col("offset") + F.col("_inner")).alias("offset"))
    return rows.join(places, "_piece").drop("_piece", *order or ())


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", stored_order: bool = False) -> DataFrame:
    """Pieces of all documents with their token ids, sequence and offset (see ``cut_documents``, ``assign_sequences``).

    With ``stored_order``, ``docs`` must come straight from Parquet files, and
    the sequences follow the order of its files and of the rows in them.
    """
    if not stored_order:
        return assign_sequences(cut_documents(docs, tokenizer, id_col, text_col))
    name = F.col("_metadata.file_name")  # longer names have higher part numbers
    placed = docs.select(id_col, text_col, F.format_string("%05d %s", F.length(name), name).alias("_part"), F.col("_metadata.row_index").alias("_row"))
    return assign_sequences(cut_documents(placed, tokenizer, id_col, text_col, keep=("_part", "_row")), order=("_part", "_row"))
