"""Name similarity for watchlist screening.

The score is the matching-block ratio 2M / (len a + len b): the longest
common substring (earliest in a, then earliest in b) is taken, and the
parts left and right of it are matched the same way; no character is
treated as junk. Python's ``difflib.SequenceMatcher`` with ``autojunk``
off computes exactly this, so it serves as the per-pair helper.

Screening scores parts of the names against parts of the candidates. An index of
character pairs names the most promising candidate, which is scored first. Of the
others, only those are scored whose longest common subsequence with the name is
long enough to beat the best ratio found, so the result is that of a full scan.
"""

from __future__ import annotations

import difflib
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BUCKETS, _WORD = 64, 64


def ratio(a: str, b: str) -> float:
    """Matching-block similarity of a against b (argument order matters for ties inside the algorithm)."""
    if not a and not b:
        return 1.0
    return difflib.SequenceMatcher(None, a, b, autojunk=False).ratio()


def _histogram(text: str) -> np.ndarray:
    return np.bincount([ord(ch) % _BUCKETS for ch in text], minlength=_BUCKETS).astype(np.int32)


class CandidateIndex:
    """Candidate texts with their character pairs, character counts and characters by position.

    The matching blocks of two texts are a common subsequence of them, so M is at
    most the length of the longest one, and that at most the characters they share.
    """

    def __init__(self, candidates: list[str]):
        self.candidates = list(candidates)
        self.lengths = np.array([len(c) for c in self.candidates], dtype=np.int64)
        self.counts = np.stack([_histogram(c) for c in self.candidates]) if self.candidates else np.zeros((0, _BUCKETS), np.int32)
        self.known = {ch: k for k, ch in enumerate(sorted({*"".join(self.candidates)}), 1)}
        self.chars = np.zeros((int(self.lengths.max(initial=0)), len(self.candidates)), np.int64)  # 0: past the end
        self.pairs: dict[str, list[int]] = {}
        for k, text in enumerate(self.candidates):
            self.chars[:len(text), k] = [self.known[ch] for ch in text]
            for pair in {text[i:i + 2] for i in range(len(text) - 1)}:
                self.pairs.setdefault(pair, []).append(k)

    def _common(self, a: str, among: np.ndarray) -> np.ndarray:
        """Upper bound of the longest common subsequence with each candidate ``among`` all; exact for up to 64 characters.

        Works on all candidates at once, one machine word a part of the name (Hyyrö's bit-parallel recurrence).
        """
        chars, total = self.chars[:int(self.lengths[among].max(initial=0)), among], np.zeros(len(among), np.int64)
        for start in range(0, len(a), _WORD):
            part = a[start:start + _WORD]
            places = np.zeros(len(self.known) + 1, np.uint64)
            for k, ch in enumerate(part):
                if ch in self.known:
                    places[self.known[ch]] |= np.uint64(1 << k)
            free = np.full(len(among), ~np.uint64(0))
            for row in chars:
                hit = free & places[row]
                free = (free + hit) | (free - hit)
            total += np.bitwise_count(~free & np.uint64((1 << len(part)) - 1))
        return np.minimum(total, self.lengths[among])

    def best(self, a: str) -> tuple[float | None, int | None]:
        """Best ratio of ``a`` over all candidates and the index of the first candidate reaching it."""
        if not self.candidates:
            return None, None
        total = np.maximum(self.lengths + len(a), 1)
        shared = np.bincount([k for i in range(len(a) - 1) for k in self.pairs.get(a[i:i + 2], ())], minlength=len(total))
        best_i = int((shared / total).argmax())
        best_r = ratio(a, self.candidates[best_i])
        # Rounded in the same way as the ratio, so that a bound is never below it.
        bound = 2.0 * np.minimum(self.counts, _histogram(a)).sum(axis=1) / total
        among = np.flatnonzero((bound >= best_r) | (self.lengths + len(a) == 0))
        bound = np.where(self.lengths[among] + len(a) == 0, 1.0, 2.0 * self._common(a, among) / total[among])
        for k in np.argsort(-bound, kind="stable"):
            if bound[k] < best_r:
                break
            i = int(among[k])
            r = ratio(a, self.candidates[i])
            if r > best_r or (r == best_r and i < best_i):
                best_r, best_i = r, i
        return best_r, best_i


def best_matches(names: DataFrame, name_col: str, candidates: DataFrame, names_per_task: int = 100, block: int = 2_000) -> DataFrame:
    """For each distinct name: ``name_similarity`` and ``best_type`` of its best candidate.

    ``candidates`` has the columns candidate, type, name and slot; ties go to
    the first by name and slot. Names and candidates are cut into parts, and
    each pair of parts is scored in a task of its own, so neither side has a
    size limit.
    """
    parts, blocks = (max(1, math.ceil(df.count() / size)) for df, size in ((names, names_per_task), (candidates, block)))
    left = names.select(F.col(name_col).alias("a"), F.pmod(F.xxhash64(name_col), F.lit(parts)).cast("int").alias("part"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    right = candidates.select("*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.pmod(F.xxhash64("name"), F.lit(blocks)).cast("int").alias("block"))
    # A fixed number of partitions: by their few bytes, adaptive execution would put all parts into one task.
    tasks = min(parts * blocks, 4 * names.sparkSession.sparkContext.defaultParallelism)
    left, right = (df.repartition(tasks, "part", "block").groupBy("part", "block") for df in (left, right))

    def score(todo: pd.DataFrame, listed: pd.DataFrame) -> pd.DataFrame:
        listed = listed.sort_values(["name", "slot"], ignore_index=True)
        index = CandidateIndex(listed["candidate"].tolist())
        found = [(a, *index.best(a)) for a in todo["a"]]
        return pd.DataFrame([(a, r, listed["name"][i], listed["slot"][i], listed["type"][i]) for a, r, i in found if i is not None],
                            columns=["a", "similarity", "name", "slot", "type"])

    scored = left.cogroup(right).applyInPandas(score, "a string, similarity double, name string, slot int, type string")
    best = F.min(F.struct((-F.col("similarity")).alias("away"), "name", "slot", "type"))
    return scored.groupBy(F.col("a").alias(name_col)).agg(best.alias("best")).select(
        name_col, (-F.col("best.away")).alias("name_similarity"), F.col("best.type").alias("best_type"))
