"""Document quality by learned decision lists over text statistics.

Rules are learned from labelled documents by sequential covering: a
conjunction of threshold conditions is grown on one part of them to single out
bad documents, pruned on the other part, and the documents it covers are set
aside before the next rule is grown. The ordered rules become one Spark
conditional expression, so judging a document is a plain projection.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import SPACE, let, staged

#: Labelled documents that rules are learned from, at most (those with the smallest id hashes).
MOST_LABELLED = 20_000
BINS, MOST_RULES, MOST_CONDITIONS = 32, 8, 3
#: A rule must be right for this share of the documents it rejects in the pruning part, and cover so many.
PRECISION, SUPPORT = 0.97, 5

def _share(part: str, whole: str) -> Callable[[Column], Column]:
    return lambda s: s[part] / F.greatest(s[whole], F.lit(1))


#: What rules may test, from the struct of ``statistics``.
RATES = {
    "symbols_per_word": _share("n_symbols", "n_words"),
    "repeated_share": _share("n_repeat_words", "n_words"),
    "repeated_lines_share": _share("n_dup_lines", "n_lines"),
    "word_length": _share("word_chars", "n_words"),
    "shouted_share": _share("n_shouted", "n_words"),
    "words": lambda s: s["n_words"].cast("double"),
}


class Condition(NamedTuple):
    """``rate > limit`` or ``rate <= limit``."""

    rate: str
    above: bool
    limit: float

    def met(self, stats: Column) -> Column:
        rate = RATES[self.rate](stats)
        return rate > self.limit if self.above else rate <= self.limit


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found at least twice."""
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")))
    starts = let(F.sort_array(windows), lambda w: F.filter(w, lambda x, k: (
        x["hash"] == F.get(w, k - 1)["hash"]) | (x["hash"] == F.get(w, k + 1)["hash"])))
    starts = F.array_sort(F.transform(starts, lambda x: x["at"]))
    first = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
    covered = F.aggregate(starts, first, lambda a, x: F.struct(
        x.alias("last"), (a["n"] + F.least(F.lit(3), x - a["last"])).alias("n")), lambda a: a["n"])
    return F.when(F.size(words) >= 3, covered).otherwise(0)


def statistics(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words and n_shouted (longs).

    A null text counts as empty. Three-word windows are compared by a 64-bit
    hash. The work grows with n log n of a text's words.
    """
    text = F.coalesce(text, F.lit(""))
    words = let(F.array_remove(F.split(text, SPACE), ""), lambda w: F.struct(
        F.size(w).cast("long").alias("n"), _repeated_words(w).cast("long").alias("repeated")))
    lines = let(F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")), lambda x: F.struct(
        F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("repeated")))

    def count(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("long")

    return let(F.struct(words.alias("words"), lines.alias("lines")), lambda s: F.struct(
        s["words"]["n"].alias("n_words"), (F.length(text) - count(r"[\x20\x09-\x0D]")).alias("word_chars"),
        count("[#*$%&|<>]").alias("n_symbols"), s["lines"]["n"].alias("n_lines"), s["lines"]["repeated"].alias("n_dup_lines"),
        s["words"]["repeated"].alias("n_repeat_words"), count("[A-Z]{3,}").alias("n_shouted")))


def base_failed(stats: Column) -> Column:
    """Under 50 words, or over half of the words in repeated three-word windows."""
    return (stats["n_words"] < 50) | (100 * stats["n_repeat_words"] > 50 * stats["n_words"])


def labelled_statistics(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics, ``bad`` and a random part (0: growing, 1: pruning) of at most ``MOST_LABELLED`` labelled documents."""
    known = labels.where(F.col("quality").isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("known")).agg(
        F.max(F.when(F.col("quality") == 0, 1).otherwise(0)).alias("bad")).orderBy(F.xxhash64("known"), "known").limit(MOST_LABELLED)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(known), F.col("id") == F.col("known"))
    stats = staged(rows.select("id", "bad", statistics(F.col("text")).alias("stats")), "labelled")
    return stats.where(~base_failed(F.col("stats"))).select(
        "bad", F.pmod(F.xxhash64("id", F.lit("part")), F.lit(3)).cast("int").alias("third"),
        *[rate(F.col("stats")).alias(name) for name, rate in RATES.items()])


def learn_rules(rows: DataFrame) -> list[list[Condition]]:
    """Ordered rules, each a conjunction, that single out bad rows; no rule if there is nothing to learn from."""
    names = list(RATES)
    cuts = rows.agg(*[F.percentile_approx(n, [k / BINS for k in range(1, BINS)], 1000).alias(n) for n in names]).first()
    if cuts[0] is None:
        return []
    cuts = {n: sorted(set(cuts[n])) for n in names}
    bins = F.array(*[_bin(n, cuts[n]) for n in names])
    left = staged(rows.select("bad", (F.col("third") == 0).alias("prune"), bins.alias("bins")), "binned")

    def meets(rule: list[tuple[int, bool, int]]) -> Column:
        out = F.lit(True)
        for k, above, cut in rule:
            out = out & (F.get("bins", F.lit(k)) > cut if above else F.get("bins", F.lit(k)) <= cut)
        return out

    rules: list[list[tuple[int, bool, int]]] = []
    while len(rules) < MOST_RULES:
        rule: list[tuple[int, bool, int]] = []
        while len(rule) < MOST_CONDITIONS:
            table = left.where(~F.col("prune") & meets(rule)).select("bad", F.posexplode("bins").alias("rate", "bin")).groupBy(
                "rate", "bin").agg(F.sum("bad").alias("bad"), F.count(F.lit(1)).alias("n")).collect()  # at most one row per rate and bin
            best = _best_condition([(r["rate"], r["bin"], r["bad"], r["n"]) for r in table])
            if best is None:
                break
            rule.append(best)
        if not rule:
            break
        heads = [rule[:k] for k in range(1, len(rule) + 1)]
        seen = left.where("prune").agg(*[x for k, head in enumerate(heads) for x in (
            F.count_if(meets(head) & (F.col("bad") == 1)).alias(f"bad{k}"), F.count_if(meets(head)).alias(f"all{k}"))]).first()
        worth = [(2 * seen[f"bad{k}"] / seen[f"all{k}"] - 1 if seen[f"all{k}"] else -1, -k) for k in range(len(heads))]
        k = -max(worth)[1]
        if seen[f"bad{k}"] < SUPPORT or seen[f"bad{k}"] < PRECISION * seen[f"all{k}"]:
            break
        rules.append(heads[k])
        left = left.where(~meets(heads[k]))
    return [[Condition(names[k], above, float(cuts[names[k]][cut])) for k, above, cut in rule] for rule in rules]


def _bin(name: str, cuts: list[float]) -> Column:
    """How many cut points lie below the value."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c < F.col(name)))


def _best_condition(table: list[tuple[int, int, int, int]]) -> tuple[int, bool, int] | None:
    """The condition (rate, above, cut) with the highest information gain for bad rows, if any gains."""
    rates = {k: sorted(r[1:] for r in table if r[0] == k) for k in {r[0] for r in table}}
    if not rates:
        return None
    bad, n = (sum(r[i] for r in next(iter(rates.values()))) for i in (1, 2))
    if not bad or bad == n:
        return None
    best = (0.0, None)
    for rate, bins in sorted(rates.items()):
        low_bad = low_n = 0
        for cut, b, m in bins[:-1]:
            low_bad, low_n = low_bad + b, low_n + m
            for above, p, t in ((False, low_bad, low_n), (True, bad - low_bad, n - low_n)):
                gain = p * (math.log2(p / t) - math.log2(bad / n)) if p >= SUPPORT else 0
                best = max(best, (gain, (rate, above, cut)), key=lambda x: x[0])
    return best[1] if best[0] > 1e-9 else None


def verdict(rules: list[list[Condition]], stats: Column) -> Column:
    """0 if the base conditions reject the document, else the number of the first rule that does; null if none does."""
    out = F.lit(None).cast("int")
    for k, rule in reversed(list(enumerate(rules, 1))):
        out = F.when(reduce(and_, [condition.met(stats) for condition in rule]), k).otherwise(out)
    return F.when(base_failed(stats), 0).otherwise(out)


def judged(docs: DataFrame, rules: list[list[Condition]], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, the statistics, base_failed, ``kept``, and the number of the rejecting rule."""
    rows = docs.select(F.col(id_col), statistics(F.col(text_col)).alias("stats")).withColumn("rule", verdict(rules, F.col("stats")))
    return rows.select(id_col, *[f"stats.{n}" for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                       base_failed(F.col("stats")).alias("base_failed"), F.col("rule").isNull().alias("kept"), "rule")


def keep_good(docs: DataFrame, rules: list[list[Condition]], text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that the base conditions or a rule reject; all columns stay.

    A null or empty text has no words and is rejected.
    """
    return docs.where(let(statistics(F.col(text_col)), lambda s: verdict(rules, s)).isNull())
