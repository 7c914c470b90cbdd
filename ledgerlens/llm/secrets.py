"""Secret scanning: known key formats, and random-looking strings found by a battery of randomness tests.

Long unbroken strings are candidates. Their encoding (hexadecimal, base32,
base64) is inferred from their characters. A chi-squared statistic says how
evenly the symbols are used, others how often letter cases and digits change and
how rare vowels are. One p-value for all says how likely ordinary text or digits of that
length would look so random. Strings whose symbols come in too many or too few
runs, or follow on their neighbours, are not random and get p = 1. The false
discovery rate is then controlled separately for each class of lengths.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import let, running, staged, text_or_empty

#: kind: pattern, and the shortest match (of its last group for assignments) that counts.
KNOWN = {
    "assign": (r"""(?i:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 12),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),  # a shorter run can't hold a longer one
}
CANDIDATE = r"([A-Za-z0-9+/_-]{20,}={0,2})"
HEX, BASE32 = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
#: Chance that two, and three, symbols of ordinary content are equal: digits for hexadecimal, prose for the others.
COINCIDENCE = {"hex": (0.1, 0.01), "base32": (0.066, 0.0055), "base64": (0.066, 0.0055)}
#: Changes between letter cases and digits, but for a capital that starts a word, and how often ordinary names have them.
CHANGE, CHANGES = "[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])|[0-9](?=[A-Za-z])", 0.15
VOWELS = 0.38  # share of vowels among the letters of ordinary content
FALSE_DISCOVERIES, NOT_RANDOM = 0.01, 3.9  # share of reported strings; z-score of the runs and serial tests


def found(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as structs (start, end, value) in code points; value is group 1."""
    whole, values, gaps = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1)), F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(2)), F.split(text, pattern)
    parts = F.arrays_zip(F.transform(gaps, F.length).alias("gap"), F.transform(whole, F.length).alias("size"), values.alias("value"))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    def placed(x: Column) -> Column:
        ends = running(F.transform(x, lambda m: m["gap"] + m["size"]), add)
        return F.zip_with(x, ends, lambda m, end: F.struct((end - m["size"]).cast("int").alias("start"), end.cast("int").alias("end"), m["value"].alias("value")))
    return F.when(text.rlike(pattern), let(F.filter(parts, lambda x: x["size"].isNotNull()), placed)).otherwise(none)


def apart(spans: Column, known: Column) -> Column:
    """Those of ``spans`` that overlap none of ``known``; one pass over both in order of their starts."""
    def tagged(x: Column, is_known: bool) -> Column:
        return F.transform(x, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(is_known).alias("known")))

    def free(x: Column) -> Column:
        reached = running(F.transform(x, lambda s: F.when(s["known"], s["end"]).otherwise(-1)), F.greatest)  # by known spans so far
        ahead = F.reverse(running(F.reverse(F.transform(x, lambda s: F.when(s["known"], -s["start"]).otherwise(-(1 << 31) + 1))), F.greatest))  # minus the next known start
        return F.filter(F.zip_with(F.arrays_zip(x.alias("span"), reached.alias("reached")), ahead, lambda s, a: F.struct(s["span"].alias("span"), (
            ~s["span"]["known"] & (s["reached"] <= s["span"]["start"]) & (-a >= s["span"]["end"])).alias("free"))), lambda s: s["free"])["span"]
    return F.when((F.size(spans) > 0) & (F.size(known) > 0), let(F.array_sort(F.concat(tagged(spans, False), tagged(known, True))), free)).otherwise(tagged(spans, False))


def _upper_tail(z: Column) -> Column:
    """Chance of a normal value above z, by a logistic approximation."""
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _p_value(value: Column, alphabet: str, coincidence: tuple[float, float]) -> Column:
    """How likely ordinary content of this length would look so random; 1 if order betrays a pattern."""
    two, three = coincidence
    n, symbols = F.length(value).cast("double"), F.split(value, "")
    counts = [n - F.length(F.replace(value, F.lit(c), F.lit(""))) for c in alphabet]
    equal = reduce(add, [let(c, lambda x: x * (x - 1)) for c in counts])  # ordered pairs of equal symbols; chi-squared is linear in it
    spread = F.sqrt(4 * n * (n - 1) * (n - 2) * max(three - two * two, 0) + 2 * n * (n - 1) * (two - two * two))
    even = (n * (n - 1) * two - equal) / spread
    changing = (F.regexp_count(value, F.lit(CHANGE)) - CHANGES * (n - 1)) / F.sqrt(CHANGES * (1 - CHANGES) * (n - 1))
    letters = F.regexp_count(value, F.lit("[A-Za-z]"))
    few_vowels = (VOWELS * letters - F.regexp_count(value, F.lit("[AEIOUaeiou]"))) / F.greatest(F.sqrt(VOWELS * (1 - VOWELS) * letters), F.lit(1.0))

    half = len(alphabet) // 2

    def off_runs(sides: Column) -> Column:
        """z-score of the number of runs in either half of the alphabet."""
        return let(F.length(F.replace(sides, F.lit("0"), F.lit(""))), lambda ones: let(2 * ones * (n - ones) / n + 1, lambda mean: F.abs(
            F.regexp_count(sides, F.lit("0(?=1)|1(?=0)")) + 1 - mean) / F.sqrt(F.greatest((mean - 1) * (mean - 2) / (n - 1), F.lit(1e-9)))))

    places = F.transform(symbols, lambda c: F.position(c, F.lit(alphabet)) - (len(alphabet) + 1) / 2)
    follow = let(places, lambda x: F.aggregate(F.zip_with(x, F.slice(x, 2, F.size(x)), lambda a, b: F.coalesce(a * b, F.lit(0.0))), F.lit(0.0), lambda a, b: a + b)
                 / F.greatest(F.aggregate(x, F.lit(0.0), lambda a, b: a + b * b), F.lit(1e-9)))
    return F.when((let(F.translate(value, alphabet, "0" * half + "1" * half), off_runs) > NOT_RANDOM) | (F.abs(follow) * F.sqrt(n) > NOT_RANDOM), 1.0).otherwise(_upper_tail((even + changing + few_vowels) / 3 ** 0.5))


def randomness(value: Column) -> Column:
    """p-value of a string under the encoding inferred from its characters."""
    return let(F.rtrim(F.translate(value, "-_=", "+/ ")), lambda bare: (
        F.when(bare.rlike("^([0-9a-f]+|[0-9A-F]+)$"), let(F.lower(bare), lambda x: _p_value(x, HEX, COINCIDENCE["hex"])))
        .when(bare.rlike("^[A-Z2-7]+$"), _p_value(bare, BASE32, COINCIDENCE["base32"]))
        .otherwise(_p_value(bare, BASE64, COINCIDENCE["base64"]))))


def _level(p: Column) -> Column:
    """p-value as a whole number of tenths of a power of ten, rounded to the larger p-value."""
    return F.floor(-10 * F.log10(F.greatest(p, F.lit(1e-30)))).cast("int")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``known`` and ``random`` spans (kind, start, end in code points, end exclusive).

    ``known`` has all matches of the known formats; a random-looking string that
    overlaps one of them is not repeated. A null text has no span.
    """
    kinds = [_named(_long_enough(found(F.col("text"), pattern), shortest), kind) for kind, (pattern, shortest) in KNOWN.items()]
    tested = F.transform(found(F.col("text"), CANDIDATE), lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), F.floor(F.log2(x["end"] - x["start"])).cast("int").alias("lengths"), _level(randomness(x["value"])).alias("level")))
    rows = staged(docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")).select(
        "id", F.concat(*kinds).alias("known"), tested.alias("tested")), "candidates")
    levels = rows.select(F.explode("tested").alias("x")).groupBy("x.lengths", "x.level").agg(F.count(F.lit(1)).alias("n"))  # at most 301 levels a class
    down = Window.partitionBy("lengths").orderBy(F.desc("level"))
    enough = F.pow(F.lit(10.0), -F.col("level") / 10) * F.sum("n").over(Window.partitionBy("lengths")) <= FALSE_DISCOVERIES * F.sum("n").over(down)
    limits = levels.withColumn("enough", enough).where("enough").groupBy("lengths").agg(F.min("level").alias("least"))
    limits = F.broadcast(limits.agg(F.map_from_entries(F.collect_list(F.struct("lengths", "least"))).alias("limits")))  # one row
    new = apart(F.filter("tested", lambda x: x["level"] >= F.element_at("limits", x["lengths"])), F.col("known"))
    return rows.join(limits).select(F.col("id").alias(id_col), "known", _named(new, "random").alias("random"))


def _long_enough(hits: Column, shortest: int) -> Column:
    return F.filter(hits, lambda x: F.length(x["value"]) >= shortest)


def _named(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda x: F.struct(F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
