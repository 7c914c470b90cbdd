"""Spans of personal data and secrets equal the plain patterns, also on texts that are hard for them, and take time in proportion."""

import random
import re
import time

import pytest

from pyspark.sql import functions as F

from ledgerlens.llm import common, pii, secrets

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
PLAIN = {"ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), "card": pii.FORMATS["card"], "phone": pii.FORMATS["phone"]}


def plain(text):
    found = [("email", *m.span()) for m in EMAIL.finditer(text)]
    return sorted(found + [(k, *m.span()) for k, p in PLAIN.items() for m in p.finditer(text) if pii._passes(k, m[0])])


def test_formats_equal_plain_patterns_on_random_texts():
    pick = random.Random(3)
    for alphabet in "a@.- 1", "12.+ ()-", "é@a.b_%@1", "4. 1-":
        for _ in range(3000):
            text = "".join(pick.choices(alphabet, k=pick.randint(0, 40)))
            assert sorted((pii.KINDS[k], a, b) for k, a, b, *_ in pii.mentions(text) if k < 4) == plain(text), text


@pytest.mark.parametrize("text", ["x" * 1_000_000 + " @ a@b.c", "x" * 500_000 + "@" + "y" * 500_000, "1" * 1_000_000, "@" * 1_000_000, "1." * 500_000, "a@" * 300_000])
def test_long_runs_take_a_few_seconds(text):
    began = time.time()
    pii.mentions(text)
    assert time.time() - began < 15


def test_numbers_that_fail_a_test_are_not_taken_for_that_kind(spark):
    # Made-up numbers: valid ones around one that is not.
    texts = [f"at 10.20.{k}.7 now" for k in range(60)] + ["at 10.20.30.999 now", "10.1.1.1 10.20.30.999 10.1.1.2 10.20.30.999"]
    texts += [f"paid with 4111 1111 1111 1111 on day {k}" for k in range(60)] + ["paid with 4111 1111 1111 1112", "call +1 614 555 8001, or 614 555 8001"]
    rows = pii.find_personal_data(spark.createDataFrame([*enumerate(texts)], "doc_id int, text string")).collect()
    inferred = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.inferred] for r in rows if r.inferred}
    assert inferred == {len(texts) - 1: [("phone", "614 555 8001")]}


def test_running_sums_and_maxima(spark):
    pick = random.Random(1)
    rows = [([pick.randint(-9, 9) for _ in range(n)],) for n in (0, 1, 2, 3, 10, 57)]
    found = spark.createDataFrame(rows, "x array<int>").select("x", common.running(F.col("x"), lambda a, b: a + b).alias("sums"),
                                                              common.running(F.col("x"), F.greatest).alias("most")).collect()
    for r in found:
        assert r.sums == [sum(r.x[:k + 1]) for k in range(len(r.x))] and r.most == [max(r.x[:k + 1]) for k in range(len(r.x))]


def test_spans_apart_from_known_ones(spark):
    pick = random.Random(2)

    def spans():
        cuts = sorted(pick.sample(range(60), 2 * pick.randint(0, 6)))
        return [(a, b) for a, b in zip(cuts[::2], cuts[1::2])]
    rows = [(spans(), spans() + spans()) for _ in range(200)]
    kind = "array<struct<start:int,end:int>>"
    for r in spark.createDataFrame(rows, f"new {kind}, known {kind}").select("*", secrets.apart(F.col("new"), F.col("known")).alias("free")).collect():
        assert [(s.start, s.end) for s in r.free] == [(s.start, s.end) for s in r.new if not any(k.start < s.end and s.start < k.end for k in r.known)]


def test_text_with_many_keys_takes_a_few_seconds(spark):
    pick = random.Random(4)
    digests = [f"{pick.getrandbits(128):032x}" for _ in range(50_000)]  # made-up keys
    docs = spark.createDataFrame([(1, "é " + "  ".join(digests))], "doc_id int, text string")
    began = time.time()
    row = secrets.find_secrets(docs).first()
    assert time.time() - began < 200  # in proportion to the square it would be ten minutes
    assert [(s.start, s.end) for s in row.known] == [(2 + 34 * k, 34 + 34 * k) for k in range(50_000)] and not row.random
