"""Lexical search: equal to a plain loop over all documents, and to SQL over the given tables."""

import math
import random
import re
from collections import Counter

import pytest

from ledgerlens.llm import queries, search
from tests.oracle import compare

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, most):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    full = [c for _, c in counts if c]
    length, n = sum(c.total() for c in full), len(full)
    rows = []
    for item, text in items:
        scored = []
        for i, c in counts:
            m = 10 + 90 * c.total() * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in x for x in full) + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in {*terms(text)} if c[t])
            if score > 0:
                scored.append((-score, i is None, i or 0, i))
        rows += [(item, rank, i, -score) for rank, (score, *_, i) in enumerate(sorted(scored)[:most], 1)]
    return rows


@pytest.fixture(scope="module")
def made():
    pick = random.Random(4)
    words = ["Ünder", "under", "A1", "naïve", "x", "Zed", *(f"w{k}" for k in range(40))]
    docs = [(k, pick.choice([" ", "-", "\n", "_"]).join(pick.choices(words, k=pick.randint(1, 30)))) for k in range(150)]
    docs += [(k + 500, docs[k % 7][1]) for k in range(40)]  # many ties
    docs += [(None, "w1 w2 w3"), (None, None), (900, ""), (901, None), (902, " .. "), (3, "w1"), (903, "under " * 30_000)]
    items = [(k, " ".join(pick.choices(words, k=6))) for k in range(30)] + [(90, None), (91, "!"), (92, "unseen"), (1, "w1 w1 w2"), (None, "w5")]
    return docs, items


@pytest.mark.parametrize("sizes", [(64, 4096, 1024, 1 << 20), (4, 3, 16, 90)])
def test_search_equals_a_loop_over_all_documents(spark, made, monkeypatch, sizes):
    for name, value in zip(["ITEMS", "TERMS", "DOCUMENTS", "PASS_CHARS"], sizes, strict=True):
        monkeypatch.setattr(search, name, value)
    docs, items = made
    table = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, rank int, score int").repartition(4)
    asked = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, doc_id int").repartition(2)
    found = search.search(table, asked)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == Counter(plain(docs, items, 10))
    assert search.search(table.where("false"), asked).count() == search.search(table, asked.where("false")).count() == 0


def test_benchmark_search_equals_sql(spark, sf001, duck_sf001):
    compare(queries.lexical_search(spark, sf001), duck_sf001, queries.LEXICAL_SEARCH_SQL)
