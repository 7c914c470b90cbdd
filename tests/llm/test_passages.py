"""Passage dedup equals a comparison of all runs of sentences."""

import random

from ledgerlens.llm import passages


def plain(docs):
    """Texts without the sentences of runs that stand earlier, by comparing the runs' words themselves."""
    first, out = {}, {}
    for i, text in docs:  # in order of ids
        starts = [*passages.sentences(text), None]
        own = [text[a:b] for a, b in zip(starts, starts[1:])]
        gone = set()
        for a in range(len(own)):
            for b in range(a + 2, len(own) + 1):
                words = " ".join(own[a:b]).split()
                shorter = [len(" ".join(own[x:y]).split()) for x, y in ((a + 1, b), (a, b - 1))]
                if len(words) >= 25 and (b == a + 2 or min(shorter) < 25) and first.setdefault(tuple(words), (i, a)) != (i, a):
                    gone.update(range(a, b))
        out[i] = "".join(s for k, s in enumerate(own) if k not in gone)
    return out


def test_repeated_runs_equal_a_comparison_of_all_runs(spark):
    pick = random.Random(11)
    known = [" ".join("".join(pick.choices("abcdefgh", k=4)) for _ in range(pick.choice([6, 9, 30]))) + "." for _ in range(25)]
    docs = []
    for k in range(60):
        at = pick.randrange(20)
        own = [" ".join("".join(pick.choices("ijklmnop", k=4)) for _ in range(8)) + "." for _ in range(4)]
        docs.append((k, " ".join([*own[:2], *known[at:at + pick.randint(0, 5)], *own[2:]])))
    found = {r.doc_id: r.text for r in passages.without_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found == plain(docs)
