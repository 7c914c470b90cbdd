"""Language models: sums over all segmentations of short and long words, and learning without usable ids."""

import itertools
import math
import os
import random

import numpy as np
import pytest

from ledgerlens.llm import language


def plain_log(model, pieces, word):
    """Log of the sum over all segmentations, by the plain recurrence with whole numbers of any size as scale."""
    place = {p: k for k, p in enumerate(sorted({*pieces}))}
    text, sums = "▁" + word, [0.0]
    for end in range(1, len(text) + 1):
        parts = []
        for n in range(1, min(end, 20) + 1):
            piece = text[end - n:end]
            chance = model.chances[place[piece], 0] if piece in place else model.chances[-1, 0] if n == 1 else 0
            if chance:
                parts.append(sums[end - n] + math.log(chance))
        most = max(parts)
        sums.append(most + math.log(sum(math.exp(p - most) for p in parts)))
    return sums[-1]


def test_sums_cover_all_segmentations_of_words_of_any_length():
    pieces = ["▁", "▁a", "a", "b", "ab", "ba", "abbabbab", "abbabbabbabbabba", "▁bbbbb"]
    model, pick = language.Segmenter(pieces, languages=2), random.Random(1)
    words = ["".join(pick.choices("abbaéc", k=n)) for n in (1, 2, 5, 12, 39, 40, 41, 60, 700)] + ["abb" * 400, "b" * 90]
    model.learn(words, np.array([[k + 1, 3] for k in range(len(words))], float))
    assert model.chances[:-1].sum(axis=0) == pytest.approx([1, 1])
    assert model.score(words)[:, 0] == pytest.approx([plain_log(model, pieces, w) for w in words])


def test_learning_needs_no_ids(spark):
    alphabets = {"xx": "aeioklmn", "yy": "uyäöbdgh"}
    pick, rows = random.Random(7), []
    for k, (name, letters) in zip(range(60), itertools.cycle(alphabets.items())):
        rows.append((k, " ".join("".join(pick.choices(letters, k=5)) for _ in range(30)), name))
    pieces = language.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for ids in [None] * 60, [1] * 60:
        docs = spark.createDataFrame([(i, t, x) for i, (_, t, x) in zip(ids, rows)], "doc_id long, text string, lang string")
        languages, model = language.fit(docs, pieces)
        found = language.identify(docs.withColumn("doc_id", docs.lang), languages, model).collect()
        assert languages == ["xx", "yy"] and all(r.doc_id == r.lang_pred for r in found)
