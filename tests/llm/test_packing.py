"""Packing of short pieces leaves little room empty."""

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm import packing


@pytest.mark.parametrize("sizes", [[17] * 6000, [3] * 9000, [random.Random(k).choice([5, 17, 33, 130, 600]) for k in range(5000)]])
def test_short_pieces_leave_under_two_percent_empty(spark, sizes):
    frame = spark.createDataFrame([*enumerate(sizes)], "doc_id long, length long").repartition(3)
    places = defaultdict(list)
    rows = packing.assign_sequences(frame).collect()
    assert sorted((r.doc_id, r.length) for r in rows) == [*enumerate(sizes)]
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for own in places.values():
        at = 0
        for offset, n in sorted(own):
            assert offset == at
            at += n
        assert at <= 2048
    assert sum(sizes) >= 0.98 * 2048 * (len(places) - 1)


def test_token_ids_stay_stored_while_lengths_are_packed(spark, monkeypatch):
    sent, bundled = [], packing._bundled
    monkeypatch.setattr(packing, "_bundled", lambda rows, *sizes: sent.extend(rows.columns) or bundled(rows, *sizes))
    pieces = spark.createDataFrame([(k, 100 + k, bytes(4 * (100 + k))) for k in range(50)], "doc_id long, length long, ids binary")
    rows = packing.assign_sequences(pieces).collect()
    assert sorted((r.doc_id, r.length, len(r.ids)) for r in rows) == [(k, 100 + k, 4 * (100 + k)) for k in range(50)]
    assert "ids" not in sent and "length" in sent


def test_words_of_any_letters_and_marks_encode_as_in_whole_texts():
    from tokenizers import Tokenizer

    path, pick = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), random.Random(2)
    plain, encoder = Tokenizer.from_file(path), packing.WordEncoder(path, remember=50)
    # Odd texts made up for the test.
    letters = "aAbéÉéΣσςİß'.,!$s t\n \u001c9漢가<|>"
    texts = ["".join(pick.choices(letters, k=pick.randrange(60))) for _ in range(2000)] + ["x <|startoftext|> Y", "", None]
    for k in range(0, len(texts), 500):
        for text, ids in zip(texts[k:k + 500], encoder.encode(pa.array(texts[k:k + 500], pa.string())), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids
