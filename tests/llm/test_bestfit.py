"""Best-fit packing: valid places, whole documents, and about as few sequences as packing all pieces at once."""

import random
from collections import defaultdict

import numpy as np
import pytest

from ledgerlens.llm import bestfit


def packed(spark, sizes, length):
    frame = spark.createDataFrame([(k, n, "x") for k, n in enumerate(sizes)], "piece long, length long, sequence string").repartition(5)
    rows = bestfit.assign_best_fit(frame, length).collect()
    assert sorted((r.piece, r.length) for r in rows) == list(enumerate(sizes))
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for own in places.values():
        ends = [0]
        for offset, n in sorted(own):
            assert offset == ends[-1]
            ends.append(offset + n)
        assert ends[-1] <= length
    return len(places)


@pytest.mark.parametrize(("together", "more"), [(60, 0.05), (50_000, 0)])
def test_few_sequences_in_many_parts_and_in_one(spark, monkeypatch, together, more):
    monkeypatch.setattr(bestfit, "TOGETHER", together)
    pick = random.Random(together)
    mixed = [min(100, int(pick.paretovariate(0.8) * 3)) for _ in range(900)]
    bins, _ = bestfit.best_fit(np.array(mixed), 100)
    assert packed(spark, mixed, 100) <= (bins.max() + 1) * (1 + more)
    # Nothing fits beside anything else, so no round can save a sequence.
    assert packed(spark, [60] * 200, 100) == 200


def test_best_fit_takes_the_fullest_bin_that_fits():
    sizes = np.array([7, 6, 3, 2, 5, 4, 3])
    bins, offsets = bestfit.best_fit(sizes, 10)
    assert bins.tolist() == [0, 1, 0, 2, 2, 1, 2] and offsets.tolist() == [0, 0, 7, 8, 0, 6, 5]


def test_empty_table(spark):
    assert bestfit.assign_best_fit(spark.createDataFrame([], "length long, text string")).count() == 0
