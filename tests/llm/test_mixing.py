"""Source mixing with many sources: each stays within one block of its target."""

import random

from ledgerlens.llm import mixing


def test_each_of_300_sources_stays_within_one_block_of_its_target():
    pick = random.Random(5)
    parts = {k: pick.choice([1, 1, 2, 3, 7, 40]) for k in range(300)}
    slots, total = mixing.cycle(parts), sum(parts.values())
    assert sorted(t for own in slots.values() for t in own) == [*range(total)]
    for k, own in slots.items():
        for j, t in enumerate(own):  # j blocks before slot t, j + 1 after it
            assert abs(t * parts[k] / total - j) < 1 and abs((t + 1) * parts[k] / total - j - 1) < 1


def test_every_block_of_300_sources_has_a_slot_of_its_own():
    blocks = {k: 1 + k % 17 for k in range(300)}
    used = []
    for k, low, high, base, cycle, slots in mixing.schedule(dict.fromkeys(blocks, 3), blocks):
        used += [base + (j - low) // len(slots) * cycle + slots[(j - low) % len(slots)] for j in range(low, high)]
    assert sorted(used) == [*range(sum(blocks.values()))]
