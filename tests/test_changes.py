"""Change points against trying every way to cut a series, and planted shifts found to the day."""

import random
from itertools import combinations
from statistics import median

import pytest

from waterline.operators import changes

rng = random.Random(6)


def brute(values, shortest, penalty):
    steps = median(abs(a - b) for a, b in zip(values, values[1:]))
    options = []
    for count in range(len(values) // shortest):
        for at in combinations(range(shortest, len(values) - shortest + 1), count):
            ends = [0, *at, len(values)]
            if all(b - a >= shortest for a, b in zip(ends, ends[1:])):
                spread = sum(abs(x - median(values[a:b])) for a, b in zip(ends, ends[1:]) for x in values[a:b])
                options.append((spread + count * penalty * max(steps, 1), count, list(at)))
    return min(options)[2]


@pytest.mark.parametrize("span", [3, 12])
def test_equals_trying_every_cut(span):
    for _ in range(150):
        n, level = rng.randint(6, 13), 0
        values = []
        for _ in range(n):
            level = rng.choice([level] * 5 + [rng.randint(0, 60)])
            values.append(level + rng.randint(0, span))
        assert changes.cuts(values, 3, 2) == brute(values, 3, 2), values


def test_planted_shift_and_steady_use():
    steady = [10_000 + rng.randint(-900, 900) for _ in range(60)]
    assert changes.cuts(steady, least=100) == []
    assert changes.cuts([x + 9_000 * (k >= 31) for k, x in enumerate(steady)], least=100) == [31]
    assert changes.cuts([0] * 13, least=100) == [] and changes.cuts([0] * 7 + [5000] * 7, least=100) == [7]
