"""Fixing dominating sets never costs a sequence, compared with the true optimum."""

from __future__ import annotations

import random
from collections import Counter
from functools import lru_cache

from playerpulse.llm.packing import fix_dominating, plan_sequences


@lru_cache(maxsize=None)
def fewest(sizes: tuple[int, ...], capacity: int) -> int:
    """Fewest sequences for falling sizes, by trying every set for the longest."""
    if not sizes:
        return 0

    def sets(at: int, room: int):
        yield ()
        for i in range(at, len(sizes)):
            if sizes[i] <= room:
                yield from ((i, *more) for more in sets(i + 1, room - sizes[i]))

    left = (tuple(n for i, n in enumerate(sizes) if i and i not in chosen) for chosen in sets(1, capacity - sizes[0]))
    return 1 + min(fewest(rest, capacity) for rest in set(left))


def test_fixed_sets_keep_the_optimum():
    rng, fixed_any = random.Random(4), 0
    for _ in range(400):
        capacity = rng.choice([10, 17, 30])
        sizes = sorted((rng.randint(1, capacity) for _ in range(rng.randint(0, 9))), reverse=True)
        fixed, left = fix_dominating(Counter(sizes), capacity)
        times = sum(n for n, _ in fixed)
        fixed_any += times > 0
        assert times + fewest(tuple(sorted(left.elements(), reverse=True)), capacity) == fewest(tuple(sizes), capacity)
        plan = plan_sequences(Counter(sizes), capacity)
        assert all(sum(size * k for size, k in group) <= capacity for _, group in plan)
        assert sum((Counter({size: k * n for size, k in group}) for n, group in plan), Counter()) == Counter(sizes)
    assert fixed_any > 300
