"""Groups among the items of one task; ``components`` finds those of whole tables."""

from __future__ import annotations

from fleetgrowth.operators.components import components

__all__ = ["components", "smallest_of"]


def smallest_of(count: int, pairs) -> list[int]:
    """For ``count`` items and pairs of their places, the first place that each is linked to."""
    root = list(range(count))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i, j in pairs:
        i, j = top(i), top(j)
        if i != j:
            root[max(i, j)] = min(i, j)
    return [top(i) for i in range(count)]
