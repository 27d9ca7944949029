"""K-way merge of sorted runs using a loser tree (Knuth, volume 3), with one comparison per level for each item."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import TypeVar

Item = TypeVar("Item")


def merge_runs(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Yield the items of all sorted runs in order, breaking ties by the earlier run. Items must not be None."""
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)

    def precedes(i: int, j: int) -> bool:
        if heads[i] is None or heads[j] is None:
            return heads[j] is None
        return heads[i] <= heads[j] if i < j else heads[i] < heads[j]

    # Run r is leaf num_runs + r. Each internal node stores the loser of the comparison between its children's winners.
    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )

    winner = winners[1] if num_runs else None
    while winner is not None and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (num_runs + winner) // 2
        while node:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
