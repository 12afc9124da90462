"""K-way merge of sorted runs using a loser tree (Knuth, volume 3, section 5.4.1)."""

from collections.abc import Iterable, Iterator, Sequence
from typing import TypeVar

Item = TypeVar("Item")


def merge_runs(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Yield all items in sorted order, with ties going to the earlier run. Items must not be None.

    Each internal node stores the run that lost its comparison. When the winning run advances, only
    the comparisons on its path to the root are repeated: one for each of the log2(k) levels.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    n_runs = len(iterators)
    if not n_runs:
        return

    def precedes(run: int, other: int) -> bool:
        if heads[run] is None or heads[other] is None:
            return heads[other] is None
        return heads[run] <= heads[other] if run < other else heads[run] < heads[other]

    # Node n has children 2n and 2n + 1, and run r is the leaf at index n_runs + r.
    losers = [0] * n_runs
    winners = [0] * n_runs + list(range(n_runs))
    for node in range(n_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )

    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = n_runs + winner
        while node := node // 2:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
