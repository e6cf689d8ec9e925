"""Merging sorted runs of lines, and finding a place in one."""

from __future__ import annotations

import mmap
from collections.abc import Iterator


def merge_sorted(runs: list[Iterator[bytes]]) -> Iterator[bytes]:
    """Merge any number of sorted runs through a loser tree.

    Each inner node keeps the loser of the match played there, so taking the
    next line replays one path of the tree: log2(k) comparisons for k runs. Equal
    lines come in the order of their runs.
    """
    k = len(runs)
    heads = [next(run, None) for run in runs]
    losers = [-1] * k  # of nodes 1 to k - 1; the overall winner is at 0

    def beats(a: int, b: int) -> bool:
        return heads[b] is None or (heads[a] is not None and (heads[a], a) < (heads[b], b))

    def replay(leaf: int) -> None:
        winner, node = leaf, (leaf + k) // 2
        while node:
            if losers[node] < 0:  # the first to arrive waits for its opponent
                losers[node] = winner
                return
            if beats(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
        losers[0] = winner

    for leaf in range(k):
        replay(leaf)
    while k and heads[losers[0]] is not None:
        winner = losers[0]
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        replay(winner)


def first_line_from(data: bytes | mmap.mmap, bound: bytes) -> int:
    """Where in a sorted file the first line not below ``bound`` starts."""
    low, high = 0, len(data)
    while low < high:
        start = data.rfind(b"\n", 0, (low + high) // 2) + 1
        end = data.find(b"\n", start) + 1
        if data[start:end] < bound:
            low = end
        else:
            high = start
    return low
