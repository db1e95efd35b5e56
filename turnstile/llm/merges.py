"""Byte-pair merges: the lowest-ranked neighbours join until none can."""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Sequence

Rank = Callable[[object, object], float]
NEVER = math.inf
SHORT = 64


def merge(symbols: Sequence, rank: Rank) -> list:
    """``symbols`` after all merges, joined with ``+``.

    ``rank`` gives a pair's place in the merge order, or ``NEVER``. Equal ranks
    join from left to right.
    """
    return _merge_short(list(symbols), rank) if len(symbols) <= SHORT else _merge_long(list(symbols), rank)


def _merge_short(parts: list, rank: Rank) -> list:
    """Looks for the lowest rank anew after each merge: quickest for words, slow for long runs."""
    ranks = [rank(a, b) for a, b in zip(parts, parts[1:])]
    while ranks:
        lowest = min(ranks)
        if lowest == NEVER:
            break
        i = ranks.index(lowest)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del ranks[i]
        if i < len(ranks):
            ranks[i] = rank(parts[i], parts[i + 1])
        if i:
            ranks[i - 1] = rank(parts[i - 1], parts[i])
    return parts


def _merge_long(parts: list, rank: Rank) -> list:
    """Keeps the pairs in a heap, so a run of a million characters takes seconds."""
    end = len(parts)
    after = list(range(1, end + 1))
    before = list(range(-1, end - 1))
    version = [0] * end
    queue: list[tuple[float, int, int, int]] = []

    def offer(i: int) -> None:
        if i >= 0 and after[i] < end:
            r = rank(parts[i], parts[after[i]])
            if r != NEVER:
                heapq.heappush(queue, (r, i, version[i], version[after[i]]))

    for i in range(end):
        offer(i)
    while queue:
        _, i, mine, its = heapq.heappop(queue)
        j = after[i]
        if parts[i] is None or version[i] != mine or j >= end or version[j] != its:
            continue  # one of the two has joined another neighbour meanwhile
        parts[i] = parts[i] + parts[j]
        parts[j] = None
        version[i] += 1
        version[j] = -1
        after[i] = after[j]
        if after[i] < end:
            before[after[i]] = i
        offer(i)
        offer(before[i])
    return [part for part in parts if part is not None]
