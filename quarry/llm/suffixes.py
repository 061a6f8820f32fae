"""Suffix order in linear steps, by grouping before sorting.

First, suffixes are grouped by their Lyndon prefix (the longest prefix that is smaller than all its
own suffixes). Groups are taken in descending order; each suffix of a group points to the nearest one
before it that lies in a lower group, whose prefix thereby grows by the group's prefix once per
pointer. Members of a lower group that grew differently part, more growth ranking higher. Then the
groups are read in ascending order, and each suffix read settles the places of those it points back
to. No suffix is renamed and nothing is sorted recursively.
"""

from __future__ import annotations

from collections.abc import Sequence


def suffix_order(symbols: Sequence[int]) -> list[int]:
    """Starts of all suffixes in ascending order.

    The last symbol must be smaller than all others and occur once. An empty input has no suffixes.
    """
    n = len(symbols)
    if n == 0:
        return []
    order = sorted(range(n), key=symbols.__getitem__)
    place = [0] * n
    group = [0] * n  # first place of the group a suffix is in
    stop = [0] * n  # by first place: the place after a group's last
    first, previous = 0, None
    for at, suffix in enumerate(order):
        place[suffix] = at
        if symbols[suffix] != previous:
            stop[first] = at
            first, previous = at, symbols[suffix]
        group[suffix] = first
    stop[first] = n

    before = [-1] * n
    end = n
    while end:
        first = group[order[end - 1]]
        growth: dict[int, int] = {}
        for suffix in sorted(order[first:end]):
            lower = suffix - 1
            while lower >= 0 and group[lower] >= first:
                lower = before[lower]
            before[suffix] = lower
            if lower >= 0:
                growth[lower] = growth.get(lower, 0) + 1
        end = first
        if not growth:
            continue
        by_times: dict[int, list[int]] = {}
        for suffix, times in growth.items():
            by_times.setdefault(times, []).append(suffix)
        for times in sorted(by_times, reverse=True):
            ends: dict[int, int] = {}
            for suffix in by_times[times]:
                own = group[suffix]
                last = stop[own] - 1
                ends.setdefault(own, last + 1)
                at, other = place[suffix], order[last]
                order[at], order[last] = other, suffix
                place[other], place[suffix] = at, last
                stop[own] = last
            for suffix in by_times[times]:
                group[suffix] = stop[group[suffix]]
            for own, old in ends.items():
                stop[stop[own]] = old

    free = list(range(n))
    settled = bytearray(n)
    out = [n - 1] * n
    free[0] = 1
    settled[n - 1] = 1
    for at in range(n):
        suffix = out[at] - 1
        while suffix >= 0 and not settled[suffix]:
            own = group[suffix]
            out[free[own]] = suffix
            free[own] += 1
            settled[suffix] = 1
            suffix = before[suffix]
    return out
