"""Suffix arrays of many small texts at once, by grouping suffixes under their Lyndon prefixes.

The longest Lyndon prefix of a suffix ends where the next smaller suffix starts. Suffixes are first
grouped by their first symbol. Groups are then taken in descending order. Each member points to the
nearest earlier suffix of a lower group, whose Lyndon prefix goes on with the member's; those pointed to
leave their group for new ones just above it. In the end groups are in the order of their suffixes, and
within a group the order is that of what follows the common prefix.

All texts advance together, one group each a step, so the work is done on arrays.
"""

from __future__ import annotations

import numpy as np


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one after another."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


def breaks(*keys: np.ndarray) -> np.ndarray:
    """Places where a new run of equal keys begins."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for k in keys:
        new[1:] |= k[1:] != k[:-1]
    return np.flatnonzero(new)


def lyndon_groups(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes by group, the place of each suffix's group in that order, and the lengths of the Lyndon prefixes."""
    n = len(symbols)
    of = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.argsort(of * (int(symbols.max(initial=0)) + 1) + symbols, kind="stable")
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    begins = breaks(of[order], symbols[order])
    sizes = np.diff(np.append(begins, n))
    end = np.zeros(n, np.int64)
    end[begins] = begins + sizes
    group = np.full(n + 1, -1)  # the last one stands before all texts
    group[order] = np.repeat(begins, sizes)
    length = np.ones(n, np.int64)
    smaller = np.arange(n) - 1  # an earlier suffix; none between is of a lower group
    moving = np.zeros(n, bool)
    lows, tops = first[:-1].copy(), first[1:].copy()
    lows, tops = lows[tops > lows], tops[tops > lows]

    while len(tops):
        at = group[order[tops - 1]]
        sizes = tops - at
        members = order[ranges(at, sizes)]
        own, open_ = np.repeat(at, sizes), members
        while len(open_):
            before = smaller[open_]
            higher = group[before] >= own
            open_, own = open_[higher], own[higher]
            smaller[open_] = smaller[before[higher]]
        before = smaller[members]
        inside = before >= np.repeat(lows, sizes)
        if inside.any():
            longer, which, times = np.unique(before[inside], return_index=True, return_counts=True)
            length[longer] += times * length[members[inside][which]]
            regroup(longer, times, order, place, group, end, moving)
        going = at > lows
        lows, tops = lows[going], at[going]
    return order, group[:n], length


def regroup(longer, times, order, place, group, end, moving) -> None:
    """Move suffixes to new groups right above their old ones, those whose prefix grew most to the top."""
    by = np.lexsort((times, group[longer]))
    longer, times = longer[by], times[by]
    old = group[longer]
    each = breaks(old)
    sizes = np.diff(np.append(each, len(old)))
    rest = end[old[each]] - sizes  # where the part that stays ends
    target = ranges(rest, sizes)
    left = place[longer]
    there = order[target]
    moving[longer] = True
    displaced = there[~moving[there]]
    moving[longer] = False
    free = left[left < np.repeat(rest, sizes)]
    order[free], place[displaced] = displaced, free
    order[target], place[longer] = longer, target
    new = breaks(old, times)
    sizes = np.diff(np.append(new, len(old)))
    group[longer] = np.repeat(target[new], sizes)
    end[old[each]] = rest
    end[target[new]] = target[new] + sizes


def suffix_array(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The suffixes of each text in order, text after text.

    ``first`` has the place of each text's first symbol and the end of the last text. The last symbol of a text
    must be smaller than its others.
    """
    order, group, length = lyndon_groups(symbols, first)
    n = len(symbols)
    if not n:
        return order
    rank = np.empty(n, np.int64)
    rank[order] = np.arange(n)
    settled = np.bincount(group, minlength=n)[group] == 1
    left = np.flatnonzero(~settled)
    # a prefix may repeat: how often, and the suffix after the repetition
    after, times = np.minimum(np.arange(n) + length, n - 1), np.ones(n, np.int64)
    again = left
    while len(again):
        again = again[group[after[again]] == group[again]]
        times[again], after[again] = times[again] + times[after[again]], after[after[again]]
    while len(left):
        waits = np.zeros(n, bool)
        waits[group[left[~settled[after[left]]]]] = True
        ready = ~waits[group[left]]
        chosen, left = left[ready], left[~ready]
        chosen = chosen[np.lexsort((rank[after[chosen]], times[chosen], group[chosen]))]
        begins = breaks(group[chosen])
        sizes = np.diff(np.append(begins, len(chosen)))
        rank[chosen] = ranges(group[chosen[begins]], sizes)
        settled[chosen] = True
    order[rank] = np.arange(n)
    return order


def common_with_previous(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix, how many symbols it shares with the one before it in ``order``; compares only where no neighbour tells."""
    n = len(symbols)
    previous = np.full(n, -1)
    previous[order[1:]] = order[:-1]
    follows = np.zeros(n, bool)
    follows[1:] = (previous[1:] == previous[:-1] + 1) & (previous[:-1] >= 0) & (symbols[:-1] == symbols[previous[:-1]])
    heads = np.flatnonzero(~follows)
    shared = np.zeros(len(heads), np.int64)
    padded = np.append(symbols, -1)
    open_ = np.flatnonzero(previous[heads] >= 0)
    while len(open_):
        a = heads[open_] + shared[open_]
        b = previous[heads[open_]] + shared[open_]
        open_ = open_[(padded[a] == padded[b]) & (a < n) & (b < n)]
        shared[open_] += 1
    return np.repeat(shared + heads, np.diff(np.append(heads, n))) - np.arange(n)
