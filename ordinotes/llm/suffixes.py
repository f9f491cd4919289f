"""Suffix arrays by linear grouping construction.

The Lyndon prefix of a suffix ends where the next smaller suffix begins.  Suffixes
with equal Lyndon prefixes form a group, and the order of the groups is that of
the prefixes.

First, groups are refined from the highest down.  Each suffix knows the previous
smaller suffix.  A finished group's prefix continues the prefixes of the suffixes that
its members point to, so these move up, out of their own group, into a new one.

Then the suffixes are emitted in order.  A suffix whose Lyndon prefix is followed by the
suffix just emitted is the next one of its group.  Nothing is renamed, and no
shorter text is sorted on the way.
"""

from __future__ import annotations

import numpy as np


def previous_smaller(text: list[int]) -> list[int]:
    """For each suffix the start of the nearest smaller one to its left, or -1.

    Suffixes with equal first symbols are compared by slices that double, so the time is linear
    for texts whose repeats within reach are short, such as joined passages.
    """
    previous = []
    add = previous.append
    for i, symbol in enumerate(text):
        j = i - 1
        while j >= 0:
            other = text[j]
            if other > symbol:
                j = previous[j]
                continue
            if other == symbol:
                length = 4
                while (a := text[j + 1:j + length]) == (b := text[i + 1:i + length]):
                    length *= 2
                if a > b:
                    j = previous[j]
                    continue
            break
        add(j)
    return previous


def _lyndon_groups(text: list[int], previous: list[int]) -> tuple[list[int], dict[int, int]]:
    """Group of each suffix, and for each group the number of suffixes in lower groups."""
    values, first = np.unique(np.array(text, dtype=np.int64), return_inverse=True)
    group = first.tolist()
    size = np.bincount(first).tolist()
    order = np.argsort(first, kind="stable")
    members = [m.tolist() for m in np.split(order, np.cumsum(size)[:-1])]
    lower = list(range(-1, len(values) - 1))
    upper = list(range(1, len(values) + 1))
    top = len(values) - 1
    upper[top] = -1

    def move_up(g: int, some: list[int]) -> None:
        """Put some members of a group into a new one directly above it."""
        new = len(size)
        size.append(len(some))
        size[g] -= len(some)
        members.append(some)
        above = upper[g]
        lower.append(g)
        upper.append(above)
        upper[g] = new
        lower[above] = new
        for i in some:
            group[i] = new

    visited = []
    g = top
    while g >= 0:
        if size[g] == 1:
            visited.append(g)
            own = members[g]
            i = own[0] if len(own) == 1 else next(i for i in own if group[i] == g)
            p = previous[i]
            if p >= 0 and size[group[p]] > 1:
                move_up(group[p], [p])
        elif size[g]:
            visited.append(g)
            times: dict[int, int] = {}
            for i in members[g]:
                if group[i] == g and (p := previous[i]) >= 0:
                    times[p] = times.get(p, 0) + 1
            alike: dict[tuple[int, int], list[int]] = {}
            for p, n in times.items():
                if size[group[p]] > 1:
                    alike.setdefault((-n, group[p]), []).append(p)
            # Suffixes that this prefix continues more often are higher, so they move first.
            for (_, parent), some in sorted(alike.items()) if len(alike) > 1 else alike.items():
                if len(some) < size[parent]:
                    move_up(parent, some)
        g = lower[g]
    starts, total = {}, 0
    for g in reversed(visited):
        starts[g] = total
        total += size[g]
    return group, starts


def suffix_array(text: list[int]) -> list[int]:
    """Starts of all suffixes of ``text`` in ascending order; a suffix precedes its continuations."""
    n = len(text)
    if not n:
        return []
    previous = previous_smaller(text)
    group, free = _lyndon_groups(text, previous)
    out = [0] * n

    # The last suffix and those that end with it have nothing smaller behind them.
    i, end = n - 1, -1
    for at in range(n):
        while i != end:
            g = group[i]
            out[free[g]] = i
            free[g] += 1
            i = previous[i]
        i = out[at]
        end = previous[i]
        i -= 1
    return out
