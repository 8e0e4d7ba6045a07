"""Suffix arrays of integer strings by grouping suffixes with equal Lyndon prefixes."""

from __future__ import annotations


def lyndon_groups(text: list[int]) -> tuple[list[list[int]], list[int]]:
    """Group suffixes by their longest Lyndon prefix.

    Returns the groups in descending order and, for each suffix, the nearest one
    to its left in a lower group (-1 if there is none).  Groups are taken from
    the highest down.  A suffix of the group at hand ends the prefix of the
    suffix that its previous-smaller pointer names, which thereby grows and moves
    to a new group just above its old one.
    """
    members: list[list[int]] = [[] for _ in range(max(text) + 1)]
    for i, sign in enumerate(text):
        members[sign].append(i)
    below = [g - 1 for g in range(len(members))]
    above = [*range(1, len(members)), -1]
    group = list(text)
    left = list(range(-1, len(text) - 1))
    right = list(range(1, len(text) + 1))
    smaller = [-1] * len(text)
    done, now = [], len(members) - 1
    while now >= 0:
        own = [i for i in members[now] if group[i] == now]
        grown: dict[int, int] = {}
        for i in own:
            before = left[i]
            if before >= 0 and group[before] == now:
                before = smaller[before]
            smaller[i] = before
            if before >= 0:
                grown[before] = grown.get(before, 0) + 1
        for i in own:
            before, after = left[i], right[i]
            if before >= 0:
                right[before] = after
            if after < len(text):
                left[after] = before
        moved: dict[tuple[int, int], list[int]] = {}
        for i, times in grown.items():
            moved.setdefault((times, group[i]), []).append(i)
        for (_, old), some in sorted(moved.items(), reverse=True):  # more repeats stand higher, so they are put in first
            new = len(members)
            members.append(some)
            below.append(old)
            above.append(above[old])
            if above[old] >= 0:
                below[above[old]] = new
            above[old] = new
            for i in some:
                group[i] = new
        if own:
            done.append(own)
        now = below[now]
    return done, smaller


def suffix_array(text: list[int]) -> list[int]:
    """Starts of all suffixes of ``text`` in ascending order; signs are whole numbers from 1.

    With the groups known, each suffix in order emits those whose Lyndon prefix
    ends where it begins, each to the next free place of its group.
    """
    if not text:
        return []
    groups, smaller = lyndon_groups([*text, 0])
    place, free = [0] * (len(text) + 1), []
    for number, own in enumerate(reversed(groups)):
        free.append(free[-1] + len(last) if free else 0)
        last = own
        for i in own:
            place[i] = number
    order, put = [-1] * (len(text) + 1), [False] * (len(text) + 1)
    order[0], put[len(text)] = len(text), True
    for at in range(len(order)):
        i = order[at] - 1
        while i >= 0 and not put[i]:
            order[free[place[i]]] = i
            free[place[i]] += 1
            put[i] = True
            i = smaller[i]
    return order[1:]
