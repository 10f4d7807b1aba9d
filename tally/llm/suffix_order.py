"""Suffix sorting in linear time by grouping suffixes by their Lyndon prefixes."""

from __future__ import annotations


def suffix_order(text: bytes) -> list[int]:
    """The starts of all suffixes of ``text`` in ascending order, the empty one first.

    Suffixes are first in groups by their first byte.  From the greatest group
    down, each suffix points to the nearest one before it that is in a lower group.
    Those pointed to move into new groups right above their old ones, higher the
    more pointers they got.  In the end each group has a Lyndon word as common
    prefix, and the order within the groups follows from the pointers alone.
    """
    size = len(text) + 1
    group = [code + 1 for code in text]
    group.append(0)
    members: list[list[int]] = [[] for _ in range(257)]
    for i, code in enumerate(group):
        members[code].append(i)
    below, above = list(range(-1, 256)), list(range(1, 258))
    above[256] = -1

    done = bytearray(size)
    before = [-1] * size
    current = 256
    while current >= 0:
        own = members[current] = sorted(i for i in members[current] if group[i] == current)
        for i in own:
            done[i] = 1
        pointers: dict[int, int] = {}
        for i in own:
            j = i - 1
            while j >= 0 and done[j]:
                j = before[j]
            before[i] = j
            if j >= 0:
                pointers[j] = pointers.get(j, 0) + 1
        by_number: dict[int, list[int]] = {}
        for j, number in pointers.items():
            by_number.setdefault(number, []).append(j)
        for number in sorted(by_number, reverse=True):
            moved: dict[int, int] = {}
            for j in by_number[number]:
                old = group[j]
                if old not in moved:
                    new = moved[old] = len(members)
                    members.append([])
                    below.append(old)
                    above.append(above[old])
                members[moved[old]].append(j)
            for old, new in moved.items():
                below[above[old]] = new
                above[old] = new
                for j in members[new]:
                    group[j] = new
        current = below[current]

    place = [0] * len(members)
    current, first = 0, 0
    while current >= 0:
        place[current] = first
        first += len(members[current])
        current = above[current]
    order = [-1] * size
    order[0] = size - 1
    placed = bytearray(size)
    for i in range(size):
        j = order[i] - 1
        while j >= 0 and not placed[j]:
            placed[j] = 1
            order[place[group[j]]] = j
            place[group[j]] += 1
            j = before[j]
    return order
