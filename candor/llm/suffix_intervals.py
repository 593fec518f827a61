"""Maximal repeats among many byte strings, by scanning the common-prefix intervals of a suffix array.

Only suffixes that share their first ``length`` bytes with another can begin a repeat, so callers number such
groups first. Within a group suffixes are sorted by what follows; neighbours then share the longest prefixes, and
one pass with a stack yields every interval of suffixes that share more than those around it. What an interval
shares cannot be extended to the right. It cannot be extended to the left either if the bytes before its
occurrences differ, or if one of them begins its string.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

TAIL = 80  # bytes compared after the first ``length``, a multiple of eight


class Repeats(NamedTuple):
    """Repeat i has ``length[i]`` bytes and stands at the suffixes ``order[first[i]:last[i] + 1]``."""

    length: np.ndarray
    first: np.ndarray
    last: np.ndarray
    order: np.ndarray


def intervals(shared: list[int]) -> Iterator[tuple[int, int, int]]:
    """Common-prefix intervals of sorted suffixes: (bytes shared, first, last).

    ``shared[i]`` is what suffixes i - 1 and i share, and -1 where a group begins.
    """
    open_at = [(-1, 0)]
    for i, now in enumerate([*shared[1:], -1], 1):
        first = i - 1
        while open_at[-1][0] > now:
            depth, first = open_at.pop()
            yield depth, first, i - 1
        if open_at[-1][0] < now:
            open_at.append((now, first))


def maximal_repeats(data: np.ndarray, start: np.ndarray, room: np.ndarray, left: np.ndarray, group: np.ndarray, length: int) -> Repeats:
    """The maximal repeats of at least ``length`` bytes.

    Suffix i starts at ``start[i]`` of ``data``, has ``room[i]`` (at most ``TAIL``) bytes after the first ``length``, the
    byte ``left[i]`` before it (-1 at the beginning of a string), and shares ``length`` bytes with its ``group``.
    """
    if not len(start):
        return Repeats(*[np.zeros(0, np.int64)] * 4)
    padded = np.concatenate([data, np.zeros(length + TAIL, np.uint8)])
    tail = np.lib.stride_tricks.sliding_window_view(padded, TAIL)[start + length]
    tail[np.arange(TAIL) >= room[:, None]] = 0
    order = np.lexsort([room, *tail.view(">u8").T[::-1], group])
    tail, room, left, group = tail[order], room[order], left[order], group[order]
    differ = tail[1:] != tail[:-1]
    shared = np.minimum(np.where(differ.any(axis=1), differ.argmax(axis=1), TAIL), np.minimum(room[1:], room[:-1]))
    shared[group[1:] != group[:-1]] = -1
    found = np.array(list(intervals([-1, *shared.tolist()])), np.int64).reshape(-1, 3)
    edges = np.append(0, np.cumsum((left[1:] != left[:-1]) | (left[1:] < 0)))
    found = found[(edges[found[:, 2]] > edges[found[:, 1]]) | (left[found[:, 1]] < 0)]
    return Repeats(found[:, 0] + length, found[:, 1], found[:, 2], order)
