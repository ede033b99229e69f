"""A run-length index of byte strings: where runs of the Burrows-Wheeler transform begin, and what follows from that.

Sort all suffixes of a set of strings and take the byte before each: that is the
transform.  Repetitive strings give long runs of equal bytes in it.  Inside a
run, a suffix and the one sorted before it continue the match of the two
suffixes that start a byte earlier.  So samples at the runs' borders suffice to
tell, for every position, how much its suffix shares with its neighbour.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Bytes that the first sorting key holds: nine bits for each, as the end of a string sorts before all bytes.
_KEY_BYTES = 7


def suffix_order(text: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Positions of ``text`` in the order of their suffixes, which end with their string, ``room`` bytes on.

    Equal suffixes stay in the order of their positions.  The sorted depth
    doubles with each pass, and only suffixes that still tie are sorted again.
    """
    n = len(text)
    key = np.zeros(n, np.uint64)
    for k in range(_KEY_BYTES):
        key <<= np.uint64(9)
        at = slice(0, max(n - k, 0))
        key[at] |= np.where(room[at] > k, text[k:].astype(np.uint64) + np.uint64(1), np.uint64(0))
    order = np.argsort(key, kind="stable")
    key, slots = key[order], np.arange(n)
    rank, depth, longest = np.zeros(n, np.int64), _KEY_BYTES, int(room.max(initial=0))
    while True:
        new = np.append(True, key[1:] != key[:-1])[:len(key)]
        rank[order[slots]] = np.maximum.accumulate(np.where(new, slots, 0))
        tied = ~(new & np.append(new[1:], True))
        slots = slots[tied]
        if not len(slots) or depth >= longest:
            return order
        at = order[slots]
        more = room[at] > depth
        key = rank[at] * (n + 1)
        key[more] += rank[at[more] + depth] + 1
        again = np.argsort(key, kind="stable")
        order[slots], key = at[again], key[again]
        depth *= 2


def shared_lengths(text: np.ndarray, room: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` share."""
    length, most = np.zeros(len(a), np.int64), np.minimum(room[a], room[b])
    going = np.flatnonzero(most > 0)
    while len(going):
        at = length[going]
        going = going[text[a[going] + at] == text[b[going] + at]]
        length[going] += 1
        going = going[length[going] < most[going]]
    return length


@dataclass
class RunIndex:
    """``order`` of all suffixes; for each run of the transform, the text position of the suffix at its head
    (``heads``, ascending) and the bytes that this shares with the suffix sorted before it (``shared``)."""

    order: np.ndarray
    heads: np.ndarray
    shared: np.ndarray

    def matching_statistics(self) -> np.ndarray:
        """For each position, the bytes its suffix shares with the one sorted before it: read off the last sample."""
        lengths = np.diff(np.append(self.heads, len(self.order)))
        return np.repeat(self.shared + self.heads, lengths) - np.arange(len(self.order))


def build_index(text: np.ndarray, ends: np.ndarray) -> RunIndex:
    """Index the strings that ``text`` holds one after another; ``ends`` says where each ends.  None is empty."""
    starts = np.append(0, ends[:-1])
    room = np.repeat(ends, ends - starts) - np.arange(len(text))
    order = suffix_order(text, room)
    before = np.where(np.isin(np.arange(len(text)), starts, assume_unique=True), -1, np.append(0, text[:-1]).astype(np.int16))
    transform = before[order]
    run = np.flatnonzero(np.append(True, (transform[1:] != transform[:-1]) | (transform[1:] < 0)))
    shared = np.zeros(len(run), np.int64)
    shared[1:] = shared_lengths(text, room, order[run[1:]], order[run[1:] - 1])
    by_place = np.argsort(order[run])
    return RunIndex(order, order[run][by_place], shared[by_place])


def repeats_earlier(text: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """For each position: does the ``length``-byte string that starts there also start at an earlier position?

    Suffixes that share ``length`` bytes with their neighbours stand together in
    sorted order, so each such group has one first position.
    """
    if not len(text):
        return np.zeros(0, bool)
    index = build_index(text, ends)
    group = np.flatnonzero(index.matching_statistics()[index.order] < length)
    first = np.minimum.reduceat(index.order, group)
    earlier = np.zeros(len(text), bool)
    earlier[index.order] = index.order != np.repeat(first, np.diff(np.append(group, len(text))))
    return earlier
