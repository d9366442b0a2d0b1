"""Suffix arrays of byte strings in numpy, for texts of up to two million bytes."""

from __future__ import annotations

import numpy as np

#: Bits for a position; two ranks and a position share one sortable 64-bit word.
POSITION_BITS = 21
LONGEST = (1 << POSITION_BITS) - 2

_PLACE = np.uint64((1 << POSITION_BITS) - 1)
_SHIFT = np.uint64(POSITION_BITS)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``text`` (uint8) in their sorted order."""
    return _refined(text, len(text) + 4)[0]


def string_ranks(text: np.ndarray, length: int) -> np.ndarray:
    """For each position of ``text``, the rank of the ``length`` bytes there; equal strings share one."""
    return _refined(text, length)[1][:-1]


def _refined(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in the order of their first ``length`` bytes, and the rank of each.

    Larsson-Sadakane refinement: suffixes are first ordered by four bytes; then
    only groups that are still equal are sorted again, by the rank of what
    follows the part already compared, which doubles that part each time.
    """
    n = len(text)
    padded = np.zeros(n + 4, dtype=np.uint64)  # the end of the text sorts before any byte
    padded[:n] = text
    padded[:n] += np.uint64(1)
    key = np.arange(n, dtype=np.uint64)
    for i in range(min(4, length)):
        key |= padded[i:n + i] << np.uint64(POSITION_BITS + 9 * (3 - i))
    key.sort()
    order = (key & _PLACE).astype(np.int64)
    places = np.arange(n)
    rank = np.zeros(n + 1, dtype=np.uint64)
    compared = min(4, length)
    while len(places):
        starts = np.concatenate([[True], key[1:] >> _SHIFT != key[:-1] >> _SHIFT])
        rank[order[places]] = np.maximum.accumulate(np.where(starts, places, 0)) + 1
        if compared == length:
            break
        step = min(compared, length - compared)
        places = places[~(starts & np.concatenate([starts[1:], [True]]))]
        at = order[places]
        key = (rank[at] << np.uint64(2 * POSITION_BITS)) | (rank[np.minimum(at + step, n)] << _SHIFT)
        key |= at.astype(np.uint64)
        key.sort()
        order[places] = (key & _PLACE).astype(np.int64)
        compared += step
    return order, rank


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int, stripe: int = 64) -> np.ndarray:
    """Length, up to ``most``, of the prefix each suffix shares with the one before it in ``order``.

    Kasai's rule: from one position of the text to the next, the shared prefix
    shrinks by one byte at most.  Stripes of the text follow the rule side by side.
    """
    n = len(text)
    before = np.full(-(-n // stripe) * stripe, -1)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([text, np.zeros(stripe + most + 16, dtype=np.uint8)])
    words = np.ndarray((len(padded) - 8,), dtype="<u8", buffer=padded, strides=(1,))
    found = np.zeros(len(before), dtype=np.int64)
    first = np.arange(0, len(before), stripe)
    length = np.zeros(len(first), dtype=np.int64)
    for step in range(stripe):
        at, other = first + step, before[first + step]
        length = np.where(other >= 0, np.maximum(length - 1, 0), 0)
        active = np.flatnonzero((other >= 0) & (length < most))
        while len(active):
            shared = length[active]
            differ = words[at[active] + shared] ^ words[other[active] + shared]
            # The lowest set bit tells how many leading bytes agree.
            lowest = differ & (~differ + np.uint64(1))
            length[active] = shared + np.where(differ == 0, 8, np.bitwise_count(lowest - np.uint64(1)) // 8)
            active = active[(differ == 0) & (length[active] < most)]
        room = n - np.maximum(at, other)
        length = np.minimum(length, np.maximum(room, 0))
        found[at] = np.minimum(length, most)
    return found[order]


def find_strings(text: np.ndarray, order: np.ndarray, wanted: np.ndarray, starts: np.ndarray,
                 length: int) -> np.ndarray:
    """Whether each ``length``-byte string of ``wanted`` is among those of ``text``, by binary search.

    ``order`` has the starts of the strings of ``text``, sorted; ``starts`` those of ``wanted``.
    """
    def compare(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Sign of the difference between the strings of ``text`` at a and of ``wanted`` at b."""
        sign, open_ = np.zeros(len(a), dtype=np.int64), np.arange(len(a))
        for i in range(length):
            x, y = text[a[open_] + i].astype(np.int64), wanted[b[open_] + i].astype(np.int64)
            sign[open_] = np.sign(x - y)
            open_ = open_[x == y]
            if not len(open_):
                break
        return sign

    low, high = np.zeros(len(starts), dtype=np.int64), np.full(len(starts), len(order))
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        less = compare(order[middle], starts[open_]) < 0
        low[open_[less]] = middle[less] + 1
        high[open_[~less]] = middle[~less]
    inside = np.flatnonzero(low < len(order))
    hit = np.zeros(len(starts), dtype=bool)
    hit[inside] = compare(order[low[inside]], starts[inside]) == 0
    return hit
