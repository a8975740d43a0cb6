"""Order the suffixes of a byte string by a difference cover.

The places that are 1 or 2 modulo 3 form a difference cover: for any two
places, some shift of 0, 1 or 2 leads both into it.  Their triples of symbols
are sorted and named, the string of names is ordered by recursion, and the
remaining third is merged in by one or two symbols and the order of what
follows.
"""

from __future__ import annotations

import numpy as np


def suffix_ranks(symbols: np.ndarray, depth: int) -> np.ndarray:
    """A number for each suffix of ``symbols`` (all at least 1), in lexical order.

    Suffixes that differ in their first ``depth`` symbols are told apart;
    others may stand in any order among themselves.  Strings may have up to
    2**20 symbols, so that three names fit into 64 bits.
    """
    n = len(symbols)
    names = np.unique(symbols, return_inverse=True)[1].astype(np.int64) + 1
    if depth <= 1 or n < 3 or names.max() == n:
        return names
    text = np.concatenate([names, np.zeros(4, np.int64)])
    base = int(names.max()) + 1
    # With n = 1 modulo 3, an empty triple keeps the two halves of the names apart.
    one, two, zero = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3), np.arange(0, n, 3)
    cover = np.concatenate([one, two])
    triples = np.unique((text[cover] * base + text[cover + 1]) * base + text[cover + 2], return_inverse=True)[1] + 1
    order = np.argsort(suffix_ranks(triples, -(-depth // 3)) if triples.max() < len(cover) else triples, kind="stable")
    rank = np.zeros(n + 4, np.int64)
    rank[cover[order]] = np.arange(1, len(cover) + 1)
    rank[n:] = 0
    top = len(cover) + 1

    by_one = lambda at: text[at] * top + rank[at + 1]
    by_two = lambda at: (text[at] * base + text[at + 1]) * top + rank[at + 2]
    one = one[one < n]
    zero_one, zero_two = by_one(zero), by_two(zero)
    one_keys, two_keys = by_one(one), by_two(two)
    result = np.zeros(n, np.int64)
    own = np.empty(len(zero), np.int64)
    own[np.argsort(zero_one, kind="stable")] = np.arange(len(zero))
    result[zero] = own + np.searchsorted(np.sort(one_keys), zero_one) + np.searchsorted(np.sort(two_keys), zero_two)
    result[one] = rank[one] + np.searchsorted(np.sort(zero_one), one_keys, side="right")
    result[two] = rank[two] + np.searchsorted(np.sort(zero_two), two_keys, side="right")
    shift = int(n % 3 == 1)  # the empty triple took the lowest rank
    result[one] -= 1 + shift
    result[two] -= 1 + shift
    return result + 1


def repeated_windows(data: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    """Which of the windows ``data[s : s + length]`` for s in ``start`` equal another one of them."""
    if len(start) < 2:
        return np.zeros(len(start), bool)
    order = np.argsort(suffix_ranks(data.astype(np.int64) + 1, length)[start], kind="stable")
    left, right = start[order[:-1]], start[order[1:]]
    # Neighbours are compared eight bytes at a time; most that differ do so at either end.
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.zeros(len(data), np.uint64)
    for i in range(8):
        words |= padded[i : i + len(data)].astype(np.uint64) << np.uint64(8 * i)
    steps = list(range(0, length - 7, 8))
    if length >= 8 and length % 8:
        steps.append(length - 8)
    pairs = np.arange(len(left))
    for step in [steps[-1], *steps[:-1]] if steps else []:
        pairs = pairs[words[left[pairs] + step] == words[right[pairs] + step]]
    for step in range(length) if not steps else []:
        pairs = pairs[data[left[pairs] + step] == data[right[pairs] + step]]
    found = np.zeros(len(start), bool)
    found[order[pairs]] = True
    found[order[pairs + 1]] = True
    return found
