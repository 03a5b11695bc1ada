"""Suffix arrays of byte strings by induced sorting, and their permuted common prefixes."""

from __future__ import annotations

import numpy as np
import pandas as pd


def smaller_than_next(data: np.ndarray) -> np.ndarray:
    """True for suffixes smaller than the one that starts a byte later; the end counts as smallest."""
    n = len(data)
    differs = np.flatnonzero(np.append(data[:-1] != data[1:], True))
    rises = np.append(data[:-1] < data[1:], False)[differs]
    return np.repeat(rises, np.diff(differs, prepend=-1)) if n else rises


def _order(numbers: np.ndarray, bits: int) -> np.ndarray:
    """Where the numbers of so many bits stand in sorted order, equal ones from left to right.

    Sorting them together with their places is several times faster than an argsort, if both fit in 63 bits.
    """
    place_bits = len(numbers).bit_length()
    if bits + place_bits > 63:
        return np.argsort(numbers, kind="stable")
    return np.sort(numbers << place_bits | np.arange(len(numbers))) & ((1 << place_bits) - 1)


def _words(data: np.ndarray, kind: str) -> np.ndarray:
    """The eight bytes from each place on as one number, zeros past the end of the data."""
    padded = np.append(data, np.zeros(16, np.uint8))
    return np.lib.stride_tricks.as_strided(padded[:8].view(kind), (len(data) + 8,), (1,))


def _word_keys(words: np.ndarray, start: np.ndarray, size: np.ndarray, end: int) -> np.ndarray:
    """Eight bytes from each start as a number that sorts as they do.

    Past ``size`` they are 255, but 0 where that is the ``end`` of the data.
    """
    key = words[start].astype(np.uint64)
    short = np.flatnonzero((size < 8) & (start + size < end))
    key[short] |= np.uint64(2 ** 64 - 1) >> (8 * size[short]).astype(np.uint64)
    return key


def _names(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Number the substrings between neighbouring starts, both ends included, in sorted order."""
    size = np.append(np.diff(start) + 1, len(data) - start[-1])
    words = _words(data, ">u8")
    names = pd.factorize(_word_keys(words, start, size, len(data)), sort=True)[0]
    at = 8
    while True:
        longer = size > at
        if not longer.any():
            break
        more = np.zeros(len(start), np.int64)
        more[longer] = 1 + pd.factorize(_word_keys(words, start[longer] + at, size[longer] - at, len(data)), sort=True)[0]
        # A substring that ends here is larger than those that go on, as these go on with a smaller byte.
        more[~longer] = len(start) + 1
        more[-1] *= longer[-1]
        names = pd.factorize(names * (len(start) + 2) + more, sort=True)[0]
        at += 8
    # The last one meets the end of the data, which is smaller than any byte.
    names = 2 * names + 1
    names[-1] -= 1
    return names


def _sorted_by_names(names: np.ndarray) -> np.ndarray:
    """The order of all suffixes of ``names``.

    Strings of names that are still equal are named again with the string that follows them, so
    that each round sorts strings of twice the length.
    """
    n = len(names)
    rank = np.empty(n, np.int64)
    tied, key, group = _order(names, int(names.max()).bit_length()), names, np.zeros(n, np.int64)
    key, reach = key[tied], 1
    while True:
        # The rank of a string is the place of the first one that equals it so far.
        place, new = np.arange(len(tied)), np.append(True, key[1:] != key[:-1])
        first = np.maximum.accumulate(np.where(np.append(True, group[1:] != group[:-1]), place, 0))
        rank[tied] = group + np.maximum.accumulate(np.where(new, place, 0)) - first
        tied = tied[~(new & np.append(new[1:], True))]
        if not len(tied):
            order = np.empty(n, np.int64)
            order[rank] = np.arange(n)
            return order
        after = tied + reach
        key = rank[tied] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        by_key = _order(key, 2 * (n + 1).bit_length())
        tied, key = tied[by_key], key[by_key]
        group = rank[tied]
        reach *= 2


def suffix_array(data: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of a uint8 array in sorted order.

    Suffixes that are smaller than the next and follow a larger one are sorted first.  They induce the
    order of the larger ones in one sweep over the first bytes upwards, and those that of the
    smaller ones in one sweep downwards.
    """
    n = len(data)
    small = smaller_than_next(data)
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(leftmost):
        leftmost = leftmost[_sorted_by_names(_names(data, leftmost))]
    found = np.empty(n, np.int32)
    ends = np.cumsum(np.bincount(data, minlength=256))
    starts = np.append(0, ends[:-1])

    def before(part: np.ndarray, kind: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The suffixes one byte longer of that kind, by first byte, their number there, and the counts."""
        part = part[part > 0] - 1
        part = part[small[part] == kind]
        byte = data[part]
        order = np.argsort(byte, kind="stable")
        byte = byte[order]
        counts = np.bincount(byte, minlength=256)
        return part[order], byte, np.arange(len(part)) - (np.cumsum(counts) - counts)[byte], counts

    heads = starts.copy()

    def place_larger(part: np.ndarray) -> None:
        part, byte, number, counts = before(part, False)
        found[heads[byte] + number] = part
        heads[:] += counts

    place_larger(np.array([n]))
    cut = np.searchsorted(data[leftmost], np.arange(257))
    for byte in range(256):
        at = starts[byte]
        while at < heads[byte]:
            at, part = heads[byte], found[at:heads[byte]]
            place_larger(part)
        if cut[byte] < cut[byte + 1]:
            place_larger(leftmost[cut[byte]:cut[byte + 1]])

    tails = ends.copy()

    def place_smaller(part: np.ndarray) -> None:
        part, byte, number, counts = before(part, True)
        found[tails[byte] - 1 - number] = part
        tails[:] -= counts

    for byte in range(255, -1, -1):
        at = ends[byte]
        while at > tails[byte]:
            at, part = tails[byte], found[tails[byte]:at][::-1]
            place_smaller(part)
        if heads[byte] > starts[byte]:
            place_smaller(found[starts[byte]:heads[byte]][::-1])
    return found


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each start, how many bytes its suffix shares with the one sorted just before it.

    The lengths are kept by start, not in sorted order: one is then its left neighbour's less one,
    unless the bytes before the two suffixes differ.  Only these are compared.
    """
    n = len(data)
    place = np.arange(n, dtype=order.dtype)
    previous = np.empty_like(place)
    previous[order[1:]] = order[:-1]
    previous[order[0]] = -1
    fresh = np.append(True, (previous[1:] <= 0) | (data[:-1] != data[previous[1:] - 1]))
    words = _words(data, "<u8")
    shared = np.zeros_like(place)
    at = np.flatnonzero(fresh & (previous >= 0))
    while len(at):
        one, two = at + shared[at], previous[at] + shared[at]
        end = np.maximum(one, two) >= n
        differs = words[np.minimum(one, n)] ^ words[np.minimum(two, n)]
        # The lowest set bit lies in the first byte that differs.
        low = differs & (~differs + np.uint64(1))
        bits = np.frexp(low.astype(np.float64))[1] - 1
        shared[at] += np.where(end, 0, np.where(differs == 0, 8, bits // 8)).astype(shared.dtype)
        at = at[(differs == 0) & ~end]
    shared = np.minimum(shared, n - np.maximum(place, previous))
    last = np.maximum.accumulate(np.where(fresh, place, 0))
    return shared[last] - (place - last)
