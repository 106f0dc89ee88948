"""NumPy building blocks for the ragged arrays and 64-bit keys that tasks work on."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio. Multiplying by it spreads a key over the leading bits.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(keys: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit keys one to one, as SplitMix64 does (Steele et al., 2014)."""
    keys = keys ^ (keys >> 30)
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> 27
    keys *= np.uint64(0x94D049BB133111EB)
    keys ^= keys >> 31
    return keys


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where each of consecutive segments starts, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """The segment of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges of integers with these starts and lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype=np.float64
) -> np.ndarray:
    """The sum of each segment, 0 for an empty one."""
    sums = np.zeros(len(offsets) - 1, dtype)
    filled = offsets[1:] > offsets[:-1]
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=dtype)
    return sums


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the row before it."""
    differs = np.ones(len(columns[0]), bool)
    np.not_equal(columns[0][1:], columns[0][:-1], out=differs[1:])
    for column in columns[1:]:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal rows."""
    return np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))


def distinct_in_segments(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each segment's distinct values in ascending order, and their offsets. Sorts in place."""
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    firsts = np.flatnonzero(is_run_start(values, offsets_to_segment_ids(offsets)))
    return values[firsts], np.searchsorted(firsts, offsets)


def slice_by_budget(sizes, budget: int) -> Iterator[slice]:
    """Cut items into consecutive slices within ``budget``. A larger item gets a slice alone."""
    offsets, first = lengths_to_offsets(sizes), 0
    while first < len(sizes):
        fitting = int(np.searchsorted(offsets, offsets[first] + budget, "right")) - 1
        yield slice(first, first := max(first + 1, fitting))


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class SortedKeyIndex:
    """Finds well-mixed 64-bit keys among sorted ones, starting from their leading bits."""

    def __init__(self, keys: np.ndarray):
        bits = len(keys).bit_length() + 1
        sizes = np.bincount((keys >> 64 - bits).view(np.int64), minlength=1 << bits)
        self._shift = 64 - bits
        self._firsts = (np.cumsum(sizes) - sizes).astype(np.int32)
        # The greatest possible key ends every search.
        self._keys = np.append(keys, ~np.uint64(0))

    def ranks(self, keys: np.ndarray) -> np.ndarray:
        """Each key's place among the sorted keys, or their number if it is not among them."""
        ranks = self._firsts.take((keys >> self._shift).view(np.int64)).astype(np.int64)
        (behind,) = (self._keys.take(ranks) < keys).nonzero()
        while len(behind):
            ranks[behind] = further = ranks.take(behind) + 1
            behind = behind.compress(self._keys.take(further) < keys.take(behind))
        ranks[np.flatnonzero(self._keys.take(ranks) != keys)] = len(self._keys) - 1
        return ranks


class Bitmap:
    """The leading bits of well-mixed 64-bit keys. It takes at most eight bytes per key."""

    def __init__(self, keys: np.ndarray):
        bits = len(keys).bit_length() + 5
        occupied = np.zeros(1 << bits, bool)
        occupied[keys >> 64 - bits] = True
        self._shift = 64 - bits
        self._packed = np.packbits(occupied, bitorder="little")

    def likely(self, keys: np.ndarray) -> np.ndarray:
        """The positions in ``keys`` of all members, and of a few other keys."""
        places = (keys >> self._shift).view(np.int64)
        bits = self._packed.take(places >> 3) >> (places.astype(np.uint8) & 7)
        return np.flatnonzero((bits & 1).view(bool))


class KeySet:
    """Well-mixed 64-bit keys, behind a bitmap that turns most other keys away in one step."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        self._bitmap = Bitmap(self.keys)

    def __len__(self) -> int:
        return len(self.keys)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions in ``keys`` of the members, and their ranks in this set."""
        positions = self._bitmap.likely(keys)
        ranks = np.searchsorted(self.keys, keys[positions])
        found = self.keys.take(ranks, mode="clip") == keys[positions]
        return positions[found], ranks[found]
