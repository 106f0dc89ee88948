"""Build Burrows-Wheeler transforms (BWTs) of string shards and merge them by interleave refinement.

A BWT has one row per suffix of its strings, in sorted order, and each row stores the symbol before
that suffix. Symbols are byte values plus one, which cannot overflow for UTF-8, and 0 is the string
terminator.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from voxmood.llm.arrays import lengths_to_offsets, run_offsets, is_run_start
from voxmood.llm.texts import Texts

# Maximum shard size at which three ranks and a position fit into one 64-bit sort key.
SHARD_SYMBOLS = 1 << 16

# Symbols processed per merge pass: the number that fit in one 64-bit word.
_STRIDE = 8
_BYTE_VALUES = 256 ** np.arange(_STRIDE, dtype=np.uint64)


def _is_singleton(starts_block: np.ndarray) -> np.ndarray:
    mask = starts_block.copy()
    mask[:-1] &= starts_block[1:]
    return mask


def _suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Sort a shard's suffixes by a six-symbol prefix, tripling its length to break ties."""
    size, depth = len(symbols), 6
    padded = np.concatenate((symbols, np.zeros(8, np.uint8)))
    keys = np.ndarray(size, ">u8", padded, strides=(1,)).astype(np.uint64) >> 16
    slots = suffixes = np.arange(size)
    order = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.uint64)
    while len(slots):
        keys = np.sort(keys << 16 | suffixes.view(np.uint64))
        suffixes, starts_block = (keys & 0xFFFF).view(np.int64), is_run_start(
            keys >> 16
        )
        order[slots] = suffixes
        ranks[suffixes] = np.maximum.accumulate(slots * starts_block).view(np.uint64)
        tied = np.flatnonzero(~_is_singleton(starts_block))
        slots, suffixes = slots[tied], suffixes[tied]
        first, second, third = (
            ranks.take(suffixes + n * depth, mode="clip") for n in range(3)
        )
        keys, depth = first << 32 | second << 16 | third, 3 * depth
    return order


def transform(strings: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT of non-empty strings and the string index of each leading terminator row."""
    symbols = np.insert(strings.data + 1, strings.offsets[1:], 0)
    if len(symbols) > SHARD_SYMBOLS:
        raise ValueError(f"a shard holds at most {SHARD_SYMBOLS} symbols")
    suffixes = _suffix_array(symbols)
    ends = strings.offsets[1:] + np.arange(len(strings))
    return symbols[suffixes - 1], np.searchsorted(ends, suffixes[: len(strings)])


class Shards(NamedTuple):
    """The concatenated rows of several BWTs, with per-row metadata recovered by LF mapping.

    The fields hold each row's string index, suffix length, first word (eight symbols) of the
    suffix, and the row of the suffix that is one word longer.
    """

    strings: np.ndarray
    lengths: np.ndarray
    words: np.ndarray
    longer: np.ndarray

    @classmethod
    def of(cls, transforms: Sequence[np.ndarray]) -> "Shards":
        symbols = np.concatenate(transforms)
        offsets = lengths_to_offsets(list(map(len, transforms)))
        lf_map, string_ids, lengths = np.empty((3, len(symbols)), np.int32)
        for start, end in pairwise(offsets):
            lf_map[start:end][np.argsort(symbols[start:end], kind="stable")] = (
                np.arange(start, end)
            )

        words = np.empty(len(symbols), np.uint64)
        rows = lf_map[symbols == 0].astype(np.int64)
        active_ids = np.arange(len(rows), dtype=np.int32)
        word = np.uint64(0)
        length = 0
        while len(rows):
            string_ids[rows], lengths[rows], words[rows] = active_ids, length, word
            preceding = symbols.take(rows)
            word = preceding.astype(np.uint64) << 56 | word >> 8
            pending = np.flatnonzero(preceding)
            rows = lf_map.take(rows.take(pending)).astype(np.int64)
            active_ids = active_ids.take(pending)
            word = word.take(pending)
            length = length + 1
        for _ in range(_STRIDE.bit_length() - 1):
            lf_map = lf_map.take(lf_map)
        return cls(string_ids, lengths, words, lf_map)

    def merge(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows in merged order and their longest common prefix (LCP) array.

        The initial interleave merges the shards by first word. Each later pass maps the rows, in
        interleave order, to the suffixes one word longer and buckets those by first word. This
        extends the sort order by one word without comparing suffixes (Holt and McMillan, 2014).
        The pass that separates two adjacent rows determines their LCP, and a row separated from
        both neighbours is not bucketed again (Egidi and Manzini, 2017). LCP values are exact up to
        ``depth``, and row order within each shard is preserved.
        """
        rows = np.argsort(self.words, kind="stable")
        last_words = self.words.take(rows)
        starts_block = is_run_start(last_words) | (last_words & 0xFF == 0)
        # Bucket id of each row, or 0 once its position is final.
        buckets = np.empty(len(rows), np.int32)
        buckets[rows] = np.cumsum(starts_block)
        interleave = rows.copy()
        lcp = np.full(len(rows), depth, np.int32)
        slots = np.arange(len(rows))
        has_lcp = np.zeros(len(rows), bool)
        for prefix_length in range(0, depth, _STRIDE):
            splits = np.flatnonzero(starts_block & ~has_lcp)
            diff_bits = last_words.take(splits) ^ last_words.take(splits - 1)
            split_lcp = (
                prefix_length + _STRIDE - _BYTE_VALUES.searchsorted(diff_bits, "right")
            )
            lcp[slots.take(splits)] = np.minimum(
                split_lcp, self.lengths.take(rows.take(splits))
            )

            is_final = (
                _is_singleton(starts_block)
                if prefix_length + _STRIDE < depth
                else np.ones_like(has_lcp)
            )
            finalized = np.flatnonzero(is_final)
            tied = np.flatnonzero(~is_final)
            interleave[slots.take(finalized)] = finalized_rows = rows.take(finalized)
            buckets[finalized_rows] = 0
            slots = slots.take(tied)
            has_lcp = starts_block.take(tied)
            if not len(slots):
                break

            next_rows = self.longer.take(rows).astype(np.int64)
            next_buckets = buckets.take(next_rows)
            active = np.flatnonzero(next_buckets != 0)
            order = (
                np.sort(next_buckets.take(active).astype(np.int64) << 32 | active)
                & 0xFFFFFFFF
            )
            rows = next_rows.take(order)
            last_words = last_words.take(order)
            starts_block = has_lcp | is_run_start(
                np.cumsum(starts_block, dtype=np.int32).take(order)
            )
        return interleave, np.minimum(lcp, depth)

    def repeats(
        self, string_counts: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the string index and length of each suffix whose first ``length`` symbols repeat.

        Rows sharing a prefix of that length form an interval in the merged order. The prefix is a
        repeat if those rows total at least two occurrences, weighting string ``i`` by
        ``string_counts[i]``.
        """
        interleave, lcp = self.merge(length)
        slots = np.flatnonzero(self.lengths.take(interleave) >= length)
        rows = interleave[slots]
        intervals = run_offsets(np.cumsum(lcp[slots] < length))
        occurrences = np.add.reduceat(string_counts[self.strings[rows]], intervals[:-1])
        repeated = rows[np.repeat(occurrences > 1, np.diff(intervals))]
        return self.strings[repeated], self.lengths[repeated]
