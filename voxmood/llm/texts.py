"""Batches of texts stored as a single byte array, for vectorized tokenization and hashing."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from voxmood.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

SPELLED_BYTES = 7

_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that belong to letters and digits.

    All non-ASCII characters count as alphanumeric, except the punctuation and symbols in U+0080 to
    U+00BF and U+2000 to U+2FFF, which are identified by their lead byte.
    """
    lowercased = data | 32
    mask = (
        ((lowercased >= 97) & (lowercased <= 122))
        | ((data >= 48) & (data <= 57))
        | (data >= 128)
    )
    for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
        mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(width)] = False
    return mask


def is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


@dataclass(frozen=True)
class Tokens:
    """Tokens as byte ranges of ``data``. The tokens of text ``i`` start at index ``offsets[i]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @cached_property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    @cached_property
    def owners(self) -> np.ndarray:
        return offsets_to_segment_ids(self.offsets)

    @cached_property
    def _eights(self) -> np.ndarray:
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

    def heads(self, count: int) -> np.ndarray:
        """Return each token's first ``count`` bytes (at most eight), packed into an integer."""
        return self._eights[self.starts] & _PREFIX_MASKS.take(
            np.minimum(self.lengths, count)
        )

    def spellings(self) -> np.ndarray:
        """Return integer keys that uniquely identify tokens of up to ``SPELLED_BYTES`` bytes."""
        lengths = np.minimum(self.lengths, 255).view(np.uint64)
        return self.heads(SPELLED_BYTES) | lengths << 8 * SPELLED_BYTES

    def take(self, indices: np.ndarray) -> "Tokens":
        """Return the tokens at ``indices``, which must be in ascending order."""
        bounds = self.starts.take(indices), self.ends.take(indices)
        return Tokens(self.data, *bounds, np.searchsorted(indices, self.offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, computed over all of its bytes."""
        hashes = mix64(self.heads(8)) + self.lengths.view(np.uint64) + GOLDEN_GAMMA
        long_idx = np.flatnonzero(self.lengths > 8)
        block_counts = (self.lengths[long_idx] - 1) >> 3
        byte_offsets = 8 * concat_ranges(np.ones_like(block_counts), block_counts)
        token_idx = np.repeat(long_idx, block_counts)
        blocks = self._eights[self.starts[token_idx] + byte_offsets]
        blocks &= _PREFIX_MASKS.take(
            np.minimum(self.lengths[token_idx] - byte_offsets, 8)
        )
        blocks = mix64(mix64(blocks) + byte_offsets.view(np.uint64))
        hashes[long_idx] += np.add.reduceat(
            blocks, lengths_to_offsets(block_counts)[:-1]
        )
        return mix64(hashes)

    def strings(self) -> pa.Array:
        """Return the tokens as a binary array. They must be in order and must not overlap."""
        boundaries = np.append(
            np.column_stack((self.starts, self.ends)), len(self.data)
        )
        buffers = [
            None,
            pa.py_buffer(boundaries.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        tokens_and_gaps = pa.Array.from_buffers(
            pa.binary(), len(boundaries) - 1, buffers
        )
        return tokens_and_gaps.take(np.arange(0, len(tokens_and_gaps), 2))


@dataclass(frozen=True)
class Texts:
    """The concatenated UTF-8 bytes of a batch of texts. Text ``i`` starts at ``offsets[i]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, number: int) -> bytes:
        return self.data[self.offsets[number] : self.offsets[number + 1]].tobytes()

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def whole(self) -> Tokens:
        """Return each text as a single token."""
        return Tokens(
            self.data, self.offsets[:-1], self.offsets[1:], np.arange(len(self) + 1)
        )

    def runs(self, mask: np.ndarray) -> Tokens:
        """Return the maximal runs of bytes where ``mask`` is true, split at text boundaries."""
        before = np.insert(mask, 0, False)
        after = np.append(mask, False)
        is_boundary = before != after
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary & after)
        ends = np.flatnonzero(is_boundary & before)
        return Tokens(self.data, starts, ends, np.searchsorted(starts, self.offsets))

    def words(self) -> Tokens:
        """Tokenize the texts on ASCII whitespace."""
        return self.runs(~is_whitespace(self.data))

    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the code points of all texts and each text's offset into them."""
        points = np.frombuffer(self.data.tobytes().decode().encode("utf-32-le"), "<u4")
        continuation_idx = np.flatnonzero(is_continuation_byte(self.data))
        return points, self.offsets - np.searchsorted(continuation_idx, self.offsets)
