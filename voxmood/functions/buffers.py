"""Arrays placed where the processor reads them fastest."""

import math
from dataclasses import dataclass

import numpy as np

# Processors fetch cache lines of 64 bytes in pairs.
ALIGNMENT = 128


def aligned_zeros(shape: tuple[int, ...], dtype: type = np.float32) -> np.ndarray:
    """Zeros that start on a cache line, where loops and lookups of rows run markedly faster."""
    size = math.prod(shape) * np.dtype(dtype).itemsize
    space = np.zeros(size + ALIGNMENT, np.uint8)
    return space[-space.ctypes.data % ALIGNMENT :][:size].view(dtype).reshape(shape)


def aligned(values: np.ndarray) -> np.ndarray:
    """A copy that starts on a cache line."""
    copy = aligned_zeros(values.shape, values.dtype.type)
    copy[:] = values
    return copy


@dataclass(frozen=True)
class AlignedBroadcastArray:
    """Wraps an array for a broadcast. Tasks receive the plain array, ``aligned``."""

    values: np.ndarray

    def __reduce__(self) -> tuple:
        return aligned, (self.values,)
