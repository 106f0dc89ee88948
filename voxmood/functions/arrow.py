"""Helpers for the Arrow batches that tasks receive."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix. Missing vectors and missing numbers become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if pc.any(pc.not_equal(pc.list_value_length(vectors), width)).as_py():
        raise ValueError(f"every feature vector must hold {width} numbers")
    present = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    if not vectors.null_count:
        return present
    matrix = np.full((len(vectors), width), np.nan, present.dtype)
    matrix[vectors.is_valid().to_numpy(zero_copy_only=False)] = present
    return matrix


def without_repeats(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Each batch with one row per value of ``key``. Repeats across batches remain."""
    for batch in batches:
        _, firsts = np.unique(
            batch[key].to_numpy(zero_copy_only=False), return_index=True
        )
        yield batch.take(firsts)


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """The same rows, whole and in order, with about ``size`` bytes of ``column`` at a time."""
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        _, firsts, counts = np.unique(
            ends // size, return_index=True, return_counts=True
        )
        yield from map(batch.slice, firsts, counts)
