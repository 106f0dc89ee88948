"""Lossless byte-split encoding for float vectors that compresses better than a plain array.

In measured float32 data, only the most significant byte (the sign and most of the exponent) has low
entropy. Compression codecs exploit this best when those bytes are stored separately. Parquet's
BYTE_STREAM_SPLIT encoding does this, but Spark's writer cannot be configured to use it.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql.types import BinaryType, StructType, UserDefinedType

_FLOAT = np.dtype("<f4")
_BYTE_SPLIT_DTYPE = np.dtype([("trailing", "V3"), ("leading", "V1")])


def split_bytes(values: Sequence[float]) -> tuple[bytes, bytes]:
    """Split each float32 into its most significant byte and its other three (little-endian)."""
    parts = np.ascontiguousarray(values, _FLOAT).view(_BYTE_SPLIT_DTYPE)
    return parts["leading"].copy().tobytes(), parts["trailing"].copy().tobytes()


def join_bytes(leading: bytes, trailing: bytes) -> np.ndarray:
    """Reconstruct float32 values from the output of ``split_bytes``."""
    parts = np.empty(len(leading), _BYTE_SPLIT_DTYPE)
    parts["leading"] = np.frombuffer(leading, _BYTE_SPLIT_DTYPE["leading"])
    parts["trailing"] = np.frombuffer(trailing, _BYTE_SPLIT_DTYPE["trailing"])
    return parts.view(_FLOAT)


class PackedFloats(UserDefinedType):
    """UDT for byte-split vectors. Persisted in table schemas and deserialised as lists of floats."""

    @classmethod
    def sqlType(cls) -> StructType:
        return StructType().add("leading", BinaryType()).add("trailing", BinaryType())

    @classmethod
    def module(cls) -> str:
        return __name__

    def serialize(self, obj: Sequence[float]) -> tuple[bytes, bytes]:
        return split_bytes(obj)

    def deserialize(self, datum: tuple[bytes, bytes]) -> list[float]:
        return join_bytes(*datum).tolist()
