"""Multi-probe locality-sensitive hashing (LSH) for maximum inner product search (MIPS).

An extra coordinate gives all vectors the same norm, which reduces MIPS to nearest neighbour search
(Bachrach et al., 2014). Each hash function quantizes a Gaussian projection into fixed-width slots
(Datar et al., 2004), and a bucket is a tuple of slots. A query also probes buckets that differ by
one slot in some hashes, starting with those whose boundaries are closest (Lv et al., 2007).
"""

from dataclasses import dataclass

import numpy as np

from voxmood.llm.arrays import mix64


@dataclass(frozen=True)
class HashTables:
    """Hash functions for several LSH tables. Arrays are indexed by table, then by hash function."""

    longest: float
    projections: np.ndarray
    shifts: np.ndarray
    factors: np.ndarray

    @classmethod
    def draw(
        cls,
        dimensions: int,
        max_norm: float,
        shape: tuple[int, int],
        width: float,
        seed: int,
    ) -> "HashTables":
        rng = np.random.default_rng(seed)
        projections = rng.standard_normal((dimensions + 1, *shape)) / width
        factors = rng.integers(1 << 64, size=shape, dtype=np.uint64)
        return cls(max_norm, projections, rng.random(shape), factors)

    def _positions(self, augmented: np.ndarray) -> np.ndarray:
        return np.tensordot(augmented, self.projections, 1) + self.shifts

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        return (
            np.floor(positions).astype(np.int64).view(np.uint64) * self.factors
        ).sum(axis=2)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return one bucket key per vector and table."""
        return mix64(
            self._keys(self._positions(augment_vectors(vectors, self.longest)))
        )[..., None]

    def probes(self, queries: np.ndarray, count: int) -> np.ndarray:
        """Return up to ``count`` bucket keys to probe per query and table, lowest cost first.

        A bucket's cost is the sum of squared distances to the slot boundaries crossed to reach it.
        Costs are additive, so pruning to the best ``count`` after each hash function is exact.
        """
        positions = self._positions(augment_queries(queries))
        keys = self._keys(positions)[..., None]
        costs, fractions = np.zeros(keys.shape, np.float32), (positions % 1).astype(
            np.float32
        )
        for hash_index in range(positions.shape[2]):
            frac = fractions[..., hash_index, None]
            step = self.factors[:, hash_index, None]
            costs = np.concatenate(
                (costs, costs + frac**2, costs + (1 - frac) ** 2), axis=2
            )
            keys = np.concatenate((keys, keys - step, keys + step), axis=2)
            if costs.shape[2] > count:
                top_k = np.argpartition(costs, count - 1, axis=2)[..., :count]
                costs, keys = (
                    np.take_along_axis(array, top_k, 2) for array in (costs, keys)
                )
        return mix64(np.take_along_axis(keys, np.argsort(costs, axis=2), 2))


def augment_vectors(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / max_norm
    return np.column_stack(
        (scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0)))
    )


def augment_queries(queries: np.ndarray) -> np.ndarray:
    return np.pad(
        queries / np.linalg.norm(queries, axis=1, keepdims=True), ((0, 0), (0, 1))
    )
