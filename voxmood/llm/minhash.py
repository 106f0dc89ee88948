"""Compute shingle sets and MinHash signatures (Broder, 1997) and compare them within tasks."""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from voxmood.llm import arrays
from voxmood.llm.tasks import Batches, iter_chunks, align_batches_to_groups
from voxmood.llm.texts import Texts

_PAIRS_PER_BATCH = 1 << 13


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate detection with a given similarity threshold and false-negative rate.

    Two texts match if the Jaccard similarity of their shingle sets is at least ``percent``, where
    a shingle is ``shingle_words`` consecutive words. LSH banding and signature verification each
    miss a pair exactly at the threshold with probability ``miss``, and more similar pairs far
    less often.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 6
    miss: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if min(self.shingle_words, self.band_rows) < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles and bands need a size, and percent must be 1 to 100"
            )

    @property
    def bands(self) -> int:
        band_miss_prob = max(1 - (self.percent / 100) ** self.band_rows, self.miss)
        return math.ceil(math.log(self.miss) / math.log(band_miss_prob))

    @property
    def hash_count(self) -> int:
        return self.bands * self.band_rows

    @property
    def least_agreement(self) -> int:
        """The required number of equal MinHash values: the binomial quantile at ``miss``."""
        pmf = np.ones(1)
        for _ in range(self.hash_count):
            pmf = np.convolve(pmf, [1 - self.percent / 100, self.percent / 100])
        return int(np.searchsorted(np.cumsum(pmf), self.miss))

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted 64-bit fingerprints of each text's distinct shingles, and their offsets."""
        words = Texts.of(pc.ascii_lower(texts)).words()
        lengths = np.diff(words.offsets)
        width = self.shingle_words
        # Zero-pad each text so that one shorter than the shingle width still yields a shingle.
        padded_hashes = np.zeros(len(words.starts) + width * len(texts), np.uint64)
        padded_hashes[np.arange(len(words.starts)) + width * words.owners] = (
            words.hashes()
        )
        shingle_counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
        starts = arrays.concat_ranges(
            words.offsets[:-1] + width * np.arange(len(texts)), shingle_counts
        )
        shingles = np.zeros(len(starts), np.uint64)
        for position in range(width):
            shingles = arrays.mix64(shingles + padded_hashes[position:].take(starts))
        return arrays.distinct_in_segments(
            shingles, arrays.lengths_to_offsets(shingle_counts)
        )

    def sketch(self, texts: pa.Array) -> tuple:
        """Return the size, digest and MinHash signature of each text's shingle set.

        Signatures use multiply-add hashes (Dietzfelbinger, 1996). Keeping only one byte of each
        minimum (Li and König, 2010) can add matches but never remove them.
        """
        shingles, offsets = self.shingle_sets(texts)
        sizes = np.diff(offsets)
        starts = offsets[:-1][sizes > 0]
        hash_params = np.random.default_rng(self.seed).integers(
            1 << 64, size=(self.hash_count, 2), dtype=np.uint64
        )
        minima = np.empty((len(hash_params), len(starts)), np.uint64)
        hashes = np.empty_like(shingles)
        for (multiplier, addend), minima_row in zip(hash_params, minima):
            np.multiply(shingles, multiplier | 1, out=hashes)
            hashes += addend
            np.minimum.reduceat(hashes, starts, out=minima_row)
        signatures = np.zeros((len(texts), len(hash_params)), np.uint8)
        signatures[sizes > 0] = arrays.mix64(minima).astype(np.uint8).T
        digests = [
            hashlib.sha256(shingle_set).digest()[:16]
            for shingle_set in np.split(shingles, offsets[1:-1])
        ]
        return sizes, digests, list(map(bytes, signatures))

    def verify_signatures(self, batches: Batches) -> Iterator[tuple]:
        """Compare each tile's query rows with its candidate rows from other components.

        Yields ``tile``, ``doc_id``, ``component`` and ``partners`` for documents in likely matching
        pairs. Each pair is emitted once, by the tile whose ``bands`` include its first shared band.
        """
        min_matches = self.least_agreement
        for batch in align_batches_to_groups(batches, "tile"):
            (
                tiles,
                is_candidate,
                on_both_sides,
                doc_ids,
                components,
                sizes,
                band_masks,
            ) = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in "tile answers on_both_sides doc_id component n_shingles bands".split()
            )
            signatures = Texts.of(batch["signature"]).data.reshape(len(batch), -1)
            matched_pairs = []
            for left, right in _tile_pairs(tiles, is_candidate):
                min_sizes, max_sizes = np.sort([sizes[left], sizes[right]], axis=0)
                is_eligible = ~on_both_sides[right] | (
                    components[left] < components[right]
                )
                is_eligible &= 100 * min_sizes >= self.percent * max_sizes
                left = left[is_eligible]
                right = right[is_eligible]
                hash_matches = signatures[left] == signatures[right]
                pair_indices = np.flatnonzero(
                    hash_matches.sum(axis=1, dtype=np.int32) >= min_matches
                )
                band_matches = (
                    hash_matches[pair_indices]
                    .reshape(-1, self.bands, self.band_rows)
                    .all(axis=2)
                )
                pair_indices = pair_indices[
                    band_masks[left[pair_indices]] >> band_matches.argmax(axis=1) % 64
                    & 1
                    == 1
                ]
                matched_pairs.append((left[pair_indices], right[pair_indices]))
            left, right = map(np.concatenate, zip(*matched_pairs))
            matched_rows = np.union1d(left, right)
            offsets = np.append(np.searchsorted(left, matched_rows), len(left))
            matched_docs = batch.select(["tile", "doc_id", "component"]).take(
                matched_rows
            )
            yield *matched_docs.columns, arrays.to_list_array(doc_ids[right], offsets)

    def confirm(self, batches: Batches) -> Iterator[tuple]:
        """Yield edges between components whose candidate pairs pass the exact Jaccard check.

        Candidates are checked a few at a time, skipping those the task has already merged into the
        same component. A cluster of near duplicates thus costs about one comparison and one edge
        per document.
        """
        for batch in align_batches_to_groups(batches, "tile"):
            shingles_by_id = {}
            for chunk in iter_chunks([batch]):
                shingles, offsets = self.shingle_sets(chunk["text"])
                shingles_by_id.update(
                    zip(chunk["doc_id"].to_pylist(), np.split(shingles, offsets[1:-1]))
                )
            doc_ids = batch["doc_id"].to_pylist()
            union_find = _UnionFind(dict(zip(doc_ids, batch["component"].to_pylist())))
            for doc_id, partners in zip(doc_ids, batch["partners"]):
                pending_ids, limit = partners.as_py(), 2
                while pending_ids := union_find.apart_from(doc_id, pending_ids):
                    candidate_ids, pending_ids, limit = (
                        pending_ids[:limit],
                        pending_ids[limit:],
                        4 * limit,
                    )
                    is_similar = self._similar(
                        shingles_by_id[doc_id],
                        [shingles_by_id[other_id] for other_id in candidate_ids],
                    )
                    for other_id in compress(candidate_ids, is_similar):
                        union_find.join(doc_id, other_id)
            if union_find.links:
                yield tuple(zip(*union_find.links))

    def _similar(
        self, query_set: np.ndarray, candidate_sets: list[np.ndarray]
    ) -> np.ndarray:
        sizes = np.array(list(map(len, candidate_sets)))
        candidate_shingles = np.concatenate(candidate_sets)
        is_shared = (
            query_set.take(np.searchsorted(query_set, candidate_shingles), mode="clip")
            == candidate_shingles
        )
        intersection_sizes = arrays.segment_sums(
            is_shared, arrays.lengths_to_offsets(sizes), np.int64
        )
        return 100 * intersection_sizes >= self.percent * (
            len(query_set) + sizes - intersection_sizes
        )


class _UnionFind:
    """Task-local union-find over documents and components that records each merge in ``links``."""

    def __init__(self, parents: dict[int, int]):
        self._parents, self.links = parents, []

    def _root(self, node: int) -> int:
        parents = self._parents
        while (parent := parents.get(node, node)) != node:
            parents[node], node = parents.get(parent, parent), parent
        return node

    def apart_from(self, node: int, candidates: list[int]) -> list[int]:
        root = self._root(node)
        return [candidate for candidate in candidates if self._root(candidate) != root]

    def join(self, left: int, right: int) -> None:
        min_root, max_root = sorted((self._root(left), self._root(right)))
        if min_root != max_root:
            self._parents[max_root] = min_root
            self.links.append((max_root, min_root))


def _tile_pairs(
    tiles: np.ndarray, is_candidate: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of each tile's (query, candidate) pairs. Query rows must come first."""
    offsets = arrays.run_offsets(tiles)
    candidate_counts = arrays.segment_sums(is_candidate, offsets, np.int64)
    candidate_starts = np.repeat(offsets[1:] - candidate_counts, np.diff(offsets))
    pair_counts = np.repeat(candidate_counts, np.diff(offsets)) * ~is_candidate
    for rows in arrays.slice_by_budget(pair_counts, _PAIRS_PER_BATCH):
        query_rows = np.repeat(np.arange(rows.start, rows.stop), pair_counts[rows])
        yield query_rows, arrays.concat_ranges(
            candidate_starts[rows], pair_counts[rows]
        )
