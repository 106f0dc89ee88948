"""A tree of word classes for hierarchical softmax, with one leaf per vocabulary word.

The lowest-weight words and classes are merged first, as in Huffman coding, so frequent words have
short paths and the depth adapts to the vocabulary. Words of similar weight are grouped in
lexicographic order, which lets inflections of the same stem share parameters.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from voxmood.llm.arrays import SortedKeyIndex

WIDTH = 32


@dataclass(frozen=True)
class WordTree:
    """Classes of up to ``WIDTH`` children. Child ``m`` of class ``c`` has slot ``c * WIDTH + m``.

    ``leaves`` holds the slot of each sorted hash in ``words``, then the out-of-vocabulary slot.
    ``parents`` holds each class's slot (-1 for the root) and ``biases`` its children's log priors.
    """

    words: np.ndarray
    leaves: np.ndarray
    parents: np.ndarray
    biases: np.ndarray

    @classmethod
    def of(cls, word_hashes: np.ndarray, counts: np.ndarray) -> "WordTree":
        """Build a tree from hashes in lexicographic word order, using add-one smoothed counts."""
        weights = np.append(counts, 0) + 1
        num_leaves = len(weights)
        nodes = np.arange(num_leaves, dtype=np.int32)
        num_nodes = num_leaves
        slot_assignments, biases = [], []
        # Merge only as much as needed, to fill the top two levels that nearly every token visits.
        for capacity in (WIDTH * WIDTH, WIDTH, 1):
            while len(nodes) > capacity or (capacity == 1 and not biases):
                to_merge = _select_lowest_weights(
                    weights, max(1, math.ceil((len(nodes) - capacity) / (WIDTH - 1)))
                )
                child_weights = np.pad(
                    weights[to_merge], (0, -len(to_merge) % WIDTH)
                ).reshape(-1, WIDTH)
                totals = child_weights.sum(axis=1)
                starts = to_merge[::WIDTH]
                with np.errstate(divide="ignore"):
                    biases.append(
                        np.log(
                            np.divide(child_weights, totals[:, None], dtype=np.float32)
                        )
                    )
                slot_assignments.append(
                    (nodes[to_merge], (num_nodes - num_leaves) * WIDTH)
                )
                nodes[starts], weights[starts] = (
                    num_nodes + np.arange(len(totals)),
                    totals,
                )
                keep_mask = np.ones(len(nodes), bool)
                keep_mask[to_merge], keep_mask[starts] = False, True
                nodes = nodes[keep_mask]
                weights = weights[keep_mask]
                num_nodes = num_nodes + len(totals)

        slots = np.full(num_nodes, -1, np.int32)
        for children, first_slot in slot_assignments:
            slots[children] = np.arange(
                first_slot, first_slot + len(children), dtype=np.int32
            )
        order = np.argsort(word_hashes)
        leaf_slots = np.append(slots[order], slots[num_leaves - 1])
        return cls(
            word_hashes[order],
            leaf_slots,
            slots[num_leaves:].copy(),
            np.concatenate(biases),
        )

    @cached_property
    def _directory(self) -> SortedKeyIndex:
        return SortedKeyIndex(self.words)

    def ranks(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return each hash's index in ``self.words``, or ``len(self.words)`` if it is absent."""
        return self._directory.ranks(word_hashes)

    @cached_property
    def _depths(self) -> np.ndarray:
        """The depth of each class, with the root at 0."""
        depths = np.zeros(len(self.parents), np.uint8)
        ancestor_slots = self.parents
        while (has_parent := ancestor_slots >= 0).any():
            depths += has_parent
            ancestor_slots = np.where(
                has_parent, self.parents.take(ancestor_slots // WIDTH), -1
            )
        return depths

    @cached_property
    def root_width(self) -> int:
        """The root's child count rounded up to a power of two, with a minimum of 2."""
        return max(2, 1 << int(np.isfinite(self.biases[-1]).sum() - 1).bit_length())

    def paths(self, ranks: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return indices into ``ranks``, longest path first, and the slots per leaf-to-root step.

        A step with n slots covers the first n words in that order. The last, the root, covers all.
        """
        slots = self.leaves.take(ranks).astype(np.int64)
        depths = self._depths.take(slots // WIDTH)
        order = np.argsort(~depths, kind="stable")
        slots, steps = slots.take(order), []
        for step in range(depths.max(initial=0)):
            steps.append(slots[: np.count_nonzero(depths > step)].copy())
            slots[: len(steps[-1])] = self.parents.take(steps[-1] // WIDTH)
        return order, [*steps, slots]


def _select_lowest_weights(weights: np.ndarray, max_classes: int) -> np.ndarray:
    """Return the sorted indices of the lowest weight band, capped at ``max_classes * WIDTH``."""
    kth = min(WIDTH, len(weights)) - 1
    candidates = np.flatnonzero(weights < WIDTH * np.partition(weights, kth)[kth])
    if len(candidates) <= max_classes * WIDTH:
        return candidates
    return np.sort(
        candidates[
            np.argsort(weights[candidates], kind="stable")[: max_classes * WIDTH]
        ]
    )
