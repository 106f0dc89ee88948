"""A hashed maximum-entropy language model with a class-factored softmax.

    P(word | history) = P(class | history) * P(subclass | class, history) * ...
                        * P(word | innermost class, history)

Each factor is a softmax over 32 outcomes (Goodman, 2001), with weights looked up by hashing
word-level n-gram and skip-gram contexts (Mikolov et al., 2011). Every training word has its own
outcome, and one extra outcome represents out-of-vocabulary words. With all weights at zero, this
reduces to a unigram model with add-one smoothing.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from voxmood.functions.buffers import aligned, aligned_zeros
from voxmood.llm import arrays
from voxmood.llm.texts import Texts, Tokens
from voxmood.llm.word_tree import WIDTH, WordTree

# Lookback offsets of each feature's context words: bigram, trigram and skip bigram.
CONTEXT_OFFSETS = ((1,), (1, 2), (2,))
ORDER = 1 + max(map(max, CONTEXT_OFFSETS))
# The precision of the Gaussian prior on each weight.
PRIOR = 4.0

_TOKENS_AT_ONCE, _CHOICES_AT_ONCE = 1 << 15, 1024
# Up to this row width, whole-row updates are not worth the overhead.
_ADDED_SINGLY = 8


def tokenize(texts: pa.Array) -> Tokens:
    """Split texts into ASCII-lowercased words, appending an empty end-of-text token to each text."""
    lowercased = Texts.of(pc.ascii_lower(texts))
    words = lowercased.words()
    text_ends = lowercased.offsets[1:]
    token_bounds = (
        np.insert(bounds, words.offsets[1:], text_ends)
        for bounds in (words.starts, words.ends)
    )
    return Tokens(
        lowercased.data, *token_bounds, words.offsets + np.arange(len(words.offsets))
    )


def terms_to_tokens(terms: pa.Array) -> Tokens:
    """Convert each term to a single-token text."""
    return Texts.of(terms).whole()


def ngrams(tokens: Tokens, word_hashes: np.ndarray | None = None) -> np.ndarray:
    """Return a matrix whose row ``d`` holds the hash of the word ``d`` positions before each token.

    Positions before the start of a text are zero. Pass ``word_hashes`` to reuse precomputed hashes.
    """
    rows = np.empty((ORDER, len(tokens.starts)), np.uint64)
    rows[0] = tokens.hashes() if word_hashes is None else word_hashes
    text_starts = tokens.offsets[tokens.offsets < rows.shape[1]]
    for lag in range(1, ORDER):
        rows[lag, 1:] = rows[lag - 1, :-1]
        rows[lag, text_starts] = 0
    return rows


def _context_hashes(ngrams: np.ndarray) -> np.ndarray:
    """Hash the context words for each feature and token."""
    contexts = np.empty((len(CONTEXT_OFFSETS), ngrams.shape[1]), np.uint64)
    for feature, lags in enumerate(CONTEXT_OFFSETS):
        contexts[feature] = feature + 1
        for lag in lags:
            contexts[feature] = arrays.mix64(contexts[feature] + ngrams[lag])
    return contexts


def update_weights(
    weights: np.ndarray,
    precisions: np.ndarray,
    observed: np.ndarray,
    expected: np.ndarray,
) -> None:
    """Apply an online Newton step in place, dividing each gradient by its accumulated curvature.

    All features of a softmax are updated together, so the current batch's curvature is counted
    once per feature.
    """
    curvature = (observed + expected) / 2
    weights += (observed - expected) / (precisions + len(CONTEXT_OFFSETS) * curvature)
    precisions += curvature / 2


class _RowGatherer:
    """Gathers the first ``width`` columns of selected table rows for a block of predictions."""

    def __init__(self, table: np.ndarray, width: int):
        self._width = width
        self._step = table.shape[1] // width
        self._pieces = table.reshape(-1, width)
        if width == WIDTH:
            self._middles = table.ravel()[WIDTH // 2 - 2 : -2].reshape(-1, 4)

    def take(self, rows: np.ndarray, out: np.ndarray) -> np.ndarray:
        """Copy the selected rows into ``out``.

        Indices must be valid. They are not checked, because that makes NumPy buffer the output.
        """
        if self._width == WIDTH:
            # Prefetch each row with a short read that spans both of its cache lines. These reads
            # overlap their memory latency, whereas full-row copies would stall one after another.
            self._middles.take(rows * (WIDTH // 4), axis=0, mode="clip")
        elif self._step > 1:
            rows = rows * self._step
        return self._pieces.take(rows, axis=0, out=out, mode="clip")


class _RowAccumulator(_RowGatherer):
    """A faster ``np.add.at(table[:, :width], rows, values)``."""

    def __init__(self, table: np.ndarray, width: int):
        super().__init__(table, width)
        self._sums = aligned_zeros((_CHOICES_AT_ONCE, width))
        self._whole, self._whole_sums = (
            array.view(f"V{array.strides[0]}").ravel()
            for array in (self._pieces, self._sums)
        )
        self._numbers = np.arange(_CHOICES_AT_ONCE, dtype=np.int16)
        self._writers = np.empty(len(table), np.int16)
        # Adding adjacent floats as one complex number halves the number of scattered writes.
        self._pairs = table.view(np.complex64).ravel()
        self._columns = np.tile(np.arange(width // 2), _CHOICES_AT_ONCE)

    def add(self, rows: np.ndarray, values: np.ndarray) -> None:
        # Gather narrow rows too, since that is the fastest way to load them into the CPU cache.
        sums = self.take(rows, self._sums[: len(rows)])
        write_ids = self._numbers[: len(rows)]
        if self._width > _ADDED_SINGLY:
            sums += values
            self._whole[rows * self._step] = self._whole_sums[: len(rows)]
            # For duplicate row indices only the last write takes effect, so add the others below.
            self._writers[rows] = write_ids
            (overwritten,) = (
                self._writers.take(rows, mode="clip") != write_ids
            ).nonzero()
            rows = rows.take(overwritten)
            values = values.take(overwritten, axis=0)
        flat_indices = (rows * (WIDTH // 2)).repeat(self._width // 2)
        flat_indices += self._columns[: len(flat_indices)]
        np.add.at(self._pairs, flat_indices, values.view(np.complex64).ravel())


class Predictor:
    """Evaluates a ``MaxEnt`` model within a task. ``factors`` are the exponentiated weights.

    Unnormalised probabilities are products of these factors, so no softmax needs to call ``exp``.
    """

    def __init__(self, tree: WordTree, factors: np.ndarray):
        self._tree = tree
        self._row_count = len(factors)
        widths = {WIDTH, tree.root_width}
        self._is_trained = any(
            (chunk != 1).any() for chunk in np.array_split(factors, WIDTH)
        )
        # Stored contiguously, the root's narrow rows use far less cache and fewer memory pages.
        tables = {width: aligned(factors[:, :width]) for width in widths - {WIDTH}}
        self._factors = {
            width: _RowGatherer(tables.get(width, factors), width) for width in widths
        }
        self._shares = {
            width: aligned(np.exp(tree.biases[:, :width])) for width in widths
        }
        self._space = {
            width: aligned_zeros((2, _CHOICES_AT_ONCE, width)) for width in widths
        }

    def _steps(self, ngrams: np.ndarray, paths: list[np.ndarray]) -> Iterator[tuple]:
        """Yield the softmax width, weight rows, classes and outcomes for each step of the paths.

        Every path includes the root, which is rarely full, so its unused columns are skipped.
        """
        contexts = _context_hashes(ngrams)
        for slots in paths:
            classes, rows = slots // WIDTH, []
            for context in contexts:
                keys = arrays.mix64(context[: len(slots)] + classes.view(np.uint64))
                keys >>= 32
                keys *= self._row_count
                keys >>= 32
                rows.append(keys.view(np.int64))
            width = self._tree.root_width if slots is paths[-1] else WIDTH
            yield width, rows, classes, slots & WIDTH - 1

    def _odds(
        self, width: int, rows: list[np.ndarray], classes: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the slice, unnormalised probabilities and row sums for each block of predictions.

        The buffer is reused to keep it in the CPU cache, so each block overwrites the previous one.
        """
        ones = np.ones(width, np.float32)
        for start in range(0, len(classes), _CHOICES_AT_ONCE):
            block = slice(start, min(start + _CHOICES_AT_ONCE, len(classes)))
            odds, factor_buffer = self._space[width][:, : block.stop - start]
            self._shares[width].take(classes[block], axis=0, out=odds, mode="clip")
            for feature_rows in rows if self._is_trained else ():
                odds *= self._factors[width].take(feature_rows[block], factor_buffer)
            yield block, odds, odds @ ones

    def add_counts(
        self,
        ngrams: np.ndarray,
        ranks: np.ndarray,
        observed: np.ndarray,
        expected: np.ndarray,
    ) -> None:
        """Like ``MaxEnt.add_counts``, given n-grams and the tree ``ranks`` of their last words."""
        order, paths = self._tree.paths(ranks)
        accumulators = {
            width: _RowAccumulator(expected, width) for width in self._factors
        }
        event_indices = []
        index_dtype = np.min_scalar_type(observed.size)
        for width, rows, classes, outcomes in self._steps(
            ngrams.take(order, axis=1), paths
        ):
            event_indices += [
                (feature_rows * WIDTH + outcomes).astype(index_dtype)
                for feature_rows in rows
            ]
            for block, probs, totals in self._odds(width, rows, classes):
                probs *= (1 / totals).repeat(width).reshape(-1, width)
                for feature_rows in rows:
                    accumulators[width].add(feature_rows[block], probs)
        # Sort the indices to make memory access sequential and avoid a cache miss per update.
        np.add.at(
            observed.ravel(), np.sort(np.concatenate(event_indices)), np.float32(1)
        )

    def log_probabilities(self, ngrams: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return the log10 probability of the last word of each n-gram."""
        log_probs = np.empty(ngrams.shape[1])
        for start in range(0, len(log_probs), _TOKENS_AT_ONCE):
            order, paths = self._tree.paths(ranks[start : start + _TOKENS_AT_ONCE])
            order += start
            probs = np.ones(len(order))
            for width, rows, classes, outcomes in self._steps(
                ngrams.take(order, axis=1), paths
            ):
                for block, odds, totals in self._odds(width, rows, classes):
                    flat_indices = np.arange(0, odds.size, width) + outcomes[block]
                    probs[block] *= odds.take(flat_indices, mode="clip") / totals
            log_probs[order] = np.log10(probs)
        return log_probs


@dataclass(frozen=True)
class MaxEnt:
    """A word class tree and its hashed weights. Create a new instance when the weights change."""

    tree: WordTree
    weights: np.ndarray

    @cached_property
    def _predictor(self) -> Predictor:
        return Predictor(self.tree, aligned(np.exp(self.weights)))

    def add_counts(
        self, tokens: Tokens, observed: np.ndarray, expected: np.ndarray
    ) -> None:
        """Accumulate the observed and expected event counts for each weight in place.

        Their difference is the gradient of the log-likelihood.
        """
        self.add_ngram_counts(ngrams(tokens), observed, expected)

    def add_ngram_counts(
        self, ngrams: np.ndarray, observed: np.ndarray, expected: np.ndarray
    ) -> None:
        self._predictor.add_counts(
            ngrams, self.tree.ranks(ngrams[0]), observed, expected
        )

    def log_probabilities(self, tokens: Tokens) -> np.ndarray:
        """Return the log10 probability of each text."""
        return arrays.segment_sums(
            self.ngram_log_probabilities(ngrams(tokens)), tokens.offsets
        )

    def ngram_log_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        return self._predictor.log_probabilities(ngrams, self.tree.ranks(ngrams[0]))
