"""Heuristic labeling functions for text quality, and a label model that estimates their accuracy."""

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from voxmood.llm import arrays
from voxmood.llm.linear import sigmoid
from voxmood.llm.texts import Texts, is_alphanumeric, is_whitespace

JUNK, PROSE, ABSTAIN = range(3)
LETTER, CAPITAL, DIGIT, STOP, COMMA, SYMBOL = (1 << bit for bit in range(6))

# Ratio thresholds per labeling function: (maximum to vote PROSE, minimum to vote JUNK).
LABELING_FUNCTIONS = {
    "symbol_bytes": (0.02, 0.05),
    "punctuation_bytes": (0.06, 0.08),
    "capital_bytes": (0.1, 0.3),
    "letterless_words": (0.08, 0.2),
    "decorated_words": (0.08, 0.25),
    "commonest_word": (0.12, 0.2),
    "stuttered_words": (0.05, 0.15),
    "repeated_trigrams": (0.2, 0.4),
    "longest_sentence": (0.4, 0.8),
}
# Minimum denominator for word ratios, so that one unusual word does not mark a short text as junk.
_MIN_WORDS = 30
_LONG_SENTENCE_THRESHOLD = 100
# Prior accuracies on junk and on prose, and their weight as a pseudo-count of votes. Each heuristic
# detects only some kinds of junk but rarely mislabels prose.
_PRIOR_ACCURACIES = np.array([[0.4], [0.99]])
_PRIOR_VOTES = 10
_EM_STEPS = 200

_ASCII_KINDS = np.full(256, SYMBOL, np.uint8)
for _members, _kind in (
    (b"abcdefghijklmnopqrstuvwxyz", LETTER),
    (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", CAPITAL),
    (b"0123456789", DIGIT),
    (b".!?", STOP),
    (b",;:'\"()-", COMMA),
):
    _ASCII_KINDS[list(_members)] = _kind
_ASCII_KINDS[128:] = COMMA
_ASCII_KINDS[is_whitespace(np.arange(256))] = 0


class TextProfile:
    """Byte-class and repetition features of a text batch, for the labeling functions and scorer."""

    def __init__(self, texts: pa.Array):
        self.texts = Texts.of(texts)
        self.words = self.texts.words()
        data = self.texts.data
        self.byte_kinds = _ASCII_KINDS.take(data)
        self.byte_kinds[(data >= 128) & is_alphanumeric(data)] = LETTER
        self.word_kinds = np.bitwise_or.reduceat(self.byte_kinds, self.words.starts)
        self.last_kinds = self.byte_kinds.take(self.words.ends - 1)
        self._keys = arrays.mix64(
            self.words.hashes() + self.words.owners.view(np.uint64)
        )

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Lag per-word values by one within each text, using 0 for the first word."""
        shifted = np.roll(values, 1)
        shifted[self.words.offsets[self.words.offsets < len(values)]] = 0
        return shifted

    @staticmethod
    def _earlier_equals(keys: np.ndarray) -> np.ndarray:
        index_bits = len(keys).bit_length()
        indices = np.arange(len(keys))
        sorted_keys = np.sort(keys << index_bits | indices.view(np.uint64))
        run_starts = np.maximum.accumulate(
            indices * arrays.is_run_start(sorted_keys >> index_bits)
        )
        counts = np.empty_like(indices)
        counts[(sorted_keys & (1 << index_bits) - 1).view(np.int64)] = (
            indices - run_starts
        )
        return counts

    @cached_property
    def earlier_uses(self) -> np.ndarray:
        """The number of previous occurrences of each word within its text."""
        return self._earlier_equals(self._keys)

    @cached_property
    def stutters(self) -> np.ndarray:
        return self._keys == self.previous(self._keys)

    @cached_property
    def ends_repeated_trigram(self) -> np.ndarray:
        bigrams = arrays.mix64(self.previous(self._keys)) + self._keys
        return (
            self._earlier_equals(arrays.mix64(self.previous(bigrams)) + self._keys) > 0
        )

    def _shares(self) -> dict[str, np.ndarray]:
        words = self.words
        word_counts = np.diff(self.words.offsets)

        def byte_ratio(kinds: int) -> np.ndarray:
            offsets = np.flatnonzero(self.byte_kinds & kinds != 0).searchsorted(
                self.texts.offsets
            )
            return np.diff(offsets) / np.maximum(
                np.diff(self.texts.offsets), 6 * _MIN_WORDS
            )

        def word_ratio(mask: np.ndarray) -> np.ndarray:
            return arrays.segment_sums(mask, words.offsets) / np.maximum(
                word_counts, _MIN_WORDS
            )

        def max_per_text(text_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
            maxima = np.zeros_like(word_counts)
            np.maximum.at(maxima, text_indices, values)
            return maxima

        punct_mask = STOP | COMMA | SYMBOL
        second_last = self.byte_kinds.take(words.ends - 2, mode="clip") * (
            words.lengths > 1
        )
        ends_in_double_punct = (self.last_kinds & punct_mask != 0) & (
            second_last & punct_mask != 0
        )
        sentence_ids = np.cumsum(self.previous(self.last_kinds == STOP))
        sentence_offsets = arrays.run_offsets(words.owners, sentence_ids)
        longest_sentence = max_per_text(
            words.owners[sentence_offsets[:-1]], np.diff(sentence_offsets)
        )
        max_word_repeats = max_per_text(words.owners, self.earlier_uses)
        return {
            "symbol_bytes": byte_ratio(SYMBOL),
            "punctuation_bytes": byte_ratio(punct_mask),
            "capital_bytes": byte_ratio(CAPITAL),
            "letterless_words": word_ratio(self.word_kinds & (LETTER | CAPITAL) == 0),
            "decorated_words": word_ratio(ends_in_double_punct),
            "commonest_word": max_word_repeats / np.maximum(word_counts, _MIN_WORDS),
            "stuttered_words": word_ratio(self.stutters),
            "repeated_trigrams": word_ratio(self.ends_repeated_trigram),
            "longest_sentence": longest_sentence
            / np.maximum(word_counts, _LONG_SENTENCE_THRESHOLD),
        }

    def votes(self) -> np.ndarray:
        """Return a row of votes per text in ``LABELING_FUNCTIONS`` order, all ABSTAIN if blank."""
        ratios_by_name = self._shares()
        ratios = np.column_stack([ratios_by_name[name] for name in LABELING_FUNCTIONS])
        prose_max, junk_min = np.array(list(LABELING_FUNCTIONS.values())).T
        votes = np.select(
            [ratios <= prose_max, ratios >= junk_min], [PROSE, JUNK], ABSTAIN
        )
        votes[np.diff(self.words.offsets) == 0] = ABSTAIN
        return votes.astype(np.uint8)


class LabelModel(NamedTuple):
    """The class prior for prose and the accuracy of each labeling function per true class."""

    prose_share: float
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of prose for each row of votes."""
        junk_accuracy, prose_accuracy = self.accuracies
        log_likelihood_ratio = (votes == PROSE) @ np.log(
            prose_accuracy / (1 - junk_accuracy)
        )
        log_likelihood_ratio += (votes == JUNK) @ np.log(
            (1 - prose_accuracy) / junk_accuracy
        )
        return sigmoid(
            log_likelihood_ratio + np.log(self.prose_share / (1 - self.prose_share))
        )

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit the model with EM (Dawid and Skene, 1979) on distinct vote rows and their counts."""
        model = cls(0.5, _PRIOR_ACCURACIES.repeat(votes.shape[1], axis=1))
        for _ in range(_EM_STEPS):
            prose_counts = counts * model.posterior(votes)
            class_counts = np.array([counts - prose_counts, prose_counts])
            correct = np.array(
                [class_counts[label] @ (votes == label) for label in (JUNK, PROSE)]
            )
            total = class_counts @ (votes != ABSTAIN)
            accuracies = (correct + _PRIOR_VOTES * _PRIOR_ACCURACIES) / (
                total + _PRIOR_VOTES
            )
            model = cls((prose_counts.sum() + 1) / (counts.sum() + 2), accuracies)
        return model
