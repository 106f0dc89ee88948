"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text. Both the count table and the log-probability
matrix broadcast for scoring are bounded in size by the number of languages times the number of
hash buckets.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmood.llm import arrays
from voxmood.llm.tasks import (
    Batches,
    iter_chunks,
    prepare_documents,
    map_batches,
    map_texts,
)
from voxmood.llm.texts import Texts

UNDETERMINED = "und"
MAX_NGRAM_ORDER = 4

_MAX_HASH_BITS = 18
# Log2 of the maximum number of matrix cells. With many languages, fewer buckets are used.
_MATRIX_BITS = 23
_SMOOTHING = 0.1
_CHUNK_BYTES = 1 << 16


def _ngram_buckets(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hash buckets, indexed by order and start position, and each text's offset.

    Texts are lowercased and padded with a space on each side. N-grams that run past the end of a
    text are assigned to the padding bucket ``2^bits``, which is never counted.
    """
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.fill_null("")), " ", ""
    )
    code_points, offsets = Texts.of(padded).code_points()
    code_points = np.append(code_points, np.zeros(MAX_NGRAM_ORDER, np.uint64))
    buckets = np.empty((MAX_NGRAM_ORDER, offsets[-1]), np.uint64)
    keys = np.ones(offsets[-1], np.uint64)
    for order, row in enumerate(buckets):
        keys += code_points[order : order + len(keys)]
        keys *= arrays.GOLDEN_GAMMA
        np.right_shift(keys, 64 - bits, out=row)
        row[
            np.maximum(offsets[1:, None] - 1 - np.arange(order), offsets[:-1, None])
        ] = (1 << bits)
    return buckets.view(np.int64), offsets


@dataclass(frozen=True)
class LanguageIdentifier:
    """A naive Bayes model with a log prior and per-bucket log-probabilities for each language."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def identify(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return each document's ``keep`` columns, ``lang_pred`` and its posterior as ``score``.

        Predictions depend only on the text. Ties resolve to the first language in code point order.
        The result is ``und`` with score 0 if the text is null or has no letters, or if the model
        has no languages. See ``voxmood.llm`` for the handling of null ids, duplicate ids and extra
        columns.
        """
        bc_model = docs.sparkSession.sparkContext.broadcast(self)
        return map_texts(
            prepare_documents(docs, keep),
            lambda texts: bc_model.value.predict(texts),
            "lang_pred string, score double",
            keep,
            _CHUNK_BYTES,
        )

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        buckets, offsets = _ngram_buckets(
            texts, self.log_probabilities.shape[1].bit_length() - 1
        )
        char_scores = (row.take(buckets).sum(axis=0) for row in self.log_probabilities)
        scores = np.array(
            [arrays.segment_sums(values, offsets) for values in char_scores]
        )
        scores += self.log_priors[:, None]
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        posteriors = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
        labels = pa.array(self.languages).take(scores.argmax(axis=0))
        return pc.if_else(has_letter, labels, UNDETERMINED), pc.if_else(
            has_letter, posteriors, 0.0
        )


def fit_language_identifier(docs: DataFrame) -> LanguageIdentifier:
    """Fit a model on the full text of every document with a non-null ``text`` and ``lang``."""
    labelled = prepare_documents(docs, ["lang"]).select("lang", "text").dropna()
    doc_counts = dict(sorted(labelled.groupBy("lang").count().limit(1 << 15).collect()))
    if len(doc_counts) == 1 << 15:
        raise ValueError("lang has too many values to be languages")
    languages = tuple(doc_counts)
    bits = min(_MAX_HASH_BITS, _MATRIX_BITS - len(languages).bit_length())

    def count_ngrams(batches: Batches) -> Iterator[tuple]:
        counts = defaultdict(lambda: np.zeros((1 << bits) + 1, np.int64))
        for batch in batches:
            lang_ids = pc.index_in(
                batch["lang"], pa.array(languages, pa.string())
            ).to_numpy()
            for lang_id in np.unique(lang_ids):
                for chunk in iter_chunks(
                    [batch.filter(lang_ids == lang_id)], _CHUNK_BYTES
                ):
                    np.add.at(
                        counts[lang_id],
                        _ngram_buckets(chunk["text"], bits)[0].ravel(),
                        1,
                    )
        for lang_id, row in counts.items():
            nonzero_buckets = np.flatnonzero(row[:-1])
            yield np.full(len(nonzero_buckets), lang_id), nonzero_buckets, row[
                nonzero_buckets
            ]

    partial_counts = map_batches(
        labelled, count_ngrams, "language int, bucket int, n bigint"
    )
    totals = (
        partial_counts.groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.full((len(languages), 1 << bits), _SMOOTHING)
    counts[totals["language"].to_numpy(), totals["bucket"].to_numpy()] += totals[
        "n"
    ].to_numpy()
    log_probabilities = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    padded_log_probs = np.pad(log_probabilities, ((0, 0), (0, 1)))
    return LanguageIdentifier(
        languages, np.log(list(doc_counts.values())), padded_log_probs
    )
