"""A weakly supervised quality classifier that needs no manual labels (Ratner et al., 2016).

Overlapping labeling functions vote on every document. Spark counts the distinct vote patterns, of
which there are at most 3^n for n functions, and expectation-maximisation estimates each function's
accuracy from their agreement. The posteriors are then used to train a linear scorer on hashed word
shapes, which also scores texts on which the labeling functions abstain or disagree.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from voxmood.llm import arrays
from voxmood.llm.linear import LinearModel, SparseRows, fit_logistic
from voxmood.llm.tasks import bounded_sample, prepare_documents, map_texts
from voxmood.llm.texts import Texts
from voxmood.llm.weak_labels import LABELING_FUNCTIONS, LabelModel, TextProfile

SAMPLE_DOCUMENTS = 20_000

_HASH_BITS = 14
_L1, _L2 = 0.01, 0.05
_CHUNK_BYTES = 1 << 18
_LENGTH_CLASSES = np.digitize(np.arange(32), (2, 4, 8, 16, 31))


def _features(profile: TextProfile) -> SparseRows:
    """Build hashed features from each text's word shapes, shape bigrams and repetitions.

    Each value is the square root of the feature's relative frequency in the text.
    """
    shapes = profile.word_kinds.astype(np.int64) << 6 | profile.last_kinds
    repetitions = (profile.earlier_uses > 0) + 2 * profile.stutters
    feature_groups = (
        shapes << 3 | _LENGTH_CLASSES.take(profile.words.lengths, mode="clip"),
        shapes << 12 | profile.previous(shapes),
        repetitions + 4 * profile.ends_repeated_trigram,
    )
    keys = (
        np.array(feature_groups) * len(feature_groups)
        + np.arange(len(feature_groups))[:, None]
    ).view(np.uint64)
    columns = (arrays.mix64(keys) >> 64 - _HASH_BITS).view(np.int64)
    entries = np.sort(profile.words.owners << _HASH_BITS | columns, axis=None)
    offsets = arrays.run_offsets(entries)
    rows, columns = np.divmod(entries[offsets[:-1]], 1 << _HASH_BITS)
    frequencies = np.diff(offsets) / np.diff(profile.words.offsets)[rows]
    return SparseRows(
        (len(profile.texts), 1 << _HASH_BITS), rows, columns, np.sqrt(frequencies)
    )


@dataclass(frozen=True)
class QualityClassifier:
    labels: LabelModel
    scorer: LinearModel

    def score(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the ``keep`` columns, ``weak_label`` and ``quality_score`` for each document.

        Both scores are probabilities that the text is prose, and are 0 for null or blank text.
        See ``voxmood.llm`` for the handling of null ids, duplicate ids and extra columns.
        """
        schema = "weak_label double, quality_score double"
        return map_texts(
            prepare_documents(docs, keep),
            self._probabilities,
            schema,
            keep,
            _CHUNK_BYTES,
        )

    def _probabilities(self, texts: pa.Array) -> list[np.ndarray]:
        profile = TextProfile(texts)
        predictions = self.labels.posterior(profile.votes()), self.scorer.predict(
            _features(profile)
        )
        return [probs * (np.diff(profile.words.offsets) > 0) for probs in predictions]


def fit_quality(
    docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS
) -> QualityClassifier:
    """Fit the label model on all documents, and the scorer on at most ``sample_documents``."""
    docs = prepare_documents(docs)

    def compute_votes(texts: pa.Array) -> list:
        return [list(map(bytes, TextProfile(texts).votes()))]

    pattern_counts = (
        map_texts(docs, compute_votes, "votes binary", (), _CHUNK_BYTES)
        .groupBy("votes")
        .count()
    )
    pattern_counts = pattern_counts.toArrow().sort_by("votes")
    votes = Texts.of(pattern_counts["votes"].combine_chunks()).data.reshape(
        -1, len(LABELING_FUNCTIONS)
    )
    label_model = LabelModel.fit(votes, pattern_counts["count"].to_numpy())

    def build_examples(texts: pa.Array) -> tuple:
        profile = TextProfile(texts)
        matrix = _features(profile)
        feature_lists = (
            arrays.to_list_array(array, matrix.offsets)
            for array in (matrix.columns, matrix.values)
        )
        return label_model.posterior(profile.votes()), *feature_lists

    sample = bounded_sample(docs, "doc_id", sample_documents)
    schema = "target double, columns array<smallint>, values array<float>"
    examples = map_texts(sample, build_examples, schema, chunk_bytes=_CHUNK_BYTES)
    examples = (
        examples.where("size(columns) > 0").toArrow().sort_by("doc_id").combine_chunks()
    )
    matrix = SparseRows(
        (len(examples), 1 << _HASH_BITS),
        pc.list_parent_indices(examples["columns"]).to_numpy(),
        *(pc.list_flatten(examples[name]).to_numpy() for name in ("columns", "values")),
    )
    return QualityClassifier(
        label_model, fit_logistic(matrix, examples["target"].to_numpy(), _L1, _L2)
    )
