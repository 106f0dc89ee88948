"""Multi-label toxicity classification with a chain of linear classifiers (Read et al., 2011).

Each model's inputs are a text's words, word prefixes and punctuation runs, plus the probabilities
of the preceding categories. Training uses out-of-fold probabilities, with the fold also held out of
feature selection, so later models do not rely on them more than is justified on unseen text.
Features are binary rather than frequency-based, so a single slur is not diluted in a long text.

Spark counts and selects features on a bounded sample of labelled documents, the models are fitted
on the selected features, and all documents are scored map-side.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    desc,
    exists,
    explode,
    isnotnull,
    lit,
    log,
    pmod,
    try_divide,
    zeroifnull,
)

from voxmood.llm import arrays
from voxmood.llm.linear import LinearModel, SparseRows, fit_logistic
from voxmood.llm.minhash import MinHash
from voxmood.llm.shuffles import store
from voxmood.llm.tasks import (
    bounded_sample,
    prepare_documents,
    map_texts,
    deduplicate_by_id,
)
from voxmood.llm.texts import Texts, is_alphanumeric, is_whitespace
from voxmood.operators.keyed import newest_per_key

SAMPLE_DOCUMENTS = 30_000
FOLDS = 4

_PREFIX_BYTES = range(4, 9)
# If fewer features than this reach the gain threshold, pad the selection with the next best.
_MIN_FEATURES = 4096
_L1, _L2 = 0.2, 0.002


class _TrainingTask(NamedTuple):
    """A model to train for one category on all folds except ``held_out`` (-1 uses every fold)."""

    category: int
    held_out: int

    def count(self, label: int) -> Column:
        has_label = col("labels")[self.category] == label
        return count_if(has_label & (col("fold") != self.held_out))


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash and text index of every feature occurrence."""
    lowercased = Texts.of(pc.utf8_lower(texts))
    in_word = is_alphanumeric(lowercased.data)
    words = lowercased.runs(in_word)
    punctuation = lowercased.runs(~in_word & ~is_whitespace(lowercased.data))
    keys = [words.hashes(), punctuation.hashes()]
    text_ids = [words.owners, punctuation.owners]
    prefixes = words.heads(8)
    for size in _PREFIX_BYTES:
        longer_idx = np.flatnonzero(words.lengths > size)
        keys.append(arrays.mix64(prefixes.take(longer_idx) << 64 - 8 * size))
        text_ids.append(words.owners.take(longer_idx))
    return np.concatenate(keys), np.concatenate(text_ids)


def _presence_matrix(features: arrays.KeySet, texts: pa.Array) -> SparseRows:
    keys, text_ids = _features(texts)
    matches, columns = features.find(keys)
    entries = np.sort(text_ids[matches] << 32 | columns)
    entries = entries[arrays.is_run_start(entries)]
    shape = len(texts), len(features)
    return SparseRows(shape, entries >> 32, entries & 0xFFFFFFFF, np.ones(len(entries)))


@dataclass(frozen=True)
class ClassifierChain:
    """One model per category. Each has a weight per feature and per earlier category."""

    categories: tuple[str, ...]
    features: arrays.KeySet
    models: tuple[LinearModel, ...]

    def score(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return each document's ``keep`` columns and its ``<category>_score`` probabilities.

        Null and empty texts have no features, so their scores come from the bias terms. See
        ``voxmood.llm`` for how null ids, duplicate ids and extra columns are handled.
        """
        schema = ", ".join(f"`{name}_score` double" for name in self.categories)
        return map_texts(
            prepare_documents(docs, keep), self._probabilities, schema, keep
        )

    def _probabilities(self, texts: pa.Array) -> list[np.ndarray]:
        inputs = _presence_matrix(self.features, texts)
        probabilities = []
        for model in self.models:
            probabilities.append(model.predict(inputs))
            inputs = inputs.beside(probabilities[-1])
        return probabilities


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    sample_documents: int = SAMPLE_DOCUMENTS,
    folds: int = FOLDS,
) -> ClassifierChain:
    """Fit a chain over ``categories``, in order, from the matching 0/1 columns of ``labels``.

    At most ``sample_documents`` labelled documents are used. Near-duplicates share a fold, and are
    deduplicated if their labels match. A null label excludes the row from that category. For
    duplicate ids, the highest-sorting label row is used. With no labels, every score is 1/3.
    """
    last_category = len(categories) - 1
    tasks = [
        _TrainingTask(i, fold)
        for i in range(last_category)
        for fold in range(-1, folds)
    ] + [_TrainingTask(last_category, -1)]
    examples = _sample_training_examples(
        prepare_documents(docs), labels, categories, sample_documents, folds
    )
    features_by_task = _select_features(examples, tasks)
    features = arrays.KeySet(np.concatenate(list(features_by_task.values())))
    inputs, targets, row_folds = _collect_training_data(
        examples, features, len(categories)
    )

    def train(task: _TrainingTask) -> LinearModel:
        feature_mask = np.append(
            np.isin(features.keys, features_by_task[task]), np.ones(task.category, bool)
        )
        train_targets = np.where(
            row_folds == task.held_out, np.nan, targets[:, task.category]
        )
        return fit_logistic(
            inputs.where(feature_mask[inputs.columns]), train_targets, _L1, _L2
        )

    models = []
    for category in range(last_category):
        models.append(train(_TrainingTask(category, -1)))
        predictions = [
            train(_TrainingTask(category, fold)).predict(inputs)
            for fold in range(folds)
        ]
        inputs = inputs.beside(np.choose(row_folds, predictions))
    return ClassifierChain(
        tuple(categories), features, (*models, train(_TrainingTask(last_category, -1)))
    )


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    limit: int,
    folds: int,
) -> DataFrame:
    def min_shingle_hash(texts: pa.Array) -> list[np.ndarray]:
        shingles, offsets = MinHash().shingle_sets(texts)
        min_hashes = np.append(shingles.view(np.int64), 0)[offsets[:-1]]
        return [min_hashes * (np.diff(offsets) > 0)]

    label_array = array(*(col(name).cast("int") for name in categories)).alias("labels")
    labelled = deduplicate_by_id(
        labels.select("doc_id", label_array), "doc_id", "labels"
    )
    labelled = labelled.where(exists("labels", isnotnull)).join(
        docs, "doc_id", "left_semi"
    )
    sample = docs.join(broadcast(bounded_sample(labelled, "doc_id", limit)), "doc_id")
    hashed_sample = map_texts(sample, min_shingle_hash, "family bigint", sample.columns)
    examples = newest_per_key(hashed_sample, ["family", "labels"], ["doc_id"])
    return store(examples.withColumn("fold", pmod("family", lit(folds))).drop("family"))


def _select_features(
    examples: DataFrame, tasks: Sequence[_TrainingTask]
) -> dict[_TrainingTask, np.ndarray]:
    """Select, for each training task, features whose positive rate exceeds the base rate.

    Any feature at least as informative as a word found in exactly two documents, both positive, is
    kept, with no cap on the number of features. The L1 penalty then selects among them.
    """

    def extract_distinct_features(texts: pa.Array) -> list[pa.Array]:
        keys, text_ids = _features(texts)
        offsets = arrays.lengths_to_offsets(np.bincount(text_ids, minlength=len(texts)))
        keys_by_text = keys[np.argsort(text_ids, kind="stable")].view(np.int64)
        return [
            arrays.to_list_array(*arrays.distinct_in_segments(keys_by_text, offsets))
        ]

    count_exprs = [
        array(task.count(0), task.count(1)).alias(f"fit{i}")
        for i, task in enumerate(tasks)
    ]
    doc_features = map_texts(
        examples, extract_distinct_features, "keys array<bigint>", ["labels", "fold"]
    )
    counts = doc_features.withColumn("key", explode("keys")).groupBy("key")
    counts = store(
        counts.agg(F.count("*").alias("documents"), *count_exprs).where("documents > 1")
    )

    def select_for_task(task_id: int, class_totals: Sequence[int]) -> DataFrame:
        negative, positive = (col(f"fit{task_id}")[label] for label in (0, 1))
        positive_rate = try_divide(positive, positive + negative)
        base_rate = (class_totals[1] + 1) / (sum(class_totals) + 2)
        gain = positive * log(positive_rate / base_rate) + zeroifnull(
            negative * log((1 - positive_rate) / (1 - base_rate))
        )
        candidates = counts.where((positive > 1) & (positive_rate > base_rate))
        above_threshold = candidates.where(gain >= 2 * log(lit(1 / base_rate)))
        top_features = candidates.orderBy(desc(gain), "key").limit(_MIN_FEATURES)
        return above_threshold.union(top_features).select(
            lit(task_id).alias("fit"), "key"
        )

    class_totals = examples.agg(*count_exprs).first()
    selected = reduce(
        DataFrame.union, map(select_for_task, range(len(tasks)), class_totals)
    ).toArrow()
    task_ids = selected["fit"].to_numpy()
    keys = selected["key"].to_numpy().view(np.uint64)
    return {
        task: np.unique(keys[task_ids == task_id]) for task_id, task in enumerate(tasks)
    }


def _collect_training_data(
    examples: DataFrame, features: arrays.KeySet, num_categories: int
) -> tuple[SparseRows, np.ndarray, np.ndarray]:
    """Collect the sample's selected features, labels (NaN for null) and folds to the driver."""

    def get_feature_indices(texts: pa.Array) -> list[pa.Array]:
        matrix = _presence_matrix(features, texts)
        return [arrays.to_list_array(matrix.columns, matrix.offsets)]

    vectorized = map_texts(
        examples,
        get_feature_indices,
        "columns array<int>",
        ["doc_id", "labels", "fold"],
    )
    table = vectorized.toArrow().sort_by("doc_id")
    columns = table["columns"].combine_chunks()
    labels = pc.list_flatten(table["labels"])
    entries = pc.list_parent_indices(columns).to_numpy(), columns.flatten().to_numpy()
    inputs = SparseRows((len(table), len(features)), *entries, np.ones(len(entries[0])))
    return (
        inputs,
        labels.to_numpy().astype(float).reshape(-1, num_categories),
        table["fold"].to_numpy(),
    )
