"""Model evaluation: holdout validation, cross-validation, learning curves and loss curves."""

import json
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from voxmood.functions.network import BASELINE_NETWORK, NetworkSettings
from voxmood.functions.shards import Fit
from voxmood.functions.vectors import array_literal
from voxmood.operators import sampling
from voxmood.operators.metrics import accuracy, confusion_counts
from voxmood.operators.models import ModelShelf
from voxmood.operators.scaling import SCALER_NAMES
from voxmood.operators.scoring import predict_by_model_id, predict_with_all_models
from voxmood.operators.training import (
    NoExamples,
    Sharding,
    Trainer,
    TrainingRows,
    fit_networks,
)
from voxmood.sources.scratch import materialize
from voxmood.sources.tables import create_small_dataframe
from voxmood.sources.training_states import TrainingStateStore

LEARNING_CURVE_SCHEMA = (
    "train_size bigint, fold int, train_score double, test_score double, "
    "fit_time double, score_time double"
)
LOSS_CURVE_SCHEMA = "epoch int, example_count bigint, loss double"


@dataclass(frozen=True)
class Holdout:
    """Examples with a train/test ``split`` column, and the prepared training set."""

    examples: DataFrame
    train: TrainingRows

    @classmethod
    def of(
        cls, examples: DataFrame, seed: int = 0, sharding: Sharding = Sharding()
    ) -> "Holdout":
        """Hold out a random 20% for testing. Scalers and classes use only the training split."""
        split_df = sampling.train_test_split(materialize(examples), seed=seed)
        train_df = sampling.select_split(split_df, "train").select(
            "filename", "emotion", "features"
        )
        try:
            return cls(split_df, TrainingRows.of(train_df, sharding))
        except NoExamples:
            raise NoExamples(set_aside=split_df) from None

    @property
    def test(self) -> DataFrame:
        return sampling.select_split(self.examples, "test")

    def fold_count(self) -> int:
        """Choose the number of folds based on the rarest emotion class across both splits."""
        return sampling.automatic_fold_count(sampling.count_classes(self.examples))


def with_folds(
    rows: TrainingRows, fold_count: int, shuffle: bool, seed: int = 0
) -> TrainingRows:
    """Add a stratified ``fold`` column, computed once using only the key columns.

    Scalers are not refitted per fold, so every fold uses the same feature scale.
    """
    keys = rows.examples.select("filename", "emotion")
    folds = sampling.stratified_folds(
        keys, fold_count, shuffle, seed, rows.class_counts
    )
    cv_examples = rows.examples.join(materialize(folds.drop("emotion")), "filename")
    return replace(rows, examples=cv_examples)


def compare_scalers(
    holdout: Holdout, settings: NetworkSettings = BASELINE_NETWORK
) -> DataFrame:
    """Train one network per ``scaler`` in parallel on the same data and return test accuracies."""
    models = fit_networks(
        holdout.train, [Fit(settings, scaler) for scaler in SCALER_NAMES]
    )
    model_store = ModelShelf.of(holdout.examples.sparkSession, dict(enumerate(models)))
    predictions = predict_with_all_models(
        holdout.test.select("emotion", "features"), model_store
    )
    scaler = array_literal(SCALER_NAMES, "string")[col("model_id")]
    confusion = confusion_counts(
        predictions.withColumn("scaler", scaler), ["scaler"], "prediction"
    )
    return accuracy(confusion, ["scaler"])


def cross_validate(
    rows: TrainingRows, settings: NetworkSettings, fold_count: int, seed: int = 0
) -> DataFrame:
    """Return each example's shuffled ``fold`` assignment and out-of-fold ``prediction``."""
    cv_rows = with_folds(rows, fold_count, shuffle=True, seed=seed)
    models = fit_networks(
        cv_rows, [Fit(settings, held_out_fold=fold) for fold in range(fold_count)]
    )
    model_store = ModelShelf.of(rows.examples.sparkSession, dict(enumerate(models)))
    return predict_by_model_id(cv_rows.examples, model_store, col("fold"))


def fold_accuracies(predictions: DataFrame) -> DataFrame:
    """Compute the ``fold_accuracy`` of each cross-validation fold."""
    scores = accuracy(confusion_counts(predictions, ["fold"], "prediction"), ["fold"])
    return scores.select("fold", col("accuracy").alias("fold_accuracy"))


def learning_curve(
    rows: TrainingRows, settings: NetworkSettings, fold_count: int, seed: int = 0
) -> DataFrame:
    """Train a new network per unshuffled fold and training set size; return scores and timings.

    Timings are in seconds, summed across all tasks for each network.
    """
    cv_examples = with_folds(rows, fold_count, shuffle=False).examples
    train_sizes = sampling.subset_sizes(rows.count, fold_count)
    boundaries = sampling.subset_boundaries(cv_examples, fold_count, train_sizes, seed)
    subsets = sorted(
        boundaries.collect(), key=lambda subset: (-subset.train_size, subset.fold)
    )
    fits = [
        Fit(settings, "standard", subset.fold, subset.last_draw) for subset in subsets
    ]

    rows_with_sort_key = replace(
        rows, examples=cv_examples.withColumn("draw", sampling.subset_sort_key(seed))
    )
    with Trainer(rows_with_sort_key, len(fits)) as trainer:
        states = trainer.train(fits)
        scores = trainer.score(fits, states)
    records = (
        {
            "train_size": subset.train_size,
            "fold": subset.fold,
            "train_score": score.train_accuracy,
            "test_score": score.accuracy,
            "fit_time": state.seconds,
            "score_time": score.seconds,
        }
        for subset, state, score in zip(subsets, states, scores)
    )
    return create_small_dataframe(
        cv_examples.sparkSession, records, LEARNING_CURVE_SCHEMA
    )


def loss_curve(
    rows: TrainingRows, settings: NetworkSettings, checkpoint_dir: str
) -> DataFrame:
    """Train one network until its loss plateaus, and return the ``loss`` for each ``epoch``.

    After every epoch, the shards are averaged and the state is saved to ``checkpoint_dir``. Any
    process can resume from that directory and get exactly the result of an uninterrupted run.
    A checkpoint created with different examples or settings is rejected.
    """
    spark = rows.examples.sparkSession
    rows = rows.averaged_every_epoch()
    run_signature = (
        vars(settings),
        vars(rows.sharding),
        rows.class_counts,
        rows.fingerprint(),
    )
    state_store = TrainingStateStore(spark, checkpoint_dir, json.dumps(run_signature))
    state = state_store.load()
    with Trainer(rows) as trainer:
        while not state.finished:
            (state,) = trainer.train([Fit(settings)], [state], passes=1)
            state_store.save(state)
    records = (
        {"epoch": epoch, "example_count": state.rows, "loss": loss}
        for epoch, loss in enumerate(state.losses, 1)
    )
    return create_small_dataframe(spark, records, LOSS_CURVE_SCHEMA)
