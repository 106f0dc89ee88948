import pickle
from collections import Counter
from dataclasses import replace
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import rand, reverse, spark_partition_id
from tests.support import create_df, sorted_tuples
from voxmood.functions.network import NetworkSettings
from voxmood.operators import training, validation
from voxmood.operators.scoring import predict
from voxmood.operators.training import Sharding, Trainer, TrainingRows, fit_mlp
from voxmood.operators.validation import Holdout
from voxmood.queries.inputs import examples
from voxmood.sources.scratch import materialize
from voxmood.sources.training_states import TrainingStateStore

FAST_NETWORK = NetworkSettings(
    hidden_units=16, batch_size=16, learning_rate=0.01, max_epochs=6
)
SMALL_BLOCK_SHARDING = Sharding(local_epochs=3, block_rows=30)


@pytest.fixture(scope="module")
def holdout(spark, data_dir):
    return Holdout.of(examples(spark, data_dir))


def held_out_accuracy(holdout, model):
    return fmean(
        row.emotion == row.prediction for row in predict(holdout.test, model).collect()
    )


def test_model_averaging_accuracy_is_comparable_to_single_shard(holdout):
    unsharded = replace(holdout.train, sharding=Sharding(shards=1))
    baseline, averaged = (
        fit_mlp(rows, FAST_NETWORK) for rows in (unsharded, holdout.train)
    )
    assert held_out_accuracy(holdout, averaged) > max(
        0.6, held_out_accuracy(holdout, baseline) - 0.05
    )


@pytest.mark.parametrize("sharding", [Sharding(), SMALL_BLOCK_SHARDING])
def test_partition_and_block_sizes_are_bounded(holdout, sharding):
    rows = replace(holdout.train, sharding=sharding)
    partition_sizes = Counter()
    with Trainer(rows) as trainer:
        for partition_id, packed in trainer.blocks.select(
            spark_partition_id(), "packed"
        ).collect():
            block_size = len(pickle.loads(packed).labels)
            assert block_size < 2 * sharding.block_rows
            partition_sizes[partition_id] += block_size
    assert (
        partition_sizes.total() == rows.count
        and max(partition_sizes.values()) < rows.count / 3
    )


def test_model_is_independent_of_row_order_and_partitioning(holdout):
    shuffled = holdout.train.examples.orderBy(rand(1)).repartition(5)
    input_dfs = holdout.train.examples, shuffled
    first, second = (
        fit_mlp(TrainingRows.of(df, SMALL_BLOCK_SHARDING), FAST_NETWORK)
        for df in input_dfs
    )
    assert first.to_row() == second.to_row()


def test_task_count_for_parallel_fits_is_multiple_of_core_count(
    holdout, spark, monkeypatch
):
    for cores in (6, 10, 12):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        with Trainer(holdout.train, 50) as trainer:
            assert (
                trainer.blocks.select("lane", "shard").distinct().count() % cores == 0
            )


def test_fits_are_load_balanced_by_cost():
    costs = [size for size in (40, 31, 22, 13, 4) for _ in range(10)]
    groups = training._balance_by_cost(costs, 3)
    assert sorted(index for group in groups for index in group) == list(range(50))
    assert (
        max(sum(costs[index] for index in group) for group in groups)
        < 1.01 * sum(costs) / 3
    )


def test_interrupted_loss_curve_resumes_from_input_table_and_checkpoint(
    spark, data_dir, tmp_path, monkeypatch
):
    def load_training_rows(transform=lambda df: df):
        return TrainingRows.of(materialize(transform(examples(spark, data_dir))))

    expected = validation.loss_curve(
        load_training_rows(), FAST_NETWORK, str(tmp_path / "unbroken")
    )
    original_save = TrainingStateStore.save
    saved_epochs = []

    def save_and_interrupt(self, state):
        original_save(self, state)
        saved_epochs.append(len(state.losses))
        if len(state.losses) == 2:
            raise InterruptedError

    monkeypatch.setattr(TrainingStateStore, "save", save_and_interrupt)
    checkpoint_dir = str(tmp_path / "stopped")
    with pytest.raises(InterruptedError):
        validation.loss_curve(load_training_rows(), FAST_NETWORK, checkpoint_dir)
    rows = load_training_rows(lambda df: df.repartition(3))
    assert sorted_tuples(
        validation.loss_curve(rows, FAST_NETWORK, checkpoint_dir)
    ) == sorted_tuples(expected)
    assert saved_epochs == [1, 2, 3, 4, 5, 6]

    changed = replace(
        rows, examples=rows.examples.withColumn("features", reverse("features"))
    )
    resharded = replace(rows, sharding=Sharding(shards=2))
    for mismatched_args in (
        (rows, replace(FAST_NETWORK, alpha=1.0)),
        (changed, FAST_NETWORK),
        (resharded, FAST_NETWORK),
    ):
        with pytest.raises(ValueError, match="other examples or settings"):
            validation.loss_curve(*mismatched_args, checkpoint_dir)


def test_rejects_empty_training_set(spark):
    with pytest.raises(ValueError, match="no examples"):
        TrainingRows.of(
            create_df(spark, "filename string, emotion string, features array<float>")
        )
