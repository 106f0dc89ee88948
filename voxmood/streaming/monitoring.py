"""Streaming jobs that monitor in-progress runs and sweeps."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from voxmood.operators.metrics import confusion_counts, pool_cells
from voxmood.operators.runs import get_trial_best_metrics, sweep_leaders
from voxmood.streaming.sinks import RunningJob, merge_stream


def track_confusion_counts(
    predictions: DataFrame, folder: str, every: str | None = None
) -> RunningJob:
    """Accumulate confusion matrix counts per run and scaler across micro-batches."""
    group_cols = ["run_id", "scaler"]
    count_batch = partial(confusion_counts, by=group_cols)
    merge_counts = partial(pool_cells, by=group_cols)
    return merge_stream(predictions, folder, count_batch, merge_counts, every)


def track_sweep_leaders(
    metrics: DataFrame,
    read_runs: Callable[[], DataFrame],
    folder: str,
    metric: str = "precision",
    every: str | None = None,
) -> RunningJob:
    """Maintain one row per sweep with the best value of ``metric`` that its trials have logged.

    Runs are reloaded for every micro-batch, so trials that start later are included.
    """

    def get_batch_best_metrics(batch_df: DataFrame) -> DataFrame:
        return get_trial_best_metrics(read_runs(), batch_df, metric)

    return merge_stream(metrics, folder, get_batch_best_metrics, sweep_leaders, every)
