"""Queries over logged experiment runs and metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    bitwise_not,
    col,
    count,
    max_by,
    posexplode,
    reverse,
    struct,
    when,
)

from voxmood.functions.named_values import get_named_value
from voxmood.functions.vectors import is_finite

METRIC_POINT_KEY = ("run_id", "metric", "step", "train_size")


def filter_finite_metrics(metrics: DataFrame, *names: str) -> DataFrame:
    """Return the rows of the named metrics that have a finite value."""
    return metrics.where(col("metric").isin(*names) & is_finite(col("metric_value")))


def deduplicate_metrics(
    metrics: DataFrame, *names: str, keys: Sequence[str] = METRIC_POINT_KEY
) -> DataFrame:
    """Keep the latest finite value per key for the named metrics, taking the largest on ties."""
    latest_value = F.max(struct("logged_at", "metric_value"))["metric_value"]
    return (
        filter_finite_metrics(metrics, *names)
        .groupBy(*keys)
        .agg(latest_value.alias("metric_value"))
    )


def get_sweep_trials(runs: DataFrame) -> DataFrame:
    """Return ``run_id`` and ``sweep_id`` for runs that belong to a sweep."""
    return runs.where(col("sweep_id").isNotNull()).select("run_id", "sweep_id")


def get_run_params(runs: DataFrame) -> DataFrame:
    """Return one row per run and param ``name``, keeping the last ``value`` for duplicate names."""
    reversed_params = runs.select("run_id", reverse("params").alias("params"))
    exploded = reversed_params.select(
        "run_id",
        col("params.name").alias("names"),
        posexplode("params").alias("at", "param"),
    )
    is_last = array_position("names", col("param.name")) == col("at") + 1
    return exploded.where(is_last).select("run_id", "param.*")


def get_final_metrics(metrics: DataFrame) -> DataFrame:
    """Return the last finite value by step per run and metric, excluding learning curve points."""
    valid_metrics = metrics.where(
        col("train_size").isNull() & is_finite(col("metric_value"))
    )
    final_value = F.max(struct("step", "logged_at", "metric_value"))["metric_value"]
    return valid_metrics.groupBy("run_id", "metric").agg(
        final_value.alias("metric_value")
    )


def select_best_trials(
    runs: DataFrame,
    metrics: DataFrame,
    fold_count: int = 5,
    params: Sequence[str] = ("activation",),
) -> DataFrame:
    """Select the trial with the highest mean ``cv_score`` per sweep, with the requested ``params``.

    Only trials with a score for every fold are eligible. Means are compared to nine decimals so
    that floating-point summation order cannot affect the result. Ties go to the earliest run.
    """
    fold_metrics = metrics.where(
        col("train_size").isNull() & col("step").between(0, fold_count - 1)
    )
    score, fit_time = (
        when(col("metric") == name, col("metric_value"))
        for name in ("cv_score", "fit_time")
    )
    complete_runs = (
        deduplicate_metrics(fold_metrics, "cv_score", "fit_time")
        .groupBy("run_id")
        .agg(
            count(score).alias("folds"),
            avg(score).alias("best_score"),
            avg(fit_time).alias("mean_fit_time"),
        )
        .where(col("folds") == fold_count)
    )
    trials = runs.where(col("sweep_id").isNotNull()).select(
        "run_id",
        "sweep_id",
        *(get_named_value(col("params"), name).alias(name) for name in params)
    )
    details = struct(
        col("run_id").alias("best_run_id"), "best_score", "mean_fit_time", *params
    )
    sort_key = struct(F.round("best_score", 9), bitwise_not("run_id"))
    sweeps = (
        complete_runs.join(trials, "run_id")
        .groupBy("sweep_id")
        .agg(
            count("*").alias("trials_tested"), max_by(details, sort_key).alias("winner")
        )
    )
    return sweeps.select("sweep_id", "trials_tested", "winner.*")


def get_trial_best_metrics(
    runs: DataFrame, metrics: DataFrame, metric: str = "precision"
) -> DataFrame:
    """Return each trial's highest finite ``metric`` value in the ``sweep_leaders`` input schema."""
    metric_points = filter_finite_metrics(metrics, metric).select(
        "run_id",
        col("metric_value").alias("best_value"),
        col("run_id").alias("best_run_id"),
        col("step").alias("best_step"),
        col("logged_at").alias("last_logged_at"),
    )
    return (
        _select_best_per_key(metric_points, "run_id")
        .join(get_sweep_trials(runs), "run_id")
        .drop("run_id")
    )


def sweep_leaders(contenders: DataFrame) -> DataFrame:
    """Return each sweep's highest value, its earliest run and step, and the latest log time.

    The output schema matches the input, so previous results can be merged with new candidates.
    """
    return _select_best_per_key(contenders, "sweep_id")


def _select_best_per_key(contenders: DataFrame, key: str) -> DataFrame:
    sort_key = struct(-col("best_value"), "best_run_id", "best_step", "best_value")
    best_per_key = contenders.groupBy(key).agg(
        F.min(sort_key).alias("first"), F.max("last_logged_at").alias("last_logged_at")
    )
    return best_per_key.select(
        key,
        "first.best_value",
        "first.best_run_id",
        "first.best_step",
        "last_logged_at",
    )
