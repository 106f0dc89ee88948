"""Replay early-termination policies against the logged trials of each sweep.

Each policy takes the output of ``get_trial_metrics``: one row per ``sweep_id``, ``run_id`` and
``step``, with the metric value in ``reading``. It returns one row per trial it would have stopped.
"""

from dataclasses import dataclass
from functools import reduce
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    floor,
    lit,
    percentile_approx,
    struct,
    when,
)

from voxmood.functions.numbers import integer_divide
from voxmood.operators.keyed import salted_lookup_join
from voxmood.operators.ordered import exact_median, rank_by_value, add_running_totals
from voxmood.operators.runs import deduplicate_metrics, get_sweep_trials
from voxmood.sources.scratch import materialize

ROWS_PER_TASK = 250_000

# A metric must miss its threshold by more than the floating-point error of a mean.
_TOLERANCE = 1e-9
_STEP_KEY = ["sweep_id", "step"]
_STEPS_PER_BLOCK = 1 << 14


@dataclass(frozen=True)
class EvaluationSchedule:
    """Trials are compared at steps that are multiples of ``interval`` and at least ``delay``."""

    interval: int = 1
    delay: int = 5
    goal: Literal["maximize", "minimize"] = "maximize"

    def __post_init__(self):
        if self.interval < 1 or self.goal not in ("maximize", "minimize"):
            raise ValueError(
                "the interval must be positive and the goal maximize or minimize"
            )

    def is_due(self, step: Column | int) -> Column | bool:
        return (step >= self.delay) & (step % self.interval == 0)

    def merit(self, value: Column) -> Column:
        """Return the metric value, negated when minimizing so that higher is always better."""
        return value if self.goal == "maximize" else -value

    def falls_short(self, value: Column, threshold: Column) -> Column:
        return self.merit(threshold) - self.merit(value) > _TOLERANCE


def get_trial_metrics(
    runs: DataFrame,
    metrics: DataFrame,
    metric_name: str,
    exclude_finished: bool = False,
) -> DataFrame:
    """Return each trial's last logged finite value of a metric per step, materialized for reuse.

    With ``exclude_finished``, policies neither stop finished trials nor compare others to them.
    """
    if exclude_finished:
        runs = runs.where(col("status") != "FINISHED")
    deduplicated = deduplicate_metrics(metrics, metric_name, keys=["run_id", "step"])
    run_metrics = deduplicated.withColumnRenamed("metric_value", "reading")
    return materialize(run_metrics.join(get_sweep_trials(runs), "run_id"))


def flag_stopped_trials(runs: DataFrame, stops: DataFrame) -> DataFrame:
    """Left join all trials to a policy's results, leaving nulls for trials it did not stop."""
    return get_sweep_trials(runs).join(stops, "run_id", "left")


def _running_totals_at_evaluations(
    metrics: DataFrame, evaluation: EvaluationSchedule, **aggregates
) -> DataFrame:
    """Add running totals over each trial's steps, then filter to the evaluation steps."""
    block = floor(col("step") / _STEPS_PER_BLOCK)
    running_totals = add_running_totals(
        metrics, ["run_id"], "step", block, **aggregates
    )
    return running_totals.where(evaluation.is_due(col("step")))


def bandit_stops(
    metrics: DataFrame,
    slack_factor: float,
    slack_amount: float,
    evaluation: EvaluationSchedule = EvaluationSchedule(),
) -> DataFrame:
    """Find the first step where a trial's running best trails the leader's by more than the slack.

    ``factor_stop_step`` applies the relative slack and ``amount_stop_step`` the absolute slack.
    """
    running_best = _running_totals_at_evaluations(
        metrics, evaluation, maxima={"best": evaluation.merit(col("reading"))}
    )
    running_best = materialize(running_best.drop("reading"))
    leaders = running_best.groupBy(*_STEP_KEY).agg(F.max("best").alias("leader"))
    best = col("best")
    leader = col("leader")
    factor = 1 + slack_factor
    gaps = {
        "factor_stop_step": (
            leader - best * factor
            if evaluation.goal == "maximize"
            else leader * factor - best
        ),
        "amount_stop_step": leader - (best + slack_amount),
    }
    stop_steps = (
        F.min(when(gap > _TOLERANCE, col("step"))).alias(name)
        for name, gap in gaps.items()
    )
    joined = salted_lookup_join(running_best, leaders, _STEP_KEY, spread_by=["run_id"])
    return joined.groupBy("run_id").agg(*stop_steps).dropna("all", subset=list(gaps))


def _running_means(metrics: DataFrame, evaluation: EvaluationSchedule) -> DataFrame:
    totals = _running_totals_at_evaluations(
        metrics, evaluation, sums={"total": col("reading"), "count": lit(1)}
    )
    return totals.select(*metrics.columns, (col("total") / col("count")).alias("mean"))


def median_stops(
    metrics: DataFrame, evaluation: EvaluationSchedule = EvaluationSchedule()
) -> DataFrame:
    """Find the first step where a trial's metric is worse than its sweep's median running mean."""
    medians = exact_median(
        _running_means(metrics, evaluation), _STEP_KEY, "mean", "run_id"
    )
    eval_metrics = metrics.where(evaluation.is_due(col("step")))
    joined = salted_lookup_join(
        eval_metrics, materialize(medians), _STEP_KEY, ["run_id"], size="group_size"
    )
    stop = struct(
        col("step").alias("stop_step"), "reading", col("median").alias("threshold")
    )
    underperforming = joined.where(
        evaluation.falls_short(col("reading"), col("median"))
    )
    return (
        underperforming.groupBy("run_id")
        .agg(F.min(stop).alias("stop"))
        .select("run_id", "stop.*")
    )


def approximate_median_thresholds(
    metrics: DataFrame,
    evaluation: EvaluationSchedule = EvaluationSchedule(),
    relative_error: float = 0.001,
) -> DataFrame:
    """Estimate the median ``threshold`` per sweep and step. Mergeable sketches avoid a sort."""
    threshold = percentile_approx("mean", 0.5, int(1 / relative_error))
    means_by_step = _running_means(metrics, evaluation).groupBy(*_STEP_KEY)
    return means_by_step.agg(
        count("*").alias("trial_count"), threshold.alias("threshold")
    )


def truncation_stops(
    metrics: DataFrame,
    percent: int = 20,
    evaluation: EvaluationSchedule = EvaluationSchedule(),
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Replay each sweep, stopping the worst ``percent`` of its remaining trials at each evaluation.

    Returns each stopped trial's ``stop_step`` and the ``contender_count`` at that step. On ties,
    the higher ``run_id`` is stopped first. Each step depends on the previous one. A sweep with at
    most ``rows_per_task`` metric rows is replayed in a single task. Larger sweeps are processed one
    step at a time with distributed ranking until the remaining rows fit in one task.
    """
    if not 1 <= percent <= 99:
        raise ValueError("percent must lie between 1 and 99")
    remaining = metrics.where(evaluation.is_due(col("step"))).select(
        *_STEP_KEY, "run_id", evaluation.merit(col("reading")).alias("merit")
    )
    stops = []
    while not (
        large_sweeps := _find_large_sweeps(remaining, percent, rows_per_task)
    ).isEmpty():
        large_sweeps = materialize(large_sweeps)
        stops.append(
            _replay_sweeps(
                remaining.join(large_sweeps, "sweep_id", "left_anti"), percent
            )
        )
        pending = remaining.join(large_sweeps, "sweep_id")
        stopped = _select_worst_trials(
            pending.where(col("step") == col("next_step")), percent
        )
        stops.append(stopped)
        later_steps = pending.where(col("step") > col("next_step")).drop("next_step")
        remaining = materialize(later_steps.join(stopped, "run_id", "left_anti"))
    return reduce(DataFrame.unionByName, stops, _replay_sweeps(remaining, percent))


def _find_large_sweeps(
    metrics: DataFrame, percent: int, rows_per_task: int
) -> DataFrame:
    """Find sweeps too large for one task, with the ``next_step`` that can stop a trial, if any."""
    eligible_step = when(col("count") * percent >= 100, col("step"))
    step_counts = metrics.groupBy(*_STEP_KEY).count()
    sweeps = step_counts.groupBy("sweep_id").agg(
        F.sum("count").alias("size"), F.min(eligible_step).alias("next_step")
    )
    return sweeps.where(col("size") > rows_per_task).drop("size")


def _select_worst_trials(active_trials: DataFrame, percent: int) -> DataFrame:
    ranked = rank_by_value(active_trials, ["sweep_id"], [asc("merit"), desc("run_id")])
    return ranked.where(
        col("rank") < integer_divide(col("group_size") * percent, 100)
    ).select(
        "run_id",
        col("step").alias("stop_step"),
        col("group_size").alias("contender_count"),
    )


def _replay_sweeps(metrics: DataFrame, percent: int) -> DataFrame:
    def replay_sweep(sweep: pa.Table) -> pa.Table:
        runs, steps, scores = (
            sweep[name].to_numpy() for name in ("run_id", "step", "merit")
        )
        run_ids, trial_indices = np.unique(runs, return_inverse=True)
        worst_first = np.lexsort((-trial_indices, scores, steps))
        steps, offsets = np.unique(steps[worst_first], return_index=True)
        stop_steps = np.zeros(len(run_ids), np.int32)
        counts = np.zeros(len(run_ids), np.int64)
        for step, step_trials in zip(
            steps, np.split(trial_indices[worst_first], offsets[1:])
        ):
            active_trials = step_trials[counts[step_trials] == 0]
            stopped = active_trials[: len(active_trials) * percent // 100]
            stop_steps[stopped], counts[stopped] = step, len(active_trials)
        columns = {
            "run_id": run_ids,
            "stop_step": stop_steps,
            "contender_count": counts,
        }
        return pa.table({name: values[counts > 0] for name, values in columns.items()})

    schema = "run_id bigint, stop_step int, contender_count bigint"
    return metrics.groupBy("sweep_id").applyInArrow(replay_sweep, schema)
