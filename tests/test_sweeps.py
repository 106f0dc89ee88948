import math
import random
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests import by_hand
from tests.support import assert_same_rows, create_df, sorted_tuples
from voxmood.operators import stopping
from voxmood.operators.stopping import EvaluationSchedule
from voxmood.queries import sweeps as queries

METRIC_SCHEMA = "sweep_id bigint, run_id bigint, step int, reading double"


def test_sobol_trials(spark, data_dir):
    trials = queries.sobol_trials(spark, data_dir).toPandas()
    assert set(trials.sweep_id) == set(
        queries.sample_trials(spark, data_dir).toPandas().sweep_id
    )
    for _, sweep in trials.groupby("sweep_id"):
        assert sorted(((sweep.momentum - 0.8) / 0.19 * 16).astype(int)) == list(
            range(16)
        )


def test_truncation_stopping(spark, any_dir):
    expected = []
    for sweep, trials in by_hand.sweep_metric_values(any_dir, "loss").items():
        stopped = by_hand.apply_truncation_policy(trials)
        expected += [(run, sweep, *stopped.get(run, (None, None))) for run in trials]
    assert_same_rows(queries.truncation_stopping(spark, any_dir).collect(), expected)


def test_truncation_matches_reference_for_sweeps_exceeding_task_row_limit(
    spark, as_if_large
):
    rng = random.Random(1)
    sweep_specs = {
        1: (range(60), 14),
        2: (range(100, 108), 14),
        3: (range(200, 203), 150),
    }
    sweeps = {
        sweep: {
            run: {
                s: rng.randrange(8) / 8 for s in range(steps + 1) if rng.random() < 0.9
            }
            for run in runs
        }
        for sweep, (runs, steps) in sweep_specs.items()
    }
    rows = [
        (sweep, run, *point)
        for sweep, trials in sweeps.items()
        for run in trials
        for point in trials[run].items()
    ]
    stops = stopping.truncation_stops(
        create_df(spark, METRIC_SCHEMA, *rows),
        20,
        EvaluationSchedule(2, 5, "minimize"),
        rows_per_task=130,
    )
    expected = [by_hand.apply_truncation_policy(trials) for trials in sweeps.values()]
    assert sorted_tuples(stops) == sorted(
        (run, *stop) for stopped in expected for run, stop in stopped.items()
    )


def test_median_thresholds_approx(spark, any_dir):
    means = {}
    for sweep, trials in by_hand.sweep_metric_values(any_dir, "precision").items():
        for curve in trials.values():
            for step in (step for step in curve if step >= 5):
                mean = fmean(
                    value for logged_step, value in curve.items() if logged_step <= step
                )
                means.setdefault((sweep, step), []).append(mean)
    rows = queries.median_thresholds_approx(spark, any_dir).collect()
    assert len(rows) == len(means)
    for sweep, step, count, threshold in rows:
        diffs = np.array(means[sweep, step]) - threshold
        assert count == len(diffs) and abs(diffs).min() < 1e-9
        assert max((diffs < -1e-9).sum(), (diffs > 1e-9).sum()) <= 0.51 * count + 1


def test_stopping_policies_support_minimize_goal(spark):
    losses = create_df(
        spark, METRIC_SCHEMA, (1, 1, 1, 1.0), (1, 2, 1, 1.2), (1, 3, 1, 2.0)
    )
    schedule = EvaluationSchedule(delay=1, goal="minimize")
    assert sorted_tuples(stopping.median_stops(losses, schedule)) == [(3, 1, 2.0, 1.2)]
    stops = stopping.bandit_stops(losses, 0.25, 0.125, schedule)
    assert sorted_tuples(stops) == [(2, None, 1), (3, 1, 1)]


def test_unbounded_distribution_rejects_quantile_lookup(spark):
    with pytest.raises(TypeError, match="no bounds"):
        queries.TRIAL_SPACE["patience"].at(lit(0.5))


def test_trial_metrics_can_exclude_finished_trials(spark):
    runs = create_df(
        spark, "tracked_runs", (1, "", 7, "", "FINISHED"), (2, "", 7, "", "RUNNING")
    )
    metrics = create_df(
        spark, "run_metrics", (1, "loss", 5, None, 0.1), (2, "loss", 5, None, 0.2)
    )
    trial_metrics = stopping.get_trial_metrics(
        runs, metrics, "loss", exclude_finished=True
    )
    assert sorted_tuples(trial_metrics, "run_id", "reading") == [(2, 0.2)]
