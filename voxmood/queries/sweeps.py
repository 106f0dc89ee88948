"""Queries over logged runs and hyperparameter sweeps."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from voxmood.operators import runs, search_space, stopping
from voxmood.operators.search_space import (
    Choice,
    LogNormal,
    LogUniform,
    Normal,
    Quantized,
    Uniform,
)
from voxmood.queries.evaluation import DEDUPLICATED_METRICS_SQL
from voxmood.queries.inputs import create_empty_workspace
from voxmood.sources.scratch import new_scratch_path
from voxmood.sources.tables import read_table, stream_table
from voxmood.streaming.monitoring import track_sweep_leaders

TRIAL_SPACE = {
    "activation": Choice(("relu", "tanh", "logistic")),
    "momentum": Uniform(0.8, 0.99),
    "learning_rate": LogUniform(0.001, 1),
    "patience": Quantized(Normal(10, 3)),
    "alpha": LogNormal(-7, 1),
    "hidden_units": Quantized(Uniform(20, 360), step=20),
}

_TRIALS_SQL = "SELECT run_id, sweep_id FROM tracked_runs WHERE sweep_id IS NOT NULL"

_PARAMS_SQL = """
    SELECT run_id, param.name, param.value
    FROM (SELECT run_id, unnest(params) AS param, generate_subscripts(params, 1) AS place
          FROM tracked_runs)
    WHERE param.name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, param.name ORDER BY place DESC) = 1
"""

_RUNNING_PRECISION_SQL = f"""
    SELECT sweep_id, run_id, step, metric_value AS reading,
           max(metric_value) OVER so_far AS best, avg(metric_value) OVER so_far AS mean
    FROM (
        SELECT * FROM run_metrics WHERE metric = 'precision' AND isfinite(metric_value)
        QUALIFY row_number() OVER (
            PARTITION BY run_id, step ORDER BY logged_at DESC, metric_value DESC
        ) = 1
    ) JOIN ({_TRIALS_SQL}) USING (run_id)
    WINDOW so_far AS (PARTITION BY run_id ORDER BY step)
    QUALIFY step >= 5
"""


def _read_runs_and_metrics(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "tracked_runs"), read_table(
        spark, data_dir, "run_metrics"
    )


RUN_RECORDS_SQL = f"""
    SELECT run_id, entry_type, name, experiment, text_value, number_value
    FROM (
        SELECT run_id, 'param' AS entry_type, name, value AS text_value FROM ({_PARAMS_SQL})
        UNION ALL BY NAME
        SELECT run_id, 'metric' AS entry_type, metric AS name,
               arg_max(metric_value, step) AS number_value
        FROM ({DEDUPLICATED_METRICS_SQL}) WHERE train_size IS NULL GROUP BY ALL
    ) JOIN tracked_runs USING (run_id)
"""


def log_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load runs into a new tracking store twice to exercise idempotency, and return its records."""
    tracking = create_empty_workspace(spark).tracking
    for _ in range(2):
        tracking.load(*_read_runs_and_metrics(spark, data_dir))
    return tracking.records()


BEST_TRIALS_SQL = f"""
    SELECT sweep_id, count(*) OVER (PARTITION BY sweep_id) AS trials_tested, run_id AS best_run_id,
           best_score, mean_fit_time, value AS activation
    FROM (
        SELECT run_id, avg(metric_value) FILTER (metric = 'cv_score') AS best_score,
               avg(metric_value) FILTER (metric = 'fit_time') AS mean_fit_time
        FROM ({DEDUPLICATED_METRICS_SQL}) WHERE train_size IS NULL AND step BETWEEN 0 AND 4
        GROUP BY run_id HAVING count(*) FILTER (metric = 'cv_score') = 5
    )
    JOIN ({_TRIALS_SQL}) USING (run_id)
    LEFT JOIN (SELECT * FROM ({_PARAMS_SQL}) WHERE name = 'activation') USING (run_id)
    QUALIFY row_number() OVER (PARTITION BY sweep_id ORDER BY round(best_score, 9) DESC, run_id) = 1
"""


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sweep's best trial by mean five-fold cross-validation score."""
    return runs.select_best_trials(*_read_runs_and_metrics(spark, data_dir))


PENDING_CANDIDATES_SQL = f"""
    WITH candidates AS (
        SELECT DISTINCT sweep_id, unnest(range(216))::INT AS candidate
        FROM tracked_runs WHERE sweep_kind = 'grid' AND sweep_id IS NOT NULL
    ), completed AS (
        SELECT sweep_id,
               max(value) FILTER (name = 'activation') AS activation,
               try_cast(max(value) FILTER (name = 'alpha') AS DOUBLE) AS alpha,
               try_cast(max(value) FILTER (name = 'epsilon') AS DOUBLE) AS epsilon,
               try_cast(max(value) FILTER (name = 'hidden_layer_sizes') AS DOUBLE)
                   AS hidden_layer_sizes,
               max(value) FILTER (name = 'learning_rate') AS learning_rate,
               max(value) FILTER (name = 'solver') AS solver
        FROM tracked_runs JOIN ({_PARAMS_SQL}) USING (run_id)
        WHERE sweep_kind = 'grid' AND status = 'FINISHED' GROUP BY sweep_id, run_id
    )
    SELECT * FROM (
        SELECT sweep_id, candidate,
               ['tanh', 'relu', 'logistic'][candidate // 72 + 1] AS activation,
               [1e-3, 1e-2][candidate // 36 % 2 + 1] AS alpha,
               [1e-8, 1e-6, 1e-4][candidate // 12 % 3 + 1] AS epsilon,
               [7, 180, 360][candidate // 4 % 3 + 1] AS hidden_layer_sizes,
               ['adaptive', 'constant'][candidate // 2 % 2 + 1] AS learning_rate,
               ['adam', 'sgd'][candidate % 2 + 1] AS solver
        FROM candidates
    ) ANTI JOIN completed
        USING (sweep_id, activation, alpha, epsilon, hidden_layer_sizes, learning_rate, solver)
"""


def pending_grid_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidates that each grid sweep still needs to run after an interruption."""
    return search_space.pending_grid_trials(read_table(spark, data_dir, "tracked_runs"))


def _read_random_sweep_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    trials_df = read_table(spark, data_dir, "tracked_runs").where(
        col("sweep_kind") == "random"
    )
    return runs.get_sweep_trials(trials_df).select("sweep_id").distinct()


def sample_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the next 12 trials for each random sweep."""
    return search_space.sample_trials(
        _read_random_sweep_ids(spark, data_dir), TRIAL_SPACE, count=12
    )


def sobol_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate 16 Sobol trials per random sweep to cover the bounded parameters evenly."""
    bounded_params = ("activation", "momentum", "learning_rate", "hidden_units")
    space = {name: TRIAL_SPACE[name] for name in bounded_params}
    return search_space.sobol_trials(
        _read_random_sweep_ids(spark, data_dir), space, count=16
    )


BANDIT_STOPS_SQL = f"""
    SELECT run_id, sweep_id,
           min(step) FILTER (leader - best * 1.25 > 1e-9) AS factor_stop_step,
           min(step) FILTER (leader - (best + 0.125) > 1e-9) AS amount_stop_step
    FROM ({_TRIALS_SQL}) LEFT JOIN (
        SELECT *, max(best) OVER (PARTITION BY sweep_id, step) AS leader
        FROM ({_RUNNING_PRECISION_SQL})
    ) USING (run_id, sweep_id)
    GROUP BY ALL
"""


def bandit_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trial's bandit policy stop steps for slack factor 0.25 and slack amount 0.125."""
    runs_df, metrics_df = _read_runs_and_metrics(spark, data_dir)
    precision_df = stopping.get_trial_metrics(runs_df, metrics_df, "precision")
    stops_df = stopping.bandit_stops(
        precision_df, slack_factor=0.25, slack_amount=0.125
    )
    return stopping.flag_stopped_trials(runs_df, stops_df)


MEDIAN_STOPS_SQL = f"""
    SELECT run_id, sweep_id, min(step) AS stop_step, arg_min(reading, step) AS reading,
           arg_min(threshold, step) AS threshold
    FROM ({_TRIALS_SQL}) LEFT JOIN (
        SELECT *, median(mean) OVER (PARTITION BY sweep_id, step) AS threshold
        FROM ({_RUNNING_PRECISION_SQL}) QUALIFY threshold - reading > 1e-9
    ) USING (run_id, sweep_id)
    GROUP BY ALL
"""


def median_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trial's median policy stop step, with that step's metric value and threshold."""
    runs_df, metrics_df = _read_runs_and_metrics(spark, data_dir)
    precision_df = stopping.get_trial_metrics(runs_df, metrics_df, "precision")
    return stopping.flag_stopped_trials(runs_df, stopping.median_stops(precision_df))


def truncation_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each sweep, stopping the 20% of trials with the highest loss every two steps."""
    runs_df, metrics_df = _read_runs_and_metrics(spark, data_dir)
    schedule = stopping.EvaluationSchedule(interval=2, delay=5, goal="minimize")
    loss_df = stopping.get_trial_metrics(runs_df, metrics_df, "loss")
    stops_df = stopping.truncation_stops(loss_df, percent=20, evaluation=schedule)
    return stopping.flag_stopped_trials(runs_df, stops_df)


def median_thresholds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the median stopping threshold per sweep and step, avoiding a sort."""
    precision_df = stopping.get_trial_metrics(
        *_read_runs_and_metrics(spark, data_dir), "precision"
    )
    return stopping.approximate_median_thresholds(precision_df)


SWEEP_LEADERS_SQL = f"""
    SELECT sweep_id, metric_value AS best_precision, run_id AS best_run_id, step AS best_step,
           max(logged_at) OVER (PARTITION BY sweep_id) AS last_logged_at
    FROM run_metrics JOIN ({_TRIALS_SQL}) USING (run_id)
    WHERE metric = 'precision' AND isfinite(metric_value)
    QUALIFY row_number() OVER (PARTITION BY sweep_id ORDER BY metric_value DESC, run_id, step) = 1
"""


def sweep_leaders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each sweep's best precision in the metrics stream and return the final leaders."""
    metrics_stream = stream_table(spark, data_dir, "run_metrics")
    read_runs = partial(read_table, spark, data_dir, "tracked_runs")
    leaders_df = track_sweep_leaders(
        metrics_stream, read_runs, new_scratch_path(spark, "leaders")
    ).result()
    return leaders_df.withColumnRenamed("best_value", "best_precision")
