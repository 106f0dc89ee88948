"""Queries that evaluate logged runs from their predictions and metrics.

All predictions with non-null true and predicted labels are counted, including duplicates.
Labels are compared by exact match.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring

from voxmood.functions.clip_names import EMOTIONS
from voxmood.operators import metrics
from voxmood.operators.corpus import join_speakers
from voxmood.operators.runs import deduplicate_metrics
from voxmood.sources.scratch import new_scratch_path
from voxmood.sources.tables import read_table, stream_table
from voxmood.streaming.monitoring import track_confusion_counts

_RUN_KEY = ("run_id", "scaler")
_LABELS = tuple(EMOTIONS.values())

_VALID_PREDICTIONS_SQL = (
    "SELECT * FROM run_predictions WHERE emotion IS NOT NULL AND predicted IS NOT NULL"
)

_CONFUSION_MATRIX_TEMPLATE = """
    WITH counted AS ({rows}), labels AS (
        SELECT DISTINCT {group}, unnest([emotion, predicted]) AS label FROM counted
    )
    SELECT {group}, emotion, predicted, count(counted.filename) AS row_count
    FROM (SELECT {group}, label AS emotion FROM labels)
    JOIN (SELECT {group}, label AS predicted FROM labels) USING ({group})
    LEFT JOIN counted USING ({group}, emotion, predicted)
    GROUP BY ALL
"""

DEDUPLICATED_METRICS_SQL = """
    SELECT * FROM run_metrics WHERE isfinite(metric_value)
    QUALIFY row_number() OVER (
        PARTITION BY run_id, metric, step, train_size ORDER BY logged_at DESC, metric_value DESC
    ) = 1
"""


def _confusion_counts_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(
        read_table(spark, data_dir, "run_predictions"), _RUN_KEY
    )


def _with_experiment(cells: DataFrame, data_dir: str) -> DataFrame:
    runs = read_table(cells.sparkSession, data_dir, "tracked_runs")
    return cells.join(runs.select("run_id", "experiment"), "run_id")


RUN_ACCURACY_SQL = f"""
    SELECT run_id, scaler, count(*) AS row_count,
           count(*) FILTER (emotion = predicted) AS correct_count,
           correct_count / row_count AS accuracy,
           printf('%.2f%%', round_even(10000 * correct_count / row_count, 0) / 100) AS accuracy_text
    FROM ({_VALID_PREDICTIONS_SQL}) GROUP BY run_id, scaler
"""


def run_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy per run and scaler, as a fraction and a formatted percentage."""
    return metrics.accuracy(_confusion_counts_per_run(spark, data_dir), _RUN_KEY)


PER_CLASS_SCORES_SQL = f"""
    SELECT run_id, scaler, label,
           count(*) FILTER (emotion = label) AS true_count,
           count(*) FILTER (predicted = label) AS predicted_count,
           count(*) FILTER (emotion = predicted) AS correct_count,
           correct_count / greatest(predicted_count, 1) AS precision,
           correct_count / greatest(true_count, 1) AS recall,
           2 * correct_count / (true_count + predicted_count) AS f1
    FROM (SELECT *, unnest(list_distinct([emotion, predicted])) AS label FROM ({_VALID_PREDICTIONS_SQL}))
    GROUP BY run_id, scaler, label
"""


def per_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class precision, recall and F1 for each run."""
    return metrics.per_class_scores(
        _confusion_counts_per_run(spark, data_dir), _RUN_KEY
    )


MACRO_SCORES_SQL = f"""
    SELECT run_id, scaler, count(*)::INT AS label_count, avg(precision) AS macro_precision,
           avg(recall) AS macro_recall, avg(f1) AS macro_f1
    FROM ({PER_CLASS_SCORES_SQL}) GROUP BY ALL
"""


def macro_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return macro-averaged precision, recall and F1 for each run."""
    return metrics.macro_scores(
        _confusion_counts_per_run(spark, data_dir), _RUN_KEY
    ).drop("row_count", "accuracy")


CONFUSION_MATRIX_SQL = _CONFUSION_MATRIX_TEMPLATE.format(
    rows=_VALID_PREDICTIONS_SQL, group="run_id, scaler"
)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's full confusion matrix, with one row per cell."""
    return metrics.confusion_matrix(
        _confusion_counts_per_run(spark, data_dir), _RUN_KEY
    )


_TRACKED_PREDICTIONS_SQL = f"""
    SELECT counted.*, experiment FROM ({_VALID_PREDICTIONS_SQL}) counted JOIN tracked_runs USING (run_id)
"""

CONFUSION_NORMALIZED_SQL = f"""
    SELECT experiment, scaler, emotion, predicted,
           row_count / greatest(sum(row_count) OVER (PARTITION BY experiment, scaler, emotion), 1)
               AS share
    FROM ({_CONFUSION_MATRIX_TEMPLATE.format(rows=_TRACKED_PREDICTIONS_SQL, group="experiment, scaler")})
"""


def confusion_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix per experiment and scaler, normalised by true label."""
    group_cols = ["experiment", "scaler"]
    pooled_counts = metrics.pool_cells(
        _with_experiment(_confusion_counts_per_run(spark, data_dir), data_dir),
        group_cols,
    )
    return metrics.confusion_normalized(pooled_counts, group_cols)


CONFUSION_TABLE_SQL = f"""
    SELECT experiment, emotion,
           {", ".join(f"count(*) FILTER (predicted = '{label}') AS {label}" for label in _LABELS)},
           count(*) FILTER (predicted NOT IN {_LABELS}) AS other
    FROM ({_TRACKED_PREDICTIONS_SQL}) GROUP BY experiment, emotion
"""


def confusion_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's confusion matrix, pivoted on predicted emotion for display."""
    cells = _with_experiment(_confusion_counts_per_run(spark, data_dir), data_dir)
    return metrics.confusion_table(cells, _LABELS, ["experiment"])


CONFUSION_COUNTS_SQL = f"""
    SELECT run_id, scaler, emotion, predicted, count(*) AS row_count
    FROM ({_VALID_PREDICTIONS_SQL}) GROUP BY ALL
"""


def confusion_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the prediction stream into confusion counts for each run."""
    predictions = stream_table(spark, data_dir, "run_predictions")
    return track_confusion_counts(
        predictions, new_scratch_path(spark, "confusion")
    ).result()


SPEAKER_ACCURACY_SQL = f"""
    SELECT experiment, tracked.filename[1:2] AS speaker_id, gender, age, count(*) AS row_count,
           avg((emotion = predicted)::INT) AS accuracy
    FROM ({_TRACKED_PREDICTIONS_SQL}) tracked
    LEFT JOIN speakers ON speakers.speaker_id = tracked.filename[1:2]
    GROUP BY ALL
"""


def accuracy_by_speaker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy per experiment and speaker to show whose speech is misclassified."""
    predictions = read_table(spark, data_dir, "run_predictions")
    speaker_predictions = predictions.withColumn(
        "speaker_id", substring("filename", 1, 2)
    )
    cells = _with_experiment(
        metrics.confusion_counts(speaker_predictions, ["run_id", "speaker_id"]),
        data_dir,
    )
    scores = metrics.accuracy(cells, ["experiment", "speaker_id"])
    enriched_scores = join_speakers(
        scores, read_table(spark, data_dir, "speakers"), on_unknown="null"
    )
    return enriched_scores.select(
        "experiment", "speaker_id", "gender", "age", "row_count", "accuracy"
    )


FOLD_SUMMARY_SQL = f"""
    SELECT run_id, count(*)::INT AS fold_count, avg(metric_value) AS kfold_mean,
           stddev_pop(metric_value) AS kfold_std
    FROM ({DEDUPLICATED_METRICS_SQL}) WHERE metric = 'kfold_score' AND train_size IS NULL
    GROUP BY run_id
"""


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and standard deviation of each run's logged k-fold scores."""
    run_metrics = read_table(spark, data_dir, "run_metrics").where(
        col("train_size").isNull()
    )
    return metrics.fold_summary(
        deduplicate_metrics(run_metrics, "kfold_score"), "metric_value", ["run_id"]
    )


CURVE_BANDS_SQL = f"""
    SELECT run_id, train_size, metric, count(*)::INT AS fold_count, avg(metric_value) AS mean,
           avg(metric_value) - stddev_pop(metric_value) AS band_low,
           avg(metric_value) + stddev_pop(metric_value) AS band_high
    FROM ({DEDUPLICATED_METRICS_SQL})
    WHERE metric IN ('fit_time', 'train_score', 'test_score') AND train_size IS NOT NULL
    GROUP BY ALL
"""


def curve_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return means and standard deviation bands for each run's learning and scalability curves."""
    run_metrics = read_table(spark, data_dir, "run_metrics").where(
        col("train_size").isNotNull()
    )
    points = deduplicate_metrics(run_metrics, "fit_time", "train_score", "test_score")
    return metrics.curve_bands(points, ["run_id"])
