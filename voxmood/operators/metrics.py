"""Classification metrics for any number of runs or models at once.

``confusion_counts`` aggregates predictions into confusion matrix *cells*: the ``by`` columns,
``emotion``, ``predicted`` and ``row_count``. It is the only step that scans every prediction,
and it uses partial aggregation, so skew between runs adds no cost.
All metrics are computed from the cells.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    stack,
    stddev_pop,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from voxmood.functions.numbers import format_percent, safe_ratio


def confusion_counts(
    predictions: DataFrame, by: Sequence[str] = (), predicted: str = "predicted"
) -> DataFrame:
    """Return sparse confusion counts per group, skipping rows where either label is null."""
    labelled = predictions.withColumn("predicted", col(predicted)).where(
        col("emotion").isNotNull() & col("predicted").isNotNull()
    )
    return labelled.groupBy(*by, "emotion", "predicted").agg(
        F.count("*").alias("row_count")
    )


def pool_cells(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Roll up confusion counts to the coarser grouping ``by``."""
    return cells.groupBy(*by, "emotion", "predicted").agg(
        F.sum("row_count").alias("row_count")
    )


def _correct_count():
    return when(col("emotion") == col("predicted"), col("row_count")).otherwise(0)


def accuracy(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy per group, as both a fraction and a formatted percentage."""
    totals = cells.groupBy(*by).agg(
        F.sum("row_count").alias("row_count"),
        F.sum(_correct_count()).alias("correct_count"),
    )
    correct = col("correct_count")
    total = col("row_count")
    return totals.where(total > 0).withColumns(
        {"accuracy": correct / total, "accuracy_text": format_percent(correct, total)}
    )


def per_class_scores(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall and F1 for every true or predicted label in each group."""
    count = col("row_count")
    zero = lit(0).cast("bigint")
    true_cols = col("emotion"), count, zero, _correct_count()
    predicted_cols = col("predicted"), zero, count, zero
    count_names = ("true_count", "predicted_count", "correct_count")
    label_counts = (
        cells.select(
            *by, stack(lit(2), *true_cols, *predicted_cols).alias("label", *count_names)
        )
        .groupBy(*by, "label")
        .agg(*(F.sum(name).alias(name) for name in count_names))
    )
    true_count, predicted_count, correct_count = map(col, count_names)
    return label_counts.withColumns(
        {
            "precision": safe_ratio(correct_count, predicted_count),
            "recall": safe_ratio(correct_count, true_count),
            "f1": safe_ratio(2 * correct_count, true_count + predicted_count),
        }
    )


def macro_scores(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy and macro-averaged precision, recall and F1 per group."""
    return (
        per_class_scores(cells, by)
        .groupBy(*by)
        .agg(
            F.sum("true_count").alias("row_count"),
            (F.sum("correct_count") / F.sum("true_count")).alias("accuracy"),
            F.count("*").cast("int").alias("label_count"),
            *(
                avg(score).alias(f"macro_{score}")
                for score in ("precision", "recall", "f1")
            ),
        )
    )


def _densify_confusion_counts(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Expand sparse counts to a square matrix per group, with each row's ``true_count``.

    Class labels have low cardinality. Zero-count cells are added last, after all shuffles.
    """
    true_cols = col("emotion"), struct("predicted", "row_count")
    predicted_cols = col("predicted"), lit(None)
    matrix_rows = (
        cells.select(
            *by, stack(lit(2), *true_cols, *predicted_cols).alias("emotion", "cell")
        )
        .groupBy(*by, "emotion")
        .agg(
            map_from_entries(collect_list("cell")).alias("counts"),
            F.sum("cell.row_count").alias("true_count"),
        )
        .withColumn("labels", collect_list("emotion").over(Window.partitionBy(*by)))
    )
    count = zeroifnull(try_element_at("counts", "predicted")).alias("row_count")
    dense_cells = matrix_rows.withColumn("predicted", explode("labels"))
    return dense_cells.select(*by, "emotion", "predicted", count, "true_count")


def confusion_matrix(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's confusion matrix over its observed labels, including zero counts."""
    return _densify_confusion_counts(cells, by).drop("true_count")


def confusion_normalized(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Normalise the confusion matrix by true label. ``share`` is 0 for labels with no support."""
    share = safe_ratio(col("row_count"), col("true_count")).alias("share")
    return _densify_confusion_counts(cells, by).select(
        *by, "emotion", "predicted", share
    )


def confusion_table(
    cells: DataFrame, labels: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Pivot confusion counts to one row per true emotion and one column per label or ``other``."""
    pivot_col = when(col("predicted").isin(*labels), col("predicted")).otherwise(
        "other"
    )
    grouped = cells.withColumn("predicted", pivot_col).groupBy(*by, "emotion")
    pivot_values = [*labels, "other"]
    return (
        grouped.pivot("predicted", pivot_values)
        .sum("row_count")
        .fillna(0, pivot_values)
    )


def _aggregate_fold_scores(
    scores: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    return scores.groupBy(*by).agg(
        F.count(value_col).cast("int").alias("fold_count"),
        avg(value_col).alias("mean"),
        stddev_pop(value_col).alias("std"),
    )


def fold_summary(
    scores: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the unweighted mean and population standard deviation of per-fold scores."""
    summary = _aggregate_fold_scores(scores, by, value_col)
    return summary.withColumnsRenamed({"mean": "kfold_mean", "std": "kfold_std"})


def curve_bands(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the fold mean +/- one standard deviation per ``train_size`` and ``metric``."""
    summary = _aggregate_fold_scores(
        points, [*by, "train_size", "metric"], "metric_value"
    )
    mean, std = col("mean"), col("std")
    return summary.withColumns({"band_low": mean - std, "band_high": mean + std}).drop(
        "std"
    )
