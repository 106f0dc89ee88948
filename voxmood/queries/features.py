"""Queries that inspect, reshape and scale the feature table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from voxmood.functions.vectors import FEATURE_COUNT
from voxmood.operators import features, scaling
from voxmood.operators.features import ROW_KEY
from voxmood.operators.quantiles import feature_quantiles
from voxmood.operators.sampling import select_split, train_test_split
from voxmood.plans.feature_table import export_snapshot
from voxmood.queries.inputs import (
    LATEST_FEATURES_SQL,
    EXAMPLES_SQL,
    PREVIEW_FEATURES,
    examples,
)
from voxmood.sources.scratch import materialize, new_scratch_path
from voxmood.sources.tables import read_table, save_and_reload_table

SNAPSHOT_TIME = datetime(2025, 7, 1)

_FEATURE_VALUES_SQL = f"""
    SELECT filename, generate_subscripts(features, 1)::INT - 1 AS feature_index,
           unnest(features)::DOUBLE AS value
    FROM ({EXAMPLES_SQL})
"""

FIRST_ROWS_SQL = """
    SELECT DISTINCT filename, feature_ts, emotion, feature0, feature12, feature140
    FROM clip_features ORDER BY filename, feature_ts LIMIT 5
"""


def preview_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five distinct feature rows, ordered by filename and timestamp."""
    features_df = read_table(spark, data_dir, "clip_features")
    return features.preview(features_df.select(*ROW_KEY, "emotion", *PREVIEW_FEATURES))


TIMESTAMPED_FEATURES_SQL = f"""
    SELECT filename, generate_subscripts(features, 1)::INT - 1 AS feature_index,
           unnest(features) AS value, TIMESTAMP '{SNAPSHOT_TIME}' AS stamped_at
    FROM ({LATEST_FEATURES_SQL})
"""


def export_stamped_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export an unlabelled, timestamped snapshot of the latest features and return its values."""
    history = read_table(spark, data_dir, "clip_features")
    snapshot = export_snapshot(
        history, new_scratch_path(spark, "snapshot"), SNAPSHOT_TIME
    )
    vectors_df = features.pack_features(snapshot, list(map(str, range(FEATURE_COUNT))))
    return features.explode_features(vectors_df, ["filename", "timestamp"]).select(
        "filename", "feature_index", "value", col("timestamp").alias("stamped_at")
    )


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's min, max and approximate quantiles per emotion to identify outliers."""
    return feature_quantiles(examples(spark, data_dir))


SCALER_STATISTICS_SQL = f"""
    SELECT feature_index, count(*) AS example_count, avg(value) AS mean, stddev_pop(value) AS std,
           min(value) AS min_value, max(value) AS max_value, min(value) = max(value) AS is_constant
    FROM ({_FEATURE_VALUES_SQL}) GROUP BY feature_index
"""


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both scalers and save their statistics so that ``build_scalers`` can rebuild them."""
    statistics = scaling.scaler_statistics(examples(spark, data_dir))
    return save_and_reload_table(
        statistics, new_scratch_path(spark, "scaler-statistics")
    )


STANDARD_SCALED_SQL = f"""
    SELECT filename, feature_index, if(is_constant, 0, (value - mean) / std) AS scaled
    FROM ({_FEATURE_VALUES_SQL}) JOIN ({SCALER_STATISTICS_SQL}) USING (feature_index)
"""


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the examples' features to zero mean and unit variance."""
    return scaling.standard_scale(materialize(examples(spark, data_dir)))


MINMAX_SCALED_SQL = f"""
    SELECT filename, feature_index,
           if(is_constant, 0, (value - min_value) / (max_value - min_value)) AS scaled
    FROM ({_FEATURE_VALUES_SQL}) JOIN ({SCALER_STATISTICS_SQL}) USING (feature_index)
"""


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the examples' features to the range [0, 1]."""
    return scaling.minmax_scale(materialize(examples(spark, data_dir)))


def scale_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply both scalers to the same train/test split, fitting on the training rows only."""
    split_df = train_test_split(materialize(examples(spark, data_dir)))
    scaled_df = scaling.apply_scalers(split_df, fit_on=select_split(split_df, "train"))
    return scaled_df.select("filename", "scaler", "emotion", "split", "scaled")
