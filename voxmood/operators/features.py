"""Reshape the feature table into wide, vector, long and training-example formats.

*Examples* are rows of ``filename``, ``emotion`` and ``features``, with one row per filename and
only finite values. They are the input to sampling, scaling and training.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, isnan, posexplode, size

from voxmood.functions.times import timestamp_literal, utc_now
from voxmood.functions.vectors import (
    FEATURE_NAMES,
    all_finite,
    is_finite,
    columns_to_array,
    quoted,
    array_to_column_exprs,
)
from voxmood.operators.keyed import deduplicate, newest_per_key
from voxmood.sources.tables import create_small_dataframe

ROW_KEY = ("filename", "feature_ts")


def unpack_features(df: DataFrame, names: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """Expand the ``features`` vector into one float column per name, preserving column order."""
    exprs = []
    for column in df.columns:
        exprs += (
            array_to_column_exprs(column, names)
            if column == "features"
            else [quoted(column)]
        )
    return df.selectExpr(*exprs)


def pack_features(df: DataFrame, names: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """Replace the named columns with a single ``features`` vector."""
    feature_cols = set(names)
    other_cols = [quoted(column) for column in df.columns if column not in feature_cols]
    return df.select(*other_cols, columns_to_array(names).alias("features"))


def explode_features(
    df: DataFrame,
    keep: Sequence[str],
    index_col: str = "feature_index",
    value_col: str = "value",
) -> DataFrame:
    """Explode ``features`` into one row per element, retaining the columns in ``keep``."""
    return df.select(*keep, posexplode("features").alias(index_col, value_col))


def add_batch_timestamp(
    df: DataFrame, batch_time: datetime | None = None, timestamp_col: str = "feature_ts"
) -> DataFrame:
    """Add the same timestamp to every row, defaulting to the time of this call."""
    return df.withColumn(timestamp_col, timestamp_literal(batch_time or utc_now()))


def get_latest_features(
    df: DataFrame, names: Sequence[str] = FEATURE_NAMES
) -> DataFrame:
    """Return the latest row per filename from a feature history, with its features as a vector."""
    return newest_per_key(pack_features(df, names), ["filename"], ["feature_ts"])


def assemble_examples(
    df: DataFrame,
    names: Sequence[str] = FEATURE_NAMES,
    key: str = "filename",
    label_col: str = "emotion",
    newest_by: Sequence[str] = ("feature_ts",),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row per key as an example, if it has a label and only finite features.

    An invalid latest row does not fall back to an older one, whose label or features were
    deliberately superseded. Rows are validated before the shuffle, so the vectors are not shuffled
    when the caller does not use them.
    """
    candidates_df = df.select(
        col(key).alias("filename"),
        col(label_col).alias("emotion"),
        columns_to_array(names).alias("features"),
        *dict.fromkeys([*newest_by, *keep]),
    )
    is_valid = col("emotion").isNotNull() & all_finite(col("features"))
    latest_df = newest_per_key(
        candidates_df.withColumn("_usable", is_valid),
        ["filename"],
        newest_by or ["emotion", "features"],
    )
    return latest_df.where("_usable").select("filename", "emotion", "features", *keep)


def preview(df: DataFrame, count: int = 5, keys: Sequence[str] = ROW_KEY) -> DataFrame:
    """Return the first ``count`` rows in key order, deduplicated by key.

    Only the key columns are shuffled to pick the first keys, which are broadcast to fetch the rows.
    """
    first_keys_df = df.select(*keys).distinct().orderBy(*keys).limit(count)
    matched_df = df.join(broadcast(first_keys_df), list(keys), "left_semi")
    return deduplicate(matched_df, keys).orderBy(*keys).limit(count)


def count_invalid_features(
    df: DataFrame, names: Sequence[str] = FEATURE_NAMES
) -> DataFrame:
    """Add per-row counts of null features and of NaN or infinite features."""
    return df.withColumns(
        {
            "null_features": size(
                F.filter(columns_to_array(names), lambda value: value.isNull())
            ),
            "non_finite_features": size(
                F.filter(columns_to_array(names), lambda value: ~is_finite(value))
            ),
        }
    )


def compute_completeness_report(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Count the finite, null, NaN and infinite values of each numeric feature."""
    value = col("value")
    conditions = {
        "finite_count": is_finite(value),
        "null_count": value.isNull(),
        "nan_count": isnan(value),
        "infinite_count": F.abs(value) == float("inf"),
    }
    counts_df = (
        explode_features(
            df.select(columns_to_array(names).alias("features")), [], "position"
        )
        .groupBy("position")
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
    )
    feature_names_df = create_small_dataframe(
        df.sparkSession,
        (
            {"feature_name": name, "position": position}
            for position, name in enumerate(names)
        ),
        "feature_name string, position int",
    )
    report_df = feature_names_df.join(counts_df, "position", "left").fillna(0)
    return report_df.select("feature_name", "position", *conditions)
