"""Standard and min-max scaling, both fitted in one pass over the examples.

MLlib's scalers are not used: they divide by the sample standard deviation and map a constant
feature to 0.5, whereas the models here expect the population standard deviation and 0.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    stddev_pop,
    struct,
    transform,
    when,
)

from voxmood.functions.vectors import array_literal
from voxmood.operators.features import explode_features

SCALER_NAMES = ("standard", "minmax")


@dataclass(frozen=True, repr=False)
class Scaler:
    """Maps feature ``i`` to ``(value - centre[i]) / spread[i]``, without clipping."""

    centre: tuple[float, ...]
    spread: tuple[float, ...]

    def in_single_precision(self) -> "Scaler":
        """Return a copy rounded to float32, the precision of the stored features."""
        return Scaler(
            *(tuple(np.float32(stat).tolist()) for stat in (self.centre, self.spread))
        )

    def scale_value(self, value: Column, index: Column) -> Column:
        return (value - array_literal(self.centre)[index]) / array_literal(self.spread)[
            index
        ]

    def scale_vector(self, vector: Column) -> Column:
        """Return the scaled vector, or null if the scaler was fitted on an empty dataset."""
        if not self.centre:
            return lit(None).cast("array<double>")
        return transform(vector, lambda value, index: self.scale_value(value, index))


def scaler_statistics(examples: DataFrame) -> DataFrame:
    """Compute the count, mean, population standard deviation, min and max of each feature."""
    value = col("value").cast("double")
    statistics = (
        explode_features(examples, [])
        .groupBy("feature_index")
        .agg(
            count("*").alias("example_count"),
            avg(value).alias("mean"),
            stddev_pop(value).alias("std"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )
    # Use exact values for constant features so floating-point error is not mistaken for variance.
    is_constant = col("min_value") == col("max_value")
    return statistics.withColumns(
        {
            "mean": when(is_constant, col("min_value")).otherwise(col("mean")),
            "std": when(is_constant, 0.0).otherwise(col("std")),
            "is_constant": is_constant,
        }
    )


def build_scalers(statistics: DataFrame) -> dict[str, Scaler]:
    """Build both scalers from new or stored statistics. Constant features get a spread of 1."""
    features = sorted(statistics.collect(), key=lambda feature: feature.feature_index)
    return {
        "standard": Scaler(
            tuple(feature.mean for feature in features),
            tuple(feature.std or 1.0 for feature in features),
        ),
        "minmax": Scaler(
            tuple(feature.min_value for feature in features),
            tuple(feature.max_value - feature.min_value or 1.0 for feature in features),
        ),
    }


def fit_scalers(examples: DataFrame) -> dict[str, Scaler]:
    return build_scalers(scaler_statistics(examples))


def _scale_values(
    examples: DataFrame, scaler_name: str, fit_on: DataFrame | None
) -> DataFrame:
    scaler = fit_scalers(examples if fit_on is None else fit_on)[scaler_name]
    scaled = scaler.scale_value(col("value"), col("feature_index"))
    feature_values = explode_features(examples, ["filename"])
    return feature_values.select("filename", "feature_index", scaled.alias("scaled"))


def standard_scale(examples: DataFrame, fit_on: DataFrame | None = None) -> DataFrame:
    """Return one row per example and feature, scaled to mean 0 and variance 1 over ``fit_on``."""
    return _scale_values(examples, "standard", fit_on)


def minmax_scale(examples: DataFrame, fit_on: DataFrame | None = None) -> DataFrame:
    """Return one row per example and feature, scaled to the range [0, 1] over ``fit_on``."""
    return _scale_values(examples, "minmax", fit_on)


def apply_scalers(examples: DataFrame, fit_on: DataFrame | None = None) -> DataFrame:
    """Return one row per example and ``scaler``, with the ``scaled`` feature vector.

    Pass the training set as ``fit_on`` to avoid leaking test data into the statistics.
    """
    scalers = fit_scalers(examples if fit_on is None else fit_on)
    scaled_structs = (
        struct(
            lit(name).alias("scaler"),
            scaler.scale_vector(col("features")).alias("scaled"),
        )
        for name, scaler in scalers.items()
    )
    return examples.select("*", inline(array(*scaled_structs))).drop("features")
