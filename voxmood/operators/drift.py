"""Measure feature drift between endpoint requests and the training examples.

The Kolmogorov-Smirnov distance is computed on a grid of the examples' quantiles instead of on
sorted values. Each grid point has its own bin, so ties are exact, and no bin between two points
holds more than about 0.6% of the examples, which bounds the error. Broadcast data is limited to one
entry per feature and bin.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lit,
    posexplode,
    sqrt,
    to_date,
    trunc,
)

from voxmood.functions.arrow import to_matrix
from voxmood.functions.vectors import FEATURE_COUNT
from voxmood.operators.keyed import deduplicate
from voxmood.operators.quantiles import approximate_quantiles
from voxmood.operators.requests import parse_request
from voxmood.session import ship_package
from voxmood.sources.tables import create_small_dataframe

GRID_POINTS = 257
ALLOWED_ERROR = 0.01

# KS critical value at the 5% significance level, scaled by sqrt(1/n + 1/m) for sample sizes n, m.
_KS_CRITICAL_VALUE = 1.36
_NUM_BINS = 2 * GRID_POINTS + 1
_GROUP_KEYS = ["endpoint", "month_start", "feature_index"]
_REPORT_SCHEMA = (
    "endpoint string, month_start date, feature_index int, example_count bigint, "
    "vector_count bigint, distance double, drifted boolean"
)


def _assign_bins(vectors: np.ndarray, grid: np.ndarray) -> np.ndarray:
    """Return each value's bin index: the number of grid points < value plus the number <= value."""
    bins = np.empty(vectors.shape, np.int16)
    for points, values, column in zip(grid, vectors.T, bins.T):
        column[:] = points.searchsorted(values) + points.searchsorted(values, "right")
    return bins


def _compute_reference_cdf(examples_df: DataFrame, grid: np.ndarray) -> DataFrame:
    """Compute each feature's CDF, excluding (``below``) and including (``through``) each bin."""
    feature_indices, bins = np.indices((len(grid), _NUM_BINS), np.int32).reshape(2, -1)

    def build_histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(bins), np.int64)
        for batch in batches:
            batch_bins = _assign_bins(to_matrix(batch["features"], len(grid)), grid)
            np.add.at(
                counts, (batch_bins + _NUM_BINS * np.arange(len(grid))).ravel(), 1
            )
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    histograms_df = examples_df.select("features").mapInArrow(
        build_histogram, "cell bigint, n bigint"
    )
    cells, totals = histograms_df.groupBy("cell").sum("n").toArrow().columns
    counts = np.bincount(cells, totals, len(bins)).reshape(-1, _NUM_BINS)
    cumulative = counts.cumsum(axis=1)
    total = counts[0].sum()
    cdf = {
        "below": (cumulative - counts).ravel() / total,
        "through": cumulative.ravel() / total,
    }
    table = pa.table({"feature_index": feature_indices, "bin": bins, **cdf})
    return broadcast(examples_df.sparkSession.createDataFrame(table))


def _count_served_values(requests_df: DataFrame, grid: np.ndarray) -> DataFrame:
    """Count served values per group and bin, deduplicating retries after binning to shuffle less."""

    def bin_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty_matrix = np.empty((0, len(grid)))
        for batch in batches:
            parsed = (
                parse_request(body, len(grid)) for body in batch["body"].to_pylist()
            )
            matrices = [empty_matrix if matrix is None else matrix for matrix in parsed]
            offsets = np.cumsum(
                [0, *(matrix.size for matrix in matrices)], dtype=np.int32
            )
            bins = pa.ListArray.from_arrays(
                offsets, _assign_bins(np.concatenate(matrices), grid).ravel()
            )
            yield batch.drop_columns("body").append_column("bins", bins)

    month_start = trunc(to_date("requested_at"), "month").alias("month_start")
    binned_df = requests_df.select(
        "request_id", "endpoint", month_start, "body"
    ).mapInArrow(
        bin_requests,
        "request_id bigint, endpoint string, month_start date, bins array<smallint>",
    )
    deduplicated_df = deduplicate(binned_df, ["request_id"])
    exploded_df = deduplicated_df.select(
        "endpoint", "month_start", posexplode("bins").alias("place", "bin")
    )
    indexed_df = exploded_df.withColumn("feature_index", col("place") % len(grid))
    return indexed_df.groupBy(*_GROUP_KEYS, "bin").count()


def compute_feature_drift(
    requests_df: DataFrame, examples_df: DataFrame, width: int = FEATURE_COUNT
) -> DataFrame:
    """Compute the KS ``distance`` and a ``drifted`` flag per endpoint, month and feature.

    Invalid requests are skipped and retries are deduplicated. The result is empty if there are no
    examples. ``examples_df`` is scanned twice.
    """
    spark = requests_df.sparkSession
    ship_package(spark)
    quantiles = approximate_quantiles(
        examples_df, [], np.linspace(0, 1, GRID_POINTS), width
    ).toArrow()
    if not quantiles.num_rows:
        return create_small_dataframe(spark, [], _REPORT_SCHEMA)
    grid = to_matrix(
        quantiles.sort_by("feature_index")["quantiles"], GRID_POINTS
    ).astype(float)
    example_count = lit(quantiles["example_count"][0].as_py()).cast("bigint")

    served_df = _count_served_values(requests_df, grid)
    reference_df = _compute_reference_cdf(examples_df, grid)
    window = Window.partitionBy(*_GROUP_KEYS)
    cumulative = F.sum("count").over(window.orderBy("bin"))
    total = F.sum("count").over(window)
    d_plus = cumulative / total - col("through")
    d_minus = col("below") - (cumulative - col("count")) / total
    joined_df = served_df.join(reference_df, ["feature_index", "bin"])
    cdf_gaps_df = joined_df.withColumn("gap", greatest(d_plus, d_minus))
    report_df = cdf_gaps_df.groupBy(*_GROUP_KEYS).agg(
        example_count.alias("example_count"),
        F.sum("count").alias("vector_count"),
        F.max("gap").alias("distance"),
    )
    threshold = ALLOWED_ERROR + _KS_CRITICAL_VALUE * sqrt(
        1 / example_count + 1 / col("vector_count")
    )
    return report_df.withColumn("drifted", col("distance") > threshold)
