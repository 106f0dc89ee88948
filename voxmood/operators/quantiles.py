"""Approximate per-feature quantiles using Spark's mergeable KLL sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, posexplode

from voxmood.functions.vectors import FEATURE_COUNT

# KLL sketch size (Karnin et al., 2016). Keeps the rank error within about 0.1%.
SKETCH_SIZE = 3000


def approximate_quantiles(
    examples: DataFrame,
    by: Sequence[str],
    probabilities: Sequence[float],
    width: int = FEATURE_COUNT,
) -> DataFrame:
    """Compute ``example_count`` and the requested ``quantiles`` per group and ``feature_index``.

    Each quantile is an observed value, and those at 0 and 1 are exact. Features are aggregated in
    wide format, because grouping sketches by feature would make Spark sort every individual value.
    """
    sketch_exprs = (
        f"kll_sketch_agg_float(features[{i}], {SKETCH_SIZE})" for i in range(width)
    )
    sketch_array = expr(f"array({', '.join(sketch_exprs)})").alias("sketches")
    group_sketches = examples.groupBy(*by).agg(
        count("*").alias("example_count"), sketch_array
    )
    feature_sketches = group_sketches.where("example_count > 0").select(
        *by, posexplode("sketches").alias("feature_index", "sketch"), "example_count"
    )
    ranks_sql = ", ".join(f"{float(probability)!r}D" for probability in probabilities)
    quantiles = expr(f"kll_sketch_get_quantile_float(sketch, array({ranks_sql}))")
    return feature_sketches.withColumn("quantiles", quantiles).drop("sketch")


def feature_quantiles(
    examples: DataFrame,
    percentiles: Sequence[int] = (1, 50, 99),
    width: int = FEATURE_COUNT,
) -> DataFrame:
    """Compute the count, min, max and ``pNN`` percentiles per emotion and ``feature_index``."""
    probabilities = {
        "min_value": 0,
        **{f"p{p:02d}": p / 100 for p in percentiles},
        "max_value": 1,
    }
    quantiles_df = approximate_quantiles(
        examples, ["emotion"], list(probabilities.values()), width
    )
    columns = {name: col("quantiles")[i] for i, name in enumerate(probabilities)}
    return quantiles_df.withColumns(columns).drop("quantiles")
