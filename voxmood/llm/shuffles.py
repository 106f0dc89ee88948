"""Helpers for handling key skew in shuffles and cleaning up shuffle files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, explode, lit, pmod, sequence, when, xxhash64

from voxmood.session import SHUFFLE_CLEANUP_CONF
from voxmood.settings import SMALL_ARROW_BATCH_CONF, default_settings
from voxmood.sources.scratch import materialize

LOW_MEMORY_SETTINGS = {
    **SHUFFLE_CLEANUP_CONF,
    **SMALL_ARROW_BATCH_CONF,
    # Prefer a shuffled hash join to a sort-merge join if all build-side partitions fit this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Collect lists for this many documents per task before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
}


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage, truncating its lineage and freeing its shuffle files."""
    with default_settings(df.sparkSession, LOW_MEMORY_SETTINGS):
        return materialize(df)


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a per-key aggregate in a way that lets Spark split a hot key.

    Adaptive execution only splits a skewed join that has its own shuffle on both sides, so the
    aggregate is rebalanced first to discard its partitioning.
    """
    return df.join(aggregate_df.hint("rebalance"), on, how)


def replicate_to_tiles(
    df: DataFrame, key: str, side_col: str, salt_col: str, load: Column
) -> DataFrame:
    """Replicate rows to bounded tiles, so each cross-side pair of a key shares exactly one ``tile``.

    ``side_col`` is a boolean column, and ``load`` is the fraction of a block that a row occupies.
    Each side of a key is salted into as many blocks as its load requires, and a tile pairs one
    block from each side. Keys present on only one side are dropped. ``df`` is read twice.
    """
    block_counts = df.groupBy(key).agg(
        ceil(F.sum(when(F.col(side_col), load))).alias("_across"),
        ceil(F.sum(when(~F.col(side_col), load))).alias("_down"),
    )

    def select_by_side(if_true: Column | str, if_false: Column | str) -> Column:
        if_true, if_false = (
            F.col(col) if isinstance(col, str) else col for col in (if_true, if_false)
        )
        return when(F.col(side_col), if_true).otherwise(if_false)

    block = pmod(xxhash64(salt_col), select_by_side("_across", "_down"))
    opposite_blocks = sequence(
        lit(0).cast("bigint"), select_by_side("_down", "_across") - 1
    )
    replicated = df.join(store(block_counts.dropna()), key).withColumn(
        "_other", explode(opposite_blocks)
    )
    tile = xxhash64(
        key, select_by_side(block, "_other"), select_by_side("_other", block)
    )
    return replicated.select(tile.alias("tile"), *df.drop(key).columns)
