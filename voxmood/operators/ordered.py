"""Ranks, running totals and medians within groups that may be too large for one task.

A plain window sorts each group in a single task. These operators split each group into ordered
blocks, apply the window within each block, and add the contribution of preceding blocks from a
table of per-block aggregates. Grouping columns must not be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from voxmood.functions.randomness import draw_to_block
from voxmood.sources.scratch import materialize


def _preceding_blocks_window(group: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*group)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _join_blocks(
    blocked_df: DataFrame, block_stats: DataFrame, block_keys: list[str]
) -> DataFrame:
    """Use a sort-merge join so that the subsequent window can reuse its shuffle."""
    return blocked_df.join(block_stats.hint("merge"), block_keys)


def add_running_totals(
    rows: DataFrame,
    group: Sequence[str],
    order: str,
    block: Column,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the named cumulative sums and maxima within each group, including the current row.

    ``order`` must be unique within a group, and ``block`` must be non-decreasing in ``order``.
    """
    aggs = {name: (F.sum, value) for name, value in (sums or {}).items()}
    aggs |= {name: (F.max, value) for name, value in (maxima or {}).items()}
    block_keys = [*group, "_block"]
    blocked_df = rows.withColumn("_block", block)
    block_stats = blocked_df.groupBy(*block_keys).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items())
    )
    preceding_window = _preceding_blocks_window(group)
    prefix_aggs = struct(
        *(
            agg_fn(name).over(preceding_window).alias(name)
            for name, (agg_fn, _) in aggs.items()
        )
    )
    joined = _join_blocks(
        blocked_df,
        block_stats.select(*block_keys, prefix_aggs.alias("_carried")),
        block_keys,
    )

    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    columns = {}
    for name, (agg_fn, value) in aggs.items():
        local = agg_fn(value).over(running_window)
        prefix = col("_carried")[name]
        columns[name] = (
            greatest(local, prefix) if agg_fn is F.max else local + zeroifnull(prefix)
        )
    return joined.withColumns(columns).drop("_block", "_carried")


def _rank_blocks(
    blocked_df: DataFrame, group: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    block_keys = [*group, "_block"]
    offsets = (
        blocked_df.groupBy(*block_keys)
        .agg(count("*").alias("_size"))
        .select(
            *block_keys,
            zeroifnull(F.sum("_size").over(_preceding_blocks_window(group))).alias(
                "_offset"
            ),
            F.sum("_size").over(Window.partitionBy(*group)).alias("group_size"),
        )
    )
    rank = (
        col("_offset")
        + row_number().over(Window.partitionBy(*block_keys).orderBy(*order))
        - 1
    )
    return (
        _join_blocks(blocked_df, offsets, block_keys)
        .withColumn("rank", rank)
        .drop("_block", "_offset")
    )


def rank_by_random_value(
    rows: DataFrame, group: Sequence[str], random_col: str, key: str
) -> DataFrame:
    """Add ``group_size`` and a zero-based ``rank`` ordered by ``random_col``, then ``key``.

    The values are uniform, so their leading bits give balanced blocks without sampling the data.
    """
    blocked_df = rows.withColumn("_block", draw_to_block(col(random_col), bits=12))
    return _rank_blocks(blocked_df, group, [col(random_col), col(key)])


def rank_by_value(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Add ``group_size`` and a zero-based ``rank`` by ``order``, which must be unique per group.

    Blocks are range partitions. Their boundaries are sampled and may differ between runs, so
    the rows are materialised with their block id before being counted.
    """
    blocked_df = rows.repartitionByRange(*group, *order).withColumn(
        "_block", spark_partition_id()
    )
    return _rank_blocks(materialize(blocked_df), group, order)


def exact_median(
    rows: DataFrame, group: Sequence[str], value_col: str, key: str
) -> DataFrame:
    """Return each ``group_size`` and ``median``, averaging the middle two values for even sizes."""
    ranked = rank_by_value(
        rows.select(*group, value_col, key), group, [col(value_col), col(key)]
    )
    is_middle = F.abs(2 * col("rank") + 1 - col("group_size")) <= 1
    grouped = ranked.where(is_middle).groupBy(*group, "group_size")
    return grouped.agg(avg(value_col).alias("median"))
