"""Skew-tolerant deduplication and lookup joins."""

from collections.abc import Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from voxmood.functions.arrow import without_repeats
from voxmood.session import ship_package

SMALL_TABLE_BYTES = 8 << 20

# A key with more rows than this is considered hot and is salted across several tasks.
HOT_KEY_ROWS = 10_000

# Cap the number of hot keys to bound the broadcast size. Any remaining key has at most
# one ten-thousandth of the rows and is joined without being split.
_MAX_HOT_KEYS = 10_000


def newest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the full row with the greatest ``order`` values for each key.

    Spark also applies the top-rank filter before the shuffle (``WindowGroupLimit``), so each
    task emits one row per key regardless of skew. On 180 columns this is several times faster
    than ``dropDuplicates``, which maintains an aggregate for every column.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc, order))
    ranked = rows.withColumn("_age", row_number().over(window))
    return ranked.where("_age = 1").drop("_age")


def deduplicate(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, assuming rows with equal keys are exact duplicates."""
    return newest_per_key(rows, keys, keys[-1:])


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row per key in a stream, no matter how late duplicates arrive.

    Spark deduplicates streams only after the shuffle, so a map-side pass reduces duplicates first.
    """
    ship_package(stream.sparkSession)
    locally_deduped = stream.mapInArrow(
        partial(without_repeats, key=key), stream.schema
    )
    return locally_deduped.dropDuplicates([key])


def broadcast_if_small(df: DataFrame, max_bytes: int = SMALL_TABLE_BYTES) -> DataFrame:
    """Hint a broadcast join if the estimated size fits ``max_bytes``, else a sort-merge join."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return broadcast(df) if size_bytes <= max_bytes else df.hint("merge")


def any_null(columns: Sequence[str]) -> Column:
    return reduce(or_, (col(column).isNull() for column in columns))


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], hot_rows: int, size: str | None = None
) -> DataFrame | None:
    """Return hot keys and their ``_rows`` counts with a broadcast hint, or None if there are none.

    If given, ``size`` names a column of pre-aggregated counts to sum instead of counting rows.
    """
    count = F.sum(size) if size else F.count("*")
    counts = rows.where(~any_null(keys)).groupBy(*keys).agg(count.alias("_rows"))
    hot_keys = (
        counts.where(col("_rows") > hot_rows)
        .orderBy(desc("_rows"))
        .limit(_MAX_HOT_KEYS)
    )
    arrow_table = hot_keys.toArrow()
    if not arrow_table.num_rows:
        return None
    return broadcast(rows.sparkSession.createDataFrame(arrow_table, hot_keys.schema))


def salted_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    hot_rows: int = HOT_KEY_ROWS,
    size: str | None = None,
) -> DataFrame:
    """Left join ``rows`` to ``lookup`` on ``keys``, salting hot keys to mitigate skew.

    Rows with a hot key are salted by a hash of ``spread_by``, and the matching lookup row is
    replicated for each salt. Rows with a null key never match and are spread across partitions.
    ``lookup`` is deduplicated, so the join cannot fan out. ``rows`` is scanned twice, first to
    count its keys, unless ``lookup`` provides the counts in the column named by ``size``.
    """
    row_hash = xxhash64(*spread_by)
    zero = lit(0).cast("bigint")
    salt, all_salts = zero, zero
    if (
        hot_keys := find_hot_keys(lookup if size else rows, keys, hot_rows, size)
    ) is not None:
        rows = rows.join(hot_keys, list(keys), "left")
        lookup = lookup.join(hot_keys, list(keys), "left")
        salt_count = coalesce(ceil(col("_rows") / hot_rows), lit(1))
        salt = pmod(row_hash, salt_count)
        all_salts = explode(sequence(zero, salt_count - 1))
    salted_rows = rows.withColumn(
        "_salt", when(any_null(keys), row_hash).otherwise(salt)
    )
    salted_lookup = lookup.withColumn("_salt", all_salts).drop("_rows")
    join_keys = [*keys, "_salt"]
    return salted_rows.join(
        deduplicate(salted_lookup, join_keys), join_keys, "left"
    ).drop("_salt", "_rows")
