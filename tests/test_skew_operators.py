"""Test that skew-handling operators return the same results as a plain window or join."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    desc,
    floor,
    row_number,
    spark_partition_id,
    when,
)

from tests.support import (
    assert_same_rows,
    day,
    create_df,
    get_physical_plan,
    sorted_tuples,
)
from voxmood.functions.randomness import draw
from voxmood.operators import keyed, ordered
from voxmood.operators.temporal import as_of_join, get_offline_features

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame with over half its rows in group 0 and many tied values."""
    group = when(col("id") % 2 == 0, 0).otherwise(col("id") % 7)
    return spark.range(501).select(
        "id", group.alias("g"), (col("id") * 37 % 11).alias("value")
    )


def test_partial_deduplication_runs_before_shuffle(rows):
    plan = get_physical_plan(keyed.deduplicate(rows, ["g"]))
    assert "Partial" in plan[plan.index("Exchange") :]


def test_broadcasts_only_small_tables(spark, rows):
    table = spark.range(1000)
    assert "BroadcastHashJoin" in get_physical_plan(
        rows.join(keyed.broadcast_if_small(table), "id")
    )
    assert "SortMergeJoin" in get_physical_plan(
        rows.join(keyed.broadcast_if_small(table, 100), "id")
    )


def test_salted_join_spreads_hot_and_null_keys_across_partitions(spark):
    key = when(col("id") < 400, "hot").when(col("id") < 410, col("id").cast("string"))
    skewed_df = spark.range(800).withColumn("key", key)
    lookup_df = create_df(
        spark, "key string, found int", ("hot", 1), ("hot", 1), ("405", 2), (None, 3)
    )
    joined = keyed.salted_lookup_join(
        skewed_df, lookup_df, ["key"], ["id"], hot_rows=10
    )
    assert sorted_tuples(joined) == sorted_tuples(
        skewed_df.join(lookup_df.distinct(), "key", "left")
    )
    key_partitions = joined.select("key", spark_partition_id()).collect()
    assert (
        len({partition_id for key, partition_id in key_partitions if key == "hot"}) == 4
    )
    assert (
        len({partition_id for key, partition_id in key_partitions if key is None}) == 4
    )


def test_running_totals_carry_across_blocks(rows):
    value = col("value")
    totals = ordered.add_running_totals(
        rows,
        ["g"],
        "id",
        floor(col("id") / 20),
        sums={"sum": value},
        maxima={"max": value},
    )
    window = Window.partitionBy("g").orderBy("id")
    expected = rows.select("id", F.sum(value).over(window), F.max(value).over(window))
    assert sorted_tuples(totals, "id", "sum", "max") == sorted_tuples(expected)


def expected_ranks(df, *order):
    window = Window.partitionBy("g")
    rank = row_number().over(window.orderBy(*order)) - 1
    return sorted_tuples(df.select("id", rank, count("*").over(window)))


def test_rank_by_value(rows):
    order = [desc("value"), asc("id")]
    ranked = ordered.rank_by_value(rows, ["g"], order)
    assert sorted_tuples(ranked, "id", "rank", "group_size") == expected_ranks(
        rows, *order
    )


def test_rank_by_random_value(rows):
    random_df = rows.withColumn("drawn", draw("test", 0, col("value")))
    ranked = ordered.rank_by_random_value(random_df, ["g"], "drawn", "id")
    assert sorted_tuples(ranked, "id", "rank", "group_size") == expected_ranks(
        random_df, "drawn", "id"
    )


def test_exact_median_of_odd_and_even_sized_groups(rows):
    squares = rows.withColumn("value", F.pow("id", 2))
    groups = squares.groupBy("g").agg(collect_list("value")).collect()
    assert {len(values) % 2 for _, values in groups} == {0, 1}
    expected = [
        (group, len(values), statistics.median(values)) for group, values in groups
    ]
    assert_same_rows(
        ordered.exact_median(squares, ["g"], "value", "id").collect(), expected
    )


def test_as_of_join_matches_brute_force_lookup(spark):
    choose = random.Random(0).choice
    times = [day(minutes / 1440) for minutes in range(0, 600, 20)] + [
        day(-30_000),
        day(300),
    ]
    features = {
        (choose("aab"), choose(times)): choose([None, 1, 2, 3]) for _ in range(25)
    }
    obs_rows = [
        (n, choose(["a", "b", "c", None]), choose([*times, None])) for n in range(300)
    ]

    def lookup_as_of(key, as_of):
        candidates = [
            (ts, features[k, ts])
            for k, ts in features
            if k == key and as_of and ts <= as_of
        ]
        return max(candidates, default=(None, None))

    rows = [(*row_key, value) for row_key, value in features.items()] * 2
    history = create_df(
        spark, "filename string, feature_ts timestamp_ntz, `a.b` int", *rows
    )
    observations = create_df(
        spark, "id int, filename string, observed_at timestamp_ntz", *obs_rows
    )
    expected = [(n, *lookup_as_of(key, as_of)) for n, key, as_of in obs_rows]
    columns = "id", "feature_ts", "`a.b`"
    for hot_rows in (10_000, 90, 5):
        assert (
            sorted_tuples(
                as_of_join(observations, history, hot_rows=hot_rows), *columns
            )
            == expected
        )
    assert (
        sorted_tuples(get_offline_features(observations, history, ["a.b"]), *columns)
        == expected
    )
    with pytest.raises(KeyError, match="pitch"):
        get_offline_features(observations, history, ["pitch"])
