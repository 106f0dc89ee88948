from collections import Counter, defaultdict
from itertools import product

from pyspark.sql import functions as F
from pyspark.sql.functions import floor, least, lit, sqrt

from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id
from tests.support import get_physical_plan, sorted_tuples
from voxmood.llm import shuffles, tasks


def test_hot_key_tiles_are_bounded_and_cover_each_pair_once(spark):
    df = spark.range(400).selectExpr(
        "id", "greatest(id div 2, 150) AS key", "id % 3 = 0 AS side"
    )
    tiles = defaultdict(lambda: ([], []))
    for row in shuffles.replicate_to_tiles(
        df, "key", "side", "id", lit(1 / 20)
    ).collect():
        tiles[row.tile][row.side].append(row.id)
    assert max(len(side) for tile in tiles.values() for side in tile) < 40
    pair_counts = Counter(pair for tile in tiles.values() for pair in product(*tile))
    all_pairs = product((n for n in range(400) if n % 3), range(0, 400, 3))
    assert pair_counts == Counter(
        (a, b) for a, b in all_pairs if max(a // 2, 150) == max(b // 2, 150)
    )


def test_join_aggregate_uses_skew_join_for_hot_key(spark, configure, as_if_large):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = spark.range(50_000, numPartitions=4).withColumn("key", least("id", lit(500)))
    joined_df = shuffles.join_aggregate(df, df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 50_000 and "skew=true" in get_physical_plan(
        joined_df
    )


def test_iter_groups_yields_complete_groups_across_batch_boundaries(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")

    def count_group_rows(batches):
        return (
            (group["key"][:1], [len(group)])
            for group in tasks.iter_groups(batches, "key")
        )

    df = spark.range(400).select(floor(sqrt("id")).alias("key"))
    result = tasks.map_batches(
        tasks.partition_by_group(df, "key"), count_group_rows, "key bigint, size bigint"
    )
    assert sorted_tuples(result) == [(key, 2 * key + 1) for key in range(20)]


def test_prepare_documents_returns_unique_ids_and_valid_utf8(spark, odd_docs):
    assert collect_by_id(tasks.prepare_documents(odd_docs), "text") == EDGE_CASE_TEXTS
    # These bytes are deliberately invalid UTF-8.
    malformed_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert collect_by_id(tasks.prepare_documents(malformed_df), F.hex("text")) == {
        1: "61EFBFBD62"
    }


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition_sample, multi_partition_sample = (
        sorted_tuples(
            tasks.bounded_sample(
                spark.range(5000, numPartitions=num_partitions), "id", 30
            )
        )
        for num_partitions in (1, 7)
    )
    assert (
        single_partition_sample == multi_partition_sample
        and len(single_partition_sample) == 30
    )
