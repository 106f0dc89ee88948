import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit, when

from tests import by_hand
from tests.support import create_df, get_physical_plan, sorted_tuples
from voxmood.operators import sampling, scaling
from voxmood.operators.quantiles import feature_quantiles
from voxmood.queries import features as queries
from voxmood.sources.tables import save_and_reload_table

EXAMPLE_SCHEMA = "filename string, emotion string, features array<float>"


def labels(spark, count):
    emotion = (
        when(col("id") % 3 == 0, "wut").when(col("id") == 1, "rare").otherwise("angst")
    )
    filename = col("id").cast("string")
    return spark.range(count).select(
        filename.alias("filename"), emotion.alias("emotion")
    )


@pytest.mark.parametrize("count", [0, 1, 5, 6, 200_001])
def test_split_holds_out_one_fifth_rounded_up(spark, count):
    split = sampling.train_test_split(labels(spark, count))
    assert sampling.select_split(split, "test").count() == math.ceil(count / 5)
    assert "Exchange" not in get_physical_plan(split)


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = labels(spark, 100)
    split = sorted_tuples(sampling.train_test_split(df, 0.07))
    assert sum(split_name == "test" for *_, split_name in split) == 7
    assert split == sorted_tuples(sampling.train_test_split(df.repartition(3), 0.07))
    assert split != sorted_tuples(sampling.train_test_split(df, 0.07, seed=1))


@pytest.mark.parametrize("shuffle", [True, False])
def test_folds_are_balanced_overall_and_per_emotion(spark, as_if_large, shuffle):
    folds_df = sampling.stratified_folds(labels(spark, 503), 7, shuffle)
    rows = sorted_tuples(folds_df)
    for emotions in (["wut"], ["angst"], ["rare"], ["wut", "angst", "rare"]):
        sizes = Counter(fold for _, emotion, fold in rows if emotion in emotions)
        assert np.ptp([sizes[fold] for fold in range(7)]) <= 1
    in_filename_order = [fold for _, emotion, fold in rows if emotion == "wut"]
    assert (in_filename_order == sorted(in_filename_order)) != shuffle
    assert sampling.select_split(folds_df, "train", fold=0).count() == 503 - 72


def test_fold_counts_and_subset_sizes():
    counts = [{}, {"a": 1}, {"a": 7, "b": 90}, {"a": 46}]
    assert list(map(sampling.automatic_fold_count, counts)) == [2, 2, 7, 10]
    assert sampling.subset_sizes(500, 5) == [40, 130, 220, 310, 400]
    assert sampling.subset_sizes(5, 2) == [1, 2]


def test_rejects_high_cardinality_label(spark):
    with pytest.raises(ValueError, match="cannot be a class"):
        sampling.count_classes(
            labels(spark, 2000).withColumn("emotion", col("filename"))
        )


def test_scalers_use_population_stddev_and_map_constants_to_zero(spark):
    examples = create_df(
        spark, EXAMPLE_SCHEMA, *((str(n), "wut", [n, 0.1]) for n in (1, 2, 3, 4))
    )
    standard, minmax = (
        [
            value
            for _, value in sorted_tuples(scale(examples), "feature_index", "scaled")
        ]
        for scale in (scaling.standard_scale, scaling.minmax_scale)
    )
    assert standard[:4] == pytest.approx(
        [-1.341641, -0.447214, 0.447214, 1.341641], abs=1e-6
    )
    assert minmax[:4] == pytest.approx([0, 1 / 3, 2 / 3, 1])
    assert standard[4:] == minmax[4:] == [0, 0, 0, 0]


def test_stored_statistics_scale_unseen_rows_without_clipping(spark, tmp_path):
    examples = create_df(
        spark, EXAMPLE_SCHEMA, ("a", "wut", [0, 5]), ("b", "wut", [2, 5])
    )
    stats_df = save_and_reload_table(
        scaling.scaler_statistics(examples), str(tmp_path / "statistics")
    )
    scaled = scaling.build_scalers(stats_df)["minmax"].scale_vector(col("features"))
    assert create_df(spark, EXAMPLE_SCHEMA, ("c", "wut", [6, 7])).select(
        scaled
    ).first()[0] == [3, 2]


def test_scaled_vectors_are_null_when_train_split_is_empty(spark):
    split = sampling.train_test_split(
        create_df(spark, EXAMPLE_SCHEMA, ("only", "wut", [1, 2]))
    )
    scaled_df = scaling.apply_scalers(split, sampling.select_split(split, "train"))
    assert sorted_tuples(scaled_df, "scaler", "scaled") == [
        ("minmax", None),
        ("standard", None),
    ]


def test_scale_variants_fits_scalers_on_train_split(spark, any_dir):
    rows = queries.scale_variants(spark, any_dir).collect()
    examples = by_hand.examples(any_dir)
    train_names = {row.filename for row in rows if row.split == "train"}
    train = np.array([examples[name][1] for name in train_names])
    assert len(rows) == 2 * len(examples)
    assert len(train) == len(examples) - math.ceil(len(examples) / 5)
    is_constant = np.ptp(train, axis=0) == 0
    scalers = {
        "standard": (train.mean(axis=0), np.where(is_constant, 1, train.std(axis=0))),
        "minmax": (train.min(axis=0), np.where(is_constant, 1, np.ptp(train, axis=0))),
    }
    for row in rows:
        offset, scale = scalers[row.scaler]
        expected = (examples[row.filename][1] - offset) / scale
        np.testing.assert_allclose(row.scaled, expected, atol=1e-9)


def test_approximate_quantiles_are_within_rank_tolerance(spark, any_dir):
    examples = by_hand.examples(any_dir).values()
    sorted_by_emotion = {
        emotion: np.sort(
            [vector for label, vector in examples if label == emotion], axis=0
        )
        for emotion in {label for label, _ in examples}
    }
    rows = queries.feature_quantiles_approx(spark, any_dir).collect()
    assert len(rows) == 180 * len(sorted_by_emotion)
    for row in rows:
        values = sorted_by_emotion[row.emotion][:, row.feature_index]
        assert (row.example_count, row.min_value, row.max_value) == (
            len(values),
            *values[[0, -1]],
        )
        for probability, quantile in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
            ranks = np.flatnonzero(values == quantile) + 1
            assert (
                abs(ranks - probability * len(values)).min() <= 0.005 * len(values) + 1
            )


@pytest.mark.parametrize("partitions", [1, 40])
def test_quantiles_remain_accurate_after_many_merges(spark, partitions):
    count = 1_000_003
    ascending = col("id")
    permuted = col("id") * 7919 % count
    examples = spark.range(count, numPartitions=partitions).select(
        lit("wut").alias("emotion"),
        array(ascending, permuted).cast("array<float>").alias("features"),
    )
    quantiles = feature_quantiles(examples, width=2)
    assert "Arrow" not in get_physical_plan(
        quantiles
    ) and "Python" not in get_physical_plan(quantiles)
    for row in quantiles.collect():
        assert (row.example_count, row.min_value, row.max_value) == (
            count,
            0,
            count - 1,
        )
        relative_ranks = [quantile / count for quantile in (row.p01, row.p50, row.p99)]
        assert relative_ranks == pytest.approx([0.01, 0.5, 0.99], abs=0.0025)
