"""Queries that count the examples and divide them into splits, folds and subsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from voxmood.operators import sampling
from voxmood.operators.tuning import TUNING_FOLDS
from voxmood.queries.inputs import EXAMPLES_SQL, materialize_example_labels, examples
from voxmood.sources.scratch import materialize, new_scratch_path
from voxmood.sources.tables import save_and_reload_table

CLASS_DISTRIBUTION_SQL = f"""
    SELECT emotion, count(*) AS example_count, count(*) / sum(count(*)) OVER () AS share,
           min(count(*)) OVER () AS rarest_count
    FROM ({EXAMPLES_SQL}) GROUP BY emotion
"""

_FOLD_COUNT_SQL = f"""
    (SELECT greatest(2, least(10, min(rarest_count)))::INT FROM ({CLASS_DISTRIBUTION_SQL}))
"""


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return example counts per emotion and the smallest class size, which sets the fold count."""
    return sampling.class_distribution(examples(spark, data_dir))


SPLIT_SQL = f"""
    SELECT filename, emotion,
           if(row_number() OVER (ORDER BY md5('split:0:' || filename))
              <= ceil(count(*) OVER () / 5), 'test', 'train') AS split
    FROM ({EXAMPLES_SQL})
"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an exact 80/20 train/test split of the examples and save it partitioned by split."""
    split_df = sampling.train_test_split(materialize(examples(spark, data_dir)))
    saved_df = save_and_reload_table(
        split_df, new_scratch_path(spark, "split"), partition_by=["split"]
    )
    return saved_df.select("filename", "emotion", "split")


SHUFFLED_FOLDS_SQL = f"""
    SELECT filename, emotion, fold_count,
           ((row_number() OVER (ORDER BY emotion, md5('folds:0:' || filename)) - 1)
            % fold_count)::INT AS fold
    FROM (SELECT *, {_FOLD_COUNT_SQL} AS fold_count FROM ({EXAMPLES_SQL}))
"""


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign shuffled stratified folds, deriving the fold count from the smallest class size."""
    labels = materialize_example_labels(spark, data_dir)
    class_counts = sampling.count_classes(labels)
    fold_count = sampling.automatic_fold_count(class_counts)
    fold_assignments = sampling.stratified_folds(
        labels, fold_count, class_counts=class_counts
    )
    return fold_assignments.select(
        "filename", "emotion", lit(fold_count).alias("fold_count"), "fold"
    )


_UNSHUFFLED_FOLDS_TEMPLATE = f"""
    WITH places AS (
        SELECT emotion, ((row_number() OVER (ORDER BY emotion) - 1) % {{folds}})::INT AS fold
        FROM ({EXAMPLES_SQL})
    )
    SELECT filename, emotion, fold
    FROM (SELECT *, row_number() OVER (PARTITION BY emotion ORDER BY fold) AS place FROM places)
    JOIN (
        SELECT *, row_number() OVER (PARTITION BY emotion ORDER BY filename) AS place
        FROM ({EXAMPLES_SQL})
    ) USING (emotion, place)
"""

UNSHUFFLED_FOLDS_SQL = _UNSHUFFLED_FOLDS_TEMPLATE.format(folds=TUNING_FOLDS)


def stratified_folds_unshuffled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the five stratified folds used for hyperparameter tuning, in filename order."""
    return sampling.stratified_folds(
        materialize_example_labels(spark, data_dir), TUNING_FOLDS, shuffle=False
    )


TRAINING_SUBSETS_SQL = f"""
    WITH training AS (
        SELECT other::INT AS fold, filename, emotion,
               row_number() OVER (PARTITION BY other ORDER BY md5('subsets:0:' || filename))
                   AS place
        FROM ({_UNSHUFFLED_FOLDS_TEMPLATE.format(folds=_FOLD_COUNT_SQL)}) folded
        JOIN (SELECT unnest(range({_FOLD_COUNT_SQL})) AS other) ON other <> folded.fold
    ), sizes AS (
        SELECT greatest(1, count(*) * unnest([4, 13, 22, 31, 40]) // 40) AS size
        FROM training WHERE fold = 0
    )
    SELECT fold, filename, emotion, min(size) AS smallest_size
    FROM training LEFT JOIN sizes ON size >= place
    GROUP BY ALL
"""


def training_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample nested random training subsets of five sizes per fold for the learning curve."""
    labels = materialize_example_labels(spark, data_dir)
    class_counts = sampling.count_classes(labels)
    fold_count = sampling.automatic_fold_count(class_counts)
    fold_assignments = sampling.stratified_folds(
        labels, fold_count, shuffle=False, class_counts=class_counts
    )
    sizes = sampling.subset_sizes(sum(class_counts.values()), fold_count)
    return sampling.training_subsets(materialize(fold_assignments), fold_count, sizes)
