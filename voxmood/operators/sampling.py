"""Train/test splits, cross-validation folds and training subsets with exact sizes.

Assignment is based on a hash of the seed and filename, so it is deterministic regardless of row
order or partitioning. These operators scan their input more than once;
materialise it first if it is expensive to compute.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_remove,
    col,
    explode,
    lit,
    map_from_arrays,
    sequence,
    struct,
    when,
)

from voxmood.functions.randomness import DRAW_BITS, draw_to_block, draw
from voxmood.functions.vectors import array_literal
from voxmood.operators.ordered import rank_by_random_value, rank_by_value

MAX_CLASSES = 1_000
MAX_AUTOMATIC_FOLDS = 10

_MAX_COLLECT_ROWS = 500

# Training set fractions for a learning curve: five evenly spaced values from 10% to 100%.
LEARNING_CURVE_FRACTIONS = tuple(
    Fraction(numerator, 40) for numerator in (4, 13, 22, 31, 40)
)


def class_distribution(examples: DataFrame) -> DataFrame:
    """Return each emotion's ``example_count`` and ``share``, plus the overall ``rarest_count``."""
    counts = examples.groupBy("emotion").agg(F.count("*").alias("example_count"))
    global_stats = counts.agg(
        struct(
            F.sum("example_count").alias("total"),
            F.min("example_count").alias("rarest"),
        )
    ).scalar()
    return counts.withColumn("overall", global_stats).select(
        "emotion",
        "example_count",
        (col("example_count") / col("overall.total")).alias("share"),
        col("overall.rarest").alias("rarest_count"),
    )


def count_classes(examples: DataFrame) -> dict[str, int]:
    """Return the number of examples per emotion, sorted by label."""
    counts = (
        examples.groupBy("emotion").count().orderBy("emotion").take(MAX_CLASSES + 1)
    )
    if len(counts) > MAX_CLASSES:
        raise ValueError(
            f"the label has more than {MAX_CLASSES} values and cannot be a class"
        )
    return dict(counts)


def min_class_count(class_counts: Mapping[str, int]) -> int:
    """Return the size of the smallest class, or 0 if there are no classes."""
    return min(class_counts.values(), default=0)


def automatic_fold_count(class_counts: Mapping[str, int]) -> int:
    """Return a fold count equal to the smallest class size, clamped to between 2 and 10."""
    return max(2, min(min_class_count(class_counts), MAX_AUTOMATIC_FOLDS))


def _row_at_rank(candidates: DataFrame, count: int, rank: int) -> Row:
    """Find the row at ``rank`` among ``count`` random values by radix selection, 8 bits a pass."""
    for bits in range(8, DRAW_BITS, 8):
        if count <= _MAX_COLLECT_ROWS:
            break
        block = draw_to_block(col("drawn"), bits)
        for block_id, count in sorted(candidates.groupBy(block).count().collect()):
            if rank < count:
                break
            rank -= count
        candidates = candidates.where(block == block_id)
    return candidates.orderBy("drawn", "filename").offset(rank).first()


def train_test_split(
    examples: DataFrame, test_share: Fraction | float = Fraction(1, 5), seed: int = 0
) -> DataFrame:
    """Add ``split``: ``test`` for exactly ``ceil(n * test_share)`` random rows, else ``train``.

    The test set holds the rows with the smallest random values. The cutoff is found with small
    histograms and compared against each row, so the examples are neither sorted nor shuffled.
    """
    test_share = Fraction(str(test_share))
    if not 0 <= test_share <= 1:
        raise ValueError("test_share must lie between 0 and 1")
    count = examples.count()
    test_count = math.ceil(count * test_share)
    if test_count == 0:
        return examples.withColumn("split", lit("train"))

    sort_key = draw("split", seed, col("filename"))
    cutoff = _row_at_rank(
        examples.select("filename", sort_key.alias("drawn")), count, test_count - 1
    )
    is_test = (sort_key < cutoff.drawn) | (
        (sort_key == cutoff.drawn) & (col("filename") <= cutoff.filename)
    )
    return examples.withColumn("split", when(is_test, "test").otherwise("train"))


def select_split(df: DataFrame, part: str, fold: int | None = None) -> DataFrame:
    """Return the ``train`` or ``test`` rows of a split, or of ``fold`` if given."""
    if part not in ("train", "test"):
        raise ValueError(f"part must be train or test, not {part!r}")
    if fold is None:
        return df.where(col("split") == part)
    return df.where(col("fold") == fold if part == "test" else col("fold") != fold)


def stratified_folds(
    examples: DataFrame,
    fold_count: int,
    shuffle: bool = True,
    seed: int = 0,
    class_counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Add a zero-based ``fold``. Fold sizes differ by at most 1, overall and within each emotion.

    Per-class fold sizes come from a round-robin allocation of the examples sorted by emotion.
    With ``shuffle``, each emotion's examples are assigned at random; otherwise they fill the folds
    sequentially in filename order. Pass ``class_counts`` if they are already known.
    """
    if fold_count < 2:
        raise ValueError("at least two folds are needed")
    counts = dict(sorted((class_counts or count_classes(examples)).items()))
    class_ranges = [
        range(*bounds) for bounds in pairwise(accumulate(counts.values(), initial=0))
    ]

    def lookup_by_emotion(values: Iterable, value_type: str) -> Column:
        labels = array_literal(counts, "string")
        return map_from_arrays(labels, array_literal(values, value_type))[
            col("emotion")
        ]

    if shuffle:
        keyed = examples.withColumn("_drawn", draw("folds", seed, col("filename")))
        ranked = rank_by_random_value(keyed, ["emotion"], "_drawn", "filename")
        fold = (
            lookup_by_emotion((indices.start for indices in class_ranges), "bigint")
            + col("rank")
        ) % fold_count
        return ranked.select(*examples.columns, fold.cast("int").alias("fold"))

    class_fold_sizes = (
        [
            len(indices[(fold - indices.start) % fold_count :: fold_count])
            for fold in range(fold_count)
        ]
        for indices in class_ranges
    )
    fold_ends = lookup_by_emotion(
        (list(accumulate(sizes)) for sizes in class_fold_sizes), "array<bigint>"
    )
    ranked = rank_by_value(
        examples.select("filename", "emotion"), ["emotion"], [col("filename")]
    )
    fold = F.size(F.filter(fold_ends, lambda end: end <= col("rank"))).alias("fold")
    if set(examples.columns) == {"filename", "emotion"}:
        return ranked.select(*examples.columns, fold)
    return examples.join(ranked.select("filename", fold), "filename")


def subset_sizes(
    example_count: int,
    fold_count: int,
    fractions: Sequence[Fraction] = LEARNING_CURVE_FRACTIONS,
) -> list[int]:
    """Convert ``fractions`` of the smallest training set to distinct row counts of at least 1."""
    train_count = example_count - math.ceil(Fraction(example_count, fold_count))
    return sorted(
        {max(1, math.floor(train_count * fraction)) for fraction in fractions}
    )


def subset_sort_key(seed: int) -> Column:
    """Return the random sort key for training subsets. Rows are included in ascending order."""
    return draw("subsets", seed, col("filename"))


def _rank_training_rows(folds_df: DataFrame, fold_count: int, seed: int) -> DataFrame:
    """Rank each fold's training rows by the subset sort key."""
    other_folds = array_remove(sequence(lit(0), lit(fold_count - 1)), col("fold"))
    keyed = folds_df.select(
        "filename", "emotion", "fold", subset_sort_key(seed).alias("drawn")
    )
    train_df = keyed.withColumn("fold", explode(other_folds))
    return rank_by_random_value(train_df, ["fold"], "drawn", "filename")


def training_subsets(
    folds_df: DataFrame, fold_count: int, sizes: Sequence[int], seed: int = 0
) -> DataFrame:
    """Return each fold's training rows with the ``smallest_size`` of a subset containing each row.

    A fold's subsets are nested. ``smallest_size`` is null for rows outside the largest subset.
    """
    containing_sizes = F.filter(
        array_literal(sizes, "bigint"), lambda size: size > col("rank")
    )
    return _rank_training_rows(folds_df, fold_count, seed).select(
        "fold",
        "filename",
        "emotion",
        array_min(containing_sizes).alias("smallest_size"),
    )


def subset_boundaries(
    folds_df: DataFrame, fold_count: int, sizes: Sequence[int], seed: int = 0
) -> DataFrame:
    """Return the subset's inclusive sort key cutoff, ``last_draw``, per fold and ``train_size``."""
    ranked = _rank_training_rows(folds_df, fold_count, seed)
    boundaries = ranked.select(
        "fold", (col("rank") + 1).alias("train_size"), col("drawn").alias("last_draw")
    )
    return boundaries.where(col("train_size").isin(list(sizes)))
