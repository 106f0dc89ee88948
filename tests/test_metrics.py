from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql.functions import col

from tests.support import create_df, sorted_tuples
from voxmood.functions.numbers import format_percent
from voxmood.operators import metrics


@pytest.fixture
def cells(spark):
    """Confusion counts where ``ekel`` is never predicted and ``neutral`` is never a true label."""
    pairs = [("angst", "angst"), ("angst", "neutral"), ("wut", "angst"), (None, "wut")]
    pairs += [("ekel", "angst")] * 2 + [("wut", "wut")] * 3
    return metrics.confusion_counts(
        create_df(spark, "emotion string, predicted string", *pairs)
    )


def test_macro_scores_average_over_true_and_predicted_labels(cells):
    assert metrics.macro_scores(cells).first().asDict() == pytest.approx(
        {
            "row_count": 8,
            "accuracy": 0.5,
            "label_count": 4,
            "macro_precision": 0.3125,
            "macro_recall": 0.3125,
            "macro_f1": (1 / 3 + 6 / 7) / 4,
        }
    )


def test_normalized_confusion_row_is_zero_for_label_without_support(cells):
    shares = [share for *_, share in sorted_tuples(metrics.confusion_normalized(cells))]
    assert shares == [0.5, 0, 0.5, 0, 1, 0, 0, 0, 0, 0, 0, 0, 0.25, 0, 0, 0.75]


def test_format_percent_rounds_half_to_even(spark):
    ratios = [
        (part, whole) for whole in (1, 7, 32, 160, 4000) for part in range(whole + 1)
    ]
    counts = create_df(
        spark, "part bigint, whole bigint", *ratios, (10**13, 32 * 10**13)
    )
    formatted = counts.select("*", format_percent(col("part"), col("whole")))
    for part, whole, text in formatted.collect():
        exact = Decimal(100 * part) / whole
        assert text == f"{exact.quantize(Decimal('0.01'), ROUND_HALF_EVEN)}%"
