"""Feature vector layout and expressions to convert between wide columns and arrays."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_max,
    coalesce,
    expr,
    from_json,
    lit,
)

# Number of features in each family, in vector order.
FAMILY_SIZES = {"chroma": 12, "mel": 128, "mfcc": 40}
FEATURE_COUNT = sum(FAMILY_SIZES.values())
FEATURE_NAMES = tuple(f"feature{index}" for index in range(FEATURE_COUNT))

_INFINITY = float("inf")


def quoted(name: str) -> str:
    """Quote a column name for use in SQL, including names with dots or only digits."""
    return "`" + name.replace("`", "``") + "`"


def columns_to_array(names: Iterable[str] = FEATURE_NAMES) -> Column:
    """Combine the named columns into a single array column."""
    return expr(f"array({', '.join(map(quoted, names))})")


def array_to_column_exprs(
    vector_col: str, names: Sequence[str] = FEATURE_NAMES
) -> list[str]:
    """Return SQL expressions that extract each element of ``vector_col`` as a float column."""
    return [
        f"CAST({quoted(vector_col)}[{index}] AS FLOAT) AS {quoted(name)}"
        for index, name in enumerate(names)
    ]


def array_literal(values: Iterable, element_type: str = "double") -> Column:
    """Build an array literal from a single JSON string to avoid one JVM call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def feature_family(index: Column) -> Column:
    """Return the family of the feature at the given vector index."""
    families = [family for family, size in FAMILY_SIZES.items() for _ in range(size)]
    return array_literal(families, "string")[index]


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return (value > -_INFINITY) & (value < _INFINITY)


def all_finite(vector: Column) -> Column:
    """Check that a vector is non-null and contains no null, NaN or infinite elements.

    Unlike ``forall``, these functions support codegen. Null elements are caught by
    ``array_contains``, which returns null when it finds no match in an array with nulls.
    """
    bounded_above = array_max(vector) < _INFINITY
    bounded_below = ~array_contains(vector, lit(-_INFINITY).cast("float"))
    return coalesce(bounded_above & bounded_below, lit(False))
