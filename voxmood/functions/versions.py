"""Column expressions for version strings such as ``v1.0.10`` and ``10``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_size,
    coalesce,
    concat,
    element_at,
    lit,
    regexp_extract,
    split,
    substring_index,
    when,
)

# An optional "v" prefix followed only by dot-separated numbers that each fit in a bigint.
VERSION_PATTERN = r"v?[0-9]{1,18}(?:\.[0-9]{1,18})*+"

# Kinds versioned as 1, 2, 3. All others are versioned as v1.0.0, v1.0.1, v1.0.2.
PLAIN_NUMBER_KINDS = ("entity", "model")
PATCH_PREFIX = "v1.0."


def first_version(kind: str) -> str:
    return "1" if kind in PLAIN_NUMBER_KINDS else f"{PATCH_PREFIX}0"


def parse_version(version: Column) -> Column:
    """Parse a version into an integer array that sorts in version order, or null if malformed."""
    parts = split(substring_index(version, "v", -1), r"\.")
    return when(
        version.rlike(rf"\A{VERSION_PATTERN}\z"), parts.try_cast("array<bigint>")
    )


def increment_version(kind: Column, version: Column) -> Column:
    """Increment the last component of ``version``, or return the kind's first version if null."""
    parts = parse_version(version)
    incremented = array_append(
        F.slice(parts, 1, array_size(parts) - 1), element_at(parts, -1) + 1
    )
    version_str = array_join(incremented.cast("array<string>"), ".")
    return when(
        kind.isin(*PLAIN_NUMBER_KINDS), coalesce(version_str, lit("1"))
    ).otherwise(coalesce(concat(lit("v"), version_str), patch_version(lit(0))))


def patch_number(version: Column) -> Column:
    """Extract N from ``v1.0.N``. Return null for any other format or if N has leading zeros."""
    pattern = rf"\A\Q{PATCH_PREFIX}\E(0|[1-9][0-9]{{0,17}})\z"
    return regexp_extract(version, pattern, 1).try_cast("bigint")


def patch_version(patch: Column) -> Column:
    return concat(lit(PATCH_PREFIX), patch.cast("string"))
