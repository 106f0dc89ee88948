"""Helpers for the ``struct<name, value>`` arrays that store run params and catalog tags."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_element_at


def get_named_value(pairs: Column, name: str) -> Column:
    """Return the last value for ``name``, or null if there is no match."""
    return try_element_at(F.filter(pairs, lambda pair: pair["name"] == name), lit(-1))[
        "value"
    ]


def to_name_value_pairs(mapping: Mapping[str, Any]) -> list[dict[str, str]]:
    """Convert a mapping to name/value pairs for storage, casting the values to strings."""
    return [{"name": name, "value": str(value)} for name, value in mapping.items()]
