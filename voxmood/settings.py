"""Spark session settings scoped to a single operation."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# The JVM and Python each hold several copies of a batch, and Python workers retain that memory.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}

# Whole-stage codegen on wide rows emits methods over 8,000 bytes, which the JVM won't JIT-compile.
WIDE_ROW_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
