"""Read and write feature tables as CSV files with headers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from voxmood.functions.vectors import quoted
from voxmood.sources.feature_spec import COLUMN_TYPES, FeatureSetSpec, require_columns

# Escape quotes by doubling them (RFC 4180), and preserve leading and trailing whitespace.
_DIALECT_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Unquoted empty fields are always null; a sentinel nullValue keeps a quoted "" from becoming null.
_READ_OPTIONS = {"nullValue": "\0null", "enforceSchema": "false", "mode": "FAILFAST"}

# For files whose values may contain line breaks. Such files are not splittable across tasks.
MULTILINE_OPTIONS = {"multiLine": "true", "lineSep": "\n"}


def read_csv(spark: SparkSession, spec: FeatureSetSpec) -> DataFrame:
    """Read a spec's CSV source with its declared types. Undeclared columns are read as strings.

    The job fails if the header is missing a declared column, if headers differ between files, or
    if a value cannot be parsed as its declared type.
    """
    options: Mapping[str, str] = {
        **_DIALECT_OPTIONS,
        **_READ_OPTIONS,
        **spec.source.options,
    }
    header = spark.read.options(**options).csv(spec.source.path).columns
    declared_types = spec.columns
    require_columns(header, declared_types, "the CSV header")
    ddl_fields = (
        f"{quoted(name)} {COLUMN_TYPES[declared_types.get(name, 'string')]}"
        for name in header
    )
    return (
        spark.read.options(**options)
        .schema(", ".join(ddl_fields))
        .csv(spec.source.path)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder of CSV files so that every value round-trips exactly."""
    writer = df.write.mode("errorifexists").options(**_DIALECT_OPTIONS)
    writer.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(path)
