"""Feature set specifications: source, index columns, timestamp column and typed features."""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from voxmood.functions.vectors import quoted

# Maps each column type that a spec can declare to its Spark SQL type.
COLUMN_TYPES = {
    "string": "string",
    "integer": "int",
    "long": "bigint",
    "float": "float",
    "double": "double",
    "binary": "binary",
    "datetime": "timestamp_ntz",
    "boolean": "boolean",
}

# Label and provenance columns of a feature table, which are not treated as features.
NON_FEATURE_COLUMNS = ("emotion", "filepath", "modified_at")

_SPARK_TO_SPEC_TYPES = {spark_type: name for name, spark_type in COLUMN_TYPES.items()}


class SpecViolationError(ValueError):
    """Raised when a spec is invalid or a table does not conform to it."""


def require_columns(
    available: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    available = set(available)
    if missing := [name for name in required if name not in available]:
        raise SpecViolationError(
            f"{source_name} lacks the columns {', '.join(missing)}"
        )


@dataclass(frozen=True)
class Source:
    """The data source of a feature set.

    ``path`` is a folder for ``parquet`` and ``csv``, ``name:version`` for another ``feature_set``,
    or the name of a DataFrame supplied to the store for ``custom``. ``options`` are passed to the
    reader.
    """

    type: Literal["parquet", "csv", "feature_set", "custom"]
    path: str
    timestamp_column: str = "feature_ts"
    options: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class FeatureSetSpec:
    """The source, schema and optional transformation of a feature set.

    ``index_columns`` and ``features`` are ordered mappings from column name to declared type.
    ``transformation`` names a function, supplied to the store, that computes the features from the
    source. Its input includes ``lookback_days`` of source data before the requested window.
    """

    source: Source
    index_columns: Mapping[str, str]
    features: Mapping[str, str]
    transformation: str | None = None
    lookback_days: int = 0

    def __post_init__(self):
        if self.source.type not in ("parquet", "csv", "feature_set", "custom"):
            raise SpecViolationError(f"{self.source.type!r} is not a type of source")
        if unknown_types := set(self.columns.values()) - set(COLUMN_TYPES):
            raise SpecViolationError(
                f"columns cannot be of type {', '.join(sorted(unknown_types))}"
            )
        if len(self.columns) != len(self.index_columns) + 1 + len(self.features):
            raise SpecViolationError(
                "a column can be only one of index, timestamp and feature"
            )

    @classmethod
    def describe(
        cls,
        schema: StructType,
        source: Source,
        index_columns: Sequence[str] = ("filename",),
        exclude: Sequence[str] = NON_FEATURE_COLUMNS,
        infer_types: bool = False,
    ) -> "FeatureSetSpec":
        """Build a spec from a table schema.

        All columns other than the index, timestamp and excluded columns become features. They are
        declared as floats unless ``infer_types`` is set, in which case they keep their types.
        """
        require_columns(
            schema.names, [*index_columns, source.timestamp_column], "the feature table"
        )
        spark_types = {column.name: column.dataType.simpleString() for column in schema}
        spec_types = {
            name: _SPARK_TO_SPEC_TYPES.get(dtype, dtype)
            for name, dtype in spark_types.items()
        }
        non_features = {*index_columns, source.timestamp_column, *exclude}
        return cls(
            source,
            {name: spec_types[name] for name in index_columns},
            {
                name: spec_types[name] if infer_types else "float"
                for name in spec_types
                if name not in non_features
            },
        )

    @property
    def row_key(self) -> list[str]:
        return [*self.index_columns, self.source.timestamp_column]

    @property
    def columns(self) -> dict[str, str]:
        return {
            **self.index_columns,
            self.source.timestamp_column: "datetime",
            **self.features,
        }

    def project(
        self, df: DataFrame, features: Sequence[str] | None = None
    ) -> DataFrame:
        """Select the index, timestamp and ``features`` (default: all), cast to declared types."""
        declared_types = self.columns
        require_columns(df.columns, declared_types, "the feature table")
        features = self.features if features is None else features
        if unknown_features := [name for name in features if name not in self.features]:
            raise SpecViolationError(
                f"the feature set has no feature {', '.join(unknown_features)}"
            )
        return df.selectExpr(
            *(
                f"CAST({quoted(name)} AS {COLUMN_TYPES[declared_types[name]]}) AS {quoted(name)}"
                for name in [*self.row_key, *features]
            )
        )

    def check_types(self, df: DataFrame, source_name: str) -> None:
        """Raise SpecViolationError if a declared column is missing or has a different type."""
        require_columns(df.columns, self.columns, source_name)
        actual_types = dict(df.dtypes)
        for name, declared_type in self.columns.items():
            if actual_types[name] != COLUMN_TYPES[declared_type]:
                raise SpecViolationError(
                    f"{source_name} has {name} as {actual_types[name]}, not as {declared_type}"
                )

    def to_json(self) -> str:
        def serialize_columns(columns: Mapping[str, str]) -> list[dict[str, str]]:
            return [{"name": name, "type": dtype} for name, dtype in columns.items()]

        document = {
            "features": serialize_columns(self.features),
            "index_columns": serialize_columns(self.index_columns),
            "source": vars(self.source)
            | {"timestamp_column": {"name": self.row_key[-1]}},
            "transformation": self.transformation,
            "lookback_days": self.lookback_days,
        }
        return json.dumps(document, indent=2)

    @classmethod
    def from_document(cls, document: Mapping) -> "FeatureSetSpec":
        """Build a spec from a parsed JSON or YAML document in the format written by ``to_json``."""

        def parse_columns(section: str) -> dict[str, str]:
            return {
                str(column["name"]): column["type"].lower()
                for column in document[section]
            }

        source = document["source"]
        return cls(
            Source(**source | {"timestamp_column": source["timestamp_column"]["name"]}),
            parse_columns("index_columns"),
            parse_columns("features"),
            document.get("transformation"),
            document.get("lookback_days", 0),
        )
