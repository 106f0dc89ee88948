"""Register versioned feature sets and compute their features from specifications."""

import json
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from itertools import groupby
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    explode,
    lit,
    lower,
    map_from_arrays,
    sort_array,
    substring_index,
    transform,
)

from voxmood.functions.times import ALL_TIME, TimeWindow
from voxmood.functions.vectors import array_literal, quoted
from voxmood.operators.keyed import deduplicate
from voxmood.operators.temporal import as_of_join
from voxmood.session import run_concurrently
from voxmood.settings import WIDE_ROW_CONF, default_settings
from voxmood.sources import files
from voxmood.sources.csv_source import read_csv
from voxmood.sources.feature_spec import (
    FeatureSetSpec,
    SpecViolationError,
    require_columns,
)
from voxmood.sources.scratch import materialize
from voxmood.sources.tables import create_small_dataframe
from voxmood.stores.catalog import LATEST, Catalog, Entry
from voxmood.stores.offline_store import OfflineStore

Transformation = Callable[[DataFrame], DataFrame]

# Optional transformation output column explaining why a source row produced no features.
PROBLEM_COLUMN = "problem"

_SPEC_FILE = "specification.json"


class FeatureSetRegistration(NamedTuple):
    """The three catalog entries that make up a version of a feature set."""

    specification: Entry
    entity: Entry
    feature_set: Entry


def conform_to_spec(
    df: DataFrame, spec: FeatureSetSpec, features: Sequence[str] | None = None
) -> DataFrame:
    """Project to the declared features and types, then deduplicate by index and timestamp."""
    return deduplicate(
        spec.project(df, features), [quoted(name) for name in spec.row_key]
    )


class FeatureStore:
    """Registers and reads the feature sets in a catalog.

    Specifications do not store code. They reference transformations and custom sources by name,
    and the caller passes the matching implementations to the constructor.
    """

    def __init__(
        self,
        catalog: Catalog,
        transformations: Mapping[str, Transformation] | None = None,
        custom_sources: Mapping[str, DataFrame] | None = None,
    ):
        self._catalog = catalog
        self._spark = catalog.spark
        self._transformations = transformations or {}
        self._custom_sources = custom_sources or {}

    def register_feature_set(
        self,
        spec: FeatureSetSpec,
        name: str,
        version: str | None = None,
        spec_asset: str | None = None,
        description: str | None = None,
        tags: Mapping[str, Any] | None = None,
    ) -> FeatureSetRegistration:
        """Atomically register the specification, a new entity version and the feature set.

        The entity is named after the index columns. ``version`` defaults to the feature set's
        first unused version.
        """
        catalog = self._catalog
        spec_asset, entity_name = spec_asset or f"{name}-spec", "-".join(
            spec.index_columns
        )
        spec_version, entity_version, version = run_concurrently(
            self._spark,
            lambda: catalog.next_version("data", spec_asset),
            lambda: catalog.next_version("entity", entity_name),
            lambda: (
                catalog.claim_version("feature_set", name, version)
                if version
                else catalog.first_free_version(name)
            ),
        )
        path = f"{catalog.new_folder('data', spec_asset)}/{_SPEC_FILE}"
        files.create_file(self._spark, path, spec.to_json().encode())

        common_fields = {"stage": "Development", "tags": {"pii": False, **(tags or {})}}
        index = [
            {"name": column, "type": data_type}
            for column, data_type in spec.index_columns.items()
        ]
        registration = FeatureSetRegistration(
            Entry(
                "data",
                spec_asset,
                spec_version,
                path,
                "uri_file",
                f"Specification of {name}",
            ),
            Entry(
                "entity",
                entity_name,
                entity_version,
                index_columns=index,
                **common_fields,
            ),
            Entry(
                "feature_set",
                name,
                version,
                path,
                description=description,
                entities=[f"{entity_name}:{entity_version}"],
                **common_fields,
            ),
        )
        catalog.register(*registration)
        return registration

    def specification(self, name: str, version: str = LATEST) -> FeatureSetSpec:
        path = self._catalog.resolve("feature_set", name, version).path
        return FeatureSetSpec.from_document(
            json.loads(files.read_file(self._spark, path))
        )

    def feature_list(self, name: str, version: str = LATEST) -> list[str]:
        """Return a set's version-pinned feature references, in order, for use with ``retrieve``."""
        version = self._catalog.resolve("feature_set", name, version).version
        return [
            f"{name}:{version}:{feature}"
            for feature in self.specification(name, version).features
        ]

    def pinned(self, features: Sequence[str]) -> list[str]:
        """Pin references to exact versions, raising on an unknown set, version or feature."""
        parsed_refs, pinned_refs = [
            tuple(feature.rsplit(":", 2)) for feature in features
        ], {}
        for name, version in {parts[:2] for parts in parsed_refs if len(parts) == 3}:
            available_refs = self.feature_list(name, version)
            pinned_refs |= {
                (name, version, ref.rpartition(":")[2]): ref for ref in available_refs
            }
        if unknown_refs := [
            ":".join(parts) for parts in parsed_refs if parts not in pinned_refs
        ]:
            raise SpecViolationError(f"there is no feature {', '.join(unknown_refs)}")
        return [pinned_refs[parts] for parts in parsed_refs]

    def discover(self, terms: Sequence[str]) -> DataFrame:
        """Find case-insensitive substring matches per ``term``, feature set version and ``field``.

        Searches the name, description, feature names and tags (formatted as name=value).
        """
        entries_df = self._catalog.entries("feature_set")
        tags = transform(
            "tags", lambda tag: concat(tag["name"], lit("="), tag["value"])
        )
        fields = {
            "name": array("name"),
            "description": array("description"),
            "tag": tags,
        }
        exploded_fields = explode(
            map_from_arrays(lit(list(fields)), array(*fields.values()))
        )
        texts_df = entries_df.select(
            "name", "version", exploded_fields.alias("field", "texts")
        )
        texts_df = texts_df.union(self._feature_names(entries_df)).withColumn(
            "text", explode("texts")
        )
        matching_terms = F.filter(
            array_literal(terms, "string"),
            lambda term: lower("text").contains(lower(term)),
        )
        matched_df = texts_df.withColumn("term", explode(matching_terms))
        matches = sort_array(collect_set("text")).alias("matches")
        return matched_df.groupBy("term", "name", "version", "field").agg(matches)

    def _feature_names(self, entries_df: DataFrame) -> DataFrame:
        """Use Spark to read feature names from the specification files under the catalog root."""
        managed_df = entries_df.where(col("path").startswith(self._catalog.root))
        if managed_df.isEmpty():
            schema = "name string, version string, field string, texts array<string>"
            return create_small_dataframe(self._spark, [], schema)
        reader = self._spark.read.schema("features array<struct<name: string>>")
        specs_df = reader.json(
            f"{self._catalog.root}/data/*/*/{_SPEC_FILE}", multiLine=True
        )
        specs_df = specs_df.withColumn(
            "file", substring_index("_metadata.file_path", "/", -2)
        )
        joined_df = managed_df.withColumn(
            "file", substring_index("path", "/", -2)
        ).join(specs_df, "file")
        return joined_df.select("name", "version", lit("feature"), "features.name")

    def read_source(
        self, spec: FeatureSetSpec, window: TimeWindow = ALL_TIME
    ) -> DataFrame:
        """Read the untransformed source rows in ``window``, keeping all columns."""
        source = spec.source
        match source.type:
            case "parquet":
                df = self._spark.read.options(**source.options).parquet(source.path)
            case "csv":
                df = read_csv(self._spark, spec)
            case "feature_set":
                name, _, version = source.path.rpartition(":")
                df = self.select_features(name, version, window=window)
            case _:
                df = _resolve_implementation(
                    self._custom_sources, source.path, "custom source"
                )
        require_columns(df.columns, [source.timestamp_column], "the source")
        return df.where(window.holds(df[quoted(source.timestamp_column)]))

    def compute(
        self,
        spec: FeatureSetSpec,
        features: Sequence[str] | None = None,
        window: TimeWindow = ALL_TIME,
    ) -> DataFrame:
        """Compute a specification's features for ``window`` from its source."""
        return conform_to_spec(
            _filter_valid_rows(self._transformed(spec, window), spec), spec, features
        )

    def _transformed(self, spec: FeatureSetSpec, window: TimeWindow) -> DataFrame:
        df = self.read_source(spec, window.reaching_back(timedelta(spec.lookback_days)))
        if spec.transformation:
            df = _resolve_implementation(
                self._transformations, spec.transformation, "transformation"
            )(df)
            spec.check_types(df, f"the output of {spec.transformation}")
        return df.where(window.holds(df[quoted(spec.source.timestamp_column)]))

    def select_features(
        self,
        name: str,
        version: str = LATEST,
        features: Sequence[str] | None = None,
        window: TimeWindow = ALL_TIME,
    ) -> DataFrame:
        """Select a registered set's index, timestamp and requested features, in that order."""
        return self.compute(self.specification(name, version), features, window)

    def retrieve(
        self,
        observations_df: DataFrame,
        features: Sequence[str],
        timestamp_column: str = "observed_at",
    ) -> DataFrame:
        """Add features from any number of sets to the observations using point-in-time joins.

        Features are referenced as ``feature_set:version:feature``. A model needs only these
        references to look up its inputs for both training and inference.
        """
        parsed_refs = [feature.rsplit(":", 2) for feature in features]
        output_columns = [
            *observations_df.columns,
            *(feature for *_, feature in parsed_refs),
        ]
        if len(set(output_columns)) < len(output_columns):
            raise SpecViolationError(
                "the features and the observations' columns need distinct names"
            )
        feature_sets = [
            (self.specification(name, version), [feature for *_, feature in group])
            for (name, version), group in groupby(
                sorted(parsed_refs), key=lambda parts: parts[:2]
            )
        ]
        if all(
            key in observations_df.columns
            for spec, _ in feature_sets
            for key in spec.index_columns
        ):
            # Each join reshuffles the columns added by earlier joins, so join the widest set last.
            feature_sets.sort(key=lambda feature_set: len(feature_set[1]))
        result_df = observations_df
        for spec, feature_names in feature_sets:
            # The as-of join picks one row even with duplicates, so skip the deduplication shuffle.
            history_df = spec.project(
                _filter_valid_rows(self._transformed(spec, ALL_TIME), spec),
                feature_names,
            )
            history_df = history_df.withColumnRenamed(
                spec.source.timestamp_column, "_known_at"
            )
            joined_df = as_of_join(
                result_df,
                history_df,
                list(spec.index_columns),
                timestamp_column,
                "_known_at",
            )
            with default_settings(self._spark, WIDE_ROW_CONF):
                result_df = materialize(joined_df.drop("_known_at"))
        return result_df.selectExpr(*map(quoted, output_columns))

    def materialize_offline(
        self, spec: FeatureSetSpec, store: OfflineStore, window: TimeWindow = ALL_TIME
    ) -> None:
        """Compute a feature set for ``window`` and overwrite that window in the offline store.

        Rows that the transformation flags with a ``problem`` are quarantined.
        """
        with store.running(window) as run_number:
            df = self._transformed(spec, window)
            if _has_problem_column(df, spec):
                df = materialize(df)
                rejected_df = df.where(col(PROBLEM_COLUMN).isNotNull()).drop(
                    *spec.features
                )
                store.quarantine.write_run(rejected_df, window, run_number)
            store.write_run(
                conform_to_spec(_filter_valid_rows(df, spec), spec), window, run_number
            )


def _has_problem_column(df: DataFrame, spec: FeatureSetSpec) -> bool:
    return (
        bool(spec.transformation)
        and PROBLEM_COLUMN in df.columns
        and PROBLEM_COLUMN not in spec.columns
    )


def _filter_valid_rows(df: DataFrame, spec: FeatureSetSpec) -> DataFrame:
    return (
        df.where(col(PROBLEM_COLUMN).isNull()) if _has_problem_column(df, spec) else df
    )


def _resolve_implementation(
    implementations: Mapping[str, Any], name: str, kind: str
) -> Any:
    if name not in implementations:
        raise SpecViolationError(f"the store was not given the {kind} {name!r}")
    return implementations[name]
