"""Registry of immutable, versioned classifiers and their deployment traffic splits."""

import hashlib
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, size

from voxmood.functions.network import Classifier
from voxmood.functions.vectors import array_literal
from voxmood.operators.routing import validate_traffic_split, shift_traffic
from voxmood.sources.scratch import materialize
from voxmood.sources.snapshots import SnapshotTable
from voxmood.sources.tables import (
    SCHEMAS,
    save_table,
    create_small_dataframe,
    save_and_reload_table,
)
from voxmood.stores.catalog import LATEST, Catalog, Entry

# Model input/output signature for any batch size. The placeholder is the input width.
_SIGNATURE_TEMPLATE = (
    '{"inputs": [{"name": "features", "type": "double", "shape": [-1, %d]}], '
    '"outputs": [{"name": "prediction", "type": "string", "shape": [-1]}]}'
)
_IDENTITY_COLUMNS = ("model_id", "model_name", "model_version")
_STORED_MODEL_SCHEMA = (
    f"{SCHEMAS['stored_models']}, signature string, features array<string>"
)


class RegisteredModel(NamedTuple):
    """A model version. ``features`` lists inputs as ``feature_set:version:feature``, if known."""

    model_id: int
    name: str
    version: int
    classifier: Classifier
    features: tuple[str, ...]


def stable_id(*parts: Any) -> int:
    """Hash ``parts`` to a deterministic, non-negative bigint."""
    return int.from_bytes(hashlib.sha256(repr(parts).encode()).digest()[:8]) >> 1


def _with_signature(models_df: DataFrame) -> DataFrame:
    return models_df.withColumn(
        "signature", format_string(_SIGNATURE_TEMPLATE, size("centre"))
    )


def _load_first_model(models_df: DataFrame) -> RegisteredModel:
    table = models_df.toArrow()
    identity = (table[column][0].as_py() for column in _IDENTITY_COLUMNS)
    features = tuple(table["features"][0].as_py() or ())
    return RegisteredModel(*identity, Classifier.from_table(table), features)


class ModelRegistry:
    """Stores each version's scaler, classes, weights, signature and features as one Parquet row."""

    def __init__(self, catalog: Catalog):
        self._catalog = catalog

    def register_model(
        self,
        classifier: Classifier,
        name: str,
        version: int | None = None,
        tags: Mapping[str, Any] | None = None,
        features: Sequence[str] = (),
    ) -> Entry:
        """Register a classifier as a version of ``name``, defaulting to the next version."""
        if features and len(features) != classifier.input_width:
            raise ValueError(f"the model takes {classifier.input_width} features")
        catalog = self._catalog
        version_str = catalog.claim_version(
            "model", name, None if version is None else str(version)
        )
        identity = {
            "model_id": stable_id(name, version_str),
            "model_name": name,
            "model_version": int(version_str.rpartition(".")[2]),
        }
        model_df = create_small_dataframe(
            catalog.spark, [identity | classifier.to_row()], SCHEMAS["stored_models"]
        )
        path = f"{catalog.new_folder('model', name)}/version={version_str}"
        save_table(
            _with_signature(model_df).withColumn(
                "features", array_literal(features, "string")
            ),
            path,
        )
        entry = Entry("model", name, version_str, path, "model", tags=tags or {})
        catalog.register(entry)
        return entry

    def register_all(self, models_df: DataFrame) -> None:
        """Register each model in ``models_df`` under its existing name and version."""
        folder = self._catalog.new_folder("model", "imported")
        stored_df = save_and_reload_table(
            _with_signature(models_df).withColumn("id", col("model_id")), folder, ["id"]
        )
        self._catalog.register_all(
            stored_df.select(
                lit("model").alias("kind"),
                col("model_name").alias("name"),
                col("model_version").cast("string").alias("version"),
                format_string("%s/id=%d", lit(folder), "model_id").alias("path"),
                lit("model").alias("asset_type"),
            )
        )

    def _read(self, *paths: str) -> DataFrame:
        return self._catalog.spark.read.schema(_STORED_MODEL_SCHEMA).parquet(*paths)

    def load(self, name: str, version: int | str = LATEST) -> RegisteredModel:
        return _load_first_model(
            self._read(self._catalog.resolve("model", name, str(version)).path)
        )

    def load_by_id(self, model_id: int) -> RegisteredModel:
        return _load_first_model(self.models().where(col("model_id") == model_id))

    def models(self) -> DataFrame:
        """Read all model versions under the catalog root, excluding metadata-only imports."""
        managed_df = self._catalog.entries("model").where(
            col("path").startswith(self._catalog.root)
        )
        return self._read(
            *(entry.path for entry in managed_df.select("path").collect())
        )


class Deployments:
    """Routing table that maps each deployment to its model and traffic percentage."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = SnapshotTable(spark, root, SCHEMAS["deployments"])

    def read(self) -> DataFrame:
        return self._table.read()

    def trusted_model(self, endpoint: str) -> int | None:
        """Return the endpoint's green model ID if it has all traffic, else the blue one, if any."""
        is_promoted = (col("deployment") == "green") & (col("traffic_percent") == 100)
        endpoint_df = self.read().where(col("endpoint") == endpoint)
        row = (
            endpoint_df.where(is_promoted | (col("deployment") == "blue"))
            .orderBy(~is_promoted)
            .first()
        )
        return row and row.model_id

    def shift(self, scores_df: DataFrame, step: int) -> DataFrame:
        """Commit each rollout's next stage and return the previous table with ``next_percent``."""
        snapshot = self._table.snapshot()
        current_df = self._table.read(snapshot)
        shifted_df = materialize(shift_traffic(current_df, scores_df, step))
        updated_df = shifted_df.withColumn("traffic_percent", col("next_percent"))
        self._table.replace(updated_df.select(*current_df.columns), snapshot)
        return shifted_df

    def adopt(self, deployments_df: DataFrame) -> None:
        """Validate ``deployments_df`` and overwrite the routing table with it."""
        validate_traffic_split(deployments_df)
        self._table.replace(deployments_df)

    def set_traffic(
        self, endpoint: str, traffic_split: Mapping[str, tuple[int, int]]
    ) -> None:
        """Atomically set an endpoint's deployments to ``{deployment: (model_id, percent)}``."""
        rows = (
            dict(
                endpoint=endpoint,
                deployment=name,
                model_id=model_id,
                traffic_percent=percent,
            )
            for name, (model_id, percent) in traffic_split.items()
        )
        endpoint_df = create_small_dataframe(
            self._table.spark, rows, SCHEMAS["deployments"]
        )
        validate_traffic_split(endpoint_df)
        snapshot = self._table.snapshot()
        other_endpoints_df = self._table.read(snapshot).where(
            col("endpoint") != endpoint
        )
        self._table.replace(other_endpoints_df.union(endpoint_df), snapshot)
