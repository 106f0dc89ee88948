"""Jobs that register a feature table as a feature set and build training tables from one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from voxmood.functions.times import TimeWindow
from voxmood.functions.vectors import FEATURE_NAMES
from voxmood.operators.features import assemble_examples
from voxmood.operators.temporal import get_offline_features
from voxmood.sources.feature_spec import FeatureSetSpec, Source
from voxmood.sources.scratch import materialize
from voxmood.sources.tables import save_and_reload_table
from voxmood.stores.catalog import LATEST, Catalog, job_tags
from voxmood.stores.feature_store import FeatureStore, FeatureSetRegistration
from voxmood.stores.offline_store import OfflineStore
from voxmood.stores.workspace import ACOUSTIC_FEATURES, Workspace


def infer_feature_set_spec(spark: SparkSession, table_path: str) -> FeatureSetSpec:
    """Infer a feature set spec from a Parquet table's schema. Only a file footer is read."""
    schema = spark.read.parquet(table_path).schema
    return FeatureSetSpec.describe(schema, Source("parquet", table_path))


def register_feature_table(
    spark: SparkSession,
    table_path: str,
    store_folder: str,
    name: str,
    version: str | None = None,
    spec_asset: str | None = None,
    job_id: str | None = None,
) -> FeatureSetRegistration:
    """Infer a Parquet table's spec and register it as a feature set, along with its entity."""
    return FeatureStore(Catalog(spark, store_folder)).register_feature_set(
        infer_feature_set_spec(spark, table_path),
        name,
        version,
        spec_asset,
        description="Acoustic features for recognising emotions in speech",
        tags=job_tags(job_id),
    )


def register_audio_feature_set(
    workspace: Workspace, recordings_path: str, name: str
) -> FeatureSetRegistration:
    """Register a feature set that is extracted from a Parquet table of recordings."""
    spec = FeatureSetSpec(
        Source("parquet", recordings_path, timestamp_column="modified_at"),
        index_columns={"filename": "string"},
        features=dict.fromkeys(FEATURE_NAMES, "float"),
        transformation=ACOUSTIC_FEATURES,
    )
    description = "Acoustic features, extracted from the recordings"
    return workspace.features.register_feature_set(spec, name, description=description)


def materialize_feature_set(
    workspace: Workspace,
    name: str,
    version: str,
    window: TimeWindow,
    folder: str,
    period: str = "day",
) -> OfflineStore:
    """Materialise a time window of a registered feature set to the offline store in ``folder``."""
    spec = workspace.features.specification(name, version)
    store = OfflineStore(workspace.spark, folder, spec.source.timestamp_column, period)
    workspace.features.materialize_offline(spec, store, window)
    return store


def load_registered_examples(
    store: FeatureStore, name: str, version: str = LATEST
) -> DataFrame:
    """Load training examples from a feature set whose source also contains the label.

    If a batch has several recordings with the same filename, the latest one is used and its
    ``filepath`` is retained.
    """
    spec = store.specification(name, version)
    source_df = store.read_source(spec)
    provenance_cols = [
        column for column in ("modified_at", "filepath") if column in source_df.columns
    ]
    order_cols = [spec.source.timestamp_column, *provenance_cols]
    return assemble_examples(
        source_df, list(spec.features), newest_by=order_cols, keep=provenance_cols
    )


def build_training_table(
    observations: DataFrame, history: DataFrame, features: Sequence[str], path: str
) -> DataFrame:
    """Write deduplicated observations with point-in-time values of the named features."""
    distinct_observations = materialize(observations.distinct())
    return save_and_reload_table(
        get_offline_features(distinct_observations, history, features), path
    )
