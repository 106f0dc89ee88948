"""Training and scoring driven by a list of feature references, which may span feature sets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, when

from voxmood.functions.network import FINAL_NETWORK, NetworkSettings
from voxmood.functions.vectors import all_finite, columns_to_array
from voxmood.operators.keyed import salted_lookup_join
from voxmood.operators.sampling import train_test_split
from voxmood.operators.scoring import predict
from voxmood.operators.training import NoExamples, Sharding, TrainingRows, fit_mlp
from voxmood.settings import WIDE_ROW_CONF, default_settings
from voxmood.sources.scratch import materialize
from voxmood.sources.tables import save_and_reload_table
from voxmood.stores.catalog import Entry
from voxmood.stores.feature_store import FeatureStore
from voxmood.stores.model_registry import RegisteredModel
from voxmood.stores.workspace import Workspace


def strip_feature_set_prefixes(features: Sequence[str]) -> list[str]:
    return [feature.rpartition(":")[2] for feature in features]


def _with_features(
    observations: DataFrame, features: Sequence[str], store: FeatureStore
) -> DataFrame:
    """Deduplicate observations and add a point-in-time vector of the listed ``features``."""
    retrieved_df = store.retrieve(materialize(observations.distinct()), features)
    vector = columns_to_array(strip_feature_set_prefixes(features)).cast(
        "array<double>"
    )
    return retrieved_df.select(*observations.columns, vector.alias("features"))


def train(
    observations: DataFrame,
    features: Sequence[str],
    workspace: Workspace,
    model_name: str,
    settings: NetworkSettings = FINAL_NETWORK,
    sharding: Sharding = Sharding(),
) -> tuple[Entry, DataFrame]:
    """Fit a model on features named ``feature_set:version:feature`` and register it with the list.

    Returns the model's catalog entry and the training table. Observations with a missing or
    non-finite feature have ``split`` set to ``incomplete``. The rest are split by filename, so no
    clip leaks between the train and test sets.
    """
    features = workspace.features.pinned(features)
    features_df = _with_features(observations, features, workspace.features)
    is_complete = all_finite(col("features"))
    with default_settings(workspace.spark, WIDE_ROW_CONF):
        # A row filter would be pushed below the array projection and build every vector twice.
        clips = features_df.groupBy("filename").agg(
            bool_or(is_complete).alias("is_complete")
        )
        clip_splits = train_test_split(
            materialize(clips.where("is_complete").select("filename"))
        )
        joined_df = salted_lookup_join(
            features_df, clip_splits, ["filename"], spread_by=["observation_id"]
        )
        split = when(is_complete, col("split")).otherwise("incomplete")
        training_table = materialize(joined_df.withColumn("split", split))

    # Shard by observation ID instead of filename to avoid skew from frequently observed clips.
    shard_key = col("observation_id").cast("string").alias("filename")
    labelled_df = training_table.where("split = 'train' AND emotion IS NOT NULL")
    if labelled_df.isEmpty():
        raise NoExamples(set_aside=training_table)
    examples = labelled_df.select(shard_key, "emotion", "features")
    model = fit_mlp(TrainingRows.of(examples, sharding), settings)
    return (
        workspace.models.register_model(model, model_name, features=features),
        training_table,
    )


def score(
    observations: DataFrame,
    model: RegisteredModel,
    store: FeatureStore,
    output_folder: str,
) -> DataFrame:
    """Write each observation's ``prediction``, using the feature versions pinned in training."""
    if not model.features:
        raise ValueError(
            f"{model.name} {model.version} was registered without a feature list"
        )
    features_df = _with_features(observations.drop("emotion"), model.features, store)
    predictions = predict(
        features_df.select("observation_id", "features"), model.classifier
    )
    with default_settings(observations.sparkSession, WIDE_ROW_CONF):
        return save_and_reload_table(predictions, output_folder)
