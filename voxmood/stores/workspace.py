"""A workspace that groups all of a project's stores under one root directory."""

from typing import NamedTuple

from pyspark.sql import SparkSession

from voxmood.operators.corpus import acoustic_history
from voxmood.stores.catalog import Catalog
from voxmood.stores.feature_store import FeatureStore
from voxmood.stores.model_registry import Deployments, ModelRegistry
from voxmood.stores.tracking import TrackingStore

# The name that feature specifications use for the transformation built into every workspace.
ACOUSTIC_FEATURES = "acoustic_features"


class Names(NamedTuple):
    """The names under which the service's jobs register their outputs."""

    corpus: str = "speech-audio"
    feature_table: str = "speech-features"
    specification: str = "speech-features-spec"
    feature_set: str = "speech-emotion"
    experiment: str = "speech-emotion"
    model: str = "emotion-classifier"
    endpoint: str = "speech-emotion"


class Workspace:
    """Opens the stores under ``root``. Each store is created on first write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.catalog = Catalog(spark, root)
        self.features = FeatureStore(
            self.catalog, {ACOUSTIC_FEATURES: acoustic_history}
        )
        self.models = ModelRegistry(self.catalog)
        self.tracking = TrackingStore(spark, f"{root}/tracking")
        self.deployments = Deployments(spark, f"{root}/deployments")
