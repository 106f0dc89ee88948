"""Query stored models and distribute their classifiers to executors."""

from collections.abc import Mapping, Sequence

import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, concat, desc, flatten, lit, size

from voxmood.functions.network import Classifier
from voxmood.session import ship_package
from voxmood.sources import files
from voxmood.sources.scratch import new_scratch_path
from voxmood.sources.tables import SCHEMAS, save_table, create_small_dataframe

MAX_BROADCAST_BYTES = 128 << 20


class ModelShelf:
    """Executor-side lookup of classifiers by model id.

    Models are broadcast if their total size is at most ``max_bytes``. Otherwise they are written
    to shared storage, and tasks load them one at a time.
    """

    def __init__(self, ids: Sequence[int], source: Broadcast | str):
        self.ids = list(ids)
        self._place = source

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        models: Mapping[int, Classifier],
        max_bytes: int = MAX_BROADCAST_BYTES,
    ) -> "ModelShelf":
        if sum(model.size_in_bytes for model in models.values()) > max_bytes:
            rows = (
                model.to_row() | {"model_id": model_id}
                for model_id, model in models.items()
            )
            return cls._stored(
                create_small_dataframe(spark, rows, SCHEMAS["stored_models"]),
                list(models),
            )
        ship_package(spark)
        return cls(list(models), spark.sparkContext.broadcast(dict(models)))

    @classmethod
    def from_table(
        cls, models: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
    ) -> "ModelShelf":
        """Build the lookup from stored models, estimating their size before collecting any."""
        value_count = (size("centre") + size("classes") + 1) * (size("hidden_bias") + 2)
        sizes = dict(
            models.select("model_id", value_count.cast("bigint") * 8).collect()
        )
        if sum(sizes.values()) > max_bytes:
            return cls._stored(models, list(sizes))
        table = models.toArrow()
        indexed_ids = enumerate(table["model_id"].to_pylist())
        classifiers = {
            model_id: Classifier.from_table(table, i) for i, model_id in indexed_ids
        }
        return cls.of(models.sparkSession, classifiers, max_bytes)

    @classmethod
    def _stored(cls, models: DataFrame, ids: Sequence[int]) -> "ModelShelf":
        spark = models.sparkSession
        ship_package(spark)
        path = new_scratch_path(spark, "models")
        save_table(models, path, partition_by=["model_id"])
        return cls(ids, files.as_uri(spark, path))

    def __getitem__(self, model_id: int) -> Classifier:
        if isinstance(self._place, str):
            return Classifier.from_table(
                pq.read_table(f"{self._place}/model_id={model_id}")
            )
        return self._place.value[model_id]


def load_latest_model(models: DataFrame, name: str) -> Classifier:
    """Load the highest version of ``name`` from a table of stored models."""
    versions = models.where(col("model_name") == name).orderBy(desc("model_version"))
    table = versions.limit(1).toArrow()
    if not table.num_rows:
        raise LookupError(f"there is no model named {name!r}")
    return Classifier.from_table(table)


def describe_models(models: DataFrame) -> DataFrame:
    """Summarise each version's architecture, parameter count and L1 norm, and flag the latest."""
    parameters = concat(
        flatten("hidden_weights"),
        "hidden_bias",
        flatten("output_weights"),
        "output_bias",
    )
    l1_norm = aggregate(parameters, lit(0.0), lambda acc, x: acc + F.abs(x))
    latest_versions = models.groupBy("model_name").agg(
        F.max("model_version").alias("newest")
    )
    summary = models.select(
        "model_name",
        "model_version",
        size("centre").alias("input_width"),
        size("hidden_bias").alias("hidden_units"),
        "activation",
        "classes",
        size(parameters).cast("bigint").alias("parameter_count"),
        l1_norm.alias("absolute_sum"),
    )
    is_latest = col("model_version") == col("newest")
    return (
        summary.join(latest_versions, "model_name")
        .withColumn("is_latest", is_latest)
        .drop("newest")
    )
