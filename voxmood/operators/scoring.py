"""Inference with fitted classifiers on unscaled feature vectors."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, when
from pyspark.sql.types import StructType

from voxmood.functions.arrow import to_matrix
from voxmood.functions.network import Classifier
from voxmood.operators.keyed import broadcast_if_small
from voxmood.operators.metrics import confusion_counts, macro_scores
from voxmood.operators.models import ModelShelf

_PREDICTION_SCHEMA = "prediction string, probability double"


def prediction_column(
    spark: SparkSession, model: Classifier, features: Column
) -> Column:
    """Return a struct column with the ``prediction`` and ``probability`` for each feature vector.

    Both fields are null if the vector is null or contains a null, NaN or infinity.
    """
    model_store = ModelShelf.of(spark, {0: model})
    num_features = model.input_width

    @arrow_udf(_PREDICTION_SCHEMA)
    def classify(vectors: pa.Array) -> pa.Array:
        outputs = model_store[0].classify(to_matrix(vectors, num_features))
        return pa.StructArray.from_arrays(outputs, ["prediction", "probability"])

    return classify(features)


def predict(df: DataFrame, model: Classifier) -> DataFrame:
    """Replace the ``features`` column with ``prediction`` and ``probability`` columns."""
    prediction = prediction_column(df.sparkSession, model, col("features"))
    return (
        df.withColumn("features", prediction).select("*", "features.*").drop("features")
    )


def _predict(
    df: DataFrame, model_store: ModelShelf, model_id: Column | None
) -> DataFrame:
    """Score each row with the model selected by ``model_id``, or with all models if it is None."""
    passthrough_schema = df.drop("features").schema
    prediction_schema = StructType.fromDDL(f"model_id bigint, {_PREDICTION_SCHEMA}")
    schema = StructType(passthrough_schema.fields + prediction_schema.fields)
    has_model_id = model_id is not None

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key in (
                batch["_model"].unique().to_pylist()
                if has_model_id
                else model_store.ids
            ):
                rows = (
                    batch.filter(pc.equal(batch["_model"], key))
                    if has_model_id
                    else batch
                )
                model = model_store[key]
                outputs = model.classify(to_matrix(rows["features"], model.input_width))
                columns = [
                    *rows.select(passthrough_schema.names).columns,
                    pa.repeat(key, len(rows)),
                    *outputs,
                ]
                yield pa.record_batch(columns, names=schema.names)

    return (df.withColumn("_model", model_id) if has_model_id else df).mapInArrow(
        score_batches, schema
    )


def predict_with_all_models(df: DataFrame, model_store: ModelShelf) -> DataFrame:
    """Like ``predict``, but once per ``model_id``. Features are transferred to Python only once."""
    return _predict(df, model_store, None)


def predict_by_model_id(
    df: DataFrame, model_store: ModelShelf, model_id: Column
) -> DataFrame:
    """Like ``predict``, but score each row with the model selected by ``model_id``."""
    return _predict(df, model_store, model_id).drop("model_id")


def _model_names(models: DataFrame) -> DataFrame:
    return broadcast_if_small(models.select("model_id", "model_name", "model_version"))


def predict_stored_models(df: DataFrame, models: DataFrame) -> DataFrame:
    """Score every row with every version in a table of stored models."""
    predictions = predict_with_all_models(df, ModelShelf.from_table(models))
    return predictions.join(_model_names(models), "model_id").drop("model_id")


def evaluate_stored_models(examples: DataFrame, models: DataFrame) -> DataFrame:
    """Compute accuracy and macro scores for every stored model version on the same examples."""
    model_store = ModelShelf.from_table(models)
    predictions = predict_with_all_models(
        examples.select("emotion", "features"), model_store
    )
    scores = macro_scores(
        confusion_counts(predictions, ["model_id"], "prediction"), ["model_id"]
    )
    return _model_names(models).join(scores, "model_id")


def with_lookup_status(df: DataFrame) -> DataFrame:
    """Add ``status`` to observations that were joined with ``feature_ts`` and ``prediction``."""
    status = (
        when(col("feature_ts").isNull(), "no_features")
        .when(col("prediction").isNull(), "bad_features")
        .otherwise("scored")
    )
    return df.withColumn("status", status)
