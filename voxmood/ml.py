"""The classifier as a ``pyspark.ml`` stage, for use in MLlib's pipelines and validators."""

from dataclasses import replace

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame

from voxmood.functions.network import FINAL_NETWORK, Classifier
from voxmood.functions.vectors import all_finite
from voxmood.operators.scoring import prediction_column
from voxmood.operators.training import Sharding, TrainingRows, fit_mlp
from voxmood.sources.scratch import materialize


class _FeaturesMixin(
    HasFeaturesCol,
    HasPredictionCol,
    HasProbabilityCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    def _features(self, dataset: DataFrame) -> Column:
        name = self.getFeaturesCol()
        is_vector = isinstance(dataset.schema[name].dataType, VectorUDT)
        return vector_to_array(dataset[name]) if is_vector else dataset[name]


class EmotionModel(Model, _FeaturesMixin):
    """Adds the predicted label and its probability to rows of unscaled features."""

    network = Param(Params._dummy(), "network", "the scaler, classes and weights")

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    @property
    def classifier(self) -> Classifier:
        """The underlying ``Classifier``, as used by the model registry and the scoring jobs."""
        return Classifier.from_row(self.getOrDefault(self.network))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        result = prediction_column(
            dataset.sparkSession, self.classifier, self._features(dataset)
        )
        return dataset.withColumns(
            {
                self.getPredictionCol(): result["prediction"],
                self.getProbabilityCol(): result["probability"],
            }
        )


class EmotionClassifier(Estimator, _FeaturesMixin, HasLabelCol):
    """Fits a scaler and an MLP to string labels, using only labeled rows with finite features."""

    keyCol = Param(
        Params._dummy(), "keyCol", "a unique column, which fixes the order of the rows"
    )
    scaler = Param(Params._dummy(), "scaler", "standard or minmax")
    settings = Param(
        Params._dummy(), "settings", "changes to the final network's settings"
    )
    shards = Param(
        Params._dummy(), "shards", "the number of tasks whose networks are averaged"
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(
            keyCol="filename", labelCol="emotion", scaler="standard", settings={}
        )
        self._setDefault(shards=Sharding.shards)
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> EmotionModel:
        features = self._features(dataset).cast("array<float>")
        label = dataset[self.getLabelCol()].cast("string")
        examples_df = dataset.where(label.isNotNull() & all_finite(features)).select(
            dataset[self.getOrDefault(self.keyCol)].cast("string").alias("filename"),
            label.alias("emotion"),
            features.alias("features"),
        )
        classifier = fit_mlp(
            TrainingRows.of(
                materialize(examples_df), Sharding(self.getOrDefault(self.shards))
            ),
            replace(FINAL_NETWORK, **self.getOrDefault(self.settings)),
            self.getOrDefault(self.scaler),
        )
        return self._copyValues(EmotionModel(network=classifier.to_row()))
