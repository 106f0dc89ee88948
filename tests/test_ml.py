from statistics import fmean

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler

from tests.support import sorted_tuples
from voxmood.functions.vectors import FEATURE_NAMES
from voxmood.ml import EmotionClassifier
from voxmood.operators.features import unpack_features
from voxmood.operators.sampling import select_split, train_test_split
from voxmood.queries.inputs import examples


def test_classifier_fits_saves_and_loads_in_pipeline(spark, data_dir, tmp_path):
    df = unpack_features(train_test_split(examples(spark, data_dir)))
    assembler = VectorAssembler(inputCols=list(FEATURE_NAMES), outputCol="vector")
    classifier = EmotionClassifier(featuresCol="vector", predictionCol="heard")
    overrides = {classifier.settings: {"hidden_units": 32, "max_epochs": 20}}
    pipeline = Pipeline(stages=[assembler, classifier])
    model = pipeline.fit(select_split(df, "train"), overrides)
    assert model.stages[1].classifier.hidden_weights.shape == (180, 32)

    model.save(str(tmp_path / "model"))
    before, after = (
        sorted_tuples(
            pipeline_model.transform(select_split(df, "test")),
            "emotion",
            "heard",
            "probability",
        )
        for pipeline_model in (model, PipelineModel.load(str(tmp_path / "model")))
    )
    assert before == after
    assert fmean(emotion == predicted for emotion, predicted, _ in after) > 0.6
