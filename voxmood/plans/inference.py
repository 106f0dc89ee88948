"""Batch inference jobs that apply the latest version of a stored model and write predictions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from voxmood.operators.audio import extract_features
from voxmood.operators.features import ROW_KEY, pack_features
from voxmood.operators.models import load_latest_model
from voxmood.operators.requests import score_requests
from voxmood.operators.scoring import predict, with_lookup_status
from voxmood.operators.temporal import as_of_join
from voxmood.sources.quarantine import write_with_quarantine
from voxmood.sources.scratch import materialize
from voxmood.sources.tables import save_and_reload_table


def score_logged_requests(
    requests: DataFrame, models: DataFrame, model_name: str, output_folder: str
) -> DataFrame:
    """Score each request once. Rejected requests are quarantined with their bodies."""
    responses = score_requests(requests, load_latest_model(models, model_name))
    return write_with_quarantine(responses, col("status") != "scored", output_folder)


def classify_recordings(
    files: DataFrame, models: DataFrame, model_name: str, output_folder: str
) -> DataFrame:
    """Classify each file using only its audio; ``status`` is ``scored`` or ``unreadable``."""
    clips = extract_features(files.select("filepath", "content"), on_error="null")
    status = when(col("audio_problem").isNull(), "scored").otherwise("unreadable")
    predictions = predict(clips, load_latest_model(models, model_name))
    return save_and_reload_table(
        predictions.withColumn("status", status), output_folder
    )


def score_observations(
    observations: DataFrame,
    history: DataFrame,
    models: DataFrame,
    model_name: str,
    output_folder: str,
) -> DataFrame:
    """Score each distinct observation using point-in-time features.

    Feature rows are scored map-side and only the predictions enter the as-of join. This avoids
    shuffling feature vectors and rescoring frequently observed clips.
    """
    vectors = pack_features(history).select(*ROW_KEY, "features")
    predictions = materialize(predict(vectors, load_latest_model(models, model_name)))
    distinct_observations = observations.select(
        "observation_id", "filename", "observed_at"
    ).distinct()
    return save_and_reload_table(
        with_lookup_status(as_of_join(distinct_observations, predictions)),
        output_folder,
    )
