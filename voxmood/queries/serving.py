"""Queries that apply the stored models to features, recordings, observations and requests."""

from pyspark.sql import DataFrame, SparkSession

from voxmood.operators import routing, scoring
from voxmood.operators.drift import compute_feature_drift
from voxmood.operators.features import get_latest_features
from voxmood.operators.models import load_latest_model
from voxmood.plans import inference
from voxmood.plans.training import advance_rollouts
from voxmood.queries.inputs import (
    NAMES,
    create_empty_workspace,
    examples,
    read_repartitioned_stream,
    read_repartitioned_table,
)
from voxmood.sources.scratch import materialize, new_scratch_path
from voxmood.sources.tables import read_table, stream_table, save_and_reload_table
from voxmood.streaming.accuracy import track_served_accuracy
from voxmood.streaming.features import open_online_store
from voxmood.streaming.scoring import (
    score_continuously,
    score_from_online_store,
    serve_continuously,
)

_RESPONSE_COLUMNS = ("request_id", "position", "status", "prediction")
_OBSERVATION_RESULT_COLUMNS = ("observation_id", "feature_ts", "status", "prediction")


def _models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_models")


def predict_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each clip's latest features with every stored model version."""
    latest_features = get_latest_features(read_table(spark, data_dir, "clip_features"))
    predictions = scoring.predict_stored_models(
        latest_features.select("filename", "features"), _models(spark, data_dir)
    )
    return predictions.select(
        "filename", "model_name", "model_version", "prediction", "probability"
    )


def evaluate_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each stored model version on the current examples."""
    scores = scoring.evaluate_stored_models(
        examples(spark, data_dir), _models(spark, data_dir)
    )
    return scores.withColumnRenamed("row_count", "example_count").drop(
        "model_id", "label_count"
    )


def classify_audio_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each recording from its raw audio bytes with the latest classifier."""
    audio_files = read_repartitioned_table(spark, data_dir, "audio_files")
    output_path = new_scratch_path(spark, "labels")
    predictions = inference.classify_recordings(
        audio_files, _models(spark, data_dir), NAMES.model, output_path
    )
    return predictions.select("filepath", "status", "prediction")


def batch_inference_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each observation with the latest classifier, using point-in-time features."""
    predictions = inference.score_observations(
        read_table(spark, data_dir, "observations"),
        read_table(spark, data_dir, "clip_features"),
        _models(spark, data_dir),
        NAMES.model,
        new_scratch_path(spark, "answers"),
    )
    return predictions.select(*_OBSERVATION_RESULT_COLUMNS)


def online_lookup_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the online store, then score the observation stream using clip feature lookups."""
    store = open_online_store(spark, new_scratch_path(spark, "online-store"))
    store.write(read_table(spark, data_dir, "clip_features").drop("emotion"))
    model = load_latest_model(_models(spark, data_dir), NAMES.model)
    observations = stream_table(spark, data_dir, "observations")
    job = score_from_online_store(
        observations, store, model, new_scratch_path(spark, "answers")
    )
    return job.result().select(*_OBSERVATION_RESULT_COLUMNS)


def score_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all logged JSON requests with the latest classifier."""
    responses = inference.score_logged_requests(
        read_repartitioned_table(spark, data_dir, "scoring_requests"),
        _models(spark, data_dir),
        NAMES.model,
        new_scratch_path(spark, "answers"),
    )
    return responses.select(*_RESPONSE_COLUMNS)


def score_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the JSON request stream and score it with the latest classifier."""
    requests = read_repartitioned_stream(spark, data_dir, "scoring_requests")
    model = load_latest_model(_models(spark, data_dir), NAMES.model)
    job = score_continuously(requests, model, new_scratch_path(spark, "answers"))
    return job.result().select(*_RESPONSE_COLUMNS)


ROUTES_SQL = """
    SELECT DISTINCT request_id, request.endpoint,
           CASE WHEN target.deployment IS NULL THEN 'unroutable'
                WHEN request.deployment IS NULL THEN 'weighted' ELSE 'named' END AS route,
           target.deployment
    FROM (
        SELECT *, ('0x' || md5('traffic:0:' || request_id)[1:15])::BIGINT % 100 AS slot
        FROM scoring_requests
    ) request
    LEFT JOIN (
        SELECT *, sum(traffic_percent) OVER (PARTITION BY endpoint ORDER BY deployment) AS up_to
        FROM deployments
    ) target ON target.endpoint = request.endpoint AND coalesce(
        target.deployment = request.deployment, slot >= up_to - traffic_percent AND slot < up_to
    )
"""


def route_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each request to its named deployment, or by traffic weight if none is specified."""
    requests = read_table(spark, data_dir, "scoring_requests")
    distinct_requests = requests.select(
        "request_id", "endpoint", "deployment"
    ).distinct()
    routed_requests = routing.route_traffic(
        distinct_requests, read_table(spark, data_dir, "deployments")
    )
    return routed_requests.select("request_id", "endpoint", "route", "deployment")


def serve_blue_green_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the request stream across the deployments, each with its own model."""
    job = serve_continuously(
        read_repartitioned_stream(spark, data_dir, "scoring_requests"),
        read_table(spark, data_dir, "deployments"),
        _models(spark, data_dir),
        new_scratch_path(spark, "answers"),
    )
    return job.result().select(
        "request_id", "position", "status", "deployment", "prediction"
    )


def blue_green_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the blue and green models' predictions on each endpoint's requests."""
    return routing.blue_green_agreement(
        read_repartitioned_table(spark, data_dir, "scoring_requests"),
        read_table(spark, data_dir, "deployments"),
        _models(spark, data_dir),
    )


def shift_green_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance each rollout based on blue and green model performance on the held-out examples."""
    workspace = create_empty_workspace(spark)
    workspace.models.register_all(_models(spark, data_dir))
    workspace.deployments.adopt(read_table(spark, data_dir, "deployments"))
    return advance_rollouts(examples(spark, data_dir), workspace)


def served_accuracy_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployment's weekly accuracy from the request and label streams."""
    job = track_served_accuracy(
        read_repartitioned_stream(spark, data_dir, "scoring_requests"),
        stream_table(spark, data_dir, "request_labels"),
        read_table(spark, data_dir, "deployments"),
        _models(spark, data_dir),
        new_scratch_path(spark, "served-accuracy"),
    )
    return job.result()


def monitor_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly feature drift per endpoint, using the examples as the baseline."""
    requests = read_repartitioned_table(spark, data_dir, "scoring_requests")
    report = compute_feature_drift(requests, materialize(examples(spark, data_dir)))
    return save_and_reload_table(report, new_scratch_path(spark, "drift"))
