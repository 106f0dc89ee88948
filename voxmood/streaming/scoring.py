"""Streaming jobs that score requests and observations with exactly-once output."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from voxmood.functions.network import Classifier
from voxmood.functions.vectors import columns_to_array
from voxmood.operators.features import ROW_KEY
from voxmood.operators.keyed import deduplicate_stream, salted_lookup_join
from voxmood.operators.requests import score_requests
from voxmood.operators.routing import serve_requests
from voxmood.operators.scoring import prediction_column, with_lookup_status
from voxmood.sources.quarantine import AREA, with_area_column
from voxmood.sources.snapshots import SnapshotTable
from voxmood.streaming.sinks import RunningJob, append_stream, merge_stream


def _append_responses(
    responses: DataFrame, folder: str, every: str | None
) -> RunningJob:
    return append_stream(
        with_area_column(responses, col("status") != "scored"), folder, [AREA], every
    )


def score_continuously(
    requests: DataFrame, model: Classifier, folder: str, every: str | None = None
) -> RunningJob:
    """Score all incoming requests with one model, and quarantine rejected requests."""
    return _append_responses(score_requests(requests, model), folder, every)


def serve_continuously(
    requests: DataFrame,
    deployments: DataFrame,
    models: DataFrame,
    folder: str,
    every: str | None = None,
) -> RunningJob:
    """Route each incoming request to a deployment and score it with that deployment's model.

    Traffic splits and models are read at startup. Restart the job to pick up changes.
    """
    return _append_responses(
        serve_requests(requests, deployments, models), folder, every
    )


def score_from_online_store(
    observations: DataFrame,
    store: SnapshotTable,
    model: Classifier,
    folder: str,
    every: str | None = None,
) -> RunningJob:
    """Score each incoming observation with the online store's features at processing time.

    Each clip is looked up and scored once per micro-batch, however many observations reference it.
    """
    prediction = prediction_column(
        observations.sparkSession, model, columns_to_array()
    ).alias("answer")

    def score_batch(batch_df: DataFrame) -> DataFrame:
        features_df = store.read(keys=batch_df.select("filename").distinct())
        scored_df = features_df.select(*ROW_KEY, prediction).select(
            *ROW_KEY, "answer.*"
        )
        return with_lookup_status(
            salted_lookup_join(
                batch_df, scored_df, ["filename"], spread_by=["observation_id"]
            )
        )

    unique_observations = deduplicate_stream(
        observations.select("observation_id", "filename"), "observation_id"
    )
    return merge_stream(
        unique_observations, folder, score_batch, every=every, reads_batch_twice=True
    )
