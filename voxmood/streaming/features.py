"""Streaming jobs that extract and update features as their input arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, localtimestamp

from voxmood.functions.clip_names import extract_filename
from voxmood.operators.audio import extract_features
from voxmood.operators.features import unpack_features
from voxmood.operators.keyed import deduplicate_stream, newest_per_key
from voxmood.operators.temporal import recent_activity
from voxmood.sources.quarantine import AREA, with_area_column
from voxmood.sources.snapshots import DEFAULT_NUM_BUCKETS, SnapshotTable
from voxmood.streaming.sinks import (
    RunningJob,
    append_stream,
    merge_stream,
    open_output_table,
)


def extract_continuously(
    recordings: DataFrame, folder: str, every: str | None = None
) -> RunningJob:
    """Append the features of each incoming recording; quarantine those that cannot be read."""
    clips = extract_features(recordings, on_error="null").withColumns(
        {"filename": extract_filename(col("filepath")), "feature_ts": localtimestamp()}
    )
    feature_rows = with_area_column(
        unpack_features(clips), col("audio_problem").isNotNull()
    )
    return append_stream(feature_rows, folder, [AREA], every)


def _get_latest_features(feature_rows: DataFrame) -> DataFrame:
    return newest_per_key(feature_rows, ["filename"], ["feature_ts"])


def open_online_store(
    spark: SparkSession, folder: str, buckets: int = DEFAULT_NUM_BUCKETS
) -> SnapshotTable:
    """Open the table of latest features per filename that ``materialize_online`` maintains.

    A lookup reads only its filenames' buckets, so size a new store's ``buckets`` at ~100 MB each.
    """
    return open_output_table(
        spark, folder, _get_latest_features, bucket_by="filename", buckets=buckets
    )


def materialize_online(
    feature_rows: DataFrame,
    folder: str,
    every: str | None = None,
    buckets: int = DEFAULT_NUM_BUCKETS,
) -> RunningJob:
    """Upsert incoming feature rows by filename. A late, older row never replaces a newer one."""
    table_options = {"bucket_by": "filename", "buckets": buckets}
    return merge_stream(
        feature_rows, folder, merge=_get_latest_features, every=every, **table_options
    )


def track_recent_activity(
    requests: DataFrame, folder: str, every: str | None = None
) -> RunningJob:
    """Count each caller's requests per five-minute sliding window, deduplicating retries."""

    def merge_window_counts(window_counts: DataFrame) -> DataFrame:
        return window_counts.groupBy("caller_id", "window_end").agg(
            F.sum("request_count").alias("request_count"),
            F.max("last_requested_at").alias("last_requested_at"),
        )

    request_events = requests.select("request_id", "caller_id", "requested_at")
    unique_requests = deduplicate_stream(
        request_events.where(col("caller_id").isNotNull()), "request_id"
    )
    return merge_stream(
        unique_requests, folder, recent_activity, merge_window_counts, every
    )
