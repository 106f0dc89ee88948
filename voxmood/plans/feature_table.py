"""Jobs that build the feature table from recordings, update it incrementally and publish it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    map_from_arrays,
    max_by,
    size,
    struct,
    to_date,
    trunc,
    when,
)

from voxmood.functions.clip_names import extract_filename
from voxmood.functions.vectors import FEATURE_COUNT, array_literal
from voxmood.operators.corpus import extract_labelled
from voxmood.operators.features import (
    ROW_KEY,
    get_latest_features,
    add_batch_timestamp,
    unpack_features,
)
from voxmood.operators.keyed import deduplicate, salted_lookup_join
from voxmood.session import run_concurrently
from voxmood.sources.audio_folder import list_audio, read_listed_files, scan_audio
from voxmood.sources.scratch import materialize
from voxmood.sources.snapshots import SnapshotTable
from voxmood.sources.tables import save_table, save_and_reload_table
from voxmood.stores.catalog import Catalog, Entry, job_tags

_REJECTED_SCHEMA = "filepath string, modified_at timestamp_ntz, reasons array<string>, audio_problem string"


def _extract_and_validate(
    files: DataFrame, speakers: DataFrame, sentences: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Extract features in a single pass over the audio and return the valid and rejected rows."""
    extracted_df = extract_labelled(files, speakers, sentences)
    vectors = col("features").cast("array<float>")
    extracted_df = materialize(extracted_df.withColumn("features", vectors))
    is_valid = size("reasons") == 0
    return (
        extracted_df.where(is_valid).select(
            "filepath", "filename", "features", "emotion", "modified_at"
        ),
        extracted_df.where(~is_valid).select(
            "filepath", "modified_at", "reasons", "audio_problem"
        ),
    )


def register_audio_corpus(
    files: DataFrame, catalog: Catalog, name: str, version: str | None = None
) -> Entry:
    """Publish the files' paths and binary content as a version of a Parquet data asset."""
    recordings = files.select("filepath", "modified_at", "content")
    return catalog.publish_version(
        recordings, name, version, "Recordings, one row per file"
    )


def publish_feature_table(
    files: DataFrame,
    speakers: DataFrame,
    sentences: DataFrame,
    catalog: Catalog,
    asset_name: str,
    job_id: str | None = None,
) -> Entry:
    """Publish the labelled features of all valid files as the asset's next version.

    Invalid files and their rejection reasons are recorded in the table referenced by the entry's
    ``quarantine`` tag. Nothing is visible until the last step, and a restart with the same
    ``job_id`` returns the already published version, if there is one.
    """
    if existing_entry := catalog.registered_by(job_id, "data", asset_name):
        return existing_entry
    valid_df, rejected_df = _extract_and_validate(files, speakers, sentences)
    quarantine_path = catalog.new_folder("quarantine", asset_name)
    save_table(rejected_df, quarantine_path)
    return catalog.publish_version(
        add_batch_timestamp(unpack_features(valid_df)),
        asset_name,
        description="Chroma, mel and MFCC features of each recording",
        tags={"quarantine": quarantine_path, **job_tags(job_id)},
    )


def audio_to_feature_table(
    audio_folder: str,
    asset_name: str,
    output_folder: str,
    speakers: DataFrame,
    sentences: DataFrame,
    job_id: str | None = None,
    manifest: DataFrame | None = None,
) -> Entry:
    """Run ``publish_feature_table`` on a WAV folder, using the catalog in ``output_folder``."""
    spark = speakers.sparkSession
    files = scan_audio(spark, audio_folder, manifest)
    catalog = Catalog(spark, output_folder)
    return publish_feature_table(
        files, speakers, sentences, catalog, asset_name, job_id
    )


def _get_latest_recordings(rows: DataFrame) -> DataFrame:
    recording = struct("filepath", "features", "emotion", "modified_at")
    latest_df = rows.groupBy("filename").agg(
        max_by(recording, struct("modified_at", "filepath")).alias("winner"),
        F.min("first_delivery").alias("first_delivery"),
        F.max("last_delivery").alias("last_delivery"),
    )
    return latest_df.select("filename", "winner.*", "first_delivery", "last_delivery")


class CurrentFeatureTable:
    """Features of the latest valid recording per filename, updated with each delivery."""

    def __init__(
        self, spark: SparkSession, root: str, speakers: DataFrame, sentences: DataFrame
    ):
        self._spark = spark
        self._codes = (speakers, sentences)
        self._table = SnapshotTable(
            spark, f"{root}/features", merge=_get_latest_recordings
        )
        self.quarantine = SnapshotTable(
            spark,
            f"{root}/quarantine",
            _REJECTED_SCHEMA,
            merge=lambda rows: rows.distinct(),
        )

    def merge(self, files: DataFrame, delivery: int) -> None:
        """Extract features from the given files only and upsert them. This is idempotent."""
        valid_df, rejected_df = _extract_and_validate(files, *self._codes)
        delivery_col = lit(delivery).cast("bigint")
        updates_df = valid_df.withColumns(
            {"first_delivery": delivery_col, "last_delivery": delivery_col}
        )
        run_concurrently(
            self._spark,
            lambda: self.quarantine.write(rejected_df),
            lambda: self._table.write(updates_df),
        )

    def merge_new_files(self, audio_folder: str, delivery: int) -> None:
        """Upsert the files in a folder that could change the table, without opening the rest."""
        version_cols = ["modified_at", "filepath"]
        listing = list_audio(self._spark, audio_folder)
        new_files = listing.join(self.quarantine.read(), version_cols, "left_anti")
        if self._table.snapshot().number:
            existing_df = self._table.read().select(
                "filename", struct(*version_cols).alias("held")
            )
            candidates_df = new_files.withColumn(
                "filename", extract_filename(col("filepath"))
            )
            new_files = salted_lookup_join(
                candidates_df, existing_df, ["filename"], spread_by=["filepath"]
            ).where(col("held").isNull() | (struct(*version_cols) > col("held")))
        self.merge(read_listed_files(materialize(new_files), audio_folder), delivery)

    def read(self) -> DataFrame:
        return unpack_features(self._table.read())

    def changes_since(self, delivery: int) -> DataFrame:
        """Return all rows with their change type since ``delivery`` (inclusive) as ``outcome``."""
        outcome = (
            when(col("first_delivery") >= delivery, "inserted")
            .when(col("last_delivery") >= delivery, "updated")
            .otherwise("kept")
        )
        return self.read().withColumn("outcome", outcome)


def export_snapshot(
    history: DataFrame, path: str, batch_time: datetime | None = None
) -> DataFrame:
    """Write the latest features per filename, without labels, in columns ``0`` to ``179``.

    Every row's ``timestamp`` is ``batch_time``, which defaults to the start of the run.
    """
    latest_df = get_latest_features(history).select("features", "filename")
    snapshot_df = add_batch_timestamp(latest_df, batch_time, "timestamp")
    return save_and_reload_table(
        unpack_features(snapshot_df, list(map(str, range(FEATURE_COUNT)))), path
    )


def publish_weekly_versions(
    history: DataFrame, catalog: Catalog, asset_name: str
) -> list[str]:
    """Publish each week of a feature history as the asset's next version; return the versions."""
    week = trunc(to_date("feature_ts"), "week")
    week_starts = sorted(
        str(week_start) for (week_start,) in history.select(week).distinct().collect()
    )
    prefix, separator, first_patch = (
        catalog.next_version("data", asset_name).lstrip("v").rpartition(".")
    )
    versions = [
        f"v{prefix}{separator}{int(first_patch) + offset}"
        for offset in range(len(week_starts))
    ]
    version_by_week = map_from_arrays(
        array_literal(week_starts, "date"), array_literal(versions, "string")
    )
    catalog.publish_versions(
        deduplicate(history, ROW_KEY).withColumn("version", version_by_week[week]),
        asset_name,
        {
            version: f"Features of the week of {day}"
            for version, day in zip(versions, week_starts)
        },
    )
    return versions
