"""Queries on audio content. Unreadable files produce no rows unless stated otherwise."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from voxmood.functions.times import timestamp_literal
from voxmood.functions.vectors import feature_family
from voxmood.operators import audio
from voxmood.operators.corpus import emotion_profile, emotion_spectra
from voxmood.operators.features import explode_features
from voxmood.plans.feature_table import CurrentFeatureTable
from voxmood.queries.inputs import (
    PREVIEW_FEATURES,
    read_lookup_tables,
    read_repartitioned_stream,
    read_repartitioned_table,
)
from voxmood.sources.quarantine import get_results
from voxmood.sources.scratch import new_scratch_path
from voxmood.sources.tables import save_and_reload_table
from voxmood.streaming.features import extract_continuously

SECOND_BATCH_START = datetime(2025, 4, 1)


def _read_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned_table(spark, data_dir, "audio_files").select(
        "filepath", "content"
    )


def decode_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the decoded samples and return each file's readability flag and sample range."""
    decoded_df = audio.decode_audio(_read_recordings(spark, data_dir), on_error="null")
    stored_df = save_and_reload_table(decoded_df, new_scratch_path(spark, "samples"))
    summary_cols = stored_df.drop("filepath", "samples", "audio_problem").columns
    return stored_df.select(
        "filepath", col("audio_problem").isNull().alias("readable"), *summary_cols
    )


def stft_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each clip's spectrogram and return a summary of each frame's magnitudes."""
    frames = audio.stft_frames(_read_recordings(spark, data_dir), packed=True)
    # Magnitudes rarely repeat, so only a codec with entropy coding can compress them.
    stored_df = save_and_reload_table(
        frames, new_scratch_path(spark, "frames"), compression="zstd"
    )
    return stored_df.drop("magnitudes")


def pool_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each clip's long-term average spectrum: the mean over frames per frequency bin."""
    return audio.mean_spectrum(_read_recordings(spark, data_dir)).drop("sample_rate")


def estimate_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each clip's deviation from standard pitch, in cents."""
    return audio.estimate_tuning(_read_recordings(spark, data_dir))


def chroma_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean strength of each clip's 12 pitch classes, from C to B."""
    clips = audio.chroma_features(_read_recordings(spark, data_dir))
    return explode_features(clips, ["filepath"], "pitch_class", "strength")


def mel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean power in each clip's 128 mel bands."""
    clips = audio.mel_features(_read_recordings(spark, data_dir))
    return explode_features(clips, ["filepath"], "band", "power")


def mfcc_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the means of each clip's 40 mel-frequency cepstral coefficients."""
    clips = audio.mfcc_features(_read_recordings(spark, data_dir))
    return explode_features(clips, ["filepath"], "coefficient", "value")


def extract_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all 180 features and their feature families for every clip, labelled or not."""
    features_df = explode_features(
        audio.extract_features(_read_recordings(spark, data_dir)), ["filepath"]
    )
    family = feature_family(col("feature_index")).alias("family")
    return features_df.select("filepath", "feature_index", family, "value")


def emotion_acoustic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clip count, duration, mel power and the first MFCC by emotion."""
    return emotion_profile(_read_recordings(spark, data_dir))


def emotion_average_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each emotion's spectra, grouping by sample rate so that frequency bins align."""
    return emotion_spectra(_read_recordings(spark, data_dir))


def extract_features_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming feature extraction and return a preview of the resulting table."""
    recordings = read_repartitioned_stream(spark, data_dir, "audio_files")
    table = extract_continuously(
        recordings, new_scratch_path(spark, "extraction")
    ).result()
    return get_results(table).select("filepath", "filename", *PREVIEW_FEATURES)


def refresh_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from one batch, upsert a second and return each row's outcome."""
    files = read_repartitioned_table(spark, data_dir, "audio_files")
    folder = new_scratch_path(spark, "feature-table")
    table = CurrentFeatureTable(spark, folder, *read_lookup_tables(spark, data_dir))
    is_first_batch = col("modified_at") < timestamp_literal(SECOND_BATCH_START)
    table.merge(files.where(is_first_batch), delivery=1)
    table.merge(files.where(~is_first_batch), delivery=2)
    changes = table.changes_since(delivery=2)
    return changes.select(
        "filename", "filepath", "emotion", "outcome", *PREVIEW_FEATURES
    )
