"""Parse clip metadata from corpus filenames and validate files for feature extraction."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    raise_error,
    when,
)

from voxmood.functions import clip_names
from voxmood.functions.vectors import FAMILY_SIZES
from voxmood.operators.audio import (
    check_audio,
    extract_features,
    mean_spectrum,
    pool_frames,
)
from voxmood.operators.features import unpack_features
from voxmood.operators.keyed import broadcast_if_small, newest_per_key

OnUnknown = Literal["error", "null", "drop"]

_CODE_FIELDS = ("speaker", "sentence", "emotion")


def parse_clip_names(files: DataFrame) -> DataFrame:
    """Add ``filename`` and the four codes parsed from it. Codes that cannot be parsed are null."""
    filename = clip_names.extract_filename(col("filepath"))
    return files.withColumns(
        {
            "filename": filename,
            "speaker_id": clip_names.speaker_code(filename),
            "sentence_id": clip_names.sentence_code(filename),
            "emotion_code": clip_names.emotion_code(filename),
            "instance": clip_names.instance_code(filename),
        }
    )


def _handle_unknown_codes(
    df: DataFrame, field: str, is_matched: Column, on_unknown: OnUnknown
) -> DataFrame:
    """Flag successful lookups in ``<field>_known`` and apply ``on_unknown`` to unmatched rows."""
    df = df.withColumn(f"{field}_known", is_matched)
    is_known = col(f"{field}_known")
    if on_unknown == "null":
        return df
    if on_unknown == "drop":
        return df.where(is_known)
    if on_unknown == "error":
        file_col = col("filepath" if "filepath" in df.columns else "filename")
        error_expr = raise_error(concat(lit(f"unknown {field} code in "), file_col))
        return df.where(when(is_known, True).otherwise(error_expr))
    raise ValueError(f"on_unknown must be error, null or drop, not {on_unknown!r}")


def _join_lookup_table(
    df: DataFrame, lookup_df: DataFrame, field: str, on_unknown: OnUnknown
) -> DataFrame:
    flagged_lookup_df = broadcast_if_small(lookup_df.withColumn("_found", lit(True)))
    joined_df = df.join(flagged_lookup_df, f"{field}_id", "left")
    return _handle_unknown_codes(
        joined_df, field, col("_found").isNotNull(), on_unknown
    ).drop("_found")


def join_speakers(
    clips_df: DataFrame, speakers_df: DataFrame, on_unknown: OnUnknown = "error"
) -> DataFrame:
    """Join speaker attributes on ``speaker_id`` and add ``speaker_known``."""
    return _join_lookup_table(clips_df, speakers_df, "speaker", on_unknown)


def join_sentences(
    clips_df: DataFrame, sentences_df: DataFrame, on_unknown: OnUnknown = "error"
) -> DataFrame:
    """Join sentence texts on ``sentence_id`` and add ``sentence_known``."""
    return _join_lookup_table(clips_df, sentences_df, "sentence", on_unknown)


def join_emotions(clips_df: DataFrame, on_unknown: OnUnknown = "error") -> DataFrame:
    """Map ``emotion_code`` to its ``emotion`` label and add ``emotion_known``."""
    labeled_df = clips_df.withColumn(
        "emotion", clip_names.emotion_label(col("emotion_code"))
    )
    return _handle_unknown_codes(
        labeled_df, "emotion", col("emotion").isNotNull(), on_unknown
    )


def add_clip_metadata(
    files: DataFrame,
    speakers_df: DataFrame,
    sentences_df: DataFrame,
    on_unknown: OnUnknown = "error",
) -> DataFrame:
    """Add speaker, sentence and emotion metadata, with ``all_known`` set if every code matched.

    By default an unknown code fails the job with the file's path. With ``"null"`` only that code's
    columns are null, and with ``"drop"`` the file is filtered out.
    """
    clips_df = join_speakers(parse_clip_names(files), speakers_df, on_unknown)
    clips_df = join_emotions(
        join_sentences(clips_df, sentences_df, on_unknown), on_unknown
    )
    return clips_df.withColumn(
        "all_known", expr(" AND ".join(f"{field}_known" for field in _CODE_FIELDS))
    )


def _with_rejection_reasons(df: DataFrame) -> DataFrame:
    """Replace the validation flags with an array of rejection ``reasons``."""
    reasons = [
        when(~col(f"{field}_known"), f"unknown_{field}") for field in _CODE_FIELDS
    ]
    reasons.append(when(col("audio_problem").isNotNull(), "unreadable_audio"))
    reasons_df = df.withColumn("reasons", array_compact(array(*reasons)))
    return reasons_df.drop("all_known", *(f"{field}_known" for field in _CODE_FIELDS))


def _with_name_checks(
    files: DataFrame, speakers_df: DataFrame, sentences_df: DataFrame
) -> DataFrame:
    lookup_dfs = speakers_df.select("speaker_id"), sentences_df.select("sentence_id")
    clips_df = add_clip_metadata(files, *lookup_dfs, on_unknown="null")
    return clips_df.drop("speaker_id", "sentence_id", "emotion_code", "instance")


def validate_corpus(
    files: DataFrame, speakers_df: DataFrame, sentences_df: DataFrame
) -> DataFrame:
    """Return one row per ``filepath`` and rejection ``reason``, without decoding any samples."""
    clips_df = _with_name_checks(
        files.select("filepath", "content"), speakers_df, sentences_df
    )
    validated_df = _with_rejection_reasons(check_audio(clips_df))
    return validated_df.select("filepath", explode("reasons").alias("reason"))


def extract_labelled(
    files: DataFrame, speakers_df: DataFrame, sentences_df: DataFrame
) -> DataFrame:
    """Add ``filename``, ``emotion`` and either ``features`` or rejection ``reasons`` to each file."""
    clips_df = _with_name_checks(files, speakers_df, sentences_df)
    return _with_rejection_reasons(
        extract_features(clips_df, on_error="null", only=col("all_known"))
    )


def corpus_summary(listing_df: DataFrame) -> DataFrame:
    """Aggregate ``filepath`` and ``size_bytes`` into one row: counts, total size and first path."""
    per_filename_df = listing_df.groupBy(
        clip_names.extract_filename(col("filepath"))
    ).agg(
        count("*").alias("files"),
        F.sum("size_bytes").alias("bytes"),
        F.min("filepath").alias("example"),
    )
    return per_filename_df.agg(
        coalesce(F.sum("files"), lit(0)).alias("file_count"),
        count("*").alias("filename_count"),
        coalesce(F.sum("bytes"), lit(0)).alias("total_bytes"),
        F.min("example").alias("example_filepath"),
    )


def emotion_profile(files: DataFrame) -> DataFrame:
    """Aggregate readable clips by emotion: count, duration, mean mel power and mean first MFCC."""
    labeled_df = join_emotions(parse_clip_names(files), on_unknown="drop")
    features_df = extract_features(
        labeled_df.select("filepath", "emotion", "content"),
        ["mel", "mfcc"],
        mfcc_count=1,
    )
    num_bands = FAMILY_SIZES["mel"]
    total_power = aggregate(
        F.slice("features", 1, num_bands), lit(0.0), lambda acc, x: acc + x
    )
    return features_df.groupBy("emotion").agg(
        count("*").alias("clip_count"),
        F.sum("seconds").alias("total_seconds"),
        avg(total_power / num_bands).alias("mean_mel_power"),
        avg(col("features")[num_bands]).alias("mean_mfcc0"),
    )


def emotion_spectra(files: DataFrame) -> DataFrame:
    """Compute the unweighted average of the clips' mean spectra per emotion and sample rate."""
    labeled_df = join_emotions(parse_clip_names(files), on_unknown="drop")
    spectra_df = mean_spectrum(labeled_df.select("filepath", "emotion", "content"))
    pooled_df = pool_frames(spectra_df, "mean_spectrum", by=["emotion", "sample_rate"])
    return pooled_df.withColumnsRenamed(
        {"frame_count": "clip_count", "mean": "mean_spectrum"}
    )


def attach_labels(features_df: DataFrame, speakers_df: DataFrame) -> DataFrame:
    """Recompute ``emotion`` and the speaker attributes from each feature row's ``filename``.

    ``label_changed`` flags rows where the new emotion differs from the stored one (null if absent).
    """
    filename = col("filename")
    emotion = clip_names.emotion_label(clip_names.emotion_code(filename))
    stored_emotion = col("emotion") if "emotion" in features_df.columns else lit(None)
    labeled_df = features_df.withColumns(
        {
            "label_changed": ~emotion.eqNullSafe(stored_emotion),
            "emotion": emotion,
            "speaker_id": clip_names.speaker_code(filename),
        }
    )
    return join_speakers(labeled_df, speakers_df, on_unknown="null").drop(
        "speaker_known"
    )


def acoustic_history(files: DataFrame) -> DataFrame:
    """Compute the 180 features per ``filename`` and ``modified_at``, as a feature set transform.

    Readable files are deduplicated on that key, keeping the greatest ``filepath``. Every unreadable
    file keeps a row with null features and the reason in ``problem``.
    """
    features_df = extract_features(
        files.select("filepath", "modified_at", "content"), on_error="null"
    )
    keyed_df = features_df.select(
        clip_names.extract_filename(col("filepath")).alias("filename"),
        "modified_at",
        "filepath",
        col("features").cast("array<float>"),
        col("audio_problem").alias("problem"),
        when(col("audio_problem").isNotNull(), col("filepath")).alias("_unreadable"),
    )
    deduplicated_df = newest_per_key(
        keyed_df, ["filename", "modified_at", "_unreadable"], ["filepath"]
    )
    return unpack_features(deduplicated_df.drop("_unreadable"))
