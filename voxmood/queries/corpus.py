"""Queries on recording filenames and the metadata they encode."""

from pyspark.sql import DataFrame, SparkSession

from voxmood.functions.clip_names import EMOTIONS
from voxmood.operators import corpus
from voxmood.operators.features import ROW_KEY
from voxmood.operators.keyed import deduplicate
from voxmood.queries.inputs import read_lookup_tables
from voxmood.sources.scratch import new_scratch_path
from voxmood.sources.tables import read_table, save_and_reload_table

_EMOTIONS_SQL = (
    f"(VALUES {', '.join(map(str, EMOTIONS.items()))}) emotions(emotion_code, emotion)"
)

CLIP_NAMES_SQL = """
    SELECT filepath, split_part(filepath, '.', 1) AS filename,
           CASE WHEN length(filename) >= 2 THEN filename[1:2] END AS speaker_id,
           CASE WHEN length(filename) >= 5 THEN filename[3:5] END AS sentence_id,
           CASE WHEN length(filename) >= 2 THEN filename[-2] END AS emotion_code,
           CASE WHEN length(filename) >= 1 THEN filename[-1] END AS instance
    FROM (SELECT filepath FROM audio_files)
"""


def parse_clip_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each filename into speaker, sentence, emotion code and instance, without validation."""
    return corpus.parse_clip_names(
        read_table(spark, data_dir, "audio_files").select("filepath")
    )


CLIP_METADATA_SQL = f"""
    SELECT filepath, clips.filename, gender, age, text_de, text_en, emotion,
           speakers.speaker_id IS NOT NULL AND sentences.sentence_id IS NOT NULL
               AND emotion IS NOT NULL AS all_known
    FROM ({CLIP_NAMES_SQL}) clips
    LEFT JOIN speakers ON speakers.speaker_id = clips.speaker_id
    LEFT JOIN sentences ON sentences.sentence_id = clips.sentence_id
    LEFT JOIN {_EMOTIONS_SQL} USING (emotion_code)
"""


def clip_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each file's speaker, sentence and emotion. Unknown codes produce nulls."""
    files = read_table(spark, data_dir, "audio_files")
    clips = corpus.add_clip_metadata(
        files, *read_lookup_tables(spark, data_dir), on_unknown="null"
    )
    return clips.select(
        "filepath",
        "filename",
        "gender",
        "age",
        "text_de",
        "text_en",
        "emotion",
        "all_known",
    )


def validate_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all rejection reasons for each file ahead of the expensive feature extraction."""
    files = read_table(spark, data_dir, "audio_files")
    return corpus.validate_corpus(files, *read_lookup_tables(spark, data_dir))


LABELLED_FEATURES_SQL = f"""
    SELECT DISTINCT stored.filename, feature_ts, emotions.emotion, gender, age,
           emotions.emotion IS DISTINCT FROM stored.emotion AS label_changed, feature0
    FROM clip_features stored
    LEFT JOIN speakers ON speaker_id = stored.filename[1:2]
    LEFT JOIN {_EMOTIONS_SQL} ON emotion_code = stored.filename[-2]
"""


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature rows with labels and speaker metadata derived from their filenames."""
    features_df = deduplicate(read_table(spark, data_dir, "clip_features"), ROW_KEY)
    labelled_df = corpus.attach_labels(
        features_df, read_table(spark, data_dir, "speakers")
    )
    stored_df = save_and_reload_table(labelled_df, new_scratch_path(spark, "labelled"))
    return stored_df.select(
        *ROW_KEY, "emotion", "gender", "age", "label_changed", "feature0"
    )
