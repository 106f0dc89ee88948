"""Parse speaker, sentence, emotion and instance codes from clip names like ``07c03_take2_Wb``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    create_map,
    lit,
    substring,
    substring_index,
    try_element_at,
    when,
)

# Maps the emotion codes in clip names to their German labels.
EMOTIONS = {
    "W": "wut",
    "L": "langeweile",
    "E": "ekel",
    "A": "angst",
    "F": "freude",
    "T": "trauer",
    "N": "neutral",
}


def extract_filename(filepath: Column) -> Column:
    """Return the file name before the first dot. Copies and retakes of a clip share this name."""
    return substring_index(filepath, ".", 1)


def _substring_or_null(filename: Column, start: int, length: int) -> Column:
    """Return a substring, or null if the name is too short. Negative ``start`` counts from the end."""
    min_length = -start if start < 0 else start + length - 1
    return when(F.length(filename) >= min_length, substring(filename, start, length))


def speaker_code(filename: Column) -> Column:
    return _substring_or_null(filename, 1, 2)


def sentence_code(filename: Column) -> Column:
    return _substring_or_null(filename, 3, 3)


def emotion_code(filename: Column) -> Column:
    return _substring_or_null(filename, -2, 1)


def instance_code(filename: Column) -> Column:
    return _substring_or_null(filename, -1, 1)


def emotion_label(code: Column) -> Column:
    """Look up the label for a case-sensitive emotion code, returning null for unknown codes."""
    label_map = create_map(*(lit(item) for pair in EMOTIONS.items() for item in pair))
    return try_element_at(label_map, code)
