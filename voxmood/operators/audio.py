"""Extract samples, spectra and acoustic features from a DataFrame of WAV files.

Every operator takes rows with ``filepath`` and ``content``, replaces ``content`` with its output
columns and passes the other columns through. None of them shuffles, so the bytes are decoded in the
task that reads them, and all of them support streaming DataFrames.

``on_error`` controls how a file that is not a complete, mono, integer-PCM WAV is handled:
``"drop"`` skips it, ``"error"`` fails the job with its path, and ``"null"`` keeps it with null
outputs and the reason in ``audio_problem``. With ``mix_down``, multichannel audio is averaged to
mono instead of being rejected.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, unwrap_udt
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, FloatType, StringType, StructType

from voxmood.functions.packed_floats import PackedFloats, join_bytes, split_bytes
from voxmood.functions.spectra import BIN_COUNT, MEL_BANDS, Spectrogram
from voxmood.functions.vectors import FAMILY_SIZES
from voxmood.functions.wav import Pcm, UnreadableAudio, read_pcm
from voxmood.session import ship_package

OnError = Literal["drop", "error", "null"]

_ROWS_PER_BATCH = 1024


def _map_clips(
    files: DataFrame,
    process_clip: Callable[[Pcm], Iterable[tuple]],
    value_schema: str | StructType,
    on_error: OnError = "drop",
    mix_down: bool = False,
    only: Column | None = None,
) -> DataFrame:
    """Emit a row per tuple from ``process_clip``. Files not matching ``only`` are just validated."""
    if on_error not in ("drop", "error", "null"):
        raise ValueError(f"on_error must be drop, error or null, not {on_error!r}")
    passthrough_schema = files.drop("content").schema
    if isinstance(value_schema, str):
        value_schema = StructType.fromDDL(value_schema)
    result_schema = StructType(list(value_schema)).add("audio_problem", StringType())
    output_schema = StructType(passthrough_schema.fields + result_schema.fields)
    arrow_types = to_arrow_schema(result_schema).types
    null_values = (None,) * (len(arrow_types) - 1)

    def generate_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        should_process = batch.column("_wanted").to_pylist()
        for row_index, content in enumerate(batch.column("content")):
            try:
                pcm = read_pcm(memoryview(content.as_buffer() or b""), mix_down)
            except UnreadableAudio as exc:
                if on_error == "error":
                    raise UnreadableAudio(
                        f"{batch['filepath'][row_index]}: {exc}"
                    ) from None
                if on_error == "null":
                    yield row_index, *null_values, str(exc)
                continue
            for values in (
                process_clip(pcm) if should_process[row_index] else [null_values]
            ):
                yield row_index, *values, None

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batched(generate_rows(batch), _ROWS_PER_BATCH):
                row_indices, *values = zip(*rows)
                arrays = (
                    batch.select(passthrough_schema.names)
                    .take(list(row_indices))
                    .columns
                )
                arrays += [
                    pa.array(column, dtype)
                    for column, dtype in zip(values, arrow_types)
                ]
                yield pa.record_batch(arrays, names=output_schema.names)

    ship_package(files.sparkSession)
    flagged_df = files.withColumn("_wanted", lit(True) if only is None else only)
    result_df = flagged_df.mapInArrow(process_batches, output_schema)
    return result_df if on_error == "null" else result_df.drop("audio_problem")


def check_audio(files: DataFrame, mix_down: bool = False) -> DataFrame:
    """Validate each WAV header and return ``sample_rate``, ``sample_count`` and ``audio_problem``."""

    def process_clip(pcm: Pcm):
        yield pcm.sample_rate, pcm.sample_count

    return _map_clips(
        files, process_clip, "sample_rate int, sample_count bigint", "null", mix_down
    )


def decode_audio(
    files: DataFrame, on_error: OnError = "drop", mix_down: bool = False
) -> DataFrame:
    """Decode each clip at its native sample rate, with summary statistics in separate columns."""

    def process_clip(pcm: Pcm):
        full_precision = pcm.samples()
        samples = full_precision.astype(np.float32)
        stats = samples[0], samples[-1], samples.min(), samples.max()
        rms = np.sqrt(full_precision @ full_precision / len(full_precision))
        yield pcm.sample_rate, len(samples), *stats, rms, samples

    schema = (
        "sample_rate int, sample_count bigint, first_sample float, last_sample float, "
        "min_sample float, max_sample float, rms double, samples array<float>"
    )
    return _map_clips(files, process_clip, schema, on_error, mix_down)


def stft_frames(
    files: DataFrame,
    on_error: OnError = "drop",
    mix_down: bool = False,
    packed: bool = False,
) -> DataFrame:
    """Return a row per STFT frame: 1,025 ``magnitudes`` and their sum, max and bin-weighted sum.

    With ``packed``, the same magnitudes are encoded as ``PackedFloats`` to reduce table size.
    """

    def process_clip(pcm: Pcm):
        start_frame = 0
        for block in Spectrogram(pcm).blocks():
            stats = (
                block.sum(axis=1),
                block.max(axis=1),
                block @ np.arange(float(BIN_COUNT)),
            )
            magnitudes = map(split_bytes, block) if packed else block.astype(np.float32)
            yield from zip(
                range(start_frame, start_frame + len(block)), *stats, magnitudes
            )
            start_frame += len(block)

    schema = StructType.fromDDL(
        "frame int, magnitude_sum double, magnitude_max double, weighted_sum double"
    ).add("magnitudes", PackedFloats() if packed else ArrayType(FloatType()))
    return _map_clips(files, process_clip, schema, on_error, mix_down)


def unpack_frames(df: DataFrame, vector_col: str = "magnitudes") -> DataFrame:
    """Unpack ``vector_col`` into a plain array, for SQL or for readers without this library."""
    if not isinstance(df.select(vector_col).schema[0].dataType, PackedFloats):
        return df

    @arrow_udf("array<float>")
    def unpack(vectors: pa.Array) -> pa.Array:
        unpacked = [parts and join_bytes(**parts) for parts in vectors.to_pylist()]
        return pa.array(unpacked, pa.list_(pa.float32()))

    ship_package(df.sparkSession)
    return df.withColumn(vector_col, unpack(unwrap_udt(vector_col)))


def mean_spectrum(
    files: DataFrame, on_error: OnError = "drop", mix_down: bool = False
) -> DataFrame:
    """Compute each clip's ``sample_rate``, ``frame_count`` and ``mean_spectrum``.

    Equivalent to ``stft_frames`` followed by ``pool_frames``, but aggregates within each task.
    """

    def process_clip(pcm: Pcm):
        spectrogram = Spectrogram(pcm)
        total = sum(block.sum(axis=0) for block in spectrogram.blocks())
        yield pcm.sample_rate, spectrogram.frame_count, total / spectrogram.frame_count

    schema = "sample_rate int, frame_count int, mean_spectrum array<double>"
    return _map_clips(files, process_clip, schema, on_error, mix_down)


def pool_frames(
    df: DataFrame, vector_col: str = "magnitudes", by: Sequence[str] = ("filepath",)
) -> DataFrame:
    """Compute ``frame_count`` and the element-wise ``mean`` of each group's vectors.

    Partial aggregation means that only one vector per group and task is shuffled.
    """
    df = unpack_frames(df, vector_col)
    mean = Summarizer.mean(array_to_vector(col(vector_col)))
    pooled_df = df.groupBy(*by).agg(
        F.count("*").alias("frame_count"), mean.alias("mean")
    )
    return pooled_df.withColumn("mean", vector_to_array(col("mean")))


def estimate_tuning(
    files: DataFrame, on_error: OnError = "drop", mix_down: bool = False
) -> DataFrame:
    """Estimate ``tuning_cents``, each clip's deviation from standard pitch, from -50 to 49."""

    def process_clip(pcm: Pcm):
        yield (Spectrogram(pcm).tuning_cents(),)

    return _map_clips(files, process_clip, "tuning_cents int", on_error, mix_down)


def extract_features(
    files: DataFrame,
    families: Sequence[str] = tuple(FAMILY_SIZES),
    *,
    mfcc_count: int = FAMILY_SIZES["mfcc"],
    tuning_cents: int | None = None,
    on_error: OnError = "drop",
    mix_down: bool = False,
    only: Column | None = None,
) -> DataFrame:
    """Compute each clip's duration in ``seconds`` and concatenate ``families`` into ``features``.

    All families share one spectrogram of the clip. Files for which ``only`` is false have their
    header validated but get no features, which avoids work on files that will be rejected anyway.
    """
    extractors = {
        "chroma": lambda spectrogram: spectrogram.mean_chroma(tuning_cents),
        "mel": lambda spectrogram: spectrogram.mean_mel(),
        "mfcc": lambda spectrogram: spectrogram.mean_mfcc(mfcc_count),
    }
    if not families or not set(families) <= set(extractors):
        raise ValueError(
            f"families must be among {list(extractors)}, not {list(families)}"
        )
    if not 1 <= mfcc_count <= MEL_BANDS:
        raise ValueError(f"mfcc_count must lie between 1 and {MEL_BANDS}")

    def process_clip(pcm: Pcm):
        spectrogram = Spectrogram(pcm)
        family_vectors = [extractors[family](spectrogram) for family in families]
        yield pcm.sample_count / pcm.sample_rate, np.concatenate(family_vectors)

    schema = "seconds double, features array<double>"
    return _map_clips(files, process_clip, schema, on_error, mix_down, only)


def chroma_features(
    files: DataFrame, tuning_cents: int | None = None, **options
) -> DataFrame:
    """Extract each clip's 12 mean pitch-class strengths, estimating the tuning unless given."""
    return extract_features(files, ["chroma"], tuning_cents=tuning_cents, **options)


def mel_features(files: DataFrame, **options) -> DataFrame:
    """Extract each clip's 128 mean mel-band powers."""
    return extract_features(files, ["mel"], **options)


def mfcc_features(
    files: DataFrame, count: int = FAMILY_SIZES["mfcc"], **options
) -> DataFrame:
    """Extract each clip's first ``count`` mean mel-frequency cepstral coefficients."""
    return extract_features(files, ["mfcc"], mfcc_count=count, **options)
