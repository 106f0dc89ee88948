import math
import struct
from collections import defaultdict
from datetime import datetime
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import by_hand
from tests.support import (
    assert_same_rows,
    riff_chunk,
    create_df,
    get_physical_plan,
    sine_wave,
    sorted_tuples,
    encode_wav,
    write_rows,
)
from voxmood.functions.packed_floats import join_bytes, split_bytes
from voxmood.functions.spectra import Spectrogram
from voxmood.functions.wav import UnreadableAudio, read_pcm
from voxmood.operators import audio
from voxmood.queries import audio as queries
from voxmood.sources.files import size_in_bytes
from voxmood.sources.tables import save_and_reload_table

FILE_SCHEMA = "filepath string, content binary"


def spectrogram(samples, **options) -> Spectrogram:
    return Spectrogram(read_pcm(memoryview(encode_wav(samples, **options))))


@pytest.mark.parametrize("bits", [8, 16, 24, 32])
def test_samples_are_normalized_for_every_bit_depth(bits):
    samples = read_pcm(
        memoryview(encode_wav([-1, -0.5, 0, 0.25, 1], bits=bits))
    ).samples()
    assert samples.tolist() == [-1, -0.5, 0, 0.25, 1 - 2 ** (1 - bits)]


def test_extensible_header_is_read_as_pcm():
    header = struct.pack(
        "<HHIIHHHHIH", 0xFFFE, 1, 8000, 16000, 2, 16, 22, 16, 4, 1
    ) + bytes(14)
    content = riff_chunk(
        b"RIFF", b"WAVE" + riff_chunk(b"fmt ", header) + riff_chunk(b"data", b"\0\x40")
    )
    assert read_pcm(memoryview(content)).samples().tolist() == [0.5]


@settings(database=None, deadline=None, max_examples=300)
@given(st.integers(0, 43), st.binary(min_size=1, max_size=4), st.integers(0, 300))
def test_corrupt_header_is_rejected_or_yields_finite_features(
    offset, corrupt_bytes, length
):
    # Both the recording and the corruption are synthetic.
    content = bytearray(encode_wav(sine_wave(440, 100)))
    content[offset : offset + len(corrupt_bytes)] = corrupt_bytes
    try:
        clip = Spectrogram(read_pcm(memoryview(bytes(content[:length]))))
    except UnreadableAudio:
        return
    assert np.isfinite(
        [*clip.mean_chroma(), *clip.mean_mel(), *clip.mean_mfcc(40)]
    ).all()


def test_bin_centred_tone_leaks_only_into_adjacent_bins():
    (magnitudes,) = spectrogram(sine_wave(1000, 16000), bits=32).blocks()
    assert magnitudes.shape == (32, 1025)
    assert magnitudes[10, 126:131] == pytest.approx([0, 128, 256, 128, 0], abs=1e-5)


def test_silence_features_are_zero_except_first_mfcc():
    silence = spectrogram(np.zeros(4000))
    assert not silence.mean_chroma().any() and not silence.mean_mel().any()
    assert silence.mean_mfcc(40) == pytest.approx([-1131.37085] + [0] * 39, abs=1e-5)


def test_doubling_amplitude_changes_only_loudness():
    noise = np.random.default_rng(0).integers(-4000, 4000, 8000) / 32768
    quiet = spectrogram(noise)
    loud = spectrogram(2 * noise)
    assert loud.mean_chroma() == pytest.approx(quiet.mean_chroma())
    assert loud.mean_mel() == pytest.approx(4 * quiet.mean_mel())
    mfcc_diff = loud.mean_mfcc(40) - quiet.mean_mfcc(40)
    assert mfcc_diff == pytest.approx([68.115312] + [0] * 39, abs=1e-5)


def test_detuned_a440_maps_to_pitch_class_nine():
    detuned = spectrogram(sine_wave(440 * 2 ** (25 / 1200), 16000))
    assert detuned.tuning_cents() == pytest.approx(25, abs=3)
    assert detuned.mean_chroma().argmax() == 9


def test_features_cover_all_blocks_of_long_clip():
    samples = np.concatenate(
        [sine_wave(300, 530_000, amplitude=0.01), sine_wave(523, 20_000)]
    )
    clip = spectrogram(samples)
    expected = by_hand.Clip.read(encode_wav(samples))
    assert len(list(clip.blocks())) == 2
    features = [*clip.mean_chroma(), *clip.mean_mel(), *clip.mean_mfcc(40)]
    assert features == pytest.approx(expected.features, abs=1e-8)


def test_decode_audio_drops_nulls_or_raises_on_unreadable_files(spark):
    stereo = encode_wav([0.5, 0], channels=2)
    files = create_df(
        spark,
        FILE_SCHEMA,
        ("good", encode_wav([0.5])),
        ("stereo", stereo),
        ("none", None),
    )
    assert sorted_tuples(audio.decode_audio(files), "filepath") == [("good",)]
    assert sorted_tuples(
        audio.decode_audio(files, "null"), "samples", "audio_problem"
    ) == [
        (None, "more than one channel"),
        (None, "not a WAV file"),
        ([0.5], None),
    ]
    assert sorted_tuples(audio.decode_audio(files, mix_down=True), "samples") == [
        ([0.25],),
        ([0.5],),
    ]
    with pytest.raises(Exception, match="stereo: more than one channel"):
        audio.decode_audio(files.where("content IS NOT NULL"), "error").collect()


def test_feature_options_are_applied_and_validated(spark):
    files = create_df(spark, FILE_SCHEMA, ("a", encode_wav(sine_wave(450))))
    assert len(audio.mfcc_features(files, count=13).first().features) == 13
    fixed_tuning_chroma = audio.chroma_features(files, tuning_cents=0).first().features
    assert fixed_tuning_chroma == pytest.approx(
        spectrogram(sine_wave(450)).mean_chroma(0)
    )
    with pytest.raises(ValueError, match="families"):
        audio.extract_features(files, ["timbre"])


def test_pool_frames_matches_mean_spectrum(spark, odd_dir):
    files = spark.read.parquet(f"{odd_dir}/audio_files.parquet").drop("modified_at")
    pooled = audio.pool_frames(audio.stft_frames(files).repartition(3))
    fused = audio.mean_spectrum(files).drop("sample_rate")
    assert_same_rows(pooled.collect(), fused.collect(), 1e-6)


def test_extraction_does_not_shuffle(spark, data_dir):
    files = spark.read.parquet(f"{data_dir}/audio_files.parquet")
    assert "Exchange" not in get_physical_plan(audio.extract_features(files))


def test_decode_audio(spark, any_dir):
    def summarize(clip):
        if not clip:
            return False, *[None] * 7
        x = clip.samples
        extremes = np.float32([x[0], x[-1], min(x), max(x)]).tolist()
        return (
            True,
            clip.rate,
            len(x),
            *extremes,
            math.sqrt(fmean(value**2 for value in x)),
        )

    expected = [
        (path, *summarize(clip)) for path, clip in by_hand.clips(any_dir).items()
    ]
    assert_same_rows(queries.decode_audio(spark, any_dir).collect(), expected)


def frame_summaries(clip):
    for frame_index, bins in enumerate(clip.frames.tolist()):
        yield frame_index, sum(bins), max(bins), sum(
            k * value for k, value in enumerate(bins)
        )


def indexed_features(clip):
    return zip(
        range(180), ["chroma"] * 12 + ["mel"] * 128 + ["mfcc"] * 40, clip.features
    )


ROW_BUILDERS_BY_QUERY = {
    queries.stft_frames: frame_summaries,
    queries.pool_frames: lambda clip: [
        (len(clip.frames), clip.frames.mean(axis=0).tolist())
    ],
    queries.estimate_tuning: lambda clip: [(clip.tuning,)],
    queries.chroma_features: lambda clip: enumerate(clip.chroma),
    queries.mel_features: lambda clip: enumerate(clip.mel),
    queries.mfcc_features: lambda clip: enumerate(clip.mfcc),
    queries.extract_features: indexed_features,
}


@pytest.mark.parametrize(
    "query", ROW_BUILDERS_BY_QUERY, ids=lambda query: query.__name__
)
def test_audio_queries_match_reference_implementation(spark, any_dir, query):
    clips = by_hand.readable_clips(any_dir)
    expected = [
        (path, *row)
        for path in clips
        for row in ROW_BUILDERS_BY_QUERY[query](clips[path])
    ]
    assert_same_rows(query(spark, any_dir).collect(), expected)


def test_emotion_acoustic_profile(spark, any_dir):
    groups = defaultdict(list)
    for path, clip in by_hand.readable_clips(any_dir).items():
        groups[by_hand.parse_emotion(path)].append(clip)
    expected = [
        (
            emotion,
            len(clips),
            sum(len(clip.samples) / clip.rate for clip in clips),
            fmean(fmean(clip.mel) for clip in clips),
            fmean(clip.mfcc[0] for clip in clips),
        )
        for emotion, clips in groups.items()
        if emotion
    ]
    assert_same_rows(
        queries.emotion_acoustic_profile(spark, any_dir).collect(), expected
    )


def test_emotion_average_spectrum(spark, any_dir):
    groups = defaultdict(list)
    for path, clip in by_hand.readable_clips(any_dir).items():
        if emotion := by_hand.parse_emotion(path):
            groups[emotion, clip.rate].append(clip.frames.mean(axis=0))
    expected = [
        (*key, len(rows), np.mean(rows, axis=0).tolist())
        for key, rows in groups.items()
    ]
    assert_same_rows(
        queries.emotion_average_spectrum(spark, any_dir).collect(), expected
    )


def first_feature_values(clip):
    return clip.chroma[0], clip.mel[0], clip.mfcc[0]


def test_extract_features_stream(spark, odd_dir):
    clips = by_hand.readable_clips(odd_dir)
    expected = [
        (path, path.split(".")[0], *first_feature_values(clip))
        for path, clip in clips.items()
    ]
    assert_same_rows(
        queries.extract_features_stream(spark, odd_dir).collect(), expected, 1e-6
    )


def test_refresh_feature_table(spark, any_dir):
    outcomes = {
        (True, True): "kept",
        (True, False): "updated",
        (False, False): "inserted",
    }
    expected = []
    for filename, versions in by_hand.file_versions_by_filename(any_dir).items():
        (first_ts, _), (last_ts, path) = versions[0], versions[-1]
        outcome = outcomes[
            first_ts < datetime(2025, 4, 1), last_ts < datetime(2025, 4, 1)
        ]
        values = first_feature_values(by_hand.clips(any_dir)[path])
        expected.append((filename, path, by_hand.parse_emotion(path), outcome, *values))
    assert_same_rows(
        queries.refresh_feature_table(spark, any_dir).collect(), expected, 1e-6
    )


def test_arrow_batch_size_is_bounded_during_table_write(spark, tmp_path):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"files": [len(batch)], "size": [batch.nbytes]})

    files = spark.range(400, numPartitions=1).selectExpr(
        "binary(rpad(id, 100000)) AS content"
    )
    batch_sizes = save_and_reload_table(
        files.mapInArrow(measure_batches, "files long, size long"),
        str(tmp_path / "sizes"),
    )
    file_count, max_batch_bytes = batch_sizes.selectExpr(
        "sum(files)", "max(size)"
    ).first()
    assert file_count == 400 and max_batch_bytes < 10 << 20


def test_stored_spectrograms_are_lossless_and_smaller_than_raw_floats(spark, tmp_path):
    noise = np.random.default_rng(0).uniform(-0.5, 0.5, 200_000)
    recording = "noise.wav", datetime(2025, 1, 1), encode_wav(noise)
    write_rows(tmp_path / "audio_files.parquet", "audio_files", [recording])
    files = queries.stft_frames(spark, str(tmp_path)).inputFiles()
    stored = [
        row.magnitudes for row in spark.read.parquet(*files).orderBy("frame").collect()
    ]
    expected = np.concatenate(list(spectrogram(noise).blocks())).astype(np.float32)
    assert np.array_equal(stored, expected)
    assert sum(size_in_bytes(spark, file) for file in files) < 0.95 * expected.nbytes


def test_stored_spectrograms_compress_close_to_entropy_limit(spark, tmp_path):
    noise = np.random.default_rng(0).uniform(-0.5, 0.5, 400_000)
    recording = "noise.wav", datetime(2025, 1, 1), encode_wav(noise)
    write_rows(tmp_path / "audio_files.parquet", "audio_files", [recording])
    files = queries.stft_frames(spark, str(tmp_path)).inputFiles()
    expected = np.concatenate(list(spectrogram(noise).blocks())).astype(np.float32)
    assert sum(size_in_bytes(spark, file) for file in files) < 0.83 * expected.nbytes
    pooled = audio.pool_frames(spark.read.parquet(*files)).first()
    assert pooled.mean == pytest.approx(expected.mean(axis=0, dtype=float), rel=1e-12)


def test_packed_frames_round_trip(spark, tmp_path):
    clips = [
        ("tone", encode_wav(sine_wave(440, 3000))),
        ("silence", encode_wav([0] * 600)),
        ("empty", b""),
    ]
    files = spark.createDataFrame(clips, FILE_SCHEMA)
    stored = save_and_reload_table(
        audio.stft_frames(files, "null", packed=True), str(tmp_path / "frames")
    )
    expected = audio.stft_frames(files, "null")
    unpacked = audio.unpack_frames(stored)
    assert unpacked.dtypes == expected.dtypes
    assert (
        sorted(stored.collect())
        == sorted(unpacked.collect())
        == sorted(expected.collect())
    )


@given(st.lists(st.integers(0, 2**32 - 1)))
def test_float_packing_is_bit_exact(bits):
    values = np.array(bits, np.uint32).view(np.float32)
    assert join_bytes(*split_bytes(values)).view(np.uint32).tolist() == bits
