"""Naive reference implementations that share no code with the library."""

import io
import json
import math
import statistics
import wave
from collections import Counter, defaultdict
from functools import cache, cached_property

import numpy as np

from tests.support import read_rows


class Clip:
    """An audio clip whose features are computed directly from their definitions."""

    def __init__(self, samples: list[float], rate: int):
        self.samples, self.rate = samples, rate

    @classmethod
    def read(cls, content: bytes) -> "Clip | None":
        try:
            with wave.open(io.BytesIO(content)) as file:
                channels, width, rate, n_frames, *_ = file.getparams()
                data = file.readframes(n_frames)
        except (wave.Error, EOFError):
            return None
        if channels != 1 or not n_frames or len(data) < n_frames * width:
            return None
        chunks = (data[i : i + width] for i in range(0, len(data), width))
        offset = 128 if width == 1 else 0
        values = [
            int.from_bytes(chunk, "little", signed=not offset) - offset
            for chunk in chunks
        ]
        return cls([value / 2 ** (8 * width - 1) for value in values], rate)

    @cached_property
    def frames(self) -> np.ndarray:
        padded = np.pad(self.samples, 1024)
        window = np.sin(np.pi * np.arange(2048) / 2048) ** 2
        starts = range(0, len(self.samples) + 1, 512)
        return np.array(
            [abs(np.fft.fft(padded[i : i + 2048] * window))[:1025] for i in starts]
        )

    @cached_property
    def band_powers(self) -> np.ndarray:
        return self.frames**2 @ _mel_filterbank(self.rate).T

    @cached_property
    def mel(self) -> list[float]:
        return self.band_powers.mean(axis=0).tolist()

    @cached_property
    def mfcc(self) -> list[float]:
        decibels = 10 * np.log10(self.band_powers.clip(min=1e-10))
        decibels = decibels.clip(min=decibels.max() - 80)
        return [
            float(
                (decibels * np.cos(np.pi * c * (np.arange(128) + 0.5) / 128))
                .sum(axis=1)
                .mean()
            )
            * math.sqrt((2 if c else 1) / 128)
            for c in range(40)
        ]

    @cached_property
    def tuning(self) -> int:
        peaks = []
        bins = [
            k
            for k in range(1025)
            if 150 <= k * self.rate / 2048 < min(4000, self.rate / 2)
        ]
        for frame in self.frames.tolist():
            threshold = max(frame) / 10
            for k in bins:
                a, b, c = frame[k - 1 : k + 2]
                if b > threshold and b > a and b >= c:
                    shift = (c - a) / (2 * (2 * b - a - c))
                    peaks.append(
                        ((k + shift) * self.rate / 2048, b + shift * (c - a) / 4)
                    )
        if not peaks:
            return 0
        median = statistics.median(magnitude for _, magnitude in peaks)
        cents = (
            1200 * math.log2(freq / 27.5)
            for freq, magnitude in peaks
            if magnitude >= median
        )
        counts = Counter(math.floor((value + 50) % 100 - 50) for value in cents)
        return min(counts, key=lambda value: (-counts[value], value))

    @cached_property
    def chroma(self) -> list[float]:
        pitch = [12 * math.log2(k * self.rate / 2048 / 27.5) for k in range(1, 1026)]
        pitch = np.array([pitch[0] - 18, *pitch]) - self.tuning / 100
        pitch, width = pitch[:-1], np.diff(pitch).clip(min=1)
        distances = np.array([(pitch - c + 3) % 12 - 6 for c in range(12)])
        weights = np.exp(-2 * (distances / width) ** 2)
        weights *= np.exp(-((pitch / 12 - 5) ** 2) / 8) / np.sqrt(
            (weights**2).sum(axis=0)
        )
        raw_chroma = [weights @ frame for frame in self.frames]
        normalized = [
            frame / frame.max() if frame.any() else frame for frame in raw_chroma
        ]
        return np.mean(normalized, axis=0).tolist()

    @property
    def features(self) -> list[float]:
        return self.chroma + self.mel + self.mfcc


@cache
def _mel_filterbank(rate: int) -> np.ndarray:
    max_mel = (
        3 * rate / 400
        if rate < 2000
        else 15 + 27 * math.log(rate / 2000) / math.log(6.4)
    )
    mels = (max_mel * n / 129 for n in range(130))
    edges = [
        200 * mel / 3 if mel < 15 else 1000 * 6.4 ** ((mel - 15) / 27) for mel in mels
    ]
    freqs = np.arange(1025) * rate / 2048
    heights = ([0, 2 / (edges[m + 2] - edges[m]), 0] for m in range(128))
    return np.array(
        [np.interp(freqs, edges[m : m + 3], peak) for m, peak in enumerate(heights)]
    )


@cache
def clips(data_dir: str) -> dict[str, Clip | None]:
    return {
        f["filepath"]: Clip.read(f["content"])
        for f in read_rows(data_dir, "audio_files")
    }


def readable_clips(data_dir: str) -> dict[str, Clip]:
    return {filepath: clip for filepath, clip in clips(data_dir).items() if clip}


def parse_emotion(filepath: str) -> str | None:
    labels = ("wut", "langeweile", "ekel", "angst", "freude", "trauer", "neutral")
    return {label[0].upper(): label for label in labels}.get(
        filepath.split(".")[0][-2:-1]
    )


@cache
def rejections(data_dir: str) -> dict[str, list[str]]:
    speakers = {row["speaker_id"] for row in read_rows(data_dir, "speakers")}
    sentences = {row["sentence_id"] for row in read_rows(data_dir, "sentences")}
    reasons_by_path = {}
    for filepath, clip in clips(data_dir).items():
        filename = filepath.split(".")[0]
        checks = {
            "unknown_speaker": filename[:2] in speakers,
            "unknown_sentence": filename[2:5] in sentences,
            "unknown_emotion": parse_emotion(filepath),
            "unreadable_audio": clip,
        }
        reasons_by_path[filepath] = [
            reason for reason, passed in checks.items() if not passed
        ]
    return reasons_by_path


def file_versions_by_filename(data_dir: str) -> dict[str, list[tuple]]:
    """Return each filename's valid files as (modified_at, filepath), from oldest to latest."""
    versions = defaultdict(list)
    for file in read_rows(data_dir, "audio_files"):
        if not rejections(data_dir)[file["filepath"]]:
            versions[file["filepath"].split(".")[0]].append(
                (file["modified_at"], file["filepath"])
            )
    return {filename: sorted(files) for filename, files in versions.items()}


def finite_feature_vector(row: dict) -> list[float] | None:
    """Return the row's feature vector, or None if any value is null or non-finite."""
    values = [row[f"feature{n}"] for n in range(180)]
    return (
        values
        if all(value is not None and math.isfinite(value) for value in values)
        else None
    )


def feature_history_by_filename(data_dir: str) -> dict[str, list[dict]]:
    """Return each filename's feature rows, from oldest to latest."""
    history = defaultdict(list)
    for row in sorted(
        read_rows(data_dir, "clip_features"), key=lambda row: row["feature_ts"]
    ):
        history[row["filename"]].append(row)
    return dict(history)


def examples(data_dir: str) -> dict[str, tuple[str, list[float]]]:
    latest = (rows[-1] for rows in feature_history_by_filename(data_dir).values())
    valid = (
        row
        for row in latest
        if row["emotion"] is not None and finite_feature_vector(row)
    )
    return {
        row["filename"]: (row["emotion"], finite_feature_vector(row)) for row in valid
    }


@cache
def models(data_dir: str) -> dict[int, dict]:
    rows = read_rows(data_dir, "stored_models")
    matrices = ("hidden_weights", "output_weights")
    return {
        row["model_id"]: row | {name: np.array(row[name]) for name in matrices}
        for row in rows
    }


def latest_classifier(data_dir: str) -> dict:
    classifiers = (
        m for m in models(data_dir).values() if m["model_name"] == "emotion-classifier"
    )
    return max(classifiers, key=lambda model: model["model_version"])


@np.errstate(over="ignore")
def predict(model: dict, vector: list[float] | None) -> tuple[str | None, float | None]:
    if vector is None:
        return None, None
    scaled = (np.array(vector) - model["centre"]) / model["spread"]
    z = scaled @ model["hidden_weights"] + model["hidden_bias"]
    activations = {
        "relu": z.clip(min=0),
        "tanh": np.tanh(z),
        "logistic": 1 / (1 + np.exp(-z)),
    }
    logits = list(
        activations[model["activation"]] @ model["output_weights"]
        + model["output_bias"]
    )
    best = max(logits)
    return model["classes"][logits.index(best)], 1 / sum(
        math.exp(x - best) for x in logits
    )


def request_vectors(body: str | None) -> list[list[float]]:
    """Parse the feature vectors in a request body, returning an empty list if it is invalid."""
    constants = []
    try:
        vectors = json.loads(body, parse_constant=constants.append)["data"]
        is_valid = not constants and all(
            len(vector) == 180
            and all(type(x) in (int, float) and math.isfinite(x) for x in vector)
            for vector in vectors
        )
    except (TypeError, ValueError, KeyError, RecursionError):
        return []
    return vectors if is_valid else []


def macro_scores(pairs: list[tuple[str, str]]) -> list[float]:
    """Return accuracy and macro-averaged precision, recall and F1 for (true, predicted) pairs."""
    true, predicted = (Counter(labels) for labels in zip(*pairs))
    correct = Counter(label for label, prediction in pairs if label == prediction)
    per_label = [
        [
            correct[k] / (n or 1)
            for n in (predicted[k], true[k], (true[k] + predicted[k]) / 2)
        ]
        for k in true | predicted
    ]
    return [correct.total() / len(pairs), *np.mean(per_label, axis=0).tolist()]


def sweep_metric_values(
    data_dir: str, metric: str
) -> dict[int, dict[int, dict[int, float]]]:
    """Return the latest finite value logged for ``metric``, keyed by sweep, run and step."""
    sweeps, curves = defaultdict(dict), {}
    for run in read_rows(data_dir, "tracked_runs"):
        if run["sweep_id"] is not None:
            sweeps[run["sweep_id"]][run["run_id"]] = curves[run["run_id"]] = {}
    records = [
        (row["logged_at"], row["metric_value"], row["run_id"], row["step"])
        for row in read_rows(data_dir, "run_metrics")
        if row["metric"] == metric and row["run_id"] in curves
        if row["metric_value"] is not None and math.isfinite(row["metric_value"])
    ]
    for _, value, run, step in sorted(records):
        curves[run][step] = value
    return dict(sweeps)


def apply_truncation_policy(
    trials: dict[int, dict[int, float]],
) -> dict[int, tuple[int, int]]:
    """Return (stop step, active trial count) for trials stopped with a loss in the worst 20%."""
    stopped = {}
    last_step = max((step for curve in trials.values() for step in curve), default=0)
    for step in range(6, last_step + 1, 2):
        active = [run for run in trials if run not in stopped and step in trials[run]]
        active.sort(key=lambda run: (trials[run][step], run), reverse=True)
        stopped |= {run: (step, len(active)) for run in active[: len(active) // 5]}
    return stopped
