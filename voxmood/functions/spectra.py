"""The spectrogram of one clip and the features taken from it, computed inside a task."""

from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from voxmood.functions.wav import Pcm

FRAME_LENGTH = 2048
HOP_LENGTH = 512
BIN_COUNT = FRAME_LENGTH // 2 + 1
MEL_BANDS = 128

_FRAMES_PER_BLOCK = 1024
_HANN = 0.5 - 0.5 * np.cos(2 * np.pi * np.arange(FRAME_LENGTH) / FRAME_LENGTH)
_A0_HZ = 27.5
_TUNING_RANGE_HZ = (150, 4000)
_POWER_FLOOR = 1e-10
_DYNAMIC_RANGE_DB = 80


def _bin_frequencies(sample_rate: int) -> np.ndarray:
    return np.arange(BIN_COUNT) * (sample_rate / FRAME_LENGTH)


@lru_cache(maxsize=16)
def _mel_weights(sample_rate: int) -> list[tuple[slice, np.ndarray]]:
    """Triangles of equal area on Slaney's scale, which is linear below 1 kHz.

    Each band touches few bins, so the bands come in groups with only the bins that they need.
    """
    log_step = np.log(6.4) / 27
    nyquist = sample_rate / 2
    top = 0.015 * nyquist if nyquist < 1000 else 15 + np.log(nyquist / 1000) / log_step
    mels = np.linspace(0, top, MEL_BANDS + 2)
    edges = np.where(mels < 15, mels / 0.015, 1000 * np.exp((mels - 15) * log_step))
    low = edges[:-2]
    centre = edges[1:-1]
    high = edges[2:]
    hertz = _bin_frequencies(sample_rate)[:, None]
    triangles = np.minimum(
        (hertz - low) / (centre - low), (high - hertz) / (high - centre)
    )
    weights = np.maximum(triangles, 0) * (2 / (high - low))
    groups = []
    for bands in np.split(np.arange(MEL_BANDS), 8):
        bins = slice(
            *np.searchsorted(hertz.ravel(), [low[bands[0]], high[bands[-1]]]).tolist()
        )
        groups.append((bins, np.ascontiguousarray(weights[bins, bands])))
    return groups


@lru_cache(maxsize=512)
def _chroma_weights(sample_rate: int, tuning_cents: int) -> np.ndarray:
    """Bins by pitch classes from C: a bell around each class, fading away from octave 5."""
    pitch = (
        12 * np.log2(_bin_frequencies(sample_rate)[1:] / _A0_HZ) - tuning_cents / 100
    )
    pitch = np.concatenate([[pitch[0] - 18], pitch])[:, None]
    width = np.maximum(np.diff(pitch, axis=0, append=pitch[-1:]), 1)
    distance = (pitch - np.arange(12) - 3 + 6) % 12 - 6
    bells = np.exp(-2 * (distance / width) ** 2)
    bells /= np.linalg.norm(bells, axis=1, keepdims=True)
    return bells * np.exp(-((pitch / 12 - 5) ** 2) / 8)


@lru_cache(maxsize=4)
def _dct_basis(count: int) -> np.ndarray:
    """Bands by coefficients of the orthonormal DCT-II."""
    basis = np.cos(
        np.pi / MEL_BANDS * np.outer(np.arange(MEL_BANDS) + 0.5, np.arange(count))
    )
    return basis * np.sqrt(np.where(np.arange(count) == 0, 1, 2) / MEL_BANDS)


class Spectrogram:
    """A clip's centred, Hann-weighted frames, transformed once for all features.

    Clips of more than 1,024 frames are gone through block by block instead, so that the memory
    needed stays close to the size of the file however long it plays.
    """

    def __init__(self, pcm: Pcm):
        self._pcm = pcm
        self.frame_count = 1 + pcm.sample_count // HOP_LENGTH

    def _transform(self, first_frame: int) -> np.ndarray:
        frames = min(_FRAMES_PER_BLOCK, self.frame_count - first_frame)
        padded = np.zeros((frames - 1) * HOP_LENGTH + FRAME_LENGTH)
        start = first_frame * HOP_LENGTH - FRAME_LENGTH // 2
        samples = self._pcm.samples(max(start, 0), start + len(padded))
        padded[max(-start, 0) :][: len(samples)] = samples
        return np.abs(
            np.fft.rfft(sliding_window_view(padded, FRAME_LENGTH)[::HOP_LENGTH] * _HANN)
        )

    @cached_property
    def _first_block(self) -> np.ndarray:
        return self._transform(0)

    def blocks(self) -> Iterator[np.ndarray]:
        """The magnitudes of all frames, as consecutive matrices of frames by bins."""
        yield self._first_block
        for first_frame in range(
            _FRAMES_PER_BLOCK, self.frame_count, _FRAMES_PER_BLOCK
        ):
            yield self._transform(first_frame)

    @cached_property
    def _band_powers(self) -> np.ndarray:
        groups = _mel_weights(self._pcm.sample_rate)
        return np.concatenate(
            [
                np.concatenate(
                    [powers[:, bins] @ weights for bins, weights in groups], axis=1
                )
                for powers in map(np.square, self.blocks())
            ]
        )

    def mean_mel(self) -> np.ndarray:
        return self._band_powers.mean(axis=0)

    def mean_mfcc(self, count: int) -> np.ndarray:
        """The cosine transform is linear, so it is applied once, to the mean of the decibels."""
        decibels = 10 * np.log10(np.maximum(self._band_powers, _POWER_FLOOR))
        decibels = np.maximum(decibels, decibels.max() - _DYNAMIC_RANGE_DB)
        return decibels.mean(axis=0) @ _dct_basis(count)

    def mean_chroma(self, tuning_cents: int | None = None) -> np.ndarray:
        """Pitch classes relative to each frame's strongest, by default at the clip's own tuning."""
        if tuning_cents is None:
            tuning_cents = self.tuning_cents()
        weights = _chroma_weights(self._pcm.sample_rate, tuning_cents)
        total = np.zeros(12)
        for block in self.blocks():
            strengths = block @ weights
            strongest = strengths.max(axis=1, keepdims=True)
            total += (strengths / np.where(strongest > 0, strongest, 1)).sum(axis=0)
        return total / self.frame_count

    def tuning_cents(self) -> int:
        """The commonest offset of the louder half of the spectral peaks from standard pitch."""
        hertz, heights = np.concatenate(
            [self._peaks(block) for block in self.blocks()], axis=1
        )
        if not len(hertz):
            return 0
        median = np.sort(heights)[len(heights) // 2]
        cents = 1200 * np.log2(hertz[heights >= median] / _A0_HZ)
        return int(np.bincount((np.floor(cents).astype(int) + 50) % 100).argmax()) - 50

    def _peaks(self, block: np.ndarray) -> np.ndarray:
        """Frequencies and heights of the prominent local maxima, refined by a parabola."""
        bin_hertz = self._pcm.sample_rate / FRAME_LENGTH
        low, high = (
            min(int(np.ceil(hz / bin_hertz)), BIN_COUNT - 1) for hz in _TUNING_RANGE_HZ
        )
        left, middle, right = (
            block[:, low + shift : high + shift] for shift in (-1, 0, 1)
        )
        prominent = middle > 0.1 * block.max(axis=1, keepdims=True)
        peaks = np.nonzero(prominent & (middle > left) & (middle >= right))
        left = left[peaks]
        middle = middle[peaks]
        right = right[peaks]
        offset = (right - left) / (2 * ((middle - left) + (middle - right)))
        hertz = (low + peaks[1] + offset) * bin_hertz
        return np.array([hertz, middle + offset * (right - left) / 4])
