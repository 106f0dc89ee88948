"""Reading the samples of one integer-PCM WAV file inside a task."""

import struct
from typing import NamedTuple

import numpy as np

# WAV format tags. An extensible header names its real format 24 bytes in.
_PCM, _EXTENSIBLE = 0x0001, 0xFFFE


class UnreadableAudio(ValueError):
    """The bytes are not a complete recording in a supported format."""


class Pcm(NamedTuple):
    """The sample bytes of a file, and how to read them."""

    data: memoryview
    sample_rate: int
    channels: int
    width: int

    @property
    def sample_count(self) -> int:
        return len(self.data) // (self.width * self.channels)

    def samples(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Samples ``start`` to ``stop`` as numbers from -1 to 1, with channels averaged."""
        stride = self.width * self.channels
        stop = self.sample_count if stop is None else min(stop, self.sample_count)
        data = self.data[start * stride : stop * stride]
        if self.width == 1:
            values = np.frombuffer(data, np.uint8) - 128.0
        elif self.width == 3:
            parts = np.frombuffer(data, [("low", "<u2"), ("high", "i1")])
            values = parts["high"] * 65536.0 + parts["low"]
        else:
            values = np.frombuffer(data, f"<i{self.width}").astype(np.float64)
        values /= 2.0 ** (8 * self.width - 1)
        return (
            values
            if self.channels == 1
            else values.reshape(-1, self.channels).mean(axis=1)
        )


def read_pcm(content: memoryview, mix_down: bool = False) -> Pcm:
    """Check a file's header and locate its samples without copying them."""
    if bytes(content[:4]) != b"RIFF" or bytes(content[8:12]) != b"WAVE":
        raise UnreadableAudio("not a WAV file")
    chunks, position = {}, 12
    while b"data" not in chunks and position + 8 <= len(content):
        name, size = struct.unpack_from("<4sI", content, position)
        chunks[name] = content[position + 8 : position + 8 + size]
        if len(chunks[name]) < size:
            raise UnreadableAudio("fewer bytes than declared")
        position += 8 + size + size % 2
    header = chunks.get(b"fmt ", b"")
    if len(header) < 16 or b"data" not in chunks:
        raise UnreadableAudio("incomplete header")

    encoding, channels, sample_rate, _, _, bits = struct.unpack_from("<HHiIHH", header)
    if encoding == _EXTENSIBLE and len(header) >= 26:
        (encoding,) = struct.unpack_from("<H", header, 24)
    if (
        encoding != _PCM
        or bits not in (8, 16, 24, 32)
        or sample_rate <= 0
        or channels == 0
    ):
        raise UnreadableAudio("not integer PCM of 8, 16, 24 or 32 bits")
    if channels > 1 and not mix_down:
        raise UnreadableAudio("more than one channel")
    pcm = Pcm(chunks[b"data"], sample_rate, channels, bits // 8)
    if pcm.sample_count == 0:
        raise UnreadableAudio("no samples")
    return pcm
