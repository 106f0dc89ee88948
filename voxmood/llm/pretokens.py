"""Pre-tokenization and per-pre-token subword counts for byte-level BPE tokenizers.

These tokenizers first split text into contractions, runs of letters, digits or other symbols with
one optional leading space, and runs of whitespace. BPE merges never cross these boundaries.
"""

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from voxmood.llm.texts import Texts, Tokens, is_continuation_byte

_LETTER, _DIGIT, _MARK, _SPACE, _UNSEEN = range(5)
# Suffixes that form a single pre-token with a preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_TERMS_PER_BATCH = 2048


class ByteLevelBpe:
    """A byte-level BPE tokenizer loaded from ``tokenizers`` JSON. Other types are rejected."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        if (
            config["normalizer"]
            or config["model"].get("dropout")
            or (pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
            != ("ByteLevel", True)
            or pre_tokenizer["add_prefix_space"]
            or any(
                token[flag]
                for token in added_tokens
                for flag in ("lstrip", "rstrip", "single_word")
            )
        ):
            raise ValueError(
                "only plain byte-level BPE tokenizers can be counted by pre-token"
            )
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        special_tokens = sorted(
            (token["content"].encode() for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile(b"|".join(map(re.escape, special_tokens)) or b"(?!)")
        self._kinds = np.full(0x110000, _UNSEEN, np.uint8)

    def _kind(self, code_point: int) -> int:
        """Classify a code point using the tokenizer, so that classes match its Unicode version."""
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        for char_class, sample_char in ((_LETTER, "a"), (_DIGIT, "1"), (_MARK, "!")):
            if len(split(sample_char + chr(code_point))) == 1:
                return char_class
        return _SPACE

    def _beginnings(self, segments: Texts) -> np.ndarray:
        """Return a boolean mask of the characters that start a pre-token."""
        code_points, offsets = segments.code_points()
        classes = self._kinds.take(code_points)
        if len(unseen := np.unique(code_points[classes == _UNSEEN])):
            self._kinds[unseen] = list(map(self._kind, unseen.tolist()))
            classes = self._kinds.take(code_points)
        is_segment_start = np.zeros(len(code_points) + 1, bool)
        is_space = classes == _SPACE
        is_segment_start[offsets] = True
        is_start = is_segment_start.copy()
        is_start[1:-1] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
        is_start[:-2] |= is_space[:-1] & ~is_space[1:] & ~is_segment_start[1:-1]

        apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for distance, letter in enumerate(suffix, 1):
                matches = matches[~is_segment_start[matches + distance]]
                matches = matches[code_points[matches + distance] == ord(letter)]
            is_start[matches + 1], is_start[matches + len(suffix) + 1] = False, True
        return is_start[:-1]

    def pretokens(self, texts: pa.Array) -> Tokens:
        """Split each text into pre-tokens. Each special token forms a single pre-token."""
        texts = Texts.of(texts)
        data = texts.data.tobytes()
        offsets = texts.offsets.tolist()
        special_spans = [
            match.span()
            for start, end in zip(offsets, offsets[1:])
            for match in self._special.finditer(data, start, end)
        ]
        segments = Texts(
            texts.data, np.union1d(offsets, np.array(special_spans, np.int64))
        )
        is_start = ~is_continuation_byte(texts.data)
        is_start[is_start] = self._beginnings(segments)
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        boundaries = np.append(np.flatnonzero(is_start), len(is_start))
        return Tokens(
            texts.data,
            boundaries[:-1],
            boundaries[1:],
            np.searchsorted(boundaries, texts.offsets),
        )

    def count_pieces(self, pretokens: pa.Array) -> np.ndarray:
        counts = np.zeros(len(pretokens), np.int64)
        for start in range(0, len(pretokens), _TERMS_PER_BATCH):
            terms = (
                pretokens[start : start + _TERMS_PER_BATCH]
                .cast(pa.string())
                .to_pylist()
            )
            encoding = self._tokenizer.encode(
                terms, is_pretokenized=True, add_special_tokens=False
            )
            counts[start : start + len(terms)] = np.bincount(
                encoding.word_ids, minlength=len(terms)
            )
        return counts


@lru_cache(maxsize=1)
def load_tokenizer(definition: str) -> ByteLevelBpe:
    """Load and cache the tokenizer so that it is parsed once per Python worker."""
    return ByteLevelBpe(definition)
