"""Approximate substring search for short items in long texts, using CGK embedding and bit sampling.

At each step, a CGK walk (Chakraborty, Goldenberg and Koucký, 2016) emits the byte at a pointer and
advances the pointer if the random bit for that step and byte is set. Walks over strings with a
small edit distance tend to resynchronize, so their embeddings have a small Hamming distance. A
window's key is a hash of its embedding at a few sampled steps, and items with the same key are
candidate matches.

A window starts at every word and has the length of the item it is compared with. One walk covers
all lengths, because a longer window only extends the embedding, and it stops early once its key
prefix matches no item. Items are also embedded from later word offsets (Zhang and Zhang, 2017), so
edits near the start do not prevent a match and items longer than a walk's 500 steps are covered.
"""

import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from voxmood.llm import arrays
from voxmood.llm.texts import Texts, is_alphanumeric, is_whitespace

# Stratum boundaries; one step is sampled per stratum. Early strata are narrower because early
# steps are more likely to be aligned and allow non-matching windows to be pruned sooner.
_STRATA = (0, 2, 5, 8, 12, 16, 20, 24, 29, 35, 44, 60, 100, 200, 500)
# An item is embedded from each word start with at least half the item, or this many bytes, left.
_LONG_WINDOW = 128
_MAX_WALKS = 64
# Number of edited copies used to estimate recall, and the length items are truncated to first.
# Truncation is conservative, since a longer item only has more chances to match.
_TRIALS, _TRIAL_CHARACTERS = 400, 1000


def normalize_texts(texts: pa.Array) -> Texts:
    """Lowercase and trim the texts, and collapse each run of whitespace to a single space."""
    lowered = Texts.of(pc.ascii_trim_whitespace(pc.utf8_lower(texts)))
    is_space = is_whitespace(lowered.data)
    extra_spaces = np.flatnonzero(is_space[1:] & is_space[:-1])
    data = np.delete(
        np.maximum(lowered.data, is_space.view(np.uint8) << 5), extra_spaces
    )
    return Texts(data, lowered.offsets - np.searchsorted(extra_spaces, lowered.offsets))


def _word_starts(texts: Texts) -> np.ndarray:
    """Return word start offsets. In scripts without spaces, any character may start a word."""
    data = texts.data
    in_word = is_alphanumeric(texts.data)
    is_start = data > 0xE2
    is_start[1:] |= (
        (data[:-1] == 32) | (in_word[1:] & ~in_word[:-1]) | (data[1:] == 0xE0)
    )
    is_start[texts.offsets[texts.offsets < len(data)]] = True
    return np.flatnonzero(is_start)


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``.

    Uses the bit-parallel algorithm of Myers (1999).
    """
    if pattern in text:
        return 0
    char_masks: dict[str, int] = {}
    for position, character in enumerate(pattern):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    row_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    v_pos, v_neg = row_mask, 0
    distance = min_distance = len(pattern)
    for character in text:
        match_mask = char_masks.get(character, 0)
        diagonal = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diagonal | v_pos)
        h_neg = v_pos & diagonal
        distance += (h_pos >> last_row & 1) - (h_neg >> last_row & 1)
        min_distance = min(min_distance, distance)
        h_pos, h_neg = h_pos << 1, h_neg << 1
        v_pos = (h_neg | ~(diagonal | h_pos)) & row_mask
        v_neg = h_pos & diagonal & row_mask
    return min_distance


class CgkEmbedding:
    """A random CGK embedding with its sampled steps and the hash keys of the items' windows."""

    def __init__(self, rng: np.random.Generator, items: Texts, starts: np.ndarray):
        steps = rng.integers(_STRATA[:-1], _STRATA[1:])
        moves = rng.integers(2, size=(steps[-1], 256), dtype=np.uint8)
        self._coins = np.split(moves, steps[:-1])
        item_ids = items.owners(starts)
        ends = items.offsets[item_ids + 1]
        keys = np.zeros(len(starts), np.uint64)
        pointers = starts.copy()
        prefix_filters = []
        sample_counts = np.zeros(len(starts), int)
        for move_table in self._coins:
            extended_keys = self._sample(items.data, pointers, keys, move_table)
            keys = np.where(pointers < ends, extended_keys, keys)
            sample_counts += pointers < ends
            prefix_filters.append(arrays.Bitmap(keys[pointers < ends]))
        self._beginnings = prefix_filters
        self._key_lengths = set(sample_counts.tolist())
        order = np.lexsort((item_ids, keys))
        order = order[arrays.is_run_start(keys[order], item_ids[order])]
        self._keys = arrays.KeySet(keys)
        self._items = item_ids[order]
        self._buckets = arrays.run_offsets(keys[order])

    @staticmethod
    def _sample(
        data: np.ndarray, pointers: np.ndarray, keys: np.ndarray, move_table
    ) -> np.ndarray:
        """Advance ``pointers`` to the next sampled step and hash the bytes there into the keys."""
        for moves in move_table:
            pointers += moves.take(data.take(pointers, mode="clip"))
        return (keys + data.take(pointers, mode="clip") + 1) * arrays.GOLDEN_GAMMA

    def collisions(self, data: np.ndarray, starts: np.ndarray) -> Iterator[tuple]:
        """Yield window start offsets in ``data`` and the indices of items with the same key."""
        keys = np.zeros(len(starts), np.uint64)
        pointers = starts.copy()
        for key_length, (move_table, prefix_filter) in enumerate(
            zip(self._coins, self._beginnings), 1
        ):
            keys = self._sample(data, pointers, keys, move_table)
            # The first few samples prune too few windows to justify the lookup cost.
            if key_length > 3:
                active = prefix_filter.likely(keys)
                starts = starts.take(active)
                pointers = pointers.take(active)
                keys = keys.take(active)
            if not len(keys):
                return
            if key_length in self._key_lengths:
                hits, buckets = self._keys.find(keys)
                sizes = self._buckets[buckets + 1] - self._buckets[buckets]
                item_ids = self._items[
                    arrays.concat_ranges(self._buckets[buckets], sizes)
                ]
                yield np.repeat(starts[hits], sizes), item_ids


@dataclass(frozen=True)
class MatchTolerance:
    """Fuzzy match settings: maximum edits per character (``edit_rate``) and target ``recall``."""

    edit_rate: float = 0.1
    recall: float = 0.95
    seed: int = 0


class ItemIndex:
    """A search index over items, with as many CGK walks as needed to reach the target recall.

    Recall is estimated on copies of the items with the maximum allowed edits at random positions.
    Copies with fewer edits have higher recall, and exact copies at a word start are always found.
    """

    def __init__(self, items: pa.Array, tolerance: MatchTolerance):
        texts = normalize_texts(items)
        self._items = [texts[i].decode() for i in range(len(texts))]
        self._sizes = np.diff(texts.offsets)
        self._max_edits = np.array(
            [int(tolerance.edit_rate * len(item)) for item in self._items]
        )
        starts = _word_starts(texts)
        item_ids = texts.owners(starts)
        remaining_bytes = texts.offsets[item_ids + 1] - starts
        starts = starts[
            remaining_bytes >= np.minimum(self._sizes[item_ids] / 2, _LONG_WINDOW)
        ]
        self._walks: list[CgkEmbedding] = []
        self.recall = self._add_walks(texts, starts, tolerance) if len(starts) else 1.0

    def _add_walks(
        self, texts: Texts, starts: np.ndarray, tolerance: MatchTolerance
    ) -> float:
        """Add walks up to the target recall or ``_MAX_WALKS``, and return the estimated recall."""
        rng = np.random.default_rng(tolerance.seed)
        sampled_ids = np.resize(rng.permutation(np.flatnonzero(self._sizes)), _TRIALS)
        copies = normalize_texts(
            pa.array([self._edited(i, rng) for i in sampled_ids], pa.string())
        )
        found = np.zeros(len(sampled_ids), bool)
        while found.mean() < tolerance.recall and len(self._walks) < _MAX_WALKS:
            self._walks.append(CgkEmbedding(rng, texts, starts))
            trial_ids, item_ids, _ = self._candidates(copies, self._walks[-1:])
            found[trial_ids[sampled_ids[trial_ids] == item_ids]] = True
        if found.mean() < tolerance.recall:
            warnings.warn(
                f"{_MAX_WALKS} walks reach a recall of only {found.mean():.2f}"
            )
        return found.mean()

    def _edited(self, item_id: int, rng: np.random.Generator) -> str:
        characters = list(self._items[item_id][:_TRIAL_CHARACTERS])
        num_edits = (
            self._max_edits[item_id] * len(characters) // len(self._items[item_id])
        )
        for position in rng.choice(len(characters), num_edits, replace=False):
            new_char = self._items[item_id][rng.integers(len(characters))]
            characters[position] = ("", new_char, new_char + characters[position])[
                rng.integers(3)
            ]
        return "".join(characters)

    def _candidates(self, texts: Texts, walks: Sequence[CgkEmbedding]) -> np.ndarray:
        """Return one column per key collision, sorted: text index, item index, offset in text."""
        starts = _word_starts(texts)
        collisions = [np.empty((3, 0), np.int64)]
        for walk in walks:
            for offsets, item_ids in walk.collisions(texts.data, starts):
                text_ids = texts.owners(offsets)
                collisions.append(
                    np.array([text_ids, item_ids, offsets - texts.offsets[text_ids]])
                )
        candidates = np.concatenate(collisions, axis=1)
        return candidates[:, np.lexsort(candidates[::-1])]

    def search(self, texts: pa.Array) -> dict[tuple[int, int], int]:
        """Return the edit distance of each verified match, keyed by (text index, item index)."""
        texts = normalize_texts(texts)
        text_ids, item_ids, offsets = self._candidates(texts, self._walks)
        # A UTF-8 character is up to four bytes, so each edit can lengthen a match by that much.
        max_match_bytes = self._sizes[item_ids] + 4 * self._max_edits[item_ids]
        starts = np.maximum(offsets - max_match_bytes, 0)
        ends = offsets + max_match_bytes
        is_start = arrays.is_run_start(text_ids, item_ids)
        is_start[1:] |= starts[1:] > ends[:-1]
        distances = {}
        regions = (
            text_ids[is_start],
            item_ids[is_start],
            starts[is_start],
            ends[np.roll(is_start, -1)],
        )
        for text_id, item_id, start, end in zip(
            *(column.tolist() for column in regions)
        ):
            text_bytes = texts.data[texts.offsets[text_id] : texts.offsets[text_id + 1]]
            region = text_bytes[start:end].tobytes().decode(errors="ignore")
            distance = substring_distance(self._items[item_id], region)
            if distance <= distances.get((text_id, item_id), self._max_edits[item_id]):
                distances[text_id, item_id] = distance
        return distances
