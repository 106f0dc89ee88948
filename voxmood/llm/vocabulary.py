"""Per-document sums of term values, for a vocabulary too large to broadcast.

Term frequencies are highly skewed, so the join between documents and vocabulary is split in two. A
bounded number of frequent terms is broadcast and joined map-side. Only the rare terms, which cannot
be hot keys, are shuffled. The sums do not depend on the frequency cutoff.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, inline, length, log2, zeroifnull

from voxmood.llm import arrays
from voxmood.llm.shuffles import store
from voxmood.llm.tasks import Batches, iter_chunks, map_batches
from voxmood.llm.texts import SPELLED_BYTES, Texts, Tokens

FREQUENT_TERMS = 1 << 18
# Terms are counted and looked up once per chunk, so these chunks are larger than the default.
MAX_CHUNK_BYTES = 1 << 22
SPLIT_SCHEMA = "total double, matched bigint, rare array<struct<term: binary, n: int>>"

_MAX_FREQUENT_TERM_BYTES = 64


def count_terms(docs: DataFrame, tokenize: Callable[[pa.Array], Tokens]) -> DataFrame:
    """Return each distinct ``term`` in the texts, as bytes, with its occurrence count ``n``."""

    def count_per_chunk(batches: Batches) -> Iterator[list]:
        for chunk in iter_chunks(batches, MAX_CHUNK_BYTES):
            yield pc.value_counts(tokenize(chunk["text"]).strings()).flatten()

    partial_counts = map_batches(
        docs.select("text"), count_per_chunk, "term binary, n bigint"
    )
    return store(partial_counts.groupBy("term").agg(F.sum("n").alias("n")))


def get_frequent_terms(term_counts: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent short terms, using a histogram for the cutoff."""
    short_terms = term_counts.where(length("term") <= _MAX_FREQUENT_TERM_BYTES)
    frequency_bin = floor(16 * log2("n"))
    remaining = limit
    for bin_id, num_terms in sorted(
        short_terms.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        if (remaining := remaining - num_terms) < 0:
            return short_terms.where(frequency_bin > bin_id)
    return short_terms


@dataclass(frozen=True)
class FrequentTerms:
    """The broadcast part of a vocabulary."""

    terms: pa.Array
    values: np.ndarray

    @classmethod
    def collect(cls, vocabulary: DataFrame) -> "FrequentTerms":
        """Collect a DataFrame of ``term`` and ``value`` already limited by ``get_frequent_terms``."""
        table = vocabulary.toArrow()
        return cls(
            table["term"].combine_chunks(), table["value"].to_numpy().astype(float)
        )

    def split(self, tokens: Tokens) -> tuple:
        """Return each text's frequent-term sum and count, and its rare terms (``SPLIT_SCHEMA``)."""
        dictionary, term_ids, counts, offsets = _count_terms_per_text(
            tokens.strings(), tokens.offsets
        )
        lookup_idx = pc.index_in(dictionary, self.terms).fill_null(-1).to_numpy()
        values = np.append(self.values, 0)[lookup_idx][term_ids]
        is_frequent = (lookup_idx >= 0)[term_ids]
        rare_idx = np.flatnonzero(~is_frequent)
        return (
            arrays.segment_sums(counts * values, offsets),
            arrays.segment_sums(counts * is_frequent, offsets, np.int64),
            _to_term_count_lists(
                dictionary.take(term_ids[rare_idx]),
                counts[rare_idx],
                np.searchsorted(rare_idx, offsets),
            ),
        )


class HashedTerms:
    """A ``FrequentTerms`` lookup by precomputed token hash, which avoids a hash table per chunk.

    Matches are verified byte for byte and all other tokens count as rare, so hash collisions do
    not affect the sums.
    """

    def __init__(self, frequent_terms: FrequentTerms, hashes: np.ndarray):
        order = np.argsort(hashes)
        terms = frequent_terms.terms.take(order)
        self._directory = arrays.SortedKeyIndex(hashes[order])
        self._terms = pa.concat_arrays([terms, pa.array([b""], terms.type)])
        self._values = np.append(frequent_terms.values[order], 0)
        self._spellings = Texts.of(self._terms).whole().spellings()

    def split(self, tokens: Tokens, hashes: np.ndarray) -> tuple:
        """Return each text's frequent-term sum and count, and its rare terms (``SPLIT_SCHEMA``)."""
        lookup_idx = self._directory.ranks(hashes)
        is_match = self._spellings.take(lookup_idx) == tokens.spellings()
        long_idx = np.flatnonzero(is_match & (tokens.lengths > SPELLED_BYTES))
        bytes_equal = pc.equal(
            self._terms.take(lookup_idx.take(long_idx)), tokens.take(long_idx).strings()
        )
        is_match[long_idx] = bytes_equal.to_numpy(zero_copy_only=False)
        rare_idx = np.flatnonzero(~is_match | (lookup_idx == len(self._values) - 1))
        values = self._values.take(lookup_idx)
        rare_offsets = np.searchsorted(rare_idx, tokens.offsets)
        values[rare_idx] = 0
        dictionary, term_ids, counts, offsets = _count_terms_per_text(
            tokens.take(rare_idx).strings(), rare_offsets
        )
        return (
            arrays.segment_sums(values, tokens.offsets),
            np.diff(tokens.offsets - rare_offsets),
            _to_term_count_lists(dictionary.take(term_ids), counts, offsets),
        )


def _count_terms_per_text(strings: pa.Array, offsets: np.ndarray) -> tuple:
    """Return the term dictionary, each text's term ids and counts, and the per-text offsets."""
    encoded = strings.dictionary_encode()
    pairs = np.sort(
        arrays.offsets_to_segment_ids(offsets) << 32 | encoded.indices.to_numpy()
    )
    runs = arrays.run_offsets(pairs)
    term_ids = pairs[runs[:-1]] & 0xFFFFFFFF
    return encoded.dictionary, term_ids, np.diff(runs), np.searchsorted(runs, offsets)


def _to_term_count_lists(
    terms: pa.Array, counts: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    term_counts = pa.StructArray.from_arrays(
        [terms, counts.astype(np.int32)], ["term", "n"]
    )
    return arrays.to_list_array(term_counts, offsets)


def explode_rare_terms(split_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``term`` and ``n`` for the terms missing from the broadcast vocabulary."""
    return split_df.select("doc_id", inline("rare"))


def add_rare_term_totals(split_df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add the rare terms to ``total`` and ``matched``, using a table of ``term`` and ``value``."""
    rare_values = explode_rare_terms(split_df).join(vocabulary, "term")
    rare_totals = rare_values.groupBy("doc_id").agg(
        F.sum(col("n") * col("value")).alias("rare_total"),
        F.sum("n").alias("rare_matched"),
    )
    updated_columns = {
        name: col(name) + zeroifnull(f"rare_{name}") for name in ("total", "matched")
    }
    joined = split_df.drop("rare").join(rare_totals, "doc_id", "left")
    return joined.withColumns(updated_columns).drop("rare_total", "rare_matched")
