"""Rare-word component of the language model, sharded to bound its size as the vocabulary grows.

Rare words are range-partitioned into shards by prefix. The frequent-word model predicts a rare
word's shard, and the shard's model predicts the word. Both use the same whole-word contexts:

    P(word | history) = P(shard | history) * P(word | shard, history)

The factors share no weights, so each shard is trained and scored independently. Occurrences of its
words are shuffled to it in bundles, and its gradient stays local to the task.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, when

from voxmood.llm import arrays, maxent
from voxmood.llm.maxent import MaxEnt
from voxmood.llm.shuffles import store, replicate_to_tiles
from voxmood.llm.tasks import (
    Batches,
    partition_by_group,
    iter_chunks,
    iter_groups,
    map_batches,
)
from voxmood.llm.texts import Tokens
from voxmood.llm.word_tree import WIDTH, WordTree

# Target load per shard, in tokens. Each distinct word adds an overhead of ``_WORD_LOAD`` tokens.
_SHARD_LOAD, _WORD_LOAD = 1 << 19, 16
_SAMPLES_PER_SHARD = 16
_BASE_WEIGHT_ROWS = 1 << 11
_SPELLING_BYTES = 6
_NGRAM_COLUMNS = [f"back{distance}" for distance in range(maxent.ORDER)]
_OCCURRENCE_COLUMNS = ["shard", *_NGRAM_COLUMNS]


def _prefix_sort_keys(tokens: Tokens, word_hashes: np.ndarray) -> np.ndarray:
    """Return integer keys that sort by prefix. The hash spreads out words with the same prefix."""
    return tokens.heads(_SPELLING_BYTES).byteswap() | word_hashes >> 8 * _SPELLING_BYTES


def shard_placeholder_hashes(shards: np.ndarray) -> np.ndarray:
    """Return the hash that represents each shard as a leaf in the frequent-word tree."""
    return arrays.mix64(~shards.astype(np.uint64))


@dataclass(frozen=True)
class ShardRouter:
    """Routes rare words using a tree of frequent words and shards, and optional shard boundaries."""

    tree: WordTree
    borders: np.ndarray | None

    def split(self, tokens: Tokens) -> tuple[np.ndarray, pa.ListArray]:
        """Return n-grams with rare targets replaced by shards, and the rare occurrences per text."""
        ngrams, _, occurrences = self.ranked_split(tokens)
        return ngrams, occurrences

    def ranked_split(
        self, tokens: Tokens, word_hashes: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
        """Like ``split``, but return the n-grams, the targets' tree ranks and the occurrences."""
        ngrams = maxent.ngrams(tokens, word_hashes)
        ranks = self.tree.ranks(ngrams[0])
        rare_idx = shards = np.empty(0, np.int64)
        if self.borders is not None:
            rare_idx = np.flatnonzero(ranks == len(self.tree.words))
            rare_tokens = Tokens(
                tokens.data,
                tokens.starts[rare_idx],
                tokens.ends[rare_idx],
                np.r_[0, len(rare_idx)],
            )
            shards = np.searchsorted(
                self.borders, _prefix_sort_keys(rare_tokens, ngrams[0, rare_idx])
            )
        columns = [shards, *ngrams.take(rare_idx, axis=1).view(np.int64)]
        ngrams[0, rare_idx] = shard_placeholder_hashes(shards)
        ranks[rare_idx] = self.tree.ranks(ngrams[0, rare_idx])
        occurrences = pa.StructArray.from_arrays(columns, _OCCURRENCE_COLUMNS)
        return (
            ngrams,
            ranks,
            arrays.to_list_array(
                occurrences, np.searchsorted(rare_idx, tokens.offsets)
            ),
        )


def partition_vocabulary(term_counts: DataFrame) -> tuple[np.ndarray, DataFrame]:
    """Return load-balanced shard boundaries and a DataFrame of ``shard``, ``term`` and ``n``.

    The boundaries are quantiles of a hash-based sample, so they are deterministic across runs.
    """

    def sample_sort_keys(batches: Batches) -> Iterator[list]:
        for batch in batches:
            tokens = maxent.terms_to_tokens(batch["term"])
            word_hashes = tokens.hashes()
            loads = batch["n"].to_numpy() + _WORD_LOAD
            is_sampled = (
                arrays.mix64(word_hashes) / 2.0**64
                < loads * _SAMPLES_PER_SHARD / _SHARD_LOAD
            )
            yield [_prefix_sort_keys(tokens, word_hashes)[is_sampled].view(np.int64)]

    sort_keys = (
        map_batches(term_counts, sample_sort_keys, "place bigint")
        .toArrow()["place"]
        .to_numpy()
    )
    # Exclude the largest key from the boundaries so that the last shard is never empty.
    boundaries = np.unique(sort_keys.view(np.uint64))[
        _SAMPLES_PER_SHARD:-1:_SAMPLES_PER_SHARD
    ].copy()

    def assign_shards(batches: Batches) -> Iterator[list]:
        for batch in batches:
            tokens = maxent.terms_to_tokens(batch["term"])
            yield [
                np.searchsorted(boundaries, _prefix_sort_keys(tokens, tokens.hashes())),
                *batch.columns,
            ]

    schema = "shard bigint, term binary, n bigint"
    return boundaries, map_batches(
        term_counts.select("term", "n"), assign_shards, schema
    )


def bundle_schema(key_type: str) -> str:
    return f"shard bigint, keys array<{key_type}>, ngrams binary"


def bundle_occurrences(occurrences: pa.ListArray, keys: pa.Array) -> pa.StructArray:
    """Pack rare occurrences into one row per shard, which shuffles faster than individual rows.

    ``keys`` has one value per text, which is repeated for each of that text's occurrences.
    """
    shards, *ngram_columns = (
        column.to_numpy() for column in occurrences.values.flatten()
    )
    order = np.argsort(shards, kind="stable")
    offsets = arrays.run_offsets(shards[order])
    ngrams = np.column_stack(ngram_columns).take(order, axis=0)
    occurrence_keys = keys.take(occurrences.value_parent_indices().take(order))
    packed = pa.array(
        [ngrams[start:end].tobytes() for start, end in pairwise(offsets)], "binary"
    )
    columns = (
        shards[order[offsets[:-1]]],
        arrays.to_list_array(occurrence_keys, offsets),
        packed,
    )
    return pa.StructArray.from_arrays(columns, ["shard", "keys", "ngrams"])


def _unpack_bundles(rows: pa.Table | pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """Return the key and n-gram of every occurrence in the bundles."""
    word_hashes = np.frombuffer(b"".join(rows["ngrams"].to_pylist()), np.uint64)
    return pc.list_flatten(rows["keys"]), word_hashes.reshape(-1, maxent.ORDER).T.copy()


def fit_shards(
    texts: DataFrame, sharded_terms: DataFrame, router: Broadcast
) -> DataFrame:
    """Train one ``model`` per ``shard`` on the ``text`` column, in ``update`` order."""

    def extract_occurrences(batches: Batches) -> Iterator[list]:
        for chunk in iter_chunks(batches):
            _, chunk_occurrences = router.value.split(maxent.tokenize(chunk["text"]))
            yield bundle_occurrences(chunk_occurrences, chunk["update"]).flatten()

    def fit_shard(terms: pa.Table, occurrences: pa.Table) -> pa.Table:
        terms = terms.sort_by("term")
        hashes = maxent.terms_to_tokens(terms["term"].combine_chunks()).hashes()
        tree = WordTree.of(hashes, terms["n"].to_numpy())
        shape = (
            _BASE_WEIGHT_ROWS + len(maxent.CONTEXT_OFFSETS) * len(tree.parents),
            WIDTH,
        )
        model = MaxEnt(tree, np.zeros(shape, np.float32))
        precisions = np.full(shape, maxent.PRIOR, np.float32)
        keys, ngrams = _unpack_bundles(occurrences)
        update_ids = keys.to_numpy()
        for update_id in np.unique(update_ids):
            batch = ngrams[:, update_ids == update_id]
            counts = np.zeros((2, *shape), np.float32)
            # Sort so that floating-point sums do not depend on the input row order.
            batch = batch.take(np.lexsort(batch), axis=1)
            MaxEnt(tree, model.weights).add_ngram_counts(batch, *counts)
            maxent.update_weights(model.weights, precisions, *counts)
        return pa.table({"shard": terms["shard"][:1], "model": [pickle.dumps(model)]})

    occurrences = map_batches(texts, extract_occurrences, bundle_schema("bigint"))
    cogrouped = sharded_terms.groupBy("shard").cogroup(occurrences.groupBy("shard"))
    return store(cogrouped.applyInArrow(fit_shard, "shard bigint, model binary"))


def score_in_shards(occurrences: DataFrame, shards: DataFrame) -> DataFrame:
    """Compute ``rare_score`` per ``doc_id``: the within-shard log10 probability of its rare words.

    ``occurrences`` holds ``bundle_occurrences`` rows keyed by ``doc_id``. A shard with many
    occurrences is replicated across several tiles, so that every group fits in a task.
    """

    def score_tiles(batches: Batches) -> Iterator[tuple]:
        for tile in iter_groups(batches, "tile"):
            model, (doc_ids, ngrams) = pickle.loads(
                tile["model"][0].as_buffer()
            ), _unpack_bundles(tile[1:])
            log_probs = model.ngram_log_probabilities(ngrams)
            offsets = arrays.run_offsets(doc_ids.to_numpy(zero_copy_only=False))
            yield doc_ids.take(offsets[:-1]), arrays.segment_sums(log_probs, offsets)

    combined = occurrences.withColumn("asks", lit(True)).unionByName(
        shards.withColumn("asks", lit(False)), allowMissingColumns=True
    )
    load = when(col("asks"), size("keys") / _SHARD_LOAD).otherwise(1)
    tiles = partition_by_group(
        replicate_to_tiles(combined, "shard", "asks", "keys", load),
        "tile",
        "asks",
        "keys",
    )
    schema = f"doc_id {combined.schema['keys'].dataType.elementType.simpleString()}, part double"
    partial_scores = map_batches(tiles, score_tiles, schema)
    return partial_scores.groupBy("doc_id").agg(F.sum("part").alias("rare_score"))
