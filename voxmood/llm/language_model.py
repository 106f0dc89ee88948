"""Train the maximum-entropy language model on a full corpus and score documents with it.

Words are counted exactly, and each is assigned a leaf in a class tree. Documents are then hashed
into a few large batches, so every token is used for training once. For each batch, the weights are
broadcast, tasks compute partial gradients, and the results are summed by tree aggregation. This
covers a bounded number of frequent words. All other words are trained in the ``rare_words`` shards,
so neither the broadcast weights nor the gradients grow with the full vocabulary.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    inline,
    lit,
    log10,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from voxmood.functions.buffers import AlignedBroadcastArray, aligned_zeros
from voxmood.llm import arrays, maxent, rare_words, vocabulary
from voxmood.llm.maxent import MaxEnt, Predictor
from voxmood.llm.rare_words import ShardRouter
from voxmood.llm.shuffles import store
from voxmood.llm.tasks import (
    Batches,
    partition_by_group,
    iter_chunks,
    prepare_documents,
    map_batches,
)
from voxmood.llm.word_tree import WIDTH, WordTree
from voxmood.session import SHUFFLE_CLEANUP_CONF
from voxmood.settings import SMALL_ARROW_BATCH_CONF, default_settings

UPDATES = 6
BASE_WEIGHT_ROWS = 1 << 18
BROADCAST_WORDS = 1 << 18

# Each task's gradient is as large as the weights, so a task should read at least that much text.
_TOKENS_PER_TASK = 3_500_000
_BLOCKS, _FAN_IN = 32, 128
_CHUNK_BYTES = 1 << 18
# The driver fetches the summed gradient in this many partitions to avoid holding it all in memory.
_PORTIONS = 8
# Nearly all observed counts fit in a byte. The rest saturate and are stored in full in ``large``.
_UINT8_MAX = 255
_PARTIAL_COUNTS_SCHEMA = "part bigint, small binary, large binary, expected binary"


@dataclass(frozen=True)
class LanguageModel:
    """A trained model with its term counts (``term``, ``n``), token total and vocabulary size.

    ``maxent`` predicts the frequent words. ``shards`` holds the models for rare words, if any.
    """

    maxent: MaxEnt
    counts: DataFrame
    tokens: int
    terms: int
    borders: np.ndarray | None = None
    shards: DataFrame | None = None

    def score(
        self, docs: DataFrame, frequent_terms: int = vocabulary.FREQUENT_TERMS
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per document.

        ``score`` is the log10 probability of the full text, including the end-of-text token.
        ``base_score`` is the same under a unigram model with add-one smoothing. A null or blank
        text has only the end-of-text token. See ``voxmood.llm`` for how null ids, duplicate ids
        and extra columns are handled.
        """
        log_count = log10(col("n") + 1).alias("value")
        frequent_df = vocabulary.get_frequent_terms(self.counts, frequent_terms).select(
            "term", log_count
        )
        frequent_lookup = vocabulary.FrequentTerms.collect(frequent_df)
        hashed_terms = vocabulary.HashedTerms(
            frequent_lookup, maxent.terms_to_tokens(frequent_lookup.terms).hashes()
        )
        tree = self.maxent.tree
        weights = self.maxent.weights
        model_state = AlignedBroadcastArray(np.exp(weights)), ShardRouter(
            tree, self.borders
        )
        broadcast_state = docs.sparkSession.sparkContext.broadcast(
            (*model_state, hashed_terms)
        )

        def score_batches(batches: Batches) -> Iterator[tuple]:
            factors, router, terms = broadcast_state.value
            predictor = Predictor(router.tree, factors)
            for chunk in iter_chunks(batches):
                doc_ids = chunk["doc_id"]
                tokens = maxent.tokenize(chunk["text"])
                word_hashes = tokens.hashes()
                token_counts = np.diff(tokens.offsets)
                ngrams, ranks, rare_occurrences = router.ranked_split(
                    tokens, word_hashes
                )
                log_probs = predictor.log_probabilities(ngrams, ranks)
                scores = arrays.segment_sums(log_probs, tokens.offsets)
                # Attach all of the chunk's rare-word bundles to its first document.
                bundles = rare_words.bundle_occurrences(rare_occurrences, doc_ids)
                sharded = arrays.to_list_array(
                    bundles, np.append(0, np.full(len(doc_ids), len(bundles)))
                )
                yield doc_ids, token_counts, scores, sharded, *terms.split(
                    tokens, word_hashes
                )

        docs = prepare_documents(docs)
        bundle_ddl = rare_words.bundle_schema(
            docs.schema["doc_id"].dataType.simpleString()
        )
        score_schema = StructType.fromDDL(
            "n_tokens bigint, score double, "
            f"sharded array<struct<{bundle_ddl}>>, {vocabulary.SPLIT_SCHEMA}"
        )
        partial_scores_df = store(
            map_batches(
                docs, score_batches, StructType([docs.schema["doc_id"], *score_schema])
            )
        )
        log_counts_df = self.counts.select("term", log_count)
        totals_df = store(
            vocabulary.add_rare_term_totals(
                partial_scores_df.drop("sharded"), log_counts_df
            )
        )
        unigram_normalization = -math.log10(self.tokens + self.terms + 1) * col(
            "n_tokens"
        )
        return self._with_sharded_words(
            totals_df, partial_scores_df.select(inline("sharded"))
        ).select(
            "doc_id",
            "n_tokens",
            col("matched").alias("n_known"),
            (col("total") + unigram_normalization).alias("base_score"),
            "score",
        )

    def _with_sharded_words(
        self, scores_df: DataFrame, bundles_df: DataFrame
    ) -> DataFrame:
        """Add each bundled rare word's log probability within its shard to ``score``."""
        if self.shards is None:
            return scores_df
        rare_scores_df = store(rare_words.score_in_shards(bundles_df, self.shards))
        total_score = col("score") + zeroifnull("rare_score")
        return scores_df.join(rare_scores_df, "doc_id", "left").withColumn(
            "score", total_score
        )


def fit_language_model(
    docs: DataFrame,
    updates: int = UPDATES,
    weight_rows: int | None = None,
    broadcast_words: int = BROADCAST_WORDS,
) -> LanguageModel:
    """Train on every token in ``docs``. With an empty corpus, every word is out of vocabulary.

    The model for up to ``broadcast_words`` frequent words is broadcast, and the rest is sharded.
    Unless ``weight_rows`` is given, the broadcast weight table has ``BASE_WEIGHT_ROWS`` rows plus
    one per class and feature. Each shard has equivalent rows for its own classes.
    """
    docs = prepare_documents(docs)
    counts_df = vocabulary.count_terms(docs, maxent.tokenize)
    n_tokens, n_terms = counts_df.agg(zeroifnull(F.sum("n")), count("*")).first()
    frequent_df = counts_df
    shard_boundaries = None
    rare_df = None
    shards_df = None
    if n_terms > broadcast_words:
        is_rare = col("n") <= _cutoff_term_count(counts_df, broadcast_words)
        frequent_df = counts_df.where(~is_rare)
        shard_boundaries, rare_df = rare_words.partition_vocabulary(
            counts_df.where(is_rare)
        )
    tree = _build_word_tree(frequent_df, rare_df)
    if weight_rows is None:
        weight_rows = BASE_WEIGHT_ROWS + len(maxent.CONTEXT_OFFSETS) * len(tree.parents)
    weights = np.zeros((weight_rows, WIDTH), np.float32)
    weight_blocks = np.array_split(weights.ravel(), _BLOCKS)
    precisions = [np.full_like(block, maxent.PRIOR) for block in weight_blocks]
    n_tasks = max(2, math.ceil(n_tokens / updates / _TOKENS_PER_TASK))
    batched_df = docs.select(
        pmod(xxhash64("doc_id"), lit(updates)).alias("update"), "text"
    )
    router = docs.sparkSession.sparkContext.broadcast(
        ShardRouter(tree, shard_boundaries)
    )
    try:
        for update in range(updates):
            texts_df = (
                batched_df.where(col("update") == update)
                .select("text")
                .coalesce(n_tasks)
            )
            for block, *event_counts in _count_events(
                texts_df, n_tasks, router, weights
            ):
                maxent.update_weights(
                    weight_blocks[block], precisions[block], *event_counts
                )
        if rare_df is not None:
            shards_df = rare_words.fit_shards(batched_df, rare_df, router)
    finally:
        router.destroy()
    return LanguageModel(
        MaxEnt(tree, weights), counts_df, n_tokens, n_terms, shard_boundaries, shards_df
    )


def _cutoff_term_count(counts_df: DataFrame, limit: int) -> int:
    """Return the count of the most frequent term outside the top ``limit``, or 0 if none."""
    for n, n_terms in sorted(counts_df.groupBy("n").count().collect(), reverse=True):
        if (limit := limit - n_terms) < 0:
            return n
    return 0


def _build_word_tree(frequent_df: DataFrame, rare_df: DataFrame | None) -> WordTree:
    """Build the class tree over the frequent terms, sorted in Spark, and the rare-word shards."""

    def hash_terms(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            yield maxent.terms_to_tokens(batch["term"]).hashes().view(np.int64), batch[
                "n"
            ]

    with default_settings(frequent_df.sparkSession, SHUFFLE_CLEANUP_CONF):
        table = map_batches(
            frequent_df.orderBy("term"), hash_terms, "word bigint, n bigint"
        ).toArrow()
    word_hashes = table["word"].to_numpy().view(np.uint64)
    counts = table["n"].to_numpy()
    if rare_df is not None:
        shard_counts = rare_df.groupBy("shard").agg(F.sum(col("n") + 1).alias("n"))
        shard_ids, shard_counts = (
            column.to_numpy()
            for column in shard_counts.toArrow().sort_by("shard").columns
        )
        word_hashes = np.append(
            word_hashes, rare_words.shard_placeholder_hashes(shard_ids)
        )
        counts = np.append(counts, shard_counts)
    return WordTree.of(word_hashes, counts)


def _count_events(
    batch: DataFrame, n_tasks: int, router: Broadcast, weights: np.ndarray
) -> Iterator[tuple]:
    """Yield (block index, observed, expected) with counts summed over up to ``n_tasks`` partitions."""
    spark = batch.sparkSession
    shape = (2, *weights.shape)
    broadcast_factors = spark.sparkContext.broadcast(
        AlignedBroadcastArray(np.exp(weights))
    )

    def compute_partial_counts(batches: Batches) -> Iterator[list]:
        predictor = Predictor(router.value.tree, broadcast_factors.value)
        counts = aligned_zeros(shape)
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            ngrams, ranks, _ = router.value.ranked_split(maxent.tokenize(chunk["text"]))
            predictor.add_counts(ngrams, ranks, *counts)
        blocks = np.array_split(counts.reshape(2, -1), _BLOCKS, axis=1)
        for part, block in enumerate(blocks, TaskContext.get().partitionId() * _BLOCKS):
            yield _packed(part, *block)

    counts_df = map_batches(batch, compute_partial_counts, _PARTIAL_COUNTS_SCHEMA)
    while n_tasks > 1:
        parent_key = (
            floor(col("part") / (_BLOCKS * _FAN_IN)) * _BLOCKS + col("part") % _BLOCKS
        )
        counts_df = map_batches(
            partition_by_group(counts_df.withColumn("part", parent_key), "part"),
            _sum_partial_counts,
            _PARTIAL_COUNTS_SCHEMA,
        )
        n_tasks = math.ceil(n_tasks / _FAN_IN)
    # The extra shuffle lets the sums run in parallel even though they are fetched sequentially.
    repartitioned_df = counts_df.repartitionById(
        _PORTIONS, (col("part") % _PORTIONS).cast("int")
    )
    try:
        with default_settings(spark, SMALL_ARROW_BATCH_CONF):
            rows = repartitioned_df.toLocalIterator()
        for row in rows:
            yield _decode_partial_counts(*row)
        repartitioned_df.rdd.cleanShuffleDependencies(blocking=True)
    finally:
        broadcast_factors.destroy()


def _packed(part: int, observed: np.ndarray, expected: np.ndarray) -> list[list]:
    """Encode a block's counts as one row of ``_PARTIAL_COUNTS_SCHEMA``."""
    small = np.minimum(observed, _UINT8_MAX).astype(np.uint8)
    float_arrays = (
        np.asarray(counts, np.float32)
        for counts in (observed[small == _UINT8_MAX], expected)
    )
    return [[part], *([array.tobytes()] for array in (small, *float_arrays))]


def _decode_partial_counts(
    part: int, small: bytes, large: bytes, expected: bytes
) -> tuple:
    observed = np.frombuffer(small, np.uint8).astype(np.float32)
    observed[observed == _UINT8_MAX] = np.frombuffer(large, np.float32)
    return part, observed, np.frombuffer(expected, np.float32)


def _sum_partial_counts(batches: Batches) -> Iterator[list]:
    rows = (
        _decode_partial_counts(**row) for batch in batches for row in batch.to_pylist()
    )
    for part, group in groupby(rows, itemgetter(0)):
        sums = np.array(next(group)[1:], float)
        for _, observed, expected in group:
            sums[0] += observed
            sums[1] += expected
        yield _packed(part, *sums)
