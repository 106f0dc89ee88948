import pickle
import tracemalloc
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import by_hand
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    generate_prose,
    read_texts,
)
from voxmood.functions.buffers import ALIGNMENT, AlignedBroadcastArray
from voxmood.llm import arrays, language_model, maxent, queries, rare_words, vocabulary
from voxmood.llm.language_model import fit_language_model
from voxmood.llm.texts import Tokens
from voxmood.llm.word_tree import WIDTH, WordTree

BASE_SCORE_COLUMNS = "n_tokens", "n_known", "base_score"


def random_model(words, leaves=WIDTH * WIDTH):
    rng = np.random.default_rng(0)
    words = [*words, *(f"word{n}" for n in range(leaves - 1 - len(words)))]
    hashes = maxent.terms_to_tokens(pa.array(words, pa.string())).hashes()
    weights = rng.normal(size=(64, WIDTH)).astype(np.float32)
    return maxent.MaxEnt(WordTree.of(hashes, rng.integers(1, 9, len(words))), weights)


def assert_base_scores(scored_df, train_texts, texts):
    expected = by_hand.unigram_scores(train_texts, texts).items()
    assert collect_by_id(scored_df, *BASE_SCORE_COLUMNS) == {
        key: pytest.approx(row, rel=1e-9) for key, row in expected
    }


def test_log_probability_gradient_matches_finite_difference():
    model = random_model(["the", "of", ""])
    tokens = maxent.tokenize(pa.array([generate_prose(1, 30), None]))
    observed, expected = np.zeros((2, *model.weights.shape), np.float32)
    model.add_counts(tokens, observed, expected)
    assert (
        observed.sum()
        == 2 * 32 * len(maxent.CONTEXT_OFFSETS)
        == pytest.approx(expected.sum())
    )
    direction = (
        np.random.default_rng(1).normal(size=observed.shape).astype(np.float32) / 100
    )
    forward, backward = (
        replace(model, weights=model.weights + sign * direction)
        .log_probabilities(tokens)
        .sum()
        for sign in (1, -1)
    )
    derivative = ((observed - expected) * direction).sum()
    assert (forward - backward) / 2 * np.log(10) == pytest.approx(derivative, rel=0.01)


@pytest.mark.parametrize("leaves", [2, 5, 13, 150, 1024, 40_000])
def test_counts_and_scores_match_reference_hierarchical_softmax(leaves):
    model = random_model([""], leaves)
    word_ids = np.random.default_rng(2).zipf(1.2, 1500) % leaves
    tokens = maxent.tokenize(pa.array([" ".join(f"word{n}" for n in word_ids)]))
    tree, ngrams = model.tree, maxent.ngrams(tokens)
    ref = np.zeros((2, *model.weights.shape))
    log_probs = np.zeros(ngrams.shape[1])
    for token_idx, contexts in enumerate(maxent._context_hashes(ngrams).T):
        (slot,) = tree.leaves[tree.ranks(ngrams[:1, token_idx])]
        while slot >= 0:
            group, outcome = divmod(int(slot), WIDTH)
            rows = (arrays.mix64(contexts + group) >> 32) * len(model.weights) >> 32
            exp_logits = np.exp(
                tree.biases[group] + model.weights[rows].sum(axis=0, dtype=float)
            )
            log_probs[token_idx] += np.log10(exp_logits[outcome] / exp_logits.sum())
            np.add.at(ref[0], (rows, outcome), 1)
            np.add.at(ref[1], rows, exp_logits / exp_logits.sum())
            slot = tree.parents[group]
    counts = np.zeros(ref.shape, np.float32)
    model.add_counts(tokens, *counts)
    assert np.array_equal(counts[0], ref[0]) and np.allclose(
        counts[1], ref[1], rtol=1e-4
    )
    assert model.ngram_log_probabilities(ngrams) == pytest.approx(log_probs, abs=1e-5)


def test_exponentials_are_computed_per_weight_not_per_token(monkeypatch):
    model = random_model(["the", ""])
    tokens = maxent.tokenize(pa.array([generate_prose(1, 3000)]))
    original_exp, input_sizes = np.exp, []

    def exp_spy(values, **kwargs):
        input_sizes.append(values.size)
        return original_exp(values, **kwargs)

    monkeypatch.setattr(np, "exp", exp_spy)
    model.add_counts(tokens, *np.zeros((2, *model.weights.shape), np.float32))
    model.log_probabilities(tokens)
    assert sum(input_sizes) <= model.weights.size + 2 * model.tree.biases.size


def test_score_is_independent_of_preceding_texts():
    model = random_model(["the"])
    texts = [generate_prose(1, 3000), "", "the", generate_prose(2)]
    unbatched = [
        model.log_probabilities(maxent.tokenize(pa.array([text])))[0] for text in texts
    ]
    assert model.log_probabilities(maxent.tokenize(pa.array(texts))) == pytest.approx(
        unbatched
    )


def test_query_has_exact_base_scores_and_outperforms_them_on_held_out_text(
    spark, data_dir
):
    texts = read_texts(data_dir)
    scored_df = queries.language_model_scores(spark, data_dir)
    train_texts = {
        key: text for key, text in texts.items() if zlib.crc32(b"%d" % key) % 7 != 2
    }
    assert_base_scores(scored_df, train_texts.values(), texts)
    rows = scored_df.collect()
    held_out = [row for row in rows if row.held_out]
    assert {row.doc_id for row in held_out} == texts.keys() - train_texts.keys()
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain > 0.1 * sum(row.n_tokens for row in held_out)


def test_learns_word_order_and_probabilities_sum_below_one(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_TOKENS_PER_TASK", 100)
    monkeypatch.setattr(language_model, "_FAN_IN", 3)
    train_df = corpus(spark, dict.fromkeys(range(3000), "a b c"))
    model = fit_language_model(train_df, updates=2, weight_rows=256)
    texts = dict(enumerate(["a b c", "c b a", "a b", "a b c a", "a b unseen", ""]))
    seen, *unseen = map(
        collect_by_id(model.score(corpus(spark, texts)), "score").get, texts
    )
    assert (
        seen > max(unseen) + 0.5
        and 0.1 < sum(10**score for score in (seen, *unseen)) < 1
    )


@pytest.mark.parametrize("leaves", [1, 2, 33, 1025, 40_000])
def test_next_word_probabilities_sum_to_one(leaves):
    model = random_model([], leaves)
    words = [f"word{n}" for n in range(leaves)]
    logp = model.log_probabilities(maxent.terms_to_tokens(pa.array(words)))
    assert len(set(model.tree.leaves)) == leaves and (
        10**logp
    ).sum() == pytest.approx(1, rel=1e-5)


def test_distinguishes_rare_words_with_shared_prefix_as_contexts_and_outcomes(spark):
    common = " ".join(f"word{n}" for n in range(1500))
    seen = [
        "theatre thespian",
        "theorem thesis",
        "thermal of theory",
        "theology of theism",
    ]
    swapped = [
        "theatre thesis",
        "theorem thespian",
        "thermal of theism",
        "theology of theory",
    ]
    train_df = corpus(spark, dict(enumerate([common] * 50 + seen * 40)))
    model = fit_language_model(train_df, updates=3)
    scores = collect_by_id(
        model.score(corpus(spark, dict(enumerate(seen + swapped)))), "score"
    )
    assert all(scores[key] > scores[key + len(seen)] + 0.3 for key in range(len(seen)))


def test_weight_table_grows_with_vocabulary(spark):
    texts = (" ".join(f"word{n}" for n in range(count)) for count in (10, 50_000))
    small, large = (
        fit_language_model(corpus(spark, {0: text}), updates=1) for text in texts
    )
    assert large.maxent.weights.size > small.maxent.weights.size + large.terms


def test_broadcast_model_size_is_bounded_for_large_vocabulary(spark):
    texts = {key: " ".join(f"w{key}x{n}" for n in range(4000)) for key in range(100)}
    model = fit_language_model(corpus(spark, texts), updates=1)
    assert (
        len(model.maxent.tree.words) <= 1 << 18 and len(model.maxent.weights) < 290_000
    )
    shard_sizes = [
        len(pickle.loads(row.model).tree.words) for row in model.shards.collect()
    ]
    assert sum(shard_sizes) == 400_000 and max(shard_sizes) < 80_000


def test_learns_sharded_words_as_contexts_and_outcomes(spark, monkeypatch):
    monkeypatch.setattr(rare_words, "_SHARD_LOAD", 500)
    filler_words = [f"word{n}" for n in range(200)]
    seen = [
        "theatre thespian",
        "theorem thesis",
        "thermal of theory",
        "theology of theism",
    ]
    swapped = [
        "theatre thesis",
        "theorem thespian",
        "thermal of theism",
        "theology of theory",
    ]
    train_texts = [" ".join(filler_words)] * 3 + seen * 40
    docs = corpus(spark, dict(enumerate(train_texts)))
    model = fit_language_model(docs, updates=3, weight_rows=4096, broadcast_words=2)
    texts = dict(enumerate([*seen, *swapped, None, "zzz", *["unseen " * 30] * 60]))
    scored_df = model.score(corpus(spark, texts))
    scores = collect_by_id(scored_df, "score")
    assert_base_scores(scored_df, train_texts, texts)
    assert all(scores[key] > scores[key + len(seen)] + 0.3 for key in range(len(seen)))

    shards = {row.shard: pickle.loads(row.model) for row in model.shards.collect()}
    assert len(shards) == len(model.borders) + 1 > 3
    router = rare_words.ShardRouter(model.maxent.tree, model.borders)
    for key, text in texts.items():
        ngrams, occurrences = router.split(
            maxent.tokenize(pa.array([text], pa.string()))
        )
        expected = model.maxent.ngram_log_probabilities(ngrams).sum()
        for shard, *words in map(dict.values, occurrences[0].as_py()):
            ngram = np.array(words).view(np.uint64)[:, None]
            expected += shards[shard].ngram_log_probabilities(ngram)[0]
        assert scores[key] == pytest.approx(expected, rel=1e-5)


def test_sharded_model_is_initialized_as_add_one_unigram(spark, monkeypatch):
    monkeypatch.setattr(rare_words, "_SHARD_LOAD", 500)
    docs = corpus(spark, {key: f"the word{key % 150}" for key in range(200)})
    model = fit_language_model(docs, updates=1, weight_rows=256, broadcast_words=2)
    total = model.tokens + model.terms + len(model.borders) + 2
    root_model = model.maxent

    def get_prior(trained, words):
        untrained = replace(trained, weights=np.zeros_like(trained.weights))
        return 10 ** untrained.ngram_log_probabilities(
            np.tile(words, (maxent.ORDER, 1))
        )

    counts = []
    for row in model.shards.collect():
        shard = pickle.loads(row.model)
        leaf = rare_words.shard_placeholder_hashes(np.array([row.shard]))
        counts.extend(
            total * get_prior(root_model, leaf) * get_prior(shard, shard.tree.words) - 1
        )
    assert sorted(counts) == pytest.approx([1] * 100 + [2] * 50, rel=1e-4)


def test_gradient_is_exact_and_never_fully_materialized_on_driver(spark):
    texts = {key: "the of " * 200 + generate_prose(key, 200) for key in range(8)}
    model = replace(
        random_model(["the", "of"]), weights=np.zeros((1 << 16, WIDTH), np.float32)
    )
    counts = np.zeros((2, *model.weights.shape), np.float32)
    model.add_counts(maxent.tokenize(pa.array(texts.values())), *counts)
    blocks = np.array_split(counts.reshape(2, -1), language_model._BLOCKS, axis=1)
    router = spark.sparkContext.broadcast(rare_words.ShardRouter(model.tree, None))
    batch_df = corpus(spark, texts).select("text").repartition(3)

    memory_usage = []
    block_ids = []
    baseline = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for block_id, *events in language_model._count_events(
            batch_df, 3, router, model.weights
        ):
            memory_usage.append(
                tracemalloc.get_traced_memory()[0]
                + pa.total_allocated_bytes()
                - baseline
            )
            block_ids.append(block_id)
            assert np.array_equal(events[0], blocks[block_id][0])
            assert np.allclose(events[1], blocks[block_id][1], rtol=1e-3)
    finally:
        tracemalloc.stop()
    assert sorted(block_ids) == list(range(len(blocks))) and counts[0].max() > 1000
    assert max(memory_usage) < counts.nbytes / 2


def test_broadcast_weights_are_cache_line_aligned():
    weights = random_model([]).weights
    deserialized = pickle.loads(pickle.dumps(AlignedBroadcastArray(weights)))
    assert (
        np.array_equal(deserialized, weights)
        and deserialized.ctypes.data % ALIGNMENT == 0
    )


@pytest.mark.parametrize("keys", [[], [0], [5, 6, 7, 9], [1, 1 << 63, (1 << 64) - 1]])
def test_sorted_key_index_finds_only_indexed_keys(keys):
    lookup_keys = [0, 1, 5, 7, 8, 9, 10, 1 << 63, (1 << 64) - 1]
    ranks = arrays.SortedKeyIndex(np.array(keys, np.uint64)).ranks(
        np.array(lookup_keys, np.uint64)
    )
    assert ranks.tolist() == [
        keys.index(key) if key in keys else len(keys) for key in lookup_keys
    ]


def test_rare_word_stays_rare_on_hash_collision_with_frequent_word():
    frequent = vocabulary.FrequentTerms(pa.array([b"the"]), np.array([2.0]))
    tokens = maxent.tokenize(pa.array(["the cat the cat", None]))
    hashed = vocabulary.HashedTerms(frequent, np.zeros(1, np.uint64))
    totals, matched, rare = hashed.split(tokens, np.zeros(6, np.uint64))
    assert (totals.tolist(), matched.tolist()) == ([4, 0], [2, 0])
    end_token = {"term": b"", "n": 1}
    assert rare.to_pylist() == [[{"term": b"cat", "n": 2}, end_token], [end_token]]


@pytest.mark.parametrize("length", [1, 6, 7, 8, 9, 255, 300])
def test_hash_collisions_are_resolved_by_last_byte_or_length(length):
    word = "a" * length
    collisions = [word[:-1] + "b", word + "\0", word + "a" * 256]
    frequent = vocabulary.FrequentTerms(pa.array([word.encode()]), np.array([2.0]))
    tokens = maxent.terms_to_tokens(pa.array([word, *collisions]))
    hashed = vocabulary.HashedTerms(frequent, np.zeros(1, np.uint64))
    totals, matched, rare = hashed.split(tokens, np.zeros(4, np.uint64))
    assert (totals.tolist(), matched.tolist()) == ([2, 0, 0, 0], [1, 0, 0, 0])
    assert rare.to_pylist() == [
        [],
        *([{"term": term.encode(), "n": 1}] for term in collisions),
    ]


def test_short_frequent_words_are_matched_without_copying(monkeypatch):
    frequent = vocabulary.FrequentTerms(
        pa.array([b"", b"the", b"thespian"]), np.ones(3)
    )
    hashed = vocabulary.HashedTerms(
        frequent, maxent.terms_to_tokens(frequent.terms).hashes()
    )
    tokens = maxent.tokenize(pa.array(["the " * 100 + "thespian cat"]))
    original_strings, copied = Tokens.strings, []

    def strings_spy(self):
        copied.extend(original_strings(self).to_pylist())
        return original_strings(self)

    monkeypatch.setattr(Tokens, "strings", strings_spy)
    _, matched, _ = hashed.split(tokens, tokens.hashes())
    assert matched.tolist() == [102] and copied == [b"thespian", b"cat"]


def test_rare_occurrences_are_bundled_into_one_row_per_shard():
    router = rare_words.ShardRouter(
        random_model(["the", ""]).tree, np.array([ord("m") << 56], "u8")
    )
    _, occurrences = router.split(
        maxent.tokenize(pa.array(["ant the zebra bee", None, "cat " * 50]))
    )
    bundles = rare_words.bundle_occurrences(
        occurrences, pa.array(["a", "b", "c"])
    ).to_pylist()
    assert [row["keys"] for row in bundles] == [["a"] * 2 + ["c"] * 50, ["a"]]
    zebra_ngram = maxent.terms_to_tokens(pa.array(["zebra", "the", "ant"])).hashes()
    assert bundles[1] == {"shard": 1, "keys": ["a"], "ngrams": zebra_ngram.tobytes()}


def test_sharded_model_handles_string_ids_and_texts_without_rare_words(spark):
    docs = corpus(spark, {key: f"the word{key % 5}" for key in range(20)})
    model = fit_language_model(docs, updates=1, weight_rows=256, broadcast_words=2)
    input_df = corpus(spark, {0: "the", 1: "the word3"}).repartitionByRange(2, "doc_id")
    scored_df = model.score(input_df.selectExpr("string(doc_id) AS doc_id", "text"))
    scores = collect_by_id(scored_df, "score")
    assert scores.keys() == {"0", "1"} and all(
        -np.inf < score < 0 for score in scores.values()
    )


def test_handles_edge_case_documents_with_few_broadcast_words(odd_docs):
    model = fit_language_model(
        odd_docs.where("doc_id < 10"), updates=1, weight_rows=256
    )
    scored_df = model.score(odd_docs, frequent_terms=20)
    assert_base_scores(
        scored_df,
        [text for key, text in EDGE_CASE_TEXTS.items() if key < 10],
        EDGE_CASE_TEXTS,
    )
    assert all(
        -np.inf < score < 0 for score in collect_by_id(scored_df, "score").values()
    )


def test_handles_empty_corpus(odd_docs, no_docs):
    untrained = fit_language_model(no_docs, updates=1, weight_rows=256)
    assert untrained.score(no_docs).isEmpty()
    assert_base_scores(untrained.score(odd_docs), [], EDGE_CASE_TEXTS)
