import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import by_hand
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    generate_prose,
    replace_words,
)
from tests.support import assert_matches_sql, create_df
from voxmood.llm import near_duplicates, queries
from voxmood.llm.components import connected_components
from voxmood.llm.minhash import MinHash
from voxmood.llm.near_duplicates import near_duplicate_groups

RESULT_COLUMNS = "n_shingles", "component_id", "kept"


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAäÄ\0 \n\x1c ", max_size=40)), st.integers(1, 5))
def test_shingle_sets_have_one_hash_per_distinct_shingle(texts, shingle_words):
    _, offsets = MinHash(shingle_words).shingle_sets(pa.array(texts, pa.string()))
    assert np.diff(offsets).tolist() == [
        len(by_hand.shingles(text, shingle_words)) for text in texts
    ]


def test_collision_rates_at_threshold_match_theoretical_probabilities():
    minhash = MinHash(shingle_words=1)
    texts = [
        " ".join(f"{n}-{w}" for w in range(s, s + 45))
        for n in range(1000)
        for s in (0, 5)
    ]
    signatures = np.array(list(map(list, minhash.sketch(pa.array(texts))[2])))
    hash_matches = signatures[::2] == signatures[1::2]
    band_matches = hash_matches.reshape(len(hash_matches), minhash.bands, -1).all(
        axis=2
    )
    assert (hash_matches.mean(), band_matches.mean()) == pytest.approx(
        (0.8, 0.8**6), abs=0.01
    )
    assert (
        band_matches.any(axis=1).all()
        and hash_matches.sum(axis=1).min() >= minhash.least_agreement
    )


def test_connected_components_handles_chain_star_and_degenerate_edges(spark):
    chain_nodes = random.Random(0).sample(range(100), 40)
    star_edges = [(500, leaf) for leaf in range(200, 400)]
    edges = [*zip(chain_nodes, chain_nodes[1:]), *star_edges, (-7, 900), (900, -7)]
    edges_df = create_df(
        spark, "one bigint, other bigint", *edges, (1000, 1000), (None, 1001)
    )
    expected = by_hand.components({node for edge in edges for node in edge}, edges)
    assert dict(connected_components(edges_df).collect()) == {
        node: component for node, component in expected.items() if node != component
    }


def test_query_matches_reference_sql(spark, data_dir):
    result = queries.near_duplicates(spark, data_dir)
    assert_matches_sql(result, queries.NEAR_DUPLICATES_SQL, data_dir)


def test_edge_case_documents(odd_docs):
    result = collect_by_id(near_duplicate_groups(odd_docs), *RESULT_COLUMNS)
    assert result == by_hand.near_duplicates(EDGE_CASE_TEXTS, 5)
    assert [result[doc_id][1] for doc_id in (-1, 0, 2, 12, 13)] == [-1, 0, 1, 11, 11]


def test_empty_corpus(no_docs):
    assert near_duplicate_groups(no_docs).isEmpty()


def test_pivot_comparisons_alone_connect_large_near_duplicate_cluster(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_across_components", pytest.fail)
    texts = {
        doc_id: replace_words(generate_prose("base", 200), doc_id)
        for doc_id in range(500)
    }
    component_ids = collect_by_id(
        near_duplicate_groups(corpus(spark, texts), block_documents=64), "component_id"
    )
    assert component_ids == dict.fromkeys(texts, 0)


def test_small_tiles_preserve_matches_near_similarity_threshold(spark):
    texts = {
        doc_id: replace_words(generate_prose("base", 150), doc_id, 2 + doc_id % 9)
        for doc_id in range(200)
    }
    texts |= {
        300: "a b c d e f g h i j",
        301: "b c d e f g h i j k",
        302: "c d e f g h i j k l",
    }
    expected = by_hand.near_duplicates(texts, 2)
    assert (
        5 < sum(is_kept for *_, is_kept in expected.values()) < 150
        and expected[302][1] == 300
    )
    result = near_duplicate_groups(corpus(spark, texts), MinHash(2), block_documents=16)
    assert collect_by_id(result, *RESULT_COLUMNS) == expected
