import random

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
    read_texts,
)
from tests.support import create_df, read_rows, sorted_tuples
from voxmood.llm import cgk, queries
from voxmood.llm.decontamination import find_benchmark_matches, contamination_report

ITEM_SCHEMA = "item_id bigint, text string"


def with_typos(text, count, seed):
    rng, characters = random.Random(seed), list(text)
    for i in rng.sample(range(len(text)), count):
        characters[i] = rng.choice(["", "#", "#" + characters[i]])
    return "".join(characters)


@settings(deadline=None)
@given(st.text("abé", min_size=1, max_size=80), st.text("abé", max_size=120))
def test_bit_parallel_distance_matches_reference(item, text):
    assert cgk.substring_distance(item, text) == by_hand.substring_distance(item, text)


@pytest.mark.parametrize(
    ("edit_rate", "least_recall"), [(0, 1), (0.03, 0.99), (0.1, 0.9)]
)
def test_finds_edited_items_with_exact_edit_distance(edit_rate, least_recall):
    items = [generate_prose(seed, 15 + seed % 40).lower() for seed in range(200)]
    edited = [
        with_typos(item, int(edit_rate * len(item)), n) for n, item in enumerate(items)
    ]
    texts = [
        f"{generate_prose(-n - 1, 30)} {item} {generate_prose(-n - 500, 30)}"
        for n, item in enumerate(edited)
    ]
    index = cgk.ItemIndex(pa.array(items), cgk.MatchTolerance())
    matches = index.search(pa.array(texts))
    assert index.recall >= 0.95 and len(matches) >= least_recall * len(items)
    assert all(text_idx == item_idx for text_idx, item_idx in matches)
    for (text_idx, item_idx), distance in list(matches.items())[:20]:
        normalized = " ".join(texts[text_idx].lower().split())
        assert distance == by_hand.substring_distance(items[item_idx], normalized)


def test_search_tolerates_case_whitespace_and_quotes_but_not_heavy_edits_or_partial_items():
    item = generate_prose("item", 40, "de").replace("ß", "s")
    cjk_item = "".join(map(chr, range(20000, 20060)))
    texts = [
        "„{}“".format(item.upper().replace(" ", " \n\t")),
        f"前文{cjk_item}后文",
        with_typos(item, len(item) // 4, 0),
        item[:140],
        item[140:],
    ]
    index = cgk.ItemIndex(pa.array([item, cjk_item]), cgk.MatchTolerance())
    assert index.search(pa.array(texts)) == {(0, 0): 0, (1, 1): 0}


def test_finds_very_long_and_repetitive_items():
    items = [generate_prose("long", 20_000), "ha " * 5000]
    texts = [f"Before. {items[0]}", "ha " * 100_000, "ha " * 100]
    matches = cgk.ItemIndex(pa.array(items), cgk.MatchTolerance()).search(
        pa.array(texts)
    )
    assert matches == {(0, 0): 0, (1, 1): 0}


def test_query_flags_documents_containing_benchmark_items(spark, data_dir):
    items = [
        " ".join(row["text"].lower().split())
        for row in read_rows(data_dir, "benchmark")
    ]
    normalized = {
        key: " ".join(text.lower().split())
        for key, text in read_texts(data_dir).items()
    }
    expected = {
        key: any(item in text for item in items) for key, text in normalized.items()
    }
    assert any(expected.values())
    assert (
        collect_by_id(queries.benchmark_contamination(spark, data_dir), "contaminated")
        == expected
    )


def test_handles_edge_case_documents_and_items(spark, odd_docs):
    suffix = EDGE_CASE_TEXTS[8][-300:].partition(" ")[2]
    rows = [
        (1, suffix),
        (1, suffix),
        (0, suffix),
        (2, None),
        (3, ""),
        (4, " \n"),
        (None, "One"),
    ]
    matches = find_benchmark_matches(
        odd_docs, create_df(spark, ITEM_SCHEMA, *rows, (5, "345 !!"))
    )
    assert sorted_tuples(matches) == [(3, 5, 0), (8, 0, 0), (8, 1, 0)]
    report = collect_by_id(
        contamination_report(odd_docs, matches), "contaminated", "n_items", "item_id"
    )
    assert report == dict.fromkeys(EDGE_CASE_TEXTS, (False, 0, None)) | {
        3: (True, 1, 5),
        8: (True, 2, 0),
    }


def test_empty_corpus_or_benchmark_returns_no_matches(spark, odd_docs, no_docs):
    assert find_benchmark_matches(
        no_docs, create_df(spark, ITEM_SCHEMA, (1, generate_prose(1)))
    ).isEmpty()
    assert find_benchmark_matches(odd_docs, create_df(spark, ITEM_SCHEMA)).isEmpty()


def test_large_benchmark_is_matched_in_blocks(spark):
    items = {key: generate_prose(key, 30) for key in range(20)}
    docs = corpus(spark, items).coalesce(1)
    benchmark = create_df(spark, ITEM_SCHEMA, *items.items())
    matches = find_benchmark_matches(docs, benchmark, block_bytes=1000)
    assert sorted_tuples(matches) == [(key, key, 0) for key in items]
