import hashlib
import random
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count_distinct

from tests.llm import by_hand
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    generate_prose,
    read_texts,
)
from voxmood.llm import bwt, queries
from voxmood.llm.passages import shared_passages
from voxmood.llm.repeats import remove_repeats
from voxmood.llm.texts import Texts

SHARDS = st.lists(
    st.lists(st.text("ab\0", min_size=1, max_size=40), min_size=1), min_size=1
)


@settings(deadline=None)
@given(SHARDS, st.integers(1, 45))
def test_bwt_merge_returns_sorted_suffixes_and_lcp_array(shards, depth):
    transforms, orders = zip(
        *(bwt.transform(Texts.of(pa.array(shard))) for shard in shards)
    )
    strings = [shard[index] for shard, order in zip(shards, orders) for index in order]
    bwt_shards = bwt.Shards.of(transforms)
    interleave, lcp = bwt_shards.merge(depth)
    suffix_refs = (
        (strings[bwt_shards.strings[row]], bwt_shards.lengths[row])
        for row in interleave
    )
    suffixes = [
        string[len(string) - length :][:depth] for string, length in suffix_refs
    ]
    assert suffixes == sorted(
        text[n:][:depth] for text in strings for n in range(len(text) + 1)
    )
    assert lcp.tolist() == [
        0,
        *(len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])),
    ]


def test_query_matches_brute_force_reference(spark, data_dir):
    texts = read_texts(data_dir)
    byte_counts = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    expected = {
        doc_id: (
            byte_counts[doc_id],
            byte_counts[doc_id] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in by_hand.repeats(texts, 200).items()
    }
    result = queries.repeated_strings(spark, data_dir)
    assert (
        collect_by_id(result, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


def test_edge_case_documents(odd_docs):
    result = remove_repeats(odd_docs, keep=["doc_id", "spans", "anchor"])
    assert collect_by_id(result, "spans", "kept_bytes") == by_hand.repeats(
        EDGE_CASE_TEXTS, 200
    )
    rows_by_id = collect_by_id(result, "kept_text", "anchor")
    assert [rows_by_id[doc_id] for doc_id in (-(2**63), -1, 4)] == [
        (None, "extra"),
        *[("", "extra")] * 2,
    ]


def test_empty_corpus(no_docs):
    assert remove_repeats(no_docs).isEmpty()


def test_removes_short_repeats_with_small_alphabet_and_small_buckets(
    spark, as_if_large
):
    rng = random.Random(0)
    texts = {
        doc_id: "".join(rng.choices("abé", k=rng.randrange(60)))
        for doc_id in range(150)
    }
    result = remove_repeats(corpus(spark, texts), length=11, bucket_bytes=256)
    assert collect_by_id(result, "spans", "kept_bytes") == by_hand.repeats(texts, 11)


def test_boilerplate_in_every_document_is_split_into_bounded_groups(spark):
    boilerplate = generate_prose("line", 45)
    texts = {
        doc_id: f"{generate_prose(doc_id, 40)} {boilerplate} {generate_prose(-doc_id, 40)}"
        for doc_id in range(1, 200)
    }
    docs = corpus(spark, texts)
    distinct_counts_df = (
        shared_passages(docs, 200, 10).groupBy("anchor").agg(count_distinct("bytes"))
    )
    assert max(count for _, count in distinct_counts_df.collect()) <= 10
    result = remove_repeats(docs, bucket_bytes=2000)
    assert collect_by_id(result, "spans", "kept_bytes") == by_hand.repeats(texts, 200)


def test_matches_respect_document_boundaries_and_text_drops_partial_characters(spark):
    texts = {1: "xä12345678", 2: "yĤ12345678", 3: "abcd", 4: "efgh", 5: "abcdefgh"}
    result = collect_by_id(
        remove_repeats(corpus(spark, texts).coalesce(1), 8), "kept_bytes", "kept_text"
    )
    assert (result[1], result[5]) == ((b"x\xc3", "x"), (b"abcdefgh", "abcdefgh"))


def test_rejects_zero_length(no_docs):
    with pytest.raises(ValueError, match="length"):
        remove_repeats(no_docs, 0)
