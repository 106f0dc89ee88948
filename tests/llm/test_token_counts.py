import os
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, read_texts
from voxmood.llm import queries
from voxmood.llm.arrays import segment_sums
from voxmood.llm.pretokens import load_tokenizer
from voxmood.llm.token_counts import count_tokens

FRAGMENTS = [
    "'",
    "s",
    "ll",
    "re",
    "S",
    " ",
    "\n",
    " ",
    "\x1c",
    "7",
    "½",
    "!",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
    "".join
)


def tokenizer_path(filename=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@cache
def both_tokenizers():
    tokenizer_json = Path(tokenizer_path()).read_text(encoding="utf-8")
    return load_tokenizer(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def encoded_length(text):
    return len(both_tokenizers()[1].encode(text or "", add_special_tokens=False))


@settings(deadline=None, max_examples=500)
@given(st.lists(TEXTS, max_size=5))
def test_subword_counts_per_pretoken_sum_to_encoded_length(texts):
    tokenizer, _ = both_tokenizers()
    pretokens = tokenizer.pretokens(pa.array(texts, pa.string()))
    counts = segment_sums(
        tokenizer.count_pieces(pretokens.strings()), pretokens.offsets
    )
    assert counts.tolist() == list(map(encoded_length, texts))


def test_query_matches_reference_tokenizer(spark, data_dir):
    expected = {
        doc_id: (len(text.encode()), n_tokens := encoded_length(text), n_tokens > 512)
        for doc_id, text in read_texts(data_dir).items()
    }
    result = queries.token_counts(spark, data_dir)
    assert collect_by_id(result, "n_bytes", "n_tokens", "over_limit") == expected


@pytest.mark.parametrize("frequent_terms", [0, 50])
def test_edge_case_documents_with_few_or_no_broadcast_pretokens(
    odd_docs, frequent_terms
):
    counts = collect_by_id(
        count_tokens(odd_docs, tokenizer_path(), frequent_terms), "n_bytes", "n_tokens"
    )
    assert counts == {
        doc_id: (len((text or "").encode()), encoded_length(text))
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }


def test_empty_corpus(no_docs):
    assert count_tokens(no_docs, tokenizer_path()).isEmpty()


def test_rejects_non_byte_level_tokenizer(no_docs):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(no_docs, tokenizer_path("word_bpe_49k.json"))
