"""Exact token counts without encoding the documents.

A text's count is the sum over its pre-tokens, and a corpus has far fewer distinct pre-tokens than
tokens. Each distinct pre-token is therefore encoded once, its subword count is joined to the
per-document pre-token frequencies, and the products are summed. Token ids are never materialized
for a document.
"""

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from voxmood.llm import vocabulary
from voxmood.llm.pretokens import load_tokenizer
from voxmood.llm.shuffles import store
from voxmood.llm.tasks import (
    Batches,
    bounded_sample,
    prepare_documents,
    map_batches,
    map_texts,
)
from voxmood.llm.texts import Tokens

# Sample size for choosing which pre-tokens to broadcast. It does not affect the counts.
_SAMPLE_DOCUMENTS = 30_000


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    max_frequent_terms: int = vocabulary.FREQUENT_TERMS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per document for a byte-level BPE tokenizer.

    No special tokens are added, and one that appears in a text counts as a single token. Null and
    empty texts have zero tokens. The tokenizer file is read on the driver. See ``voxmood.llm`` for
    how null ids, duplicate ids and extra columns are handled.
    """
    docs, sc = prepare_documents(docs), docs.sparkSession.sparkContext
    tokenizer_json = sc.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))
    load_tokenizer(tokenizer_json.value)

    def pretokenize(texts: pa.Array) -> Tokens:
        return load_tokenizer(tokenizer_json.value).pretokens(texts)

    def count_pieces(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            yield batch["term"], load_tokenizer(tokenizer_json.value).count_pieces(
                batch["term"]
            )

    def with_piece_counts(terms: DataFrame) -> DataFrame:
        return map_batches(
            terms.select("term"), count_pieces, "term binary, value bigint"
        )

    sample_counts = vocabulary.count_terms(
        bounded_sample(docs, "doc_id", _SAMPLE_DOCUMENTS), pretokenize
    )
    frequent_terms = with_piece_counts(
        vocabulary.get_frequent_terms(sample_counts, max_frequent_terms)
    )
    frequent_lookup = sc.broadcast(vocabulary.FrequentTerms.collect(frequent_terms))

    def split_terms(texts: pa.Array) -> tuple:
        return pc.binary_length(texts).fill_null(0), *frequent_lookup.value.split(
            pretokenize(texts)
        )

    schema = f"n_bytes bigint, {vocabulary.SPLIT_SCHEMA}"
    split_df = store(
        map_texts(docs, split_terms, schema, chunk_bytes=vocabulary.MAX_CHUNK_BYTES)
    )
    rare_terms = store(
        with_piece_counts(
            vocabulary.explode_rare_terms(split_df).select("term").distinct()
        )
    )
    totals = vocabulary.add_rare_term_totals(split_df, rare_terms)
    return totals.select(
        "doc_id", "n_bytes", col("total").cast("bigint").alias("n_tokens")
    )
