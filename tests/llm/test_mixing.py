from collections import defaultdict
from statistics import fmean

import pytest
from pyspark.sql.functions import col, lit

from tests.llm import by_hand
from tests.llm.support import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, collect_by_id
from tests.support import create_df, read_rows, sorted_tuples
from voxmood.llm import queries
from voxmood.llm.mixing import mix_sources, repeat_documents


def assert_valid_mix(mix_df, texts, sources):
    by_source = defaultdict(list)
    for row in mix_df.collect():
        assert (
            row.size == len(by_hand.words(texts[row.doc_id])) and 0 <= row.copies <= 3
        )
        by_source[sources[row.doc_id]].append(row)
    assert sum(map(len, by_source.values())) == len(texts)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in by_hand.mix_targets(sizes).items():
        rows = by_source[source]
        (reported,) = {(row.source_size, row.target) for row in rows}
        assert reported == pytest.approx((sizes[source], target))
        sampled_size = sum(row.size * row.copies for row in rows)
        assert abs(sampled_size - target) <= max(row.size for row in rows) / 2
        assert all(
            abs(row.copies - target / sizes[source]) < 1 for row in rows if row.size
        )


def test_query_samples_each_source_close_to_its_target(spark, data_dir):
    rows = read_rows(data_dir, "documents")
    mix_df = queries.source_mix(spark, data_dir)
    texts, sources = (
        {row["doc_id"]: row[name] for row in rows} for name in ("text", "source")
    )
    assert_valid_mix(mix_df, texts, sources)
    assert mix_df.where("taken != size * copies").isEmpty()


def test_redistributes_excess_from_capped_sources_regardless_of_partitioning(spark):
    counts = {"Z": 900, "a": 2, "b": 75, "blank": 3, "～": 300, "😀": 150, None: 1}
    sources = dict(
        enumerate(source for source, count in counts.items() for _ in range(count))
    )
    texts = {
        key: "w " * (1 + key % 19) * (source != "blank")
        for key, source in sources.items()
    }
    docs = create_df(
        spark,
        DOCUMENT_SCHEMA,
        *((key, texts[key], None, sources[key]) for key in texts),
    )
    mix_df = queries.standard_mix(docs)
    assert_valid_mix(mix_df, texts, sources)
    assert sorted_tuples(queries.standard_mix(docs.repartition(5))) == sorted_tuples(
        mix_df
    )


def test_sample_has_fixed_size_and_is_weighted_by_priority(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'web' AS source", "id % 4 AS merit"
    )
    copies = collect_by_id(
        mix_sources(docs, lit(1), col("merit"), ["merit"], share=1.3), "copies"
    )
    assert sum(copies.values()) == 26_000
    means = [
        fmean(copies[key] for key in range(priority, 20_000, 4))
        for priority in range(4)
    ]
    assert means == pytest.approx([1, 1.2, 1.4, 1.6], abs=0.02)


def test_repeat_documents_emits_one_row_per_copy(spark):
    mix_df = create_df(spark, "doc_id bigint, copies int", (0, 0), (1, 1), (2, 2))
    docs = spark.range(3).selectExpr("id AS doc_id", "'extra' AS copy")
    assert sorted_tuples(repeat_documents(docs, mix_df)) == [(1, 1), (2, 1), (2, 2)]


def test_handles_edge_case_documents(odd_docs):
    sources = dict(sorted_tuples(odd_docs, "doc_id", "source"))
    mix_df = queries.standard_mix(odd_docs)
    assert_valid_mix(mix_df, EDGE_CASE_TEXTS, sources)
    assert mix_df.where("size = 0 AND copies > 0").isEmpty()


def test_handles_empty_corpus(no_docs):
    assert queries.standard_mix(no_docs).isEmpty()
