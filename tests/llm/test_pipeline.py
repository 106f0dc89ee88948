import pytest

import corpus_pipeline
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_prose,
    replace_words,
)
from tests.support import create_df, sorted_tuples, write_rows

ITEM = generate_prose("item", 25)
PASSAGE = generate_prose("passage", 60)
CLEAN_TEXTS = {doc_id: generate_prose(doc_id, 120) for doc_id in range(100)}
# The insult is synthetic test data.
TOXIC_TEXTS = {
    doc_id: f"{generate_prose(doc_id)} Blockhead." for doc_id in range(100, 130)
}
INJECTED_TEXTS = {
    200: CLEAN_TEXTS[0],
    201: replace_words(CLEAN_TEXTS[1], 0),
    202: f"Ä {generate_prose(202)}<{PASSAGE}>",
    203: f"[{PASSAGE}]{generate_prose(203)}",
    204: PASSAGE,
    205: f"{generate_prose(205)} {ITEM.upper()} {generate_prose(206)}",
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_TEXTS | TOXIC_TEXTS | INJECTED_TEXTS
    rows = [
        (doc_id, text, "en", f"src{doc_id % 3}", len(text))
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, 1, int(doc_id in TOXIC_TEXTS)) for doc_id in range(20, 120)]
    write_rows(corpus_dir / "documents.parquet", DOCUMENT_SCHEMA, rows)
    write_rows(
        corpus_dir / "labels.parquet", "doc_id bigint, quality int, toxic int", labels
    )
    write_rows(
        corpus_dir / "benchmark.parquet", "item_id bigint, text string", [(0, ITEM)]
    )
    return str(corpus_dir)


def test_each_stage_removes_exactly_its_injected_content(spark, tables, monkeypatch):
    stage_inputs = []

    def spy_on_stage(stage):
        def wrapper(spark, docs, sf_dir):
            assert tuple(docs.columns) == corpus_pipeline.COLUMNS
            assert docs.where("n_chars != length(text)").isEmpty()
            stage_inputs.append(collect_by_id(docs, "text"))
            return stage(spark, docs, sf_dir)

        return wrapper

    stages = [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    mixed_rows = sorted_tuples(
        corpus_pipeline.run(spark, tables), "doc_id", "copy", "text", "source"
    )

    _, non_toxic, deduplicated, repeats_removed, decontaminated = stage_inputs
    assert non_toxic == CLEAN_TEXTS | INJECTED_TEXTS
    assert deduplicated == {
        doc_id: text for doc_id, text in non_toxic.items() if doc_id not in (200, 201)
    }
    trimmed_texts = {202: f"Ä {generate_prose(202)}<>", 203: f"[]{generate_prose(203)}"}
    assert (repeats_removed, decontaminated) == (
        CLEAN_TEXTS | trimmed_texts | {205: INJECTED_TEXTS[205]},
        CLEAN_TEXTS | trimmed_texts,
    )
    assert len(set(mixed_rows)) == len(mixed_rows) and all(
        text == decontaminated[doc_id] for doc_id, _, text, _ in mixed_rows
    )
    total_words = sum(len(text.split()) for text in decontaminated.values())
    for source_index in range(3):
        sampled_words = sum(
            len(text.split())
            for *_, text, source in mixed_rows
            if source == f"src{source_index}"
        )
        assert sampled_words == pytest.approx(
            total_words * (source_index + 1) / 6, abs=60
        )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_edge_case_documents(spark, tables, odd_docs, name, stage):
    result = stage(spark, odd_docs, tables)
    if name == "source_mixing":
        assert result.columns == [*corpus_pipeline.COLUMNS, "copy"]
        assert all(
            text == EDGE_CASE_TEXTS[doc_id] and text.strip()
            for doc_id, text, *_ in result.collect()
        )
        return
    assert result.dtypes == create_df(spark, DOCUMENT_SCHEMA).dtypes
    texts = collect_by_id(result, "text")
    dropped_ids_by_stage = {
        "minhash_near_dedup": {2, 12, 13},
        "suffix_array_dedup": {4, 5, 6, 11, 12},
    }
    assert EDGE_CASE_TEXTS.keys() - texts.keys() == dropped_ids_by_stage.get(
        name, set()
    )
    assert all(
        texts[doc_id] == EDGE_CASE_TEXTS[doc_id]
        for doc_id in (-(2**63), -1, 0, 8, 14, 2**63 - 1)
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_corpus(spark, tables, no_docs, name, stage):
    assert stage(spark, no_docs, tables).isEmpty()
