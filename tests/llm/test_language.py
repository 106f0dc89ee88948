import math
import zlib
from collections import Counter
from statistics import fmean

import pyarrow as pa
import pytest

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_prose,
)
from tests.support import create_df, read_rows
from voxmood.llm import queries
from voxmood.llm.language import fit_language_identifier


def ngrams(text):
    padded = f" {text.lower()} "
    return [
        padded[n : n + order]
        for order in range(1, 5)
        for n in range(len(padded) - order + 1)
    ]


def test_posteriors_match_unhashed_naive_bayes(spark):
    training = [("Abba bää", "de"), ("baba", "de"), ("a cab", "en")]
    model = fit_language_identifier(
        create_df(
            spark, DOCUMENT_SCHEMA, *((n, *row) for n, row in enumerate(training))
        )
    )

    def compute_joint(text, lang):
        lang_docs = [doc for doc, label in training if label == lang]
        counts = Counter(gram for doc in lang_docs for gram in ngrams(doc))
        total = counts.total() + 0.1 * 2**18
        return len(lang_docs) * math.prod(
            (counts[gram] + 0.1) / total for gram in ngrams(text)
        )

    texts = ["ab", "ÄC", "x"]
    for text, lang, score in zip(texts, *model.predict(pa.array(texts))):
        joints = {label: compute_joint(text, label) for label in ("de", "en")}
        assert lang.as_py() == max(joints, key=joints.get)
        assert score.as_py() == pytest.approx(
            max(joints.values()) / sum(joints.values()), rel=1e-4
        )


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(data_dir, "documents")}
    rows = queries.languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert (
        fmean(row.lang_pred == labels[row.doc_id] for row in rows if row.held_out)
        > 0.97
    )


def test_handles_edge_case_documents_and_tied_languages(spark, odd_docs):
    labels = {"en": "en", "de": "de", "ch": "de", None: "en"}
    rows = [
        (n, generate_prose(0, 500, lang), label)
        for n, (label, lang) in enumerate(labels.items())
    ]
    model = fit_language_identifier(
        create_df(spark, DOCUMENT_SCHEMA, *rows, (9, None, "xx"))
    )
    predictions = collect_by_id(model.identify(odd_docs), "lang_pred", "score")
    assert (
        model.languages == ("ch", "de", "en")
        and predictions.keys() == EDGE_CASE_TEXTS.keys()
    )
    assert [predictions[key] for key in (-(2**63), -1, 0, 3)] == [("und", 0)] * 4
    assert (predictions[8], predictions[2**63 - 1]) == (("en", 1), ("ch", 0.5))
    assert fit_language_identifier(odd_docs).languages == ("de", "en")


def test_handles_empty_corpus(odd_docs, no_docs):
    untrained = fit_language_identifier(no_docs)
    assert untrained.identify(no_docs).isEmpty()
    assert set(collect_by_id(untrained.identify(odd_docs), "lang_pred").values()) == {
        "und"
    }
