from statistics import fmean

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, corpus, generate_prose
from tests.support import create_df, read_rows
from voxmood.llm import queries, toxicity
from voxmood.llm.linear import SparseRows, fit_logistic
from voxmood.sources.tables import read_table

LABEL_SCHEMA = "doc_id bigint, insult int, threat int, toxic int"
CATEGORIES = ["insult", "threat", "toxic"]


def generate_toxic_text(seed, insult, threat, count=40):
    """Generate prose, optionally appending a synthetic insult and/or threat."""
    return (
        generate_prose(seed, count) + " You “Blockhead”" * insult + " or else" * threat
    )


@pytest.fixture(scope="module")
def chain(spark):
    flags_by_id = {
        doc_id: (int(doc_id % 5 == 0), int(doc_id % 7 == 0)) for doc_id in range(400)
    }
    labels = [
        (doc_id, *flags, max(flags) if doc_id % 3 else None)
        for doc_id, flags in flags_by_id.items()
    ]
    edge_case_labels = [
        labels[0],
        (None, 1, 1, 1),
        (999, 1, 1, 1),
        (400, None, None, None),
    ]
    docs = corpus(
        spark,
        {
            doc_id: generate_toxic_text(doc_id, *flags)
            for doc_id, flags in flags_by_id.items()
        }
        | {400: None},
    )
    return toxicity.fit_chain(
        docs,
        create_df(spark, LABEL_SCHEMA, *labels, *edge_case_labels),
        CATEGORIES,
        350,
    )


def test_coordinate_descent_satisfies_kkt_conditions():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(300, 6)) * (rng.random((300, 6)) < 0.5)
    targets = 1 / (1 + np.exp(-dense @ [2, -1, 0, 0, 0.5, 0]))
    matrix = SparseRows(dense.shape, *dense.nonzero(), dense[dense != 0])
    model = fit_logistic(matrix, targets, l1=1.0, l2=0.1)
    gradient = dense.T @ (model.predict(matrix) - targets) + 0.1 * model.weights
    assert np.sign(model.weights).tolist() == [1, -1, 0, 0, 1, 0]
    assert (
        gradient[[0, 1, 4]] == pytest.approx([-1, 1, -1], abs=0.05)
        and abs(gradient).max() < 1.05
    )


def test_classifies_each_category_even_at_end_of_long_text(spark, chain):
    cases = [
        (0, 0, 40),
        (1, 0, 40),
        (0, 1, 40),
        (1, 1, 40),
        (0, 0, 50_000),
        (1, 0, 50_000),
    ]
    docs = corpus(
        spark,
        {
            doc_id: generate_toxic_text(-doc_id - 1, *case)
            for doc_id, case in enumerate(cases)
        },
    )
    scores = collect_by_id(
        chain.score(docs), "insult_score", "threat_score", "toxic_score"
    )
    for doc_id, (insult, threat, _) in enumerate(cases):
        assert list(map(round, scores[doc_id])) == [insult, threat, max(insult, threat)]


def test_downstream_models_train_on_out_of_fold_probabilities(spark, monkeypatch):
    """Random labels can be memorised but not predicted, so chained probabilities must not leak them."""
    random_labels = np.random.default_rng(0).integers(2, size=300).tolist()
    training_matrices = []
    docs = corpus(spark, {doc_id: generate_prose(doc_id) for doc_id in range(300)})
    labels = create_df(
        spark,
        LABEL_SCHEMA,
        *((doc_id, label, None, label) for doc_id, label in enumerate(random_labels)),
    )

    def fit_logistic_spy(matrix, *args):
        training_matrices.append(matrix)
        return fit_logistic(matrix, *args)

    monkeypatch.setattr(toxicity, "fit_logistic", fit_logistic_spy)
    model = toxicity.fit_chain(docs, labels, ["insult", "toxic"])
    out_of_fold_scores = training_matrices[-1].values[
        training_matrices[-1].columns == len(model.features)
    ]
    in_sample_scores = collect_by_id(model.score(docs), "insult_score")
    assert (
        fmean(
            round(in_sample_scores[doc_id]) == label
            for doc_id, label in enumerate(random_labels)
        )
        > 0.9
    )
    assert fmean(out_of_fold_scores.round() == random_labels) < 0.62


def test_learns_rare_toxic_terms_among_thousands_of_frequent_ones(spark):
    # The toxic vocabulary is synthetic test data.
    frequent_terms = [f"{n}grr" for n in range(5000)]
    rare_terms = ["zounds", "pshaw", "quux"]
    long_toxic_texts = [
        " ".join(np.random.default_rng(seed).permutation(frequent_terms))
        for seed in range(8)
    ]
    texts = long_toxic_texts + rare_terms * 2 + [""] * 100
    docs = corpus(
        spark, {doc_id: f"{text} {doc_id}" for doc_id, text in enumerate(texts)}
    )
    labels = [
        (doc_id, int(bool(text)), None, None) for doc_id, text in enumerate(texts)
    ]
    model = toxicity.fit_chain(
        docs, create_df(spark, LABEL_SCHEMA, *labels), ["insult"]
    )
    scores = collect_by_id(
        model.score(corpus(spark, dict(enumerate(["hello", *rare_terms])))),
        "insult_score",
    )
    assert [round(scores[doc_id]) for doc_id in range(4)] == [0, 1, 1, 1]


def test_classifier_generalises_to_held_out_documents(spark, data_dir):
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.fit_chain(docs, labels.where("doc_id % 4 > 0"), ["toxic"])
    scores = collect_by_id(model.score(docs), "toxic_score")
    held_out_labels = [
        row for row in read_rows(data_dir, "labels") if row["doc_id"] % 4 == 0
    ]
    clean_scores, toxic_scores = (
        [scores[row["doc_id"]] for row in held_out_labels if row["toxic"] == label]
        for label in (0, 1)
    )
    assert fmean(np.round(clean_scores)) < 0.02 and fmean(np.round(toxic_scores)) > 0.6


def test_query_agrees_with_labels(spark, data_dir):
    predictions = collect_by_id(queries.toxicity(spark, data_dir), "toxic")
    labels = read_rows(data_dir, "labels")
    assert fmean(predictions[row["doc_id"]] == row["toxic"] for row in labels) > 0.98


def test_edge_case_documents(chain, odd_docs):
    scores = collect_by_id(
        chain.score(odd_docs, keep=["doc_id", "toxic_score"]), "toxic_score"
    )
    assert scores.keys() == EDGE_CASE_TEXTS.keys() and max(scores.values()) < 0.5
    assert scores[-(2**63)] == scores[-1] == scores[0]


def test_empty_corpus_and_labels(spark, odd_docs, no_docs):
    untrained_model = toxicity.fit_chain(
        no_docs, create_df(spark, LABEL_SCHEMA), ["insult", "toxic"], folds=2
    )
    assert untrained_model.score(no_docs).isEmpty()
    scores = collect_by_id(untrained_model.score(odd_docs), "toxic_score")
    assert scores == pytest.approx(dict.fromkeys(EDGE_CASE_TEXTS, 1 / 3))
