from statistics import fmean

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, corpus, generate_prose
from tests.support import read_rows
from voxmood.llm import queries
from voxmood.llm.quality import fit_quality
from voxmood.llm.weak_labels import ABSTAIN, LabelModel

# Synthetic corruptions used to generate low-quality test documents.
TEXT_CORRUPTORS = (
    lambda words: "!!! ".join(words).upper(),
    lambda words: " ~ ".join(words),
    lambda words: "@@@ ".join(words),
    lambda words: " ".join(words[1:2] * len(words)),
)


def mixed_texts(keys):
    """Generate prose for each document ID, corrupting the text when the ID is a multiple of five."""
    texts = {doc_id: generate_prose(doc_id, 60 + doc_id % 90) for doc_id in keys}
    return texts | {
        doc_id: TEXT_CORRUPTORS[doc_id % 4](texts[doc_id].split())
        for doc_id in keys
        if doc_id % 5 == 0
    }


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.55])
    true_labels = rng.random((50_000, 1)) < 0.7
    votes = np.where(
        rng.random((len(true_labels), 5)) < accuracies, true_labels, ~true_labels
    ).astype(int)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.prose_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracies == pytest.approx(np.array([accuracies] * 2), abs=0.03)


def test_classifier_separates_corrupted_from_clean_held_out_text(spark):
    classifier = fit_quality(
        corpus(spark, mixed_texts(range(600))), sample_documents=300
    )
    scores = collect_by_id(
        classifier.score(corpus(spark, mixed_texts(range(600, 800)))), "quality_score"
    )
    assert all((score > 0.5) == (doc_id % 5 > 0) for doc_id, score in scores.items())


def test_clean_corpus_is_fully_retained(spark):
    docs = corpus(
        spark, {doc_id: generate_prose(doc_id, 1 + doc_id) for doc_id in range(300)}
    )
    assert (
        min(collect_by_id(fit_quality(docs).score(docs), "quality_score").values())
        > 0.5
    )


def test_query_agrees_with_held_out_labels(spark, data_dir):
    keep_flags = collect_by_id(queries.quality_scores(spark, data_dir), "keep")
    labels = read_rows(data_dir, "labels")
    low_quality_kept, high_quality_kept = (
        [keep_flags[row["doc_id"]] for row in labels if row["quality"] == label]
        for label in (0, 1)
    )
    assert fmean(high_quality_kept) > 0.99 and fmean(low_quality_kept) < 0.15


def test_edge_case_documents(odd_docs):
    scores = collect_by_id(
        fit_quality(odd_docs).score(odd_docs), "weak_label", "quality_score"
    )
    assert scores.keys() == EDGE_CASE_TEXTS.keys() and scores[11] == scores[12]
    assert [scores[doc_id] for doc_id in (-(2**63), -1, 0)] == [(0, 0)] * 3
    assert scores[5][1] < scores[11][1] <= 1


def test_empty_corpus(no_docs):
    assert fit_quality(no_docs).score(no_docs).isEmpty()
