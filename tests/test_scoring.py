import math
from collections import Counter
from hashlib import md5

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, lit

from tests import by_hand
from tests.support import assert_same_rows, create_df, read_rows, sorted_tuples
from voxmood.functions.network import Classifier
from voxmood.operators import routing, scoring
from voxmood.operators.models import ModelShelf, load_latest_model
from voxmood.operators.requests import classify_requests, parse_request
from voxmood.queries import serving as queries
from voxmood.queries.inputs import examples
from voxmood.sources.tables import read_table


def identity_model() -> Classifier:
    zeros, eye = np.zeros(2), np.eye(2)
    return Classifier(
        "relu", ("first", "second"), zeros, np.ones(2), eye, zeros, eye, zeros
    )


def test_predicts_first_class_on_ties_and_null_for_invalid_vectors(spark):
    vectors = [[1, 1], [0, 1e300], None, [None, 1], [math.nan, 1], [-math.inf, 1]]
    df = create_df(spark, "id int, features array<double>", *enumerate(vectors))
    expected = [
        (0, "first", 0.5),
        (1, "second", 1.0),
        *((n, None, None) for n in range(2, 6)),
    ]
    assert sorted_tuples(scoring.predict(df, identity_model())) == expected


def test_large_request_batch_is_parsed_in_chunks(spark, monkeypatch):
    requests = create_df(spark, "request_id bigint, body string")
    monkeypatch.setattr(type(requests), "mapInArrow", lambda df, func, schema: func)
    classify = classify_requests(requests, {0: identity_model()}, array(lit(0)))
    bodies = ['{"data": [[0, 1]]}'.ljust(10_000), None, "{"] * 500
    batch = pa.record_batch(
        {"request_id": range(1500), "body": bodies, "_models": [[0]] * 1500}
    )
    chunks = list(classify(iter([batch])))
    results = pa.concat_batches(chunks).to_pydict()
    assert max(map(len, chunks)) < 300 and results["request_id"] == list(range(1500))
    assert results["classes"] == [[["second"]], None, None] * 500
    assert results["body"] == [None, None, "{"] * 500


def test_wrong_vector_length_fails_the_job(spark):
    df = create_df(spark, "id int, features array<double>", (1, [1, 2, 3]))
    with pytest.raises(Exception, match="must hold 2 numbers"):
        scoring.predict(df, identity_model()).collect()


def test_unknown_model_raises_lookup_error(spark, odd_dir):
    with pytest.raises(LookupError, match="missing"):
        load_latest_model(read_table(spark, odd_dir, "stored_models"), "missing")


def test_models_too_large_to_broadcast_predict_the_same_from_storage(spark, odd_dir):
    models_df = read_table(spark, odd_dir, "stored_models")
    examples_df = examples(spark, odd_dir)
    broadcast = ModelShelf.from_table(models_df)
    classifiers = {key: broadcast[key] for key in broadcast.ids}
    expected = sorted_tuples(scoring.predict_with_all_models(examples_df, broadcast))
    for stored in (
        ModelShelf.from_table(models_df, 0),
        ModelShelf.of(spark, classifiers, 0),
    ):
        assert (
            sorted_tuples(scoring.predict_with_all_models(examples_df, stored))
            == expected
        )


def test_predict_stored_models(spark, any_dir):
    vectors = {
        k: by_hand.finite_feature_vector(rows[-1])
        for k, rows in by_hand.feature_history_by_filename(any_dir).items()
    }
    expected = [
        (name, m["model_name"], m["model_version"], *by_hand.predict(m, vector))
        for name, vector in vectors.items()
        for m in by_hand.models(any_dir).values()
    ]
    assert_same_rows(queries.predict_stored_models(spark, any_dir).collect(), expected)


def test_evaluate_stored_models(spark, any_dir):
    labelled = by_hand.examples(any_dir).values()
    expected = []
    for model in by_hand.models(any_dir).values():
        pairs = [
            (emotion, by_hand.predict(model, vector)[0]) for emotion, vector in labelled
        ]
        model_key = model["model_name"], model["model_version"]
        expected.append((*model_key, len(pairs), *by_hand.macro_scores(pairs)))
    assert_same_rows(queries.evaluate_stored_models(spark, any_dir).collect(), expected)


def test_classify_audio_files(spark, any_dir):
    model = by_hand.latest_classifier(any_dir)
    expected = [
        (
            (path, "scored", by_hand.predict(model, clip.features)[0])
            if clip
            else (path, "unreadable", None)
        )
        for path, clip in by_hand.clips(any_dir).items()
    ]
    assert_same_rows(queries.classify_audio_files(spark, any_dir).collect(), expected)


def scored_observations(data_dir, is_available):
    histories = by_hand.feature_history_by_filename(data_dir)
    model = by_hand.latest_classifier(data_dir)
    results = set()
    for obs in read_rows(data_dir, "observations"):
        available = [
            row for row in histories.get(obs["filename"], []) if is_available(row, obs)
        ]
        result = None, "no_features", None
        if available:
            label, _ = by_hand.predict(
                model, by_hand.finite_feature_vector(available[-1])
            )
            result = (
                available[-1]["feature_ts"],
                "scored" if label else "bad_features",
                label,
            )
        results.add((obs["observation_id"], *result))
    return results


def test_batch_inference_point_in_time(spark, any_dir):
    def is_available(row, obs):
        return obs["observed_at"] and row["feature_ts"] <= obs["observed_at"]

    scored_df = queries.batch_inference_point_in_time(spark, any_dir)
    assert_same_rows(scored_df.collect(), scored_observations(any_dir, is_available))


def test_online_lookup_scoring_stream(spark, any_dir):
    scored_df = queries.online_lookup_scoring_stream(spark, any_dir)
    assert_same_rows(
        scored_df.collect(), scored_observations(any_dir, lambda row, obs: True)
    )


def distinct_requests(data_dir):
    return {row["request_id"]: row for row in read_rows(data_dir, "scoring_requests")}


def expected_responses(request, model):
    vectors = by_hand.request_vectors(request["body"])
    scored = [
        (n, "scored", by_hand.predict(model, vector)[0])
        for n, vector in enumerate(vectors)
    ]
    return scored or [(-1, "rejected", None)]


def deployed_models(data_dir):
    models = by_hand.models(data_dir)
    rows = read_rows(data_dir, "deployments")
    return {
        (row["endpoint"], row["deployment"]): models[row["model_id"]] for row in rows
    }


@pytest.mark.parametrize(
    "query", [queries.score_requests_batch, queries.score_requests_stream]
)
def test_each_request_is_processed_exactly_once(spark, any_dir, query):
    model = by_hand.latest_classifier(any_dir)
    requests = distinct_requests(any_dir)
    expected = [
        (key, *response)
        for key in requests
        for response in expected_responses(requests[key], model)
    ]
    assert_same_rows(query(spark, any_dir).collect(), expected)


def test_parse_request_accepts_only_strictly_valid_bodies(spark, odd_dir):
    bodies = [row["body"] for row in distinct_requests(odd_dir).values()][:23]
    valid_indices = [
        n for n, body in enumerate(bodies) if parse_request(body, 180) is not None
    ]
    assert valid_indices == [0, 1, 2, 18]


def test_serve_blue_green_stream(spark, any_dir):
    models = deployed_models(any_dir)
    requests = distinct_requests(any_dir)
    expected = []
    for request_id, endpoint, _, deployment in queries.route_traffic(
        spark, any_dir
    ).collect():
        model = models.get((endpoint, deployment))
        responses = (
            expected_responses(requests[request_id], model)
            if model
            else [(-1, "unroutable", None)]
        )
        expected += [
            (request_id, n, status, deployment, label) for n, status, label in responses
        ]
    assert_same_rows(
        queries.serve_blue_green_stream(spark, any_dir).collect(), expected
    )


def test_blue_green_agreement(spark, any_dir):
    models = deployed_models(any_dir)
    counts = Counter()
    for request in distinct_requests(any_dir).values():
        model_pair = [
            models.get((request["endpoint"], name)) for name in ("blue", "green")
        ]
        for vector in (
            by_hand.request_vectors(request["body"]) if all(model_pair) else []
        ):
            counts[
                request["endpoint"],
                *(by_hand.predict(m, vector)[0] for m in model_pair),
            ] += 1
    expected = [(*key, count) for key, count in counts.items()]
    assert_same_rows(queries.blue_green_agreement(spark, any_dir).collect(), expected)


def test_traffic_is_split_by_percentage(spark):
    traffic_split = {"blue": 89, "green": 10, "amber": 1, "idle": 0}
    deployments = create_df(
        spark,
        "deployments",
        *(("app", name, 1, p) for name, p in traffic_split.items()),
    )
    requests = spark.range(100_000).selectExpr(
        "id AS request_id", "'app' AS endpoint", "string(NULL) AS deployment"
    )
    routed = routing.route_traffic(requests, deployments)
    counts = dict(routed.groupBy("deployment").count().collect())
    for name, percent in traffic_split.items():
        assert abs(counts.get(name, 0) - 1000 * percent) <= 4 * math.sqrt(
            1000 * percent
        )


@pytest.mark.parametrize("percents", [(90, 20), (50, 0), (110, -10)])
def test_rejects_invalid_traffic_split(spark, percents):
    rows = [
        ("app", name, 1, percent) for name, percent in zip(("blue", "green"), percents)
    ]
    with pytest.raises(ValueError, match="'app'"):
        routing.route_traffic(
            create_df(spark, "scoring_requests"), create_df(spark, "deployments", *rows)
        )


def test_traffic_shifts_to_green_only_if_at_least_as_accurate_as_blue(spark):
    cases = [
        ("better", "blue", 1, 90, 70),
        ("better", "green", 2, 10, 30),
        ("equal", "amber", 2, 15, 15),
        ("equal", "blue", 1, 5, 0),
        ("equal", "green", 1, 80, 85),
        ("only", "green", 1, 100, 100),
        ("unscored", "blue", 1, 50, 50),
        ("unscored", "green", 3, 50, 50),
        ("worse", "blue", 2, 60, 100),
        ("worse", "green", 1, 40, 0),
    ]
    scores = create_df(spark, "model_id bigint, accuracy double", (1, 0.7), (2, 0.8))
    shifted = routing.shift_traffic(create_df(spark, "deployments", *cases), scores)
    assert sorted_tuples(shifted.drop("accuracy")) == cases


def test_shift_green_traffic(spark, data_dir):
    shifted_df, labelled = queries.shift_green_traffic(
        spark, data_dir
    ), by_hand.examples(data_dir)
    hash_order = sorted(
        labelled, key=lambda name: md5(f"split:0:{name}".encode()).digest()
    )
    labelled = {
        name: labelled[name] for name in hash_order[: math.ceil(len(hash_order) / 5)]
    }
    routing.validate_traffic_split(
        shifted_df.withColumn("traffic_percent", shifted_df.next_percent)
    )
    for model_id, accuracy in set(sorted_tuples(shifted_df, "model_id", "accuracy")):
        model = by_hand.models(data_dir)[model_id]
        correct = [
            by_hand.predict(model, vector)[0] == label
            for label, vector in labelled.values()
        ]
        assert accuracy == pytest.approx(np.mean(correct))
