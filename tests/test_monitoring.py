"""Tests for model monitoring: serving accuracy against listener labels, and feature drift."""

import json
import math
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from tests import by_hand
from tests.support import (
    assert_same_rows,
    day,
    create_df,
    read_rows,
    sorted_tuples,
    write_rows,
)
from voxmood.operators.drift import compute_feature_drift
from voxmood.queries import serving as queries
from voxmood.sources.snapshots import SnapshotTable
from voxmood.sources.tables import SCHEMAS, read_table, stream_parquet
from voxmood.streaming.accuracy import track_served_accuracy


def requests_by_id(data_dir):
    return {row["request_id"]: row for row in read_rows(data_dir, "scoring_requests")}


def weekly_accuracy(data_dir):
    labels = sorted(
        read_rows(data_dir, "request_labels"), key=lambda row: row["labelled_at"]
    )
    latest_labels = {(row["request_id"], row["position"]): row for row in labels}
    models = {
        (row["endpoint"], row["deployment"]): by_hand.models(data_dir)[row["model_id"]]
        for row in read_rows(data_dir, "deployments")
    }
    correct_by_group = defaultdict(list)
    for request_id, request in requests_by_id(data_dir).items():
        week_start = request["requested_at"].date() - timedelta(
            request["requested_at"].weekday()
        )
        for position, vector in enumerate(by_hand.request_vectors(request["body"])):
            label = latest_labels.get((request_id, position), {})
            deployment_key = request["endpoint"], label.get("served_by")
            if label.get("emotion") is not None and deployment_key in models:
                predicted, _ = by_hand.predict(models[deployment_key], vector)
                correct_by_group[*deployment_key, week_start].append(
                    predicted == label["emotion"]
                )
    return [
        (*group, len(correct), sum(correct), sum(correct) / len(correct))
        for group, correct in correct_by_group.items()
    ]


def exact_ks_distance(sample_a, sample_b):
    points = np.concatenate((sample_a, sample_b))
    ecdfs = (
        np.sort(sample).searchsorted(points, "right") / len(sample)
        for sample in (sample_a, sample_b)
    )
    return abs(np.subtract(*ecdfs)).max()


def test_served_accuracy_stream(spark, any_dir):
    actual = queries.served_accuracy_stream(spark, any_dir).collect()
    assert_same_rows(actual, weekly_accuracy(any_dir))


def test_accuracy_stream_recovers_early_and_corrected_labels_after_crash(
    spark, odd_dir, tmp_path, monkeypatch
):
    tables = ("scoring_requests", "request_labels")
    original_write = SnapshotTable.write
    requests, labels = (read_rows(odd_dir, table) for table in tables)

    def ingest_batch(batch_index, *rows_per_table):
        for table, rows in zip(tables, rows_per_table):
            write_rows(tmp_path / table / f"{batch_index}.parquet", table, rows)
        streams = (
            stream_parquet(spark, str(tmp_path / table), SCHEMAS[table])
            for table in tables
        )
        static_tables = (
            read_table(spark, odd_dir, name)
            for name in ("deployments", "stored_models")
        )
        return track_served_accuracy(
            *streams, *static_tables, str(tmp_path / "job"), buckets=2
        ).result()

    def fail_on_facts_write(table, *args):
        if table.root.endswith("facts"):
            raise InterruptedError
        original_write(table, *args)

    first_result = ingest_batch(
        0, requests[:1], [row for row in labels if row["labelled_at"] == day(1)]
    )
    assert ("idle",) in sorted_tuples(first_result, "deployment")
    with (
        monkeypatch.context() as patch,
        pytest.raises(Exception, match="InterruptedError"),
    ):
        patch.setattr(SnapshotTable, "write", fail_on_facts_write)
        ingest_batch(1, requests, labels)
    assert_same_rows(ingest_batch(2).collect(), weekly_accuracy(odd_dir))


def test_monitor_feature_drift(spark, any_dir):
    examples = np.array([vector for _, vector in by_hand.examples(any_dir).values()])
    served_vectors = defaultdict(list)
    for request in requests_by_id(any_dir).values():
        month = request["requested_at"].date().replace(day=1)
        for vector in by_hand.request_vectors(request["body"]):
            served_vectors[request["endpoint"], month].append(vector)
    rows = queries.monitor_feature_drift(spark, any_dir).collect()
    assert len({row[:3] for row in rows}) == len(rows) == 180 * len(served_vectors)
    for *group, index, n, m, distance, drifted in rows:
        values = [vector[index] for vector in served_vectors[*group]]
        assert (n, m) == (len(examples), len(values))
        assert distance == pytest.approx(
            exact_ks_distance(examples[:, index], values), abs=0.01
        )
        assert drifted == (distance > 0.01 + 1.36 * math.sqrt(1 / n + 1 / m))


def test_ks_distance_is_within_tolerance_for_large_samples_and_exact_for_ties(spark):
    ids = np.arange(200_000)
    rng = np.random.default_rng(0)
    examples = spark.range(len(ids), numPartitions=7).selectExpr(
        "CAST(array(id, id, id % 3, 0.5) AS ARRAY<FLOAT>) AS features"
    )
    served_vectors = rng.uniform(0, len(ids), (500, 4)) * [1, 0.7, 0, 0] + [
        0,
        0,
        1,
        0.5,
    ]
    body = json.dumps({"data": served_vectors.tolist()})
    requests = create_df(
        spark, "scoring_requests", (1, "app", None, None, day(0), body)
    )
    _, distances, drifted = zip(
        *sorted_tuples(
            compute_feature_drift(requests, examples, width=4),
            "feature_index",
            "distance",
            "drifted",
        )
    )
    expected = [exact_ks_distance(ids, served_vectors[:, index]) for index in (0, 1)]
    assert distances[:2] == pytest.approx(expected, abs=0.01)
    assert distances[2:] == (exact_ks_distance(ids % 3, served_vectors[:, 2]), 0)
    assert drifted == (False, True, True, False)
