"""Tests for the state that batch jobs persist, including after interruption and restart."""

from dataclasses import replace

import numpy as np
import pytest

from tests import by_hand
from tests.support import create_df, sine_wave, sorted_tuples, encode_wav
from voxmood.functions.network import FINAL_NETWORK, Classifier
from voxmood.operators.scoring import predict
from voxmood.operators.validation import Holdout
from voxmood.plans import end_to_end, feature_table, inference, training
from voxmood.queries.inputs import read_lookup_tables, examples
from voxmood.sources.audio_folder import write_audio_folder
from voxmood.sources.quarantine import get_quarantined, get_results
from voxmood.sources.snapshots import SnapshotTable
from voxmood.sources.tables import read_table
from voxmood.stores.catalog import Catalog

FAST_NETWORK = replace(FINAL_NETWORK, max_epochs=3)
EXAMPLE_SCHEMA = "filename string, emotion string, features array<float>"


def stop(*args, **kwargs):
    raise InterruptedError


@pytest.fixture
def audio_folder(spark, odd_dir, tmp_path):
    write_audio_folder(
        read_table(spark, odd_dir, "audio_files"), str(tmp_path / "audio")
    )
    return tmp_path / "audio"


def test_interrupted_extraction_publishes_one_version_on_restart(
    spark, odd_dir, audio_folder, workspace, monkeypatch
):
    def run():
        lookups = read_lookup_tables(spark, odd_dir)
        return feature_table.audio_to_feature_table(
            str(audio_folder), "features", workspace.root, *lookups, job_id="nightly"
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Catalog, "register", stop)
        run()
    assert workspace.catalog.entries().isEmpty()
    entry = run()
    assert run() == entry and workspace.catalog.entries().count() == 1

    rejections = by_hand.rejections(odd_dir)
    rejected = spark.read.parquet(entry.tags["quarantine"]).select(
        "filepath", "reasons"
    )
    assert dict(rejected.collect()) == {
        path: reasons for path, reasons in rejections.items() if reasons
    }
    rows = workspace.catalog.read_version("features").collect()
    assert {row.filepath for row in rows} == {
        path for path, reasons in rejections.items() if not reasons
    }
    assert len({row.feature_ts for row in rows}) == 1
    for row in rows:
        expected = by_hand.clips(odd_dir)[row.filepath].features
        assert by_hand.finite_feature_vector(row) == pytest.approx(
            expected, rel=1e-6, abs=1e-9
        )


def test_feature_table_merge_is_idempotent_and_atomic(
    spark, odd_dir, tmp_path, monkeypatch
):
    table = feature_table.CurrentFeatureTable(
        spark, str(tmp_path), *read_lookup_tables(spark, odd_dir)
    )
    files = read_table(spark, odd_dir, "audio_files")
    table.merge(files.where("filepath < '08'"), 1)
    before = sorted_tuples(table.read()), sorted_tuples(table.quarantine.read())
    table.merge(files.where("filepath < '08'"), 1)
    monkeypatch.setattr(SnapshotTable, "commit", stop)
    with pytest.raises(InterruptedError):
        table.merge(files, 2)
    assert (
        sorted_tuples(table.read()),
        sorted_tuples(table.quarantine.read()),
    ) == before


def test_incremental_refresh_reads_only_new_files(
    spark, odd_dir, audio_folder, tmp_path, monkeypatch
):
    lookups = read_lookup_tables(spark, odd_dir)
    table = feature_table.CurrentFeatureTable(spark, str(tmp_path / "table"), *lookups)
    table.merge_new_files(str(audio_folder), 1)
    for name in ("03a01Wa.third.wav", "10b02Na.wav"):
        (audio_folder / name).write_bytes(encode_wav(sine_wave(300)))
    merged_paths = []
    monkeypatch.setattr(
        table,
        "merge",
        lambda files, _: merged_paths.extend(sorted_tuples(files, "filepath")),
    )
    table.merge_new_files(str(audio_folder), 2)
    assert merged_paths == [("03a01Wa.third.wav",), ("10b02Na.wav",)]


def test_audio_to_model_skips_completed_jobs_on_restart(
    spark, tiny_dir, workspace, monkeypatch
):
    def run():
        files = read_table(spark, tiny_dir, "audio_files")
        lookups = read_lookup_tables(spark, tiny_dir)
        return sorted_tuples(
            end_to_end.audio_to_model(
                files, *lookups, workspace, "job", settings=FAST_NETWORK
            )
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(training.Run, "log", stop)
        run()
    assert workspace.catalog.entries("model").isEmpty()
    monkeypatch.setattr(feature_table, "extract_labelled", stop)
    predictions = run()
    monkeypatch.setattr(training, "fit_mlp", stop)
    assert run() == predictions
    assert sorted_tuples(workspace.catalog.entries(), "kind", "name", "version") == [
        ("data", "speech-features", "v1.0.0"),
        ("data", "speech-features-spec", "v1.0.0"),
        ("entity", "filename", "1"),
        ("feature_set", "speech-emotion", "v1.0.0"),
        ("model", "emotion-classifier", "1"),
    ]
    assert workspace.tracking.runs.read().count() == 1
    features = workspace.models.load("emotion-classifier").features
    assert features == tuple(f"speech-emotion:v1.0.0:feature{n}" for n in range(180))


def test_staging_green_is_idempotent_and_leaves_blue_unchanged(
    spark, odd_dir, workspace
):
    workspace.models.register_all(read_table(spark, odd_dir, "stored_models"))
    baseline = workspace.models.load("emotion-classifier")
    holdout = Holdout.of(examples(spark, odd_dir))
    for _ in range(2):
        blue, green = training.retrain_and_stage(
            holdout,
            workspace,
            "study",
            "emotion-classifier",
            "app",
            settings=FAST_NETWORK,
            job_id="job",
        )
        assert (blue.version, green.version) == (10, 11)
    assert blue.classifier.to_row() == baseline.classifier.to_row()
    traffic = [("app", "blue", blue.model_id, 90), ("app", "green", green.model_id, 10)]
    assert sorted_tuples(workspace.deployments.read()) == traffic
    logged_metrics = sorted_tuples(workspace.tracking.metrics.read(), "metric")
    assert logged_metrics == [("blue_accuracy",), ("green_accuracy",)]


def test_restaging_keeps_blue_until_green_is_promoted(spark, odd_dir, workspace):
    def stage():
        names = "study", "emotion-classifier", "app"
        return training.retrain_and_stage(
            holdout, workspace, *names, settings=FAST_NETWORK
        )

    workspace.models.register_all(read_table(spark, odd_dir, "stored_models"))
    holdout = Holdout.of(examples(spark, odd_dir))
    stage()
    blue, green = stage()
    assert (blue.version, green.version) == (10, 12)
    cutover_traffic = {"blue": (blue.model_id, 0), "green": (green.model_id, 100)}
    workspace.deployments.set_traffic("app", cutover_traffic)
    assert workspace.deployments.trusted_model("app") == green.model_id


def test_overfitted_green_deployment_is_rolled_back(spark, workspace):
    count = 20
    vectors = np.eye(count)
    df = create_df(
        spark,
        EXAMPLE_SCHEMA,
        *((str(n), "wut", vectors[n].tolist()) for n in range(count)),
    )
    is_train = np.zeros(count)
    is_train[
        [
            int(name)
            for (name,) in sorted_tuples(Holdout.of(df).train.examples, "filename")
        ]
    ] = 1

    def register_stub_model(correct_mask):
        """Register a model that predicts ``wut`` where the mask is set and ``angst`` elsewhere."""
        params = (
            np.zeros(count),
            np.ones(count),
            correct_mask[:, None],
            [0.0],
            [[0.0, 2.0]],
            [1.0, 0.0],
        )
        model = Classifier("relu", ("angst", "wut"), *map(np.array, params))
        entry = workspace.models.register_model(model, "emotion-classifier")
        return workspace.models.load(entry.name, entry.version).model_id

    accurate_id = register_stub_model(1 - is_train)
    overfitted_id = register_stub_model(is_train)
    workspace.deployments.set_traffic(
        "app", {"blue": (accurate_id, 90), "green": (overfitted_id, 10)}
    )
    workspace.deployments.set_traffic(
        "web", {"blue": (overfitted_id, 90), "green": (accurate_id, 10)}
    )
    for percent in (30, 50):
        training.advance_rollouts(df, workspace)
        traffic = sorted_tuples(
            workspace.deployments.read(), "endpoint", "deployment", "traffic_percent"
        )
        assert [row[2] for row in traffic] == [100, 0, 100 - percent, percent]


def test_sweep_logs_params_and_metrics_for_each_trial(spark, odd_dir, workspace):
    trials = create_df(
        spark, "trial int, learning_rate double", (0, 0.01), (1, 1e-9), (2, 0.1)
    )
    run = training.Run.start(workspace, "study")
    holdout = Holdout.of(examples(spark, odd_dir))
    results = training.run_logged_sweep(run, holdout, trials, epochs=6).collect()
    expected = sorted(
        point for row in results for point in enumerate(row.precisions, 1)
    )
    assert (
        sorted_tuples(workspace.tracking.metrics.read(), "step", "metric_value")
        == expected
    )
    assert workspace.tracking.params.read().where("name = 'learning_rate'").count() == 3


def test_invalid_requests_are_quarantined_with_their_bodies(spark, odd_dir, tmp_path):
    requests = read_table(spark, odd_dir, "scoring_requests")
    models = read_table(spark, odd_dir, "stored_models")
    folder = str(tmp_path / "answers")
    responses = inference.score_logged_requests(
        requests, models, "emotion-classifier", folder
    )
    bodies = sorted_tuples(requests, "request_id", "body")
    invalid = {
        (request_id, body)
        for request_id, body in bodies
        if not by_hand.request_vectors(body)
    }
    assert (
        set(sorted_tuples(get_quarantined(responses), "request_id", "body")) == invalid
    )
    assert set(sorted_tuples(get_results(responses), "status", "body")) == {
        ("scored", None)
    }
