"""Test queries on small datasets against hand-computed expected results."""

from datetime import date, datetime
from math import inf, nan

import pytest

from tests.support import assert_same_rows, day, feature_row, write_rows
from voxmood.queries import catalog, corpus, evaluation, feature_store, features, sweeps

SPEAKERS = [("03", 0, 31), ("08", None, 40)]


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes the input tables, runs a query and collects the result."""

    def run_query(query, **tables):
        for name, rows in tables.items():
            write_rows(tmp_path / f"{name}.parquet", name, rows)
        return query(spark, str(tmp_path)).collect()

    return run_query


def asset_row(kind, name, version, **extra_fields):
    return dict(
        kind=kind, name=name, version=version, path=f"at/{version}", **extra_fields
    )


def trial_row(run_id, sweep_id=1, status="FINISHED", params=None, experiment="study"):
    return run_id, experiment, sweep_id, "grid", status, day(0), None, params


def test_latest_and_next_versions(run):
    entries = [
        asset_row("data", "a", version)
        for version in "v1.0.9 v1.0.10 v1.0.9 v1.0 v2-rc".split()
    ]
    entries += [
        asset_row("model", "a", "9"),
        asset_row("model", "a", "010"),
        asset_row("data", "A", "latest"),
    ]
    expected_latest = [
        ("data", "A", 1, None, None),
        ("data", "a", 4, "v1.0.10", "at/v1.0.10"),
        ("model", "a", 2, "010", "at/010"),
    ]
    assert_same_rows(
        run(catalog.latest_versions, asset_catalog=entries), expected_latest
    )
    expected_next = [
        ("data", "A", "v1.0.0"),
        ("data", "a", "v1.0.11"),
        ("model", "a", "11"),
    ]
    assert_same_rows(run(catalog.next_versions), expected_next)


def test_list_feature_sets(run):
    feature_set = asset_row(
        "feature_set", "set", "v1", stage="Live", entities=["a:b:1", "a:b:2"]
    )
    columns = [{"name": name} for name in ("clip", None, "take")]
    entity = asset_row("entity", "a:b", "1", index_columns=columns)
    entries = [
        feature_set,
        feature_set,
        entity,
        asset_row("feature_set", "set", "v2", entities=[]),
    ]
    expected = [
        ("set", "v1", 0, "Live", "a:b:1", True, "clip,take"),
        ("set", "v1", 1, "Live", "a:b:2", False, None),
        ("set", "v2", -1, None, None, False, None),
    ]
    assert_same_rows(run(catalog.list_feature_sets, asset_catalog=entries), expected)


def test_discover_feature_sets(run):
    tags = [("PII", "True"), ("pii", "true"), ("willow", None), None]
    prosody_entry = asset_row(
        "feature_set", "speech-prosody", "v1.0.0", description="GRÖßEN", tags=tags
    )
    other_entries = asset_row("feature_set", "Grössen", "1"), asset_row(
        "data", "pitch", "1"
    )
    tables = dict(
        asset_catalog=[prosody_entry, prosody_entry, *other_entries],
        clip_features=[],
        clip_prosody=[],
    )
    actual = run(feature_store.discover_feature_sets, **tables)
    feature17_matches = ["feature17", *(f"feature{n}" for n in range(170, 180))]
    expected = [
        ("FEATURE17", "speech-emotion", "v1.0.0", "feature", feature17_matches),
        ("größen", "speech-prosody", "v1.0.0", "description", ["GRÖßEN"]),
        ("pii=true", "speech-prosody", "v1.0.0", "tag", ["PII=True", "pii=true"]),
        ("pitch", "speech-prosody", "v1.0.1", "feature", ["pitch_hz", "pitch_spread"]),
        ("prosody", "speech-prosody", "v1.0.0", "name", ["speech-prosody"]),
        ("prosody", "speech-prosody", "v1.0.1", "name", ["speech-prosody"]),
    ]
    assert_same_rows(actual, expected)


def test_best_trial(run):
    params = [("activation", "relu"), ("activation", "tanh")]
    runs = [trial_row(1), trial_row(2, params=params), trial_row(3), trial_row(4)]
    scores = {
        1: [0.9] * 5,
        2: [0.5, 0.7, 0.6, 0.6, 0.6],
        3: [0.6] * 5,
        4: [1, 1, 1, 1, nan],
    }
    metrics = [
        (run_id, "cv_score", fold, None, scores[run_id][fold], day(0))
        for run_id in scores
        for fold in range(5)
    ]
    metrics += [(1, "cv_score", fold, None, 0.1, day(1)) for fold in range(3)]
    metrics += [
        (2, "fit_time", fold, None, value, day(0))
        for fold, value in ((0, 1), (4, 2), (5, 9))
    ]
    rows = run(sweeps.best_trial, tracked_runs=runs, run_metrics=metrics)
    assert_same_rows(rows, [(1, 3, 2, 0.6, 1.5, "tanh")])


def test_pending_grid_trials(run):
    param_names = (
        "activation alpha epsilon hidden_layer_sizes learning_rate solver".split()
    )
    base_params = list(zip(param_names, "tanh 1e-3 0.00000001 7 adaptive adam".split()))
    runs = [
        trial_row(1, params=base_params),
        trial_row(2, params=[*base_params, ("activation", "relu")]),
    ]
    runs += [
        trial_row(3, status="FAILED", params=[*base_params, ("solver", "sgd")]),
        trial_row(4, None),
    ]
    rows = sorted(run(sweeps.pending_grid_trials, tracked_runs=runs))
    assert [row[:2] for row in rows] == [(1, n) for n in range(216) if n not in (0, 72)]
    assert rows[0][2:] == ("tanh", 0.001, 1e-8, 7, "adaptive", "sgd")
    assert rows[-1][2:] == ("logistic", 0.01, 1e-4, 360, "constant", "sgd")


def test_curve_bands(run):
    scores = [(0, 0.9, day(0)), (0, 0.2, day(1)), (1, 0.6, day(0)), (2, inf, day(0))]
    other_metrics = [
        ("fit_time", 0, 80, 3),
        ("fit_time", 1, None, 5),
        ("loss", 0, 40, 1),
    ]
    metrics = [
        (7, "test_score", fold, 40, value, logged_at)
        for fold, value, logged_at in scores
    ]
    metrics += [(7, *metric, day(0)) for metric in other_metrics]
    expected = [
        (7, 40, "test_score", 2, 0.4, 0.2, 0.6),
        (7, 80, "fit_time", 1, 3.0, 3.0, 3.0),
    ]
    assert_same_rows(run(evaluation.curve_bands, run_metrics=metrics), expected)


def test_accuracy_by_speaker_and_confusion_table(run):
    records = [
        (1, "03a", "wut", "wut"),
        (2, "03b", "wut", "Wut"),
        (1, "03a", "wut", "wut"),
    ]
    records += [
        (1, "03c", "ekel", "wut"),
        (1, "0", "ekel", "ekel"),
        (1, "08", "wut", None),
    ]
    predictions = [
        (run_id, "standard", *rest)
        for run_id, *rest in [*records, (9, "08", "wut", "wut")]
    ]
    tables = dict(
        run_predictions=predictions,
        tracked_runs=[trial_row(1), trial_row(2)],
        speakers=SPEAKERS,
    )
    expected = [("study", "03", 0, 31, 4, 0.5), ("study", "0", None, None, 1, 1.0)]
    assert_same_rows(run(evaluation.accuracy_by_speaker, **tables), expected)
    confusion_rows = sorted(run(evaluation.confusion_table))
    assert [
        {name: value for name, value in row.asDict().items() if value}
        for row in confusion_rows
    ] == [
        {"experiment": "study", "emotion": "ekel", "wut": 1, "ekel": 1},
        {"experiment": "study", "emotion": "wut", "wut": 2, "other": 1},
    ]


def test_attach_labels(run):
    clips = [
        ("03a01Wa", "wut", 1),
        ("08b02Ea", None, 2),
        ("99wa", "wut", 3),
        ("W", None, 4),
    ]
    rows = [feature_row(name, day(0), *rest) for name, *rest in clips + clips[:1]]
    expected = [
        ("03a01Wa", day(0), "wut", 0, 31, False, 1.0),
        ("08b02Ea", day(0), "ekel", None, 40, True, 2.0),
        ("99wa", day(0), None, None, None, True, 3.0),
        ("W", day(0), None, None, None, False, 4.0),
    ]
    assert_same_rows(
        run(corpus.attach_labels, clip_features=rows, speakers=SPEAKERS), expected
    )


def test_preview_features(run):
    keys = [("b", 0), ("a", 2), ("ä", 0), ("a", 1), ("a", 1), ("Z", 5), ("", 9)]
    rows = [
        feature_row(name, day(day_offset), feature12=None) for name, day_offset in keys
    ]
    expected_keys = [("", 9), ("Z", 5), ("a", 1), ("a", 2), ("b", 0)]
    expected = [
        (name, day(day_offset), "wut", 1.0, None, 1.0)
        for name, day_offset in expected_keys
    ]
    assert run(features.preview_features, clip_features=rows) == expected


def test_export_stamped_features(run):
    rows = [
        feature_row("a", day(1), None, range(180), feature3=None),
        feature_row("a", day(0)),
    ]
    expected = [
        ("a", n, None if n == 3 else float(n), datetime(2025, 7, 1)) for n in range(180)
    ]
    assert_same_rows(
        run(features.export_stamped_features, clip_features=rows), expected
    )


def test_past_month_customer_features(spark, odd_dir):
    expected = [
        (1, date(1997, 12, 2), 1, 1.0),
        (1, date(1997, 12, 3), 2, 3.0),
        (1, date(1997, 12, 31), 3, 3.0),
        (1, date(1998, 1, 1), 4, 10.0),
        (1, date(1998, 1, 30), 3, 24.0),
        (1, date(1998, 1, 31), 2, 48.0),
        (2, date(1998, 1, 6), 1, 0.0),
    ]
    assert_same_rows(
        feature_store.past_month_customer_features(spark, odd_dir).collect(), expected
    )


def test_retrieve_model_features(run):
    rows = [
        feature_row("a", day(1), feature4=2),
        feature_row("a", day(3), fill=0.5, feature0=nan),
    ]
    observations = [(key, "a", day(key)) for key in (0, 1, 2, 2, 3)] + [
        (4, "A", day(4))
    ]
    expected = [
        (0, "a", day(0), None, None, None),
        (1, "a", day(1), 128.0, 1.0, 4),
        (2, "a", day(2), 128.0, 1.0, 4),
        (3, "a", day(3), 64.0, 0.5, None),
        (4, "A", day(4), None, None, None),
    ]
    actual = run(
        feature_store.retrieve_model_features,
        clip_features=rows,
        observations=observations,
    )
    assert_same_rows(actual, expected)
