"""Test that streaming output is unaffected by arrival order, batching, restarts and replays."""

import random
from pathlib import Path

import pytest

from tests import by_hand
from tests.support import (
    assert_same_rows,
    day,
    feature_row,
    create_df,
    read_rows,
    sorted_tuples,
    write_rows,
)
from voxmood.operators.models import load_latest_model
from voxmood.sources.quarantine import get_quarantined
from voxmood.sources.tables import SCHEMAS, read_table, stream_parquet, stream_table
from voxmood.streaming import features, monitoring, scoring

JOBS = (
    "extraction",
    "online",
    "activity",
    "confusion",
    "leaders",
    "scoring",
    "serving",
    "lookup",
)


@pytest.fixture
def jobs(spark, odd_dir, tmp_path):
    """Map each job name to its source table name and a `start(stream_df, job_dir)` function."""

    def load_table(name):
        return read_table(spark, odd_dir, name)

    def load_model():
        return load_latest_model(load_table("stored_models"), "emotion-classifier")

    def start_lookup(stream_df, job_dir):
        store = features.open_online_store(spark, str(tmp_path / "store"))
        if not store.snapshot().number:
            store.write(load_table("clip_features"))
        return scoring.score_from_online_store(stream_df, store, load_model(), job_dir)

    def start_scoring(stream_df, job_dir):
        return scoring.score_continuously(stream_df, load_model(), job_dir)

    def start_serving(stream_df, job_dir):
        serving_tables = load_table("deployments"), load_table("stored_models")
        return scoring.serve_continuously(stream_df, *serving_tables, job_dir)

    def start_leader_tracking(stream_df, job_dir):
        return monitoring.track_sweep_leaders(
            stream_df, lambda: load_table("tracked_runs"), job_dir
        )

    return {
        "extraction": ("audio_files", features.extract_continuously),
        "online": ("clip_features", features.materialize_online),
        "activity": ("scoring_requests", features.track_recent_activity),
        "confusion": ("run_predictions", monitoring.track_confusion_counts),
        "leaders": ("run_metrics", start_leader_tracking),
        "scoring": ("scoring_requests", start_scoring),
        "serving": ("scoring_requests", start_serving),
        "lookup": ("observations", start_lookup),
    }


def delete_last_commit(job_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    last = max(
        (job_dir / "checkpoint" / "commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )
    last.unlink()
    last.with_name(f".{last.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", JOBS)
def test_stream_resumed_after_crash_matches_uninterrupted_run(
    spark, odd_dir, tmp_path, jobs, name
):
    table, start = jobs[name]
    expected = start(
        stream_table(spark, odd_dir, table), str(tmp_path / "unbroken")
    ).result()

    rows = read_rows(odd_dir, table)
    input_dir = tmp_path / "inbox"
    job_dir = tmp_path / "crashed"
    random.Random(0).shuffle(rows)

    def ingest_part(part: int):
        write_rows(input_dir / f"{part}.parquet", table, rows[part::2])
        return start(
            stream_parquet(spark, str(input_dir), SCHEMAS[table]), str(job_dir)
        ).result()

    ingest_part(0)
    delete_last_commit(job_dir)
    resumed = ingest_part(1)
    wall_clock_cols = ["feature_ts"] if name == "extraction" else []
    assert_same_rows(
        resumed.drop(*wall_clock_cols).collect(),
        expected.drop(*wall_clock_cols).collect(),
    )


@pytest.mark.parametrize("name", ["scoring", "confusion"])
def test_empty_stream_produces_empty_table(spark, tmp_path, jobs, name):
    (table, start), input_dir = jobs[name], tmp_path / "inbox"
    input_dir.mkdir()
    job = start(
        stream_parquet(spark, str(input_dir), SCHEMAS[table]), str(tmp_path / "job")
    )
    assert job.result().count() == 0


def test_unscored_requests_are_quarantined_with_their_bodies(
    spark, odd_dir, tmp_path, jobs
):
    table, start = jobs["serving"]
    responses = start(
        stream_table(spark, odd_dir, table), str(tmp_path / "job")
    ).result()
    bodies = {row["request_id"]: row["body"] for row in read_rows(odd_dir, table)}
    rows = get_quarantined(responses).collect()
    assert {row.status for row in rows} == {"rejected", "unroutable"}
    assert all(row.body == bodies[row.request_id] for row in rows)


def test_unreadable_recordings_are_quarantined_with_a_reason(spark, odd_dir, tmp_path):
    recordings = stream_table(spark, odd_dir, "audio_files")
    rows = get_quarantined(
        features.extract_continuously(recordings, str(tmp_path)).result()
    ).collect()
    unreadable = {path for path, clip in by_hand.clips(odd_dir).items() if not clip}
    assert {row.filepath for row in rows if row.audio_problem} == unreadable


def test_running_lookup_stream_picks_up_online_store_updates(spark, odd_dir, tmp_path):
    store = features.open_online_store(spark, str(tmp_path / "store"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = scoring.score_from_online_store(
        stream_parquet(spark, str(input_dir), SCHEMAS["observations"]),
        store,
        load_latest_model(
            read_table(spark, odd_dir, "stored_models"), "emotion-classifier"
        ),
        str(tmp_path / "job"),
        every="100 milliseconds",
    )
    try:
        for number in (1, 2):
            store.write(
                create_df(spark, "clip_features", feature_row("clip", day(number)))
            )
            create_df(spark, "observations", (number, "clip")).write.mode(
                "append"
            ).parquet(str(input_dir))
            job.query.processAllAvailable()
    finally:
        job.query.stop()
    assert sorted_tuples(job.read(), "observation_id", "feature_ts") == [
        (1, day(1)),
        (2, day(2)),
    ]
