import json
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error, rand

from tests.support import (
    assert_same_rows,
    day,
    create_df,
    get_physical_plan,
    sorted_tuples,
)
from voxmood.functions.times import ALL_TIME, TimeWindow
from voxmood.sources import files, scratch
from voxmood.sources.snapshots import ConcurrentWriteError, SnapshotTable
from voxmood.sources.tables import read_table, save_and_reload_table
from voxmood.stores.catalog import Entry, AssetNotFoundError, VersionExistsError
from voxmood.stores.offline_store import OfflineStore
from voxmood.streaming.features import open_online_store


def with_write_failure(df):
    """Add a filter that raises at execution time, so writing the DataFrame fails."""
    return df.repartition(1).where(raise_error(rand().cast("string")).isNull())


def test_file_sequence_finds_last_number_and_never_overwrites(spark, tmp_path):
    sequence = files.FileSequence(spark, str(tmp_path), "txt")
    for number in range(1, 12):
        assert sequence.last_number() == number - 1
        sequence.create(number, b"first")
    with pytest.raises(FileExistsError):
        sequence.create(11, b"second")
    assert sequence.read(11) == b"first"


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert scratch.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.setting.that.is.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.new_scratch_path(spark, "x")


def test_local_session_materializes_without_setting_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.setting.that.is.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", pytest.fail)
    assert scratch.materialize(spark.range(3)).count() == 3


def test_existing_table_is_not_overwritten(spark, tmp_path):
    stored = save_and_reload_table(spark.range(2), str(tmp_path / "table"))
    with pytest.raises(Exception, match="already exists"):
        save_and_reload_table(spark.range(5), str(tmp_path / "table"))
    assert stored.count() == 2


def test_large_keyed_table_bounds_segment_count_and_merges_on_read(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = SnapshotTable(spark, str(tmp_path), merge=sum_by_id, merge_after=2)
    totals, segment_counts = Counter(), []
    for batch_id in range(9):
        ids = range(500 * batch_id, 500 * batch_id + 1000)
        batch_df = spark.range(ids.start, ids.stop).withColumn("n", lit(1))
        assert table.write_once(batch_df, "stream", batch_id)
        assert not table.write_once(batch_df, "stream", batch_id)
        totals.update(ids)
        segment_counts.append(len(table.snapshot().segments))
        assert sorted_tuples(table.read()) == sorted(totals.items())
    assert 1 < segment_counts[-1] and max(segment_counts) <= 4
    assert sorted_tuples(table.read(keys=spark.range(3999, 4001))) == [
        (3999, 2),
        (4000, 2),
    ]
    with pytest.raises(ValueError, match="another checkpoint"):
        table.write_once(batch_df, "a stream that starts over", 0)
    table.compact()
    assert len(table.snapshot().segments) == 1 and sorted_tuples(
        table.read()
    ) == sorted(totals.items())


def test_lookups_prune_buckets_and_small_upserts_avoid_full_rewrites(spark, tmp_path):
    def make_clips(count, feature_ts):
        columns = (
            "string(id) AS filename",
            f"{feature_ts} AS feature_ts",
            "sha2(string(id), 512) AS value",
        )
        return spark.range(count).selectExpr(*columns)

    store = open_online_store(spark, str(tmp_path), buckets=16)
    store.write(make_clips(50_000, 0))
    initial_size = files.size_in_bytes(spark, str(tmp_path))
    for feature_ts in range(1, 11):
        store.write(make_clips(1, feature_ts))
    store.write(make_clips(0, 11))
    assert files.size_in_bytes(spark, str(tmp_path)) - initial_size < initial_size / 100
    assert len(store.snapshot().segments) < 8

    keys = make_clips(2, 0).select("filename")
    key_buckets = {
        f"bucket={n}"
        for (n,) in sorted_tuples(keys.selectExpr("pmod(hash(filename), 16)"))
    }
    for path in tmp_path.rglob("*.parquet"):
        if path.parent.name not in key_buckets:
            path.write_bytes(b"deliberately corrupted, so that opening it fails")
    result_df = open_online_store(spark, str(tmp_path)).read(keys=keys)
    assert sorted_tuples(result_df, "filename", "feature_ts") == [("0", 10), ("1", 0)]


def test_failed_and_conflicting_writes_leave_table_unchanged(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    stale_snapshot = table.snapshot()
    table.write(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        table.write(spark.range(5), stale_snapshot)
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.write(with_write_failure(spark.range(5)))
    assert sorted_tuples(table.read()) == [(0,)]
    (live_segment,) = table.snapshot().segments
    assert table.unused_folders() and live_segment["folder"] not in "".join(
        table.unused_folders()
    )


def test_update_retries_on_write_conflict(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")

    def compute_next_id(snapshot):
        if not snapshot.number:
            table.write(spark.range(1))
        return table.read(snapshot).select(F.count("*").alias("id"))

    table.update(compute_next_id)
    assert sorted_tuples(table.read()) == [(0,), (1,)]


def test_versions_auto_increment_and_are_immutable(spark, workspace):
    catalog = workspace.catalog
    assert catalog.publish_version(spark.range(1), "a/b ü").version == "v1.0.0"
    assert catalog.publish_version(spark.range(2), "a/b ü").version == "v1.0.1"
    with pytest.raises(VersionExistsError):
        catalog.publish_version(spark.range(9), "a/b ü", "v1.0.0")
    with pytest.raises(ValueError, match="not a version"):
        catalog.publish_version(spark.range(9), "a/b ü", "../up")
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        catalog.publish_version(with_write_failure(spark.range(9)), "a/b ü")
    assert catalog.read_version("a/b ü", "v1.0.0").count() == 1
    assert catalog.read_version("a/b ü").count() == 2
    for name, version in (("A/b ü", "latest"), ("a/b ü", "v1.0.2")):
        with pytest.raises(AssetNotFoundError):
            catalog.read_version(name, version)


def test_entries_are_registered_atomically(workspace):
    existing = Entry("entity", "filename", "1")
    new = Entry("model", "filename", "1")
    workspace.catalog.register(existing)
    for entries in ([new, existing], [new, new]):
        with pytest.raises(VersionExistsError):
            workspace.catalog.register(*entries)
    assert workspace.catalog.entries().count() == 1


def test_imported_catalog_continues_version_numbering(spark, workspace, odd_dir):
    entries = read_table(spark, odd_dir, "asset_catalog")
    catalog = workspace.catalog.adopt(entries).adopt(entries)
    assert_same_rows(catalog.entries().collect(), entries.collect())
    assert catalog.next_version("data", "speech-features") == "v1.0.11"
    assert catalog.next_version("entity", "absent") == "1"
    assert catalog.first_free_version("speech-emotion") == "v1.0.1"


def test_registry_round_trips_model_and_signature(spark, workspace, odd_dir):
    registry = workspace.models
    models_df = read_table(spark, odd_dir, "stored_models")
    registry.register_all(models_df)
    with pytest.raises(VersionExistsError):
        registry.register_all(models_df)
    classifier = registry.load("emotion-classifier", 9).classifier
    with pytest.raises(VersionExistsError):
        registry.register_model(classifier, "emotion-classifier", 10)
    registry.register_model(classifier, "emotion-classifier")
    latest = registry.load("emotion-classifier")
    assert (latest.version, latest.classifier.to_row()) == (11, classifier.to_row())
    for (signature,) in registry.models().select("signature").collect():
        assert json.loads(signature)["inputs"][0]["shape"] == [-1, 180]


def test_set_traffic_replaces_only_target_endpoint(workspace):
    deployments = workspace.deployments
    deployments.set_traffic("kiosk", {"blue": (7, 100)})
    deployments.set_traffic("app", {"blue": (1, 90), "green": (2, 10)})
    deployments.set_traffic("app", {"green": (2, 100)})
    with pytest.raises(ValueError, match="add up"):
        deployments.set_traffic("app", {"green": (2, 99)})
    assert sorted_tuples(deployments.read()) == [
        ("app", "green", 2, 100),
        ("kiosk", "blue", 7, 100),
    ]


def test_loading_runs_is_idempotent(spark, workspace, odd_dir):
    tracking = workspace.tracking
    runs, metrics = (
        read_table(spark, odd_dir, name) for name in ("tracked_runs", "run_metrics")
    )
    tracking.load(runs, metrics)
    initial_size = files.size_in_bytes(spark, workspace.root)
    tracking.load(runs, metrics, {"tags": "are only for new experiments"})
    assert files.size_in_bytes(spark, workspace.root) == initial_size
    assert sorted_tuples(tracking.experiments.read()) == [
        ("study 0", []),
        ("study 1", []),
    ]
    assert {row.run_id for row in tracking.quarantine.read().collect()} == {0, 99}
    stored_count = tracking.metrics.read().count() + tracking.quarantine.read().count()
    assert stored_count == metrics.distinct().count()


def test_incremental_load_pushes_down_run_id_filter(
    spark, workspace, odd_dir, configure
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    tracking = workspace.tracking
    runs, metrics = (
        read_table(spark, odd_dir, name) for name in ("tracked_runs", "run_metrics")
    )
    tracking.load(runs, metrics.where("step < 3"))
    late_metrics = metrics.where("run_id = 2")
    assert "EqualTo(run_id,2)" in get_physical_plan(
        tracking.metrics.of_owners(late_metrics)
    )
    tracking.load(runs.limit(0), late_metrics)
    assert (
        tracking.metrics.read().where("run_id = 2").count()
        == late_metrics.distinct().count()
    )


def test_log_run_upserts_params_and_metrics(workspace):
    tracking = workspace.tracking
    for value in (1, 2, 1):
        tracking.log_run("study", 5, day(0), {"units": value}, {"accuracy": value / 4})
    assert tracking.runs.read().count() == 1
    assert sorted_tuples(tracking.records()) == [
        (5, "metric", "accuracy", "study", None, 0.25),
        (5, "param", "units", "study", "1", None),
    ]


@pytest.mark.parametrize("period", ["day", "month"])
def test_replace_window_overwrites_only_target_window(spark, tmp_path, period):
    def make_features(run, *days):
        return create_df(
            spark, "feature_ts timestamp_ntz, run int", *((day(n), run) for n in days)
        )

    store = OfflineStore(spark, str(tmp_path), period=period)
    store.replace_window(make_features(1, 0, 10.25, 10.75, 20, 40), ALL_TIME)
    backfill = TimeWindow(day(10.5), day(40))
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        store.replace_window(with_write_failure(make_features(9, 30)), backfill)
    assert sorted_tuples(store.runs()) == [
        (1, None, None, "FINISHED"),
        (2, day(10.5), day(40), "FAILED"),
    ]
    store.replace_window(make_features(2, 0, 10.5, 40), backfill)
    before_rerun = sorted_tuples(store.read()), sorted_tuples(store.runs())
    store.replace_window(make_features(2, 0, 10.5, 40), backfill)
    assert (sorted_tuples(store.read()), sorted_tuples(store.runs())) == before_rerun
    assert store.read().where("written_by != run").isEmpty()
    assert (
        get_physical_plan(store.read(TimeWindow(day(11), day(12)))).count("FileScan")
        == 1
    )
    expected = [(day(0), 1), (day(10.25), 1), (day(10.5), 2), (day(40), 1)]
    assert sorted_tuples(store.read(), "feature_ts", "run") == expected
    assert (
        sorted_tuples(store.read(TimeWindow(day(1), day(40))), "feature_ts", "run")
        == expected[1:3]
    )
    expected_intervals = [(None, day(10.5)), (day(10.5), day(40)), (day(40), None)]
    assert sorted_tuples(store.coverage(), "start", "end") == expected_intervals


def test_time_windows():
    window = TimeWindow(day(1), day(5))
    assert (
        window.without(TimeWindow(day(5)))
        == window.without(TimeWindow(end=day(0)))
        == [window]
    )
    assert window.without(ALL_TIME) == []
    assert window.reaching_back(timedelta(1)) == TimeWindow(day(0), day(5))
    with pytest.raises(ValueError, match="empty"):
        TimeWindow(day(1), day(1))
