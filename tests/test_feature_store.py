import json
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from tests import by_hand
from tests.support import (
    assert_same_rows,
    day,
    create_df,
    get_physical_plan,
    read_rows,
    sorted_tuples,
)
from voxmood.functions.times import TimeWindow
from voxmood.plans import feature_set
from voxmood.plans.feature_set import infer_feature_set_spec, register_feature_table
from voxmood.queries import feature_store as queries
from voxmood.sources.csv_source import MULTILINE_OPTIONS, read_csv, write_csv
from voxmood.sources.feature_spec import FeatureSetSpec, Source, SpecViolationError
from voxmood.stores.catalog import AssetNotFoundError, VersionExistsError
from voxmood.stores.feature_store import FeatureStore

PITCH_SPEC = FeatureSetSpec(
    Source("custom", "rows"), {"filename": "string"}, {"pitch": "float"}
)
SOURCE_SCHEMA = (
    "filename string, feature_ts timestamp_ntz, pitch double, emotion string"
)


def test_register_feature_set(spark, odd_dir):
    versions = "v1.0.0", "10", "v1.0.1"
    expected = [(f"feature{n}", "feature", "float", n, *versions) for n in range(180)]
    expected += [
        ("filename", "index", "string", None, *versions),
        ("feature_ts", "timestamp", "datetime", None, *versions),
    ]
    assert_same_rows(queries.register_feature_set(spark, odd_dir).collect(), expected)


def test_feature_set_references_entity_and_serves_only_declared_features(
    spark, workspace, odd_dir
):
    table_path = f"{odd_dir}/clip_features.parquet"
    store = workspace.features
    register_feature_table(spark, table_path, workspace.root, "speech")
    with pytest.raises(VersionExistsError):
        register_feature_table(spark, table_path, workspace.root, "speech", "v1.0.0")
    entity = workspace.catalog.resolve("entity", "filename")
    assert (entity.version, entity.stage, entity.tags) == (
        "1",
        "Development",
        {"pii": "False"},
    )
    assert entity.index_columns == [{"name": "filename", "type": "string"}]
    assert workspace.catalog.resolve("feature_set", "speech").entities == ["filename:1"]

    assert "feature0" not in get_physical_plan(
        store.select_features("speech", features=["feature9"])
    )
    with pytest.raises(SpecViolationError, match="emotion"):
        store.select_features("speech", features=["emotion"])
    for name, version in (("speech", "v1.0.1"), ("Speech", "v1.0.0")):
        with pytest.raises(AssetNotFoundError):
            store.select_features(name, version)


def test_feature_types_default_to_float_unless_inferred(spark):
    schema = create_df(spark, SOURCE_SCHEMA).schema
    assert FeatureSetSpec.describe(schema, PITCH_SPEC.source) == PITCH_SPEC
    inferred = FeatureSetSpec.describe(schema, PITCH_SPEC.source, infer_types=True)
    assert inferred.features == {"pitch": "double"}
    assert FeatureSetSpec.from_document(json.loads(inferred.to_json())) == inferred
    with pytest.raises(SpecViolationError, match="unknown"):
        replace(PITCH_SPEC, features={"pitch": "unknown"})


@pytest.mark.parametrize("column", ["filename", "feature_ts", "pitch"])
def test_spec_violation_reports_missing_column(spark, column):
    df = create_df(spark, SOURCE_SCHEMA).drop(column)
    with pytest.raises(SpecViolationError, match=column):
        PITCH_SPEC.project(df)
    if column != "pitch":
        with pytest.raises(SpecViolationError, match=column):
            FeatureSetSpec.describe(df.schema, PITCH_SPEC.source)


def test_transformation_output_must_match_declared_schema(spark, workspace):
    transformations = {
        "octave": lambda df: df.withColumn("pitch", (2 * col("pitch")).cast("float")),
        "wrong type": lambda df: df,
        "wrong name": lambda df: df.withColumnRenamed("pitch", "hertz"),
    }
    sources = {"rows": create_df(spark, SOURCE_SCHEMA, ("a", day(0), 220.0, "wut"))}
    store = FeatureStore(workspace.catalog, transformations, sources)
    assert sorted_tuples(
        store.compute(replace(PITCH_SPEC, transformation="octave"))
    ) == [("a", day(0), 440.0)]
    for name in ("wrong type", "wrong name", "never supplied"):
        with pytest.raises(SpecViolationError, match=name):
            store.compute(replace(PITCH_SPEC, transformation=name))


def test_csv_round_trip_is_lossless(spark, odd_dir, tmp_path):
    table_path = f"{odd_dir}/clip_features.parquet"
    folder = str(tmp_path / "csv")
    source = Source("csv", folder, options=MULTILINE_OPTIONS)
    spec = replace(infer_feature_set_spec(spark, table_path), source=source)
    write_csv(spark.read.parquet(table_path), folder)
    assert_same_rows(
        read_csv(spark, spec).collect(), spark.read.parquet(table_path).collect(), 0
    )


@pytest.mark.parametrize(
    ("text", "problem"),
    [
        ("filename,feature_ts\n03,2025-01-01", "lacks the columns pitch"),
        ("filename,feature_ts,pitch\n03,2025-01-01,high", "(?i)malformed"),
        ("pitch,note,feature_ts,filename\r\n1.5,x,2025-01-01 00:00:00,03\r\n", None),
    ],
)
def test_csv_columns_are_resolved_by_name_with_declared_types(
    spark, tmp_path, text, problem
):
    (tmp_path / "part.csv").write_text(text)
    spec = replace(PITCH_SPEC, source=Source("csv", str(tmp_path)))
    if problem:
        with pytest.raises(Exception, match=problem):
            read_csv(spark, spec).collect()
    else:
        assert sorted_tuples(spec.project(read_csv(spark, spec))) == [
            ("03", day(0), 1.5)
        ]


def test_materialize_audio_feature_set(spark, any_dir):
    clips = by_hand.readable_clips(any_dir)
    expected = {}
    for file in sorted(
        read_rows(any_dir, "audio_files"), key=lambda file: file["filepath"]
    ):
        path, modified_at = file["filepath"], file["modified_at"]
        run = (
            1
            if modified_at < datetime(2025, 3, 15)
            else 3 if modified_at < datetime(2025, 4, 15) else 2
        )
        if path in clips:
            expected[path.split(".")[0], modified_at] = run, *(
                clips[path].features[n] for n in (0, 12, 140)
            )
    rows = queries.materialize_audio_feature_set(spark, any_dir).collect()
    assert_same_rows(rows, [(*key, *values) for key, values in expected.items()], 1e-5)


def test_window_materialization_is_idempotent_and_quarantines_invalid_files(
    spark, workspace, odd_dir, tmp_path
):
    feature_set.register_audio_feature_set(
        workspace, f"{odd_dir}/audio_files.parquet", "audio"
    )
    window = TimeWindow(day(75), day(135))
    folder = str(tmp_path / "offline")
    states = []
    for _ in range(2):
        store = feature_set.materialize_feature_set(
            workspace, "audio", "v1.0.0", window, folder
        )
        states.append(
            (
                sorted_tuples(store.read()),
                sorted_tuples(store.quarantine.read()),
                sorted_tuples(store.runs()),
            )
        )
    assert states[0] == states[1]
    assert sorted_tuples(store.read(), "filename", "modified_at") == [
        ("03a01Fa", day(130))
    ]
    rejected = sorted_tuples(store.quarantine.read(), "filepath")
    assert rejected == [("03a01Wa.retake.wav",), ("99z99Xx.txt",)]
