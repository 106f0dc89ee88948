"""Queries that register feature sets, materialise them and retrieve their features."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    col,
    lit,
    to_date,
    when,
)

from voxmood.functions.times import TimeWindow
from voxmood.functions.vectors import (
    FAMILY_SIZES,
    FEATURE_NAMES,
    all_finite,
    columns_to_array,
)
from voxmood.operators.features import ROW_KEY, compute_completeness_report
from voxmood.operators.temporal import compute_rolling_totals
from voxmood.plans.feature_set import (
    build_training_table,
    infer_feature_set_spec,
    materialize_feature_set,
    register_audio_feature_set,
    register_feature_table,
)
from voxmood.queries.inputs import (
    NAMES,
    PREVIEW_FEATURES,
    VECTOR_SQL,
    create_seeded_workspace,
    create_empty_workspace,
    register_histories,
)
from voxmood.sources.feature_spec import FeatureSetSpec, Source
from voxmood.sources.scratch import new_scratch_path
from voxmood.sources.tables import (
    read_table,
    create_small_dataframe,
    stream_table,
    table_path,
    save_and_reload_table,
)
from voxmood.stores.feature_store import FeatureStore
from voxmood.stores.offline_store import OfflineStore
from voxmood.streaming.features import materialize_online, track_recent_activity

# Two runs that cover the full time range, then a backfill spanning their boundary.
MATERIALIZATION_WINDOWS = (
    TimeWindow(end=datetime(2025, 4, 1)),
    TimeWindow(start=datetime(2025, 4, 1)),
    TimeWindow(datetime(2025, 2, 1), datetime(2025, 5, 1)),
)
AUDIO_WINDOWS = *MATERIALIZATION_WINDOWS[:2], TimeWindow(
    datetime(2025, 3, 15), datetime(2025, 4, 15)
)
CUSTOMER_WINDOWS = TimeWindow(end=datetime(1998, 1, 1)), TimeWindow(
    start=datetime(1998, 1, 1)
)
PAST_MONTH_DAYS = 30
SEARCH_TERMS = ("pitch", "FEATURE17", "prosody", "größen", "willow", "pii=true")


def register_feature_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the feature table as a feature set and return its stored specification."""
    workspace = create_seeded_workspace(spark, data_dir)
    source_path = table_path(data_dir, "clip_features")
    entries = register_feature_table(
        spark,
        source_path,
        workspace.root,
        NAMES.feature_set,
        spec_asset=NAMES.specification,
    )
    spec = workspace.features.specification(
        NAMES.feature_set, entries.feature_set.version
    )
    roles = dict.fromkeys(spec.index_columns, "index") | {
        spec.source.timestamp_column: "timestamp"
    }
    positions = {name: position for position, name in enumerate(spec.features)}
    columns = (
        {
            "column_name": name,
            "role": roles.get(name, "feature"),
            "column_type": column_type,
            "position": positions.get(name),
            "spec_version": entries.specification.version,
            "entity_version": entries.entity.version,
            "feature_set_version": entries.feature_set.version,
        }
        for name, column_type in spec.columns.items()
    )
    schema = (
        "column_name string, role string, column_type string, position int, "
        "spec_version string, entity_version string, feature_set_version string"
    )
    return create_small_dataframe(spark, columns, schema)


COMPLETENESS_REPORT_SQL = f"""
    SELECT 'feature' || position AS feature_name, position::INT AS position,
           count(*) FILTER (isfinite(value)) AS finite_count,
           count(filename) FILTER (value IS NULL) AS null_count,
           count(*) FILTER (isnan(value)) AS nan_count,
           count(*) FILTER (isinf(value)) AS infinite_count
    FROM range(180) declared(position)
    LEFT JOIN (
        SELECT filename, unnest(range(180)) AS position, unnest({VECTOR_SQL}) AS value
        FROM (SELECT DISTINCT * FROM clip_features)
    ) USING (position)
    GROUP BY position
"""


def conform_to_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the feature table to its specification, save it and report its completeness."""
    spec = infer_feature_set_spec(spark, table_path(data_dir, "clip_features"))
    conformed_df = create_empty_workspace(spark).features.compute(spec)
    saved_df = save_and_reload_table(conformed_df, new_scratch_path(spark, "conformed"))
    return compute_completeness_report(saved_df, list(spec.features))


SELECTED_FEATURES_SQL = """
    SELECT DISTINCT filename, feature_ts, feature140, feature9, feature12, feature179
    FROM clip_features
"""


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the feature table, then retrieve four features by name from the feature store."""
    workspace = create_empty_workspace(spark)
    source_path = table_path(data_dir, "clip_features")
    register_feature_table(
        spark, source_path, workspace.root, NAMES.feature_set, "v1.0.0"
    )
    feature_names = ["feature140", "feature9", "feature12", "feature179"]
    return workspace.features.select_features(
        NAMES.feature_set, "v1.0.0", feature_names
    )


def _summarise_spectrum(rows: DataFrame) -> DataFrame:
    chroma_end = FAMILY_SIZES["chroma"]
    vectors_df = rows.select(
        *ROW_KEY,
        columns_to_array(FEATURE_NAMES[:chroma_end]).alias("chroma"),
        columns_to_array(FEATURE_NAMES[chroma_end:][: FAMILY_SIZES["mel"]]).alias(
            "mel"
        ),
    )
    chroma, mel = col("chroma"), col("mel")
    strongest_pitch_class = array_position(chroma, array_max(chroma)).cast("int") - 1
    total_mel_power = aggregate(mel, lit(0.0), lambda total, band: total + band)
    return vectors_df.select(
        *ROW_KEY,
        when(all_finite(chroma), strongest_pitch_class).alias("strongest_pitch_class"),
        when(all_finite(mel), total_mel_power).alias("total_mel_power"),
    )


SPECTRUM_SUMMARY_SQL = f"""
    SELECT DISTINCT filename, feature_ts,
           CASE WHEN len([x FOR x IN chroma IF isfinite(x)]) = 12
                THEN list_position(chroma, list_max(chroma)) - 1 END AS strongest_pitch_class,
           CASE WHEN len([x FOR x IN mel IF isfinite(x)]) = 128
                THEN list_sum(mel) END AS total_mel_power
    FROM (
        SELECT filename, feature_ts, {VECTOR_SQL}[1:12] AS chroma, {VECTOR_SQL}[13:140] AS mel
        FROM clip_features
    )
"""


def _create_store_with_summary(spark: SparkSession, data_dir: str) -> FeatureStore:
    """Create a feature store with the clip feature set and a derived spectrum summary set."""
    workspace = create_empty_workspace(spark)
    source_path = table_path(data_dir, "clip_features")
    parent = register_feature_table(
        spark, source_path, workspace.root, NAMES.feature_set
    ).feature_set
    store = FeatureStore(workspace.catalog, {"summarise_spectrum": _summarise_spectrum})
    derived_spec = FeatureSetSpec(
        Source("feature_set", f"{parent.name}:{parent.version}"),
        index_columns={"filename": "string"},
        features={"strongest_pitch_class": "integer", "total_mel_power": "double"},
        transformation="summarise_spectrum",
    )
    store.register_feature_set(derived_spec, "spectrum-summary")
    return store


def derived_feature_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise a feature set derived by transforming another registered feature set."""
    store = _create_store_with_summary(spark, data_dir)
    offline_store = OfflineStore(
        spark, new_scratch_path(spark, "offline-store"), period="month"
    )
    store.materialize_offline(store.specification("spectrum-summary"), offline_store)
    return offline_store.read().drop("feature_date", "written_by")


RETRIEVED_FEATURES_SQL = f"""
    SELECT observation_id, asked.filename, observed_at,
           total_mel_power, feature140, strongest_pitch_class
    FROM observations asked
    LEFT JOIN (
        SELECT * FROM clip_features JOIN ({SPECTRUM_SUMMARY_SQL}) USING (filename, feature_ts)
    ) known ON known.filename = asked.filename AND feature_ts <= observed_at
    QUALIFY row_number() OVER (PARTITION BY observation_id ORDER BY feature_ts DESC) = 1
"""


def retrieve_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve point-in-time model features from two feature sets for each observation."""
    observations = (
        read_table(spark, data_dir, "observations").drop("emotion").distinct()
    )
    feature_refs = [
        "spectrum-summary:v1.0.0:total_mel_power",
        f"{NAMES.feature_set}:v1.0.0:feature140",
        "spectrum-summary:v1.0.0:strongest_pitch_class",
    ]
    return _create_store_with_summary(spark, data_dir).retrieve(
        observations, feature_refs
    )


OFFLINE_STORE_SQL = """
    SELECT DISTINCT filename, feature_ts, feature_ts::DATE AS feature_date,
           CASE WHEN feature_ts < '2025-02-01' THEN 1
                WHEN feature_ts < '2025-05-01' THEN 3 ELSE 2 END AS written_by,
           feature0, feature12, feature140
    FROM clip_features
"""


def materialize_offline_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate an offline store in two runs and a backfill, and report which run wrote each row."""
    spec = infer_feature_set_spec(spark, table_path(data_dir, "clip_features"))
    store = create_empty_workspace(spark).features
    offline_store = OfflineStore(spark, new_scratch_path(spark, "offline-store"))
    for window in MATERIALIZATION_WINDOWS:
        store.materialize_offline(spec, offline_store, window)
    return offline_store.read().select(
        *ROW_KEY, "feature_date", "written_by", *PREVIEW_FEATURES
    )


def materialize_audio_feature_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise a feature set extracted from the recordings, in two runs and a backfill."""
    workspace = create_empty_workspace(spark)
    recordings_path = table_path(data_dir, "audio_files")
    entry = register_audio_feature_set(
        workspace, recordings_path, "speech-acoustics"
    ).feature_set
    feature_set_key = (entry.name, entry.version)
    store_path = new_scratch_path(spark, "offline-store")
    for window in AUDIO_WINDOWS:
        store = materialize_feature_set(
            workspace, *feature_set_key, window, store_path, "month"
        )
    feature_ts = col("modified_at").alias("feature_ts")
    return store.read().select("filename", feature_ts, "written_by", *PREVIEW_FEATURES)


def discover_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register both feature history tables, then search all feature sets in the catalog."""
    workspace = create_seeded_workspace(spark, data_dir)
    register_histories(workspace, data_dir)
    return workspace.features.discover(SEARCH_TERMS)


ONLINE_STORE_SQL = """
    SELECT filename, feature_ts, feature0, feature12, feature140 FROM clip_features
    QUALIFY row_number() OVER (PARTITION BY filename ORDER BY feature_ts DESC) = 1
"""


def materialize_online_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream features into an online store that keeps the latest row for each clip."""
    feature_stream = stream_table(spark, data_dir, "clip_features").drop("emotion")
    online_features = materialize_online(
        feature_stream, new_scratch_path(spark, "online-store")
    ).result()
    return online_features.select(*ROW_KEY, *PREVIEW_FEATURES)


POINT_IN_TIME_FEATURES_SQL = """
    SELECT observation_id, asked.filename, observed_at, asked.emotion,
           feature_ts, feature0, feature12, feature140
    FROM observations asked
    LEFT JOIN clip_features known ON known.filename = asked.filename AND feature_ts <= observed_at
    QUALIFY row_number() OVER (PARTITION BY observation_id ORDER BY feature_ts DESC) = 1
"""


def training_table_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a training table from a point-in-time join of observations and features."""
    observations = read_table(spark, data_dir, "observations")
    history = read_table(spark, data_dir, "clip_features")
    path = new_scratch_path(spark, "training-table")
    training_df = build_training_table(observations, history, FEATURE_NAMES, path)
    return training_df.select(*observations.columns, "feature_ts", *PREVIEW_FEATURES)


def _aggregate_past_month_orders(orders: DataFrame) -> DataFrame:
    totals = compute_rolling_totals(
        orders, "o_custkey", "o_orderdate", "o_totalprice", PAST_MONTH_DAYS
    )
    return totals.select(
        "o_custkey",
        col("feature_date").cast("timestamp_ntz").alias("o_orderdate"),
        col("count").alias("order_count"),
        col("total").alias("total_price"),
    )


PAST_MONTH_ORDERS_SQL = """
    SELECT days.o_custkey, feature_date, count(*) AS order_count,
           coalesce(sum(o_totalprice) FILTER (isfinite(o_totalprice)), 0) AS total_price
    FROM (SELECT DISTINCT o_custkey, o_orderdate::DATE AS feature_date FROM orders) days
    JOIN orders ON orders.o_custkey = days.o_custkey
               AND o_orderdate::DATE BETWEEN feature_date - 29 AND feature_date
    GROUP BY ALL
"""


def past_month_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise rolling 30-day order totals per customer, in two runs with a lookback window."""
    spec = FeatureSetSpec(
        Source(
            "parquet", table_path(data_dir, "orders"), timestamp_column="o_orderdate"
        ),
        index_columns={"o_custkey": "long"},
        features={"order_count": "long", "total_price": "double"},
        transformation="past_month_orders",
        lookback_days=PAST_MONTH_DAYS - 1,
    )
    store = FeatureStore(
        create_empty_workspace(spark).catalog,
        {"past_month_orders": _aggregate_past_month_orders},
    )
    offline_store = OfflineStore(
        spark, new_scratch_path(spark, "offline-store"), "o_orderdate", "month"
    )
    for window in CUSTOMER_WINDOWS:
        store.materialize_offline(spec, offline_store, window)
    feature_date = to_date("o_orderdate").alias("feature_date")
    return offline_store.read().select("o_custkey", feature_date, *spec.features)


RECENT_ACTIVITY_SQL = """
    SELECT caller_id, window_end, count(*) AS request_count, max(requested_at) AS last_requested_at
    FROM (
        SELECT DISTINCT request_id, caller_id, requested_at,
               date_trunc('minute', requested_at) + to_minutes(unnest(range(1, 6))) AS window_end
        FROM scoring_requests WHERE caller_id IS NOT NULL
    )
    GROUP BY ALL
"""


def recent_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streaming requests per caller over a five-minute sliding window."""
    requests = stream_table(spark, data_dir, "scoring_requests")
    return track_recent_activity(requests, new_scratch_path(spark, "activity")).result()
