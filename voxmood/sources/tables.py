"""Schemas and read/write helpers for the service's Parquet tables."""

import re
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StructType

from voxmood.functions.vectors import FEATURE_NAMES
from voxmood.settings import SMALL_ARROW_BATCH_CONF, default_settings
from voxmood.sources import files

_FEATURE_COLUMNS_DDL = ", ".join(f"{name} float" for name in FEATURE_NAMES)
_NAME_VALUE_ARRAY_TYPE = "array<struct<name: string, value: string>>"

SCHEMAS = {
    "audio_files": "filepath string, modified_at timestamp_ntz, content binary",
    "speakers": "speaker_id string, gender int, age int",
    "sentences": "sentence_id string, text_de string, text_en string",
    "clip_features": f"filename string, {_FEATURE_COLUMNS_DDL}, emotion string, feature_ts timestamp_ntz",
    "observations": (
        "observation_id bigint, filename string, observed_at timestamp_ntz, emotion string"
    ),
    "asset_catalog": (
        "kind string, name string, version string, path string, asset_type string, "
        "description string, stage string, "
        "index_columns array<struct<name: string, type: string>>, entities array<string>, "
        f"tags {_NAME_VALUE_ARRAY_TYPE}, created_at timestamp_ntz"
    ),
    "tracked_runs": (
        "run_id bigint, experiment string, sweep_id bigint, sweep_kind string, status string, "
        f"started_at timestamp_ntz, ended_at timestamp_ntz, params {_NAME_VALUE_ARRAY_TYPE}"
    ),
    "run_metrics": (
        "run_id bigint, metric string, step int, train_size bigint, metric_value double, "
        "logged_at timestamp_ntz"
    ),
    "run_predictions": (
        "run_id bigint, scaler string, filename string, emotion string, predicted string"
    ),
    "stored_models": (
        "model_id bigint, model_name string, model_version bigint, activation string, "
        "classes array<string>, centre array<double>, spread array<double>, "
        "hidden_weights array<array<double>>, hidden_bias array<double>, "
        "output_weights array<array<double>>, output_bias array<double>"
    ),
    "deployments": "endpoint string, deployment string, model_id bigint, traffic_percent int",
    "scoring_requests": (
        "request_id bigint, endpoint string, deployment string, caller_id bigint, "
        "requested_at timestamp_ntz, body string"
    ),
    "clip_prosody": (
        "filename string, pitch_hz float, pitch_spread float, loudness_db double, "
        "syllable_rate float, pause_count int, microphone string, measured_at timestamp_ntz"
    ),
    "request_labels": (
        "request_id bigint, position int, served_by string, emotion string, "
        "labelled_at timestamp_ntz"
    ),
}

# Below this input size per core, a scan produces too few splits to use the whole cluster.
_BYTES_PER_CORE = 8 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, skipping the inference job if its schema is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def stream_parquet(
    spark: SparkSession, path: str, schema: str, max_bytes_per_trigger: int = 64 << 30
) -> DataFrame:
    """Stream Parquet files from ``path``, processing any backlog in bounded micro-batches."""
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so convert a single file path to a glob.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_bytes_per_trigger
    )
    # By default the source skips files that are a week older than the newest it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def spread(df: DataFrame, path: str) -> DataFrame:
    """Repartition across all cores if the input at ``path`` is too small to yield enough splits.

    Use this before work that costs far more than a shuffle, such as decoding audio.
    Large inputs are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if files.size_in_bytes(df.sparkSession, path) >= num_cores * _BYTES_PER_CORE:
        return df
    return df.repartition(num_cores)


def parquet_options(schema: StructType) -> dict[str, str]:
    """Return writer options that disable dictionary encoding for floats, which rarely repeat."""
    options = {}
    for field in schema:
        column_path = field.name
        data_type = field.dataType
        while isinstance(data_type, ArrayType):
            column_path = f"{column_path}.list.element"
            data_type = data_type.elementType
        if not isinstance(data_type, FloatType | DoubleType):
            options[f"parquet.enable.dictionary#{column_path}"] = "true"
    return {"parquet.enable.dictionary": "false", **options}


def save_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> None:
    """Write a new Parquet table, failing if the path already exists."""
    writer = df.write.mode("errorifexists").options(**parquet_options(df.schema))
    with default_settings(df.sparkSession, SMALL_ARROW_BATCH_CONF):
        writer.partitionBy(*partition_by).parquet(path, compression=compression)


def save_and_reload_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Write a table with ``save_table`` and read it back from storage."""
    save_table(df, path, partition_by, compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, using Arrow to avoid a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
