"""Helpers for building small test inputs and comparing results."""

import math
import struct
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from voxmood.functions.vectors import FEATURE_COUNT, FEATURE_NAMES
from voxmood.sources.tables import SCHEMAS, create_small_dataframe


def day(offset: float) -> datetime:
    return datetime(2025, 1, 1) + timedelta(days=offset)


def _normalize_rows(schema: str, rows) -> tuple[list[dict], StructType]:
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return records, spark_schema


def create_df(spark: SparkSession, schema: str, *rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. ``schema`` is a service table name or a DDL string."""
    return create_small_dataframe(spark, *_normalize_rows(schema, rows))


def sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def write_rows(path: Path, schema: str, rows: list) -> None:
    """Write rows to a single Parquet file. ``schema`` is a service table name or a DDL string."""
    records, spark_schema = _normalize_rows(schema, rows)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), path)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def riff_chunk(chunk_id: bytes, payload: bytes) -> bytes:
    return (
        chunk_id
        + struct.pack("<I", len(payload))
        + payload
        + b"\0" * (len(payload) % 2)
    )


def encode_wav(
    samples, rate=16000, bits=16, channels=1, before=b"", after=b"", encoding=1
) -> bytes:
    """Encode samples in [-1, 1] as WAV bytes, with optional chunks before and after the data chunk."""
    scale, sample_width = 2 ** (bits - 1), bits // 8
    values = np.clip(
        np.rint(np.asarray(samples, float) * scale), -scale, scale - 1
    ).astype(int)
    values = values + 128 if bits == 8 else values
    data = b"".join(
        int(value).to_bytes(sample_width, "little", signed=bits > 8) for value in values
    )
    block_align = sample_width * channels
    header = struct.pack(
        "<HHIIHH", encoding, channels, rate, rate * block_align, block_align, bits
    )
    return riff_chunk(
        b"RIFF",
        b"WAVE"
        + riff_chunk(b"fmt ", header)
        + before
        + riff_chunk(b"data", data)
        + after,
    )


def sine_wave(
    frequency_hz: float, count: int = 6000, rate: int = 16000, amplitude: float = 0.5
) -> np.ndarray:
    return amplitude * np.sin(2 * np.pi * frequency_hz * np.arange(count) / rate)


def feature_row(
    filename: str, timestamp: datetime, emotion="wut", fill=1.0, **overrides
) -> dict:
    """Build a feature table row. ``fill`` is a scalar used for every feature, or a full feature vector."""
    values = np.broadcast_to(fill, FEATURE_COUNT).tolist()
    row = {"filename": filename, "feature_ts": timestamp, "emotion": emotion}
    return row | dict(zip(FEATURE_NAMES, values)) | overrides


def _approx_equal(left, right, tolerance: float) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _approx_equal(*pair, tolerance) for pair in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two collections of rows match in any order, comparing floats within ``tolerance``."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | list)
        ]
        return exact_values, [
            f"{value:.5g}" for value in row if isinstance(value, float)
        ]

    actual, expected = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _approx_equal(
            list(actual_row), list(expected_row), tolerance
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())
