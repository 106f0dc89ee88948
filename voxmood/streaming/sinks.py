"""Exactly-once append and merge sinks for the streaming jobs.

Each job owns one folder, with its output in ``table`` and its progress in ``checkpoint``, and
resumes from that checkpoint on restart. If ``every`` sets a trigger interval, such as
``"10 seconds"``, the job runs until stopped; otherwise it processes the available data and exits.
"""

import json
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from voxmood.settings import default_settings
from voxmood.sources import files
from voxmood.sources.snapshots import SnapshotTable
from voxmood.sources.tables import parquet_options, create_small_dataframe

Transform = Callable[[DataFrame], DataFrame]

# A retry may arrive arbitrarily late, so IDs are never evicted from the deduplication state.
# RocksDB keeps them on disk and checkpoints only each batch's changes.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class RunningJob:
    """A started streaming query and a function that reads its committed output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        self.query.awaitTermination()
        return self.read()


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, folder: str, every: str | None
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    # A query copies the session config at startup, so the settings can be restored afterwards.
    with _query_start_lock, default_settings(spark, _STATE_STORE_DEFAULTS):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{folder}/checkpoint"
        )


def append_stream(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    every: str | None = None,
) -> RunningJob:
    """Append a stream to Parquet files. Spark's file sink log ensures exactly-once output."""
    spark, path = rows.sparkSession, f"{folder}/table"
    writer = rows.writeStream.format("parquet").partitionBy(*partition_by)
    query = _start_query(
        spark, writer.options(path=path, **parquet_options(rows.schema)), folder, every
    )
    return RunningJob(query, lambda: spark.read.schema(rows.schema).parquet(path))


def open_output_table(
    spark: SparkSession, folder: str, merge: Transform | None = None, **table_options
) -> SnapshotTable:
    """Open the table that ``merge_stream`` maintains in ``folder``."""
    return SnapshotTable(spark, f"{folder}/table", merge=merge, **table_options)


def for_each_batch(
    rows: DataFrame,
    folder: str,
    batch_handler: Callable[[DataFrame, str, int], None],
    every: str | None,
) -> StreamingQuery:
    """Call ``batch_handler`` with each micro-batch, the query ID and the batch ID."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        metadata = files.read_file(rows.sparkSession, f"{folder}/checkpoint/metadata")
        batch_handler(batch_df, json.loads(metadata)["id"], batch_id)

    return _start_query(
        rows.sparkSession, rows.writeStream.foreachBatch(process_batch), folder, every
    )


def merge_stream(
    rows: DataFrame,
    folder: str,
    prepare: Transform = lambda batch_df: batch_df,
    merge: Transform | None = None,
    every: str | None = None,
    reads_batch_twice: bool = False,
    **table_options,
) -> RunningJob:
    """Transform each micro-batch with ``prepare`` and ``merge`` the result into the output table.

    The table is the only state the merge needs, so no keys are evicted and no late rows are dropped.
    The table also records committed batches and skips replays, which makes writes idempotent.
    ``table_options`` are passed to ``SnapshotTable``.
    """
    spark = rows.sparkSession

    def process_batch(batch_df: DataFrame, query_id: str, batch_id: int) -> None:
        table = open_output_table(batch_df.sparkSession, folder, merge, **table_options)
        if reads_batch_twice:
            batch_df.persist().count()
        try:
            if not table.write_once(prepare(batch_df), query_id, batch_id):
                # Upstream stateful operators update their state only when the batch is evaluated.
                batch_df.write.format("noop").mode("append").save()
        finally:
            batch_df.unpersist()

    def read_output() -> DataFrame:
        table = open_output_table(spark, folder, merge, **table_options)
        if table.snapshot().number:
            return table.read()
        empty_df = prepare(create_small_dataframe(spark, [], rows.schema))
        return merge(empty_df) if merge else empty_df

    return RunningJob(for_each_batch(rows, folder, process_batch, every), read_output)
