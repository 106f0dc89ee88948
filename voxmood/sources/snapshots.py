"""Parquet tables with atomic commits, for jobs that append to or upsert into their output.

Spark writes rows to a new folder, a *segment*, and the commit adds a small versioned snapshot
file that lists the table's segments. Readers use the latest snapshot, so they never see a partial
write, and an interrupted job leaves the previous version intact. Files are never overwritten or
deleted. Concurrency is optimistic: if two writers start from the same snapshot, the second commit
fails.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from voxmood.sources import files
from voxmood.sources.tables import save_table, create_small_dataframe

DEFAULT_NUM_BUCKETS = 8

_COMPACTION_THRESHOLD = 8
_MAX_ATTEMPTS = 8


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. This write was not committed, so it is safe to retry."""


@dataclass(frozen=True)
class Snapshot:
    """A table version: its segments, and the stream and micro-batch IDs last committed."""

    number: int = 0
    schema: dict | None = None
    segments: list[dict] = field(default_factory=list)
    stream: str | None = None
    batch: int = -1
    buckets: int = DEFAULT_NUM_BUCKETS


class SnapshotTable:
    """A versioned table stored under ``root``. Pass ``schema`` to read it before the first write.

    ``merge`` makes it a keyed, merge-on-read table. The function must reduce its input to one row
    per key, such as the latest record or a sum, and must accept its own output. A write only adds
    its own rows, and ``read`` completes the merge. With ``bucket_by``, rows are hash-partitioned
    and sorted by that column, so a lookup scans only the buckets for its keys. The number of
    ``buckets`` is fixed by the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str | None = None,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        bucket_by: str | None = None,
        buckets: int = DEFAULT_NUM_BUCKETS,
        merge_after: int = _COMPACTION_THRESHOLD,
    ):
        self.spark, self.root = spark, root
        self._schema = schema
        self._merge = merge
        self._merge_after = merge_after
        self._bucket_by = bucket_by
        self._unwritten = Snapshot(buckets=buckets)
        self._snapshots = files.FileSequence(spark, f"{root}/_snapshots", "json")

    def snapshot(self) -> Snapshot:
        version = self._snapshots.last_number()
        return (
            Snapshot(**json.loads(self._snapshots.read(version)))
            if version
            else self._unwritten
        )

    def _bucket(self, snapshot: Snapshot) -> Column:
        return pmod(F.hash(self._bucket_by), lit(snapshot.buckets))

    def scan(
        self,
        snapshot: Snapshot,
        segments: Sequence[dict] | None = None,
        buckets: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read a snapshot without merging, optionally limited to ``segments`` and ``buckets``."""
        schema = (
            StructType.fromJson(snapshot.schema) if snapshot.schema else self._schema
        )
        if schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.root}")
        segments = snapshot.segments if segments is None else segments
        if not segments:
            return create_small_dataframe(self.spark, [], schema)
        paths = (f"{self.root}/{segment['folder']}" for segment in segments)
        if not self._bucket_by:
            return self.spark.read.schema(schema).parquet(*paths)
        rows = reduce(
            DataFrame.union, map(self.spark.read.schema(schema).parquet, paths)
        )
        return (
            rows if buckets is None else rows.where(rows.bucket.isin(buckets))
        ).drop("bucket")

    def read(
        self, snapshot: Snapshot | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally filtering to the given ``keys`` before merging."""
        snapshot = snapshot or self.snapshot()
        buckets = None
        if keys is not None and self._bucket_by:
            buckets = [
                row[0]
                for row in keys.select(self._bucket(snapshot)).distinct().collect()
            ]
        rows = self.scan(snapshot, buckets=buckets)
        if keys is not None:
            rows = rows.join(keys, keys.columns, "left_semi")
        return self._merge(rows) if self._merge and len(snapshot.segments) > 1 else rows

    def write(self, rows: DataFrame, snapshot: Snapshot | None = None) -> None:
        """Append or merge ``rows``. Pass the ``snapshot`` from which they were derived, if any.

        Compaction starts at the first segment that is no larger than all later segments combined.
        It and the later segments are rewritten with the new rows once there are at least
        ``merge_after`` of them. Small writes therefore leave large segments untouched, and the
        segment count stays logarithmic in the table size.
        """
        snapshot = snapshot or self.snapshot()
        segments = snapshot.segments
        sizes = [segment["bytes"] for segment in snapshot.segments]
        candidate_indices = [
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        ]
        if candidate_indices and len(sizes) - candidate_indices[0] >= self._merge_after:
            rows = self.scan(snapshot, segments[candidate_indices[0] :]).unionByName(
                rows
            )
            segments = segments[: candidate_indices[0]]
        if self._merge:
            rows = self._merge(rows)
        self.commit(
            snapshot, rows.schema, [*segments, *self._new_segments(rows, snapshot)]
        )

    def _new_segments(self, rows: DataFrame, snapshot: Snapshot) -> list[dict]:
        """Write ``rows`` as a segment and return it in a list. Omit an empty bucketed segment."""
        if not self._bucket_by:
            return [self.write_segment(rows)]
        bucketed_df = rows.withColumn("bucket", self._bucket(snapshot)).hint(
            "rebalance", "bucket"
        )
        sorted_df = bucketed_df.sortWithinPartitions("bucket", self._bucket_by)
        segment = self.write_segment(sorted_df, partition_by=["bucket"])
        names = files.list_names(self.spark, f"{self.root}/{segment['folder']}")
        return [segment] if any(name.startswith("bucket=") for name in names) else []

    def update(self, compute_changes: Callable[[Snapshot], DataFrame | None]) -> None:
        """Write any changes computed from the latest snapshot, retrying on write conflicts."""
        for attempts_left in reversed(range(_MAX_ATTEMPTS)):
            snapshot = self.snapshot()
            try:
                if (rows := compute_changes(snapshot)) is not None:
                    self.write(rows, snapshot)
                return
            except ConcurrentWriteError:
                if not attempts_left:
                    raise

    def write_once(self, rows: DataFrame, stream_id: str, batch_id: int) -> bool:
        """Write a micro-batch idempotently. Return True if written, False if already committed."""
        snapshot = self.snapshot()
        if snapshot.stream not in (None, stream_id):
            raise ValueError(
                f"{self.root} was filled by a stream with another checkpoint"
            )
        is_new = batch_id > snapshot.batch
        if is_new:
            self.write(rows, replace(snapshot, stream=stream_id, batch=batch_id))
        return is_new

    def replace(self, rows: DataFrame, snapshot: Snapshot | None = None) -> None:
        """Replace the table's contents with ``rows``."""
        snapshot = snapshot or self.snapshot()
        self.commit(snapshot, rows.schema, self._new_segments(rows, snapshot))

    def compact(self) -> None:
        """Rewrite the table as one merged segment so that reads avoid a shuffle."""
        snapshot = self.snapshot()
        if len(snapshot.segments) > 1:
            self.replace(self.read(snapshot), snapshot)

    def unused_folders(self) -> list[str]:
        """List segment folders not in the latest snapshot. A retention job may delete old ones."""
        referenced = {segment["folder"] for segment in self.snapshot().segments}
        unreferenced = set(files.list_names(self.spark, self.root)) - referenced
        return [
            f"{self.root}/{name}"
            for name in sorted(unreferenced)
            if name.startswith("segment-")
        ]

    def write_segment(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> dict:
        """Stage ``rows`` in a new segment, which is invisible to readers until committed."""
        folder = f"segment-{uuid.uuid4().hex}"
        save_table(rows, f"{self.root}/{folder}", partition_by)
        return {
            "folder": folder,
            "bytes": files.size_in_bytes(self.spark, f"{self.root}/{folder}"),
        }

    def commit(
        self, parent: Snapshot, schema: StructType, segments: list[dict]
    ) -> None:
        """Commit ``segments`` as a new snapshot. Fail if ``parent`` is no longer the latest."""
        version = parent.number + 1
        new_snapshot = replace(
            parent, number=version, schema=schema.jsonValue(), segments=segments
        )
        try:
            self._snapshots.create(version, json.dumps(asdict(new_snapshot)).encode())
        except FileExistsError:
            raise ConcurrentWriteError(self.root) from None
