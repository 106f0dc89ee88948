"""Offline store for a feature set's history, materialised by time window."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date, trunc

from voxmood.functions.times import ALL_TIME, TimeWindow, timestamp_literal
from voxmood.sources.files import FileSequence
from voxmood.sources.snapshots import SnapshotTable
from voxmood.sources.tables import create_small_dataframe


class OfflineStore:
    """Stores features partitioned by ``feature_date``, the timestamp truncated to ``period``.

    Each run atomically overwrites its time window and leaves data outside it unchanged. Rerunning
    a completed or interrupted run is therefore idempotent, and a backfill also removes rows that
    are no longer in the source. Runs are numbered from 1. A run with exactly the same window as
    an earlier one counts as a rerun and reuses its number.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        timestamp_column: str = "feature_ts",
        period: Literal["day", "month", "year"] = "day",
    ):
        self._table = SnapshotTable(spark, root)
        self._log = FileSequence(spark, f"{root}/_runs", "json")
        self._time = col(timestamp_column)
        self._period = period
        self._timestamp_column = timestamp_column

    @property
    def quarantine(self) -> "OfflineStore":
        """Store for source rows that produced no features, written using the same windows."""
        root = f"{self._table.root}/quarantine"
        return OfflineStore(self._table.spark, root, self._timestamp_column, "year")

    def _statuses(self) -> dict[str, str]:
        """Return run statuses keyed by window and ordered by run number."""
        last_log_number = self._log.last_number()
        return json.loads(self._log.read(last_log_number)) if last_log_number else {}

    def _record(self, window: TimeWindow, status: str) -> int:
        """Log the status of the run for ``window`` and return its run number."""
        next_log_number = self._log.last_number() + 1
        statuses = self._statuses() | {window.to_text(): status}
        self._log.create(next_log_number, json.dumps(statuses).encode())
        return list(statuses).index(window.to_text()) + 1

    @contextmanager
    def running(self, window: TimeWindow) -> Iterator[int]:
        """Track the status of a run over ``window``, yielding its run number."""
        run_number = self._record(window, "RUNNING")
        try:
            yield run_number
        except Exception:
            self._record(window, "FAILED")
            raise
        self._record(window, "FINISHED")

    def runs(self) -> DataFrame:
        """Return each run's number, window and status. Killed runs remain ``RUNNING``."""
        runs = (
            vars(TimeWindow.from_text(window_text))
            | {"run": run_number, "status": status}
            for run_number, (window_text, status) in enumerate(
                self._statuses().items(), 1
            )
        )
        schema = "run int, start timestamp_ntz, end timestamp_ntz, status string"
        return create_small_dataframe(self._table.spark, runs, schema)

    def _date_of(self, timestamp: Column) -> Column:
        return (
            to_date(timestamp)
            if self._period == "day"
            else trunc(to_date(timestamp), self._period)
        )

    def _within(self, window: TimeWindow) -> Column:
        """Build a timestamp filter for ``window``, with date bounds for partition pruning."""
        condition = window.holds(self._time)
        if window.start:
            condition &= col("feature_date") >= self._date_of(
                timestamp_literal(window.start)
            )
        if window.end:
            condition &= col("feature_date") <= self._date_of(
                timestamp_literal(window.end)
            )
        return condition

    def replace_window(self, df: DataFrame, window: TimeWindow) -> None:
        """Overwrite ``window`` with the rows of ``df`` that fall within it."""
        with self.running(window) as run_number:
            self.write_run(df, window, run_number)

    def write_run(self, df: DataFrame, window: TimeWindow, run_number: int) -> None:
        """Overwrite ``window`` as part of a run already started with ``running``."""
        filtered_df = df.where(self._time.isNotNull() & window.holds(self._time))
        dated_df = filtered_df.withColumn("feature_date", self._date_of(self._time))
        # Rebalance to write few files per date while still splitting oversized partitions.
        rebalanced_df = dated_df.hint("rebalance", "feature_date")
        new_segment = self._table.write_segment(
            rebalanced_df, partition_by=["feature_date"]
        )

        snapshot = self._table.snapshot()
        retained_segments = []
        for segment in snapshot.segments:
            segment_windows = map(TimeWindow.from_text, segment["windows"])
            if remaining := [
                part.to_text()
                for existing in segment_windows
                for part in existing.without(window)
            ]:
                retained_segments.append(segment | {"windows": remaining})
        run_metadata = {"windows": [window.to_text()], "written_by": run_number}
        self._table.commit(
            snapshot, dated_df.schema, [*retained_segments, new_segment | run_metadata]
        )

    def read(self, window: TimeWindow = ALL_TIME) -> DataFrame:
        """Read the rows in ``window``, adding each row's run number as ``written_by``."""
        snapshot = self._table.snapshot()
        if not snapshot.segments:
            raise FileNotFoundError(
                f"nothing has been materialised in {self._table.root}"
            )
        segment_dfs = [self._table.scan(snapshot, []).withColumn("written_by", lit(0))]
        for segment in snapshot.segments:
            overlapping_windows = filter(
                window.overlaps, map(TimeWindow.from_text, segment["windows"])
            )
            if conditions := list(map(self._within, overlapping_windows)):
                df = self._table.scan(snapshot, [segment]).where(
                    reduce(or_, conditions)
                )
                segment_dfs.append(
                    df.withColumn("written_by", lit(segment["written_by"]))
                )
        return reduce(DataFrame.unionByName, segment_dfs).where(self._within(window))

    def coverage(self) -> DataFrame:
        """Return the materialised time ranges and the run that last wrote each one."""
        time_ranges = (
            vars(TimeWindow.from_text(window_text))
            | {"written_by": segment["written_by"]}
            for segment in self._table.snapshot().segments
            for window_text in segment["windows"]
        )
        schema = "start timestamp_ntz, end timestamp_ntz, written_by int"
        return create_small_dataframe(self._table.spark, time_ranges, schema)
