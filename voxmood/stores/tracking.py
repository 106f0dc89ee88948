"""The tracking store: experiments, their runs, and each run's params, metrics and artifacts."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from voxmood.functions.named_values import to_name_value_pairs
from voxmood.functions.times import utc_now
from voxmood.functions.vectors import array_literal
from voxmood.operators.keyed import broadcast_if_small, newest_per_key
from voxmood.operators.runs import get_final_metrics, get_run_params
from voxmood.session import run_concurrently
from voxmood.sources.scratch import materialize
from voxmood.sources.snapshots import Snapshot, SnapshotTable
from voxmood.sources.tables import SCHEMAS, create_small_dataframe

_MAX_FILTER_IDS = 256
_TAG_TYPE = "struct<name: string, value: string>"
_RUNS_SCHEMA = (
    "run_id bigint, experiment string, sweep_id bigint, sweep_kind string, status string, "
    "started_at timestamp_ntz, ended_at timestamp_ntz"
)


class HistoryTable:
    """A table that deduplicates rows on write. With ``keys``, rows are upserted by key.

    The first of ``columns`` identifies the entity that owns a row, such as its run.
    """

    def __init__(
        self, spark: SparkSession, root: str, columns: str, keys: Sequence[str] = ()
    ):
        merge = partial(newest_per_key, keys=keys, order=["revision"]) if keys else None
        self._table = SnapshotTable(spark, root, f"{columns}, revision bigint", merge)
        self._owner = columns.split()[0]

    def read(self) -> DataFrame:
        return self._table.read().drop("revision")

    def of_owners(self, df: DataFrame, snapshot: Snapshot | None = None) -> DataFrame:
        """Return stored rows for the owner IDs in ``df``. Small ID sets use predicate pushdown."""
        owners_df = df.select(self._owner).distinct()
        stored_df = self._table.read(snapshot)
        if len(owner_rows := owners_df.take(_MAX_FILTER_IDS + 1)) <= _MAX_FILTER_IDS:
            return stored_df.where(
                stored_df[self._owner].isin([row[0] for row in owner_rows])
            ).drop("revision")
        return stored_df.join(materialize(owners_df), self._owner, "left_semi").drop(
            "revision"
        )

    def add(self, df: DataFrame) -> None:
        """Add new rows, checking for duplicates once and only against rows of the same owners."""

        def get_new_rows(snapshot: Snapshot) -> DataFrame | None:
            new_df = df.select(
                *self._table.scan(snapshot, []).drop("revision").columns
            ).distinct()
            if snapshot.number:
                new_df = materialize(new_df.subtract(self.of_owners(df, snapshot)))
                if new_df.isEmpty():
                    return None
            return new_df.withColumn(
                "revision", lit(snapshot.number + 1).cast("bigint")
            )

        self._table.update(get_new_rows)


class TrackingStore:
    """Tables of experiments, runs, params and metrics under ``root``.

    Loading is idempotent, so an interrupted load can safely be rerun.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root
        params_schema = "run_id bigint, name string, value string"
        experiments_schema = f"experiment string, tags array<{_TAG_TYPE}>"
        self.experiments = HistoryTable(
            spark, f"{root}/experiments", experiments_schema, keys=["experiment"]
        )
        self.runs = HistoryTable(spark, f"{root}/runs", _RUNS_SCHEMA, keys=["run_id"])
        self.params = HistoryTable(
            spark, f"{root}/params", params_schema, keys=["run_id", "name"]
        )
        self.metrics = HistoryTable(spark, f"{root}/metrics", SCHEMAS["run_metrics"])
        self.quarantine = HistoryTable(
            spark, f"{root}/quarantine", SCHEMAS["run_metrics"]
        )

    def load(
        self,
        runs: DataFrame,
        metrics: DataFrame,
        experiment_tags: Mapping[str, Any] | None = None,
    ) -> None:
        """Load runs with their params and full metric history.

        Missing experiments are created with ``experiment_tags``. Reloading a run upserts its
        status and params. Metrics whose run is in neither ``runs`` nor the store are written to
        ``quarantine``.
        """
        unknown_run_ids = materialize(
            metrics.select("run_id").subtract(runs.select("run_id"))
        )
        unknown_run_ids = materialize(
            unknown_run_ids.join(
                self.runs.of_owners(unknown_run_ids), "run_id", "left_anti"
            )
        )
        unknown_run_ids = broadcast_if_small(unknown_run_ids)
        run_concurrently(
            self._spark,
            lambda: self._add(
                runs,
                metrics.join(unknown_run_ids, "run_id", "left_anti"),
                experiment_tags,
            ),
            lambda: self.quarantine.add(
                metrics.join(unknown_run_ids, "run_id", "left_semi")
            ),
        )

    def _add(
        self,
        runs: DataFrame,
        metrics: DataFrame,
        experiment_tags: Mapping[str, Any] | None,
    ) -> None:
        experiment_names = runs.select("experiment").distinct()
        new_experiments = experiment_names.join(
            self.experiments.read(), "experiment", "left_anti"
        )
        tags = array_literal(to_name_value_pairs(experiment_tags or {}), _TAG_TYPE)
        run_concurrently(
            self._spark,
            lambda: self.experiments.add(new_experiments.withColumn("tags", tags)),
            lambda: self.runs.add(runs),
            lambda: self.params.add(get_run_params(runs)),
            lambda: self.metrics.add(metrics),
        )

    def log_run(
        self,
        experiment: str,
        run_id: int,
        started_at: datetime,
        params: Mapping[str, Any],
        metrics: Mapping[str, float],
        experiment_tags: Mapping[str, Any] | None = None,
    ) -> None:
        """Record one finished run."""
        now = utc_now()
        run = {
            "run_id": run_id,
            "experiment": experiment,
            "status": "FINISHED",
            "started_at": started_at,
            "ended_at": now,
            "params": to_name_value_pairs(params),
        }
        metric_rows = (
            {
                "run_id": run_id,
                "metric": name,
                "step": 0,
                "metric_value": value,
                "logged_at": now,
            }
            for name, value in metrics.items()
        )
        self._add(
            create_small_dataframe(self._spark, [run], SCHEMAS["tracked_runs"]),
            create_small_dataframe(self._spark, metric_rows, SCHEMAS["run_metrics"]),
            experiment_tags,
        )

    def artifact(self, run_id: int, name: str) -> SnapshotTable:
        """Open one of a run's artifact tables, such as its confusion matrix."""
        return SnapshotTable(self._spark, f"{self._root}/artifacts/{run_id}/{name}")

    def records(self) -> DataFrame:
        """Return each run's params (as text) and final metric values, one row per entry."""
        params = self.params.read().select(
            "run_id",
            lit("param").alias("entry_type"),
            "name",
            col("value").alias("text_value"),
        )
        metrics = get_final_metrics(self.metrics.read()).select(
            "run_id",
            lit("metric").alias("entry_type"),
            col("metric").alias("name"),
            col("metric_value").alias("number_value"),
        )
        entries = params.unionByName(metrics, allowMissingColumns=True)
        return entries.join(self.runs.read(), "run_id").select(
            "run_id", "entry_type", "name", "experiment", "text_value", "number_value"
        )
