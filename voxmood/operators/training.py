"""Data-parallel training of multiple networks in shared passes over the examples.

Examples are hash-partitioned by filename into a fixed number of shards, and each shard into blocks
of bounded size, which are serialized once and cached. In each pass, every shard runs several epochs
of mini-batch gradient descent from the same broadcast parameters, reading one block at a time. The
results are averaged, weighted by row count (Zinkevich et al., 2010; McMahan et al., 2017).

A fit depends on its data, its settings and the ``Sharding``, but not on the cluster, input
partitioning or concurrent fits. Tuning and validation therefore evaluate the same procedure that
trains the final model, and blocks are recomputed exactly after executor loss. Parameters are
broadcast rather than stored in a DataFrame, so the lineage does not grow between passes.
"""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import count, groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, explode, lit, pmod, sequence, xxhash64

from voxmood.functions.descent import Layout, TrainingState, Update
from voxmood.functions.network import Classifier, NetworkSettings
from voxmood.functions.numbers import integer_divide
from voxmood.functions.shards import (
    Block,
    Fit,
    Score,
    ShardScoring,
    ShardTraining,
    each_epoch,
)
from voxmood.operators.sampling import count_classes
from voxmood.operators.scaling import Scaler, fit_scalers
from voxmood.session import SHUFFLE_CLEANUP_CONF, run_concurrently, ship_package
from voxmood.settings import SMALL_ARROW_BATCH_CONF, default_settings

# Maximum parameter bytes broadcast per pass. A pass collects at most twice this amount.
_BYTES_PER_PASS = 128 << 20
_MERGE_FAN_IN = 16
_REPLICATED_ROWS_PER_CORE = 500_000
_RESULT_SCHEMA = "job bigint, part bigint, result binary"

Jobs = dict[int, tuple[Fit, TrainingState]]


class NoExamples(ValueError):
    """Raised when the training set is empty. ``set_aside`` holds any rows reserved for testing."""

    def __init__(self, set_aside: DataFrame):
        super().__init__("there are no examples to train on")
        self.set_aside = set_aside


@dataclass(frozen=True)
class Sharding:
    """Controls how a job's fits are distributed. These settings affect the model, so runs log them.

    Each fit runs in ``shards`` tasks, whose parameters are averaged every ``local_epochs`` epochs;
    only then can training stop or lower its learning rate. More shards increase parallelism but
    need more epochs to reach the same loss. A task holds about ``block_rows`` rows at a time,
    regardless of shard size.
    """

    shards: int = 4
    local_epochs: int = 10
    block_rows: int = 4096

    def __post_init__(self):
        if min(vars(self).values()) < 1:
            raise ValueError("shards, local epochs and block rows must be positive")


@dataclass(frozen=True)
class TrainingRows:
    """Training examples with the class counts, scalers and sharding config shared by all fits."""

    examples: DataFrame
    class_counts: dict[str, int]
    scalers: dict[str, Scaler]
    sharding: Sharding = Sharding()

    @classmethod
    def of(cls, examples: DataFrame, sharding: Sharding = Sharding()) -> "TrainingRows":
        """Count the classes and fit the scalers. ``examples`` should be cheap to recompute."""
        class_counts, scalers = run_concurrently(
            examples.sparkSession,
            lambda: count_classes(examples),
            lambda: fit_scalers(examples),
        )
        if not class_counts:
            raise NoExamples(examples)
        # The rounding error of a distributed sum varies between runs and training would amplify it.
        rounded_scalers = {
            name: scaler.in_single_precision() for name, scaler in scalers.items()
        }
        return cls(examples, class_counts, rounded_scalers, sharding)

    @property
    def count(self) -> int:
        return sum(self.class_counts.values())

    def averaged_every_epoch(self) -> "TrainingRows":
        """Return a copy with ``local_epochs=1``, so the global model is available every epoch."""
        return replace(self, sharding=replace(self.sharding, local_epochs=1))

    def fingerprint(self) -> int:
        """Return a checksum of the filenames, labels and features, independent of row order."""
        row_hash = xxhash64("filename", "emotion", "features")
        return self.examples.agg(bit_xor(row_hash)).first()[0]


class Trainer:
    """Trains and scores fits on the cached blocks of ``rows``. Use it as a context manager.

    Fits with a held-out fold require a ``fold`` column, and fits on a subset require a ``draw``
    column. If there are too few shards to saturate the cluster, each is replicated and the fits are
    distributed across the replicas (*lanes*). ``fit_count`` is the expected number of concurrent
    fits and only affects where they run.
    """

    def __init__(self, rows: TrainingRows, fit_count: int = 1):
        self._rows = rows
        num_shards = rows.sharding.shards
        self._context = rows.examples.sparkSession.sparkContext
        num_cores = self._context.defaultParallelism
        max_lanes = num_cores * _REPLICATED_ROWS_PER_CORE // rows.count
        self._lanes = _choose_parallelism(num_cores, num_shards, fit_count, max_lanes)

        ship_package(rows.examples.sparkSession)
        lane = explode(sequence(lit(0), lit(self._lanes - 1)))
        replicas = self._pack_blocks().withColumns(
            {"shard": col("block") % num_shards, "lane": lane}
        )
        partition_id = col("lane") * num_shards + col("shard")
        partitioned = replicas.repartitionById(num_shards * self._lanes, partition_id)
        self.blocks = partitioned.sortWithinPartitions(
            "lane", "shard", "block"
        ).persist()

    def __enter__(self) -> "Trainer":
        return self

    def __exit__(self, *_) -> None:
        self.blocks.unpersist()

    def train(
        self,
        fits: Sequence[Fit],
        states: Sequence[TrainingState] | None = None,
        passes: int | None = None,
    ) -> list[TrainingState]:
        """Train the fits from ``states`` or from scratch, until done or for up to ``passes``."""
        states = list(states or [TrainingState()] * len(fits))
        epochs = self._rows.sharding.local_epochs
        worker_factory = partial(ShardTraining, epochs=epochs)
        for _ in count() if passes is None else range(passes):
            jobs = {
                i: (fits[i], state)
                for i, state in enumerate(states)
                if not state.finished
            }
            if not jobs:
                break
            for job_id, updates in self._on_all_shards(jobs, worker_factory, epochs):
                states[job_id] = states[job_id].after(
                    Update.merge(updates), fits[job_id].settings
                )
        return states

    def score(
        self, fits: Sequence[Fit], states: Sequence[TrainingState]
    ) -> list[Score]:
        """Score each fit on its training and held-out rows. A diverged fit has zero accuracy."""
        partial_scores = dict(
            self._on_all_shards(dict(enumerate(zip(fits, states))), ShardScoring, 1)
        )
        return [Score.merge(partial_scores[job_id]) for job_id in range(len(fits))]

    def classifier(self, fit: Fit, state: TrainingState) -> Classifier:
        """Build a classifier from the trained weights, scaler and class labels."""
        if state.diverged:
            raise ArithmeticError(f"training diverged with {fit.settings}")
        scaler = self._rows.scalers[fit.scaler]
        classes = tuple(self._rows.class_counts)
        weights = state.vectors[0].astype(float)
        hidden_weights, output_weights, hidden_bias, output_bias = self._layout(
            fit
        ).parts(weights)
        return Classifier(
            activation=fit.settings.activation,
            classes=classes,
            centre=np.array(scaler.centre),
            spread=np.array(scaler.spread),
            hidden_weights=hidden_weights.T.copy(),
            hidden_bias=hidden_bias.ravel(),
            output_weights=output_weights.T.copy(),
            output_bias=output_bias.ravel(),
        )

    def _pack_blocks(self) -> DataFrame:
        """Serialize examples to one row per block. Block ``n`` belongs to shard ``n % shards``."""
        examples = self._rows.examples
        classes = list(self._rows.class_counts)
        num_features = len(self._rows.scalers["standard"].centre)
        sharding = self._rows.sharding
        optional_columns = [
            name for name in ("fold", "draw") if name in examples.columns
        ]

        def serialize_block(group: pa.Table) -> pa.Table:
            block = Block.from_rows(
                group["block"][0].as_py(), group, classes, num_features
            )
            return pa.table(
                {"block": group["block"][:1], "packed": [pickle.dumps(block)]}
            )

        blocks_per_shard = math.ceil(
            self._rows.count / (sharding.shards * sharding.block_rows)
        )
        block_id = pmod(
            xxhash64("filename"), lit(sharding.shards * blocks_per_shard)
        ).cast("int")
        rows = examples.select(
            block_id.alias("block"),
            "filename",
            "emotion",
            "features",
            *optional_columns,
        )
        return rows.groupBy("block").applyInArrow(
            serialize_block, "block int, packed binary"
        )

    def _layout(self, fit: Fit) -> Layout:
        num_features = len(self._rows.scalers[fit.scaler].centre)
        num_classes = len(self._rows.class_counts)
        return Layout(num_features, fit.settings.hidden_units, num_classes)

    def _on_all_shards(
        self, jobs: Jobs, worker_factory: Callable, epochs: int
    ) -> Iterator[tuple[int, list]]:
        """Yield each job's results, batching jobs according to the broadcast size limit."""
        job_bytes = {
            job_id: 3 * 4 * self._layout(fit).size for job_id, (fit, _) in jobs.items()
        }
        batch, batch_bytes = {}, 0
        for job_id in sorted(jobs, key=job_bytes.get, reverse=True):
            if batch and batch_bytes + job_bytes[job_id] > _BYTES_PER_PASS:
                yield from self._one_pass(batch, batch_bytes, worker_factory, epochs)
                batch, batch_bytes = {}, 0
            batch[job_id], batch_bytes = jobs[job_id], batch_bytes + job_bytes[job_id]
        if batch:
            yield from self._one_pass(batch, batch_bytes, worker_factory, epochs)

    def _one_pass(
        self, jobs: Jobs, param_bytes: int, worker_factory: Callable, epochs: int
    ) -> Iterator[tuple[int, list]]:
        """Run a worker per job and shard, then tree-reduce to a few partial results per job."""
        job_specs = [
            (job_id, fit, state, self._layout(fit))
            for job_id, (fit, state) in jobs.items()
        ]
        costs = [layout.size * max(state.rows, 1) for *_, state, layout in job_specs]
        jobs_by_lane = [
            [job_specs[i] for i in indices]
            for indices in _balance_by_cost(costs, self._lanes)
        ]
        broadcast_jobs = self._context.broadcast(jobs_by_lane)
        scalers = self._rows.scalers
        num_shards = self._rows.sharding.shards

        def run_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (
                batch[i : i + 1].to_pylist()[0]
                for batch in batches
                for i in range(len(batch))
            )
            for (lane, shard), shard_rows in groupby(rows, itemgetter("lane", "shard")):
                workers = [
                    (job_id, fit.scaler, worker_factory(fit, state, layout))
                    for job_id, fit, state, layout in broadcast_jobs.value[lane]
                ]
                for epoch, block in each_epoch(
                    (row["packed"] for row in shard_rows), epochs
                ):
                    scaled_blocks = {
                        name: block.scaled(scalers[name].centre, scalers[name].spread)
                        for name in {name for _, name, _ in workers}
                    }
                    for _, name, worker in workers:
                        worker.read(scaled_blocks[name], epoch)
                for job_id, _, worker in workers:
                    yield _serialize_result(job_id, shard, worker.result())

        active_blocks = self.blocks.where(col("lane") < len(jobs))
        results = active_blocks.mapInArrow(run_shard, _RESULT_SCHEMA)
        parts = num_shards
        while parts > _MERGE_FAN_IN or (
            parts > 1 and parts * param_bytes > 2 * _BYTES_PER_PASS
        ):
            parent = integer_divide(col("part"), _MERGE_FAN_IN).alias("parent")
            results = results.groupBy("job", parent).applyInArrow(
                _merge_results, _RESULT_SCHEMA
            )
            parts = math.ceil(parts / _MERGE_FAN_IN)
        try:
            # Small Arrow batches let a task process its first blocks while later ones transfer.
            with default_settings(
                results.sparkSession, SHUFFLE_CLEANUP_CONF | SMALL_ARROW_BATCH_CONF
            ):
                job_ids, parts, serialized = (
                    results.select("job", "part", "result").toArrow().columns
                )
        finally:
            broadcast_jobs.destroy()
        job_ids = job_ids.to_pylist()
        for job_id, row_indices in groupby(
            np.lexsort((parts, job_ids)), job_ids.__getitem__
        ):
            yield job_id, [pickle.loads(serialized[i].as_buffer()) for i in row_indices]


def _choose_parallelism(
    num_cores: int, num_shards: int, fit_count: int, max_lanes: int
) -> int:
    """Return the fewest lanes that minimize pass time. A partial task wave leaves cores idle."""

    def estimate_runtime(num_lanes: int) -> int:
        return math.ceil(num_lanes * num_shards / num_cores) * math.ceil(
            fit_count / num_lanes
        )

    full_wave_lanes = num_cores // math.gcd(num_cores, num_shards)
    return min(
        range(1, min(full_wave_lanes, fit_count, max_lanes) + 1),
        key=estimate_runtime,
        default=1,
    )


def _balance_by_cost(costs: Sequence[int], num_lanes: int) -> list[list[int]]:
    """Assign each index of ``costs`` to the least-loaded lane, in descending order of cost."""
    assignments = [[] for _ in range(num_lanes)]
    loads = [0] * num_lanes
    for index in sorted(range(len(costs)), key=costs.__getitem__, reverse=True):
        lane = loads.index(min(loads))
        assignments[lane].append(index)
        loads[lane] += costs[index]
    return assignments


def _serialize_result(job_id: int, part_id: int, result: Any) -> pa.RecordBatch:
    return pa.record_batch(
        {"job": [job_id], "part": [part_id], "result": [pickle.dumps(result)]}
    )


def _merge_results(key: tuple, group: pa.Table) -> pa.Table:
    results = [
        pickle.loads(result) for result in group.sort_by("part")["result"].to_pylist()
    ]
    merged = _serialize_result(
        key[0].as_py(), key[1].as_py(), results[0].merge(results)
    )
    return pa.Table.from_batches([merged])


def fit_networks(rows: TrainingRows, fits: Sequence[Fit]) -> list[Classifier]:
    """Train all fits in parallel and return their classifiers."""
    with Trainer(rows, len(fits)) as trainer:
        return [trainer.classifier(*pair) for pair in zip(fits, trainer.train(fits))]


def fit_mlp(
    rows: TrainingRows, settings: NetworkSettings, scaler: str = "standard"
) -> Classifier:
    """Train a single network on the full training set."""
    return fit_networks(rows, [Fit(settings, scaler)])[0]
