"""Helpers for running NumPy code over documents and row groups in CPU-cache-sized chunks."""

import ctypes
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from voxmood.functions.randomness import uniform
from voxmood.llm.arrays import run_offsets, slice_by_budget
from voxmood.operators.keyed import newest_per_key
from voxmood.session import ship_package

CHUNK_BYTES = 1 << 19

# Buffer output into batches of this size, because each batch has a fixed overhead in the JVM.
_RESULT_BYTES = 1 << 21
_REUSED_BYTES = 12 << 20

Batches = Iterator[pa.RecordBatch]


def deduplicate_by_id(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return ``key`` and ``columns`` of the highest-sorting row per id, dropping null ids.

    Checking for duplicates first reads only the id column and usually avoids shuffling full rows.
    """
    valid_df = df.select(key, *columns).where(col(key).isNotNull())
    if valid_df.groupBy(key).count().where("count > 1").isEmpty():
        return valid_df
    return newest_per_key(valid_df, [key], columns)


def prepare_documents(docs: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``columns``, one row per id. Invalid UTF-8 becomes U+FFFD."""
    extra_columns = [name for name in columns if name not in ("doc_id", "text")]
    return deduplicate_by_id(docs, "doc_id", "text", *extra_columns).withColumn(
        "text", make_valid_utf8("text")
    )


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows by lowest hash of the unique ``key``, shuffling only the keys."""
    keys = df.select(key)
    sample_hash = uniform("sample", 0, col(key))
    candidates = keys.where(sample_hash < (2 * limit + 100) / max(keys.count(), 1))
    sampled_keys = candidates.orderBy(sample_hash, key).limit(limit)
    return df.join(broadcast(sampled_keys), key, "left_semi")


@contextmanager
def _reusing_memory() -> Iterator[None]:
    """Reuse memory for a task's temporary arrays, then release it from the long-lived worker.

    After a large block is freed, glibc retains smaller blocks instead of requesting zeroed pages
    from the OS each time. Other C libraries lack ``malloc_trim``, which releases them.
    """
    np.empty(_REUSED_BYTES, np.uint8)
    yield
    pa.default_memory_pool().release_unused()
    with suppress(AttributeError, OSError, TypeError):
        ctypes.CDLL(None).malloc_trim(0)


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain sequences of columns in schema order."""
    ship_package(df.sparkSession)
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        pending, pending_bytes = [], 0
        with _reusing_memory():
            for columns in func(batches):
                pending.append(pa.record_batch(list(columns), schema=arrow_schema))
                if (
                    pending_bytes := pending_bytes + pending[-1].nbytes
                ) >= _RESULT_BYTES:
                    yield pa.concat_batches(pending)
                    pending, pending_bytes = [], 0
        if pending:
            yield pa.concat_batches(pending)

    return df.mapInArrow(process_partition, schema)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Batches:
    """Yield chunks of whole rows, each with about ``chunk_bytes`` bytes of ``text``."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for row_slice in slice_by_budget(lengths, chunk_bytes):
            yield batch[row_slice]


def map_texts(
    docs: DataFrame,
    kernel: Callable[[pa.Array], Sequence],
    result_ddl: str,
    keep: Sequence[str] = ("doc_id",),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to the texts, returning the ``keep`` columns and those in ``result_ddl``.

    A result column replaces any ``keep`` column of the same name.
    """
    result_schema = StructType.fromDDL(result_ddl)
    keep = [
        name for name in keep if name.lower() not in map(str.lower, result_schema.names)
    ]

    def apply_kernel(batches: Batches) -> Iterator[list]:
        for chunk in iter_chunks(batches, chunk_bytes):
            yield [*chunk.select(keep).columns, *kernel(chunk["text"])]

    schema = StructType([*(docs.schema[name] for name in keep), *result_schema])
    return map_batches(
        docs.select(*dict.fromkeys([*keep, "text"])), apply_kernel, schema
    )


def partition_by_group(df: DataFrame, key: str, *order: str) -> DataFrame:
    """Partition and sort by an integer ``key``, for ``iter_groups`` or ``align_batches_to_groups``."""
    return df.repartition(key).sortWithinPartitions(key, *order)


def align_batches_to_groups(batches: Batches, key: str) -> Batches:
    """Rebatch the rows so that no group is split across batches."""
    pending = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def iter_groups(batches: Batches, key: str) -> Batches:
    """Yield one batch per group."""
    for batch in align_batches_to_groups(batches, key):
        for start, end in pairwise(run_offsets(batch[key].to_numpy())):
            yield batch[start:end]
