"""Read a flat folder of recordings into a DataFrame, or write a DataFrame of them to a folder.

Spark's ``binaryFile`` source skips empty files and names that start with a dot or an underscore,
which corpus validation needs to report. It also keeps the full listing in driver memory. Here no
process holds the full listing: a mounted folder is scanned by several tasks that each keep one
shard, and other file systems are listed with pagination. Listing a flat folder is still
sequential at the file system level, so for a very large corpus, skip it by passing a *manifest*:
a table with a ``filepath`` column, such as a bucket inventory.

A folder must be a URI that Arrow can open or a path mounted on every executor. For many small
files, register the corpus once and have downstream jobs read the Parquet version.
"""

import os
import zlib
from collections.abc import Iterator
from datetime import UTC
from functools import partial
from itertools import batched, chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxmood.session import ship_package
from voxmood.sources import files
from voxmood.sources.scratch import materialize, new_scratch_path
from voxmood.sources.tables import SCHEMAS, save_table, create_small_dataframe

_FILES_PER_TASK = 10_000
_FILES_PER_PAGE = 100_000
_LISTING_TASKS = 8
_BYTES_PER_BATCH = 32 << 20
_LISTING_SCHEMA = "filepath string, size_bytes bigint, modified_at timestamp_ntz"
_ARROW_LISTING_SCHEMA = pa.schema(
    {
        "filepath": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us"),
    }
)


def _get_file_metadata(entry: fs.FileInfo) -> dict:
    if not entry.is_file:
        raise FileNotFoundError(entry.path)
    modified_at = entry.mtime_ns // 1000
    return {
        "filepath": entry.base_name,
        "size_bytes": entry.size,
        "modified_at": modified_at,
    }


def _list_mounted(spark: SparkSession, root: str) -> DataFrame:
    def get_shard_id(name: str) -> int:
        return zlib.crc32(os.fsencode(name)) % _LISTING_TASKS

    def list_shard_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_ids = {
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        }
        with os.scandir(root) as entries:
            shard_files = (
                entry
                for entry in entries
                if get_shard_id(entry.name) in shard_ids and entry.is_file()
            )
            for rows in batched(
                ({"filepath": entry.name} for entry in shard_files), _FILES_PER_TASK
            ):
                yield pa.RecordBatch.from_pylist(list(rows), _ARROW_LISTING_SCHEMA)

    shards_df = spark.range(_LISTING_TASKS, numPartitions=_LISTING_TASKS)
    return materialize(shards_df.mapInArrow(list_shard_files, _LISTING_SCHEMA))


def _list_files_paginated(spark: SparkSession, folder: str) -> DataFrame:
    pages = batched(files.iter_files(spark, folder), _FILES_PER_PAGE)
    listing_path = new_scratch_path(spark, "listing")
    # Write an empty first page so that the listing is readable even if the folder is empty.
    for page_number, page in enumerate(chain([()], pages)):
        rows = [dict(zip(_ARROW_LISTING_SCHEMA.names, entry)) for entry in page]
        save_table(
            create_small_dataframe(spark, rows, _LISTING_SCHEMA).coalesce(1),
            f"{listing_path}/{page_number}",
        )
    return spark.read.schema(_LISTING_SCHEMA).parquet(f"{listing_path}/*")


def _materialize_listing(
    spark: SparkSession, folder: str, manifest: DataFrame | None
) -> DataFrame:
    """Materialize the file listing so that retries see the same files.

    Size and modification time are populated only when available without extra I/O.
    """
    if not files.exists(spark, folder):
        raise FileNotFoundError(folder)
    ship_package(spark)
    if manifest is not None:
        paths_df = manifest.select("filepath").dropna().distinct()
        empty_df = create_small_dataframe(spark, [], _LISTING_SCHEMA)
        return materialize(empty_df.unionByName(paths_df, allowMissingColumns=True))
    if (uri := files.as_uri(spark, folder)).startswith("file:"):
        return _list_mounted(spark, fs.FileSystem.from_uri(uri)[1])
    return _list_files_paginated(spark, folder)


def _repartition_by_file_count(listing_df: DataFrame) -> DataFrame:
    """Repartition by file count, since the listing's byte size does not reflect the read cost."""
    parallelism = listing_df.sparkSession.sparkContext.defaultParallelism
    return listing_df.repartition(
        max(parallelism, listing_df.count() // _FILES_PER_TASK), "filepath"
    )


def _fill_file_metadata(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch["size_bytes"].null_count:
            filesystem, root = fs.FileSystem.from_uri(uri)
            file_infos = filesystem.get_file_info(
                [f"{root}/{name}" for name in batch["filepath"]]
            )
            batch = pa.RecordBatch.from_pylist(
                list(map(_get_file_metadata, file_infos)), _ARROW_LISTING_SCHEMA
            )
        yield batch


def list_audio(
    spark: SparkSession, folder: str, manifest: DataFrame | None = None
) -> DataFrame:
    """List each file's ``filepath``, ``size_bytes`` and ``modified_at`` (UTC), non-recursively."""
    listing_df = _repartition_by_file_count(
        _materialize_listing(spark, folder, manifest)
    )
    return listing_df.mapInArrow(
        partial(_fill_file_metadata, files.as_uri(spark, folder)), _LISTING_SCHEMA
    )


def scan_audio(
    spark: SparkSession, folder: str, manifest: DataFrame | None = None
) -> DataFrame:
    """Read each file's ``filepath``, ``modified_at`` and ``content``, non-recursively."""
    return read_listed_files(_materialize_listing(spark, folder, manifest), folder)


def read_listed_files(listing_df: DataFrame, folder: str) -> DataFrame:
    """Read the files in a listing, which may be pre-filtered by name, size or modification time."""
    uri = files.as_uri(listing_df.sparkSession, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for batch in _fill_file_metadata(uri, batches):
            contents, buffered_bytes = [], 0
            for end, name in enumerate(batch["filepath"].to_pylist(), 1):
                with filesystem.open_input_file(f"{root}/{name}") as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                    batch_slice = batch[end - len(contents) : end].drop_columns(
                        "size_bytes"
                    )
                    yield batch_slice.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    return _repartition_by_file_count(
        listing_df.select(*_ARROW_LISTING_SCHEMA.names)
    ).mapInArrow(read_partition, SCHEMAS["audio_files"])


def write_audio_folder(recordings_df: DataFrame, folder: str) -> int:
    """Write each recording as a file in a new folder and return the number of files written."""
    spark = recordings_df.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    uri = files.as_uri(spark, folder)
    filesystem, root = fs.FileSystem.from_uri(uri)
    filesystem.create_dir(root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, modified_at, content in zip(*batch.to_pydict().values()):
                if "/" in name or name in ("", ".", ".."):
                    raise ValueError(
                        f"{name!r} is not the name of a file in a flat folder"
                    )
                with filesystem.open_output_stream(
                    f"{root}/{name}", compression=None
                ) as file:
                    file.write(content)
                if isinstance(filesystem, fs.LocalFileSystem):
                    epoch_seconds = int(
                        modified_at.replace(microsecond=0, tzinfo=UTC).timestamp()
                    )
                    mtime_ns = epoch_seconds * 10**9 + modified_at.microsecond * 1000
                    os.utime(f"{root}/{name}", ns=(mtime_ns, mtime_ns))
            yield pa.record_batch({"files": [len(batch)]})

    files_df = recordings_df.select("filepath", "modified_at", "content")
    return (
        files_df.mapInArrow(write_partition, "files bigint")
        .agg(F.sum("files"))
        .first()[0]
        or 0
    )
