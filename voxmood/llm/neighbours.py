"""Approximate nearest neighbours by inner product, with multiprobe p-stable hashing.

The buckets of each table are hashed into *cells*. A vector is shuffled to one cell per table, and a
query to each cell in which it probes a bucket; oversized cells are split into tiles. Each task
scores the probed buckets using the original vectors, and each query's top-k results are merged
across tables. Neither the vectors nor the queries are broadcast.

The slot width and the number of probes are tuned on a sample of queries, whose exact neighbours
among all rows are found by brute force. Clustered vectors therefore need few probes, while
uniformly distributed vectors get as many as the target recall requires.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    exists,
    flatten,
    forall,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    spark_partition_id,
    sqrt,
)
from pyspark.sql.types import StructType

from voxmood.llm import arrays
from voxmood.llm.hash_tables import HashTables, augment_queries, augment_vectors
from voxmood.llm.shuffles import store, replicate_to_tiles
from voxmood.llm.tasks import (
    Batches,
    bounded_sample,
    partition_by_group,
    iter_groups,
    map_batches,
    deduplicate_by_id,
)

_BUCKET_ROWS = 16
_MAX_PROBES = 4096
_KEYS_PER_BATCH = 1 << 19
_QUERIES_PER_BATCH = 1024
_MERGE_SALT_BUCKETS = 64
_CANDIDATES_SCHEMA = (
    "query_id bigint, found array<struct<cost: double, vec_id: bigint>>"
)

ArrowRows = pa.RecordBatch | pa.Table


@dataclass(frozen=True)
class SearchSettings:
    """Settings for finding ``count`` neighbours per query using ``tables`` hash tables.

    Probes are added until ``recall`` is reached on ``sample_queries`` queries. A task holds about
    ``tile_rows`` vectors and as many queries.
    """

    count: int = 20
    tables: int = 4
    recall: float = 0.96
    sample_queries: int = 256
    tile_rows: int = 8192
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each neighbour found.

    Both inputs have an integer ``vec_id`` and an ``embedding``; other columns are ignored. The
    score is the inner product in double precision, ties go to the smaller id, and self-matches are
    excluded. Rows with a null id are dropped, as are vectors that are null, zero or contain a null
    or non-finite value. Duplicate ids keep the greatest embedding, and short vectors are
    zero-padded. Each query returns ``count`` rows whenever that many other vectors exist.
    """
    vectors, queries = _filter_valid_embeddings(vectors), _filter_valid_embeddings(
        queries
    )
    squared_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    n_rows, max_norm = vectors.agg(F.count("*"), sqrt(F.max(squared_norm))).first()
    dimensions = vectors.union(queries).agg(F.max(size("embedding"))).first()[0]
    sample = (
        bounded_sample(queries, "vec_id", settings.sample_queries)
        .toArrow()
        .sort_by("vec_id")
    )
    ground_truth = _rank_neighbours(
        _brute_force(vectors, sample, dimensions, settings.count)
    )
    pairs = vectors.join(broadcast(ground_truth), "vec_id").toArrow()
    if not pairs.num_rows:
        return ground_truth.limit(0)
    tables, n_probes = _fit_tables(
        sample, pairs, n_rows, dimensions, max_norm, settings
    )

    route = partial(
        _replicate_to_cells,
        dimensions=dimensions,
        cells=2 * n_rows // settings.tile_rows + 1,
    )
    vector_cells = route(vectors, tables.buckets, settings.tables)
    query_cells = route(
        queries, partial(tables.probes, count=n_probes), settings.tables * n_probes
    )
    candidates = store(_search_cells(vector_cells, query_cells, dimensions, settings))

    complete = candidates.where(size("found") >= settings.count)
    incomplete = store(
        queries.join(complete, col("vec_id") == col("query_id"), "left_anti")
    )
    if incomplete.isEmpty():
        return _rank_neighbours(candidates)
    # Queries with too few results fall back to an exhaustive search with all rows in one bucket.
    fallback_cells = (route(df, _single_bucket, 1) for df in (vectors, incomplete))
    return _rank_neighbours(
        complete.union(_search_cells(*fallback_cells, dimensions, settings))
    )


def _filter_valid_embeddings(rows: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    deduped = deduplicate_by_id(rows, "vec_id", "embedding")
    valid = deduped.where(is_finite & exists("embedding", lambda x: x != 0))
    return valid.withColumn("vec_id", col("vec_id").cast("bigint"))


def _embedding_matrix(rows: ArrowRows, dimensions: int) -> np.ndarray:
    embeddings = pa.chunked_array([rows["embedding"]]).combine_chunks()
    matrix = np.zeros((len(embeddings), dimensions))
    matrix[np.arange(dimensions) < embeddings.value_lengths().to_numpy()[:, None]] = (
        embeddings.flatten()
    )
    return matrix


def _single_bucket(vectors: np.ndarray) -> np.ndarray:
    return np.zeros((len(vectors), 1, 1), np.uint64)


def _fit_tables(
    sample: pa.Table,
    pairs: pa.Table,
    rows: int,
    dimensions: int,
    max_norm: float,
    settings: SearchSettings,
) -> tuple[HashTables, int]:
    """Return hash tables and the number of probes per table needed to reach the target recall."""
    queries = _embedding_matrix(sample, dimensions)
    neighbours = _embedding_matrix(pairs, dimensions)
    query_idx = np.searchsorted(
        sample["vec_id"].to_numpy(), pairs["query_id"].to_numpy()
    )
    diffs = augment_queries(queries)[query_idx] - augment_vectors(neighbours, max_norm)
    width = 2 * max(np.quantile(np.linalg.norm(diffs, axis=1), 0.9), 0.05)
    shape = settings.tables, max(1, round(math.log2(rows / _BUCKET_ROWS)))
    while True:
        tables = HashTables.draw(dimensions, max_norm, shape, width, settings.seed)
        buckets = tables.buckets(neighbours)
        probes_needed = np.empty(len(query_idx))
        for query in np.unique(query_idx):
            hits = (
                tables.probes(queries[[query]], _MAX_PROBES)
                == buckets[query_idx == query]
            )
            hits = hits.any(axis=1)
            probes_needed[query_idx == query] = np.where(
                hits.any(axis=1), hits.argmax(axis=1) + 1, math.inf
            )
        if (
            n_probes := np.quantile(probes_needed, settings.recall, method="higher")
        ) < math.inf:
            return tables, int(n_probes)
        width *= 1.25


def _replicate_to_cells(
    rows: DataFrame, keys_of: Callable, keys_per_row: int, dimensions: int, cells: int
) -> DataFrame:
    """Replicate each row to every ``cell`` that contains any of its ``buckets``."""

    def route_batches(batches: Batches) -> Iterator[list]:
        step = max(1, _KEYS_PER_BATCH // keys_per_row)
        for chunk in (
            batch[i : i + step] for batch in batches for i in range(0, len(batch), step)
        ):
            keys = np.sort(keys_of(_embedding_matrix(chunk, dimensions)))
            table_idx = np.arange(keys.shape[1])[:, None]
            cell_ids = (
                table_idx * cells + ((keys >> 32) * cells >> 32).view(np.int64)
            ).ravel()
            row_idx = np.repeat(np.arange(len(chunk)), keys[0].size)
            offsets = arrays.run_offsets(row_idx, cell_ids)
            buckets = arrays.to_list_array(keys.ravel().view(np.int64), offsets)
            yield [
                *chunk.take(row_idx[offsets[:-1]]).columns,
                cell_ids[offsets[:-1]],
                buckets,
            ]

    cell_fields = StructType.fromDDL("cell bigint, buckets array<bigint>")
    return map_batches(rows, route_batches, StructType([*rows.schema, *cell_fields]))


def _search_cells(
    vector_cells: DataFrame,
    query_cells: DataFrame,
    dimensions: int,
    settings: SearchSettings,
) -> DataFrame:
    combined = vector_cells.withColumn("asks", lit(False)).union(
        query_cells.withColumn("asks", lit(True))
    )
    tiles = replicate_to_tiles(
        store(combined), "cell", "asks", "vec_id", lit(1 / settings.tile_rows)
    )

    def search_tiles(batches: Batches) -> Iterator[tuple]:
        for tile in iter_groups(batches, "tile"):
            n_vectors = tile["asks"].false_count
            keys = tile["buckets"][:n_vectors].flatten().to_numpy()
            index = _BucketIndex(tile[:n_vectors], keys, dimensions, settings.count)
            for start in range(n_vectors, len(tile), _QUERIES_PER_BATCH):
                query_batch = tile[start : start + _QUERIES_PER_BATCH]
                query_idx = np.repeat(
                    np.arange(len(query_batch)), query_batch["buckets"].value_lengths()
                )
                yield index.best(
                    query_batch, query_idx, query_batch["buckets"].flatten().to_numpy()
                )

    candidates = map_batches(
        partition_by_group(tiles, "tile", "asks"), search_tiles, _CANDIDATES_SCHEMA
    )
    return _merge_top_k(candidates, settings.count, "query_id")


def _brute_force(
    vectors: DataFrame, queries: pa.Table, dimensions: int, count: int
) -> DataFrame:
    """Find the exact nearest neighbours for a small set of queries."""

    def scan(batches: Batches) -> Iterator[tuple]:
        query_idx = np.arange(len(queries))
        for batch in batches:
            index = _BucketIndex(
                batch, np.zeros(len(batch), np.int64), dimensions, count
            )
            yield index.best(queries, query_idx, np.zeros_like(query_idx))

    candidates = map_batches(vectors, scan, _CANDIDATES_SCHEMA)
    salted = candidates.withColumn("lane", spark_partition_id() % _MERGE_SALT_BUCKETS)
    return _merge_top_k(
        _merge_top_k(salted, count, "query_id", "lane"), count, "query_id"
    )


def _merge_top_k(candidates: DataFrame, count: int, *keys: str) -> DataFrame:
    """Keep the top ``count`` distinct entries per key. Sorting groups cross-table duplicates."""
    entries = sort_array(flatten(collect_list("found")))
    merged = candidates.groupBy(*keys).agg(entries.alias("all"))
    deduped = F.filter("all", lambda entry, i: ~entry.eqNullSafe(get("all", i - 1)))
    return merged.select(*keys, F.slice(deduped, 1, count).alias("found"))


def _rank_neighbours(candidates: DataFrame) -> DataFrame:
    exploded = candidates.select(
        "query_id", posexplode("found").alias("place", "neighbour")
    )
    score = (0 - col("neighbour.cost")).alias("score")
    return exploded.select(
        "query_id", (col("place") + 1).alias("rank"), "neighbour.vec_id", score
    )


class _BucketIndex:
    """Vectors indexed by bucket, excluding duplicates whose ids are too large to make the top k."""

    def __init__(
        self, rows: pa.RecordBatch, keys: np.ndarray, dimensions: int, count: int
    ):
        ids = rows["vec_id"].to_numpy()
        vectors = _embedding_matrix(rows, dimensions)
        _, group_ids = np.unique(
            vectors.view(f"V{8 * dimensions}").ravel(), return_inverse=True
        )
        order = np.lexsort((ids, group_ids, keys))
        sizes = np.diff(arrays.run_offsets(keys[order], group_ids[order]))
        order = order[arrays.concat_ranges(np.zeros_like(sizes), sizes) <= count]
        self._ids = ids[order]
        self._vectors = vectors[order]
        self._keys = keys[order]
        self._longest = np.linalg.norm(self._vectors, axis=1).max(initial=0)
        self._count = count

    def best(
        self, query_batch: ArrowRows, query_idx: np.ndarray, keys: np.ndarray
    ) -> tuple:
        """Return each query's top-k neighbours as ``_CANDIDATES_SCHEMA`` columns.

        Query ``query_idx[i]`` probes bucket ``keys[i]``.
        """
        ids = query_batch["vec_id"].to_numpy()
        queries = _embedding_matrix(query_batch, self._vectors.shape[1])
        query_idx, vector_idx = self._contenders(ids, queries, query_idx, keys)
        # Sum the products in a fixed order so that a pair gets the same score in every table.
        costs = np.zeros(len(vector_idx))
        for query_coords, vector_coords in zip(
            queries.T.copy(), self._vectors.T.copy()
        ):
            costs -= query_coords.take(query_idx) * vector_coords.take(vector_idx)
        sizes = np.bincount(query_idx, minlength=len(ids))
        top_k_sizes = np.minimum(sizes, self._count)
        order = np.lexsort((self._ids[vector_idx], costs, query_idx))
        top_k = order[
            arrays.concat_ranges(arrays.lengths_to_offsets(sizes)[:-1], top_k_sizes)
        ]
        neighbours = pa.StructArray.from_arrays(
            [costs[top_k], self._ids[vector_idx[top_k]]], ["cost", "vec_id"]
        )
        return ids, arrays.to_list_array(
            neighbours, arrays.lengths_to_offsets(top_k_sizes)
        )

    def _contenders(
        self, ids, queries, query_idx, keys
    ) -> tuple[np.ndarray, np.ndarray]:
        """Use matrix products to find pairs in a query's top k, or within rounding error of it."""
        order = np.argsort(keys)
        query_idx, keys = query_idx[order], keys[order]
        tolerance = 1e-12 * self._longest * np.linalg.norm(queries, axis=1)
        top_scores = np.full((len(ids), self._count), -math.inf)
        pairs = [(query_idx[:0], query_idx[:0], tolerance[:0])]
        for start, end in pairwise(arrays.run_offsets(self._keys)):
            key = self._keys[start]
            probing_idx = query_idx[
                keys.searchsorted(key) : keys.searchsorted(key, "right")
            ]
            scores = queries[probing_idx] @ self._vectors[start:end].T
            scores[ids[probing_idx, None] == self._ids[start:end]] = -math.inf
            merged = np.partition(
                np.hstack((top_scores[probing_idx], scores)), end - start, axis=1
            )
            top_scores[probing_idx] = merged[:, end - start :]
            row_idx, col_idx = np.nonzero(
                scores > (top_scores[probing_idx, 0] - tolerance[probing_idx])[:, None]
            )
            pairs.append(
                (probing_idx[row_idx], start + col_idx, scores[row_idx, col_idx])
            )
        query_idx, vector_idx, scores = map(np.concatenate, zip(*pairs))
        is_candidate = scores > (top_scores[:, 0] - tolerance)[query_idx]
        return query_idx[is_candidate], vector_idx[is_candidate]
