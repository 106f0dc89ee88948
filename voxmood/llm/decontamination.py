"""Detect documents that contain an exact or near-duplicate copy of a benchmark item.

The benchmark is indexed with ``cgk`` and broadcast, so documents are searched map-side without
shuffling text. A benchmark too large for one broadcast is processed in blocks.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from voxmood.llm.cgk import ItemIndex, MatchTolerance
from voxmood.llm.tasks import Batches, iter_chunks, prepare_documents, map_batches

# Each walk needs about 15 bytes of index per byte of benchmark text; about six walks are typical.
BLOCK_BYTES = 1 << 20


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``edit_distance`` for each item found in a document.

    The distance is the exact character-level edit distance between the item and the matched
    substring, after normalizing case and whitespace. Items are deduplicated, and those with a null
    id or null or blank text never match. Documents with null text never match. See ``voxmood.llm``
    for the handling of null document ids, duplicate ids and extra columns.
    """
    docs = prepare_documents(docs)
    items = (
        benchmark.select("item_id", make_valid_utf8("text").alias("text"))
        .dropna()
        .distinct()
    )
    num_blocks = (
        items.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1
    block_id = pmod(xxhash64("item_id"), lit(num_blocks))
    results = (
        _match_items(docs, items.where(block_id == i), tolerance)
        for i in range(num_blocks)
    )
    matches = reduce(DataFrame.union, results)
    return matches.groupBy("doc_id", "item_id").agg(
        F.min("edit_distance").alias("edit_distance")
    )


def _match_items(
    docs: DataFrame, items: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    table = items.toArrow().sort_by([("item_id", "ascending"), ("text", "ascending")])
    item_ids, texts = (table[name].combine_chunks() for name in ("item_id", "text"))
    bc_index = docs.sparkSession.sparkContext.broadcast(
        (item_ids, ItemIndex(texts, tolerance))
    )

    def search_partition(batches: Batches) -> Iterator[tuple]:
        ids, index = bc_index.value
        for chunk in iter_chunks(batches):
            if distances := index.search(chunk["text"]):
                doc_rows, item_rows = np.array(list(distances)).T
                yield chunk["doc_id"].take(doc_rows), ids.take(item_rows), list(
                    distances.values()
                )

    schema = StructType([docs.schema["doc_id"], items.schema["item_id"]])
    return map_batches(docs, search_partition, schema.add("edit_distance", "integer"))


def contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each document's ``contaminated`` flag, match count (``n_items``) and closest match.

    Ties in edit distance are broken by the smallest ``item_id``.
    """
    match_stats = matches.groupBy("doc_id").agg(
        count("*").alias("n_items"),
        F.min(struct("edit_distance", "item_id")).alias("closest"),
    )
    doc_ids = docs.select("doc_id").dropna().distinct()
    return doc_ids.join(match_stats, "doc_id", "left").select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "closest.item_id",
        "closest.edit_distance",
    )
