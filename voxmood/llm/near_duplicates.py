"""Near-duplicate document grouping using MinHash LSH banding and connected components.

1. Compute MinHash sketches in a single scan, and deduplicate documents with identical shingle sets.
2. Split signatures into bands. Documents that match on a band share a bucket.
3. Compare each document with one pivot from its buckets, and compute connected components over the
   resulting edges. This connects even a huge near-duplicate group with one comparison per member.
4. Compare all remaining pairs that share a bucket but belong to different components. The work is
   split into bounded tiles, so no bucket is capped and no edge affecting connectivity is skipped.

Each comparison filters on signatures first, then verifies the remaining pairs on full shingle sets.
"""

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    inline,
    lit,
    mode,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from voxmood.llm.components import connected_components
from voxmood.llm.minhash import MinHash
from voxmood.llm.shuffles import join_aggregate, store, replicate_to_tiles
from voxmood.llm.tasks import (
    partition_by_group,
    prepare_documents,
    map_batches,
    map_texts,
)

# Approximate limits on documents and shingles per side of a tile, whichever is reached first.
BLOCK_DOCUMENTS, _BLOCK_SHINGLES = 1024, 1 << 20
# At or below this many unresolved pairs per bucket member, another pivot round is not worthwhile.
_SMALL_PAIR_COUNT = 1024
_MEMBER_COLUMNS = ("bucket", "band", "doc_id", "n_shingles")


def near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    A component contains all transitively linked documents. Its id is the smallest document id, and
    that document is kept. Text is split on ASCII whitespace, and A to Z are lowercased. A text with
    too few words has one shingle; a null or blank text has none and forms its own component.
    See ``voxmood.llm`` for the handling of null ids, duplicate ids and extra columns.
    """
    docs = prepare_documents(docs)
    schema = "n_shingles bigint, digest binary, signature binary"
    sketches = store(map_texts(docs, minhash.sketch, schema, chunk_bytes=1 << 18))
    nodes = (
        sketches.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"))
    )
    nodes = store(nodes)
    deduped = sketches.join(
        nodes.select(col("node").alias("doc_id")), "doc_id", "left_semi"
    )
    members = _bucket_members(deduped, minhash)
    candidate_docs = (
        sketches.drop("digest")
        .join(members, "doc_id", "left_semi")
        .join(docs, "doc_id")
    )
    components = _find_components(
        members, store(candidate_docs), minhash, block_documents
    )

    node = coalesce("node", "doc_id")
    with_nodes = sketches.join(nodes, "digest", "left").withColumn("node", node)
    component = coalesce("component", "node").alias("component_id")
    grouped = with_nodes.join(components, "node", "left").select(
        "doc_id", "n_shingles", component
    )
    return grouped.withColumn("kept", col("component_id") == col("doc_id"))


def _bucket_members(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``_MEMBER_COLUMNS`` for each member of every bucket with multiple documents."""
    width = minhash.band_rows
    banded = sketches.withColumn(
        "band", explode(sequence(lit(0), lit(minhash.bands - 1)))
    )
    bucket = xxhash64("band", substring("signature", col("band") * width + 1, width))
    members = banded.withColumn("bucket", bucket).select(*_MEMBER_COLUMNS)
    shared_buckets = (
        members.groupBy("bucket").count().where("count > 1").select("bucket")
    )
    return store(join_aggregate(members, shared_buckets, "bucket", "left_semi"))


def _find_components(
    members: DataFrame, candidate_docs: DataFrame, minhash: MinHash, block: int
) -> DataFrame:
    """Find connected components of within-bucket edges, using pivots while they halve the work."""
    components = members.select(
        col("doc_id").alias("node"), col("doc_id").alias("component")
    )
    components = components.limit(0)
    prev_n_pairs = math.inf
    for iteration in count():
        members = store(_unresolved_members(members, components, iteration))
        n_rows, n_pairs = members.agg(
            F.count("*"),
            F.sum(when(_is_outside_largest_component(), col("bucket_size"))),
        ).first()
        if not n_rows:
            break
        is_last = iteration > 0 and (
            n_pairs <= _SMALL_PAIR_COUNT * n_rows or 2 * n_pairs > prev_n_pairs
        )
        candidates = (
            _across_components(members) if is_last else _pivot_candidates(members)
        )
        edges = _verify_candidates(candidates, candidate_docs, minhash, block)
        components = connected_components(components.union(edges))
        prev_n_pairs = n_pairs
        if is_last:
            break
    return components


def _unresolved_members(
    members: DataFrame, components: DataFrame, iteration: int
) -> DataFrame:
    """Return members of multi-component buckets, with a pivot from the largest component."""
    doc_components = components.withColumnRenamed("node", "doc_id")
    assigned = members.select(*_MEMBER_COLUMNS).join(doc_components, "doc_id", "left")
    assigned = assigned.withColumn("component", coalesce("component", "doc_id"))
    pivot_key = struct(xxhash64("doc_id", lit(iteration)).alias("draw"), "doc_id")
    component_stats = assigned.groupBy("bucket", "component").agg(
        F.count("*").alias("size"), F.max(pivot_key).alias("pivot")
    )
    buckets = component_stats.groupBy("bucket").agg(
        F.sum("size").alias("bucket_size"),
        F.max(struct("size", "pivot", "component")).alias("largest"),
    )
    return join_aggregate(
        assigned, buckets.where("bucket_size > largest.size"), "bucket"
    ).select(
        *assigned.columns,
        "bucket_size",
        col("largest.pivot.doc_id").alias("pivot"),
        col("largest.component").alias("largest"),
    )


def _is_outside_largest_component() -> Column:
    """Return whether a member is outside the ``largest`` component of its bucket."""
    return col("component") != col("largest")


def _pivot_candidates(members: DataFrame) -> DataFrame:
    """Pair each document outside a bucket's largest component with its most frequent pivot."""
    outside = members.where(_is_outside_largest_component())
    with_pivots = outside.groupBy("doc_id", "component", "n_shingles").agg(
        mode(struct("pivot", "largest"), deterministic=True).alias("choice")
    )
    # The pivot is the only row on its side, so its size need not count towards the block limit.
    sides = expr("""array(
        struct(doc_id, component, n_shingles, true AS answers),
        struct(choice.pivot AS doc_id, choice.largest AS component, 0 n_shingles, false AS answers)
    )""")
    candidates = with_pivots.select(
        col("choice.pivot").alias("meeting"), inline(sides)
    ).distinct()
    return candidates.withColumns({"on_both_sides": lit(False), "bands": lit(-1)})


def _across_components(members: DataFrame) -> DataFrame:
    """Pair members outside a bucket's largest component with all members of that bucket.

    A large cluster fills a bucket in every band, usually with the same pivot. Such buckets are
    merged into one candidate group, and ``bands`` is a bitmask of the bands a document came from.
    """
    group_key = col("pivot").alias("meeting")
    is_outside = _is_outside_largest_component().alias("on_both_sides")
    candidates = members.groupBy(
        group_key, "doc_id", "component", "n_shingles", is_outside
    ).agg(bit_or(expr("shiftleft(1L, band % 64)")).alias("bands"))
    sides = when(col("on_both_sides"), lit([False, True])).otherwise(lit([True]))
    return candidates.withColumn("answers", explode(sides))


def _verify_candidates(
    candidates: DataFrame, candidate_docs: DataFrame, minhash: MinHash, block: int
) -> DataFrame:
    """Return verified edges between components on opposite sides of each candidate group.

    Texts are shuffled per tile. The edges a task emits depend on row order, so rows are fully
    sorted. This keeps a task retried after executor loss consistent with output already consumed.
    """
    load = greatest(lit(1 / block), col("n_shingles") / _BLOCK_SHINGLES)
    replicated = replicate_to_tiles(
        candidates, "meeting", "answers", "doc_id", load
    ).drop("n_shingles")
    with_signatures = replicated.join(
        candidate_docs.select("doc_id", "n_shingles", "signature"), "doc_id"
    )
    tiles = partition_by_group(with_signatures, "tile", "answers", "doc_id")
    schema = "tile bigint, doc_id bigint, component bigint, partners array<bigint>"
    signature_matches = map_batches(tiles, minhash.verify_signatures, schema)
    with_texts = signature_matches.join(
        candidate_docs.select("doc_id", "text"), "doc_id"
    )
    sorted_tiles = partition_by_group(with_texts, "tile", "doc_id", "partners")
    return map_batches(sorted_tiles, minhash.confirm, "component bigint, other bigint")
