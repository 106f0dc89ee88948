"""Exact substring deduplication using merged Burrows-Wheeler transforms (BWTs).

Refining a single interleave over the whole corpus would shuffle every byte once per symbol of
depth. Instead, the corpus is first partitioned so that equal strings are always co-located:

1. ``passages`` finds candidate passages, keyed by anchor. Identical passages are deduplicated and
   counted, and the anchors are hashed into buckets of bounded size.
2. Each bucket is split into shards, and each shard's suffixes are sorted to build its BWT.
3. Only the BWTs are shuffled further. Each bucket's BWTs are merged by interleave refinement, which
   yields the common prefixes, and hence the repeated intervals, without re-sorting the suffixes.
4. The intervals are joined back to every occurrence of their passages and removed from the text.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from voxmood.llm import arrays, bwt
from voxmood.llm.passages import occurrence_count, shared_passages
from voxmood.llm.shuffles import store
from voxmood.llm.tasks import (
    Batches,
    partition_by_group,
    iter_chunks,
    prepare_documents,
    iter_groups,
    map_batches,
)
from voxmood.llm.texts import Texts

REPEAT_BYTES = 200
BUCKET_BYTES = 1 << 18
_SHARDS_PER_BUCKET = 4
_MAX_REPEAT_BYTES = bwt.SHARD_SYMBOLS // 2
_RESULT_SCHEMA = "n_bytes bigint, spans array<struct<start: int, end: int>>, kept_bytes binary, kept_text string"


def remove_repeats(
    docs: DataFrame,
    length: int = REPEAT_BYTES,
    keep: Sequence[str] = ("doc_id",),
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once.

    All occurrences are removed, within or across documents, even if they overlap. Each output row
    has the ``keep`` columns, then ``n_bytes``, the maximal removed ``spans``, ``kept_bytes`` and
    ``kept_text``, which also omits characters split by a span boundary. These replace any ``keep``
    columns of the same name. A null text has zero bytes and stays null. Rows that share an id are
    one document, not duplicates of each other; see ``voxmood.llm`` for other input conventions.
    """
    if not 1 <= length <= _MAX_REPEAT_BYTES:
        raise ValueError(f"length must be 1 to {_MAX_REPEAT_BYTES} bytes")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    keep = [name for name in keep if name.lower() not in result_schema.names]
    docs = prepare_documents(docs, keep)
    ranges = _covered_ranges(docs.select("doc_id", "text"), length, bucket_bytes)
    spans = ranges.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    docs_with_spans = docs.join(store(spans), "doc_id", "left")
    schema = StructType([*(docs.schema[name] for name in keep), *result_schema])
    return map_batches(docs_with_spans, partial(_remove_spans, keep=keep), schema)


def _covered_ranges(docs: DataFrame, length: int, bucket_bytes: int) -> DataFrame:
    """Return possibly overlapping ranges (``doc_id``, ``start``, ``end``) covering all repeats."""
    passages = shared_passages(
        docs, length, anchor_passages=max(1, bucket_bytes // length)
    )
    total_bytes = passages.agg(F.sum("size")).first()[0] or 0
    bucket = pmod("anchor", lit(total_bytes // bucket_bytes + 1))
    shard = bucket * _SHARDS_PER_BUCKET + pmod(
        xxhash64("digest"), lit(_SHARDS_PER_BUCKET)
    )
    grouped = passages.groupBy(shard.alias("shard"), "digest", "bytes")
    transforms = map_batches(
        partition_by_group(grouped.agg(occurrence_count().alias("copies")), "shard"),
        _transform_shards,
        "bucket bigint, symbols binary, digests array<binary>, copies array<bigint>",
    )
    repeated_suffixes = map_batches(
        partition_by_group(transforms, "bucket"),
        partial(_merge_buckets, length=length),
        "digest binary, longest int, shortest int",
    )
    passage_end = col("start") + col("size")
    occurrences = passages.select(
        "doc_id", "digest", passage_end.alias("passage_end"), "echo"
    )
    return occurrences.join(store(repeated_suffixes), "digest").select(
        "doc_id",
        (col("passage_end") - col("longest")).alias("start"),
        (col("passage_end") - col("shortest") + length + col("echo")).alias("end"),
    )


def _transform_shards(batches: Batches) -> Iterator[list]:
    for group in iter_groups(batches, "shard"):
        bucket = group["shard"][0].as_py() // _SHARDS_PER_BUCKET
        sizes = pc.binary_length(group["bytes"]).to_numpy() + 1
        for row_slice in arrays.slice_by_budget(sizes, bwt.SHARD_SYMBOLS):
            symbols, order = bwt.transform(Texts.of(group["bytes"][row_slice]))
            list_columns = (
                arrays.to_list_array(
                    group[name][row_slice].take(order), np.array([0, len(order)])
                )
                for name in ("digest", "copies")
            )
            yield [[bucket], [symbols.tobytes()], *list_columns]


def _merge_buckets(batches: Batches, length: int) -> Iterator[tuple]:
    """Yield the passage digest and the longest and shortest suffix of each repeated-suffix run."""
    for bucket in iter_groups(batches, "bucket"):
        transforms = Texts.of(bucket["symbols"])
        shards = bwt.Shards.of(np.split(transforms.data, transforms.offsets[1:-1]))
        passage_ids, suffix_lengths = shards.repeats(
            bucket["copies"].flatten().to_numpy(), length
        )
        sorted_keys = np.sort(passage_ids.astype(np.int64) << 32 | suffix_lengths)
        runs = arrays.run_offsets(sorted_keys - np.arange(len(sorted_keys)))
        shortest = sorted_keys[runs[:-1]]
        longest = sorted_keys[runs[1:] - 1]
        digests = bucket["digests"].flatten().take(shortest >> 32)
        yield digests, longest & 0xFFFFFFFF, shortest & 0xFFFFFFFF


def _merge_spans(texts: Texts, ranges: pa.ListArray) -> pa.ListArray:
    """Sort each text's ranges and merge those that are adjacent or overlapping."""
    text_ids = np.repeat(np.arange(len(texts)), ranges.value_lengths().fill_null(0))
    # Leave a gap between texts so that spans from adjacent texts are not merged.
    base_offsets = texts.offsets[text_ids] + text_ids
    starts, ends = (
        np.sort(base_offsets + bound.to_numpy()) for bound in ranges.flatten().flatten()
    )
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    bounds = (starts - base_offsets)[is_span_start], (ends - base_offsets)[
        np.roll(is_span_start, -1)
    ]
    spans = pa.StructArray.from_arrays(
        [bound.astype(np.int32) for bound in bounds], ["start", "end"]
    )
    return arrays.to_list_array(
        spans, np.searchsorted(text_ids[is_span_start], np.arange(len(texts) + 1))
    )


def _remove_spans(batches: Batches, keep: Sequence[str]) -> Iterator[list]:
    for chunk in iter_chunks(batches):
        texts = Texts.of(chunk["text"])
        spans = _merge_spans(texts, chunk["spans"])
        has_spans, kept_bytes, kept_texts = chunk["spans"].is_valid(), [], []
        for text_id, text_spans in zip(
            np.flatnonzero(has_spans), spans.filter(has_spans).to_pylist()
        ):
            text = texts[text_id]
            bounds = [
                0,
                *(bound for span in text_spans for bound in span.values()),
                len(text),
            ]
            segments = [
                text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
            ]
            kept_bytes.append(b"".join(segments))
            kept_texts.append(
                "".join(segment.decode(errors="ignore") for segment in segments)
            )
        original_columns = chunk["text"].cast(pa.binary()).fill_null(b""), chunk["text"]
        deduplicated_columns = (
            pc.replace_with_mask(column, has_spans, pa.array(replacements, column.type))
            for column, replacements in zip(original_columns, (kept_bytes, kept_texts))
        )
        yield [
            *chunk.select(keep).columns,
            np.diff(texts.offsets),
            spans,
            *deduplicated_columns,
        ]
