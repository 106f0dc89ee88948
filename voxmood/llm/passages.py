"""Split texts into passages so that identical byte windows always share a key.

A window's *anchor* is its minimizer: the quarter-length substring with the smallest hash (Schleimer
et al., 2003). Identical windows have identical anchors, and adjacent windows usually share one.
A *passage* is the text covered by consecutive windows with the same anchor. Each window therefore
belongs to exactly one passage, and only needs to be compared with passages that share its anchor.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    explode,
    greatest,
    least,
    length,
    lit,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from voxmood.llm.arrays import GOLDEN_GAMMA, is_run_start
from voxmood.llm.shuffles import join_aggregate, store
from voxmood.llm.tasks import Batches, iter_chunks, map_batches
from voxmood.llm.texts import Texts, Tokens

_WINDOWS_PER_BATCH = 1 << 16
# Windows per piece in each round of splitting skewed anchors, until the anchor is the whole window.
_PIECE_WINDOWS = (32, 4, 1)
_LOCATION_SCHEMA = "doc_id bigint, start int, anchor bigint, lead int, echo int"


def occurrence_count() -> Column:
    """Count passage occurrences in a group. A periodic passage (``echo`` > 0) counts twice."""
    return F.sum(1 + least("echo", lit(1)))


def shared_passages(docs: DataFrame, window: int, anchor_passages: int) -> DataFrame:
    """Return passages whose anchor occurs at least twice. Only these can contain repeated windows.

    Each row has the ``bytes`` at offset ``start`` of ``doc_id``, their ``size`` and ``digest``, the
    ``anchor`` hash and the anchor's offset ``lead``. In periodic text, the passage repeats for
    ``echo`` more bytes. No anchor has more than ``anchor_passages`` distinct passages.
    """
    locations = map_batches(
        docs, partial(_locate_passages, window=window), f"{_LOCATION_SCHEMA}, size int"
    )
    shared = _filter_shared_anchors(store(locations))
    passage_list = collect_list(struct(*shared.drop("doc_id").columns)).alias(
        "passages"
    )
    with_texts = (
        shared.repartition("doc_id")
        .groupBy("doc_id")
        .agg(passage_list)
        .join(docs, "doc_id")
    )
    passages = _stored(
        map_batches(with_texts, _extract_passages, f"{_LOCATION_SCHEMA}, bytes binary")
    )

    completed = []
    for piece_windows in (size for size in _PIECE_WINDOWS if size < window):
        distinct_counts = passages.groupBy("anchor").agg(
            count_distinct("digest").alias("kinds")
        )
        skewed_anchors = store(
            distinct_counts.where(col("kinds") > anchor_passages).select("anchor")
        )
        if skewed_anchors.isEmpty():
            break
        completed.append(passages.join(skewed_anchors, "anchor", "left_anti"))
        pieces = _pieces(
            passages.join(skewed_anchors, "anchor", "left_semi"), window, piece_windows
        )
        passages = _stored(_filter_shared_anchors(pieces))
    return reduce(DataFrame.unionByName, completed, passages)


def _stored(passages: DataFrame) -> DataFrame:
    digest = unhex(substring(sha2("bytes", 256), 1, 32))
    return store(passages.withColumns({"size": length("bytes"), "digest": digest}))


def _filter_shared_anchors(passages: DataFrame) -> DataFrame:
    counts = passages.groupBy("anchor").agg(occurrence_count().alias("occurrences"))
    shared_anchors = counts.where("occurrences > 1").select("anchor")
    return join_aggregate(passages, shared_anchors, "anchor", "left_semi")


def _pieces(passages: DataFrame, window: int, piece_windows: int) -> DataFrame:
    """Split passages into pieces, re-anchored on all the text common to a full piece's windows.

    Split points are relative to the old anchor, so identical windows still get identical anchors.
    """
    anchor_offset = col("lead")
    last_window = length("bytes") - window
    split_points = sequence(
        anchor_offset % piece_windows,
        last_window + piece_windows - 1,
        lit(piece_windows),
    )
    split_point = col("cut")
    first = greatest(lit(0), split_point - piece_windows + 1)
    last = least(split_point, last_window)
    return passages.withColumn("cut", explode(split_points)).select(
        "doc_id",
        (col("start") + first).alias("start"),
        xxhash64(
            "anchor", substring("bytes", split_point + 1, window - piece_windows + 1)
        ).alias("anchor"),
        (anchor_offset - first).alias("lead"),
        "echo",
        substring("bytes", first + 1, last - first + window).alias("bytes"),
    )


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding aggregate from one element to ``width`` elements."""
    covered = 1
    while covered < width:
        yield (shift := min(covered, width - covered))
        covered += shift


def _anchor_positions(data: np.ndarray, window: int, anchor_bytes: int) -> np.ndarray:
    """Return the anchor's start position for each window of ``data``. Ties go to the leftmost."""
    keys = data.astype(np.uint64)
    for shift in _doubling_shifts(anchor_bytes):
        prefix_hashes = keys[:-shift] * (GOLDEN_GAMMA + np.uint64(2 * shift))
        keys = np.add(prefix_hashes, keys[shift:], out=prefix_hashes)
    keys *= GOLDEN_GAMMA
    keys &= np.uint64(0xFFFFFFFF00000000)
    keys |= np.arange(len(keys), dtype=np.uint64)
    for shift in _doubling_shifts(window - anchor_bytes + 1):
        keys = np.minimum(keys[:-shift], keys[shift:])
    return keys.astype(np.uint32)


def _locate_passages(batches: Batches, window: int) -> Iterator[tuple]:
    anchor_bytes = -(-window // 4)
    for batch in batches:
        texts = Texts.of(batch["text"])
        boundaries = np.sort(
            np.concatenate((texts.offsets, texts.offsets - window + 1))
        )
        for base in range(0, len(texts.data) - window + 1, _WINDOWS_PER_BATCH):
            data = texts.data[base : base + _WINDOWS_PER_BATCH + window - 1]
            positions = _anchor_positions(data, window, anchor_bytes)
            is_start = is_run_start(positions)
            is_start[
                boundaries[
                    slice(*boundaries.searchsorted([base, base + len(is_start)]))
                ]
                - base
            ] = True
            starts = np.flatnonzero(is_start)
            counts = np.diff(starts, append=len(is_start))
            doc_idx = texts.owners(base + starts)
            in_bounds = base + starts + window <= texts.offsets[doc_idx + 1]
            starts = starts[in_bounds]
            counts = counts[in_bounds]
            doc_idx = doc_idx[in_bounds]

            run_starts = np.flatnonzero(
                ~_is_consecutive_duplicate(data, window, starts, counts, doc_idx)
            )
            repeat_lengths = (np.diff(run_starts, append=len(starts)) - 1) * counts[
                run_starts
            ]
            starts = starts[run_starts]
            counts = counts[run_starts]
            doc_idx = doc_idx[run_starts]
            anchors = positions[starts].astype(np.int64)
            hashes = (
                Tokens(data, anchors, anchors + anchor_bytes, run_starts)
                .hashes()
                .view(np.int64)
            )
            yield (
                batch["doc_id"].take(doc_idx),
                base + starts - texts.offsets[doc_idx],
                hashes,
                anchors - starts,
                repeat_lengths,
                counts + window - 1,
            )


def _is_consecutive_duplicate(data, window: int, starts, counts, doc_idx) -> np.ndarray:
    """Flag passages identical to the previous one, as happens every few bytes in periodic text."""
    is_duplicate = ~is_run_start(doc_idx, counts)
    windows = sliding_window_view(data, window)
    for window_starts in (starts, starts + counts - 1):
        positions = window_starts[is_duplicate]
        is_duplicate[is_duplicate] = (
            windows[positions] == windows[positions - counts[is_duplicate]]
        ).all(axis=1)
    return is_duplicate


def _extract_passages(batches: Batches) -> Iterator[list]:
    for chunk in iter_chunks(batches):
        texts = Texts.of(chunk["text"])
        passages = chunk["passages"].flatten()
        doc_idx = np.repeat(np.arange(len(chunk)), chunk["passages"].value_lengths())
        starts = texts.offsets[doc_idx] + passages.field("start").to_numpy()
        ends, data = starts + passages.field("size").to_numpy(), texts.data.tobytes()
        yield [
            chunk["doc_id"].take(doc_idx),
            *map(passages.field, ("start", "anchor", "lead", "echo")),
            pa.array(
                [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
            ),
        ]
