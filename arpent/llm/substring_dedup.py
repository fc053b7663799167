"""Exact substring deduplication across the corpus, using a bucketed suffix array.

Two suffixes are duplicates only if their first ``length`` bytes (their *window*) are equal. Equal
windows share an *anchor*, or minimizer: their substring with the lowest hash. The suffix array is
therefore partitioned into one bucket per anchor, and each bucket is sorted by one task. Adjacent
windows usually share an anchor and are grouped into a *segment*. A bucket with a single segment has
no duplicates, so most of the text is never shuffled; identical segments are shuffled only once.

A bucket too large for one task is split and sorted in parts, whose distinct windows are then
matched by digest. Digests are 128-bit; all other comparisons use the raw bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from arpent.llm.batches import (
    to_flat_bytes,
    sliding_uint64,
    find_run_starts,
    splitmix64,
    expand_runs,
)
from arpent.llm.frames import row_key, materialize, apply_findings
from arpent.llm.parcels import pack_by_shard, unpack_all
from arpent.llm.suffix_sort import sort_suffixes
from arpent.llm.text import evaluate_once, null_to_empty

MIN_SPAN_BYTES = 400
SUFFIXES_PER_SORT = 400_000

_WINDOWS_PER_CHUNK = 1 << 16
_POSITION_BITS = 24
_SEGMENT_SCHEMA = (
    "doc_id bigint, text_hash bigint, start bigint, windows bigint, anchor bigint, "
    "recurs boolean, digest binary"
)
# Each row is either a range of repeated windows in a segment, or packed windows of a split bucket.
_SORT_RESULT_SCHEMA = (
    "digest binary, first bigint, last bigint, shard bigint, parcel binary"
)


def drop_repeated_spans(
    docs: DataFrame,
    length: int = MIN_SPAN_BYTES,
    suffixes_per_sort: int = SUFFIXES_PER_SORT,
) -> DataFrame:
    """Return all rows with their ``removed`` byte ranges ``(start, end)`` and ``kept`` bytes.

    A byte is removed if it lies in a ``length``-byte substring that also occurs elsewhere, in the
    same text or another. Every occurrence is removed. Ranges are maximal, sorted and end-exclusive.
    ``kept`` is binary because a range may end inside a multi-byte character.

    Null text is treated as empty. Repeated rows count as duplicates regardless of their ids. Texts
    may have any length. Existing ``removed`` and ``kept`` columns are overwritten, and empty input
    gives empty output. ``suffixes_per_sort`` bounds task memory and does not affect the result.
    """
    if not 8 <= length < 1 << (_POSITION_BITS - 1):
        raise ValueError("The length must be at least 8 bytes and below 8 MiB.")
    segments = _find_candidate_segments(docs, length)
    distinct_segments = _deduplicate_segments(docs, segments, length)
    ranges = _find_repeated_windows(distinct_segments, length, suffixes_per_sort)
    span = struct(
        (col("start") + col("first")).alias("start"),
        (col("start") + col("last") + length).alias("end"),
    )
    by_doc = segments.join(materialize(ranges), "digest").groupBy("doc_id", "text_hash")
    spans = by_doc.agg(sort_array(collect_set(span)).alias("spans"))
    merged = spans.withColumn("spans", _merge_spans(col("spans")))
    return apply_findings(docs, materialize(merged), _remove_spans)


def _find_candidate_segments(docs: DataFrame, length: int) -> DataFrame:
    """Return the segments whose anchor occurs more than once in the corpus, without their bytes."""
    segment_fn = partial(_segment_batches, length)
    segments = materialize(
        docs.select(*row_key(), "text").mapInArrow(segment_fn, _SEGMENT_SCHEMA)
    )
    anchor_counts = segments.groupBy("anchor").agg(
        F.sum(1 + col("recurs").cast("int")).alias("seen")
    )
    repeated_anchors = materialize(
        anchor_counts.filter(col("seen") > 1).select("anchor")
    )
    return materialize(segments.join(repeated_anchors, "anchor", "left_semi"))


def _deduplicate_segments(
    docs: DataFrame, segments: DataFrame, length: int
) -> DataFrame:
    """Return ``(digest, anchor, windows, copied, bytes)``, reading each segment from one text."""
    representatives = segments.groupBy("digest", "anchor", "windows").agg(
        F.min(struct("doc_id", "text_hash", "start")).alias("holder"),
        (count("*") > 1).alias("copied"),
    )
    segment = struct("digest", "anchor", "windows", "copied", "holder.start")
    segments_by_doc = representatives.groupBy("holder.doc_id", "holder.text_hash").agg(
        collect_list(segment).alias("segments")
    )

    def extract_segments(df: DataFrame, found: Column) -> DataFrame:
        def add_bytes(data: Column, seg: Column) -> Column:
            size = (seg.windows + length - 1).cast("int")
            return seg.withField("bytes", data.substr(seg.start.cast("int") + 1, size))

        def add_bytes_to_all(data: Column) -> Column:
            return transform(found.segments, lambda seg: add_bytes(data, seg))

        segments_with_bytes = evaluate_once(_text_as_bytes(), add_bytes_to_all)
        return df.filter(found.isNotNull()).select(inline(segments_with_bytes))

    extracted = apply_findings(
        docs.select("doc_id", "text"), materialize(segments_by_doc), extract_segments
    )
    return materialize(extracted.drop("start").distinct())


def _find_repeated_windows(
    segments: DataFrame, length: int, suffixes_per_sort: int
) -> DataFrame:
    """Return ``(digest, first, last)`` for each range of duplicated windows in a segment."""
    bucket_sizes = segments.groupBy("anchor").agg(F.sum("windows").alias("load"))
    oversized = materialize(bucket_sizes.filter(col("load") > suffixes_per_sort))
    num_sorts = (
        segments.agg(F.sum("windows")).first()[0] or 0
    ) // suffixes_per_sort + 1
    num_shards = (oversized.agg(F.sum("load")).first()[0] or 0) // suffixes_per_sort + 1
    salt = pmod(xxhash64("digest"), ceil(col("load") / suffixes_per_sort))
    buckets = segments.join(oversized, "anchor", "left").select(
        xxhash64("anchor", salt).alias("bucket"),
        isnotnull("load").alias("divided"),
        "digest",
        "copied",
        "bytes",
    )
    sort_results = materialize(
        buckets.withColumn("sort", pmod("bucket", lit(num_sorts)))
        .groupBy("sort")
        .applyInArrow(
            lambda table: _sort_buckets(table, length, num_shards), _SORT_RESULT_SCHEMA
        )
    )
    by_shard = (
        sort_results.filter(isnotnull("shard"))
        .select("shard", "parcel")
        .groupBy("shard")
    )
    cross_part_ranges = by_shard.applyInArrow(
        _match_across_shards, "digest binary, first bigint, last bigint"
    )
    return (
        sort_results.filter(isnull("shard"))
        .select(*cross_part_ranges.columns)
        .union(cross_part_ranges)
    )


def _segment_batches(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = to_flat_bytes(batch["text"])
        boundaries = np.sort(np.concatenate([offsets, offsets - length + 1]))
        chunks = [
            _segment_windows(data, chunk_start, boundaries, length)
            for chunk_start in range(0, len(data) - length + 1, _WINDOWS_PER_CHUNK)
        ]
        if not chunks:
            continue
        starts, *rest = map(np.concatenate, zip(*chunks))
        row_idx = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts + length <= offsets[row_idx + 1]
        row_idx, starts, window_counts, anchors, recurs = (
            a[in_bounds] for a in (row_idx, starts, *rest)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "text_hash": batch["text_hash"].take(row_idx),
                "start": starts - offsets[row_idx],
                "windows": window_counts,
                "anchor": anchors.view(np.int64),
                "recurs": recurs,
                "digest": _to_binary_array(
                    _compute_digests(data, starts, starts + window_counts + length - 1)
                ),
            }
        )


def _segment_windows(
    data: np.ndarray, chunk_start: int, boundaries: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Split a chunk into segments of at most ``length`` windows that do not cross a boundary.

    Returns each segment's start, window count and anchor, and whether the anchor recurs within it.
    """
    hashes, minimizers = _compute_minimizers(
        data[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + length - 1], length
    )
    position_mask = np.uint64((1 << _POSITION_BITS) - 1)
    changes = find_run_starts(minimizers)
    lo, hi = np.searchsorted(boundaries, [chunk_start, chunk_start + len(minimizers)])
    run_starts = np.union1d(
        changes[find_run_starts(hashes[minimizers[changes] & position_mask])],
        boundaries[lo:hi] - chunk_start,
    )
    run_idx, part_idx = expand_runs(
        -(-np.diff(run_starts, append=len(minimizers)) // length)
    )
    starts = run_starts[run_idx] + length * part_idx
    window_counts = np.diff(starts, append=len(minimizers))
    recurs = minimizers[starts] != minimizers[starts + window_counts - 1]
    return (
        chunk_start + starts,
        window_counts,
        hashes[minimizers[starts] & position_mask],
        recurs,
    )


def _compute_minimizers(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all substrings about a third of a window long, and each window's minimum.

    The low bits of each minimum are replaced by its position, so ties resolve to the leftmost.
    """
    hashes = splitmix64(sliding_uint64(data)[: len(data) - 7].copy())
    width = 8
    while 6 * width <= length:
        hashes = (
            hashes[:-width] * np.uint64(0x9E3779B97F4A7C15 + width) + hashes[width:]
        )
        width *= 2
    minimizers = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    while step := min(covered, length - width + 1 - covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step
    return hashes, minimizers


def _sort_buckets(segments: pa.Table, length: int, num_shards: int) -> pa.Table:
    segments = segments.sort_by("bucket")
    data, offsets = to_flat_bytes(segments["bytes"].combine_chunks())
    window_counts = np.diff(offsets) - length + 1
    segment_idx, positions = expand_runs(window_counts)
    bucket_sizes = np.add.reduceat(
        window_counts, find_run_starts(segments["bucket"].to_numpy())
    )
    starts, tied = sort_suffixes(
        data, offsets[segment_idx] + positions, bucket_sizes, length
    )

    segment_idx = np.repeat(np.arange(len(segments), dtype=np.int32), np.diff(offsets))[
        starts
    ]
    is_repeated = (
        tied | np.append(tied[1:], False) | segments["copied"].to_numpy()[segment_idx]
    )
    segment_digests = (
        to_flat_bytes(segments["digest"].combine_chunks())[0]
        .view(np.uint64)
        .reshape(-1, 2)
    )
    positions = starts - offsets[segment_idx]
    ranges = _windows_to_ranges(
        segment_digests, segment_idx[is_repeated], positions[is_repeated]
    )

    to_shuffle = np.flatnonzero(segments["divided"].to_numpy()[segment_idx] & ~tied)
    window_digests = _compute_digests(
        data, starts[to_shuffle], starts[to_shuffle] + length
    ).T
    records = [
        *window_digests,
        *segment_digests[segment_idx[to_shuffle]].T,
        positions[to_shuffle],
        is_repeated[to_shuffle],
    ]
    packed = pa.table(pack_by_shard(window_digests[0] % num_shards, records))
    return pa.concat_tables([ranges, packed], promote_options="default")


def _match_across_shards(parcels: pa.Table) -> pa.Table:
    """Find windows that are unique in their part of a split bucket but also occur in another."""
    records, _ = unpack_all(parcels["parcel"])
    records = records[:, np.lexsort(records[:2])]
    group_sizes = np.diff(find_run_starts(*records[:2]), append=records.shape[1])
    records = records[:, np.repeat(group_sizes > 1, group_sizes) & (records[5] == 0)]
    segment_digests, segment_idx = np.unique(
        records[2:4].T, axis=0, return_inverse=True
    )
    return _windows_to_ranges(segment_digests, segment_idx, records[4].astype(np.int64))


def _windows_to_ranges(
    segment_digests: np.ndarray, segment_idx: np.ndarray, positions: np.ndarray
) -> pa.Table:
    """Collapse windows, identified by segment and position, into ranges of consecutive windows."""
    window_keys = np.sort(segment_idx.astype(np.int64) << 32 | positions)
    run_starts = find_run_starts(window_keys - np.arange(len(window_keys)))
    segment_idx, first = np.divmod(window_keys[run_starts], 1 << 32)
    last = first + np.diff(run_starts, append=len(window_keys)) - 1
    return pa.table(
        {
            "digest": _to_binary_array(segment_digests[segment_idx]),
            "first": first,
            "last": last,
        }
    )


def _compute_digests(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    substrings = map(data.data.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    return np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, substrings)), np.uint64
    ).reshape(-1, 2)


def _to_binary_array(digests: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(digests.tobytes())]
    return pa.Array.from_buffers(pa.binary(16), len(digests), buffers).cast(pa.binary())


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans, finding gaps from separately sorted starts and ends."""

    def merge(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return zip_with(merged_starts, merged_ends, _make_span)

    return evaluate_once(
        spans.start,
        lambda starts: evaluate_once(sort_array(spans.end), partial(merge, starts)),
    )


def _remove_spans(docs: DataFrame, found: Column) -> DataFrame:
    spans = coalesce(found.spans, array())

    def concat_kept_bytes(data: Column) -> Column:
        def slice_bytes(start: Column, end: Column) -> Column:
            return data.substr(start.cast("int") + 1, (end - start).cast("int")).cast(
                "string"
            )

        starts = concat(array(lit(0)), spans.end)
        ends = concat(spans.start, array(F.length(data)))
        # array_join only accepts strings; casting between binary and string preserves the bytes.
        return array_join(zip_with(starts, ends, slice_bytes), "").cast("binary")

    return docs.withColumns(
        {"removed": spans, "kept": evaluate_once(_text_as_bytes(), concat_kept_bytes)}
    )


def _make_span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _text_as_bytes() -> Column:
    return null_to_empty("text").cast("binary")
