"""Pack many small records into a few compressed binary payloads for shuffling.

One Spark row per token would cost more than the text itself. Instead, a task serializes all its
records for a shard into a single payload of integer columns, stored in the ``parcel`` column.
Integers are varint-encoded with seven bits per byte. Each column is split into byte planes (all
first bytes, then all second bytes, and so on), because each plane compresses best on its own.
"""

import struct
from collections.abc import Iterable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from arpent.llm.batches import find_run_starts

# Payload header: column count, then record count.
_HEADER_FORMAT = "<BI"


def pack(*columns: np.ndarray) -> bytes:
    """Encode and compress equal-length columns of integers from 0 to 2**64 - 1."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = [struct.pack(_HEADER_FORMAT, len(columns), len(columns[0]))]
    for column in columns:
        remaining = column.astype(np.uint64)
        while len(remaining):
            has_more = remaining > 127
            chunks.append(
                compressor.compress(
                    remaining.astype(np.uint8) | has_more.view(np.uint8) << 7
                )
            )
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
            if not has_more.all():
                remaining = remaining.compress(has_more)
            remaining >>= 7
    return b"".join([*chunks, compressor.flush()])


def unpack(payload: bytes) -> np.ndarray:
    """Decode a payload into a uint64 matrix with one row per packed column."""
    columns = np.empty(struct.unpack_from(_HEADER_FORMAT, payload), np.uint64)
    body = payload[struct.calcsize(_HEADER_FORMAT) :]
    remaining = np.frombuffer(
        zstandard.ZstdDecompressor().decompressobj().decompress(body), np.uint8
    )
    for column in columns:
        remaining = _read_byte_planes(remaining, column)
    return columns


def unpack_all(payloads: Iterable[pa.Scalar]) -> tuple[np.ndarray, list[int]]:
    """Decode several payloads and return their concatenated columns and their record counts."""
    unpacked = [unpack(payload.as_py()) for payload in payloads]
    return np.concatenate(unpacked, axis=1), [columns.shape[1] for columns in unpacked]


def argsort_by_shard(shard_ids: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort records by shard."""
    return np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )


def pack_by_shard(
    shard_ids: np.ndarray, columns: Sequence[np.ndarray]
) -> dict[str, pa.Array]:
    """Pack records into Arrow columns ``shard`` and ``parcel``, one row per non-empty shard."""
    order = argsort_by_shard(shard_ids)
    shard_ids = shard_ids[order]
    starts = find_run_starts(shard_ids)
    payloads = [
        pack(*(column[order[start:end]] for column in columns))
        for start, end in pairwise([*starts.tolist(), len(order)])
    ]
    return {
        "shard": pa.array(shard_ids[starts].astype(np.int64)),
        "parcel": pa.array(payloads, pa.binary()),
    }


def _read_byte_planes(data: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Decode the byte planes at the start of ``data`` into ``out`` and return the unread bytes."""
    plane = data[: len(out)]
    remaining = data[len(out) :]
    has_more = plane > 127
    if not has_more.any():
        out[:] = plane
    elif has_more.all():
        remaining = _read_byte_planes(remaining, out)
        out <<= 7
        out |= plane & 127
    else:
        indices = np.flatnonzero(has_more)
        high_bits = np.empty(len(indices), np.uint64)
        remaining = _read_byte_planes(remaining, high_bits)
        out.fill(0)
        out[indices] = high_bits << 7
        out |= plane & 127
    return remaining
