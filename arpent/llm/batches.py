"""Executor-side helpers for processing Arrow text batches as flat numpy arrays."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_batch_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split a batch on row boundaries into slices of about ``target_bytes`` to bound memory use."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    split_points = np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(texts)])
    )


def to_flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and their offsets, treating null as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy Arrow binary array from a byte buffer and 64-bit ``offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the eight bytes starting at each position as a uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_idx = np.repeat(np.arange(len(lengths)), lengths)
    return run_idx, np.arange(len(run_idx)) - lengths_to_offsets(lengths)[run_idx]


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of each row where any column changes value."""
    is_run_start = np.arange(len(columns[0])) == 0
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of 64-bit integers."""
    first = (first ^ (first >> 32)) * _HASH_MULTIPLIER
    return splitmix64((first ^ (first >> 29)) + second)


class HashedWords(NamedTuple):
    """The 64-bit hash and byte length of each word, with per-text offsets into those arrays."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def hash_words(texts: pa.Array, is_word_byte: np.ndarray) -> HashedWords:
    """Split texts into words using the ``is_word_byte`` lookup table, and hash each word."""
    data, offsets = to_flat_bytes(texts)
    data = np.insert(data, offsets, ord(" "))
    word_mask = np.frombuffer(data.tobytes().translate(is_word_byte.tobytes()), bool)
    boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
    starts = boundaries[0::2]
    lengths = boundaries[1::2] - boundaries[0::2]
    text_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    return HashedWords(_hash_spans(data, starts, lengths), lengths, text_offsets)


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    blocks = sliding_uint64(data)

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return hash_pairs(
            remaining.view(np.uint64),
            blocks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)],
        )

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    run_idx, block_idx = expand_runs((lengths[long_spans] - 1) // 8)
    span_idx = long_spans[run_idx]
    offsets = 8 * (block_idx + 1)
    np.add.at(
        hashes,
        span_idx,
        hash_blocks(starts[span_idx] + offsets, lengths[span_idx] - offsets),
    )
    return hashes
