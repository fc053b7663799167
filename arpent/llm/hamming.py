"""Sliding-window SimHash fingerprints and an index for exact Hamming radius search."""

from itertools import combinations

import numpy as np

from arpent.llm.batches import lengths_to_offsets

_BLOCKS, _BLOCK_BITS = 4, 16
_BLOCK_BASES = np.arange(_BLOCKS) << _BLOCK_BITS
_QUERY_BATCH_SIZE = 1 << 15


class SlidingSimHash:
    """Compute the SimHash of every window over a hash sequence, in constant time per window.

    A window's 64 per-bit counts are differences of prefix sums. Several counters are packed into
    each 64-bit integer, in lanes wide enough for ``max_window_size``, so any overflow in the
    prefix sums cancels out in the difference.
    """

    def __init__(self, hashes: np.ndarray, max_window_size: int):
        self._lane = next(bits for bits in (8, 16, 32) if max_window_size < 1 << bits)
        self._ones = sum(1 << bit for bit in range(0, 64, self._lane))
        self._totals = np.zeros((self._lane, len(hashes) + 1), np.uint64)
        for shift, prefix_sums in enumerate(self._totals):
            np.cumsum((hashes >> shift) & self._ones, out=prefix_sums[1:])

    def windows(self, size: int) -> np.ndarray:
        """Return each window's fingerprint: the bits set in over half of its ``size`` hashes."""
        top_bit = self._lane - 1
        # Adding this bias sets a lane's top bit if and only if its count exceeds half the window.
        bias = self._ones * ((1 << top_bit) - size // 2 - 1)
        fingerprints = np.zeros(max(self._totals.shape[1] - size, 0), np.uint64)
        counts = np.empty_like(fingerprints)
        for prefix_sums in self._totals:
            np.subtract(
                prefix_sums[size:], prefix_sums[: len(fingerprints)], out=counts
            )
            counts += bias
            counts &= self._ones << top_bit
            fingerprints >>= 1
            fingerprints |= counts
        return fingerprints


class HammingIndex:
    """Multi-index hashing (Norouzi et al., 2012) of 64-bit fingerprints.

    Two fingerprints within ``radius`` differ by at most ``radius // 4`` bits in at least one of
    their four blocks. Each fingerprint is indexed under every value within that distance of each
    of its blocks, so four lookups retrieve all candidates for a query.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._prints, self._radius = fingerprints, radius
        flip_masks = [
            sum(1 << bit for bit in bits)
            for distance in range(radius // _BLOCKS + 1)
            for bits in combinations(range(_BLOCK_BITS), distance)
        ]
        keys = (_compute_block_keys(fingerprints)[:, None] ^ flip_masks).ravel()
        self._listed = (np.argsort(keys) // (_BLOCKS * len(flip_masks))).astype(
            np.int32
        )
        self._sizes = np.bincount(keys, minlength=_BLOCKS << _BLOCK_BITS).astype(
            np.int32
        )
        self._starts = lengths_to_offsets(self._sizes).astype(np.int32)
        self._occupied = self._sizes > 0

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of all pairs within the radius, sorted."""
        pairs = [np.zeros(0, np.int64)]
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            keys = _compute_block_keys(queries[start : start + _QUERY_BATCH_SIZE])
            hits = np.flatnonzero(self._occupied.take(keys))
            keys = keys.take(hits)
            query_ids = start + hits // _BLOCKS
            offsets = lengths_to_offsets(self._sizes.take(keys))
            # Map each candidate to its hit with a cumulative sum over posting list starts. This
            # is faster than np.repeat, and valid because none of the lists is empty.
            hit_ids = np.zeros(offsets[-1], np.int64)
            hit_ids[offsets[1:-1]] = 1
            np.cumsum(hit_ids, out=hit_ids)
            positions = (self._starts.take(keys) - offsets[:-1]).take(
                hit_ids
            ) + np.arange(len(hit_ids))
            candidates = self._listed.take(positions)
            diff_bits = queries.take(query_ids).take(hit_ids) ^ self._prints.take(
                candidates
            )
            matches = np.flatnonzero(np.bitwise_count(diff_bits) <= self._radius)
            pairs.append(
                np.unique(
                    query_ids[hit_ids[matches]] * len(self._prints)
                    + candidates[matches]
                )
            )
        return np.divmod(np.concatenate(pairs), len(self._prints))


def _compute_block_keys(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16) + np.tile(_BLOCK_BASES, len(fingerprints))
