"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) for the buckets of a single task.

Multikey quicksort orders suffixes by their first few bytes. Groups that are still tied have long
common prefixes, which quicksort would rescan at every level. They are sorted with blind tries,
which compare each suffix with only one other. Both steps are vectorised across all groups.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from arpent.llm.batches import sliding_uint64, lengths_to_offsets, expand_runs

SHALLOW_DEPTH = 24

_COMPARISONS_PER_CHUNK = 2048


class SuffixArray(NamedTuple):
    """Suffix start offsets in sorted order, and whether each suffix equals the previous one."""

    starts: np.ndarray
    tied: np.ndarray


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, bucket_sizes: np.ndarray, depth: int
) -> SuffixArray:
    """Sort each bucket of ``starts`` by the next ``depth`` bytes, which must lie in ``data``."""
    shallow_depth = min(SHALLOW_DEPTH, depth)
    starts, group_offsets, sizes = _multikey_quicksort(
        data, starts, bucket_sizes, shallow_depth
    )
    group_idx, positions = expand_runs(sizes)
    deep_idx = group_offsets[group_idx] + positions
    ranks = _BlindTries(data, starts[deep_idx], sizes, depth).ranks()
    order = np.argsort(ranks, kind="stable")
    starts[deep_idx] = starts[deep_idx][order]
    tied = np.zeros(len(starts), bool)
    tied[deep_idx[1:]] = np.diff(ranks[order]) == 0
    return SuffixArray(starts, tied)


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort by 8-byte keys. Return the sorted starts and the offset and size of each tied group."""
    key_at = sliding_uint64(data, ">").astype(np.uint64)
    rng = np.random.default_rng(0)
    result = np.empty_like(starts)
    final_sizes = np.zeros(len(starts), np.int64)
    group_offsets = lengths_to_offsets(sizes)[:-1]
    prefix_lengths = np.zeros(len(sizes), np.int64)
    while len(starts):
        group_done = (sizes == 1) | (prefix_lengths + 8 > depth)
        suffix_done = np.repeat(group_done, sizes)
        group_idx, positions = expand_runs(sizes[group_done])
        result[group_offsets[group_done][group_idx] + positions] = starts[suffix_done]
        final_sizes[group_offsets[group_done]] = sizes[group_done]
        starts = starts[~suffix_done]
        group_offsets = group_offsets[~group_done]
        sizes = sizes[~group_done]
        prefix_lengths = prefix_lengths[~group_done]

        keys = key_at[starts + np.repeat(prefix_lengths, sizes)]
        bounds = lengths_to_offsets(sizes)[:-1]
        pivot_idx = bounds + (rng.random(len(sizes)) * sizes).astype(np.int64)
        pivots = np.repeat(keys[pivot_idx], sizes)
        masks = [keys < pivots, keys == pivots, keys > pivots]
        n_less, n_equal = (
            np.add.reduceat(mask, bounds, dtype=np.int64) for mask in masks[:2]
        )
        starts = starts[np.concatenate([np.flatnonzero(mask) for mask in masks])]
        sizes = np.concatenate([n_less, n_equal, sizes - n_less - n_equal])
        non_empty = np.flatnonzero(sizes)
        group_offsets = np.concatenate(
            [group_offsets, group_offsets + n_less, group_offsets + n_less + n_equal]
        )[non_empty]
        prefix_lengths = np.concatenate(
            [prefix_lengths, prefix_lengths + 8, prefix_lengths]
        )[non_empty]
        sizes = sizes[non_empty]
    group_offsets = np.flatnonzero(final_sizes > 1)
    return result, group_offsets, final_sizes[group_offsets]


class _BlindTries:
    """One binary trie per group of suffixes, whose nodes store only the index of the bit to test.

    A search follows the suffix's bits to a leaf without checking the skipped bits. One comparison
    with that leaf then gives the actual branching point, or shows that the suffixes are equal.

    ``_links`` stores the two children of node n at 2n and 2n + 1, followed by the roots. A link to
    the leaf of suffix s is encoded as ``~s``, which is negative.
    """

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, depth: int
    ):
        self._data = data
        self._starts = starts
        self._depth = depth
        self._bits = np.unpackbits(data)
        group_idx, positions = expand_runs(sizes)
        self._tested = np.zeros(len(starts), np.int64)
        self._links = np.concatenate(
            [np.zeros(2 * len(starts), np.int64), ~lengths_to_offsets(sizes)[:-1]]
        )
        self._roots = 2 * len(starts) + group_idx
        self._twins = np.arange(len(starts))
        self._nodes = 0
        # Each link accepts one new node per round, so the batch size grows with the trie size.
        n_queued, pending = 1, np.zeros(0, np.int64)
        while len(pending) or n_queued < sizes.max(initial=0):
            active_groups = np.flatnonzero(sizes > n_queued)
            batch_groups, batch_positions = expand_runs(
                np.minimum(sizes[active_groups] - n_queued, n_queued // 3 + 1)
            )
            batch = (
                lengths_to_offsets(sizes)[active_groups][batch_groups]
                + n_queued
                + batch_positions
            )
            pending = self._insert(np.concatenate([pending, batch]))
            n_queued = min(n_queued + n_queued // 3 + 1, len(starts))

    def ranks(self) -> np.ndarray:
        """Return the rank of each suffix's leaf in a left-to-right traversal of all tries."""
        children = self._links[: 2 * self._nodes].reshape(-1, 2)
        roots = self._links[2 * len(self._starts) :]
        levels = [roots[roots >= 0]]
        while len(levels[-1]):
            next_level = children[levels[-1]].ravel()
            levels.append(next_level[next_level >= 0])
        # Following the link encoding, nodes index these arrays from the front, leaves from the back.
        leaf_counts, leaves_before = np.ones(
            (2, self._nodes + len(self._starts)), np.int64
        )
        for nodes in reversed(levels):
            leaf_counts[nodes] = (
                leaf_counts[children[nodes, 0]] + leaf_counts[children[nodes, 1]]
            )
        leaves_before[roots] = lengths_to_offsets(leaf_counts[roots])[:-1]
        for nodes in levels:
            left, right = children[nodes].T
            leaves_before[left], leaves_before[right] = (
                leaves_before[nodes],
                leaves_before[nodes] + leaf_counts[left],
            )
        return leaves_before[~self._twins]

    def _insert(self, suffixes: np.ndarray) -> np.ndarray:
        """Insert suffixes and return those to retry because another suffix took the same link."""
        leaves = ~self._links[
            self._descend(suffixes, np.full(len(suffixes), 8 * self._depth))
        ]
        branch_bits = self._first_different_bit(suffixes, leaves)
        is_duplicate = branch_bits < 0
        self._twins[suffixes[is_duplicate]] = leaves[is_duplicate]
        suffixes = suffixes[~is_duplicate]
        branch_bits = branch_bits[~is_duplicate]
        links, insert_idx = np.unique(
            self._descend(suffixes, branch_bits), return_index=True
        )
        nodes = self._nodes + np.arange(len(insert_idx))
        sides = self._bits[
            8 * self._starts[suffixes[insert_idx]] + branch_bits[insert_idx]
        ]
        self._tested[nodes] = branch_bits[insert_idx]
        self._links[2 * nodes + sides] = ~suffixes[insert_idx]
        self._links[2 * nodes + 1 - sides] = self._links[links]
        self._links[links] = nodes
        self._nodes += len(nodes)
        return np.delete(suffixes, insert_idx)

    def _descend(self, suffixes: np.ndarray, bit_limits: np.ndarray) -> np.ndarray:
        """Return each suffix's first link to a leaf, or to a node testing a bit >= its limit."""
        links = self._roots[suffixes]
        bit_offsets = 8 * self._starts[suffixes]
        active = np.arange(len(suffixes))
        while len(active):
            nodes = self._links[links[active]]
            tested_bits = self._tested[nodes]
            descending = np.flatnonzero(
                (nodes >= 0) & (tested_bits < bit_limits[active])
            )
            active = active[descending]
            links[active] = (
                2 * nodes[descending]
                + self._bits[bit_offsets[active] + tested_bits[descending]]
            )
        return links

    def _first_different_bit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the first differing bit of each suffix pair, or -1 if equal to the full depth."""
        prefixes = sliding_window_view(self._data, self._depth)
        left = self._starts[left]
        right = self._starts[right]
        byte_idx = np.empty(len(left), np.int64)
        for start in range(0, len(left), _COMPARISONS_PER_CHUNK):
            chunk = slice(start, start + _COMPARISONS_PER_CHUNK)
            byte_idx[chunk] = (prefixes[left[chunk]] != prefixes[right[chunk]]).argmax(
                axis=1
            )
        diff_bits = self._data[left + byte_idx] ^ self._data[right + byte_idx]
        bit_length = np.frexp(diff_bits.astype(np.float32))[1]
        return np.where(diff_bits > 0, 8 * byte_idx + 8 - bit_length, -1)
