"""Detect benchmark contamination using SimHash candidate generation and exact verification.

Item-sized windows slide over the word shingles of every document. A window whose fingerprint is
within a Hamming radius of an item's is a candidate, and is verified by the weighted Jaccard
similarity of their shingles. A document that is shorter than an item may contain no such window,
so it is a candidate if it contains one of the item's rarest shingles. Documents are scanned within
their partitions and never shuffled.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    concat_ws,
    element_at,
    explode,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from arpent.llm.batches import (
    hash_pairs,
    hash_words,
    lengths_to_offsets,
    iter_batch_slices,
    expand_runs,
)
from arpent.llm.frames import row_key, materialize, exclude_rows
from arpent.llm.hamming import HammingIndex, SlidingSimHash
from arpent.llm.text import lines, words

_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_SLICE_BYTES = 1 << 17
_FILTER_BITS = 22
_LEAK_SCHEMA = "doc_id bigint, text_hash bigint, item_id bigint, similarity double, first_word bigint"


@dataclass(frozen=True)
class MatchConfig:
    """Parameters for matching a document window to a benchmark item.

    Words are case-insensitive runs of letters and digits. Shingles are weighted by their total word
    length, so sequences of short, common words count least. Exact copies are always found. An
    edited copy is found if its fingerprint differs by at most ``radius`` bits; a similarity of 0.8
    corresponds to about 10 bits. A text that is shorter than the item is always found if it meets
    ``min_similarity``.

    Items whose lengths are within a factor of ``size_step`` share a window size, and are indexed by
    their first and last window of that size. With a step of 1, each length has its own window size.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 15
    size_step: float = 1.25

    def window_size(self, num_shingles: int) -> int:
        """Return the window size used to search for an item with ``num_shingles`` shingles."""
        size = 1
        while (next_size := max(size + 1, int(size * self.size_step))) <= num_shingles:
            size = next_size
        return size


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_bytes: int = 1 << 23,
) -> DataFrame:
    """Return ``(doc_id, text_hash, item_id, similarity, first_word)`` for each item found in a row.

    ``benchmark_df`` has columns ``(item_id, text)``. It is broadcast in blocks of about
    ``block_bytes``, and each block costs one scan of the documents. ``first_word`` is the word
    offset of the best-matching window, with ties going to the earliest.

    Items and documents that are null or shorter than one shingle never match. Items are
    deduplicated, while duplicate documents are each reported. Texts are never truncated, null ids
    are preserved, other columns are ignored, and the result is empty if either input is empty.
    """
    items_df = benchmark_df.select(col("item_id").cast("bigint"), "text").dropna(
        subset="text"
    )
    items_df = materialize(items_df.distinct())
    # The index overhead per item is roughly equivalent to 500 bytes of text.
    estimated_bytes = items_df.agg(F.sum(octet_length("text") + 500)).first()[0] or 1
    num_blocks = ceil(estimated_bytes / block_bytes)
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    texts_df = docs_df.select(*row_key(), "text")
    leak_dfs = (
        _scan_for_leaks(texts_df, items_df.filter(block_id == n).toArrow(), config)
        for n in range(num_blocks)
    )
    return reduce(DataFrame.unionByName, leak_dfs)


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows in which :func:`find_leaks` finds a benchmark item, preserving all columns."""
    return exclude_rows(docs_df, find_leaks(docs_df, benchmark_df, config))


def add_fragments(benchmark_df: DataFrame, min_words: int = 10) -> DataFrame:
    """Add rows for the item fragments that can remain in a document after common-line removal.

    A leaked item often has its inner lines removed as common, while its first and last lines remain
    because they run into the surrounding text. Each line, and the first and last lines combined,
    are therefore added under the item's id if they have at least ``min_words`` words.
    """
    item_lines = lines("text")
    outer_lines = when(
        F.size(item_lines) > 2,
        concat_ws("\n", item_lines[0], element_at(item_lines, -1)),
    )
    fragments = F.filter(
        array_append(item_lines, outer_lines),
        lambda part: F.size(words(part)) >= min_words,
    )
    return benchmark_df.withColumn(
        "text", explode(array_append(fragments, col("text")))
    )


class Shingles:
    """The word shingles of a batch of texts as flat arrays, including any that span two texts."""

    def __init__(self, texts: pa.Array, size: int):
        hashed_words = hash_words(
            pc.replace_substring(pc.utf8_lower(texts), "ß", "ss"), _IS_WORD_BYTE
        )
        count = max(len(hashed_words.hashes) - size + 1, 0)
        self.hashes = reduce(
            hash_pairs, (hashed_words.hashes[n : n + count] for n in range(size))
        )
        cum_lengths = lengths_to_offsets(hashed_words.lengths)
        self.weights = cum_lengths[size:] - cum_lengths[:count]
        self.starts = hashed_words.offsets[:-1]
        self.ends = np.maximum(hashed_words.offsets[1:] - size + 1, self.starts)

    def between(self, start: int, end: int) -> list[tuple[int, int]]:
        """Return ``(hash, weight)`` for each shingle in ``[start, end)``."""
        return list(
            zip(self.hashes[start:end].tolist(), self.weights[start:end].tolist())
        )

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle count and total shingle weight of each text."""
        cum_weights = lengths_to_offsets(self.weights)
        weights = cum_weights.take(self.ends, mode="clip") - cum_weights.take(
            self.starts, mode="clip"
        )
        return self.ends - self.starts, weights


class ShortTextIndex:
    """An inverted index that uses prefix filtering to find candidate items longer than a text.

    A matching text must contain at least ``min_similarity`` of the item's weight. Each item is
    indexed by its rarest shingles until their weight exceeds the share that may be missing, so any
    matching text contains at least one of them.
    """

    def __init__(self, items: Shingles, min_similarity: float):
        self._counts, weights = items.totals()
        self._needed = np.floor(min_similarity * weights)
        item_idx, position = expand_runs(self._counts)
        shingle_idx = items.starts[item_idx] + position
        _, inverse, frequency = np.unique(
            items.hashes[shingle_idx], return_inverse=True, return_counts=True
        )
        shingle_idx = shingle_idx[np.lexsort((frequency[inverse], item_idx))]
        prefix_weights = (
            lengths_to_offsets(items.weights[shingle_idx])[:-1]
            - lengths_to_offsets(weights)[item_idx]
        )
        in_prefix = prefix_weights <= (weights - self._needed)[item_idx]
        hashes = items.hashes[shingle_idx[in_prefix]]
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._owners = item_idx[in_prefix][order]

    def search(self, shingles: Shingles) -> np.ndarray:
        """Return the distinct ``(text index, item index)`` candidate pairs to verify."""
        counts, weights = shingles.totals()
        text_idx, position = expand_runs(
            np.where(counts < self._counts.max(initial=0), counts, 0)
        )
        hashes = shingles.hashes[shingles.starts[text_idx] + position]
        match_starts = self._hashes.searchsorted(hashes)
        query_idx, position = expand_runs(
            self._hashes.searchsorted(hashes, "right") - match_starts
        )
        text_idx = text_idx[query_idx]
        item_idx = self._owners[match_starts[query_idx] + position]
        is_candidate = (counts[text_idx] < self._counts[item_idx]) & (
            weights[text_idx] >= self._needed[item_idx]
        )
        return np.unique(np.stack([text_idx, item_idx], axis=1)[is_candidate], axis=0)


class ItemIndex:
    """An index of benchmark item fingerprints, with one Hamming index per window size."""

    def __init__(self, texts: pa.Array, config: MatchConfig):
        self._matching = config
        self._items = items = Shingles(texts, config.shingle_words)
        fingerprints_by_size = defaultdict(dict)
        for item_idx in np.flatnonzero(items.ends > items.starts).tolist():
            hashes = items.hashes[items.starts[item_idx] : items.ends[item_idx]]
            size = config.window_size(len(hashes))
            fingerprints_by_size[size][item_idx] = SlidingSimHash(hashes, size).windows(
                size
            )[[0, -1]]
        self._counts, self._weights = items.totals()
        self._owners = {
            size: np.repeat(list(fingerprints), 2)
            for size, fingerprints in fingerprints_by_size.items()
        }
        self._indexes = {
            size: HammingIndex(
                np.concatenate(list(fingerprints.values())), config.radius
            )
            for size, fingerprints in fingerprints_by_size.items()
        }
        self._short_texts = ShortTextIndex(items, config.min_similarity)
        self._in_items = np.zeros(1 << _FILTER_BITS, bool)
        self._in_items[items.hashes >> (64 - _FILTER_BITS)] = True

    def leaks(self, texts: pa.Array) -> Iterator[tuple[int, int, float, int]]:
        """Yield ``(text index, item index, similarity, first word)`` for each verified match."""
        shingles = Shingles(texts, self._matching.shingle_words)
        for (text_idx, item_idx), starts in self._candidates(shingles).items():
            item_shingles = self._items.between(
                self._items.starts[item_idx], self._items.ends[item_idx]
            )
            text_start, text_end = int(shingles.starts[text_idx]), int(
                shingles.ends[text_idx]
            )
            windows = (
                (similarity, start + offset - text_start)
                for start, stop in _merge_candidate_ranges(
                    sorted(starts), len(item_shingles), text_start, text_end
                )
                for offset, similarity in _iter_window_similarities(
                    item_shingles, shingles.between(start, stop)
                )
            )
            similarity, first_word = max(windows, key=lambda window: window[0])
            if similarity >= self._matching.min_similarity:
                yield text_idx, item_idx, similarity, first_word

    def _candidates(self, shingles: Shingles) -> dict[tuple[int, int], set[int]]:
        simhash = SlidingSimHash(shingles.hashes, max(self._indexes, default=1))
        filter_hits = self._in_items[shingles.hashes >> (64 - _FILTER_BITS)]
        cum_hit_weights = lengths_to_offsets(shingles.weights * filter_hits)
        candidates = defaultdict(set)
        for size, index in self._indexes.items():
            starts, fingerprint_indices = index.search(simhash.windows(size))
            text_indices = shingles.starts.searchsorted(starts, "right") - 1
            item_indices = self._owners[size][fingerprint_indices]
            in_bounds = starts + size <= shingles.ends[text_indices]
            is_candidate = in_bounds & self._may_be_similar(
                cum_hit_weights, item_indices, starts
            )
            for text_idx, item_idx, start in np.stack(
                [text_indices, item_indices, starts], axis=1
            )[is_candidate].tolist():
                candidates[text_idx, item_idx].add(start)
        for text_idx, item_idx in self._short_texts.search(shingles).tolist():
            candidates[text_idx, item_idx].add(int(shingles.starts[text_idx]))
        return candidates

    def _may_be_similar(
        self, cum_hit_weights: np.ndarray, item_indices: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Check whether an upper bound on each candidate's similarity reaches ``min_similarity``.

        The bound uses the weight of the shingles around each start that may belong to any item, so
        only false positives are pruned.
        """
        counts = self._counts[item_indices]
        bounds = np.stack([starts - counts, starts + 2 * counts])
        low, high = cum_hit_weights.take(bounds, mode="clip")
        return (high - low) / self._weights[
            item_indices
        ] >= self._matching.min_similarity


def _scan_for_leaks(
    texts_df: DataFrame, items: pa.Table, config: MatchConfig
) -> DataFrame:
    broadcast_items = texts_df.sparkSession.sparkContext.broadcast(items)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, item_texts = (
            column.combine_chunks() for column in broadcast_items.value.columns
        )
        index = ItemIndex(item_texts, config)
        for batch in batches:
            matches = [
                (batch_slice.start + text_idx, *leak)
                for batch_slice in iter_batch_slices(batch["text"], _SLICE_BYTES)
                for text_idx, *leak in index.leaks(batch["text"][batch_slice])
            ]
            if matches:
                row_idx, item_idx, similarity, first_word = map(pa.array, zip(*matches))
                leaks = batch.drop_columns("text").take(row_idx)
                leaks = leaks.append_column("item_id", item_ids.take(item_idx))
                leaks = leaks.append_column("similarity", similarity)
                yield leaks.append_column("first_word", first_word)

    return texts_df.mapInArrow(scan_partition, _LEAK_SCHEMA)


def _merge_candidate_ranges(
    starts: Sequence[int], size: int, text_start: int, text_end: int
) -> list[list[int]]:
    """Return disjoint text ranges covering every window of ``size`` that overlaps a candidate."""
    ranges = []
    for start in starts:
        low = max(start - size, text_start)
        high = min(start + 2 * size, text_end)
        if ranges and low <= ranges[-1][1]:
            ranges[-1][1] = high
        else:
            ranges.append([low, high])
    return ranges


def _iter_window_similarities(
    item: Sequence[tuple], text: Sequence[tuple]
) -> Iterator[tuple[int, float]]:
    """Yield the start of each item-sized window and its weighted Jaccard similarity to the item."""
    unmatched_counts = Counter(item)
    shared_weight = 0
    total_weight = sum(weight for _, weight in item)
    for end, incoming in enumerate(text, 1):
        total_weight += incoming[1]
        shared_weight += incoming[1] * (unmatched_counts[incoming] > 0)
        unmatched_counts[incoming] -= 1
        if end > len(item):
            outgoing = text[end - len(item) - 1]
            unmatched_counts[outgoing] += 1
            total_weight -= outgoing[1]
            shared_weight -= outgoing[1] * (unmatched_counts[outgoing] > 0)
        if end >= min(len(item), len(text)):
            yield max(end - len(item), 0), shared_weight / (
                total_weight - shared_weight
            )
