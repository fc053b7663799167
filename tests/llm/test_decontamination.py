"""Tests for sliding SimHash and the Hamming index against brute force, and for leak detection."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from arpent.llm.decontamination import (
    ItemIndex,
    MatchConfig,
    drop_contaminated,
    find_leaks,
)
from arpent.llm.hamming import HammingIndex, SlidingSimHash
from tests.llm.corpus import EDGE_CASE_ROWS, documents, to_sorted_tuples, generate_text


def reference_similarity(item: str, text: str) -> float:
    def shingle_weights(words: list[str]) -> Counter:
        counts = Counter(zip(*(words[n:] for n in range(5))))
        return Counter(
            {
                shingle: n * len("".join(shingle).encode())
                for shingle, n in counts.items()
            }
        )

    item_weights = shingle_weights(item.split())
    size = len(item.split())
    words = text.split()
    windows = (
        shingle_weights(words[i : i + size])
        for i in range(max(len(words) - size, 0) + 1)
    )
    return max(
        (item_weights & window).total() / (item_weights | window).total()
        for window in windows
    )


@pytest.mark.parametrize("size", [1, 2, 7, 254, 255, 256, 700])
def test_sliding_simhash_matches_bitwise_majority_vote(size):
    hashes = np.random.default_rng(size).integers(2**64, size=900, dtype=np.uint64)
    hashes[:300] = 2**64 - 1
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    majority_bits = np.array(
        [2 * bits[i : i + size].sum(axis=0) > size for i in range(901 - size)]
    )
    expected = np.packbits(majority_bits).view(np.uint64)
    assert np.array_equal(SlidingSimHash(hashes, size).windows(size), expected)


@pytest.mark.parametrize("radius", [0, 3, 4, 11, 13])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=50, dtype=np.uint64)
    noise = np.packbits(rng.random((40_000, 64)) < (radius + 0.5) / 64).view(np.uint64)
    queries = rng.choice(fingerprints, 40_000) ^ noise
    expected = np.argwhere(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert np.array_equal(
        HammingIndex(fingerprints, radius).search(queries), expected.T
    )


@pytest.mark.parametrize("size_step", [1, 1.25])
def test_finds_most_edited_copies_with_exact_similarity(size_step):
    items = [generate_text(n, 50 + n % 30) for n in range(120)]
    texts = []
    for n, item in enumerate(items):
        words = item.split()
        words[7 * n % len(words)] = "other"
        texts.append(
            f"{generate_text(1000 + n, 20)} {' '.join(words)} {generate_text(2000 + n, 20)}"
        )
    leaks = ItemIndex(pa.array(items), MatchConfig(size_step=size_step)).leaks(
        pa.array(texts)
    )
    actual = {(text, item): similarity for text, item, similarity, _ in leaks}
    expected = {
        (n, n): reference_similarity(*pair) for n, pair in enumerate(zip(items, texts))
    }
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})
    assert min(actual.values()) >= 0.8
    assert len(actual) >= 0.9 * sum(
        similarity >= 0.8 for similarity in expected.values()
    )


def test_recall_is_high_just_above_similarity_threshold():
    items = [generate_text(n, 52 + n % 8) for n in range(1200)]
    texts = [
        " ".join([*item.split()[:25], "other", *item.split()[26:]]) for item in items
    ]
    expected = {
        (n, n)
        for n, pair in enumerate(zip(items, texts))
        if reference_similarity(*pair) >= 0.8
    }
    actual = {
        leak[:2]
        for leak in ItemIndex(pa.array(items), MatchConfig()).leaks(pa.array(texts))
    }
    assert actual <= expected and len(actual) >= 0.995 * len(expected) > 900


@pytest.mark.parametrize("size_step", [1, 1.25])
def test_finds_all_similar_texts_shorter_than_benchmark_item(size_step):
    items = [generate_text(n, n) for n in range(6, 80)]
    texts, expected = [None, ""], {}
    for n, item in enumerate(items):
        words = item.split()
        truncated = [words[:-trim] for trim in range(1, 17)] + [
            words[trim:] for trim in range(1, 17)
        ]
        for text in map(" ".join, [*truncated, words[2:-2], words[:5] + words[6:]]):
            if (similarity := reference_similarity(item, text)) >= 0.8:
                expected[len(texts), n, 0] = similarity
            texts.append(text)
    leaks = ItemIndex(pa.array(items), MatchConfig(size_step=size_step)).leaks(
        pa.array(texts)
    )
    actual = {
        (text, item, offset): similarity for text, item, similarity, offset in leaks
    }
    assert actual == pytest.approx(expected)


@pytest.mark.parametrize("block_bytes", [1 << 23, 2500])
def test_finds_leaks_among_edge_case_rows(spark, block_bytes):
    short = "fünf große kurze neue Wörter"
    medium = generate_text(1, 30)
    long = generate_text(2, 400)
    items = [
        (1, short),
        (2, medium),
        (2, medium),
        (None, long),
        (4, None),
        (5, ""),
        (6, "same row"),
    ]
    midpoint = len(medium) // 2
    contaminated_rows = [
        (1, f"{generate_text(3, 9)} {short.upper()}!"),
        (2, medium.replace(" ", ",\n")),
        (3, f"{generate_text(4, 150_000)} {medium}"),
        (None, f"{long} {medium}"),
        (5, short),
        (5, short),
    ]
    clean_rows = [
        *EDGE_CASE_ROWS,
        (6, medium[:midpoint]),
        (7, medium[midpoint:]),
        (8, generate_text(5, 500)),
    ]
    docs = documents(spark, contaminated_rows + clean_rows).withColumn(
        "item_id", lit("mine")
    )
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    actual = find_leaks(docs, benchmark, block_bytes=block_bytes).drop("text_hash")
    expected = [(1, 1, 9), (2, 2, 0), (3, 2, 150_000), (5, 1, 0), (5, 1, 0)]
    expected += [(None, None, 0), (None, 2, 400)]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc, item, 1.0, offset) for doc, item, offset in expected
    )
    assert to_sorted_tuples(drop_contaminated(docs, benchmark)) == to_sorted_tuples(
        (*r, "mine") for r in clean_rows
    )


def test_empty_input_returns_no_leaks(spark):
    benchmark = spark.createDataFrame(
        [(1, generate_text(1, 30))], "item_id bigint, text string"
    )
    assert find_leaks(documents(spark, []), benchmark).collect() == []
    assert (
        find_leaks(documents(spark, EDGE_CASE_ROWS), benchmark.limit(0)).collect() == []
    )
