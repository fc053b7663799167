"""Tests for suffix sorting against ``sorted``, and span removal against brute-force window counts."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from arpent.llm.substring_dedup import drop_repeated_spans
from arpent.llm.suffix_sort import sort_suffixes
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    to_sorted_tuples,
    generate_text,
    with_extra_columns,
)

BYTE_FRAGMENTS = [
    b"\x00" * 30,
    b"\xff" * 30,
    b"ab" * 20,
    b"a",
    b"b",
    b"\x80",
    bytes(range(50)),
]


@settings(max_examples=150, deadline=None, database=None)
@given(
    parts=st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=30),
    depth=st.sampled_from([1, 8, 13, 24, 25, 70]),
    buckets=st.integers(1, 3),
)
def test_suffixes_are_sorted_within_buckets(parts, depth, buckets):
    text = b"".join(parts) + b"z" * (depth + 2)
    bucket_offsets = np.array_split(np.arange(len(text) - depth + 1), buckets)
    bucket_sizes = np.array([len(offsets) for offsets in bucket_offsets])
    data = np.frombuffer(text, np.uint8)
    starts, is_tied = sort_suffixes(
        data, np.concatenate(bucket_offsets), bucket_sizes, depth
    )
    keys = [
        (n, text[i : i + depth])
        for n, offsets in enumerate(bucket_offsets)
        for i in offsets
    ]
    sorted_keys = sorted(keys)
    assert sorted(starts) == list(range(len(keys)))
    assert [keys[i] for i in starts] == sorted_keys
    assert is_tied.tolist() == [
        n > 0 and key == sorted_keys[n - 1] for n, key in enumerate(sorted_keys)
    ]


def reference_substring_dedup(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [text[i : i + length] for i in range(len(text) - length + 1)] for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows):
        mask = bytearray(len(text))
        for i, window in enumerate(doc_windows):
            if counts[window] > 1:
                mask[i : i + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        results.append(
            (
                doc_id,
                spans,
                bytes(b for b, is_removed in zip(text, mask) if not is_removed),
            )
        )
    return results


def corpus(length: int) -> list[tuple]:
    rng = random.Random(length)

    def random_letters(count: int) -> str:
        return "".join(rng.choices("abcdefgh", k=count))

    at_threshold = random_letters(length)
    below_threshold = random_letters(length - 1)
    infix = random_letters(3 * length // 4)
    affixes = [random_letters(length // 3) for _ in range(25)]
    adjacent_spans = random_letters(2 * length)
    return [
        *EDGE_CASE_ROWS,
        (1, f"é{at_threshold}x{below_threshold}1"),
        (2, f"Ã©{at_threshold}y{below_threshold}2"),
        (3, adjacent_spans),
        (4, f"{adjacent_spans[length:]}-{adjacent_spans[:length]}"),
        (5, "a" * length),
        (6, "b" * (length + 1)),
        (7, f"{random_letters(50)}{'To ' * length}{random_letters(50)}"),
        (8, below_threshold[: length // 2]),
        (9, below_threshold[length // 2 :] + "1"),
        (None, f"{generate_text(1, 25_000)} {generate_text(1, 300)}"),
        (10, generate_text(2, 200)),
        (10, generate_text(2, 200)),
        (10, generate_text(3, 200)),
        *(
            (n, infix.join(rng.choices(affixes, k=2)) + random_letters(30))
            for n in range(100, 160)
        ),
    ]


@pytest.mark.parametrize(
    ("length", "suffixes_per_sort"), [(400, 400_000), (400, 500), (20, 50)]
)
def test_drop_repeated_spans_matches_reference(spark, length, suffixes_per_sort):
    rows = corpus(length)
    docs = with_extra_columns(documents(spark, rows), "start", "spans", "kept")
    result = drop_repeated_spans(docs, length, suffixes_per_sort)
    assert result.columns == [*docs.columns, "removed"]
    deduped_rows = result.select("doc_id", "removed", "kept").collect()
    actual = [
        (doc_id, list(map(tuple, spans)), bytes(kept_bytes))
        for doc_id, spans, kept_bytes in deduped_rows
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        reference_substring_dedup(rows, length)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_spans(documents(spark, [])).collect() == []
