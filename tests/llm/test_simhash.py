"""Tests for SimHash fingerprints, edges and duplicate groups against an all-pairs comparison."""

import random

import pytest
import xxhash
from pyspark.sql.functions import lit

from arpent.llm.components import connected_components
from arpent.llm.simhash import (
    find_hamming_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, to_sorted_tuples, generate_text


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bits = [
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    ]
    return signed(sum(1 << bit for bit in bits))


def reference_component_roots(
    fingerprints: set[int], max_distance: int
) -> dict[int, int]:
    roots = {}
    for start in sorted(fingerprints):
        stack = [start] if start not in roots else []
        while stack:
            roots[current := stack.pop()] = start
            neighbours = (
                fp
                for fp in fingerprints
                if ((fp ^ current) % 2**64).bit_count() <= max_distance
            )
            stack.extend(fp for fp in neighbours if fp not in roots)
    return roots


def corpus() -> list[tuple]:
    long_text = generate_text(1, 4000)
    return [
        *EDGE_CASE_ROWS,
        *((n, f"{long_text} {generate_text(n, n)}") for n in range(1, 30)),
        *((n, "Two Words" if n % 2 else "two\twords") for n in range(100, 140)),
        *((n, generate_text(n, 30)) for n in range(200, 220)),
        (300, "É a b"),
        (301, "é a b"),
    ]


def reference_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    roots = reference_component_roots({fp for _, fp in fingerprints}, 2)

    def min_doc_id(root: int) -> int | None:
        return min(
            (i for i, fp in fingerprints if roots[fp] == root and i is not None),
            default=None,
        )

    return [(doc_id, fp, min_doc_id(roots[fp])) for doc_id, fp in fingerprints]


def test_duplicate_groups_match_all_pairs_reference(spark):
    rows = corpus()
    expected = reference_duplicate_groups(rows)
    actual = find_near_duplicate_groups(documents(spark, rows)).drop("text_hash")
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    assert len({fp for _, fp, group in expected if group == 1}) > 1


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = corpus()
    extra_columns = {
        name: lit("mine") for name in ("fingerprint", "text_hash", "first", "a.b")
    }
    docs = documents(spark, rows).withColumns(extra_columns)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = {(group, "mine") for _, _, group in reference_duplicate_groups(rows)}
    assert set(to_sorted_tuples(deduped_df.select("doc_id", "fingerprint"))) == expected
    assert deduped_df.filter("doc_id = 9005").count() == 1


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_hamming_edges_preserve_connected_components(spark, max_distance):
    rng = random.Random(max_distance)
    fingerprints = [rng.getrandbits(64) for _ in range(6)]
    for _ in range(120):
        flip_mask = sum(
            1 << bit for bit in rng.sample([*range(0, 64, 5), 63], rng.randint(1, 4))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints = set(map(signed, fingerprints))
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint bigint"
    )
    actual = dict(
        connected_components(
            find_hamming_edges(fingerprints_df, max_distance)
        ).collect()
    )
    roots = reference_component_roots(fingerprints, max_distance)
    assert actual == {fp: root for fp, root in roots.items() if fp != root}


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain_edges = [(n, n + 1) for n in range(40)]
    hub_edges = [(5000, n) for n in range(1000, 3000)]
    edges_df = spark.createDataFrame(
        [*chain_edges, *hub_edges, (7000, 7000), (None, 8000)], "a bigint, b bigint"
    )
    expected = dict.fromkeys(range(1, 41), 0) | dict.fromkeys(
        [*range(1001, 3000), 5000], 1000
    )
    assert dict(connected_components(edges_df).collect()) == expected


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
