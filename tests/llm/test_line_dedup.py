"""Tests for line deduplication against a reference, and for compacting and resuming the index."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from arpent.llm.line_dedup import LineIndex, drop_common_lines, hash_lines
from tests.llm.corpus import EDGE_CASE_ROWS, documents, to_sorted_tuples, generate_text


def reference_line_dedup(rows: list[tuple], min_documents: int) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(-1e99 if doc_id is None else doc_id)

    def should_keep(line: str, doc_id: int | None) -> bool:
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < 20
            or len(doc_ids) < min_documents
            or doc_id == max(doc_ids)
        )

    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(line, doc_id)]
        results.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return results


def corpus() -> list[tuple]:
    rng = random.Random(3)
    shared_lines = [generate_text(n, 6) for n in range(60)] + [
        "",
        "é" * 19,
        "é" * 20,
        "É" * 20,
    ]
    formatters = [str, str.upper, " \t{}\r".format]

    def random_text() -> str:
        return "\n".join(
            rng.choice(formatters)(line) for line in rng.choices(shared_lines, k=5)
        )

    hot_line = "a line that a third of all documents have"
    return [
        *EDGE_CASE_ROWS,
        *((n, random_text()) for n in range(-5, 40)),
        *(
            (n, f"{hot_line}\n{generate_text(n, 9)}\n{hot_line}")
            for n in range(100, 130)
        ),
        (None, hot_line),
        (100, f"\n{hot_line}\n"),
        (50, "\n".join([hot_line, "short"] * 20_000)),
    ]


@pytest.mark.parametrize(("batches", "min_documents"), [(1, 3), (4, 3), (3, 2)])
def test_drop_common_lines_matches_reference(spark, batches, min_documents):
    rows = corpus()
    actual = drop_common_lines(
        documents(spark, rows), min_documents=min_documents, batches=batches
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        reference_line_dedup(rows, min_documents)
    )


def test_preserves_extra_columns(spark):
    extra_columns = {
        name: lit("mine") for name in ("line", "position", "positions", "n_lines")
    }
    docs = documents(spark, [(n, "x" * 20) for n in range(3)]).withColumns(
        extra_columns
    )
    actual = drop_common_lines(docs, batches=1)
    assert actual.columns == [*docs.columns, "n_dropped"]
    assert to_sorted_tuples(actual)[0] == (0, "", "mine", "mine", "mine", 1, 1)


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(documents(spark, [])).collect() == []


def test_index_compacts_runs_and_resumes_from_disk(spark, tmp_path):
    def make_batch(batch_id: int):
        text = f"{generate_text(batch_id, 9)}\n{generate_text(batch_id + 1, 9)}"
        return hash_lines(documents(spark, [(batch_id, text)]))

    index = LineIndex(spark, str(tmp_path), buckets=2, fanout=2)
    assert [index.add(make_batch(batch_id)).count() for batch_id in range(5)] == [
        2,
        1,
        1,
        1,
        1,
    ]
    (tmp_path / "level0-batches5to5-buckets2-unfinished").mkdir()

    resumed = LineIndex(spark, str(tmp_path), buckets=7, fanout=2)
    assert [(run.level, run.first, run.last) for run in resumed.runs] == [
        (2, 0, 3),
        (0, 4, 4),
    ]
    assert resumed.buckets == 2
    assert resumed.add(make_batch(2)).isEmpty()
    assert sorted(row.doc_id for row in resumed.entries().collect()) == [
        0,
        0,
        1,
        2,
        3,
        4,
    ]

    left_df, right_df = (run.entries for run in resumed.runs)
    joined_df = left_df.join(right_df.hint("merge"), "line_hash", "left_anti")
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
