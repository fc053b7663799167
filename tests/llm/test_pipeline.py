"""Tests that each corpus pipeline stage removes only the test data it targets."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from arpent.llm.frames import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

ITEM = generate_text(1000, 30)
FOOTER = "All rights reserved by nobody at all"
BENCHMARK_TEXT = "\n".join(
    generate_text(1001 + n, n_words) for n, n_words in enumerate([6, 25, 7])
)
# The toxic term is synthetic test data.
TOXIC_ROWS = [(n, f"grok {generate_text(n, 40)} grok") for n in range(200, 220)]
ROWS = [
    *((n, generate_text(n, 60)) for n in range(100)),
    *TOXIC_ROWS,
    *((n, f"{generate_text(n, 60)}\n{FOOTER}") for n in (300, 301, 302)),
    (400, generate_text(7, 60).replace(" ", "\t")),
    (500, f"{generate_text(500, 50)} {ITEM}"),
    *(
        (n, f"{generate_text(n, 30)} {BENCHMARK_TEXT} {generate_text(2 * n + 9, 30)}")
        for n in (501, 502, 503)
    ),
    (600, generate_text(600, 50_000)),
    *EDGE_CASE_ROWS,
]


def write_input_tables(spark, data_dir, rows):
    extra_columns = {
        "n_chars": length("text").cast("bigint"),
        "lang": lit(None).cast("string"),
    }
    conflicting_names = ["label", "n_lines", "fingerprint", "item_id", "token_ids"]
    extra_columns |= dict.fromkeys(conflicting_names, lit("mine"))
    docs = documents(spark, rows).withColumns(extra_columns)
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = docs.select(
        "doc_id", col("text").contains("grok").cast("int").alias("toxic")
    )
    labels.write.parquet(f"{data_dir}/labels.parquet")
    benchmark = documents(spark, [(1, ITEM), (2, BENCHMARK_TEXT)]).toDF(
        "item_id", "text"
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return docs


def test_each_stage_removes_only_targeted_data(spark, tmp_path):
    docs = write_input_tables(spark, tmp_path, ROWS)
    input_dtypes = docs.dtypes
    remaining_ids = {doc_id for doc_id, _ in ROWS}
    dropped_by_stage = []
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        rows = docs.collect()
        assert docs.dtypes == input_dtypes and {row.n_lines for row in rows} == {"mine"}
        dropped_by_stage.append(remaining_ids - {row.doc_id for row in rows})
        remaining_ids -= dropped_by_stage[-1]

    assert dropped_by_stage == [
        set(dict(TOXIC_ROWS)),
        set(),
        {400, 9002, 9003},
        {500, 501, 502, 503},
    ]
    assert [row.doc_id for row in rows if FOOTER in (row.text or "")] == [302]
    assert all(row.n_chars == len(row.text) for row in rows if row.text)
    encoded = tokenize(spark, docs, str(tmp_path)).collect()
    assert Counter(row.doc_id for row in encoded) == Counter([*remaining_ids, 9004])
    assert all(row.lossless for row in encoded)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_pipeline_handles_empty_input_and_null_text(spark, tmp_path, rows):
    write_input_tables(spark, tmp_path, rows)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == [
        (1, [], 0, True)
    ] * len(rows)
