"""Tests for bronze ingestion and audits of raw lines."""

import gzip
from hashlib import sha256

from pyspark.sql.functions import explode, lit, sequence

from arpent.bronze import expected_sql, queries
from arpent.bronze.audits import (
    audit_text_manifests,
    estimate_distinct_counts,
    compute_scope_fingerprints,
)
from arpent.schemas import RAW_FIELDS
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    departments,
    downloads,
    sort_rows,
    make_raw_lines_df,
    collect_sorted_rows,
)


def test_scope_change_detection_matches_row_level_comparison(spark, either_dir):
    result = queries.scope_fingerprints(spark, either_dir).drop("fingerprint")
    assert_matches_sql(result, connect_duckdb(either_dir), expected_sql.SCOPE_CHANGES)


def test_fingerprint_ignores_row_order_but_not_duplicates_nulls_or_field_boundaries(
    spark,
):
    line_a = {"code_commune": "ab", "nom_commune": None}
    line_b = {"type_local": None}
    ingests = [
        [line_a, line_a, line_b],
        [
            line_b,
            line_a,
            line_a | {"id_mutation": "renumbered", "code_departement": " 40"},
        ],
        [line_a, line_b, line_b],
        [line_a, line_a | {"nom_commune": ""}, line_b],
        [line_a, {"code_commune": None, "nom_commune": "ab"}, line_b],
        [line_a, {"code_commune": "a", "nom_commune": "b"}, line_b],
    ]
    lines = [
        line | {"ingest_id": str(n)}
        for n, ingest in enumerate(ingests)
        for line in ingest
    ]
    result = compute_scope_fingerprints(
        make_raw_lines_df(spark, *lines), departments(spark, "40")
    )
    baseline, *others = (
        value for _, value in collect_sorted_rows(result, "ingest_id", "fingerprint")
    )
    assert baseline == others[0] and len(set(others)) == len(others)


def test_approx_distinct_counts_are_within_tolerance(spark, either_dir):
    exact = sort_rows(
        connect_duckdb(either_dir).sql(expected_sql.EXACT_DISTINCT_DEEDS).fetchall()
    )
    estimated = collect_sorted_rows(queries.approx_distinct_deeds(spark, either_dir))
    assert [row[:4] for row in estimated] == [row[:4] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        for estimate, exact_count in zip(estimated_row[4:], exact_row[4:]):
            assert abs(estimate - exact_count) <= max(0.05 * exact_count, 3)


def test_approx_distinct_counts_handle_high_cardinality_and_all_null_columns(spark):
    deed_ids = explode(sequence(lit(1), lit(200_000)).cast("array<string>"))
    lines_df = make_raw_lines_df(spark, {"id_parcelle": None}).withColumn(
        "id_mutation", deed_ids
    )
    for row in estimate_distinct_counts(lines_df, departments(spark, "40")).collect():
        assert abs(row.deed_count - 200_000) <= 10_000 and row.parcel_count == 0
