"""Tests for bronze directory trees that preserve source headers, checked against Python's csv module."""

from hashlib import sha256

import pytest

from arpent.bronze import queries
from arpent.bronze.audits import audit_text_manifests
from arpent.bronze.manifests import read_text_manifests
from arpent.bronze.trees import ingest_whole_files, read_source_columns
from tests.support import (
    FIRST,
    connect_duckdb,
    list_data_files,
    departments,
    downloads,
    sort_rows,
    read_with_csv_module,
    collect_sorted_rows,
)


def national_files(data_dir):
    """Yield each file's partition values, content, status, header, records and records by department."""
    connection = connect_duckdb(data_dir)
    dep_codes = [
        dep for (dep,) in connection.sql("SELECT dep FROM departments").fetchall()
    ]
    files = connection.sql(
        "SELECT ingest_id, file_year, content FROM national_files"
    ).fetchall()
    for *partition, content in files:
        status, dep_column, header, records = read_with_csv_module(content)
        records_by_dep = {dep: [] for dep in dep_codes if status == "ok"}
        for row in (dict(zip(header, record)) for record in records):
            records_by_dep.get(row.get(dep_column, "").strip(), []).append(row)
        yield partition, content, status, header, records, records_by_dep


def test_ingest_report_covers_stored_and_rejected_files(spark, either_dir):
    expected = []
    for partition, content, status, header, records, records_by_dep in national_files(
        either_dir
    ):
        size_and_checksum = len(content), sha256(content).hexdigest()
        for dep, dep_records in records_by_dep.items():
            path = "ingest={}/year={}/dep={}/manifest.txt".format(*partition, dep)
            counts = len(records), len(dep_records)
            expected.append(
                (
                    *partition,
                    dep,
                    status,
                    "|".join(header),
                    path,
                    *size_and_checksum,
                    *counts,
                )
            )
        if status != "ok":
            truncated_header = "|".join(header[:40]) or None
            expected.append(
                (
                    *partition,
                    None,
                    status,
                    truncated_header,
                    None,
                    *size_and_checksum,
                    None,
                    None,
                )
            )
    report_df = queries.ingest_national_files(spark, either_dir)
    assert collect_sorted_rows(
        report_df.drop("dep_size_bytes", "dep_sha256")
    ) == sort_rows(expected)


def test_source_columns_round_trip_unchanged(spark, odd_dir):
    expected = []
    for partition, _, _, header, _, records_by_dep in national_files(odd_dir):
        column_aliases = queries.DEFAULT_SOURCE_COLUMNS.values()
        columns = [
            next((name for name in aliases if name in header), None)
            for aliases in column_aliases
        ]
        for dep, dep_records in records_by_dep.items():
            expected += [
                (*partition, dep, *(record.get(c) or None for c in columns))
                for record in dep_records
            ]
    assert collect_sorted_rows(
        queries.bronze_source_columns(spark, odd_dir)
    ) == sort_rows(expected)


def test_large_department_is_split_into_multiple_files_with_headers(spark, tmp_path):
    header = ["n", "N", "code_departement", "status"]
    csv_text = ",".join(header) + "".join(f"\n{n},x,01," for n in range(25))
    for _ in range(2):
        departments_df = departments(spark, "01", "40")
        files_df = downloads(spark, csv_text)
        report_df = ingest_whole_files(
            files_df, departments_df, str(tmp_path), records_per_file=10
        )

    *parts, header_only_part = (file.read_bytes() for file in list_data_files(tmp_path))
    assert [read_with_csv_module(part)[2] for part in (*parts, header_only_part)] == [
        header
    ] * 4
    expected_sizes = [("01", sum(map(len, parts))), ("40", len(header_only_part))]
    assert collect_sorted_rows(report_df, "dep", "dep_size_bytes") == expected_sizes
    assert collect_sorted_rows(report_df, "dep", "dep_sha256")[1] == (
        "40",
        sha256(header_only_part).hexdigest(),
    )
    audit_df = audit_text_manifests(read_text_manifests(spark, str(tmp_path)))
    assert collect_sorted_rows(audit_df, "dep", "status") == [
        ("01", "ok"),
        ("40", "nothing_kept"),
    ]

    stored_df = read_source_columns(spark, str(tmp_path))
    assert stored_df.columns == ["ingest_id", "file_year", "dep", *sorted(header)]
    expected = [(FIRST, 2024, "01", "x", "01", str(n), None) for n in range(25)]
    assert collect_sorted_rows(stored_df) == sort_rows(expected)


def test_multiple_files_for_same_year_are_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="several files"):
        ingest_whole_files(
            downloads(spark, "a", "b"), departments(spark, "40"), str(tmp_path)
        )
