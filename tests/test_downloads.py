"""Test the gzip CSV reader against Python's csv module. The corrupt files are synthetic."""

import gzip
import io
import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.errors import PySparkException

from arpent.bronze import queries
from arpent.schemas import RAW_FIELDS
from arpent.settings import STREAMED_SCHEMES
from arpent.sources.downloads import (
    validate_files,
    detect_header_drift,
    read_downloads,
    read_records,
    scan_files,
    get_rejected_files,
)
from arpent.sources.inflate import BLOCK_CHARS, read_file
from tests.support import (
    configured,
    connect_duckdb,
    make_gzipped_csv,
    downloads,
    sort_rows,
    read_with_csv_module,
    collect_sorted_rows,
    read_source_records,
)


def expected_file_check(file_id, content):
    status, dep_column, header, records = read_with_csv_module(content)
    field_count_diffs = [len(record) - len(header) for record in records]
    counts = (
        len(records),
        sum(n < 0 for n in field_count_diffs),
        sum(n > 0 for n in field_count_diffs),
    )
    return file_id, status, dep_column, *(counts if status == "ok" else [None] * 3)


def test_file_checks_match_csv_module(spark, either_dir):
    files = (
        connect_duckdb(either_dir)
        .sql("SELECT file_id, content FROM source_files")
        .fetchall()
    )
    expected = sort_rows(expected_file_check(*file) for file in files)
    assert (
        collect_sorted_rows(queries.source_file_checks(spark, either_dir)) == expected
    )


def test_records_match_csv_module(spark, either_dir):
    result = queries.source_records_read(spark, either_dir)
    expected = (
        [record[name] for name in result.columns]
        for record in read_source_records(either_dir)
    )
    assert collect_sorted_rows(result) == sort_rows(expected)


def test_header_drift_matches_reference_counts(spark, either_dir):
    headers_by_ingest = defaultdict(list)
    files = (
        connect_duckdb(either_dir)
        .sql("SELECT ingest_id, content FROM source_files")
        .fetchall()
    )
    for ingest_id, content in files:
        if header := read_with_csv_module(content)[2]:
            headers_by_ingest[ingest_id].append(header)
    expected = [
        (ingest_id, name, sum(name in header for header in headers), len(headers))
        for ingest_id, headers in headers_by_ingest.items()
        for name in set(RAW_FIELDS).union(*headers)
    ]
    result = queries.source_header_drift(spark, either_dir)
    assert collect_sorted_rows(result.drop("status")) == sort_rows(expected)


def test_header_drift_reports_renamed_column_under_both_names(spark):
    drift_df = detect_header_drift(
        downloads(spark, "latitude,longitude\n", "latitude,lon\n", b"damaged")
    )
    statuses = dict(collect_sorted_rows(drift_df, "column_name", "status"))
    actual = [statuses[name] for name in ("latitude", "longitude", "lon", "type_local")]
    assert actual == ["complete", "partial", "nonstandard", "absent"]


@pytest.mark.parametrize("block_chars", [1, 16, 1 << 20])
def test_quote_parsing_is_independent_of_block_boundaries(spark, block_chars):
    rng = random.Random(3)
    tokens = ['"', '""', ",", ",", ',"', "\n", "\r\n", "\\", " ", "a", "é"]
    header = "code_departement,nom_commune,type_local\n"
    texts = [
        header + "".join(rng.choices(tokens, k=rng.randrange(40))) for _ in range(300)
    ]
    expected = [
        (file_id, *(field or None for field in [*record, "", "", ""][:3]))
        for file_id, text in enumerate(texts, start=1)
        for record in read_with_csv_module(gzip.compress(text.encode()))[3]
    ]
    result = read_records(downloads(spark, *texts), block_chars)
    assert collect_sorted_rows(
        result, "file_id", *header.strip().split(",")
    ) == sort_rows(expected)


def test_reads_field_longer_than_block_size(spark):
    street = 'RUE "LONGUE",\n' * 200_000
    result = read_records(
        downloads(spark, make_gzipped_csv({"adresse_nom_voie": street}, {}))
    )
    assert collect_sorted_rows(result, "adresse_nom_voie") == [(None,), (street,)]


def test_file_with_corrupt_trailer_yields_no_records(spark):
    valid_gzip = make_gzipped_csv(*({"id_mutation": str(i)} for i in range(5000)))
    wrong_checksum = valid_gzip[:-8] + bytes(4) + valid_gzip[-4:]
    files_df = downloads(
        spark, valid_gzip[:-1], wrong_checksum, b"plain text", b"", "", "dep\n40\n"
    )
    assert read_records(files_df, block_chars=100).isEmpty()
    rejected_df = get_rejected_files(scan_files(files_df))
    assert [
        status for _, status in collect_sorted_rows(rejected_df, "file_id", "status")
    ] == [
        *["unreadable"] * 3,
        *["empty"] * 2,
        "no_department_column",
    ]


def test_highest_priority_department_header_is_used_even_after_byte_order_mark(spark):
    files_df = downloads(spark, '\ufeff"Code departement",code_departement\n33,40\n')
    assert collect_sorted_rows(validate_files(files_df), "dep_column") == [
        ("Code departement",)
    ]
    assert collect_sorted_rows(
        read_records(files_df), "code_departement", "other_fields"
    ) == [("33", '[{"code_departement":"40"}]')]


def test_concatenated_gzip_members_are_read_as_one_file(spark):
    content = gzip.compress(b"code_departement\n4") + gzip.compress(b"0\n33")
    records_df = read_records(downloads(spark, content))
    assert collect_sorted_rows(records_df, "code_departement") == [("33",), ("40",)]


def test_file_year_is_parsed_from_last_year_in_path(spark, tmp_path):
    (tmp_path / "2023").mkdir()
    for name in ("2023/full.csv.gz", "2023/deeds_2024.csv.gz", "2023/notes.txt"):
        (tmp_path / name).write_bytes(make_gzipped_csv())
    assert collect_sorted_rows(
        read_downloads(spark, str(tmp_path), "x"), "file_year"
    ) == [(2023,), (2024,)]

    (tmp_path / "undated.csv.gz").write_bytes(make_gzipped_csv())
    with pytest.raises(PySparkException, match="No year in the path"):
        read_downloads(spark, str(tmp_path), "x").collect()


@pytest.mark.parametrize("streamed", ["file", "none"])
def test_zero_byte_file_is_listed_in_directory_with_special_characters(
    spark, tmp_path, streamed
):
    download_dir = tmp_path / "50% [new] {a}"
    download_dir.mkdir()
    (download_dir / "2023.csv.gz").touch()
    (download_dir / "2024.csv.gz").write_bytes(make_gzipped_csv({}))
    with configured(spark, {STREAMED_SCHEMES: streamed}):
        checks_df = validate_files(read_downloads(spark, str(download_dir), "x"))
    assert collect_sorted_rows(checks_df, "file_year", "status") == [
        (2023, "empty"),
        (2024, "ok"),
    ]


def test_file_is_streamed_in_two_passes_with_bounded_reads():
    rng = random.Random(0)
    content = make_gzipped_csv(
        *({"id_mutation": rng.randbytes(500).hex()} for _ in range(6000))
    )
    open_calls, read_sizes = [], []

    class SpyStream(io.BytesIO):
        def read(self, size=-1):
            read_sizes.append(len(data := super().read(size)))
            return data

    blocks = list(
        read_file(lambda: open_calls.append(1) or SpyStream(content), BLOCK_CHARS)
    )
    assert len(open_calls) == 2 and max(read_sizes) <= BLOCK_CHARS < len(content)
    assert len(blocks) > 5 and blocks[0]["raw_sha256"] == sha256(content).hexdigest()
