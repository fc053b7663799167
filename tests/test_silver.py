"""Tests for writing and maintaining the silver table."""

from datetime import date

import pytest

from arpent.scopes import filter_latest_version
from arpent.silver.lines import parse_latest_lines
from tests.support import (
    FIRST,
    SECOND,
    THIRD,
    connect_duckdb,
    departments,
    make_raw_lines_df,
    collect_sorted_rows,
    silver_lines,
)


def test_as_of_cutoff_is_inclusive(spark, either_plan):
    later_rows = [
        {"ingest_id": SECOND},
        {"ingest_id": THIRD},
        {"ingest_id": THIRD, "dep": "33"},
    ]
    snapshot_df = filter_latest_version(
        silver_lines(spark, {}, *later_rows), as_of=SECOND
    )
    assert collect_sorted_rows(snapshot_df, "dep", "ingest_id") == [("40", SECOND)]


def test_ingest_without_valid_lines_does_not_supersede_previous_version(spark):
    lines_df = make_raw_lines_df(
        spark, {}, {"ingest_id": SECOND, "date_mutation": "2019"}
    )
    assert collect_sorted_rows(
        parse_latest_lines(lines_df, departments(spark, "40")), "ingest_id"
    ) == [(FIRST,)]
