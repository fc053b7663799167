"""Tests for end-to-end runs from downloads to the serving table, including reruns and recovery."""

import pytest
from arpent.plans.requests import parse_selection
from arpent.storage.table import Table
from tests.support import (
    connect_duckdb,
    departments,
    downloads,
)


def test_all_departments_include_corsica_and_overseas(spark):
    selection = parse_selection(spark, "all", "2020 - 2022", None)
    assert len(selection.departments) == 101 and {"01", "2A", "976"} <= set(
        selection.departments
    )
    assert (selection.years, selection.ingest_ids) == ([2020, 2021, 2022], None)


@pytest.mark.parametrize(
    "years, error", [("2025-2020", "descending"), ("last", "unreadable")]
)
def test_invalid_years_are_rejected(spark, years, error):
    with pytest.raises(ValueError, match=error):
        parse_selection(spark, "40", years, None)
