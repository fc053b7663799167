"""Tests for the CLI, run against a persistent warehouse."""

import pytest

from arpent.cli import main
from tests.support import FIRST, make_gzipped_csv


@pytest.fixture
def fetched(tmp_path):
    """Create a directory with one download and return the CLI arguments that point to it."""
    year_dir = tmp_path / "downloads" / "2024"
    year_dir.mkdir(parents=True)
    (year_dir / "full.csv.gz").write_bytes(
        make_gzipped_csv({}, {"code_departement": "2A"})
    )
    return "--downloads", str(year_dir.parent)


@pytest.fixture
def arpent(spark, lasting, tmp_path, capsys):
    """Yield a function that runs a command on the warehouse and parses the table it prints."""

    def run(*args):
        assert (
            main([*args, "--warehouse", str(tmp_path), "--database", lasting.name]) == 0
        )
        table_lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return [line.replace("|", " ").split() for line in table_lines[1:]]

    yield run
    spark.catalog.setCurrentDatabase("default")


def test_plan_lists_scopes_and_reports_invalid_year_range(spark, fetched, capsys):
    assert main(["plan", *fetched, "--departments", "33", "--ingest-id", FIRST]) == 0
    assert f"|33 |2024     |{FIRST}|" in capsys.readouterr().out
    assert main(["plan", *fetched, "--years", "2025-2020"]) == 1
    assert "descending" in capsys.readouterr().err
