"""Tests for physical plan properties that determine whether a job scales to large data."""

import re

import pytest

from arpent.audits.cleaning import key_collisions
from arpent.deeds.pricing import priced_deeds
from arpent.gold.figures import compute_monthly_stats
from arpent.registry import QUERIES
from arpent.scopes import get_latest_versions
from arpent.silver.lines import read_latest_lines
from arpent.sources.tables import read_table
from tests.support import get_executed_plan, silver_lines

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_LIMIT = 8000


@pytest.mark.parametrize(
    "name",
    [
        "gold_month_exact",
        "local_price_outliers",
        "yearly_median_bias",
        "price_evolution",
        "price_anomalies",
        "rolling_year_price",
        "long_term_trend",
        "deed_prices",
    ],
)
def test_chained_aggregations_and_windows_shuffle_once(spark, odd_dir, name):
    plan = get_executed_plan(QUERIES[name](spark, odd_dir))
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan


def test_gold_pushes_filters_down_to_scan(spark, odd_dir):
    plan = get_executed_plan(
        compute_monthly_stats(read_table(spark, odd_dir, "silver_lines")), "formatted"
    )
    assert re.search(r"PushedFilters: .*GreaterThan\(surface_reelle_bati,0.0\)", plan)


def test_deed_query_prunes_columns_and_pushes_down_ingest_filter(spark, odd_dir):
    plan = get_executed_plan(QUERIES["deed_prices"](spark, odd_dir), "formatted")
    assert (
        re.search(r"PushedFilters: .*ingest_id", plan)
        and "adresse_nom_voie" not in plan
    )


def test_latest_version_lookup_does_not_sort_table(spark, odd_dir):
    plan = get_executed_plan(
        get_latest_versions(read_table(spark, odd_dir, "silver_lines"))
    )
    assert "Sort" not in plan.split("Exchange")[-1]


@pytest.mark.parametrize("job", [priced_deeds, key_collisions])
def test_text_parsing_codegen_stays_below_jit_limit(spark, data_dir, job):
    generated_code = get_executed_plan(
        job(read_latest_lines(spark, data_dir)), "codegen"
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        < JIT_LIMIT
    )
