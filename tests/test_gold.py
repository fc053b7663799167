"""Tests for gold sales, monthly statistics and approximate quartiles."""

import math

import pytest
from pyspark.sql.functions import explode, lit, sequence

from arpent.functions.prices import QUARTILES
from arpent.gold import queries
from arpent.gold.expected_sql import CURRENT_SALES
from arpent.gold.figures import DEPARTMENT_YEAR_KEYS, compute_monthly_stats
from arpent.gold.sales import deduplicate, sales
from tests.support import (
    assert_quartiles_within_rank_error,
    connect_duckdb,
    query_prices_by_group,
    collect_sorted_rows,
    silver_lines,
)

LARGE_GROUP_PRICES = range(201, 20000)


@pytest.fixture
def crowded_month(spark):
    """Build one commune-month with a sale at each price per m² in ``LARGE_GROUP_PRICES``."""
    prices = sequence(lit(LARGE_GROUP_PRICES[0]), lit(LARGE_GROUP_PRICES[-1])).cast(
        "array<double>"
    )
    base_df = silver_lines(spark, {"surface_reelle_bati": 1.0})
    return base_df.withColumn("valeur_fonciere", explode(prices)).repartition(8)


def test_deduplicate_keeps_min_commune_name_and_matches_null_keys_and_signed_zeros(
    spark,
):
    lines = [
        {"nom_commune": name, "valeur_fonciere": price, "type_local": None}
        for name, price in [("aube", 0.0), (None, -0.0), ("Zube", 0.0)]
    ]
    deduplicated_df = deduplicate(silver_lines(spark, *lines))
    assert collect_sorted_rows(deduplicated_df, "nom_commune", "copies") == [
        ("Zube", 3)
    ]


def test_sales_exclude_boundary_prices_and_non_positive_areas(spark):
    lines = [
        {"valeur_fonciere": price, "surface_reelle_bati": area}
        for price, area in [
            (200, 1),
            (20000, 1),
            (201, 1),
            (500, 0),
            (-500, -1),
            (None, 1),
        ]
    ]
    assert collect_sorted_rows(sales(silver_lines(spark, *lines)), "prix_m2") == [
        (201.0,)
    ]


def test_opt_in_approx_quartiles_for_skewed_month_are_within_rank_error(
    crowded_month, at_scale
):
    [row] = compute_monthly_stats(
        crowded_month.union(crowded_month), accuracy=200
    ).collect()
    assert_quartiles_within_rank_error(row, LARGE_GROUP_PRICES)


def test_large_month_quartiles_are_exact_with_or_without_skew_handling(
    crowded_month, either_plan
):
    assert collect_sorted_rows(compute_monthly_stats(crowded_month), *QUARTILES) == [
        (10100.0, 5150.0, 15050.0)
    ]


def test_department_quartiles_are_within_rank_error(spark, either_dir):
    prices_by_group = query_prices_by_group(
        connect_duckdb(either_dir), CURRENT_SALES, DEPARTMENT_YEAR_KEYS
    )
    for row in queries.approx_department_quartiles(spark, either_dir).collect():
        assert_quartiles_within_rank_error(row, prices_by_group.pop(row[:3]))
    assert not prices_by_group
