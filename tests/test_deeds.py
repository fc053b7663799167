"""Tests for deed-level pricing, resales, the repeat-sales index and comparable sales."""

import random
import re
from datetime import date

import numpy as np
import pytest

from arpent import settings
from arpent.deeds import comparables, expected_sql, queries
from arpent.deeds.comparables import find_nearest_comparables
from arpent.deeds.pricing import get_home_sales, priced_deeds
from arpent.deeds.resales import fit_quarterly_index, build_resale_pairs
from arpent.silver.lines import parse_lines
from tests.support import (
    assert_matches_sql,
    configured,
    connect_duckdb,
    departments,
    get_executed_plan,
    frame,
    make_raw_lines_df,
    collect_sorted_rows,
)


def make_typed_lines_df(spark, *overrides):
    return parse_lines(make_raw_lines_df(spark, *overrides), departments(spark, "40"))


def test_price_per_m2_uses_total_area_of_distinct_dwellings(spark):
    apartment = {"type_local": "Appartement", "surface_reelle_bati": "25"}
    lines_df = make_typed_lines_df(
        spark,
        apartment,
        {},
        {},
        {"type_local": "Dépendance", "surface_reelle_bati": "500"},
    )
    columns = [
        "line_count",
        "dwellings",
        "living_area",
        "prix_m2",
        "main_line_id",
        "type_local",
    ]
    assert collect_sorted_rows(priced_deeds(lines_df), *columns) == [
        (4, 2, 125, 800, 2, "Maison")
    ]
    assert get_home_sales(lines_df).isEmpty()


def test_deed_pricing_handles_nulls_duplicates_and_area_formats(spark, either_plan):
    areas = ["100", "1e2", "100.0", "100.00000000000001"]
    deeds = {
        "areas": [{"surface_reelle_bati": area} for area in areas],
        "bare": [
            {"type_local": None},
            {"surface_reelle_bati": "0"},
            {"surface_reelle_bati": None},
        ],
        "parcels": [
            {"id_parcelle": parcel, "code_commune": None} for parcel in (None, None, "")
        ],
        "repeated": [{"line_id": 1, "valeur_fonciere": None}] * 2,
        None: [{}],
    }
    lines_df = make_typed_lines_df(
        spark,
        *(
            line | {"id_mutation": deed_id}
            for deed_id in deeds
            for line in deeds[deed_id]
        ),
    )
    assert collect_sorted_rows(
        priced_deeds(lines_df).drop("dep", "annee", "date_mutation")
    ) == [
        ("areas", 4, 100000, 2, 200, 500, 4, "40001", "P1", "Maison"),
        ("bare", 3, 100000, 0, None, None, None, None, None, None),
        ("parcels", 3, 100000, 2, 200, 500, 8, None, None, "Maison"),
        ("repeated", 2, None, 1, 100, None, 1, "40001", "P1", "Maison"),
    ]


def test_skewed_deed_is_partitioned_by_dwelling(spark):
    large_deed_lines = ({"id_parcelle": f"P{i % 20}"} for i in range(40))
    with configured(spark, {settings.HOT_GROUP_ROWS: "10"}):
        deeds_df = priced_deeds(
            make_typed_lines_df(spark, *large_deed_lines, {"id_mutation": "2024-2"})
        )
        assert re.search(
            r"Exchange hashpartitioning\([^)]*id_parcelle", get_executed_plan(deeds_df)
        )
    assert collect_sorted_rows(deeds_df, "line_count", "dwellings", "main_line_id") == [
        (1, 1, 41),
        (40, 20, 1),
    ]


def test_quick_resale_is_dropped_without_pairing_nonconsecutive_sales(spark):
    sales = [
        ("01-01", 100),
        ("01-05", 110),
        ("01-05", 120),
        ("07-03", 150),
        ("12-29", 160),
    ]
    lines = (
        {
            "id_mutation": str(price),
            "date_mutation": f"2024-{day}",
            "valeur_fonciere": f"{price}e3",
        }
        for day, price in sales
    )
    pairs_df = build_resale_pairs(make_typed_lines_df(spark, *lines))
    assert collect_sorted_rows(
        pairs_df, "main_line_id", "days_held", "price_ratio"
    ) == [(4, 180, 1.25)]


def test_index_matches_least_squares_on_unaggregated_pairs(spark, either_dir):
    pairs = connect_duckdb(either_dir).sql(expected_sql.RESALE_GAINS).df()
    index = (
        queries.repeat_sales_index(spark, either_dir)
        .orderBy("quarter_start")
        .toPandas()
    )
    assert len(pairs) and set(index.dep) == set(pairs.dep)
    for dep, dep_pairs in pairs.groupby("dep"):
        buy_quarters, sell_quarters = (
            dep_pairs[column]
            .dt.to_period("Q")
            .dt.start_time.dt.date.to_numpy()[:, None]
            for column in ("bought_on", "sold_on")
        )
        quarters = np.unique([buy_quarters, sell_quarters])
        design = (sell_quarters == quarters).astype(float) - (buy_quarters == quarters)
        pseudoinverse = np.linalg.pinv(design[:, 1:], rtol=1e-10)
        identifiable = np.isclose(np.diag(pseudoinverse @ design[:, 1:]), 1)
        log_levels = np.where(
            identifiable, pseudoinverse @ np.log(dep_pairs.price_ratio), np.nan
        )

        fitted = index[index.dep == dep]
        assert list(fitted.quarter_start) == list(quarters)
        assert list(fitted.pair_count) == list(np.abs(design).sum(axis=0))
        np.testing.assert_allclose(fitted.price_index, 100 * np.exp([0, *log_levels]))


def test_index_is_null_for_quarters_disconnected_from_base_quarter(spark):
    pairs_df = frame(
        spark,
        "dep string, bought_on date, sold_on date, price_ratio double",
        [("40", date(year, 2, 1), date(year + 2, 2, 1), 1.0) for year in (2020, 2021)],
    )
    index = collect_sorted_rows(
        fit_quarterly_index(pairs_df), "quarter_start", "price_index"
    )
    assert [value for _, value in index] == [100, None, 100, None]


def test_comparables_are_exact_at_same_location_across_antimeridian_and_near_pole(
    spark, odd_dir, either_plan
):
    rng = random.Random(5)

    def make_sale(deed_id):
        offset = rng.uniform(0, 0.004)
        coordinates = [
            (2, 48),
            (2 + offset / 9, 48),
            (180 - offset, 5),
            (offset - 180, 5),
        ]
        coordinates.append((4e4 * offset, 89.997))
        return dict(
            zip(("longitude", "latitude"), map(str, rng.choice(coordinates)))
        ) | {
            "id_mutation": str(deed_id),
            "date_mutation": f"2024-03-{rng.randint(1, 12)}",
            "surface_reelle_bati": rng.choice(
                ["75", "100", "100", "100", "125", "126"]
            ),
        }

    lines_df = make_raw_lines_df(spark, *map(make_sale, range(500)))
    connection = connect_duckdb(odd_dir)
    connection.register("deed_lines", lines_df.toArrow())
    connection.register("departments", departments(spark, "40").toArrow())
    result = find_nearest_comparables(parse_lines(lines_df, departments(spark, "40")))
    assert_matches_sql(result, connection, expected_sql.COMPARABLE_SALES)


def make_sales_at_coordinates(coordinates):
    """Build one sale of a default house per (longitude, latitude), spread over twenty days."""
    return [
        {
            "id_mutation": str(i),
            "date_mutation": f"2024-03-{1 + i % 20}",
            "longitude": str(longitude),
            "latitude": str(latitude),
        }
        for i, (longitude, latitude) in enumerate(coordinates)
    ]


def connect_duckdb_with_lines(data_dir, lines_df):
    connection = connect_duckdb(data_dir)
    connection.register("deed_lines", lines_df.toArrow())
    connection.register(
        "departments", departments(lines_df.sparkSession, "40").toArrow()
    )
    return connection


@pytest.fixture
def searches(spark, monkeypatch):
    """Record (metres, days, candidate count) per search. Cells with 21+ sales count as dense."""
    calls, original_search = [], comparables._search

    def search_spy(targets_df, candidates_df, similarity, metres, days):
        calls.append((metres, days, candidates_df.count()))
        return original_search(targets_df, candidates_df, similarity, metres, days)

    monkeypatch.setattr(comparables, "_search", search_spy)
    with configured(spark, {settings.HOT_GROUP_ROWS: "2000"}):
        yield calls


def test_dense_area_uses_one_narrow_search_that_prunes_distant_sales(
    spark, odd_dir, searches
):
    urban_points = [
        (0.001 + 0.002 * x, 0.001 + 0.002 * y) for x in range(8) for y in range(8)
    ]
    rural_points = [(1 + 0.005 * step, 1) for step in range(100)]
    lines_df = make_raw_lines_df(
        spark, *make_sales_at_coordinates(urban_points + rural_points)
    )
    result = find_nearest_comparables(parse_lines(lines_df, departments(spark, "40")))
    assert searches == [(250, 730, 64), (1000, 730, 164)]
    assert_matches_sql(
        result,
        connect_duckdb_with_lines(odd_dir, lines_df),
        expected_sql.COMPARABLE_SALES,
    )


def test_many_sales_at_same_location_start_with_narrowest_search(spark, searches):
    find_nearest_comparables(
        make_typed_lines_df(spark, *make_sales_at_coordinates([(2, 48)] * 40))
    )
    assert searches[0] == (0, 7, 40)


def test_dense_cell_finds_nearer_sales_in_adjacent_sparse_cell(
    spark, odd_dir, searches
):
    # The equator and the prime meridian are grid cell boundaries.
    dense_points = [
        (0.0001 + 0.0004 * x, 0.0001 + 0.0004 * y) for x in range(6) for y in range(6)
    ]
    lines_df = make_raw_lines_df(
        spark,
        *make_sales_at_coordinates([(-0.00005, -0.00005), *reversed(dense_points)]),
    )
    result = find_nearest_comparables(parse_lines(lines_df, departments(spark, "40")))
    assert (37, 1, 1) in collect_sorted_rows(
        result, "main_line_id", "comparable_rank", "comparable_line_id"
    )
    assert_matches_sql(
        result,
        connect_duckdb_with_lines(odd_dir, lines_df),
        expected_sql.COMPARABLE_SALES,
    )


def test_comparables_deduplicate_lines_and_skip_sales_with_null_required_fields(
    spark, either_plan
):
    first, second, *others = make_sales_at_coordinates([(2, 48)] * 6)
    required_fields = ("id_mutation", "longitude", "type_local", "valeur_fonciere")
    incomplete_sales = (
        sale | {field: None} for sale, field in zip(others, required_fields)
    )
    lines_df = make_typed_lines_df(
        spark,
        first,
        second | {"id_parcelle": None},
        first | {"line_id": 1},
        *incomplete_sales,
    )
    assert collect_sorted_rows(find_nearest_comparables(lines_df)) == [
        (2, 1, 1, 0, 1, 1000, 1000)
    ]
    assert find_nearest_comparables(make_typed_lines_df(spark)).isEmpty()
