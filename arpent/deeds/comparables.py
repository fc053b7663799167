"""Exact nearest-neighbour search for recent sales of similar homes, at any sales density.

Sales are joined on a spatio-temporal grid whose cell size follows the search radius. In dense
areas, the search starts at the radius the densest location needs and quadruples it each round,
carrying forward only the sales that still lack comparables. As a result, only atypical homes in a
dense area are compared with all of its sales.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    datediff,
    explode,
    floor,
    least,
    lit,
    radians,
    row_number,
    sequence,
    sin,
    sqrt,
    struct,
    unix_date,
)

from arpent import settings
from arpent.deeds.maps import get_geolocated_sales
from arpent.operators.keysets import KeySet
from arpent.storage.scratch import materialise

EARTH_RADIUS_M = 6_371_000

_AXES = ("x", "y", "z")
_CELL = tuple(f"cell_{axis}" for axis in _AXES)
# Lookback for the first round, which resolves sales in large buildings with shared coordinates.
_SAME_PLACE_DAYS = 7


@dataclass(frozen=True)
class ComparableCriteria:
    """Number of comparables per sale, and limits on distance, lookback and living area difference."""

    count: int = 5
    metres: int = 1000
    days: int = 730
    area_share: float = 0.25


def find_nearest_comparables(
    lines: DataFrame, likeness: ComparableCriteria = ComparableCriteria()
) -> DataFrame:
    """Find earlier sales of the same property type, ranked by distance, recency, then line ID."""
    sales = materialise(_add_cartesian_coordinates(get_geolocated_sales(lines)))
    sales_with_cells = sales.withColumns(_build_cell_columns(likeness.metres))
    dense_cells = KeySet(_find_dense_cells(sales_with_cells, _CELL))
    results = []
    remaining_sales = dense_cells.discard(sales_with_cells)
    if not dense_cells.is_empty():
        # Narrow searches never go past an adjacent cell, so read only dense cells and neighbours.
        nearby_sales = materialise(
            KeySet(_expand_to_neighbours(dense_cells.frame)).keep(sales_with_cells)
        )
        pending_sales = dense_cells.keep(nearby_sales)
        candidates = materialise(_select_candidates(nearby_sales, likeness))
        for metres, days in _prune_searches(
            _list_narrow_searches(likeness), candidates
        ):
            matches = _search(pending_sales, candidates, likeness, metres, days)
            complete_matches = materialise(_filter_complete_matches(matches, likeness))
            results.append(complete_matches)
            resolved_ids = complete_matches.filter(col("comparable_rank") == 1).select(
                "main_line_id"
            )
            pending_sales = materialise(
                pending_sales.join(resolved_ids, "main_line_id", "left_anti")
            )
        remaining_sales = pending_sales.unionByName(remaining_sales)
    results.append(
        _search(
            remaining_sales,
            _select_candidates(sales, likeness),
            likeness,
            likeness.metres,
            likeness.days,
        )
    )
    return reduce(DataFrame.unionByName, results)


def _select_candidates(sales: DataFrame, likeness: ComparableCriteria) -> DataFrame:
    """Keep the first ``likeness.count`` of otherwise identical sales; the rest are never chosen."""
    duplicate_window = Window.partitionBy(
        *_AXES, "type_local", "date_mutation", "living_area"
    )
    duplicate_rank = row_number().over(duplicate_window.orderBy("main_line_id"))
    return (
        sales.withColumn("twin", duplicate_rank)
        .filter(col("twin") <= likeness.count)
        .drop("twin")
    )


def _find_dense_cells(sales_with_cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the cells with too many sales for an all-pairs self-join."""
    max_cell_rows = settings.get_hot_group_rows(sales_with_cells.sparkSession) // 100
    return (
        sales_with_cells.groupBy(*keys)
        .count()
        .filter(col("count") > max_cell_rows)
        .drop("count")
    )


def _expand_to_neighbours(cells: DataFrame) -> DataFrame:
    for cell in _CELL:
        cells = cells.withColumn(cell, explode(sequence(col(cell) - 1, col(cell) + 1)))
    return cells.distinct()


def _list_narrow_searches(likeness: ComparableCriteria) -> list[tuple[int, int]]:
    radii = sorted({likeness.metres >> shift for shift in range(2, 32, 2)})
    return [
        (0, min(_SAME_PLACE_DAYS, likeness.days)),
        *((radius, likeness.days) for radius in radii),
    ]


def _prune_searches(
    searches: list[tuple[int, int]], offers: DataFrame
) -> list[tuple[int, int]]:
    """Keep the widest search, plus each narrower one where the next radius has a dense cell."""
    radii = [metres for metres, _ in searches[1:]]
    candidates_by_radius = offers.withColumn("reach", explode(lit(radii)))
    dense_cells = _find_dense_cells(
        candidates_by_radius.withColumns(_build_cell_columns(col("reach"))),
        ["reach", *_CELL],
    )
    dense_radii = {
        row.reach for row in dense_cells.select("reach").distinct().collect()
    }
    narrower_searches = [
        search for search, (metres, _) in pairwise(searches) if metres in dense_radii
    ]
    return [*narrower_searches, searches[-1]]


def _filter_complete_matches(
    matches: DataFrame, likeness: ComparableCriteria
) -> DataFrame:
    """Keep matches for sales with a full set of comparables, which a wider search cannot improve."""
    with_counts = matches.withColumn(
        "found", F.count("*").over(Window.partitionBy("main_line_id"))
    )
    return with_counts.filter(col("found") == likeness.count).drop("found")


def _add_cartesian_coordinates(sales: DataFrame) -> DataFrame:
    """Convert to Earth-centred coordinates in metres, avoiding antimeridian and pole edge cases."""
    lon_rad = radians("longitude")
    lat_rad = radians("latitude")
    unit_vector = (
        cos(lat_rad) * cos(lon_rad),
        cos(lat_rad) * sin(lon_rad),
        sin(lat_rad),
    )
    coordinates = (
        (EARTH_RADIUS_M * component).alias(axis)
        for axis, component in zip(_AXES, unit_vector)
    )
    sale_columns = [
        "main_line_id",
        "type_local",
        "date_mutation",
        "living_area",
        "prix_m2",
    ]
    return sales.select(*sale_columns, *coordinates)


def _build_cell_columns(metres: int | Column, offset: float = 0) -> dict[str, Column]:
    cell_size = 3 * (metres + 1)
    return {
        cell: floor((col(axis) + offset) / cell_size)
        for cell, axis in zip(_CELL, _AXES)
    }


def _search(
    seeking: DataFrame,
    offers: DataFrame,
    likeness: ComparableCriteria,
    metres: int,
    days: int,
) -> DataFrame:
    """Return the top candidates in ``offers`` for each sale in ``seeking``, within the given limits."""
    min_cells, max_cells = (
        _build_cell_columns(metres, sign * (metres + 1)) for sign in (-1, 1)
    )
    for cell in _CELL:
        seeking = seeking.withColumn(
            cell, explode(sequence(min_cells[cell], max_cells[cell]))
        )

    def time_bucket(days_back: int) -> Column:
        return floor((unix_date("date_mutation") - days_back) / (2 * days + 1))

    seeking = seeking.withColumn(
        "period", explode(sequence(time_bucket(days), time_bucket(1)))
    )
    join_keys = {
        "type_local": col("type_local"),
        "period": time_bucket(0),
        **_build_cell_columns(metres),
    }
    keyed_candidates = offers.select(struct("*"), *join_keys.values()).toDF(
        "offer", *join_keys
    )
    pairs = seeking.join(keyed_candidates, list(join_keys))

    candidate = col("offer")
    area = col("living_area")
    chord_squared = sum(
        (candidate[axis] - col(axis)) * (candidate[axis] - col(axis)) for axis in _AXES
    )
    arc_distance = (
        2
        * EARTH_RADIUS_M
        * asin(least(sqrt(chord_squared) / (2 * EARTH_RADIUS_M), lit(1)))
    )
    days_before = datediff("date_mutation", candidate.date_mutation)
    area_bounds = (area * (1 + sign * likeness.area_share) for sign in (-1, 1))
    is_comparable = days_before.between(1, days) & candidate.living_area.between(
        *area_bounds
    )
    sort_columns = ["distance_m", "days_before", "comparable_line_id"]
    rank_window = Window.partitionBy("main_line_id").orderBy(*sort_columns)
    matches = pairs.filter(is_comparable & (chord_squared < (metres + 1) ** 2)).select(
        "main_line_id",
        candidate.main_line_id.alias("comparable_line_id"),
        floor(arc_distance + 0.5).cast("int").alias("distance_m"),
        days_before.alias("days_before"),
        "prix_m2",
        candidate.prix_m2.alias("comparable_prix_m2"),
    )
    rank = row_number().over(rank_window).alias("comparable_rank")
    return (
        matches.filter(col("distance_m") <= metres)
        .select("main_line_id", rank, *matches.columns[1:])
        .filter(col("comparable_rank") <= likeness.count)
    )
