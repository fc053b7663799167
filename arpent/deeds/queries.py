"""Deed-level analyses, exposed as named queries over the input tables."""

from pyspark.sql import DataFrame, SparkSession

from arpent.deeds.comparables import ComparableCriteria, find_nearest_comparables
from arpent.deeds.maps import find_high_price_zones, build_price_grid
from arpent.deeds.pricing import priced_deeds
from arpent.deeds.resales import fit_quarterly_index, build_resale_pairs
from arpent.deeds.submarkets import (
    aggregate_bare_land_prices,
    aggregate_by_deed_kind,
    aggregate_by_room_count,
)
from arpent.silver.lines import read_latest_lines
from arpent.sources.tables import Source


def deed_prices(spark: SparkSession, data: Source) -> DataFrame:
    """Price whole deeds, dividing a price that covers several dwellings by their total area."""
    return priced_deeds(read_latest_lines(spark, data))


def resale_gains(spark: SparkSession, data: Source) -> DataFrame:
    """Pair consecutive sales of the same house, with the holding period and price change."""
    return build_resale_pairs(read_latest_lines(spark, data))


def repeat_sales_index(spark: SparkSession, data: Source) -> DataFrame:
    """Fit a quarterly repeat-sales house price index per department."""
    return fit_quarterly_index(resale_gains(spark, data))


def price_grid_map(spark: SparkSession, data: Source) -> DataFrame:
    """Map home prices on a fine grid that ignores commune and department borders."""
    return build_price_grid(read_latest_lines(spark, data))


def high_price_zones(spark: SparkSession, data: Source) -> DataFrame:
    """Find contiguous high-price zones by grouping adjacent grid cells."""
    return find_high_price_zones(price_grid_map(spark, data))


def comparable_sales(
    spark: SparkSession,
    data: Source,
    likeness: ComparableCriteria = ComparableCriteria(),
) -> DataFrame:
    """List the nearest recent sales of similar homes as price comparables for each home sale."""
    return find_nearest_comparables(read_latest_lines(spark, data), likeness)


def room_count_prices(spark: SparkSession, data: Source) -> DataFrame:
    """Compare prices per square metre by room count, which the monthly aggregates do not split by."""
    return aggregate_by_room_count(read_latest_lines(spark, data))


def deed_kind_prices(spark: SparkSession, data: Source) -> DataFrame:
    """Compare off-plan sales, auctions and exchanges with ordinary sales in the same market."""
    return aggregate_by_deed_kind(read_latest_lines(spark, data))


def bare_land_prices(spark: SparkSession, data: Source) -> DataFrame:
    """Price bare-land sales, which the gold job drops because they have no built area."""
    return aggregate_bare_land_prices(read_latest_lines(spark, data))
