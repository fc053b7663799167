"""Market insight queries, run on the latest ingest of each scope of the input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from arpent.insights import rankings, territories, trends, volumes
from arpent.scopes import DEFAULT_YEARS
from arpent.sources.tables import Source, read_latest, read_table


def price_evolution(spark: SparkSession, data: Source) -> DataFrame:
    """Compare each commune's monthly price with its previous value and with a year earlier."""
    return trends.compute_price_changes(_months(spark, data))


def price_anomalies(spark: SparkSession, data: Source) -> DataFrame:
    """Detect price spikes and drops against each commune's previous twelve months."""
    return trends.detect_anomalies(_months(spark, data))


def rolling_year_price(spark: SparkSession, data: Source) -> DataFrame:
    """Smooth sparse series with a weighted median over the trailing twelve months."""
    return trends.compute_rolling_prices(_months(spark, data))


def long_term_trend(spark: SparkSession, data: Source) -> DataFrame:
    """Measure each commune's long-term price trend, in euros per m² per year."""
    return trends.fit_long_term_trends(_months(spark, data))


def price_year_matrix(
    spark: SparkSession, data: Source, years: Sequence[int] = DEFAULT_YEARS
) -> DataFrame:
    """Pivot each commune's prices into one column per year."""
    return trends.pivot_prices_by_year(_months(spark, data), years)


def fixed_basket_index(spark: SparkSession, data: Source) -> DataFrame:
    """Compute a Laspeyres price index per department, controlling for location and type mix."""
    return trends.compute_laspeyres_index(_months(spark, data))


def top_price_communes(spark: SparkSession, data: Source) -> DataFrame:
    """Rank the ten most expensive communes of each department, year and property type."""
    return rankings.rank_communes_by_price(_months(spark, data))


def high_growth_communes(spark: SparkSession, data: Source) -> DataFrame:
    """Rank the top 100 communes by price growth for each property type."""
    return rankings.rank_communes_by_growth(_months(spark, data))


def sales_volume(spark: SparkSession, data: Source) -> DataFrame:
    """Count sales per department, property type and month, with a year-to-date total."""
    return volumes.compute_monthly_volumes(_months(spark, data))


def volume_slowdowns(spark: SparkSession, data: Source) -> DataFrame:
    """Find consecutive months in which a department's sales fell sharply year over year."""
    return volumes.detect_slowdowns(_months(spark, data))


def volume_seasonality(spark: SparkSession, data: Source) -> DataFrame:
    """Seasonally adjust monthly sales, so a quiet August is not mistaken for a slowdown."""
    return volumes.adjust_for_seasonality(_months(spark, data))


def department_comparison(spark: SparkSession, data: Source) -> DataFrame:
    """Compare each department's yearly price with the national price."""
    return territories.compare_departments(_months(spark, data))


def territory_comparison(spark: SparkSession, data: Source) -> DataFrame:
    """Compare price and volume across regions and territory classes (urban, coastal, rural)."""
    departments = read_table(spark, data, "departments")
    return territories.compare_territories(_months(spark, data), departments)


def commune_market_profile(spark: SparkSession, data: Source) -> DataFrame:
    """Profile every commune in the reference table by year, including those with no sales."""
    communes = read_table(spark, data, "communes")
    return territories.build_commune_profiles(_months(spark, data), communes)


def merged_commune_prices(spark: SparkSession, data: Source) -> DataFrame:
    """Restate yearly prices by current commune code, so series stay comparable across mergers."""
    communes = read_table(spark, data, "communes")
    return territories.restate_prices_after_mergers(_months(spark, data), communes)


def _months(spark: SparkSession, data: Source) -> DataFrame:
    return read_latest(spark, data, "price_months")
