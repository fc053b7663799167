"""Named queries that run the gold jobs and sale-level statistics on the input tables."""

from pyspark.sql import DataFrame, SparkSession

from arpent.gold import figures
from arpent.gold.sales import deduplicate, sales
from arpent.operators.keysets import KeySet
from arpent.scopes import SELECT_ALL, Selection, get_latest_versions
from arpent.sources.tables import Source, read_latest, read_table
from arpent.storage.warehouse import ScratchWarehouse


def gold_month_exact(spark: SparkSession, data: Source) -> DataFrame:
    """Rebuild the monthly statistics of every ingest with exact, reproducible quartiles."""
    return figures.compute_monthly_stats(read_table(spark, data, "silver_lines"))


def silver_dedup(spark: SparkSession, data: Source) -> DataFrame:
    """Deduplicate silver lines to one row per sale within each ingest."""
    return deduplicate(read_table(spark, data, "silver_lines"))


def clean_sales(spark: SparkSession, data: Source) -> DataFrame:
    """Return the individual sales used to compute the current gold statistics."""
    return sales(read_latest(spark, data, "silver_lines"))


def price_rollup_exact(spark: SparkSession, data: Source) -> DataFrame:
    """Compute exact yearly price quartiles at commune, department and national level."""
    return figures.compute_geographic_rollup(read_latest(spark, data, "silver_lines"))


def price_histogram(spark: SparkSession, data: Source) -> DataFrame:
    """Compute the distribution of prices per m² in each department, year and property type."""
    return figures.compute_price_histogram(read_latest(spark, data, "silver_lines"))


def approx_department_quartiles(spark: SparkSession, data: Source) -> DataFrame:
    """Compute approximate price quartiles per department, where groups are very large."""
    return figures.compute_department_quartiles(
        read_latest(spark, data, "silver_lines")
    )
