"""Named queries that run the audits on the input tables."""

from pyspark.sql import DataFrame, SparkSession

from arpent.audits import cleaning, loads, revisions
from arpent.operators.keysets import KeySet
from arpent.silver.lines import parse_lines
from arpent.sources.tables import Source, read_latest, read_table


def cleaning_funnel(spark: SparkSession, data: Source) -> DataFrame:
    """Count the lines that each cleaning rule removes from each silver partition."""
    return cleaning.compute_cleaning_funnel(read_table(spark, data, "silver_lines"))


def dedup_collisions(spark: SparkSession, data: Source) -> DataFrame:
    """Measure how often deduplication merges different deeds, or splits one into several sales."""
    lines = read_table(spark, data, "deed_lines")
    return cleaning.key_collisions(
        parse_lines(lines, read_table(spark, data, "departments"))
    )


def commune_code_audit(spark: SparkSession, data: Source) -> DataFrame:
    """Find commune codes that are unknown, merged, or have name variants that split aggregates."""
    silver = read_table(spark, data, "silver_lines")
    return cleaning.audit_commune_codes(silver, read_table(spark, data, "communes"))


def local_price_outliers(spark: SparkSession, data: Source) -> DataFrame:
    """Find sales that are within the national price bounds but are outliers in their commune."""
    return cleaning.find_local_outliers(read_latest(spark, data, "silver_lines"))


def yearly_median_bias(spark: SparkSession, data: Source) -> DataFrame:
    """Measure how far the yearly view's quartiles deviate from the exact quartiles of the sales."""
    return cleaning.compute_median_bias(read_latest(spark, data, "silver_lines"))


def ingest_line_changes(spark: SparkSession, data: Source) -> DataFrame:
    """List the sales that each scope's latest ingest added or removed."""
    return revisions.diff_sales(read_table(spark, data, "silver_lines"))


def price_revisions(spark: SparkSession, data: Source) -> DataFrame:
    """List the published monthly statistics that changed between each scope's last two loads."""
    return revisions.diff_monthly_stats(read_table(spark, data, "price_months"))


def late_reported_sales(spark: SparkSession, data: Source) -> DataFrame:
    """Measure how complete each month was at each ingest, since sales are reported late."""
    return revisions.compute_reporting_delays(read_table(spark, data, "silver_lines"))


def load_coverage(spark: SparkSession, data: Source) -> DataFrame:
    """Find the scopes that were never loaded, or that the latest run skipped."""
    monthly_stats = read_table(spark, data, "price_months")
    return loads.check_load_coverage(
        monthly_stats, read_table(spark, data, "departments")
    )


def gold_serving_reconcile(spark: SparkSession, data: Source) -> DataFrame:
    """Check, per scope, that the serving table matches gold and no rows were loaded twice."""
    return loads.reconcile_gold_with_serving(
        read_table(spark, data, "gold_months"),
        read_table(spark, data, "price_months"),
        KeySet(read_table(spark, data, "load_scopes")),
    )
