"""Silver jobs, exposed as named queries over the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent.scopes import SELECT_ALL, Selection, filter_latest_version
from arpent.sources.tables import Source, read_table
from arpent.storage.warehouse import ScratchWarehouse


def silver_as_of_ingest(
    spark: SparkSession, data: Source, as_of: str = "2025-12-31T235959Z"
) -> DataFrame:
    """Read a point-in-time snapshot of the silver table, to reproduce an earlier result."""
    return filter_latest_version(read_table(spark, data, "silver_lines"), as_of)
