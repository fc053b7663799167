"""Streaming jobs that run on a replay of the input tables, with one restart partway through."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from arpent.schemas import DEED_LINES, SILVER
from arpent.silver.lines import parse_lines
from arpent.sources.downloads import STATUS_OK
from arpent.sources.tables import Source, read_latest, read_table
from arpent.storage.scratch import new_scratch_path
from arpent.storage.table import TableLayout
from arpent.storage.warehouse import ScratchWarehouse
from arpent.streaming import appends
from arpent.streaming.running import replay

log = logging.getLogger(__name__)

# The raw line columns that the jobs require.
_LINE_COLUMNS = [
    name
    for name in DEED_LINES
    if name in (*SILVER, "line_id", "file_year", "code_departement")
]


def stream_bronze_to_silver(spark: SparkSession, data: Source) -> DataFrame:
    """Parse raw lines as they arrive, and append each to the silver table exactly once."""
    departments_df = read_table(spark, data, "departments")
    silver_table = _new_table(spark, appends.SILVER_WITH_LINE_ID)
    replay(
        spark,
        data,
        "deed_lines",
        lambda raw_df: silver_table.writer(parse_lines(raw_df, departments_df)),
        columns=_LINE_COLUMNS,
    )
    return silver_table.read(spark)


def stream_clean_sales(spark: SparkSession, data: Source) -> DataFrame:
    """Emit each plausible sale once, the first time it appears in any ingest."""
    sales_table = _new_table(spark, appends.NEW_SALES)
    replay(
        spark,
        data,
        "silver_lines",
        lambda silver_df: sales_table.writer(
            appends.deduplicate_sales(silver_df), clustered=True
        ),
    )
    return sales_table.read(spark)


def stream_price_alerts(spark: SparkSession, data: Source) -> DataFrame:
    """Alert on incoming lines that are outliers against their commune's prior-year price."""
    departments_df = read_table(spark, data, "departments")
    benchmarks_df = appends.compute_price_benchmarks(
        read_latest(spark, data, "price_months")
    )
    alerts_table = _new_table(spark, appends.PRICE_ALERTS)
    replay(
        spark,
        data,
        "deed_lines",
        lambda raw_df: alerts_table.writer(
            appends.price_alerts(parse_lines(raw_df, departments_df), benchmarks_df)
        ),
        columns=_LINE_COLUMNS,
    )
    return alerts_table.read(spark)


def _new_table(spark: SparkSession, layout: TableLayout) -> appends.AppendTable:
    return appends.AppendTable(new_scratch_path(spark, "stream"), layout)
