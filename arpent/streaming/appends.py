"""Append-only streaming jobs.

They write through Spark's file sink, whose commit log gives exactly-once output even when a batch
is retried. Read their output with :meth:`AppendTable.read`, which uses that log.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from arpent import schemas
from arpent.bronze.ingest import with_department
from arpent.bronze.tables import RECORDS, to_folders
from arpent.functions.prices import is_plausible, outlier_direction, price_per_m2
from arpent.gold.figures import COMMUNE_YEAR_KEYS
from arpent.gold.sales import SALE_KEYS, filter_plausible_lines
from arpent.insights.prices import build_yearly_series
from arpent.operators.joins import broadcast_if_small
from arpent.operators.keysets import KeySet
from arpent.silver.tables import SILVER
from arpent.sources.downloads import STATUS_OK, scan_files
from arpent.storage.table import TableLayout

SILVER_WITH_LINE_ID = replace(SILVER, columns={"line_id": "bigint", **SILVER.columns})

# Bronze records go to the ``status=ok`` partition. Other statuses hold one row per rejected file.
INGESTED_RECORDS = replace(
    RECORDS,
    columns={**RECORDS.columns, "status": "string"},
    partition_by=("status", *RECORDS.partition_by),
)

NEW_SALES = TableLayout(
    "new_sales",
    {**schemas.SILVER, "mois": "int", "prix_m2": "double"},
    partition_by=("annee",),
)

PRICE_ALERTS = TableLayout(
    name="price_alerts",
    columns={
        "line_id": "bigint",
        "ingest_id": "string",
        "dep": "string",
        "code_commune": "string",
        "type_local": "string",
        "date_mutation": "date",
        "prix_m2": "double",
        "benchmark_prix_m2": "double",
        "direction": "string",
    },
)


@dataclass(frozen=True)
class AppendTable:
    """An append-only table under ``root``, written by exactly one streaming job."""

    root: str
    layout: TableLayout

    @property
    def folder(self) -> str:
        """The table's storage path."""
        return f"{self.root}/{self.layout.name}"

    def writer(self, stream_df: DataFrame, clustered: bool = False) -> DataStreamWriter:
        """Build a writer that appends the stream, rebalanced by partition unless ``clustered``.

        Pass ``clustered`` for stateful streams, in which Spark cannot split a skewed partition.
        """
        layout = self.layout
        df = stream_df.select(*layout.columns)
        if not clustered:
            df = df.hint("rebalance", *layout.partition_by)
        return (
            df.writeStream.format(layout.file_format)
            .options(path=self.folder, **layout.options)
            .partitionBy(*layout.partition_by)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the rows of all committed batches."""
        layout = self.layout
        schema = schemas.to_ddl(layout.columns)
        df = spark.read.load(self.folder, layout.file_format, schema, **layout.options)
        return df.select(*layout.columns)


def build_bronze_records(files_df: DataFrame, departments_df: DataFrame) -> DataFrame:
    """Parse incoming files into records for the given departments, plus rows for rejected files."""
    scanned_df = KeySet(departments_df.select("dep")).mark(
        with_department(scan_files(files_df)), "listed"
    )
    return to_folders(scanned_df.filter(col("listed") | (col("status") != STATUS_OK)))


def deduplicate_sales(silver_df: DataFrame) -> DataFrame:
    """Deduplicate plausible sales across ingests, keeping the first occurrence of each."""
    return (
        filter_plausible_lines(silver_df)
        .dropDuplicates([*SALE_KEYS, "dep"])
        .withColumn("prix_m2", price_per_m2())
    )


def compute_price_benchmarks(monthly_df: DataFrame, min_sales: int = 10) -> DataFrame:
    """Return the published price per commune and property type, keyed by the following year.

    Computed once, so that micro-batches do not reread the serving table.
    """
    return broadcast_if_small(
        build_yearly_series(monthly_df)
        .filter(col("nb_ventes") >= min_sales)
        .withColumn("annee", col("annee") + 1)
        .select(*COMMUNE_YEAR_KEYS, col("prix_m2").alias("benchmark_prix_m2"))
    )


def price_alerts(
    parsed_df: DataFrame, benchmarks_df: DataFrame, factor: float = 2.0
) -> DataFrame:
    """Return plausible lines priced more than ``factor`` times above or below their benchmark."""
    price = col("prix_m2")
    return (
        parsed_df.withColumn("prix_m2", price_per_m2())
        .filter(is_plausible(price))
        .join(benchmarks_df, list(COMMUNE_YEAR_KEYS))
        .withColumn(
            "direction", outlier_direction(price, col("benchmark_prix_m2"), factor)
        )
        .filter(col("direction").isNotNull())
    )
