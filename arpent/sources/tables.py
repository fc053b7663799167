"""Schemas and readers for the input tables of the named queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from arpent import schemas
from arpent.scopes import filter_latest_version
from arpent.storage.warehouse import Warehouse

# A folder containing each table as ``<name>.parquet``, or a function that returns a table by name.
Source = str | Callable[[str], DataFrame]

INPUT_TABLES = {
    "source_files": schemas.DOWNLOADS,
    "national_files": schemas.DOWNLOADS,
    "deed_lines": schemas.DEED_LINES,
    "silver_lines": schemas.SILVER,
    "silver_legacy": schemas.LEGACY_SILVER,
    "gold_months": schemas.UNVERSIONED_GOLD,
    "price_months": schemas.SERVING,
    "communes": schemas.COMMUNES,
    "departments": schemas.DEPARTMENTS,
    "load_scopes": {"dep": "string", "annee": "int", "ingest_id": "string"},
    "run_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "ingest_id": "string",
        "dep_list": "string",
        "single_year": "int",
        "year_list": "string",
    },
    "ingest_manifests": {"manifest_path": "string", "body": "string"},
}


@dataclass(frozen=True)
class WarehouseSource:
    """A source that reads its layers from a warehouse."""

    warehouse: Warehouse
    read: Callable[[str], DataFrame]

    def __call__(self, name: str) -> DataFrame:
        return self.read(name)


def get_warehouse(source: Source) -> Warehouse | None:
    """Return the warehouse backing a source, or ``None`` if there is none."""
    return source.warehouse if isinstance(source, WarehouseSource) else None


def table_path(folder: str, name: str) -> str:
    """Return a table's path in a folder. It may be a single file or a directory."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    if callable(source):
        return source(name)
    columns = INPUT_TABLES[name]
    return (
        spark.read.schema(schemas.to_ddl(columns))
        .parquet(table_path(source, name))
        .select(*columns)
    )


def read_latest(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a versioned input table, keeping only the latest ingest of each department and year."""
    return filter_latest_version(read_table(spark, source, name))
