"""Expose a warehouse's layers as input tables for the named queries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from arpent.bronze.ingest import stored_lines
from arpent.gold.tables import read_gold
from arpent.plans.requests import FRENCH_DEPARTMENTS, build_department_table
from arpent.schemas import RAW_FIELDS
from arpent.serving.tables import MONTHLY
from arpent.silver.tables import open_silver
from arpent.sources.tables import INPUT_TABLES, Source, WarehouseSource, read_table
from arpent.storage.warehouse import Warehouse


def build_warehouse_source(
    warehouse: Warehouse, others: Source | None = None
) -> Source:
    """Build a source that reads the four layers from a warehouse and other tables from ``others``.

    Without ``others``, ``departments`` lists all French departments, with null name, region and
    class.
    """
    # Bronze records have no ID. A hash is enough, as the analyses only use it as a tie-breaker.
    line_id = xxhash64("file_id", *RAW_FIELDS)
    layer_readers = {
        "deed_lines": lambda: stored_lines(warehouse).withColumn("line_id", line_id),
        "silver_lines": lambda: open_silver(warehouse).read(),
        "gold_months": lambda: read_gold(warehouse),
        "price_months": lambda: warehouse.table(MONTHLY).read(),
    }

    def read(name: str) -> DataFrame:
        if name in layer_readers:
            return layer_readers[name]().select(*INPUT_TABLES[name])
        if others is not None:
            return read_table(warehouse.spark, others, name)
        if name == "departments":
            return build_department_table(warehouse.spark, FRENCH_DEPARTMENTS)
        raise ValueError(
            f"A warehouse has no {name}. Also name a folder with {name}.parquet."
        )

    return WarehouseSource(warehouse, read)
