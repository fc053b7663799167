"""Pipeline runs, exposed as named queries over the input tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from arpent.operators.keysets import KeySet
from arpent.plans.requests import plan_scopes
from arpent.scopes import SELECT_ALL, Selection
from arpent.sources.tables import Source, read_table
from arpent.storage.scratch import get_scratch_folder, generate_unique_name
from arpent.storage.warehouse import ScratchWarehouse, Warehouse


def plan_run_scopes(spark: SparkSession, data: Source) -> DataFrame:
    """Validate the run requests and list the scopes that each would process."""
    return plan_scopes(read_table(spark, data, "run_requests"))
