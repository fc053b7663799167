"""Serving jobs and views, exposed as named queries over the input tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from arpent.operators.keysets import KeySet
from arpent.schemas import FLAT, HOUSE
from arpent.sources.tables import Source, read_latest, read_table
from arpent.storage.warehouse import ScratchWarehouse
