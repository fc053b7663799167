"""Scratch space that outlives any executor: the shared folder in ``spark.checkpoint.dir``."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from arpent.storage.folders import ManagedFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"


def get_scratch_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get(CHECKPOINT_DIR, None)
        if folder is None and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share."
            )
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="arpent-"))
    return sc.getCheckpointDir()


def generate_unique_name() -> str:
    """Generate a unique name for a database, table or column."""
    return f"arpent_{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the scratch folder."""
    return f"{get_scratch_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the scratch folder, truncating its lineage."""
    get_scratch_folder(rows.sparkSession)
    return rows.checkpoint()


def materialise(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint_dataframe`, but use Parquet, for large results that are read in part."""
    folder = new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def stored_briefly(
    rows: DataFrame, reader: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Like :func:`materialise`, but delete the data on exit. ``reader`` can be any session."""
    spark = reader or rows.sparkSession
    folder = ManagedFolder(spark, get_scratch_folder(spark))
    try:
        rows.write.parquet(f"{folder.path}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")
    finally:
        folder.delete()
