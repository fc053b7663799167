"""Input tables for the corpus queries, each stored in a folder as ``<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from arpent.sources.tables import table_path

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``conversations`` with all its columns."""
    return spark.read.parquet(table_path(folder, name))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``num_folds``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate classifiers."""
    return in_fold(0, 5)


def read_training_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    """Read ``(doc_id, label)`` from one column of ``labels``, excluding held-out documents."""
    labels = read_table(spark, folder, "labels").filter(~is_held_out())
    return labels.select("doc_id", col(label_col).alias("label"))
