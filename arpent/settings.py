"""Tuning options, set through Spark config. They affect plans and batching, never results."""

from pyspark.sql import SparkSession

HOT_GROUP_ROWS = "spark.arpent.hotGroupRows"
SORT_ROWS = "spark.arpent.sortRows"
INLINE_KEYS = "spark.arpent.inlineKeys"
BROADCAST_ROWS = "spark.arpent.broadcastRows"
STREAM_BATCH_BYTES = "spark.arpent.streamBatchBytes"
STREAMED_SCHEMES = "spark.arpent.streamedSchemes"


def get_hot_group_rows(spark: SparkSession) -> int:
    """Return the row count up to which a group is always small enough to sort in one task."""
    return int(spark.conf.get(HOT_GROUP_ROWS, "100000"))


def get_sort_rows(spark: SparkSession) -> int:
    """Return the approximate maximum rows to sort per task, for jobs that size their own tasks."""
    return int(spark.conf.get(SORT_ROWS, "500000"))


def get_inline_keys(spark: SparkSession) -> int:
    """Return the maximum number of keys to inline as a literal filter; longer lists are joined."""
    return int(spark.conf.get(INLINE_KEYS, "5000"))


def get_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a lookup table; larger ones are shuffled."""
    return int(spark.conf.get(BROADCAST_ROWS, "200000"))


def get_stream_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum bytes of input files per micro-batch when replaying a stream."""
    return int(spark.conf.get(STREAM_BATCH_BYTES, str(16 << 30)))


def get_streamed_schemes(spark: SparkSession) -> set[str]:
    """Return the URL schemes for which tasks stream files through Arrow instead of Spark."""
    return set(
        spark.conf.get(STREAMED_SCHEMES, "file,hdfs,s3,s3a,gs,abfs,abfss").split(",")
    )
