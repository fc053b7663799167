"""Run streaming jobs on live input or on a replay of a stored table."""

import re
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from arpent import settings
from arpent.session import TUNING_CONF, defaults
from arpent.sources.tables import Source, read_table, table_path
from arpent.storage.scratch import new_scratch_path

# Maps a streaming DataFrame to a writer. The runner sets the checkpoint location and trigger.
StreamingJob = Callable[[DataFrame], DataStreamWriter]

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_path: str
) -> StreamingQuery:
    """Start a streaming query, or resume it from ``checkpoint_path``.

    State never expires, so it is kept off-heap in RocksDB unless the session configures another
    provider. ``spark.sql.shuffle.partitions`` fixes the number of state partitions on the first
    run, so size it for future state growth. If unset, it defaults to one partition per core.
    """
    # A streaming query keeps the configuration it was started with.
    num_cores = str(spark.sparkContext.defaultParallelism)
    with defaults(
        spark,
        TUNING_CONF
        | {
            _STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER,
            "spark.sql.shuffle.partitions": num_cores,
        },
    ):
        return writer.option("checkpointLocation", checkpoint_path).start()


def run_available_now(
    stream_df: DataFrame, job: StreamingJob, checkpoint_path: str
) -> None:
    """Run a job on all unprocessed input with the ``availableNow`` trigger, then stop."""
    writer = job(stream_df).trigger(availableNow=True)
    start(stream_df.sparkSession, writer, checkpoint_path).awaitTermination()


def replay(
    spark: SparkSession,
    source: Source,
    table_name: str,
    *jobs: StreamingJob,
    columns: Sequence[str] = ("*",),
) -> None:
    """Stream an entire input table through ``jobs``, restarting them after the first file.

    A multi-file table is read in place. Any other table is first split into multiple files.
    Each micro-batch reads up to ``spark.arpent.streamBatchBytes``, and at least one file.
    """
    work_dir = new_scratch_path(spark, "replay")
    num_cores = spark.sparkContext.defaultParallelism
    df = read_table(spark, source, table_name).select(*columns)
    if not callable(source) and len(df.inputFiles()) > 1:
        input_dir = table_path(source, table_name)
    else:
        input_dir = f"{work_dir}/pieces"
        rows_per_file = df.count() // max(2, num_cores) + 1
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(input_dir)
        df = spark.read.schema(df.schema).parquet(input_dir)

    first_file = unquote(min(df.inputFiles()).rpartition("/")[2])
    # By default, Spark skips files that are a week older than the newest one it has seen.
    options = {
        "maxFileAge": "36500d",
        "maxBytesPerTrigger": settings.get_stream_batch_bytes(spark),
    }
    for path_glob in (re.sub(r"\W", r"\\\g<0>", first_file), "*"):
        reader = spark.readStream.options(pathGlobFilter=path_glob, **options)
        stream_df = reader.load(input_dir, "parquet", df.schema)
        for job_index, job in enumerate(jobs):
            run_available_now(stream_df, job, f"{work_dir}/progress-{job_index}")
