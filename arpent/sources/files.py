"""Load a list of files as DataFrame rows, and open those files inside Python tasks."""

import io
import re
from collections.abc import Sequence
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from arpent import settings
from arpent.storage.folders import escape_glob

_URL_PATTERN = re.compile(
    r"(?s)(?:(?P<scheme>[A-Za-z][\w+.-]*):(?://(?P<host>[^/]*))?)?(?P<path>/.*)"
)
_ARROW_SCHEMES = {"s3a": "s3"}
_BUFFER_BYTES = 1 << 20


def load_files(spark: SparkSession, urls: Sequence[str]) -> DataFrame:
    """Return ``(url, content)`` for each file, including empty ones, for use with :func:`open_file`.

    Files on a file system that tasks can stream from have a null ``content`` and no size limit.
    Others are loaded by Spark's own connector, which is limited to 2 GB per file.
    """
    urls_df = spark.createDataFrame(
        pa.table(
            {
                "url": pa.array(urls, "string"),
                "number": pa.array(range(len(urls)), "int32"),
            }
        )
    )
    if {
        _URL_PATTERN.fullmatch(url)["scheme"] for url in urls
    } <= settings.get_streamed_schemes(spark):
        num_partitions = max(
            min(len(urls), 2 * spark.sparkContext.defaultParallelism), 1
        )
        partitioned_df = urls_df.repartitionById(num_partitions, "number")
        return partitioned_df.select("url", lit(None).cast("binary").alias("content"))
    loaded_df = spark.read.load(list(map(escape_glob, urls)), "binaryFile")
    loaded_df = loaded_df.select(col("path").alias("url"), "content")
    return loaded_df.union(
        urls_df.join(loaded_df, "url", "left_anti").select("url", lit(b""))
    )


def open_file(url: str, content: bytes | None) -> BinaryIO:
    """Open a binary stream over ``content``, or over ``url`` if ``content`` is ``None``."""
    if content is not None:
        return io.BytesIO(content)
    file_system, path = locate(url)
    return file_system.open_input_stream(
        path, compression=None, buffer_size=_BUFFER_BYTES
    )


def locate(url: str) -> tuple[FileSystem, str]:
    """Resolve an unescaped URL, as listed by Spark, to an Arrow file system and path."""
    scheme, host, path = _URL_PATTERN.fullmatch(url).groups()
    if scheme in (None, "file"):
        return LocalFileSystem(), path
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host or ''}{quote(path)}"
    )
