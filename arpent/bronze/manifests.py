"""Read and write ``manifest.txt``, which records a bronze folder's contents and provenance."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    format_string,
    get,
    lit,
    regexp_extract_all,
    sha2,
    sort_array,
    try_element_at,
    when,
)

from arpent.operators.shipping import shipped
from arpent.sources.files import load_files, open_file
from arpent.storage import folders

MANIFEST_FILENAME = "manifest.txt"
# Inside a table directory, the underscore prefix stops SQL engines from reading the file as data.
HIDDEN_MANIFEST_FILENAME = f"_{MANIFEST_FILENAME}"

# Required manifest keys, each written on its own line as key=value.
MANIFEST_KEYS = (
    "url",
    "year",
    "dep",
    "ingest_id",
    "raw_size_bytes",
    "raw_sha256",
    "dep_size_bytes",
    "dep_sha256",
    "total_rows_scanned",
    "kept_rows",
    "generated_utc",
)


def write_text_manifests(
    manifests: DataFrame, root: str, filename: str = MANIFEST_FILENAME
) -> None:
    """Write one manifest file per row, to the row's ``folder`` under ``root``."""
    lines = (format_string(f"{key}=%s\n", key) for key in MANIFEST_KEYS)
    bodies = manifests.withColumn("year", col("file_year")).select(
        "folder", concat(*lines)
    )
    files = (
        (f"{root}/{folder}/{filename}", body)
        for folder, body in bodies.toLocalIterator()
    )
    folders.write_texts(manifests.sparkSession, files)


def read_text_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read plain and hidden manifests into ``manifest_path`` and ``body`` columns."""

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = []
            for row in batch.to_pylist():
                with open_file(**row) as file:
                    bodies.append(file.read().decode(errors="replace"))
            yield pa.record_batch([batch["url"], bodies], ["manifest_path", "body"])

    urls = folders.find_files(
        spark, root, f"{{{MANIFEST_FILENAME},{HIDDEN_MANIFEST_FILENAME}}}"
    )
    schema = "manifest_path string, body string"
    return load_files(spark, urls).mapInArrow(shipped(read_batches, open_file), schema)


def get_manifest_value(key: str) -> Column:
    """Return the last value for ``key`` in a manifest's ``body``, or null if the key is absent."""
    values = regexp_extract_all("body", lit(f"(?md)^{key}=(.*)"))
    return try_element_at(values, lit(-1))


def combine_digests(digest_column: str) -> Column:
    """Aggregate file digests: return a single digest as is, otherwise hash the sorted digests."""
    digests = sort_array(collect_list(digest_column))
    combined_digest = sha2(array_join(digests, ""), 256)
    return when(count("*") == 1, get(digests, 0)).otherwise(combined_digest)
