"""Read downloaded gzip CSV files, parsing each with its own header.

Spark's CSV reader applies one header to all files, and either fails on a truncated file or reads it
partially. Publishers rename and reorder columns, and downloads get interrupted, so files are loaded
as rows (``file_id``, ``ingest_id``, ``file_year``, ``url``, ``content``) and parsed here. A file
whose ``content`` is null is streamed from its ``url`` and has no size limit.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    array_position,
    array_size,
    array_union,
    coalesce,
    col,
    concat,
    count_if,
    create_map,
    explode,
    first,
    format_string,
    get,
    lit,
    nullif,
    posexplode_outer,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    replace,
    reverse,
    size,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from arpent.operators.shipping import shipped
from arpent.schemas import RAW_FIELDS
from arpent.sources.files import load_files, locate
from arpent.sources.inflate import (
    BLOCK_CHARS,
    QUOTED_TEXT_PATTERN,
    RECORD_PATTERN,
    read_file_headers,
    read_text_blocks,
)
from arpent.storage import folders

log = logging.getLogger(__name__)

# Known header names for the department column, in priority order.
DEPARTMENT_HEADERS = (
    "Code departement",
    "code_departement",
    "code département",
    "code_departement_libelle",
)

# Maps each output column to its candidate header names. The first one present in a file is used.
HeaderAliases = Mapping[str, Sequence[str]]
STANDARD_HEADER_ALIASES = {
    name: DEPARTMENT_HEADERS if name == "code_departement" else (name,)
    for name in RAW_FIELDS
}

FILE_KEYS = ("file_id", "ingest_id", "file_year")
STATUS_OK = "ok"

_PATH_YEAR_PATTERN = r".*(?<![0-9A-Za-z])((?:19|20)\d\d)(?![0-9A-Za-z])"
_MAX_REPORTED_HEADER_NAMES = 40


def read_downloads(spark: SparkSession, folder: str, ingest_id: str) -> DataFrame:
    """Recursively list a folder's ``*.csv.gz`` files as downloads, without opening them.

    A file's year is the last one in its path, as in ``2024/full.csv.gz`` or ``deeds_2024.csv.gz``.
    Its ingest ID comes from an ``ingest=<id>`` folder in the path, and defaults to ``ingest_id``.
    """
    if not folders.exists(spark, folder):
        raise ValueError(f"There is no folder {folder}.")
    year_col = coalesce(
        regexp_extract("url", _PATH_YEAR_PATTERN, 1).try_cast("int"),
        raise_error(concat(lit("No year in the path "), "url")),
    )
    ingest_col = coalesce(extract_partition_value("url", "ingest"), lit(ingest_id))
    return urls_to_downloads(
        spark, folders.find_files(spark, folder, "[^._]*.csv.gz"), ingest_col, year_col
    )


def urls_to_downloads(
    spark: SparkSession, urls: Sequence[str], ingest_col: Column, year_col: Column
) -> DataFrame:
    """Build a downloads DataFrame, deriving each file's ingest ID and year from its ``url``."""
    return load_files(spark, urls).select(
        xxhash64(ingest_col, "url").alias("file_id"),
        ingest_col.alias("ingest_id"),
        year_col.alias("file_year"),
        "url",
        "content",
    )


def extract_partition_value(path: Column | str, key: str) -> Column:
    """Extract the value of the last ``<key>=<value>`` folder in a path, or null if there is none."""
    return nullif(regexp_extract(path, f"(?:^|.*/){key}=([^/]*)/", 1), lit(""))


def save_downloads(files: DataFrame, folder: str) -> None:
    """Write downloads to a folder in the layout that :func:`read_downloads` expects."""

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"]):
                file_system, path = locate(f"{folder}/{name}")
                file_system.create_dir(path.rpartition("/")[0])
                with file_system.open_output_stream(path, compression=None) as file:
                    file.write(content.as_buffer())
            yield batch.select(["name"])

    relative_path = format_string(
        "ingest=%s/%d/file%x.csv.gz", "ingest_id", "file_year", "file_id"
    )
    named_files = files.select(relative_path.alias("name"), "content")
    saved_files = named_files.mapInArrow(shipped(write_batches, locate), "name string")
    saved_files.write.format("noop").mode("append").save()


def scan_files(
    files: DataFrame,
    block_chars: int = BLOCK_CHARS,
    headings: HeaderAliases = STANDARD_HEADER_ALIASES,
) -> DataFrame:
    """Parse files into one row per record, with at least one row per file.

    Materialize the result to both validate and read the files from a single scan. Besides the file
    keys and ``status``, each record has the columns in ``headings``, ``other_fields`` (all other
    named fields, as JSON) and ``surplus`` (its field count minus the header's). ``surplus`` is null
    in placeholder rows with no record. Each file's first row holds its metadata in the ``source``
    struct.
    """
    column_indices = array(
        *(_find_header_index(aliases) for aliases in headings.values())
    )
    blocks = _read_blocks(files, block_chars).withColumn("places", column_indices)
    records = _split_records(
        blocks.withColumn("others", _get_extra_headers(col("header"), col("places")))
    )
    extra_fields = transform(
        "others", lambda entry: create_map(entry["name"], _get_field(entry["at"]))
    )
    return records.select(
        *FILE_KEYS,
        "status",
        "source",
        "surplus",
        *(_get_field(col("places")[i]).alias(name) for i, name in enumerate(headings)),
        when(size("others") > 0, to_json(extra_fields)).alias("other_fields"),
    )


def scan_lines(files: DataFrame) -> DataFrame:
    """Scan files like :func:`scan_files`, but keep each record's fields in one CSV ``line``.

    ``block`` and ``position`` give the order of the records within their file.
    """
    blocks = _read_blocks(files, BLOCK_CHARS).withColumn(
        "place", _find_header_index(DEPARTMENT_HEADERS)
    )
    return _split_records(blocks).select(
        *FILE_KEYS,
        "status",
        "source",
        "surplus",
        "block",
        "position",
        _get_field(col("place")).alias("code_departement"),
        to_csv_line(col("fields")).alias("line"),
    )


def to_csv_line(fields: Column) -> Column:
    """Join fields into a CSV record, quoting only those that need it."""

    def quote_if_needed(field: Column) -> Column:
        quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return when(field.rlike('[",\r\n]'), quoted).otherwise(field)

    needs_no_quoting = ~array_join(fields, "").rlike('[",\r\n]')
    return array_join(
        when(needs_no_quoting, fields).otherwise(transform(fields, quote_if_needed)),
        ",",
    )


def extract_records(scan_df: DataFrame) -> DataFrame:
    """Return the records in a scan. Empty and missing fields are null."""
    return scan_df.filter(col("surplus").isNotNull()).drop(
        "status", "source", "surplus"
    )


def extract_file_metadata(scan_df: DataFrame) -> DataFrame:
    """Return each scanned file's ``url``, ``status``, ``dep_column``, ``header``, size and digest.

    ``header_names`` lists the first column names of a header that has no department column.
    """
    header_preview = array_join(F.slice("header", 1, _MAX_REPORTED_HEADER_NAMES), "|")
    return (
        scan_df.filter(col("source").isNotNull())
        .select(*FILE_KEYS, "status", "source.*")
        .withColumn(
            "header_names",
            when(col("status") == "no_department_column", header_preview),
        )
    )


def extract_file_checks(scan_df: DataFrame) -> DataFrame:
    """Return the output of :func:`extract_file_metadata`, plus record counts for valid files."""
    surplus = col("surplus")
    is_valid = col("status") == STATUS_OK
    count_conditions = {
        "records": surplus.isNotNull(),
        "short_records": surplus < 0,
        "long_records": surplus > 0,
    }
    # Pre-aggregate so that only two rows per file are sorted to find its metadata.
    partial_counts = scan_df.groupBy(*FILE_KEYS, "status", "source").agg(
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        )
    )
    source = first("source", ignorenulls=True)
    for name in count_conditions:
        source = source.withField(name, when(is_valid, F.sum(name)))
    return extract_file_metadata(
        partial_counts.groupBy(*FILE_KEYS, "status").agg(source.alias("source"))
    )


def read_records(files: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Read the records of all valid files as string columns."""
    return extract_records(scan_files(files, block_chars))


def validate_files(files: DataFrame) -> DataFrame:
    """Return each file's ``status`` and, if it is valid, its department column and record counts."""
    checks = extract_file_checks(scan_files(files))
    return checks.select(
        *FILE_KEYS, "status", "dep_column", "records", "short_records", "long_records"
    )


def get_rejected_files(scan_df: DataFrame) -> DataFrame:
    """Return the files that a scan skipped entirely, with their ``status``."""
    return extract_file_metadata(scan_df.filter(col("status") != STATUS_OK))


def log_rejected_files(scan_df: DataFrame) -> None:
    """Log how many files a scan skipped for each reason."""
    status_counts = (
        get_rejected_files(scan_df).groupBy("status").agg(F.count("*"), F.min("url"))
    )
    for status, count, example_url in status_counts.collect():
        log.warning(
            "Skipping %d files with status %s, such as %s.", count, status, example_url
        )


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Count, per ingest and column name, the readable files whose header contains that name.

    A standard field is ``complete``, ``partial`` or ``absent``; any other name is ``nonstandard``.
    """
    standard_names = lit(list(RAW_FIELDS))
    column_name = col("column_name")
    status = (
        when(~array_contains(standard_names, column_name), "nonstandard")
        .when(col("files_with_column") == 0, "absent")
        .when(col("files_with_column") < col("file_count"), "partial")
        .otherwise("complete")
    )
    return (
        header_names(files)
        .withColumn("column_name", explode(array_union("names", standard_names)))
        .groupBy("ingest_id", column_name)
        .agg(
            count_if(array_contains("names", column_name)).alias("files_with_column"),
            F.count("*").alias("file_count"),
        )
        # Every file is counted under the standard names, so the maximum is the ingest's total.
        .withColumn(
            "file_count", F.max("file_count").over(Window.partitionBy("ingest_id"))
        )
        .withColumn("status", status)
    )


def header_names(files: DataFrame) -> DataFrame:
    """Return each readable file with its size, digest and header column ``names``."""
    readable_files = read_file_headers(files).filter(col("defect").isNull())
    return readable_files.withColumn("names", _split_fields(col("header"))).drop(
        "defect", "header"
    )


def _read_blocks(files: DataFrame, block_chars: int) -> DataFrame:
    """Read and repartition text blocks, adding their file's ``dep_column`` and ``status``."""
    header_matches = (
        when(array_contains("header", name), name) for name in DEPARTMENT_HEADERS
    )
    status = when(col("dep_column").isNull(), "no_department_column").otherwise(
        STATUS_OK
    )
    return (
        read_text_blocks(files.select(*FILE_KEYS, "url", "content"), block_chars)
        .repartition("file_id", "block")
        .withColumn("header", _split_fields(col("header")))
        .withColumn("dep_column", coalesce(*header_matches))
        .withColumn("status", coalesce("defect", status))
    )


def _split_records(blocks: DataFrame) -> DataFrame:
    text = when(col("status") == STATUS_OK, col("text"))
    records = regexp_extract_all(text, lit(rf"(?!\z)({RECORD_PATTERN})(?:\r?\n|\z)"))
    file_metadata = struct(
        "url", "dep_column", "header", "raw_size_bytes", "raw_sha256"
    )
    is_first = (col("block") == 0) & (zeroifnull("position") == 0)
    exploded = posexplode_outer(transform(records, _split_fields)).alias(
        "position", "fields"
    )
    return blocks.select("*", exploded).withColumns(
        {
            "source": when(is_first, file_metadata),
            "surplus": array_size("fields") - array_size("header"),
        }
    )


def _split_fields(record: Column) -> Column:
    """Split a CSV record into unquoted fields. A blank line yields an empty array."""
    field_pattern = rf',((?:"{QUOTED_TEXT_PATTERN}"?+)?+[^,]*+)'
    quoted_fields = regexp_extract_all(concat(lit(","), record), lit(field_pattern))
    return (
        when(record == "", array())
        .when(record.contains('"'), transform(quoted_fields, _unquote))
        .otherwise(split(record, ","))
    )


def _unquote(field: Column) -> Column:
    quoted_text, suffix = (
        regexp_extract(field, rf'(?s)^"({QUOTED_TEXT_PATTERN})"?+(.*)', n)
        for n in (1, 2)
    )
    unquoted = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), unquoted).otherwise(field)


def _get_field(index: Column) -> Column:
    return nullif(get("fields", index), lit(""))


def _find_header_index(aliases: Sequence[str]) -> Column:
    """Return the header index of the first matching alias, using its last occurrence if repeated."""
    reverse_positions = (
        nullif(array_position(reverse("header"), alias), lit(0)) for alias in aliases
    )
    return (size("header") - coalesce(*reverse_positions)).cast("int")


def _get_extra_headers(header: Column, column_indices: Column) -> Column:
    """Return the name and index of every named column that is not in ``column_indices``."""
    entries = transform(
        header, lambda name, i: struct(name.alias("name"), i.alias("at"))
    )
    used_indices = array_compact(column_indices)
    return F.filter(
        entries,
        lambda entry: (entry["name"] != "")
        & ~array_contains(used_indices, entry["at"]),
    )
