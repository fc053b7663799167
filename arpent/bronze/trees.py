"""Read and write ``ingest=/year=/dep=`` partition trees of gzip CSV files with source headers.

These trees need no catalog and can be read or written by other tools. Each file is parsed using
its own header, so ingests with different schemas can coexist.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count,
    explode,
    floor,
    lit,
    pmod,
    regexp_replace,
    sequence,
    substring_index,
    xxhash64,
)

from arpent.bronze.ingest import FOLDER, with_department
from arpent.bronze.manifests import (
    MANIFEST_FILENAME,
    combine_digests,
    read_text_manifests,
    get_manifest_value,
    write_text_manifests,
)
from arpent.bronze.tables import RECORDS, to_folders
from arpent.operators.joins import broadcast_if_small, cross_join_distinct
from arpent.operators.keysets import KeySet
from arpent.scopes import SELECT_ALL, Selection, current_ingest_id
from arpent.sources import downloads
from arpent.sources.downloads import STATUS_OK, HeaderAliases, extract_partition_value
from arpent.storage import folders
from arpent.storage.scratch import checkpoint_dataframe, materialise, stored_briefly
from arpent.storage.table import RETIRED_MARKER

RECORDS_PER_FILE = 1_000_000

_PARTITION_GLOB = "ingest=*/year=*/dep=*"
_MAX_REPORTED_CORRUPT_FILES = 10
_MANIFEST_FIELD_TYPES = {
    "raw_size_bytes": "bigint",
    "raw_sha256": "string",
    "dep_size_bytes": "bigint",
    "dep_sha256": "string",
    "total_rows_scanned": "bigint",
    "kept_rows": "bigint",
}


class CorruptBronzeError(ValueError):
    """Raised when a bronze file is unreadable, since continuing would silently drop its records."""


def ingest_whole_files(
    files: DataFrame,
    departments: DataFrame,
    root: str,
    selection: Selection = SELECT_ALL,
    records_per_file: int = RECORDS_PER_FILE,
) -> DataFrame:
    """Partition one national file per ingest and year by department, and report on the output.

    A valid file produces a partition, a manifest and a report row for every department. Partitions
    with no records get a header-only file. A rejected file writes nothing and produces one report
    row with the reason. Reruns overwrite only the partitions they write.
    """
    files = selection.restrict(files)
    departments = selection.restrict(departments)
    if (
        duplicate := files.groupBy("ingest_id", "file_year")
        .count()
        .filter("count > 1")
        .first()
    ):
        raise ValueError(
            f"{duplicate.file_year} has several files; ingest pieces into a warehouse."
        )
    with stored_briefly(with_department(downloads.scan_lines(files))) as scanned:
        downloads.log_rejected_files(scanned)
        file_checks = checkpoint_dataframe(downloads.extract_file_checks(scanned))
        row_counts = scanned.groupBy("file_id", "dep").agg(
            count("*").alias("kept_rows")
        )
        target_partitions = cross_join_distinct(
            file_checks.filter(col("status") == STATUS_OK), departments, "dep"
        )
        partition_counts = target_partitions.join(
            row_counts, ["file_id", "dep"], "left"
        )
        write_plan = checkpoint_dataframe(partition_counts.fillna({"kept_rows": 0}))
        _write_lines(scanned, write_plan, root, records_per_file)

    folder_stats = checkpoint_dataframe(
        _compute_folder_stats(
            files.sparkSession, root, KeySet(write_plan.select(*FOLDER))
        )
    )
    manifest_columns = {
        "total_rows_scanned": col("records"),
        "generated_utc": lit(current_ingest_id()),
    }
    write_text_manifests(
        write_plan.join(folder_stats, list(FOLDER)).withColumns(manifest_columns), root
    )

    report = _build_ingest_report(folder_stats, root)
    rejected = file_checks.filter(col("status") != STATUS_OK)
    common_columns = [name for name in report.columns if name in rejected.columns]
    return report.unionByName(
        rejected.select(*common_columns), allowMissingColumns=True
    )


def read_folders(
    spark: SparkSession, root: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Read a tree's standard fields as strings. Raises :class:`CorruptBronzeError` eagerly."""
    scanned = downloads.scan_files(selection.restrict(_list_data_files(spark, root)))
    return downloads.extract_records(_require_readable_files(scanned))


def read_source_columns(
    spark: SparkSession,
    root: str,
    header_aliases: HeaderAliases | None = None,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Read a tree's records with their partition columns and the given source columns as strings.

    Without ``header_aliases``, the schema is the union of all stored headers. Empty values and
    columns missing from a file are null. Raises :class:`CorruptBronzeError` eagerly.
    """
    files = selection.restrict(_list_data_files(spark, root))
    if header_aliases is None:
        names = (
            downloads.header_names(files).select(explode("names")).distinct().collect()
        )
        header_aliases = {name: [name] for (name,) in sorted(names) if name}
    # Use positional names: source columns may differ only by case or collide with scan columns.
    positional_aliases = {
        f"column_{n}": names for n, names in enumerate(header_aliases.values())
    }
    scanned = _require_readable_files(
        downloads.scan_files(files, headings=positional_aliases).drop("other_fields")
    )
    return (
        downloads.extract_records(scanned)
        .join(broadcast_if_small(files.select("file_id", "dep")), "file_id")
        .select("ingest_id", "file_year", "dep", *positional_aliases)
        .toDF("ingest_id", "file_year", "dep", *header_aliases)
    )


def _list_data_files(spark: SparkSession, root: str) -> DataFrame:
    if not folders.exists(spark, root):
        raise ValueError(f"There is no folder {root}.")
    retired_markers = set(
        folders.find_paths(spark, root, f"{_PARTITION_GLOB}/{RETIRED_MARKER}")
    )
    all_urls = folders.find_paths(spark, root, f"{_PARTITION_GLOB}/[^._]*.gz")
    active_urls = [
        url
        for url in all_urls
        if f"{url.rpartition('/')[0]}/{RETIRED_MARKER}" not in retired_markers
    ]
    ingest, year, dep = (
        extract_partition_value("url", name) for name in RECORDS.partition_by
    )
    return downloads.urls_to_downloads(
        spark, active_urls, ingest, year.cast("int")
    ).withColumn("dep", dep)


def _require_readable_files(scanned: DataFrame) -> DataFrame:
    scanned = materialise(scanned)
    if corrupt_files := downloads.get_rejected_files(scanned).take(
        _MAX_REPORTED_CORRUPT_FILES
    ):
        details = "\n".join(f"{file.url}: {file.status}" for file in corrupt_files)
        raise CorruptBronzeError(
            f"Restore these bronze files, or ingest their year again:\n{details}"
        )
    return scanned


def _write_lines(
    scanned: DataFrame, write_plan: DataFrame, root: str, records_per_file: int
) -> None:
    """Write each of a partition's files in a separate task, so each starts with one header row."""
    spark = scanned.sparkSession
    write_plan = write_plan.withColumn(
        "parts", floor(col("kept_rows") / (records_per_file + 1)) + 1
    )
    max_parts = write_plan.agg(F.max("parts")).first()[0] or 1
    num_tasks = max(max_parts, int(spark.conf.get("spark.sql.shuffle.partitions")))
    headers = write_plan.select(
        *FOLDER,
        explode(sequence(lit(0), col("parts") - 1)).alias("part"),
        lit(-1).alias("block"),
        lit(0).alias("position"),
        downloads.to_csv_line(col("header")).alias("line"),
    )
    part_counts = broadcast_if_small(write_plan.select("file_id", "dep", "parts"))
    records = scanned.join(part_counts, ["file_id", "dep"]).withColumn(
        "part", (col("block") + col("position")) % col("parts")
    )
    task_id = (pmod(xxhash64(*FOLDER), lit(num_tasks)) + col("part")).cast("int")
    lines = headers.unionByName(records.select(*headers.columns)).repartitionById(
        num_tasks, task_id
    )
    (
        to_folders(lines)
        .sortWithinPartitions(*RECORDS.partition_by, "block", "position")
        .select(*RECORDS.partition_by, "line")
        .write.partitionBy(*RECORDS.partition_by)
        .options(partitionOverwriteMode="dynamic", maxRecordsPerFile=0)
        .mode("overwrite")
        .text(root, compression="gzip")
    )
    # Only the text writer allows a different header per file, but it forces a .txt extension.
    for path in folders.find_paths(
        spark, root, f"{_PARTITION_GLOB}/part-*.c000.txt.gz"
    ):
        folders.rename(spark, path, path.removesuffix("txt.gz") + "csv.gz")


def _compute_folder_stats(
    spark: SparkSession, root: str, written_partitions: KeySet
) -> DataFrame:
    folder = substring_index(regexp_replace("url", "/[^/]*$", ""), "/", -3).alias(
        "folder"
    )
    return (
        downloads.header_names(written_partitions.keep(_list_data_files(spark, root)))
        .groupBy(*FOLDER, folder)
        .agg(
            F.min(array_join("names", "|")).alias("stored_header"),
            F.sum("raw_size_bytes").alias("dep_size_bytes"),
            combine_digests("raw_sha256").alias("dep_sha256"),
        )
    )


def _build_ingest_report(folder_stats: DataFrame, root: str) -> DataFrame:
    manifests = read_text_manifests(folder_stats.sparkSession, root)
    relative_path = substring_index("manifest_path", "/", -4)
    return folder_stats.join(
        manifests, relative_path == concat("folder", lit(f"/{MANIFEST_FILENAME}"))
    ).select(
        "ingest_id",
        "file_year",
        "dep",
        lit(STATUS_OK).alias("status"),
        col("stored_header").alias("header_names"),
        relative_path.alias("manifest_path"),
        *(
            get_manifest_value(key).cast(data_type).alias(key)
            for key, data_type in _MANIFEST_FIELD_TYPES.items()
        ),
    )
