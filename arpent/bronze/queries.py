"""Named queries that run the bronze jobs and checks on the input tables."""

from pyspark.sql import DataFrame, SparkSession

from arpent.bronze import audits
from arpent.bronze.trees import ingest_whole_files, read_source_columns
from arpent.scopes import DEFAULT_YEARS, SELECT_ALL, Selection, current_ingest_id
from arpent.sources import downloads
from arpent.sources.tables import Source, read_table, get_warehouse
from arpent.storage.folders import make_folder
from arpent.storage.scratch import materialise, new_scratch_path
from arpent.storage.warehouse import ScratchWarehouse

DEFAULT_EXTRACT = Selection(departments=("01", "33", "40", "75"), years=DEFAULT_YEARS)

# Columns that analysts query from bronze, mapped to their header aliases in the source files.
DEFAULT_SOURCE_COLUMNS = {
    "id_mutation": ["id_mutation"],
    "code_postal": ["code_postal"],
    "code_voie": ["code_voie"],
    "lot1_surface": ["lot1_surface"],
    "observations": ["observations"],
    "adresse_numero": ["adresse_numero", "No. voie"],
    "surface_terrain": ["surface_terrain", "Surface terrain (m²)"],
    "classe_energie": ["Classe énergie, A à G"],
}


def ingest_national_files(
    spark: SparkSession, data: Source, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Ingest whole national files from a download folder, preserving each source's header."""
    download_dir = new_scratch_path(spark, "downloads")
    make_folder(spark, download_dir)
    downloads.save_downloads(read_table(spark, data, "national_files"), download_dir)
    files = downloads.read_downloads(spark, download_dir, current_ingest_id())
    departments = read_table(spark, data, "departments")
    return ingest_whole_files(
        files, departments, new_scratch_path(spark, "bronze"), selection
    )


def bronze_source_columns(
    spark: SparkSession,
    data: Source,
    headings: downloads.HeaderAliases | None = DEFAULT_SOURCE_COLUMNS,
    tree: str | None = None,
) -> DataFrame:
    """Read source columns from a bronze directory tree, built from national files by default."""
    if tree is None:
        tree = new_scratch_path(spark, "bronze")
        files = read_table(spark, data, "national_files")
        ingest_whole_files(files, read_table(spark, data, "departments"), tree)
    return read_source_columns(spark, tree, headings)


def source_file_checks(spark: SparkSession, data: Source) -> DataFrame:
    """Validate downloaded files before ingestion and count records with the wrong field count."""
    checks = downloads.validate_files(read_table(spark, data, "source_files"))
    return checks.drop("ingest_id", "file_year")


def source_header_drift(spark: SparkSession, data: Source) -> DataFrame:
    """Find columns that the publisher dropped, renamed or added, before they turn into nulls."""
    return downloads.detect_header_drift(read_table(spark, data, "source_files"))


def source_records_read(spark: SparkSession, data: Source) -> DataFrame:
    """Read all valid downloads into one table of string columns, regardless of their headers."""
    columns = (
        "file_id",
        "ingest_id",
        "file_year",
        "date_mutation",
        "valeur_fonciere",
        "adresse_nom_voie",
        "code_commune",
        "nom_commune",
        "code_departement",
        "type_local",
        "surface_reelle_bati",
    )
    scanned = downloads.scan_files(read_table(spark, data, "source_files"))
    scanned = materialise(scanned.select(*columns, "status", "source", "surplus"))
    downloads.log_rejected_files(scanned)
    return downloads.extract_records(scanned)


def source_file_digests(spark: SparkSession, data: Source) -> DataFrame:
    """Compute each download's digest and flag files that changed since the previous download."""
    return audits.detect_download_changes(read_table(spark, data, "source_files"))


def ingest_row_counters(spark: SparkSession, data: Source) -> DataFrame:
    """Count the lines that each run scanned, kept for a department, or left unassigned."""
    return audits.count_ingest_rows(*_read_lines_and_departments(spark, data))


def scope_fingerprints(spark: SparkSession, data: Source) -> DataFrame:
    """Find the scopes that were downloaded again unchanged, and so need no reprocessing."""
    return audits.compute_scope_fingerprints(*_read_lines_and_departments(spark, data))


def approx_distinct_deeds(spark: SparkSession, data: Source) -> DataFrame:
    """Estimate distinct deed and parcel counts directly from the raw lines."""
    return audits.estimate_distinct_counts(*_read_lines_and_departments(spark, data))


def raw_column_profile(spark: SparkSession, data: Source) -> DataFrame:
    """Profile every raw field per ingest, to detect drift before it silently produces nulls."""
    return audits.profile_columns(read_table(spark, data, "deed_lines"))


def manifest_audit(spark: SparkSession, data: Source) -> DataFrame:
    """Find text manifests of past runs with missing keys, a mismatched path or invalid counts."""
    return audits.audit_text_manifests(read_table(spark, data, "ingest_manifests"))


def _read_lines_and_departments(
    spark: SparkSession, data: Source
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data, "deed_lines"), read_table(spark, data, "departments")
