"""Bronze audits: change detection, row counts, manifest validation and column profiling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    btrim,
    col,
    collect_list,
    concat_ws,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lag,
    length,
    lit,
    map_from_entries,
    posexplode,
    regexp_extract,
    sha2,
    shiftright,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from arpent.bronze.ingest import (
    FOLDER,
    describe_folders,
    in_departments,
    with_department,
)
from arpent.bronze.manifests import MANIFEST_KEYS, get_manifest_value
from arpent.bronze.tables import MANIFESTS, RECORDS, from_folders
from arpent.functions.text import parse_integer
from arpent.operators.joins import cross_join_distinct
from arpent.operators.keysets import KeySet
from arpent.operators.ordering import with_previous
from arpent.operators.skew import split_hot_groups
from arpent.schemas import RAW_FIELDS, SILVER
from arpent.storage.scratch import checkpoint_dataframe
from arpent.storage.warehouse import Warehouse

# 2**14 HyperLogLog registers give a standard error of 0.8%, so a 5% error is six standard errors.
_SKETCH_BITS = 14

_DOWNLOAD_KEYS = ["ingest_id", "file_year"]


def detect_download_changes(files: DataFrame) -> DataFrame:
    """Compute each file's size and SHA-256, and flag changes since the URL's previous download."""
    digests = files.select(
        "file_id",
        "url",
        "ingest_id",
        length("content").cast("bigint").alias("size_bytes"),
        sha2("content", 256).alias("sha256"),
    )
    digests_with_previous = with_previous(
        split_hot_groups(digests, ["url"]),
        ["url"],
        entry=struct("ingest_id", "file_id", "sha256"),
        chunk=struct("ingest_id", shiftright("file_id", 16)),
    )
    status = (
        when(col("previous").isNull(), "new")
        .when(col("previous.sha256") == col("sha256"), "unchanged")
        .otherwise("changed")
    )
    return digests_with_previous.select(
        *digests.columns,
        col("previous.file_id").alias("previous_file_id"),
        status.alias("status"),
    )


def count_ingest_rows(lines: DataFrame, departments: DataFrame) -> DataFrame:
    """Count scanned, kept and unassigned lines per ingest, year and known department."""
    flagged = KeySet(departments.select("dep")).mark(with_department(lines), "listed")
    counts = flagged.groupBy(
        *_DOWNLOAD_KEYS, when(col("listed"), col("dep")).alias("dep")
    ).count()
    totals = counts.groupBy(*_DOWNLOAD_KEYS).agg(
        F.sum("count").alias("total_rows_scanned"),
        F.sum(when(col("dep").isNull(), col("count")).otherwise(0)).alias(
            "unassigned_rows"
        ),
        # The map is bounded: at most one entry per known department.
        map_from_entries(
            collect_list(when(col("dep").isNotNull(), struct("dep", "count")))
        ).alias("kept"),
    )
    return cross_join_distinct(totals, departments, "dep").select(
        *_DOWNLOAD_KEYS,
        "dep",
        "total_rows_scanned",
        zeroifnull(try_element_at("kept", "dep")).alias("kept_rows"),
        "unassigned_rows",
    )


def compute_scope_fingerprints(lines: DataFrame, departments: DataFrame) -> DataFrame:
    """Fingerprint the fields that silver keeps, per scope version, and flag changed versions.

    Summing the line hashes makes the fingerprint order-independent and sensitive to duplicates.
    It also lets each task pre-aggregate its rows to three numbers per scope before the shuffle.
    """
    fields = [name for name in RAW_FIELDS if name in SILVER]
    # xxhash64 skips nulls, so hash a null indicator for each field too.
    hash_inputs = [expr for name in fields for expr in (isnull(name), col(name))]
    hash_sums = [
        F.sum(xxhash64(lit(seed), *hash_inputs).cast("decimal(28, 0)"))
        for seed in (1, 2)
    ]
    scope_window = Window.partitionBy("file_year", "dep").orderBy("ingest_id")
    return (
        in_departments(lines, departments)
        .groupBy(*_DOWNLOAD_KEYS, "dep")
        .agg(
            count("*").alias("line_count"),
            sha2(concat_ws(":", count("*"), *hash_sums), 256).alias("fingerprint"),
        )
        .withColumns(
            {
                "previous_ingest_id": lag("ingest_id").over(scope_window),
                "changed": col("fingerprint") != lag("fingerprint").over(scope_window),
            }
        )
    )


def profile_columns(lines: DataFrame) -> DataFrame:
    """Compute null, padded and exact distinct counts and the max length per field and ingest."""
    value = col("value")

    def count_lines_where(cond: Column) -> Column:
        return F.sum(when(cond, col("count")).otherwise(0))

    return (
        lines.select(
            "ingest_id", posexplode(array(*RAW_FIELDS)).alias("field", "value")
        )
        .groupBy("ingest_id", "field", "value")
        .count()
        .groupBy("ingest_id", get(lit(list(RAW_FIELDS)), "field").alias("column_name"))
        .agg(
            F.sum("count").alias("line_count"),
            count_lines_where(value.isNull()).alias("null_count"),
            count_lines_where(btrim(value, lit(" \t")) != value).alias("padded_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
        )
    )


def estimate_distinct_counts(lines: DataFrame, departments: DataFrame) -> DataFrame:
    """Estimate distinct deeds and parcels per ingest, year and department, with rollup totals.

    Totals have a null ``dep``. They merge the departments' HyperLogLog sketches, so the lines are
    scanned only once.
    """
    id_columns = {"deed_count": "id_mutation", "parcel_count": "id_parcelle"}
    sketches = (
        in_departments(lines, departments)
        .groupBy(*_DOWNLOAD_KEYS, "dep")
        .agg(
            count("*").alias("line_count"),
            *(
                hll_sketch_agg(field, _SKETCH_BITS).alias(name)
                for name, field in id_columns.items()
            ),
        )
    )
    return sketches.groupingSets(
        [[*_DOWNLOAD_KEYS, "dep"], _DOWNLOAD_KEYS], *_DOWNLOAD_KEYS, "dep"
    ).agg(
        F.sum("line_count").alias("line_count"),
        *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in id_columns),
    )


def audit_text_manifests(manifests: DataFrame) -> DataFrame:
    """Validate ``key=value`` manifests, given as ``manifest_path`` and ``body``, against their path.

    ``source_changed`` flags runs whose departments were extracted from different national files.
    """

    def partition_value(name: str) -> Column:
        return regexp_extract("manifest_path", f"(?:^|/){name}=([^/]*)", 1)

    manifest_struct = struct(
        *(get_manifest_value(key).alias(key) for key in MANIFEST_KEYS)
    )
    manifest = col("stated")
    total_rows = col("total_rows_scanned")
    kept_rows = col("kept_rows")
    missing_flags = array(*(manifest[key].isNull() for key in MANIFEST_KEYS))
    path_mismatch = (
        (manifest["ingest_id"] != partition_value("ingest"))
        | (manifest["year"] != partition_value("year"))
        | (manifest["dep"] != partition_value("dep"))
    )
    status = (
        when(
            array_contains(missing_flags, True)
            | total_rows.isNull()
            | kept_rows.isNull(),
            "incomplete",
        )
        .when(path_mismatch, "wrong_scope")
        .when(kept_rows > total_rows, "kept_exceeds_total")
        .when(kept_rows == 0, "nothing_kept")
        .otherwise("ok")
    )
    parsed = manifests.withColumn("stated", manifest_struct).select(
        "manifest_path",
        partition_value("ingest").alias("ingest_id"),
        partition_value("year").try_cast("int").alias("file_year"),
        partition_value("dep").alias("dep"),
        manifest["url"].alias("url"),
        parse_integer(manifest["total_rows_scanned"]).alias("total_rows_scanned"),
        parse_integer(manifest["kept_rows"]).alias("kept_rows"),
        "stated",
    )
    source_changes = parsed.groupBy(*_DOWNLOAD_KEYS).agg(
        (F.min(manifest["raw_sha256"]) != F.max(manifest["raw_sha256"])).alias(
            "source_changed"
        )
    )
    validated = parsed.withColumn("status", status).drop("stated")
    return (
        validated.join(source_changes, _DOWNLOAD_KEYS, "left")
        .select(*validated.columns, "source_changed")
        .fillna({"source_changed": False})
    )


def verify_folders(warehouse: Warehouse) -> DataFrame:
    """Verify each stored bronze folder against its manifests, by digest and by record count.

    ``status`` is ``ok``, ``missing`` (manifests without data), ``unlisted`` (data without a
    manifest, as left by an interrupted ingest) or ``altered``. Only folders whose size and digest
    match are decompressed and counted; other folders with data have null ``stored_rows``.
    """
    records = warehouse.table(RECORDS)
    expected = (
        warehouse.table(MANIFESTS)
        .read()
        .groupBy(*FOLDER, struct("dep_size_bytes", "dep_sha256").alias("listed"))
        .agg(F.sum("kept_rows").alias("listed_rows"))
    )
    records.recover()
    folders = KeySet(records.partitions().drop("folder"))
    sizes = (
        from_folders(records.files(folders))
        .groupBy(*FOLDER)
        .agg(F.sum("length").alias("size"))
    )
    # A file that fails the filesystem's checksum is skipped, so its folder's digest mismatches too.
    digests = describe_folders(records, folders, ignoreCorruptFiles="true")
    size_and_digest = struct(col("size").alias("dep_size_bytes"), "dep_sha256")
    matches_manifest = col("listed").eqNullSafe(size_and_digest)
    actual = sizes.join(digests, list(FOLDER), "left")
    joined = checkpoint_dataframe(actual.join(expected, list(FOLDER), "full"))

    verified_records = KeySet(joined.filter(matches_manifest).select(*FOLDER)).keep(
        from_folders(records.read())
    )
    stored_rows = when(isnull("size"), 0).otherwise(col("count"))
    status = (
        when(isnull("size"), "missing")
        .when(isnull("listed"), "unlisted")
        .when(col("listed_rows") == stored_rows, "ok")
        .otherwise("altered")
    )
    return joined.join(
        verified_records.groupBy(*FOLDER).count(), list(FOLDER), "left"
    ).select(
        *_DOWNLOAD_KEYS,
        "dep",
        zeroifnull("listed_rows").alias("listed_rows"),
        stored_rows.alias("stored_rows"),
        status.alias("status"),
    )
