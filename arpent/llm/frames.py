"""DataFrame helpers for materializing intermediate results and joining them back to documents."""

from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    sha2,
    shiftright,
    split,
    struct,
    unhex,
    xxhash64,
)

from arpent.functions.predicates import sql_literal
from arpent.session import defaults
from arpent.storage.scratch import materialise, generate_unique_name

# Spark's limit on the number of buckets per table.
MAX_BUCKETS = 100_000

_CHECKPOINT_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Upstream shuffle files are no longer needed once the result is in shared storage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and write it to shared storage, so that it survives executor loss.

    Materialize lookup tables before joining them: adaptive query execution only splits skewed
    join keys when neither side is an aggregate on the join key.
    """
    with defaults(df.sparkSession, _CHECKPOINT_CONF):
        return materialise(df)


def write_buckets(df: DataFrame, path: str, key: str, num_buckets: int) -> DataFrame:
    """Write one sorted file per hash bucket of ``key`` to a new directory and read it back."""
    spark = df.sparkSession
    table_name = generate_unique_name()
    writer = (
        df.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    with defaults(spark, _CHECKPOINT_CONF):
        writer.saveAsTable(table_name, "parquet", path=path)
    return _detach_external_table(spark, table_name)


def read_buckets(
    spark: SparkSession, path: str, schema: str, key: str, num_buckets: int
) -> DataFrame:
    """Read :func:`write_buckets` output. Joins and aggregations on ``key`` do not shuffle it."""
    table_name = generate_unique_name()
    spark.sql(
        f"CREATE TABLE {table_name} ({schema}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) "
        f"INTO {num_buckets} BUCKETS LOCATION {sql_literal(path)}"
    )
    return _detach_external_table(spark, table_name)


def row_key() -> list[Column]:
    """Return the composite key ``(doc_id, text_hash)``, since ids may be null or duplicated."""
    return [col("doc_id").cast("bigint"), xxhash64("text").alias("text_hash")]


def apply_findings(
    docs: DataFrame,
    findings: DataFrame,
    apply_fn: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Left join ``findings`` to ``docs``, then call ``apply_fn`` with the result and the finding.

    The finding is a struct column, null for unmatched documents, so its fields never collide with
    document columns. ``findings`` must have at most one row per ``(doc_id, text_hash)``.
    """
    struct_name = generate_unique_name()
    finding = col(struct_name)
    join_condition = col("doc_id").eqNullSafe(finding.doc_id) & (
        xxhash64("text") == finding.text_hash
    )
    joined_df = docs.join(
        findings.select(struct("*").alias(struct_name)), join_condition, "left"
    )
    return apply_fn(joined_df, finding).drop(struct_name)


def exclude_rows(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Drop documents whose ``(doc_id, text_hash)`` is in ``rejected_df``, keeping all columns."""
    rejected_keys = materialize(rejected_df.select("doc_id", "text_hash").distinct())
    return apply_findings(
        docs, rejected_keys, lambda df, finding: df.filter(finding.isNull())
    )


def add_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add a zero-based row index using a distributed sort. ``order_by`` must be a total order."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(index_col, monotonically_increasing_id())
    )
    partition_id = shiftright(index_col, 33).cast("int")
    local_index = col(index_col) % (1 << 33)
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    return sorted_df.withColumn(
        index_col, integer_array(offsets)[partition_id] + local_index
    )


def integer_array(values: Iterable[int]) -> Column:
    """Build a constant bigint array from a single literal, avoiding one JVM call per element."""
    return array_remove(split(lit(",".join(map(str, values))), ","), "").cast(
        "array<bigint>"
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int, distinct_texts: bool = False
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by id hash, as ``(doc_id, text, label)``.

    ``labels`` is ``(doc_id, label)`` with labels 0 and 1. An id is excluded if it is null, has no
    label or conflicting labels, or is shared by several documents. With ``distinct_texts``,
    documents are deduplicated by text and take the majority label of their duplicates. Texts
    whose labels are tied are excluded.
    """
    consistent_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(col("label") == col("highest"))
    )
    unique_ids = docs.groupBy("doc_id").count().filter(col("count") == 1)
    valid_labels = consistent_labels.join(unique_ids, "doc_id", "left_semi")
    if distinct_texts:
        valid_labels = _deduplicate_by_text(docs, valid_labels)
    sampled_labels = (
        valid_labels.select("doc_id", col("label").cast("int"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return docs.select("doc_id", "text").join(
        broadcast(materialize(sampled_labels)), "doc_id"
    )


def _deduplicate_by_text(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each text's smallest labelled id and majority label, shuffling digests, not texts."""
    return (
        docs.select("doc_id", unhex(sha2("text", 256)).alias("digest"))
        .join(labels, "doc_id")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            avg(col("label").cast("int")).alias("share"),
        )
        .filter(col("share") != 0.5)
        .select("doc_id", (col("share") > 0.5).alias("label"))
    )


def _detach_external_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Return the table as a DataFrame and drop its catalog entry.

    Bucketing can only be declared in the catalog. The table is external, so its files are kept.
    """
    df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return df
