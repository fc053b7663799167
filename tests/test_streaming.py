"""Tests for streaming jobs: late data, restarts and redelivered micro-batches."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, lit, sequence

from arpent import settings
from arpent.streaming import appends, expected_sql, queries
from arpent.streaming.running import replay, run_available_now
from tests.support import (
    FIRST,
    SECOND,
    assert_matches_sql,
    configured,
    connect_duckdb,
    make_gzipped_csv,
    list_data_files,
    departments,
    downloads,
    collect_sorted_rows,
    silver_lines,
)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a runner that streams batches through a job, simulating a crash before each commit."""

    def run(job, *batches):
        input_dir = str(tmp_path / "inbox")
        checkpoint_dir = tmp_path / "progress"
        for batch_id, batch_df in enumerate(batches):
            batch_df.write.parquet(input_dir, mode="append")
            run_available_now(
                spark.readStream.load(input_dir, schema=batch_df.schema),
                job,
                str(checkpoint_dir),
            )
            for filename in (str(batch_id), f".{batch_id}.crc"):
                (checkpoint_dir / "commits" / filename).unlink()

    return run


def test_stream_emits_exactly_one_source_line_per_sale(spark, either_dir):
    connection = connect_duckdb(either_dir)
    result = queries.stream_clean_sales(spark, either_dir)
    sales_df = result.drop("nom_commune", "ingest_id")
    assert_matches_sql(sales_df, connection, expected_sql.DISTINCT_SALES)
    source_lines = set(connection.sql("SELECT * FROM silver_lines").fetchall())
    assert set(collect_sorted_rows(result.drop("mois", "prix_m2"))) <= source_lines


def test_replay_reads_all_files_regardless_of_name_or_modification_time(
    spark, tmp_path
):
    table_dir = tmp_path / "silver_lines.parquet"
    table_dir.mkdir()
    for filename, dep in [("a {new} [1].parquet", "33"), ("old.parquet", "40")]:
        pq.write_table(
            silver_lines(spark, {"dep": dep}).toArrow(), table_dir / filename
        )
    os.utime(table_dir / "old.parquet", (1e9, 1e9))
    batches = []

    def collect_batches(stream_df):
        return stream_df.writeStream.foreachBatch(
            lambda df, _: batches.append(collect_sorted_rows(df, "dep"))
        )

    replay(spark, str(tmp_path), "silver_lines", collect_batches)
    assert batches == [[("33",)], [("40",)]]


def test_replay_reads_all_files_within_batch_size_limit(spark, tmp_path):
    table_dir = tmp_path / "silver_lines.parquet"
    table_dir.mkdir()
    for dep in "12345":
        pq.write_table(
            silver_lines(spark, {"dep": dep}).toArrow(), table_dir / f"{dep}.parquet"
        )
    batches = []
    max_batch_bytes = 2 * (table_dir / "1.parquet").stat().st_size

    def collect_batches(stream_df):
        return stream_df.writeStream.foreachBatch(
            lambda df, _: batches.append(collect_sorted_rows(df, "dep"))
        )

    with configured(spark, {settings.STREAM_BATCH_BYTES: str(max_batch_bytes)}):
        replay(spark, str(tmp_path), "silver_lines", collect_batches)
    assert list(map(len, batches)) == [1, 2, 2] and len(set().union(*batches)) == 5


def test_bronze_stream_appends_new_files_exactly_once(spark, feed, tmp_path):
    bronze_table = appends.AppendTable(str(tmp_path), appends.INGESTED_RECORDS)
    departments_df = departments(spark, "40")
    feed(
        lambda files_df: bronze_table.writer(
            appends.build_bronze_records(files_df, departments_df)
        ),
        downloads(spark, make_gzipped_csv({}, {}), b""),
        downloads(spark, make_gzipped_csv({}), first_id=3),
    )
    stored_rows = collect_sorted_rows(bronze_table.read(spark), "file_id", "status")
    assert stored_rows == [(1, "ok"), (1, "ok"), (2, "empty"), (3, "ok")]


def test_stream_splits_hot_partition_across_tasks(spark, feed, tmp_path):
    silver_table = appends.AppendTable(str(tmp_path), appends.SILVER_WITH_LINE_ID)
    line_ids = explode(sequence(lit(1), lit(100_000)).cast("array<bigint>"))
    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}):
        feed(
            silver_table.writer,
            silver_lines(spark, {}).withColumn("line_id", line_ids).repartition(8),
        )
    assert (
        len(list_data_files(silver_table.folder)) > 1
        and silver_table.read(spark).count() == 100_000
    )


def test_sales_deduplication_state_survives_restart(spark, feed, tmp_path):
    sales_table = appends.AppendTable(str(tmp_path), appends.NEW_SALES)
    duplicate_sale = {"ingest_id": SECOND, "nom_commune": "AUBEVILLE"}
    feed(
        lambda silver_df: sales_table.writer(
            appends.deduplicate_sales(silver_df), clustered=True
        ),
        silver_lines(spark, {}, {}),
        silver_lines(spark, duplicate_sale, duplicate_sale | {"valeur_fonciere": 2e5}),
    )
    assert collect_sorted_rows(sales_table.read(spark), "ingest_id", "prix_m2") == [
        (FIRST, 1000),
        (SECOND, 2000),
    ]
