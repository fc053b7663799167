"""Tests for table and warehouse operations, including deletion safeguards."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from arpent.operators.keysets import KeySet
from arpent.session import defaults
from arpent.storage.scratch import (
    CHECKPOINT_DIR,
    materialise,
    get_scratch_folder,
    stored_briefly,
)
from arpent.storage.table import TableLayout, Table
from arpent.storage.warehouse import Warehouse
from tests.support import (
    configured,
    list_data_files,
    frame,
    sort_rows,
    collect_sorted_rows,
)

ITEMS_LAYOUT = TableLayout(
    "items", {"part": "string", "key": "int", "value": "int"}, partition_by=("part",)
)


def items(spark, *rows):
    return frame(spark, ITEMS_LAYOUT.columns, rows)


def keys(spark, *values):
    return KeySet(frame(spark, "key int", [(value,) for value in values]))


def test_partition_values_support_arbitrary_strings(spark, either_warehouse):
    warehouse = either_warehouse
    partition_values = ["01", "1", "a=b/c", "50% + more", "it's", None]
    table = warehouse.import_rows(
        ITEMS_LAYOUT, items(spark, *((value, 1, 1) for value in partition_values))
    )
    expected = sort_rows([value] for value in partition_values)
    assert (
        collect_sorted_rows(table.read(), "part")
        == collect_sorted_rows(table.partitions(), "part")
        == expected
    )
    table.drop_partitions(table.partitions())
    table.recover()
    assert (
        table.read().isEmpty()
        and bool(list_data_files(warehouse.folder)) == warehouse.external
    )


def test_write_splits_only_hot_partitions_across_tasks(spark, warehouse):
    df = spark.range(0, 100_000, numPartitions=8).selectExpr(
        "if(id % 1000 = 0, 'small', 'hot') AS part",
        "int(id) AS key",
        "hash(id) AS value",
    )
    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}):
        assert warehouse.import_rows(ITEMS_LAYOUT, df).read().count() == 100_000
    hot_files, small_files = (
        list_data_files(f"{warehouse.folder}/items/part={part}")
        for part in ("hot", "small")
    )
    assert len(hot_files) > 2 and len(small_files) == 1


def test_replace_rows_rewrites_only_affected_partitions(spark, warehouse, either_plan):
    existing_df = items(
        spark, ("a", 1, 0), ("b", 1, 0), ("b", 2, 0), ("c", 2, 0), ("d", None, 0)
    )
    table = warehouse.import_rows(ITEMS_LAYOUT, existing_df)
    unaffected_files = list_data_files(f"{warehouse.folder}/items/part=c")
    table.replace_rows(keys(spark, 1), items(spark, ("d", 1, 9)))
    assert collect_sorted_rows(table.read()) == [
        ("b", 2, 0),
        ("c", 2, 0),
        ("d", None, 0),
        ("d", 1, 9),
    ]
    assert list_data_files(f"{warehouse.folder}/items/part=c") == unaffected_files


def test_upsert_uses_null_safe_key_equality(spark, warehouse):
    table = warehouse.import_rows(
        ITEMS_LAYOUT, items(spark, ("a", None, 0), ("a", 1, 0))
    )
    table.upsert(items(spark, ("a", None, 9), ("b", 1, 9)), ["part", "key"])
    assert collect_sorted_rows(table.read()) == [
        ("a", None, 9),
        ("a", 1, 0),
        ("b", 1, 9),
    ]


def test_delete_rows_can_empty_a_partition(spark, either_warehouse):
    table = either_warehouse.import_rows(
        ITEMS_LAYOUT, items(spark, ("a", 1, 0), ("b", 1, 0), ("b", 2, 0))
    )
    table.delete_rows(keys(spark, 1))
    table.recover()
    assert collect_sorted_rows(table.read()) == [("b", 2, 0)]
    assert not list_data_files(f"{either_warehouse.folder}/_staging")


@pytest.mark.parametrize(
    "write", ["overwrite_partitions", "replace_partitions", "replace_rows"]
)
def test_unregistered_files_from_interrupted_job_do_not_cause_duplicates(
    spark, lasting, write
):
    df = items(spark, ("a", 1, 0), ("b", 1, 0))
    table = lasting.import_rows(ITEMS_LAYOUT, df)
    spark.sql(
        f"ALTER TABLE {table.name} DROP PARTITION (part = 'a'), PARTITION (part = 'b')"
    )
    key_args = [] if write == "overwrite_partitions" else [KeySet(df.select("part"))]
    getattr(table, write)(*key_args, df)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)


def test_append_does_not_commit_temporary_files_from_failed_append(spark, lasting):
    table = lasting.table(ITEMS_LAYOUT)
    df = items(spark, ("a", 1, 0))
    df.drop("part").write.parquet(
        f"{table.folder}/_temporary/0/task_1_0001_m_000000/part=a"
    )
    table.append(df)
    assert table.read().count() == 1


def test_rerun_completes_interrupted_partition_swap(
    spark, lasting, monkeypatch, caplog
):
    table = lasting.import_rows(
        ITEMS_LAYOUT, items(spark, ("a", 1, 0), ("a", 2, 0), ("b", 1, 0))
    )

    def delete_old_files_and_fail(*_, **__):
        for file in list_data_files(f"{table.folder}/part=a"):
            file.unlink()
        raise InterruptedError

    updates_df = items(spark, ("a", 1, 9), ("c", 1, 9))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_insert", delete_old_files_and_fail)
        table.replace_rows(keys(spark, 1), updates_df)
    lasting.close()

    lasting.table(ITEMS_LAYOUT).replace_rows(keys(spark, 1), updates_df)
    assert "may lack rows" in caplog.text
    assert collect_sorted_rows(lasting.table(ITEMS_LAYOUT).read()) == [
        ("a", 1, 9),
        ("a", 2, 0),
        ("c", 1, 9),
    ]
    lasting.table(ITEMS_LAYOUT).delete_rows(keys(spark, 2))
    assert collect_sorted_rows(
        lasting.table(ITEMS_LAYOUT).read()
    ) == collect_sorted_rows(updates_df)
    dropped_partition_dir, staging_dir = lasting.table(ITEMS_LAYOUT).retired_folders()
    assert (
        dropped_partition_dir.endswith("/part=b") and "/_staging/items/" in staging_dir
    )


@pytest.mark.parametrize(
    "root, name", [("relative/path", "fine"), ("/data", "a; DROP")]
)
def test_unsafe_warehouse_names_and_roots_are_rejected(spark, root, name):
    with pytest.raises(ValueError):
        Warehouse(spark, root, name)


def test_materialise_writes_to_checkpoint_dir(spark):
    [file, *_] = materialise(spark.range(3)).inputFiles()
    assert Path(file.removeprefix("file:")).is_relative_to(
        spark.conf.get(CHECKPOINT_DIR)
    )


def test_temporary_storage_is_cleaned_up_on_exit(spark):
    with stored_briefly(spark.range(3)) as stored_df:
        file = Path(stored_df.inputFiles()[0].removeprefix("file:"))
        assert stored_df.count() == 3
    assert not file.parents[1].exists() and file.parents[2].exists()


def test_checkpoint_dir_is_required_on_a_cluster():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = (
        cluster_session.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_scratch_folder(cluster_session)


def test_defaults_do_not_override_session_config_and_are_reverted_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with defaults(spark, {configured_key: "1", unset_key: "1"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "1")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_unexpected_file_in_table_root_is_logged_and_ignored(spark, lasting, caplog):
    table = lasting.import_rows(ITEMS_LAYOUT, items(spark, ("a", 1, 0)))
    Path(table.folder, "export.parquet").touch()
    lasting.close()
    assert (
        collect_sorted_rows(lasting.table(ITEMS_LAYOUT).read()) == [("a", 1, 0)]
        and "export.parquet" in caplog.text
    )
