"""Partitioned file-based tables in the Spark catalog, and their write operations.

Storage is the source of truth, and the catalog is synced with it before every write. Partitions
are replaced with ``INSERT OVERWRITE``. Dropping a partition deletes its files only in the managed
tables of a scratch warehouse, which the current run created. In an external table the partition is
*retired* (soft-deleted): a marker file permanently excludes the folder from the table, and
physical deletion is left to the table's owner.
"""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from secrets import randbits
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, str_to_map, url_decode

from arpent.functions.predicates import Value, sql_literal
from arpent.operators.columns import with_columns_once
from arpent.operators.joins import join_null_safe
from arpent.operators.keysets import KeySet
from arpent.schemas import BINARY_FILES, ColumnTypes, to_ddl
from arpent.session import TUNING_CONF, defaults
from arpent.storage import folders
from arpent.storage.scratch import stored_briefly

log = logging.getLogger(__name__)

# Table property that marks a table or view as created by this package.
OWNER_KEY = "arpent.owned"
OWNER_PROPERTY = f"('{OWNER_KEY}' = 'true')"

RETIRED_MARKER = "_RETIRED"

_UPGRADED = "_UPGRADED"
_STAGED = "_STAGED"
_SWAPPED = "_SWAPPED"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITIONS_PER_STATEMENT = 500

WriteTransform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TableLayout:
    """A table's name, schema, partitioning and storage format."""

    name: str
    columns: ColumnTypes
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    defaults: Mapping[str, Value] = field(default_factory=dict)
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


class Table:
    """A partitioned table in the database located at ``root``. Columns are resolved by name."""

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        root: str,
        layout: TableLayout,
        external: bool,
    ):
        self.spark = spark
        self.database = database
        self.root = root
        self.layout = layout
        self.external = external
        self.name = f"{database}.{layout.name}"
        self.folder = f"{root}/{layout.name}"
        if external and folders.exists(spark, f"{self.folder}_upgraded/{_UPGRADED}"):
            self.folder += "_upgraded"

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def open(self, upgrade: bool = False) -> None:
        """Create the table if it does not exist, registering any data already in its folder.

        This is how a session without a persistent metastore rediscovers its tables. Files in a
        legacy layout are migrated; with ``upgrade``, so is an outdated table in the catalog.
        """
        if upgrade and self.exists():
            self._upgrade_definition()
        if not self.exists():
            if self._holds_older_layout():
                self._copy_upgraded(self._load(self.folder))
            self._define()
        if self._open_swaps():
            log.warning(
                "%s may lack rows until its swap ends, or the next write.", self.name
            )

    def read(self) -> DataFrame:
        """Read the table, with columns in layout order."""
        if self.external:
            # The owner or another session may have changed the files since Spark listed them.
            self.spark.catalog.refreshTable(self.name)
        return self._with_blanks(
            self.spark.table(self.name).select(*self.layout.columns)
        )

    def partitions(self) -> DataFrame:
        """List the partitions and their relative ``folder`` paths, without reading data files."""
        return self._described(self._listed())

    def retired_folders(self) -> list[str]:
        """List folders safe to delete: retired partitions and staging data of interrupted jobs."""
        retired_paths = [
            f"{self.folder}/{folder}" for folder in sorted(self._retired())
        ]
        return retired_paths + sorted(self._stagings(_SWAPPED))

    def files(self, partitions: KeySet, **options: str) -> DataFrame:
        """Read the partitions' files as ``path``, ``length``, ``content`` and partition columns."""
        paths = [f"{self.folder}/{folder}" for folder in self._folders(partitions)]
        paths = [
            folders.escape_glob(path)
            for path in paths
            if folders.exists(self.spark, path)
        ]
        schema = to_ddl(BINARY_FILES | self._partition_columns())
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.load(
            paths, "binaryFile", schema, basePath=self.folder, **options
        )

    def append(self, df: DataFrame, clustered: bool = False) -> None:
        """Append rows without rewriting live data. Writing to a retired partition overwrites it.

        Rows are first rebalanced by partition, with large partitions split across several tasks,
        to avoid small or oversized files. Pass ``clustered`` to skip that shuffle when each task's
        rows already belong to only a few partitions.
        """
        self.recover()
        if not (retired := self._retired()):
            self._insert(df, clustered, overwrite=False)
            return
        retired_keys = self._partitions_of(self._described(retired))
        with stored_briefly(df) as materialized_df:
            self._insert(retired_keys.keep(materialized_df), clustered, overwrite=True)
            self._insert(
                retired_keys.discard(materialized_df), clustered, overwrite=False
            )

    def overwrite_partitions(self, df: DataFrame, clustered: bool = False) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self.recover()
        self._insert(df, clustered, overwrite=True)

    def replace_partitions(
        self,
        partitions: KeySet,
        df: DataFrame,
        clustered: bool = False,
        stored: bool = False,
    ) -> None:
        """Overwrite ``partitions`` with ``df``, dropping those that receive no rows.

        ``df`` is computed once. Pass ``stored`` to skip materializing it if it is cheap to reread.
        """
        self.recover()
        if not self._folders(partitions):
            self._insert(df, clustered, overwrite=True)
        elif stored:
            folders_to_drop = self._folders(partitions, without=self._partitions_of(df))
            self._insert(df, clustered, overwrite=True)
            self._drop(folders_to_drop)
        else:
            with stored_briefly(df) as materialized_df:
                self.replace_partitions(
                    partitions, materialized_df, clustered, stored=True
                )

    def replace_rows(self, keys: KeySet, df: DataFrame) -> None:
        """Delete the rows that match ``keys``, then insert ``df``.

        Only partitions that contain matching rows are rewritten.
        """
        self.recover()
        existing_df = self.read()
        if (
            not self._listed()
            or (affected := self._partitions_of(keys.keep(existing_df))).is_empty()
        ):
            self.append(df)
        else:
            retained_df = keys.discard(affected.keep(existing_df))
            self.rewrite(
                affected, retained_df.unionByName(df.select(*existing_df.columns))
            )

    def delete_rows(self, keys: KeySet) -> None:
        """Delete the rows that match ``keys``."""
        self.replace_rows(keys, self.read().filter(lit(False)))

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert or replace rows by ``keys``, which must determine the partition."""
        self.recover()
        affected = self._partitions_of(df)
        unchanged_df = join_null_safe(
            affected.keep(self.read()), df.select(*keys), keys, "left_anti"
        )
        self.rewrite(affected, unchanged_df.unionByName(df))

    def rewrite(
        self, partitions: KeySet, df: DataFrame, transform: WriteTransform | None = None
    ) -> None:
        """Overwrite ``partitions`` with ``df``, which may read from them, and append other rows.

        The rows are staged first. If the job is interrupted during the partition swap, the next
        job that writes to the table completes it. ``transform`` distributes the rows across the
        write tasks.
        """
        staging = folders.ManagedFolder(self.spark, self._staging_root)
        partitions.mark(df, "_swap").write.parquet(f"{staging.path}/rows")
        staged_df = self._staged_rows(staging.path)
        folders_to_drop = self._folders(
            partitions, without=self._partitions_of(staged_df)
        )
        folders.write_texts(
            self.spark, [(f"{staging.path}/emptied", "\n".join(folders_to_drop))]
        )
        folders.write_texts(self.spark, [(f"{staging.path}/{_STAGED}", "")])
        self._swap(staging.path, transform)
        if not (append_df := staged_df.filter(~col("_swap"))).isEmpty():
            self.append(append_df)
        staging.delete()

    def drop_partitions(self, partitions_df: DataFrame) -> None:
        """Drop whole partitions, without rewriting any data."""
        self.recover()
        self._drop(self._folders(self._partitions_of(partitions_df)))

    def recover(self) -> None:
        """Sync the catalog's partitions with storage and complete any interrupted swaps."""
        if self.external:
            self._list_stored_partitions()
        for staging_path in self._open_swaps():
            self._swap(staging_path)

    def _define(self) -> None:
        layout = self.layout
        columns = dict(layout.columns)
        for name, default in layout.defaults.items():
            columns[name] += f" DEFAULT {sql_literal(default)}"
        options = {**layout.options, "partitionOverwriteMode": "dynamic"}
        ddl = (
            f"CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(columns)}) USING {layout.file_format} "
            f"OPTIONS ({_format_partition_spec(options)}) TBLPROPERTIES {OWNER_PROPERTY} "
            f"PARTITIONED BY ({', '.join(layout.partition_by)})"
        )
        if not self.external:
            self.spark.sql(ddl)
            return
        folders.make_folder(self.spark, self.folder)
        self.spark.sql(f"{ddl} LOCATION {sql_literal(self.folder)}")
        self._list_stored_partitions()

    def _upgrade_definition(self) -> None:
        """Add missing columns (metadata only), and copy the data if the partitioning changed."""
        catalog_columns = self.spark.catalog.listColumns(self.name)
        names = {column.name for column in catalog_columns}
        if missing := {
            n: dtype for n, dtype in self.layout.columns.items() if n not in names
        }:
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({to_ddl(missing)})")
        if [c.name for c in catalog_columns if c.isPartition] != list(
            self.layout.partition_by
        ):
            self._copy_upgraded(self.read())

    def _holds_older_layout(self) -> bool:
        """Return whether data files exist only at a shallower partition depth than the layout's."""
        depths = range(len(self.layout.partition_by)) if self.external else ()
        patterns = (
            "*=*/" * depth + f"[^._]*.{self.layout.file_format}*" for depth in depths
        )
        legacy_files = [
            path
            for p in patterns
            for path in folders.find_paths(self.spark, self.folder, p)
        ]
        if legacy_files and self._find(""):
            log.warning(
                "Files outside the partitions are not read, such as %s.",
                legacy_files[0],
            )
            return False
        return bool(legacy_files)

    def _copy_upgraded(self, df: DataFrame) -> None:
        """Copy ``df`` to a new folder, and switch the table to it only once the copy is complete.

        The original files are kept, and their catalog entry is renamed ``<name>_before_upgrade``.
        """
        target_layout = replace(self.layout, name=f"{self.layout.name}_upgraded")
        target = Table(
            self.spark, self.database, self.root, target_layout, self.external
        )
        target.open()
        if self.folder != target.folder:
            target.overwrite_partitions(df, clustered=True)
        if self.external:
            folders.write_texts(self.spark, [(f"{target.folder}/{_UPGRADED}", "")])
            self.folder = target.folder
        if self.exists():
            self.spark.sql(
                f"ALTER TABLE {self.name} RENAME TO {self.name}_before_upgrade"
            )
        self.spark.sql(f"ALTER TABLE {target.name} RENAME TO {self.name}")

    def _load(self, folder: str) -> DataFrame:
        layout = self.layout
        reader = self.spark.read.options(**layout.options)
        return reader.load(folder, layout.file_format, to_ddl(layout.columns))

    def _insert(self, df: DataFrame, clustered: bool, overwrite: bool) -> None:
        layout = self.layout
        df = df.select(*self.spark.table(self.name).columns)
        if not clustered:
            df = df.hint("rebalance", *layout.partition_by)
        if layout.sort_by:
            df = df.sortWithinPartitions(*layout.partition_by, *layout.sort_by)
        # An overwrite costs an extra move per folder, so append if storage has no partitions yet.
        if overwrite and not folders.find_paths(self.spark, self.folder, "*=*"):
            overwrite = False
        # With the default attempt ID of 0, an append would also commit a failed job's leftovers.
        attempt_conf = {"mapreduce.job.application.attempt.id": str(randbits(30))}
        with defaults(df.sparkSession, TUNING_CONF | attempt_conf):
            df.write.insertInto(self.name, overwrite=overwrite)
        # Streaming micro-batches are written by a separate session, so refresh this one.
        self.spark.catalog.refreshTable(self.name)

    @property
    def _staging_root(self) -> str:
        return f"{self.root}/_staging/{self.layout.name}"

    def _staged_rows(self, staging_path: str) -> DataFrame:
        schema = to_ddl({**self.layout.columns, "_swap": "boolean"})
        return self.spark.read.schema(schema).parquet(f"{staging_path}/rows")

    def _swap(self, staging_path: str, transform: WriteTransform | None = None) -> None:
        df = self._staged_rows(staging_path).filter("_swap")
        self._insert(
            transform(df) if transform else df, transform is not None, overwrite=True
        )
        drop_manifest = folders.read_text(self.spark, f"{staging_path}/emptied")
        self._drop(drop_manifest.split("\n") if drop_manifest else [])
        folders.write_texts(self.spark, [(f"{staging_path}/{_SWAPPED}", "")])

    def _open_swaps(self) -> set[str]:
        staged_paths = self._stagings(_STAGED)
        return staged_paths and staged_paths - self._stagings(_SWAPPED)

    def _stagings(self, marker: str) -> set[str]:
        paths = folders.find_paths(self.spark, self._staging_root, f"*/{marker}")
        return {path.removesuffix(f"/{marker}") for path in paths}

    def _drop(self, partitions: Collection[str]) -> None:
        if self.external and partitions:
            folders.write_texts(
                self.spark,
                ((f"{self.folder}/{f}/{RETIRED_MARKER}", "") for f in partitions),
            )
            log.warning(
                "Retired %d folders of %s. Their files stay.",
                len(partitions),
                self.name,
            )
        self._alter("DROP IF EXISTS", partitions, ", ")

    def _list_stored_partitions(self) -> None:
        retired = self._retired()
        registered = self._listed()
        self._alter("ADD IF NOT EXISTS", self._find("") - retired - registered, " ")
        self._alter("DROP IF EXISTS", registered & retired, ", ")

    def _alter(self, action: str, partitions: Collection[str], separator: str) -> None:
        clauses = [
            f"PARTITION ({_format_partition_spec(_parse_partition_values(folder))})"
            for folder in sorted(partitions)
        ]
        for start in range(0, len(clauses), _PARTITIONS_PER_STATEMENT):
            batch = separator.join(clauses[start : start + _PARTITIONS_PER_STATEMENT])
            self.spark.sql(f"ALTER TABLE {self.name} {action} {batch}")

    def _listed(self) -> set[str]:
        return {
            row[0] for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }

    def _retired(self) -> set[str]:
        return self._find(f"/{RETIRED_MARKER}") if self.external else set()

    def _find(self, marker: str) -> set[str]:
        """List the partition folders in storage, or only those containing ``marker`` if given."""
        levels = [f"{name}=*" for name in self.layout.partition_by]
        paths = folders.find_paths(self.spark, self.folder, "/".join(levels) + marker)
        return {
            "/".join(path.removesuffix(marker).split("/")[-len(levels) :])
            for path in paths
        }

    def _folders(self, partitions: KeySet, without: KeySet | None = None) -> list[str]:
        if not (registered := self._listed()):
            return []
        matched_df = partitions.keep(self._described(registered))
        return [
            row.folder
            for row in (
                without.discard(matched_df) if without else matched_df
            ).collect()
        ]

    def _described(self, folder_names: Collection[str]) -> DataFrame:
        raw_values = str_to_map("folder", lit("/"), lit("="))
        partition_values = {
            name: url_decode(
                F.replace(
                    nullif(raw_values[name], lit(_NULL_PARTITION)), lit("+"), lit("%2B")
                )
            ).cast(dtype)
            for name, dtype in self._partition_columns().items()
        }
        folders_df = self.spark.createDataFrame(
            pa.table({"folder": pa.array(folder_names, pa.string())})
        )
        return self._with_blanks(with_columns_once(folders_df, partition_values))

    def _with_blanks(self, df: DataFrame) -> DataFrame:
        """Fill null partition values with column defaults, as paths encode "" and null alike."""
        column_defaults = self.layout.defaults
        fill_values = {
            name: column_defaults[name]
            for name in self.layout.partition_by
            if name in column_defaults
        }
        return df.fillna(fill_values) if fill_values else df

    def _partition_columns(self) -> dict[str, str]:
        return {name: self.layout.columns[name] for name in self.layout.partition_by}

    def _partitions_of(self, df: DataFrame) -> KeySet:
        return KeySet(df.select(*self.layout.partition_by).distinct())


def _parse_partition_values(folder: str) -> dict[str, str | None]:
    levels = (level.split("=", 1) for level in folder.split("/"))
    return {
        name: None if value == _NULL_PARTITION else unquote(value)
        for name, value in levels
    }


def _format_partition_spec(values: Mapping[str, Value]) -> str:
    return ", ".join(f"{name} = {sql_literal(value)}" for name, value in values.items())
