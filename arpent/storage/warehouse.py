"""The warehouse: a single catalog database containing the tables and views of all layers."""

import re

from pyspark.sql import DataFrame, SparkSession

from arpent.functions.predicates import sql_literal
from arpent.storage import folders
from arpent.storage.scratch import get_scratch_folder, generate_unique_name
from arpent.storage.table import OWNER_KEY, TableLayout, Table


class Warehouse:
    """A persistent database located at ``<root>/<name>.db``; ``root`` is an absolute path or URI.

    Its tables are external. Jobs append to them and overwrite or retire their partitions; deleting
    retired folders is left to the warehouse's owner. The database is created lazily, when a table
    is first requested. Concurrent writers are not supported.
    """

    external = True

    def __init__(self, spark: SparkSession, root: str, name: str = "arpent"):
        if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
            raise ValueError(
                f"A warehouse name has lower-case letters, digits and _: {name!r}"
            )
        if not re.match(r"/|[A-Za-z][\w+.-]*:/", root):
            raise ValueError(f"A warehouse root is an absolute path or a URI: {root!r}")
        self.spark = spark
        self.name = name
        self.folder = f"{root.rstrip('/')}/{name}.db"

    def exists(self) -> bool:
        """Return whether the database exists in the catalog."""
        return self.spark.catalog.databaseExists(self.name)

    def table(self, layout: TableLayout, upgrade: bool = False) -> Table:
        """Get or create the table for ``layout``; see :meth:`Table.open`."""
        if not self.exists():
            location = sql_literal(self.folder)
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {location}"
            )
        table = Table(self.spark, self.name, self.folder, layout, self.external)
        table.open(upgrade)
        return table

    def holds(self, layout: TableLayout) -> bool:
        """Return whether the table's folder exists in storage."""
        table = Table(self.spark, self.name, self.folder, layout, self.external)
        return folders.exists(self.spark, table.folder)

    def import_rows(self, layout: TableLayout, df: DataFrame) -> Table:
        """Append rows from an external source, unchanged, to the table for ``layout``."""
        table = self.table(layout)
        table.append(df)
        return table

    def object_names(self) -> list[str]:
        """List all tables and views in this database, including those created by others."""
        table_rows = (
            self.spark.sql(f"SHOW TABLES IN {self.name}").collect()
            if self.exists()
            else []
        )
        return [row.tableName for row in table_rows if not row.isTemporary]

    def close(self) -> None:
        """Drop this package's views, then its tables. External tables keep their data."""
        sql = self.spark.sql
        owned_names = [
            name
            for name in self.object_names()
            if OWNER_KEY
            in dict(sql(f"SHOW TBLPROPERTIES {self.name}.{name}").collect())
        ]
        view_rows = sql(f"SHOW VIEWS IN {self.name}").collect() if owned_names else []
        views = {row.viewName for row in view_rows}
        # A view is named after the view it depends on, so reverse order drops dependents first.
        for name in sorted(
            owned_names, key=lambda name: (name in views, name), reverse=True
        ):
            sql(
                f"DROP {'VIEW' if name in views else 'TABLE'} IF EXISTS {self.name}.{name}"
            )


class ScratchWarehouse(Warehouse):
    """An empty, uniquely named warehouse in the cluster's shared scratch folder.

    It only contains data from the current run, so its tables are managed: drops delete the files.
    """

    external = False

    def __init__(self, spark: SparkSession):
        super().__init__(spark, get_scratch_folder(spark), generate_unique_name())
