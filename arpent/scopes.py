"""Scopes and their versions.

A *scope* is a (department, year) pair, the unit in which data is fetched and replaced. Every run
that fetches a scope adds a *version* of it, identified by the run's ``ingest_id``. IDs are UTC
timestamps such as ``2026-04-13T055847Z``, so lexicographic order is chronological order.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, desc, explode, lead, row_number

from arpent.operators.keysets import KeySet

SCOPE_KEYS = ("dep", "annee")
VERSION_KEYS = (*SCOPE_KEYS, "ingest_id")

# The version keys determined by a downloaded file, since a file covers all departments.
FETCH_KEYS = ("annee", "ingest_id")

DEFAULT_YEARS = tuple(range(2020, 2026))


@dataclass(frozen=True)
class Selection:
    """The departments, years and ingests that a job processes. ``None`` means no filter."""

    departments: Collection[str] | None = None
    years: Collection[int] | None = None
    ingest_ids: Collection[str] | None = None

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter on the department, year and ingest columns that are present in ``df``."""
        filters = {
            "dep": self.departments,
            "annee": self.years,
            "file_year": self.years,
            "ingest_id": self.ingest_ids,
        }
        for name, values in filters.items():
            if values is not None and name in df.columns:
                df = df.filter(col(name).isin(list(values)))
        return df


SELECT_ALL = Selection()


def current_ingest_id() -> str:
    """Return the current UTC time formatted as an ingest ID."""
    return f"{datetime.now(UTC):%Y-%m-%dT%H%M%SZ}"


def get_distinct_versions(df: DataFrame) -> DataFrame:
    """Return the distinct versions in ``df``."""
    return df.select(*VERSION_KEYS).distinct()


def get_latest_versions(df: DataFrame) -> DataFrame:
    """Return one row per scope, with its latest ingest ID."""
    # Avoid ``max``: on a string column Spark sorts all rows and optimizes away a prior ``distinct``.
    return (
        rank_versions(get_distinct_versions(df))
        .filter(col("version_rank") == 1)
        .select(*VERSION_KEYS)
    )


def rank_versions(versions: DataFrame) -> DataFrame:
    """Add ``version_rank`` to a table with one row per version; 1 is the latest in each scope."""
    newest_first = Window.partitionBy(*SCOPE_KEYS).orderBy(desc("ingest_id"))
    return versions.withColumn("version_rank", row_number().over(newest_first))


def filter_latest_version(df: DataFrame, as_of: str | None = None) -> DataFrame:
    """Keep each scope's latest version, or its latest version at or before ``as_of``.

    The versions are resolved once and pinned, so superseded partitions are never scanned.
    """
    if as_of is not None:
        df = df.filter(col("ingest_id") <= as_of)
    return KeySet(get_latest_versions(df)).keep(df)


def filter_last_two_versions(df: DataFrame) -> DataFrame:
    """Keep the two latest versions of each scope that has at least two.

    Adds the scope's ``old_ingest_id`` and ``new_ingest_id``, and a per-row ``is_new`` flag.
    """
    newest_first = Window.partitionBy(*SCOPE_KEYS).orderBy(desc("ingest_id"))
    version_pairs = (
        rank_versions(get_distinct_versions(df))
        .withColumn("old_ingest_id", lead("ingest_id").over(newest_first))
        .filter((col("version_rank") == 1) & col("old_ingest_id").isNotNull())
        .select(*SCOPE_KEYS, "old_ingest_id", col("ingest_id").alias("new_ingest_id"))
        .withColumn("ingest_id", explode(array("old_ingest_id", "new_ingest_id")))
    )
    return (
        KeySet(version_pairs)
        .attach(df, on=VERSION_KEYS)
        .withColumn("is_new", col("ingest_id") == col("new_ingest_id"))
    )
