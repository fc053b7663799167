"""Serving table audits: scope coverage and reconciliation with gold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    max_by,
    when,
)

from arpent.functions.prices import QUARTILES
from arpent.operators.keysets import KeySet
from arpent.scopes import DEFAULT_YEARS, SCOPE_KEYS, VERSION_KEYS
from arpent.serving.tables import rows_to_load


def check_load_coverage(
    monthly_stats: DataFrame,
    departments: DataFrame,
    years: Sequence[int] = DEFAULT_YEARS,
) -> DataFrame:
    """Label each expected or loaded scope ``current``, ``stale``, ``missing`` or ``unexpected``.

    A stale scope was skipped by the latest run, so it does not appear in the current view.
    """
    expected = departments.select(
        "dep", explode(lit(list(years))).alias("annee"), lit(True).alias("expected")
    )
    loaded = (
        monthly_stats.groupBy(*VERSION_KEYS)
        .agg(count_distinct("mois").alias("month_count"))
        .groupBy(*SCOPE_KEYS)
        .agg(
            count("*").cast("int").alias("version_count"),
            F.max("ingest_id").alias("latest_ingest_id"),
            max_by("month_count", "ingest_id").cast("int").alias("month_count"),
        )
    )
    latest_ingest_id = col("latest_ingest_id")
    status = (
        when(col("expected").isNull(), "unexpected")
        .when(latest_ingest_id.isNull(), "missing")
        .when(
            latest_ingest_id == monthly_stats.agg(F.max("ingest_id")).scalar(),
            "current",
        )
        .otherwise("stale")
    )
    return (
        loaded.join(expected, list(SCOPE_KEYS), "full")
        .select(*loaded.columns, status.alias("status"))
        .fillna(0, ["version_count", "month_count"])
    )


def reconcile_gold_with_serving(
    gold: DataFrame, serving: DataFrame, versions: KeySet
) -> DataFrame:
    """Compare the rows that loading ``versions`` from gold would produce with the serving table.

    Both sides are unioned and aggregated to one row per key, so duplicates cause no join fan-out.
    """
    combined = (
        rows_to_load(gold, versions)
        .withColumn("is_gold", lit(True))
        .unionByName(versions.keep(serving).withColumn("is_gold", lit(False)))
    )
    measures = ["nb_ventes", *QUARTILES]
    key_stats = combined.groupBy(
        *VERSION_KEYS, "code_commune", "nom_commune", "mois", "type_local"
    ).agg(
        count_if("is_gold").alias("gold"),
        count_if(~col("is_gold")).alias("served"),
        greatest(*(F.min(name) != F.max(name) for name in measures)).alias("varies"),
    )
    gold_count = col("gold")
    serving_count = col("served")
    mismatches = {
        "only_in_gold": serving_count == 0,
        "only_in_serving": gold_count == 0,
        "differing": (gold_count > 0) & (serving_count > 0) & col("varies"),
        "doubled": (gold_count > 0) & (serving_count > gold_count),
    }
    version_stats = key_stats.groupBy(*VERSION_KEYS).agg(
        F.sum(gold_count).alias("gold_rows"),
        F.sum(serving_count).alias("serving_rows"),
        *(count_if(cond).alias(name) for name, cond in mismatches.items()),
    )
    count_columns = ["gold_rows", "serving_rows", *mismatches]
    in_sync = (greatest(*mismatches) == 0) & (col("gold_rows") == col("serving_rows"))
    return (
        versions.frame.join(version_stats, list(VERSION_KEYS), "left")
        .fillna(0, count_columns)
        .select("ingest_id", *SCOPE_KEYS, *count_columns, in_sync.alias("in_sync"))
    )
