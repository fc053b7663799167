"""Audits of the rows added, revised and removed between ingests of a scope."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    datediff,
    month,
    substring,
    when,
)

from arpent.functions.text import parse_date
from arpent.gold.sales import SALE_KEYS
from arpent.insights.prices import aggregate_prices
from arpent.operators.skew import split_hot_groups
from arpent.scopes import SCOPE_KEYS, filter_last_two_versions


def diff_sales(silver: DataFrame) -> DataFrame:
    """Return the sales ``added`` or ``removed`` between each scope's last two versions."""
    sale_keys = [
        "date_mutation",
        "valeur_fonciere",
        "surface_reelle_bati",
        "code_commune",
        "type_local",
    ]
    return (
        filter_last_two_versions(silver)
        .groupBy(*SCOPE_KEYS, *sale_keys, "old_ingest_id", "new_ingest_id")
        .agg(bool_or("is_new").alias("in_new"), bool_or(~col("is_new")).alias("in_old"))
        .filter(col("in_new") != col("in_old"))
        .withColumn("change_type", when(col("in_new"), "added").otherwise("removed"))
        .drop("in_new", "in_old")
    )


def diff_monthly_stats(monthly_stats: DataFrame) -> DataFrame:
    """Return the monthly statistics that differ between each scope's last two loaded versions."""
    keys = ["code_commune", "mois", "type_local", *SCOPE_KEYS]
    prices = aggregate_prices(
        split_hot_groups(filter_last_two_versions(monthly_stats), keys),
        [*keys, "is_new"],
    )
    is_new = col("is_new")
    pivot_columns = {
        "old_ventes": when(~is_new, col("nb_ventes")),
        "new_ventes": when(is_new, col("nb_ventes")),
        "old_prix_m2": when(~is_new, col("prix_m2")),
        "new_prix_m2": when(is_new, col("prix_m2")),
    }
    old_sales, new_sales, old_price, new_price = map(col, pivot_columns)
    change_type = (
        when(old_sales.isNull(), "added")
        .when(new_sales.isNull(), "removed")
        .when((old_sales != new_sales) | (old_price != new_price), "revised")
    )
    return (
        prices.groupBy(*keys)
        .agg(*(F.max(expr).alias(name) for name, expr in pivot_columns.items()))
        .select(
            *SCOPE_KEYS,
            "mois",
            "code_commune",
            "type_local",
            change_type.alias("change_type"),
            *pivot_columns
        )
        .filter(col("change_type").isNotNull())
    )


def compute_reporting_delays(silver: DataFrame) -> DataFrame:
    """Compute reporting delays by month and first ingest, for sales still in the latest version."""
    first_seen_date = parse_date(substring("first_ingest_id", 1, 10))
    cohorts = (
        silver.groupBy(*SALE_KEYS, *SCOPE_KEYS)
        .agg(
            F.min("ingest_id").alias("first_ingest_id"),
            F.max("ingest_id").alias("last_seen"),
        )
        .groupBy(
            *SCOPE_KEYS,
            month("date_mutation").alias("mois"),
            "first_ingest_id",
            "last_seen"
        )
        .agg(
            count("*").alias("new_sales"),
            avg(datediff(first_seen_date, "date_mutation")).alias("mean_delay_days"),
        )
    )
    month_window = Window.partitionBy(*SCOPE_KEYS, "mois")
    cumulative_sales = F.sum("new_sales").over(month_window.orderBy("first_ingest_id"))
    return (
        cohorts.withColumn(
            "newest", F.max("last_seen").over(Window.partitionBy(*SCOPE_KEYS))
        )
        .filter(col("last_seen") == col("newest"))
        .withColumn(
            "known_share", cumulative_sales / F.sum("new_sales").over(month_window)
        )
        .drop("last_seen", "newest")
    )
