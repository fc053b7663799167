"""Counts, quartiles and distributions of the price per m² of individual sales.

The aggregations take silver lines. Filter them to one version per scope first, except for
:func:`compute_monthly_stats`, which groups by version.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, floor, inline, lit, struct

from arpent.functions.prices import PRICE_BOUNDS, QUARTILES, Bounds
from arpent.gold.sales import group_sales, sales
from arpent.operators.quantiles import (
    SKETCH_ACCURACY,
    exact_quantiles,
    approx_quantiles,
)
from arpent.operators.skew import split_hot_groups
from arpent.schemas import GOLD
from arpent.scopes import SCOPE_KEYS, VERSION_KEYS
from arpent.storage.scratch import materialise

COMMUNE_MONTH_KEYS = ("code_commune", "mois", "type_local", *VERSION_KEYS)
COMMUNE_YEAR_KEYS = ("code_commune", "type_local", *SCOPE_KEYS)
DEPARTMENT_YEAR_KEYS = (*SCOPE_KEYS, "type_local")


def compute_monthly_stats(
    lines: DataFrame, accuracy: int | None = None, bounds: Bounds = PRICE_BOUNDS
) -> DataFrame:
    """Compute gold sales counts and price quartiles per version, commune, month and property type.

    Quartiles are exact for groups of any size. If ``accuracy`` is set, all groups use approximate
    quantiles instead, with a relative rank error of up to ``1 / accuracy``.
    """
    keys = [*COMMUNE_MONTH_KEYS, "nom_commune"]
    if accuracy is None:
        groups = group_sales(lines, COMMUNE_MONTH_KEYS, bounds)
        stats = exact_quantiles(groups, keys, "prix_m2", QUARTILES)
    else:
        stats = approx_quantiles(
            sales(lines, bounds), keys, "prix_m2", QUARTILES, accuracy
        )
    return stats.select(*GOLD)


def compute_department_quartiles(
    lines: DataFrame, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Compute approximate quartiles per department, year and property type."""
    return approx_quantiles(
        sales(lines), DEPARTMENT_YEAR_KEYS, "prix_m2", QUARTILES, accuracy
    )


def compute_geographic_rollup(lines: DataFrame) -> DataFrame:
    """Compute exact yearly quartiles by type at each ``geo_level``: commune, department, nation."""
    dep = col("dep")
    commune = col("code_commune")
    null_key = lit(None)
    grouping_sets = {
        "commune": (dep, commune),
        "department": (dep, null_key),
        "nation": (null_key, null_key),
    }
    level_structs = (
        struct(
            lit(level).alias("geo_level"),
            dep_key.alias("dep"),
            commune_key.alias("code_commune"),
        )
        for level, (dep_key, commune_key) in grouping_sets.items()
    )
    # Large groups need several passes, so materialise to deduplicate the lines only once.
    exploded_sales = materialise(
        sales(lines).select(*COMMUNE_YEAR_KEYS, "prix_m2")
    ).select(inline(array(*level_structs)), "annee", "type_local", "prix_m2")
    keys = [*COMMUNE_YEAR_KEYS, "geo_level"]
    return exact_quantiles(
        split_hot_groups(exploded_sales, keys), keys, "prix_m2", QUARTILES
    ).select(
        "geo_level",
        "dep",
        "code_commune",
        "annee",
        "type_local",
        "nb_ventes",
        *QUARTILES
    )


def with_national_copy(rows: DataFrame) -> DataFrame:
    """Duplicate each row with a null ``dep``, so grouping by ``dep`` also gives national totals."""
    return rows.withColumn("dep", explode(array("dep", lit(None))))


def compute_price_histogram(lines: DataFrame, band_width: int = 200) -> DataFrame:
    """Count sales per price band, with their share of each department, year and property type."""
    band_start = (floor(col("prix_m2") / band_width) * band_width).cast("int")
    market_window = Window.partitionBy(*DEPARTMENT_YEAR_KEYS)
    total_sales = F.sum("nb_ventes").over(market_window)
    cumulative_sales = F.sum("nb_ventes").over(market_window.orderBy("band_start"))
    return (
        sales(lines)
        .groupBy(*DEPARTMENT_YEAR_KEYS, band_start.alias("band_start"))
        .agg(count("*").alias("nb_ventes"))
        .withColumns(
            {
                "sales_share": col("nb_ventes") / total_sales,
                "cumulative_share": cumulative_sales / total_sales,
            }
        )
    )
