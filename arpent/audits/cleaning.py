"""Audits of the gold job's cleaning rules: the rows they drop and the issues they miss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    struct,
    when,
)

from arpent.functions.prices import (
    PRICE_BOUNDS,
    Bounds,
    outlier_direction,
    price_per_m2,
)
from arpent.gold.figures import COMMUNE_YEAR_KEYS
from arpent.gold.sales import (
    SALE_KEYS,
    deduplicate,
    group_sales,
    filter_plausible_lines,
)
from arpent.operators.quantiles import exact_quantiles, sorted_quantiles, with_quantiles
from arpent.scopes import VERSION_KEYS

_QUARTILE_NAMES = {"p25": 0.25, "median": 0.5, "p75": 0.75}


def compute_cleaning_funnel(
    silver: DataFrame, bounds: Bounds = PRICE_BOUNDS
) -> DataFrame:
    """Count lines, duplicates and sales per version, classifying sales by first matching rule."""
    low, high = bounds
    rules = {
        "no_price": col("valeur_fonciere").isNull(),
        "no_area": col("surface_reelle_bati").isNull(),
        "area_not_positive": col("surface_reelle_bati") <= 0,
        "too_cheap": price_per_m2() <= low,
        "too_dear": price_per_m2() >= high,
        "kept": lit(True),
    }
    return (
        deduplicate(silver)
        .withColumn(
            "outcome", coalesce(*(when(cond, name) for name, cond in rules.items()))
        )
        .groupBy(*VERSION_KEYS)
        .agg(
            F.sum("copies").alias("line_count"),
            F.sum(col("copies") - 1).alias("duplicates"),
            *(count_if(col("outcome") == name).alias(name) for name in rules),
        )
    )


def key_collisions(typed: DataFrame) -> DataFrame:
    """Count, per version, sales that merge several deeds and deeds split into several sales.

    Expects typed lines that still have the ``id_mutation`` column.
    """
    sale_deed_pairs = (
        filter_plausible_lines(typed.filter(col("id_mutation").isNotNull()))
        .select(*VERSION_KEYS, *SALE_KEYS, "id_mutation")
        .distinct()
    )

    def count_by(
        keys: tuple[str, ...], total_alias: str, collision_alias: str
    ) -> DataFrame:
        return (
            sale_deed_pairs.groupBy(*VERSION_KEYS, *keys)
            .count()
            .groupBy(*VERSION_KEYS)
            .agg(
                count("*").alias(total_alias),
                count_if(col("count") > 1).alias(collision_alias),
            )
        )

    return (
        count_by(SALE_KEYS, "sale_count", "merged_sales")
        .join(
            count_by(("id_mutation",), "deed_count", "split_deeds"), list(VERSION_KEYS)
        )
        .select(
            "ingest_id",
            "dep",
            "annee",
            "sale_count",
            "deed_count",
            "merged_sales",
            "split_deeds",
        )
    )


def audit_commune_codes(silver: DataFrame, communes: DataFrame) -> DataFrame:
    """Validate each commune code and its name variants against the communes reference table."""
    name = col("nom_commune")
    line_count = col("count")
    name_stats = (
        silver.filter(col("code_commune").isNotNull())
        .groupBy("code_commune", name)
        .count()
        .groupBy("code_commune")
        .agg(
            F.sum(line_count).alias("line_count"),
            F.sum(when(name.isNull(), line_count).otherwise(0)).alias("unnamed_lines"),
            count(name).alias("spellings"),
            min_by(name, when(name.isNotNull(), struct(-line_count, name))).alias(
                "usual_name"
            ),
        )
    )
    reference = communes.select(
        "code_commune", name.alias("listed_name"), "merged_into"
    )
    status = (
        when(col("listed_name").isNull(), "unlisted")
        .when(col("merged_into").isNotNull(), "merged")
        .when(~col("usual_name").eqNullSafe(col("listed_name")), "other_name")
        .when((col("spellings") > 1) | (col("unnamed_lines") > 0), "variants")
        .otherwise("ok")
    )
    return name_stats.join(reference, "code_commune", "left").select(
        *name_stats.columns, "listed_name", status.alias("status")
    )


def find_local_outliers(
    lines: DataFrame, min_sales: int = 10, factor: float = 2.0
) -> DataFrame:
    """Return sales priced more than ``factor`` times off their commune, year and type median."""
    valid_lines = lines.dropna(subset=["code_commune", "type_local"])
    sales_with_median = with_quantiles(
        group_sales(valid_lines, COMMUNE_YEAR_KEYS),
        COMMUNE_YEAR_KEYS,
        "prix_m2",
        {"local_median": 0.5},
    )
    return sales_with_median.select(
        "dep",
        "code_commune",
        "type_local",
        "date_mutation",
        "valeur_fonciere",
        "surface_reelle_bati",
        "prix_m2",
        "local_median",
        col("nb_ventes").alias("group_ventes"),
        outlier_direction(col("prix_m2"), col("local_median"), factor).alias(
            "direction"
        ),
    ).filter((col("group_ventes") >= min_sales) & col("direction").isNotNull())


def compute_median_bias(lines: DataFrame) -> DataFrame:
    """Compare the exact yearly quartiles of sales with those derived from monthly medians."""

    def add_year_rollup_rows(sales: DataFrame) -> DataFrame:
        return sales.withColumn("mois", explode(array("mois", lit(None))))

    groups = group_sales(lines, COMMUNE_YEAR_KEYS).transform(add_year_rollup_rows)
    is_year = col("mois").isNull()
    period_quartiles = exact_quantiles(
        groups, [*COMMUNE_YEAR_KEYS, "mois"], "prix_m2", _QUARTILE_NAMES
    )
    exact_aggs = [
        F.max(when(is_year, col(name))).alias(f"true_{name}")
        for name in _QUARTILE_NAMES
    ]
    view_quartiles = {f"view_{name}": q for name, q in _QUARTILE_NAMES.items()}
    # Each group has at most 13 rows: 12 months plus the yearly rollup, which gets zero weight.
    weighted = period_quartiles.withColumn(
        "sales", when(is_year, 0).otherwise(col("nb_ventes"))
    )
    return sorted_quantiles(
        weighted, COMMUNE_YEAR_KEYS, "median", view_quartiles, "sales", also=exact_aggs
    ).select(
        "dep",
        "code_commune",
        "annee",
        "type_local",
        "nb_ventes",
        *(
            f"{source}_{name}"
            for source in ("true", "view")
            for name in _QUARTILE_NAMES
        ),
        (col("view_median") / col("true_median")).alias("median_ratio"),
    )
