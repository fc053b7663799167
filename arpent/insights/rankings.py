"""Commune rankings. Low-volume markets are excluded, since a single sale could top any ranking."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, max_by, min_by, try_divide

from arpent.insights.prices import SERIES_KEYS, build_yearly_series
from arpent.operators.ordering import top_n_per_group

MIN_SALES = 5


def rank_communes_by_price(
    months: DataFrame, top_n: int = 10, min_sales: int = MIN_SALES
) -> DataFrame:
    """Return the most expensive communes per department, year and property type."""
    market_keys = ["dep", "annee", "type_local"]
    order_by = [desc("prix_m2"), "code_commune"]
    ranked = top_n_per_group(
        _get_eligible_series(months, min_sales),
        market_keys,
        order_by,
        top_n,
        "price_rank",
    )
    return ranked.select(
        *market_keys, "price_rank", "code_commune", "nb_ventes", "prix_m2"
    )


def rank_communes_by_growth(
    months: DataFrame, top_n: int = 100, min_sales: int = MIN_SALES
) -> DataFrame:
    """Return the communes with the highest compound annual price growth per property type."""
    endpoint_aggs = {
        "first_year": F.min("annee"),
        "last_year": F.max("annee"),
        "first_prix_m2": min_by("prix_m2", "annee"),
        "last_prix_m2": max_by("prix_m2", "annee"),
    }
    year_span = col("last_year") - col("first_year")
    annual_growth = (
        F.pow(try_divide("last_prix_m2", "first_prix_m2"), 1 / year_span) - 1
    )
    series = (
        _get_eligible_series(months, min_sales)
        .groupBy(*SERIES_KEYS)
        .agg(*(expr.alias(name) for name, expr in endpoint_aggs.items()))
        .filter(year_span > 0)
        .withColumn("annual_growth", annual_growth)
    )
    order_by = [desc("annual_growth"), "dep", "code_commune"]
    return top_n_per_group(
        series, ["type_local"], order_by, top_n, "growth_rank"
    ).select(
        "type_local",
        "growth_rank",
        "dep",
        "code_commune",
        *endpoint_aggs,
        "annual_growth"
    )


def _get_eligible_series(months: DataFrame, min_sales: int) -> DataFrame:
    months_with_commune = months.filter(col("code_commune") != "")
    return build_yearly_series(months_with_commune).filter(
        col("nb_ventes") >= min_sales
    )
