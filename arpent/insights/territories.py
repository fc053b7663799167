"""Compare prices and sales volumes across departments, regions and communes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    create_map,
    desc,
    explode,
    lit,
    rank,
    try_divide,
    when,
    zeroifnull,
)

from arpent.gold.figures import with_national_copy
from arpent.insights.prices import aggregate_prices
from arpent.operators.joins import broadcast_if_small, cross_join_distinct
from arpent.operators.links import resolve_links
from arpent.operators.skew import split_hot_groups
from arpent.schemas import FLAT, HOUSE

_MARKET_KEYS = ("annee", "type_local")


def compare_departments(months: DataFrame) -> DataFrame:
    """Compute each department's yearly price, its rank and its ratio to the national price."""
    months_with_dep = months.filter(col("dep") != "")
    groups = split_hot_groups(months_with_dep, _MARKET_KEYS).transform(
        with_national_copy
    )
    market_window = Window.partitionBy(*_MARKET_KEYS)
    national_price = F.max(when(col("dep").isNull(), col("prix_m2"))).over(
        market_window
    )
    return (
        aggregate_prices(groups, ["dep", *_MARKET_KEYS])
        .withColumn("national_prix_m2", national_price)
        .filter(col("dep").isNotNull())
        .withColumn("ratio_to_national", try_divide("prix_m2", "national_prix_m2"))
        .withColumn("price_rank", rank().over(market_window.orderBy(desc("prix_m2"))))
    )


def compare_territories(months: DataFrame, departments: DataFrame) -> DataFrame:
    """Compute yearly price and sales share by ``class`` (urban, coastal, rural) and ``region``."""
    lookup = broadcast_if_small(
        departments.select("dep", "territory_class", "region_name")
    )
    territory_map = create_map(
        lit("class"), "territory_class", lit("region"), "region_name"
    )

    def explode_territories(df: DataFrame) -> DataFrame:
        return (
            df.join(lookup, "dep", "left")
            .select("*", explode(territory_map).alias("breakdown", "territory"))
            .fillna({"territory": "unknown"})
        )

    keys = ["breakdown", "territory", *_MARKET_KEYS]
    prices = aggregate_prices(
        split_hot_groups(months, _MARKET_KEYS).transform(explode_territories),
        keys,
        also=[count_distinct("dep").alias("department_count")],
    )
    total_sales = F.sum("nb_ventes").over(
        Window.partitionBy("breakdown", *_MARKET_KEYS)
    )
    return prices.select(
        *keys,
        "department_count",
        "nb_ventes",
        "prix_m2",
        try_divide("nb_ventes", total_sales).alias("sales_share"),
    )


def build_commune_profiles(months: DataFrame, communes: DataFrame) -> DataFrame:
    """Compute sales volume and house and flat prices for each of ``communes`` in every year."""

    def price_for_type(property_type: str) -> Column:
        return F.max(when(col("type_local") == property_type, col("prix_m2")))

    commune_year_keys = ["code_commune", "annee"]
    commune_stats = (
        aggregate_prices(
            split_hot_groups(months, commune_year_keys),
            [*commune_year_keys, "type_local"],
        )
        .groupBy(*commune_year_keys)
        .agg(
            F.sum("nb_ventes").alias("nb_ventes"),
            price_for_type(HOUSE).alias("house_prix_m2"),
            price_for_type(FLAT).alias("flat_prix_m2"),
        )
    )
    population = when(col("population") > 0, col("population"))
    return (
        cross_join_distinct(communes, months, "annee")
        .join(commune_stats, commune_year_keys, "left")
        .fillna({"nb_ventes": 0})
        .select(
            *commune_year_keys,
            "nom_commune",
            "dep",
            "nb_ventes",
            (col("nb_ventes") * 1000 / population).alias("ventes_per_1000"),
            "house_prix_m2",
            "flat_prix_m2",
            try_divide("flat_prix_m2", "house_prix_m2").alias("flat_to_house"),
        )
    )


def restate_prices_after_mergers(months: DataFrame, communes: DataFrame) -> DataFrame:
    """Restate yearly prices by current commune code. Codes with cyclic mergers are not remapped."""
    merger_edges = communes.filter(col("merged_into").isNotNull()).select(
        col("code_commune").alias("source"), col("merged_into").alias("target")
    )
    successors = resolve_links(merger_edges).withColumnRenamed("source", "code_commune")
    remapped = months.join(
        broadcast_if_small(successors), "code_commune", "left"
    ).withColumn("final_commune", coalesce("target", "code_commune"))
    keys = ["final_commune", *_MARKET_KEYS]
    merger_aggs = [
        count_distinct("code_commune").alias("code_count"),
        F.max(zeroifnull("steps")).cast("int").alias("max_steps"),
    ]
    return aggregate_prices(
        split_hot_groups(remapped, keys), keys, also=merger_aggs
    ).select(*keys, "code_count", "max_steps", "nb_ventes", "prix_m2")
