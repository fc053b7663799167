"""Deed-level pricing. Every line repeats the deed's total, so line-level prices are overstated.

All functions expect typed lines with all source fields and a single version per scope, because
deed IDs are not stable across ingests. They use only functions that support partial (map-side)
aggregation, so a deed can have any number of lines.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when, zeroifnull

from arpent import settings
from arpent.functions.prices import LAND_PRICE_BOUNDS, is_plausible, price_per_m2
from arpent.functions.text import parse_number
from arpent.operators.skew import split_hot_groups
from arpent.schemas import FLAT, HOUSE

_DEED_KEYS = ("id_mutation", "dep", "annee")


def priced_deeds(lines: DataFrame) -> DataFrame:
    """Return one row per deed, with its price divided by total living area and its largest dwelling.

    Ordinary deeds are shuffled once. Skewed deeds that are too large for one task are first
    pre-aggregated by dwelling across the cluster.
    """
    # Lower the threshold: a deed line takes more memory and several times the work of a numeric row.
    max_rows_per_task = max(1, settings.get_sort_rows(lines.sparkSession) // 4)
    deeds = split_hot_groups(
        _select_pricing_fields(lines), _DEED_KEYS, max_rows_per_task
    ).transform(_add_deed_price_per_m2)
    return (
        deeds.ordinary if deeds.hot is None else deeds.ordinary.unionByName(deeds.hot)
    )


def _select_pricing_fields(lines: DataFrame) -> DataFrame:
    """Select the pricing columns. Non-dwelling lines keep only their deed keys, date and price."""
    is_dwelling = col("dwelling").isNotNull()
    # Keep columns with repeated values adjacent to improve shuffle compression.
    return _add_dwelling_key(lines).select(
        "annee",
        "dep",
        "dwelling.type_local",
        when(is_dwelling, col("code_commune")).alias("code_commune"),
        "dwelling.id_parcelle",
        "id_mutation",
        "date_mutation",
        "valeur_fonciere",
        col("dwelling.living_area").alias("area"),
        when(is_dwelling, col("line_id")).alias("line_id"),
    )


def _add_deed_price_per_m2(lines: DataFrame) -> DataFrame:
    area = col("area")
    # Within a parcel and property type, the area identifies the dwelling. Casting it to a string is
    # lossless and avoids the extra sort that Spark adds when grouping by a double.
    dwelling_groups = (
        lines.withColumn("dwelling", area.cast("string"))
        .groupBy(*_DEED_KEYS, "id_parcelle", "type_local", "dwelling")
        .agg(
            count("*").alias("line_count"),
            *_date_and_price_aggs(),
            F.max(area).alias("area"),
            _first_dwelling_line_agg("code_commune").alias("line"),
        )
    )
    area_desc_key = struct(-area, "line.*", "id_parcelle", "type_local")
    deeds = dwelling_groups.groupBy(*_DEED_KEYS).agg(
        F.sum("line_count").alias("line_count"),
        *_date_and_price_aggs(),
        count(area).alias("dwellings"),
        F.sum(area).alias("living_area"),
        F.min(when(area.isNotNull(), area_desc_key)).alias("main"),
    )
    return deeds.select(
        "dep",
        "annee",
        "id_mutation",
        "line_count",
        "date_mutation",
        "valeur_fonciere",
        "dwellings",
        "living_area",
        price_per_m2("living_area").alias("prix_m2"),
        "main.main_line_id",
        "main.code_commune",
        "main.id_parcelle",
        "main.type_local",
    )


def get_home_sales(lines: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Return plausibly priced single-dwelling deeds, with ``extra_columns`` from the dwelling's line.

    A deed has exactly one dwelling if its min and max dwelling keys are equal. This takes one
    aggregation, whereas a distinct count takes two.
    """
    return (
        _add_dwelling_key(lines)
        .groupBy(*_DEED_KEYS)
        .agg(
            *_date_and_price_aggs(),
            F.min("dwelling").alias("smallest"),
            F.max("dwelling").alias("greatest"),
            _first_dwelling_line_agg(*extra_columns).alias("line"),
        )
        .filter(col("smallest") == col("greatest"))
        .select(
            "line.*", "dep", "annee", "date_mutation", "valeur_fonciere", "smallest.*"
        )
        .withColumn("prix_m2", price_per_m2("living_area"))
        .filter(is_plausible(col("prix_m2")))
    )


def get_land_sales(lines: DataFrame) -> DataFrame:
    """Return plausibly priced bare-land deeds, with ``prix_m2`` computed from the land area.

    Lines with the same parcel and land area are deduplicated into one plot.
    """
    area = parse_number("surface_terrain")
    is_built = col("type_local").isNotNull() | (zeroifnull("surface_reelle_bati") > 0)
    deed_aggs = [F.max(name).alias(name) for name in ("valeur_fonciere", "is_built")]
    return (
        lines.filter(col("id_mutation").isNotNull())
        .withColumns({"plot_area": when(area > 0, area), "is_built": is_built})
        .groupBy(*_DEED_KEYS, "id_parcelle", "plot_area")
        .agg(*deed_aggs)
        .groupBy(*_DEED_KEYS)
        .agg(*deed_aggs, F.sum("plot_area").alias("land_area"))
        .withColumn("prix_m2", price_per_m2("land_area"))
        .filter(~col("is_built") & is_plausible(col("prix_m2"), LAND_PRICE_BOUNDS))
        .drop("is_built")
    )


def _add_dwelling_key(lines: DataFrame) -> DataFrame:
    """Add a ``dwelling`` key that identifies the line's house or flat, or is null if it has none."""
    area = col("surface_reelle_bati")
    dwelling_key = struct(area.alias("living_area"), "type_local", "id_parcelle")
    dwelling = when(col("type_local").isin(HOUSE, FLAT) & (area > 0), dwelling_key)
    return lines.filter(col("id_mutation").isNotNull()).withColumn("dwelling", dwelling)


def _date_and_price_aggs() -> list[Column]:
    return [
        F.min("date_mutation").alias("date_mutation"),
        F.max("valeur_fonciere").alias("valeur_fonciere"),
    ]


def _first_dwelling_line_agg(*extra_columns: str) -> Column:
    line = struct(col("line_id").alias("main_line_id"), *extra_columns)
    return F.min(when(col("dwelling").isNotNull(), line))
