"""Deduplicate silver lines into sales. Sources repeat a sale once per parcel, lot and land use."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, month

from arpent.functions.prices import PRICE_BOUNDS, Bounds, is_plausible, price_per_m2
from arpent.operators.skew import Groups, split_hot_groups
from arpent.schemas import SILVER
from arpent.scopes import VERSION_KEYS

# Deduplication key within a version. The commune name is excluded because its spelling varies.
SALE_KEYS = (
    "valeur_fonciere",
    "date_mutation",
    "surface_reelle_bati",
    "code_commune",
    "type_local",
)


def deduplicate(lines: DataFrame, derived_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per sale and version, with a ``copies`` count and any ``derived_cols``.

    The lexicographically smallest commune name is kept, so results never depend on row order.
    """
    return (
        lines.groupBy(*SALE_KEYS, *VERSION_KEYS, *derived_cols)
        .agg(F.min("nom_commune").alias("nom_commune"), count("*").alias("copies"))
        .select(*SILVER, *derived_cols, "copies")
    )


def filter_plausible_lines(
    lines: DataFrame, bounds: Bounds = PRICE_BOUNDS
) -> DataFrame:
    """Keep lines whose price per m² lies within the bounds, and add the month as ``mois``."""
    # The first filter is implied by the second, but only the first can be pushed down to the scan.
    priced_lines = lines.filter(
        col("valeur_fonciere").isNotNull() & (col("surface_reelle_bati") > 0)
    )
    plausible = priced_lines.filter(is_plausible(price_per_m2(), bounds))
    return plausible.withColumn("mois", month("date_mutation"))


def sales(lines: DataFrame, bounds: Bounds = PRICE_BOUNDS) -> DataFrame:
    """Return the deduplicated, plausible sales in silver lines, with ``mois`` and ``prix_m2``."""
    return _lines_to_sales(filter_plausible_lines(lines, bounds))


def group_sales(
    lines: DataFrame, keys: Sequence[str], bounds: Bounds = PRICE_BOUNDS
) -> Groups:
    """Return the same rows as :func:`sales`, prepared for aggregation by ``keys``.

    All lines of a sale are in the same group, so non-skewed groups are deduplicated and aggregated
    with a single shuffle. Hot groups are deduplicated on the full key to spread them across the
    cluster.
    """
    return split_hot_groups(filter_plausible_lines(lines, bounds), keys).transform(
        _lines_to_sales
    )


def _lines_to_sales(plausible: DataFrame) -> DataFrame:
    return (
        deduplicate(plausible, ["mois"])
        .drop("copies")
        .withColumn("prix_m2", price_per_m2())
    )
