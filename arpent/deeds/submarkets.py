"""Submarkets not broken out in the monthly statistics: room count, deed type and bare land.

All functions expect typed lines with all columns, filtered to one version per scope.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when

from arpent.deeds.pricing import get_home_sales, get_land_sales
from arpent.functions.prices import QUARTILES
from arpent.functions.text import parse_integer
from arpent.gold.figures import DEPARTMENT_YEAR_KEYS
from arpent.operators.quantiles import exact_quantiles
from arpent.operators.skew import split_hot_groups
from arpent.scopes import SCOPE_KEYS
from arpent.storage.scratch import materialise

ORDINARY_SALE = "Vente"


def aggregate_by_room_count(lines: DataFrame, max_rooms: int = 5) -> DataFrame:
    """Compute home price quartiles per department, year, property type and number of ``rooms``.

    Room counts are capped at ``max_rooms``. Missing or invalid counts become null.
    """
    room_count = parse_integer("nombre_pieces_principales", "int")
    home_sales = get_home_sales(lines, ["nombre_pieces_principales"]).withColumn(
        "rooms", when(room_count > 0, least(room_count, lit(max_rooms)))
    )
    return _compute_quartiles(home_sales, [*DEPARTMENT_YEAR_KEYS, "rooms"])


def aggregate_by_deed_kind(lines: DataFrame) -> DataFrame:
    """Compute home price quartiles per department, year, property type and deed type.

    ``ratio_to_ordinary`` divides the median by that of ordinary sales. It shows, for example, the
    premium on off-plan sales or the discount at auctions.
    """
    median = col("prix_m2_median")
    ordinary_median = F.max(when(col("nature_mutation") == ORDINARY_SALE, median))
    home_sales = get_home_sales(lines, ["nature_mutation"])
    return _compute_quartiles(
        home_sales, [*DEPARTMENT_YEAR_KEYS, "nature_mutation"]
    ).withColumn(
        "ratio_to_ordinary",
        median / ordinary_median.over(Window.partitionBy(*DEPARTMENT_YEAR_KEYS)),
    )


def aggregate_bare_land_prices(lines: DataFrame) -> DataFrame:
    """Compute quartiles of the price per m² of unbuilt land, per department and year."""
    return _compute_quartiles(get_land_sales(lines), SCOPE_KEYS)


def _compute_quartiles(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Materialise first so that estimating group sizes does not recompute the deeds.
    groups = split_hot_groups(materialise(sales.select(*keys, "prix_m2")), keys)
    return exact_quantiles(groups, keys, "prix_m2", QUARTILES)
