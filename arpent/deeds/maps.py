"""Home prices on a geographic grid that ignores commune and department borders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from arpent.deeds.pricing import get_home_sales
from arpent.functions.text import parse_number
from arpent.operators.columns import with_columns_once
from arpent.operators.grid import find_connected_zones
from arpent.operators.quantiles import exact_quantiles
from arpent.operators.skew import split_hot_groups
from arpent.storage.scratch import materialise

# A cell is about 600 by 870 metres in mainland France.
CELLS_PER_DEGREE = 128

_CELL_KEYS = ("cell_x", "cell_y")


def get_geolocated_sales(lines: DataFrame) -> DataFrame:
    """Return home sales with a parseable, in-range ``longitude`` and ``latitude``."""
    coordinates = {name: parse_number(name) for name in ("longitude", "latitude")}
    sales = with_columns_once(get_home_sales(lines, list(coordinates)), coordinates)
    return sales.filter(
        col("longitude").between(-180, 180) & col("latitude").between(-90, 90)
    )


def build_price_grid(lines: DataFrame) -> DataFrame:
    """Compute the home sale count and median price per square metre for each non-empty cell."""
    # Materialise just these three columns so skew detection does not repeat the deed aggregation.
    cell_prices = materialise(
        get_geolocated_sales(lines).select(
            floor(col("longitude") * CELLS_PER_DEGREE).cast("int").alias("cell_x"),
            floor(col("latitude") * CELLS_PER_DEGREE).cast("int").alias("cell_y"),
            "prix_m2",
        )
    )
    return exact_quantiles(
        split_hot_groups(cell_prices, _CELL_KEYS),
        _CELL_KEYS,
        "prix_m2",
        {"prix_m2_median": 0.5},
    )


def find_high_price_zones(
    grid: DataFrame, min_price: float = 4000, min_sales: int = 3
) -> DataFrame:
    """Group adjacent high-price grid cells into zones (connected components)."""
    is_high_price = (col("nb_ventes") >= min_sales) & (
        col("prix_m2_median") >= min_price
    )
    zones = find_connected_zones(grid.filter(is_high_price), weight="nb_ventes")
    return zones.withColumnRenamed("zone_weight", "zone_ventes")
