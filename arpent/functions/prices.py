"""Column expressions that compute and validate the price per m²."""

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, least, lit, when

Bounds = tuple[float, float]

# Euros per m². Excludes nominal-price sales and whole buildings priced on a single line.
PRICE_BOUNDS: Bounds = (200.0, 20000.0)

# Euros per m² of land. Woodland and heath can sell for a few cents.
LAND_PRICE_BOUNDS: Bounds = (0.01, 20000.0)

# Published quantiles of the price per m², keyed by output column name.
QUARTILES = {"prix_m2_median": 0.5, "prix_m2_p25": 0.25, "prix_m2_p75": 0.75}


def price_per_m2(area_col: str = "surface_reelle_bati") -> Column:
    """Divide price by area, returning null if either is missing or the area is not positive."""
    return when(col(area_col) > 0, col("valeur_fonciere") / col(area_col))


def is_plausible(price: Column, bounds: Bounds = PRICE_BOUNDS) -> Column:
    """Check whether a price per m² lies strictly between the bounds."""
    lower, upper = bounds
    return (price > lower) & (price < upper)


def clamp(price: Column, bounds: Bounds = PRICE_BOUNDS) -> Column:
    """Clamp an estimated price per m² to the bounds."""
    lower, upper = bounds
    return least(greatest(price, lit(lower)), lit(upper))


def outlier_direction(price: Column, baseline: Column, factor: float = 2.0) -> Column:
    """Label a price ``high`` or ``low`` if over ``factor`` times off the baseline, else null."""
    return when(price > baseline * factor, "high").when(
        price < baseline / factor, "low"
    )
