"""Price aggregations over monthly rows, shared by all insights."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from arpent.functions.dates import month_number
from arpent.operators.quantiles import exact_quantiles
from arpent.operators.skew import Groups, split_hot_groups

# Key of a price series. The commune name is excluded so that spelling variants group together.
SERIES_KEYS = ("code_commune", "type_local", "dep")
SERIES_COLUMNS = ("dep", "code_commune", "type_local")


def aggregate_prices(
    groups: Groups,
    keys: Sequence[str],
    sums: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute each group's ``nb_ventes`` and ``prix_m2``, the sales-weighted median of medians."""
    quantiles = {"prix_m2": 0.5}
    return exact_quantiles(
        groups, keys, "prix_m2_median", quantiles, "nb_ventes", sums, also
    )


def build_yearly_series(months: DataFrame) -> DataFrame:
    """Aggregate sales count and price per series and ``annee``, partitioned by series."""
    return aggregate_prices(
        split_hot_groups(months, SERIES_KEYS), [*SERIES_KEYS, "annee"]
    )


def build_monthly_series(months: DataFrame) -> DataFrame:
    """Aggregate sales count and price per series and month, partitioned by series.

    The ``month`` column holds the :func:`month_number`. Each series has at most one row per
    calendar month, so window partitions over a series are always small.
    """
    prices = aggregate_prices(
        split_hot_groups(months, SERIES_KEYS), [*SERIES_KEYS, "annee", "mois"]
    )
    return prices.withColumn("month", month_number())
