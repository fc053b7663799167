"""Forecast monthly prices one year ahead.

Monthly prices for a single commune are mostly noise, so each series contributes only its long-run
level. The market's offset from that level and its trend are pooled across the department.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    lit,
    log,
    make_date,
    map_from_entries,
    max_by,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from arpent.functions.prices import clamp
from arpent.insights.prices import SERIES_COLUMNS, build_monthly_series
from arpent.operators.joins import broadcast_if_small
from arpent.storage.scratch import checkpoint_dataframe

# Weight of the prior, in observed months, that shrinks a department's offset towards zero.
_PRIOR_MONTHS = 24

# Fraction of last year's trend that is expected to continue.
_DAMPING = 0.5


def forecast_year(
    monthly_prices: DataFrame, year: int, min_history: int = 24
) -> DataFrame:
    """Forecast each month of ``year`` from earlier years only, for series with enough history.

    Each row also includes ``actual_prix_m2``, if known, and ``baseline_prix_m2``, the series' last
    price before that year.
    """
    series = checkpoint_dataframe(_summarise_series(monthly_prices, year))
    market_offsets = series.groupBy("dep").agg(
        _market_offset("last_year"), _market_offset("year_before")
    )

    # Last year's offset is centred on the middle of that year, 6.5 months before mid-January.
    years_ahead = (col("mois") + 5.5) / 12
    trend = (col("last_year") - col("year_before")) * _DAMPING * years_ahead
    return (
        series.filter(col("history_months") >= min_history)
        .join(broadcast_if_small(market_offsets), "dep")
        .withColumn("mois", explode(sequence(lit(1), lit(12))))
        .select(
            *SERIES_COLUMNS,
            make_date(lit(year), col("mois"), lit(1)).alias("mois_date"),
            try_element_at("actual", "mois").alias("actual_prix_m2"),
            clamp(exp(col("level") + col("last_year") + trend)).alias(
                "forecast_prix_m2"
            ),
            "baseline_prix_m2",
        )
    )


def _summarise_series(monthly_prices: DataFrame, year: int) -> DataFrame:
    """Aggregate each series into one row of historical statistics and actuals for ``year``."""
    log_price = log("prix_m2")
    sale_year = col("annee")
    weight = when(sale_year < year, sqrt("nb_ventes"))
    periods = {"last_year": sale_year == year - 1, "year_before": sale_year == year - 2}
    levels = (
        avg(when(periods[name], log_price)).alias(f"{name}_level") for name in periods
    )
    actuals = collect_list(when(sale_year == year, struct("mois", "prix_m2")))
    return (
        build_monthly_series(monthly_prices.filter(sale_year <= year))
        .groupBy(*SERIES_COLUMNS)
        .agg(
            count_if(sale_year < year).alias("history_months"),
            try_divide(F.sum(weight * log_price), F.sum(weight)).alias("level"),
            *(
                count_if(condition).alias(f"{name}_months")
                for name, condition in periods.items()
            ),
            *levels,
            max_by("prix_m2", when(sale_year < year, col("month"))).alias(
                "baseline_prix_m2"
            ),
            map_from_entries(actuals).alias("actual"),
        )
    )


def _market_offset(period: str) -> Column:
    """Return the shrunken mean offset of a department's series from their levels in ``period``."""
    month_count = col(f"{period}_months")
    total_offset = F.sum(month_count * (col(f"{period}_level") - col("level")))
    return (zeroifnull(total_offset) / (F.sum(month_count) + _PRIOR_MONTHS)).alias(
        period
    )
