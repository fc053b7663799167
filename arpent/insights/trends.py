"""Price per m² trends by commune and property type."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    first,
    lag,
    lit,
    min_by,
    regr_slope,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from arpent import settings
from arpent.functions.dates import month_number, month_start
from arpent.insights.prices import (
    SERIES_KEYS,
    SERIES_COLUMNS,
    aggregate_prices,
    build_monthly_series,
    build_yearly_series,
)
from arpent.operators.ordering import fill_gaps
from arpent.operators.skew import split_hot_groups
from arpent.scopes import DEFAULT_YEARS


def compute_price_changes(monthly_df: DataFrame) -> DataFrame:
    """Compare each monthly price with the previous observation and the same month a year ago."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("month")
    price = col("prix_m2")
    return (
        build_monthly_series(monthly_df)
        .select(
            *SERIES_COLUMNS,
            month_start(col("month")).alias("mois_date"),
            "nb_ventes",
            price,
            lag(price).over(series_window).alias("previous_prix_m2"),
            F.max(price)
            .over(series_window.rangeBetween(-12, -12))
            .alias("year_ago_prix_m2"),
        )
        .withColumns(
            {
                "ratio_to_previous": try_divide(price, "previous_prix_m2"),
                "ratio_to_year_ago": try_divide(price, "year_ago_prix_m2"),
            }
        )
    )


def detect_anomalies(monthly_df: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Flag each ``spike`` or ``drop`` in price by z-score over the previous 12 calendar months."""
    history_window = (
        Window.partitionBy(*SERIES_KEYS).orderBy("month").rangeBetween(-12, -1)
    )
    price = col("prix_m2")
    z_score = col("z_score")
    stats_df = build_monthly_series(monthly_df).select(
        *SERIES_COLUMNS,
        "annee",
        "mois",
        price,
        count(price).over(history_window).cast("int").alias("history_months"),
        avg(price).over(history_window).alias("history_mean"),
        stddev_samp(price).over(history_window).alias("spread"),
    )
    signal = when(z_score >= threshold, "spike").when(z_score <= -threshold, "drop")
    return (
        stats_df.withColumn(
            "z_score", F.round(try_divide(price - col("history_mean"), "spread"), 6)
        )
        .withColumn("signal", signal.otherwise("none"))
        .drop("spread")
    )


def compute_rolling_prices(monthly_df: DataFrame, span: int = 12) -> DataFrame:
    """Compute the trailing ``span``-month price for every month of a series, including gaps."""

    # Explode rows into their windows after the shuffle, so the duplicates are never shuffled.
    def explode_windows(df: DataFrame) -> DataFrame:
        exploded_df = df.withColumn("age", explode(sequence(lit(0), lit(span - 1))))
        month_sales = when(col("age") == 0, col("nb_ventes"))
        return exploded_df.withColumns(
            {"month": col("month") + col("age"), "month_ventes": month_sales}
        )

    # Each task sorts the exploded rows, so divide its input row limit by ``span``.
    max_task_rows = max(1, settings.get_sort_rows(monthly_df.sparkSession) // span)
    indexed_df = monthly_df.withColumn("month", month_number())
    windowed_df = split_hot_groups(indexed_df, SERIES_KEYS, max_task_rows).transform(
        explode_windows
    )
    rolling_df = aggregate_prices(
        windowed_df, [*SERIES_KEYS, "month"], sums=["month_ventes"]
    )
    observed_month = when(col("month_ventes").isNotNull(), col("month"))
    trimmed_df = rolling_df.withColumn(
        "last_month", F.max(observed_month).over(Window.partitionBy(*SERIES_KEYS))
    ).filter(col("month") <= col("last_month"))
    fill_values = {"month_ventes": 0, "nb_ventes": 0, "prix_m2": None}
    return fill_gaps(trimmed_df, SERIES_KEYS, "month", fill_values).select(
        *SERIES_COLUMNS,
        month_start(col("month")).alias("mois_date"),
        zeroifnull("month_ventes").alias("month_ventes"),
        col("nb_ventes").alias("rolling_ventes"),
        col("prix_m2").alias("rolling_prix_m2"),
    )


def fit_long_term_trends(monthly_df: DataFrame) -> DataFrame:
    """Fit a least-squares slope to each series' yearly prices, in euros per m² per year."""
    slopes_df = (
        build_yearly_series(monthly_df)
        .groupBy(*SERIES_COLUMNS)
        .agg(
            count("*").cast("int").alias("year_count"),
            F.min("annee").alias("first_year"),
            F.max("annee").alias("last_year"),
            F.sum("nb_ventes").alias("nb_ventes"),
            regr_slope("prix_m2", "annee").alias("slope"),
        )
    )
    return slopes_df.withColumn("slope", F.round("slope", 6))


def pivot_prices_by_year(
    monthly_df: DataFrame, years: Sequence[int] = DEFAULT_YEARS
) -> DataFrame:
    """Pivot prices to one row per series and one column per year.

    Each series is labelled with the commune name that has the most sales.
    """
    monthly_df = monthly_df.filter(col("annee").isin(list(years)))
    price_columns = {
        f"prix_m2_{year}": F.max(when(col("annee") == year, col("prix_m2")))
        for year in years
    }
    prices_df = (
        build_yearly_series(monthly_df)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.sum("nb_ventes").alias("nb_ventes"),
            *(price.alias(name) for name, price in price_columns.items()),
        )
    )
    names_df = (
        monthly_df.groupBy(*SERIES_KEYS, "nom_commune")
        .agg(F.sum("nb_ventes").alias("sales"))
        .groupBy(*SERIES_KEYS)
        .agg(
            min_by("nom_commune", struct(-col("sales"), "nom_commune")).alias(
                "nom_commune"
            )
        )
    )
    return prices_df.join(names_df, list(SERIES_KEYS)).select(
        *SERIES_COLUMNS, "nom_commune", "nb_ventes", *price_columns
    )


def compute_laspeyres_index(monthly_df: DataFrame) -> DataFrame:
    """Compute a Laspeyres price index per department, with its first year as base 100.

    Each commune and property type is weighted by its base-year sales, so the index does not change
    when the sales mix shifts to more expensive areas.
    """
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("annee")
    yearly_df = build_yearly_series(monthly_df).withColumns(
        {
            f"first_{name}": first(name).over(series_window)
            for name in ("annee", "nb_ventes", "prix_m2")
        }
    )
    # Aggregate series into cohorts by first year; a department's earliest cohort is its basket.
    weight = col("first_nb_ventes")
    cohorts_df = (
        yearly_df.groupBy("dep", "annee", "first_annee")
        .agg(
            count("*").alias("segments"),
            F.sum(weight * col("prix_m2")).alias("cost"),
            F.sum(weight * col("first_prix_m2")).alias("base_cost"),
        )
        .withColumn("base_year", F.min("annee").over(Window.partitionBy("dep")))
    )
    segment_count, cost, base_cost = (
        F.sum(when(col("first_annee") == col("base_year"), col(name)))
        for name in ("segments", "cost", "base_cost")
    )
    return cohorts_df.groupBy("dep", "annee", "base_year").agg(
        zeroifnull(segment_count).alias("segment_count"),
        (try_divide(cost, base_cost) * 100).alias("price_index"),
    )
