"""Sales volumes over time. Window functions run on data aggregated by department and month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lag,
    lit,
    nullif,
    row_number,
    try_divide,
    when,
)

from arpent.functions.dates import month_number, month_start
from arpent.operators.ordering import fill_gaps


def compute_monthly_volumes(monthly_df: DataFrame) -> DataFrame:
    """Count sales per department, property type and month, with year-to-date and year-ago sales."""
    market_keys = ["dep", "type_local"]
    volumes_df = monthly_df.groupBy(*market_keys, "annee", "mois").agg(
        F.sum("nb_ventes").alias("nb_ventes"),
        count_distinct(nullif("code_commune", lit(""))).alias("active_communes"),
    )
    year_ago_window = (
        Window.partitionBy(*market_keys).orderBy(month_number()).rangeBetween(-12, -12)
    )
    ytd_window = Window.partitionBy(*market_keys, "annee").orderBy("mois")
    return (
        volumes_df.withColumn(
            "year_ago_ventes", F.max("nb_ventes").over(year_ago_window)
        )
        .withColumn("year_to_date", F.sum("nb_ventes").over(ytd_window))
        .select(*volumes_df.columns, "year_to_date", "year_ago_ventes")
    )


def detect_slowdowns(
    monthly_df: DataFrame, min_months: int = 3, below_percent: int = 80
) -> DataFrame:
    """Find each department's consecutive months under ``below_percent`` % of year-ago sales."""
    department_window = Window.partitionBy("dep").orderBy("month")
    volumes_df = _aggregate_department_volumes(monthly_df).withColumn(
        "month", month_number()
    )
    slow_months_df = (
        fill_gaps(volumes_df, ["dep"], "month", {"nb_ventes": 0})
        .withColumn("year_ago_ventes", lag("nb_ventes", 12).over(department_window))
        .filter(col("nb_ventes") * 100 < col("year_ago_ventes") * below_percent)
    )
    return (
        slow_months_df.withColumn(
            "run", col("month") - row_number().over(department_window)
        )
        .groupBy("dep", "run")
        .agg(
            month_start(F.min("month")).alias("start_month"),
            month_start(F.max("month")).alias("end_month"),
            count("*").cast("int").alias("month_count"),
            F.sum("nb_ventes").alias("nb_ventes"),
            F.sum("year_ago_ventes").alias("year_ago_ventes"),
        )
        .filter(col("month_count") >= min_months)
        .drop("run")
    )


def adjust_for_seasonality(monthly_df: DataFrame) -> DataFrame:
    """Seasonally adjust monthly sales per department, using factors from its complete years."""
    is_complete_year = count("*").over(Window.partitionBy("dep", "annee")) == 12
    total_sales = F.sum("counted").over(Window.partitionBy("dep"))
    calendar_month_sales = F.sum("counted").over(Window.partitionBy("dep", "mois"))
    return (
        _aggregate_department_volumes(monthly_df)
        .repartition("dep")
        .withColumn("counted", when(is_complete_year, col("nb_ventes")))
        .withColumn(
            "seasonal_factor", try_divide(calendar_month_sales * 12, total_sales)
        )
        .withColumn("adjusted_ventes", try_divide("nb_ventes", "seasonal_factor"))
        .drop("counted")
    )


def _aggregate_department_volumes(monthly_df: DataFrame) -> DataFrame:
    return monthly_df.groupBy("dep", "annee", "mois").agg(
        F.sum("nb_ventes").alias("nb_ventes")
    )
