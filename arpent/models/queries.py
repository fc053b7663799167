"""Queries that train and evaluate the models on the input tables."""

from pyspark.sql import DataFrame, Observation, SparkSession

from arpent.models.evaluation import compute_errors, observe_errors
from arpent.models.forecast import forecast_year
from arpent.models.segments import segment_communes
from arpent.models.valuation import predict_home_prices
from arpent.silver.lines import read_latest_lines
from arpent.sources.tables import Source, read_latest

HELD_OUT_YEAR = 2025


def sale_price_model(
    spark: SparkSession,
    data: Source,
    first_year: int = HELD_OUT_YEAR,
    report: Observation | None = None,
) -> DataFrame:
    """Predict recent home sale prices with a model trained on earlier years, and report errors."""
    predictions = predict_home_prices(read_latest_lines(spark, data), first_year)
    return observe_errors(predictions, "prix_m2", "predicted_prix_m2", report).drop(
        "baseline_prix_m2"
    )


def sale_price_model_errors(
    spark: SparkSession, data: Source, first_year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Compare valuation error with the local median baseline, per department and property type."""
    predictions = predict_home_prices(read_latest_lines(spark, data), first_year)
    return compute_errors(
        predictions, "prix_m2", "predicted_prix_m2", by=["dep", "type_local"]
    )


def price_forecast(
    spark: SparkSession,
    data: Source,
    year: int = HELD_OUT_YEAR,
    report: Observation | None = None,
) -> DataFrame:
    """Forecast each commune's monthly price for a year, and report the forecast error."""
    forecasts = forecast_year(read_latest(spark, data, "price_months"), year)
    observed = observe_errors(forecasts, "actual_prix_m2", "forecast_prix_m2", report)
    return observed.drop("baseline_prix_m2")


def price_forecast_errors(
    spark: SparkSession, data: Source, year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Compare forecast error with the last-known-price baseline, per forecast month."""
    forecasts = forecast_year(read_latest(spark, data, "price_months"), year)
    return compute_errors(
        forecasts, "actual_prix_m2", "forecast_prix_m2", by=["mois_date"]
    )


def commune_segments(spark: SparkSession, data: Source) -> DataFrame:
    """Cluster communes into five market segments by price, sales volume and share of flats."""
    return segment_communes(read_latest(spark, data, "price_months"))
