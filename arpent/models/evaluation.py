"""Evaluate a model against a baseline on held-out prices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, log

from arpent.storage.scratch import generate_unique_name


def compute_errors(
    df: DataFrame, actual_col: str, prediction_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute mean absolute log error of ``prediction_col`` and ``baseline_prix_m2`` per ``by``."""
    return df.groupBy(*by).agg(*_error_metrics(actual_col, prediction_col))


def observe_errors(
    df: DataFrame,
    actual_col: str,
    prediction_col: str,
    observation: Observation | None = None,
) -> DataFrame:
    """Report error metrics to ``observation``, or to Spark listeners, when an action runs."""
    name = f"{prediction_col}_errors_{generate_unique_name()}"
    return df.observe(observation or name, *_error_metrics(actual_col, prediction_col))


def _error_metrics(actual_col: str, prediction_col: str) -> list[Column]:
    def mean_abs_log_error(column: str) -> Column:
        return avg(F.abs(log(col(column) / col(actual_col))))

    return [
        count(actual_col).alias("tested_rows"),
        mean_abs_log_error(prediction_col).alias("model_error"),
        mean_abs_log_error("baseline_prix_m2").alias("baseline_error"),
    ]
