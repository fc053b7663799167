"""Tests for rolling prices over trailing monthly windows."""

from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from arpent import settings
from arpent.insights.trends import compute_rolling_prices
from tests.support import configured, collect_sorted_rows, make_serving_df


@pytest.mark.parametrize(
    "series, span, tasks", [(100, 12, 2), (200, 12, 4), (100, 24, 4)]
)
def test_partition_count_scales_with_row_count_and_window_length(
    spark, series, span, tasks
):
    parallelism = spark.sparkContext.defaultParallelism
    monthly_df = make_serving_df(
        spark, *({"code_commune": str(n)} for n in range(series * parallelism))
    )
    with configured(spark, {settings.SORT_ROWS: "600"}):
        partition_sizes = (
            compute_rolling_prices(monthly_df, span)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert len(partition_sizes) == tasks * parallelism
    assert max(size for _, size in partition_sizes) * span < 2 * 600


def test_rolling_prices_preserve_null_keys_duplicates_and_gaps(spark, either_plan):
    high_price_row = {"mois": 2, "prix_m2_median": 3000.0}
    invalid_rows = [{"mois": None}, {"mois": 9, "nb_ventes": None}]
    rows = [{"mois": 1}, high_price_row, high_price_row, {"mois": 5}, *invalid_rows]
    monthly_df = make_serving_df(
        spark, *(row | {"code_commune": None} for row in rows), {"dep": ""}
    )
    assert collect_sorted_rows(
        compute_rolling_prices(monthly_df, span=2).drop("type_local")
    ) == [
        ("", "40001", date(2024, 3, 1), 1, 1, 1000),
        ("40", None, date(2024, 1, 1), 1, 1, 1000),
        ("40", None, date(2024, 2, 1), 2, 3, 3000),
        ("40", None, date(2024, 3, 1), 0, 2, 3000),
        ("40", None, date(2024, 4, 1), 0, 0, None),
        ("40", None, date(2024, 5, 1), 1, 1, 1000),
    ]
    assert compute_rolling_prices(monthly_df.filter("annee < 2000")).isEmpty()
