"""Tests for the valuation, forecast and segmentation models, including holdout evaluation."""

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, when

from arpent.deeds.expected_sql import HOME_SALES
from arpent.models import expected_sql, queries
from arpent.models.forecast import forecast_year
from arpent.models.segments import segment_communes
from arpent.models.valuation import predict_home_prices
from arpent.silver.lines import read_latest_lines, parse_lines
from arpent.sources.tables import read_latest
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    departments,
    make_raw_lines_df,
    collect_sorted_rows,
    make_serving_df,
)


def mean_absolute_log_error(predicted, actual):
    return np.abs(np.log(predicted / actual)).mean()


def weighted_mean_error(errors, column):
    return (errors[column] * errors.tested_rows).sum() / errors.tested_rows.sum()


def halve_holdout_prices(df, price_col):
    return df.withColumn(
        price_col, col(price_col) / when(col("annee") >= 2025, 2).otherwise(1)
    )


def test_valuation_beats_local_median_baseline_and_reports_errors(spark, data_dir):
    connection = connect_duckdb(data_dir)
    observation = Observation()
    result = queries.sale_price_model(spark, data_dir, report=observation)
    assert_matches_sql(
        result.drop("predicted_prix_m2"), connection, expected_sql.HELD_OUT_HOMES
    )
    predictions = result.toPandas().merge(
        connection.sql(expected_sql.TRAINING_MEDIANS).df()
    )
    actual = predictions.prix_m2
    model_error, baseline_error = (
        mean_absolute_log_error(predictions[c], actual)
        for c in ("predicted_prix_m2", "median")
    )
    assert len(predictions) >= 300 and model_error <= 0.9 * baseline_error
    assert list(observation.get.values()) == pytest.approx(
        [len(predictions), model_error, baseline_error]
    )

    reported_errors = queries.sale_price_model_errors(spark, data_dir).toPandas()
    assert weighted_mean_error(reported_errors, "model_error") == pytest.approx(
        model_error
    )
    assert weighted_mean_error(reported_errors, "baseline_error") == pytest.approx(
        baseline_error
    )


def test_holdout_prices_do_not_leak_into_valuations(spark, data_dir):
    lines_df = read_latest_lines(spark, data_dir)
    original, halved = (
        dict(
            collect_sorted_rows(
                predict_home_prices(df, 2025), "main_line_id", "predicted_prix_m2"
            )
        )
        for df in (lines_df, halve_holdout_prices(lines_df, "valeur_fonciere"))
    )
    common_ids = original.keys() & halved.keys()
    assert len(common_ids) >= 300
    assert [halved[line_id] for line_id in common_ids] == pytest.approx(
        [original[line_id] for line_id in common_ids]
    )


def test_valuation_is_plausible_for_every_edge_case_home(spark, odd_dir, either_plan):
    predictions = queries.sale_price_model(spark, odd_dir, first_year=2024).toPandas()
    assert len(predictions) == len(
        connect_duckdb(odd_dir).sql(f"FROM {HOME_SALES} WHERE annee >= 2024")
    )
    assert predictions.predicted_prix_m2.between(200, 20000).all()


@pytest.mark.parametrize("training", [[], [{}]])
def test_valuation_handles_little_or_no_training_data(spark, training):
    holdout = {"file_year": 2025, "date_mutation": "2025", "code_commune": None}
    lines_df = make_raw_lines_df(spark, *training, holdout | {"code_departement": "33"})
    [home] = predict_home_prices(
        parse_lines(lines_df, departments(spark, "33", "40")), 2025
    ).collect()
    assert home.predicted_prix_m2 == pytest.approx(1000 if training else 2000)


def test_valuation_learns_separate_effect_for_rarest_deed_type(spark):
    common_deeds = [{"nature_mutation": f"kind {n % 8}"} for n in range(80)]
    rare_deeds = [{"nature_mutation": "rare", "valeur_fonciere": "50000"}] * 9
    holdout = {"file_year": 2025, "date_mutation": "2025", "nature_mutation": "rare"}
    deeds = (
        deed | {"id_mutation": str(n)}
        for n, deed in enumerate([*common_deeds, *rare_deeds, holdout])
    )
    lines_df = parse_lines(make_raw_lines_df(spark, *deeds), departments(spark, "40"))
    [home] = predict_home_prices(lines_df, 2025).collect()
    assert 500 <= home.predicted_prix_m2 < 600


def test_forecast_beats_last_price_baseline_and_reports_errors(spark, data_dir):
    connection = connect_duckdb(data_dir)
    result = queries.price_forecast(spark, data_dir)
    assert_matches_sql(
        result.drop("forecast_prix_m2"), connection, expected_sql.HELD_OUT_MONTHS
    )
    forecasts = result.toPandas().merge(connection.sql(expected_sql.LAST_PRICES).df())
    actual = forecasts.actual_prix_m2
    model_error, baseline_error = (
        mean_absolute_log_error(forecasts[c], actual)
        for c in ("forecast_prix_m2", "last_price")
    )
    assert actual.count() >= 300 and model_error <= 0.9 * baseline_error
    assert forecasts.forecast_prix_m2.between(200, 20000).all()

    reported_errors = queries.price_forecast_errors(spark, data_dir).toPandas()
    assert weighted_mean_error(reported_errors, "model_error") == pytest.approx(
        model_error
    )
    assert weighted_mean_error(reported_errors, "baseline_error") == pytest.approx(
        baseline_error
    )


def test_holdout_prices_do_not_leak_into_forecasts(spark, data_dir):
    monthly_df = read_latest(spark, data_dir, "price_months")
    original, halved = (
        [
            price
            for (price,) in collect_sorted_rows(
                forecast_year(df, 2025), "forecast_prix_m2"
            )
        ]
        for df in (monthly_df, halve_holdout_prices(monthly_df, "prix_m2_median"))
    )
    assert halved == pytest.approx(original)


def test_forecast_requires_24_distinct_months_and_preserves_constant_series(
    spark, either_plan
):
    history = [
        {"annee": year, "mois": month}
        for year in (2020, 2024)
        for month in range(1, 13)
    ]
    empty_key_history = [
        month | {"code_commune": "", "type_local": ""} for month in history
    ]
    duplicated_short_history = history[1:] * 2
    forecasts = forecast_year(
        make_serving_df(spark, *empty_key_history, *duplicated_short_history), 2025
    ).collect()
    assert sorted(row.mois_date.month for row in forecasts) == list(range(1, 13))
    for row in forecasts:
        assert (row.code_commune, row.actual_prix_m2) == ("", None)
        assert row.forecast_prix_m2 == pytest.approx(1000)


def test_every_edge_case_commune_is_assigned_a_segment(spark, odd_dir, at_scale):
    result = queries.commune_segments(spark, odd_dir)
    assert_matches_sql(
        result.drop("segment"), connect_duckdb(odd_dir), expected_sql.COMMUNE_FEATURES
    )
    assert {segment for (segment,) in collect_sorted_rows(result, "segment")} == set(
        range(5)
    )


def test_segments_are_compact_and_match_nearest_centroid(spark, data_dir):
    result = queries.commune_segments(spark, data_dir)
    assert_matches_sql(
        result.drop("segment"), connect_duckdb(data_dir), expected_sql.COMMUNE_FEATURES
    )
    communes = result.toPandas()
    assert set(communes.segment) == set(range(5))
    features = np.column_stack(
        [np.log(communes[["prix_m2", "nb_ventes"]]), communes.flat_share]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[communes.segment == n].mean(axis=0) for n in range(5)]
    )
    nearest_segment = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_segment == communes.segment).mean() >= 0.95
    assert ((features - centroids[communes.segment]) ** 2).sum() <= (
        features**2
    ).sum() / 2


@pytest.mark.parametrize("count", [1, 3])
def test_communes_with_identical_features_share_a_segment(spark, count):
    monthly_df = make_serving_df(
        spark, *({"code_commune": str(n)} for n in range(count))
    )
    assert (
        collect_sorted_rows(segment_communes(monthly_df), "segment") == [(0,)] * count
    )
