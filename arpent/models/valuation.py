"""Hedonic home price model: log price per square metre = location level + feature effects.

The effects of property type, size, land, year and deed type are fitted on *within*-commune
differences, so that location is not confounded with the features (flats are mostly in cities).
A commune's mean residual is its price level. Price levels and deed type premiums are kept in
DataFrames and joined, so their cardinality is not limited.
"""

import math
from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    when,
    zeroifnull,
)

from arpent.deeds.pricing import get_home_sales
from arpent.functions.prices import PRICE_BOUNDS, clamp
from arpent.functions.text import parse_number
from arpent.operators.joins import broadcast_if_small, join_null_safe
from arpent.operators.quantiles import approx_quantiles
from arpent.schemas import FLAT
from arpent.storage.scratch import materialise

_LOCATION_KEYS = ("dep", "code_commune")
_BASELINE_ACCURACY = 10000

# Prior weight, in number of sales, used to shrink a commune's level towards its department's
# and a deed type's premium towards zero.
_PRIOR_SALES = 2.0

# Fallback when there is no training data: the midpoint of the plausible log price range.
_PRIOR_LOG_PRICE = sum(map(math.log, PRICE_BOUNDS)) / 2


def predict_home_prices(lines: DataFrame, first_year: int) -> DataFrame:
    """Train on home sales before ``first_year`` and predict prices from that year onwards.

    Adds ``predicted_prix_m2`` and, for comparison, ``baseline_prix_m2``: the training median for
    the same department and property type.
    """
    homes = materialise(
        get_home_sales(
            lines, ["code_commune", "nature_mutation", "surface_terrain"]
        ).drop("id_parcelle", "date_mutation", "valeur_fonciere")
    )
    is_training = col("annee") < first_year
    features = _build_features(homes.filter(is_training))
    features_df = homes.withColumns({**features, "log_price": log("prix_m2")})
    train_df = features_df.filter(is_training)
    test_df = features_df.filter(~is_training)

    means = [avg(name).alias(f"mean_{name}") for name in ("log_price", *features)]
    sales_count = count("*").alias("sales")
    commune_stats = broadcast_if_small(
        train_df.groupBy(*_LOCATION_KEYS).agg(sales_count, *means)
    )
    train_with_means = join_null_safe(train_df, commune_stats, _LOCATION_KEYS)
    coefficients = _fit_coefficients(train_with_means, list(features))

    residual = col("log_price") - _linear_predictor(coefficients)
    centred_residual = (
        residual - col("mean_log_price") + _linear_predictor(coefficients, "mean_")
    )
    premium = (F.sum(centred_residual) / (count("*") + _PRIOR_SALES)).alias("premium")
    premiums = broadcast_if_small(
        train_with_means.groupBy("nature_mutation").agg(premium)
    )

    def with_premium(df: DataFrame) -> DataFrame:
        return join_null_safe(df, premiums, ["nature_mutation"], "left").fillna(
            {"premium": 0}
        )

    level = avg(residual - col("premium")).alias("level")
    levels = broadcast_if_small(
        with_premium(train_df).groupBy(*_LOCATION_KEYS).agg(sales_count, level)
    )
    predictions = _with_price_level(with_premium(test_df), levels).withColumn(
        "predicted_prix_m2",
        clamp(exp(col("level") + col("premium") + _linear_predictor(coefficients))),
    )
    return _with_baseline(predictions, train_df).select(
        "main_line_id",
        *_LOCATION_KEYS,
        "type_local",
        "living_area",
        "prix_m2",
        "predicted_prix_m2",
        "baseline_prix_m2",
    )


def _build_features(train_df: DataFrame) -> dict[str, Column]:
    """Build non-null numeric features. Later years are encoded as the last training year."""
    years = sorted(year for (year,) in train_df.select("annee").distinct().collect())
    land_area = parse_number("surface_terrain")
    log_land = when(land_area.between(1, 1e9), log(land_area))
    features = {
        "is_flat": col("type_local") == FLAT,
        "log_area": log("living_area"),
        "has_land": log_land.isNotNull(),
        "log_land": zeroifnull(log_land),
        **{f"in_{year}": col("annee") == year for year in years[:-1]},
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def _fit_coefficients(
    train_df: DataFrame, feature_names: list[str]
) -> dict[str, float]:
    """Regress log price on the features, with both centred on their commune means."""
    if train_df.isEmpty():
        return dict.fromkeys(feature_names, 0.0)
    label, *features = (
        col(name) - col(f"mean_{name}") for name in ("log_price", *feature_names)
    )
    centred_df = train_df.select(label, array_to_vector(array(*features))).toDF(
        "label", "features"
    )
    model = LinearRegression(solver="normal", regParam=1e-3).fit(centred_df)
    return dict(zip(feature_names, map(float, model.coefficients)))


def _linear_predictor(coefficients: Mapping[str, float], prefix: str = "") -> Column:
    return sum(
        col(prefix + name) * coefficient for name, coefficient in coefficients.items()
    )


def _with_price_level(homes: DataFrame, levels: DataFrame) -> DataFrame:
    """Add the commune's shrunk price ``level``, falling back to the department or national level."""
    pooled_level = (F.sum(col("sales") * col("level")) / F.sum("sales")).alias(
        "department_level"
    )
    prior_level = coalesce(
        "department_level", levels.agg(pooled_level).scalar(), lit(_PRIOR_LOG_PRICE)
    )
    commune_weight = col("sales") / (col("sales") + _PRIOR_SALES)
    return (
        homes.join(levels, list(_LOCATION_KEYS), "left")
        .join(
            broadcast_if_small(levels.groupBy("dep").agg(pooled_level)), "dep", "left"
        )
        .withColumn(
            "level",
            prior_level + zeroifnull(commune_weight * (col("level") - prior_level)),
        )
    )


def _with_baseline(homes: DataFrame, train_df: DataFrame) -> DataFrame:
    def compute_medians(*keys: str) -> DataFrame:
        medians = approx_quantiles(
            train_df, keys, "prix_m2", {"median": 0.5}, _BASELINE_ACCURACY
        )
        return medians.drop("nb_ventes")

    join_keys = ["dep", "type_local"]
    return homes.join(
        broadcast_if_small(compute_medians(*join_keys)), join_keys, "left"
    ).withColumn("baseline_prix_m2", coalesce("median", compute_medians().scalar()))
