"""Cluster communes into market segments with k-means."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, log, when

from arpent.insights.prices import aggregate_prices
from arpent.operators.skew import split_hot_groups
from arpent.schemas import FLAT
from arpent.storage.scratch import checkpoint_dataframe


def segment_communes(
    monthly_prices: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each commune a ``segment`` based on its log price, log sales and share of flats.

    The features are standardised first so that they carry equal weight.
    """
    flat_sales = when(col("type_local") == FLAT, col("nb_ventes")).otherwise(0)
    valid_prices = monthly_prices.filter(col("code_commune") != "").withColumn(
        "flat_sales", flat_sales
    )
    communes = checkpoint_dataframe(
        aggregate_prices(
            split_hot_groups(valid_prices, ["code_commune"]),
            ["code_commune"],
            sums=["flat_sales"],
        )
        .withColumn("flat_share", col("flat_sales") / col("nb_ventes"))
        .drop("flat_sales")
    )
    features = array(log("prix_m2"), log("nb_ventes"), "flat_share")
    # Spark's k-means fails with fewer than two distinct points.
    if len(communes.select(features).distinct().take(2)) < 2:
        return communes.withColumn("segment", lit(0))

    features_df = communes.withColumn("traits", array_to_vector(features))
    stages = [
        StandardScaler(inputCol="traits", outputCol="features", withMean=True),
        KMeans(
            k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
        ),
    ]
    segmented = Pipeline(stages=stages).fit(features_df).transform(features_df)
    return segmented.select(*communes.columns, "segment")
