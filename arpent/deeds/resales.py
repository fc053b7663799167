"""Repeat sales of houses and the price index derived from them."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lag, log, max_by, min_by, trunc

from arpent.deeds.pricing import get_home_sales
from arpent.operators.shipping import shipped
from arpent.schemas import HOUSE

_HOUSE_KEYS = ("id_parcelle", "living_area", "dep")
_DAYS_PER_YEAR = 365.25


def build_resale_pairs(lines: DataFrame, min_days: int = 180) -> DataFrame:
    """Pair each house sale with the previous one, if they are at least ``min_days`` apart.

    Only the first sale of a day can end a pair and only the last can start one. Sales are therefore
    aggregated to one row per house and day first, which bounds the size of each window partition.
    """
    if min_days < 1:
        raise ValueError("min_days must be at least 1.")
    daily_sales = (
        get_home_sales(lines)
        .where((col("type_local") == HOUSE) & col("id_parcelle").isNotNull())
        .groupBy(*_HOUSE_KEYS, col("date_mutation").alias("sold_on"))
        .agg(
            F.min("main_line_id").alias("main_line_id"),
            min_by("valeur_fonciere", "main_line_id").alias("sold_for"),
            max_by("valeur_fonciere", "main_line_id").alias("last_price"),
        )
    )
    house_window = Window.partitionBy(*_HOUSE_KEYS).orderBy("sold_on")
    return (
        daily_sales.select(
            "main_line_id",
            "dep",
            "id_parcelle",
            "living_area",
            lag("sold_on").over(house_window).alias("bought_on"),
            "sold_on",
            lag("last_price").over(house_window).alias("bought_for"),
            "sold_for",
        )
        .withColumn("days_held", datediff("sold_on", "bought_on"))
        .where(col("days_held") >= min_days)
        .withColumn("price_ratio", col("sold_for") / col("bought_for"))
        .withColumn(
            "yearly_factor", F.pow("price_ratio", _DAYS_PER_YEAR / col("days_held"))
        )
    )


def fit_quarterly_index(resale_pairs: DataFrame) -> DataFrame:
    """Fit a repeat-sales index (Bailey, Muth and Nourse, 1963) per department, starting at 100.

    Least squares needs only the count and summed log price ratio for each pair of quarters. Spark
    pre-aggregates these, so the size of each task's linear system depends only on the number of
    quarters.
    """
    quarter_pair_stats = resale_pairs.groupBy(
        "dep",
        trunc("bought_on", "quarter").alias("bought"),
        trunc("sold_on", "quarter").alias("sold"),
    ).agg(count("*").alias("pairs"), F.sum(log("price_ratio")).alias("log_gain"))
    return quarter_pair_stats.groupBy("dep").applyInPandas(
        _fit_index,
        "dep string, quarter_start date, pair_count bigint, price_index double",
    )


@shipped
def _fit_index(links: pd.DataFrame) -> pd.DataFrame:
    quarters, quarter_idx = np.unique(
        links[["bought", "sold"]].to_numpy(), return_inverse=True
    )
    bought_idx, sold_idx = quarter_idx.reshape(-1, 2).T
    n = len(quarters)

    adjacency = np.zeros((n, n), dtype=np.int64)
    adjacency[bought_idx, sold_idx] = adjacency[sold_idx, bought_idx] = links["pairs"]
    pair_count = adjacency.sum(axis=1)
    log_gain = links["log_gain"]
    rhs = np.bincount(sold_idx, log_gain, n) - np.bincount(bought_idx, log_gain, n)

    # The index is only defined for quarters connected to the base quarter by a chain of pairs.
    connected = np.arange(n) == 0
    for _ in range(n):
        connected |= adjacency[connected].any(axis=0)
    free_idx = np.flatnonzero(connected)[1:]

    log_index = np.where(connected, 0.0, np.nan)
    log_index[free_idx] = np.linalg.solve(
        (np.diag(pair_count) - adjacency)[np.ix_(free_idx, free_idx)], rhs[free_idx]
    )
    return pd.DataFrame(
        {
            "dep": links["dep"].iloc[0],
            "quarter_start": quarters,
            "pair_count": pair_count,
            "price_index": 100 * np.exp(log_index),
        }
    )
