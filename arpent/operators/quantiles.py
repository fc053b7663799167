"""Discrete, optionally weighted quantiles per group.

The q-quantile of a group is the smallest value whose cumulative weight is at least the fraction q
of the total weight. It is always one of the group's values: the median of 1000 and 2000 is 1000.
Spark's built-in ``percentile`` interpolates, and holds an entire group in one task's memory.

In all functions, ``levels`` maps each output column to its q. Unless noted otherwise, the result
has one row per group: the keys, ``nb_ventes`` (the group's total weight) and the quantiles. Null
is a valid key value. Values must be finite and non-null, and weights must be non-negative.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    log1p,
    percentile_approx,
    signum,
    when,
    zeroifnull,
)

from arpent.operators.joins import broadcast_if_small, join_null_safe
from arpent.operators.skew import Groups, build_hot_group_filter
from arpent.storage.scratch import checkpoint_dataframe

QuantileLevels = Mapping[str, float]

TOTAL_COLUMN = "nb_ventes"

# At this accuracy, the sketch's rank error is at most 1/200 of the group size.
SKETCH_ACCURACY = 200

# Histogram bands per unit of log(value) in each narrowing pass. Bands are 0.1% wide in the first
# pass, and hold at most about 2**15 distinct prices in the last.
_BAND_SCALES = (2.0**10, 2.0**24, 2.0**38)


def exact_quantiles(
    groups: Groups,
    keys: Sequence[str],
    value: str,
    levels: QuantileLevels,
    weight: str | None = None,
    sums: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute exact quantiles for groups of any size.

    ``keys`` must include the keys that ``groups`` was split by. ``sums`` lists additional columns
    to sum per group, and ``also`` lists any other aggregate expressions.
    """
    ordinary_stats = sorted_quantiles(
        groups.ordinary, keys, value, levels, weight, sums, also
    )
    if groups.hot is None:
        return ordinary_stats
    hot_stats = narrowed_quantiles(groups.hot, keys, value, levels, weight)
    if sums or also:
        hot_stats = join_null_safe(
            hot_stats, groups.hot.groupBy(*keys).agg(*_sum_exprs(sums), *also), keys
        )
    return ordinary_stats.unionByName(hot_stats)


def with_quantiles(
    groups: Groups, keys: Sequence[str], value: str, levels: QuantileLevels
) -> DataFrame:
    """Add the group's row count and exact quantiles to every row."""
    group_window = _unbounded_frame(_value_ordered_window(keys, value))
    ordinary_df = (
        _with_cumulative_weight(groups.ordinary, keys, value, lit(1))
        .withColumns(
            {
                name: _quantile_expr(value, q).over(group_window)
                for name, q in levels.items()
            }
        )
        .withColumnRenamed("_total", TOTAL_COLUMN)
        .drop("_through")
    )
    if groups.hot is None:
        return ordinary_df
    hot_stats = broadcast_if_small(narrowed_quantiles(groups.hot, keys, value, levels))
    return ordinary_df.unionByName(join_null_safe(groups.hot, hot_stats, keys))


def approx_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    levels: QuantileLevels,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Compute approximate quantiles in one pass, shuffling small per-group sketches, not rows."""
    percentiles = percentile_approx(value, list(levels.values()), accuracy)
    return rows.groupBy(*keys).agg(
        count("*").alias(TOTAL_COLUMN),
        *(percentiles[i].alias(name) for i, name in enumerate(levels)),
    )


def sorted_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    levels: QuantileLevels,
    weight: str | None = None,
    sums: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute exact quantiles by sorting each group in one task. Group size must be bounded."""
    if len(levels) == 1 and not also:
        return _select_single_quantile(rows, keys, value, levels, _weight(weight), sums)
    return (
        _with_cumulative_weight(rows, keys, value, _weight(weight))
        .groupBy(*keys)
        .agg(
            F.sum(_weight(weight)).alias(TOTAL_COLUMN),
            *_quantile_exprs(value, levels),
            *_sum_exprs(sums),
            *also,
        )
    )


def narrowed_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    levels: QuantileLevels,
    weight: str | None = None,
) -> DataFrame:
    """Compute exact quantiles of very large groups without shuffling a whole group to one task.

    A histogram identifies the band of values containing each quantile, and only the distinct
    values in those bands are kept. This repeats with finer bands while too many candidates
    remain, and the remainder is then sorted. Each candidate carries its group's total weight
    (``_total``) and the cumulative weight below its band (``_below``), which also identifies the
    band within its group.
    """
    candidates = rows.select(
        *keys,
        value,
        _weight(weight).alias("_weight"),
        lit(0).alias("_below"),
        lit(None).cast("bigint").alias("_total"),
    )
    band_keys = [*keys, "_below"]
    for scale in _BAND_SCALES:
        candidates = checkpoint_dataframe(
            _narrow_candidates(candidates, keys, value, levels, scale)
        )
        if build_hot_group_filter(candidates, band_keys) is None:
            break
    cum_weight = col("_below") + F.sum("_weight").over(
        _cumulative_frame(_value_ordered_window(band_keys, value))
    )
    return (
        candidates.withColumn("_through", cum_weight)
        .groupBy(*keys)
        .agg(F.max("_total").alias(TOTAL_COLUMN), *_quantile_exprs(value, levels))
    )


def _narrow_candidates(
    candidates: DataFrame,
    keys: Sequence[str],
    value: str,
    levels: QuantileLevels,
    scale: float,
) -> DataFrame:
    """Bucket the candidates into finer bands and keep the values in bands containing a quantile."""
    signed_log = signum(value) * log1p(F.abs(value))
    banded_df = candidates.withColumn("_band", floor(signed_log * scale))
    band_keys = [*keys, "_band"]

    window = Window.partitionBy(*keys, "_below").orderBy("_band")
    cum_weight = col("_below") + F.sum("_size").over(_cumulative_frame(window))
    total_weight = coalesce("_total", F.sum("_size").over(_unbounded_frame(window)))
    contains_quantile = (
        (col("_total") * q).between(col("_from"), col("_to")) for q in levels.values()
    )
    target_bands = broadcast_if_small(
        banded_df.groupBy(*band_keys, "_below", "_total")
        .agg(F.sum("_weight").alias("_size"))
        .withColumns(
            {
                "_from": cum_weight - col("_size"),
                "_to": cum_weight,
                "_total": total_weight,
            }
        )
        .filter(reduce(or_, contains_quantile))
        .select(*band_keys, col("_from").alias("_below"), "_total")
    )

    # Spark pushes a semi join below an upstream deduplication, which then processes only these bands.
    value_weights = (
        join_null_safe(
            banded_df, target_bands.select(*band_keys), band_keys, "left_semi"
        )
        .groupBy(*band_keys, value)
        .agg(F.sum("_weight").alias("_weight"))
    )
    return join_null_safe(value_weights, target_bands, band_keys).drop("_band")


def _select_single_quantile(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    level: QuantileLevels,
    weight: Column,
    sums: Sequence[str],
) -> DataFrame:
    """Select one quantile without aggregating: exactly one row per group crosses the threshold."""
    [(name, q)] = level.items()
    window = _value_ordered_window(keys, value)
    cumulative_df = rows.select(
        *keys,
        F.sum(weight).over(_unbounded_frame(window)).alias("_total"),
        col(value).alias(name),
        *(
            F.sum(column).over(_unbounded_frame(window)).alias(column)
            for column in sums
        ),
        F.sum(weight)
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before"),
        weight.alias("_weight"),
    )
    preceding_weight = col("_before")
    threshold = col("_total") * q
    return (
        cumulative_df.filter(preceding_weight.isNull() | (preceding_weight < threshold))
        .filter(zeroifnull(preceding_weight) + col("_weight") >= threshold)
        .drop("_before", "_weight")
        .withColumnRenamed("_total", TOTAL_COLUMN)
    )


def _with_cumulative_weight(
    rows: DataFrame, keys: Sequence[str], value: str, weight: Column
) -> DataFrame:
    """Add each row's cumulative weight (``_through``) and its group's total weight (``_total``)."""
    window = _value_ordered_window(keys, value)
    return rows.withColumns(
        {
            "_through": F.sum(weight).over(_cumulative_frame(window)),
            "_total": F.sum(weight).over(_unbounded_frame(window)),
        }
    )


def _quantile_expr(value: str, q: float) -> Column:
    return F.min(when(col("_through") >= col("_total") * q, col(value)))


def _quantile_exprs(value: str, levels: QuantileLevels) -> list[Column]:
    return [_quantile_expr(value, q).alias(name) for name, q in levels.items()]


def _sum_exprs(columns: Sequence[str]) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]


def _weight(column: str | None) -> Column:
    return lit(1) if column is None else col(column)


def _value_ordered_window(keys: Sequence[str], value: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(value)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
