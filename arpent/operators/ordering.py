"""Operators that depend on the order of rows within a group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lag, lead, sequence, when

from arpent.operators.joins import join_null_safe
from arpent.operators.skew import Groups


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    For ``n`` up to 1000, Spark applies the limit in each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def with_previous(
    groups: Groups, keys: Sequence[str], entry: Column, chunk: Column
) -> DataFrame:
    """Add ``previous``: the lag of ``entry``, a struct that is unique within its group.

    Hot groups are sorted in chunks. ``chunk`` identifies a row's chunk and must be non-decreasing
    in ``entry``. The first row of each chunk gets the last entry of the previous chunk.
    """
    ordinary_df = groups.ordinary.withColumn(
        "previous", lag(entry).over(Window.partitionBy(*keys).orderBy(entry))
    )
    if groups.hot is None:
        return ordinary_df
    chunk_keys = [*keys, "_chunk"]
    chunked_df = groups.hot.withColumn("_chunk", chunk)
    chunk_window = Window.partitionBy(*keys).orderBy("_chunk")
    chunk_boundaries = (
        chunked_df.groupBy(*chunk_keys)
        .agg(F.max(entry).alias("_last"))
        .select(*chunk_keys, lag("_last").over(chunk_window).alias("_handover"))
    )
    previous_in_chunk = lag(entry).over(Window.partitionBy(*chunk_keys).orderBy(entry))
    hot_df = join_null_safe(chunked_df, chunk_boundaries, chunk_keys).withColumn(
        "previous", coalesce(previous_in_chunk, "_handover")
    )
    return ordinary_df.unionByName(hot_df.drop("_chunk", "_handover"))


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    index_col: str,
    fill_values: Mapping[str, int | None],
) -> DataFrame:
    """Add a row for each integer ``index_col`` value missing between a series' first and last row.

    ``fill_values`` maps each value column to return to its value in the added rows.
    """
    next_index = lead(index_col).over(Window.partitionBy(*keys).orderBy(index_col))
    exploded_df = df.withColumn(
        "_until", coalesce(next_index - 1, index_col)
    ).withColumn("_at", explode(sequence(index_col, "_until")))
    is_original = col("_at") == col(index_col)
    return exploded_df.select(
        *keys,
        col("_at").alias(index_col),
        *(
            when(is_original, col(name)).otherwise(default).alias(name)
            for name, default in fill_values.items()
        ),
    )
