"""Detect key skew before shuffling, so that hot and ordinary groups can use different plans."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from arpent import settings

# (hash slot, row count) pairs.
SlotCounts = Sequence[tuple[int, int]]

NUM_SLOTS = 65536
HOT_SLOT_FACTOR = 4


@dataclass(frozen=True)
class Groups:
    """A table's rows, split into ordinary and hot groups by group size.

    ``ordinary`` is partitioned by the group key. Downstream aggregations and windows whose keys
    include that key reuse the partitioning, so a chain of them costs a single shuffle. ``hot``
    holds the groups too large for one task, not repartitioned, or is ``None`` if there are none.
    """

    ordinary: DataFrame
    hot: DataFrame | None = None

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Groups":
        """Apply ``func`` to both DataFrames. It must process each group independently."""
        return Groups(func(self.ordinary), None if self.hot is None else func(self.hot))


def split_hot_groups(
    df: DataFrame, keys: Sequence[str], task_rows: int | None = None
) -> Groups:
    """Split ``df`` into ordinary and hot groups by ``keys``. Costs one scan of the key columns.

    Spark sizes tasks by shuffle bytes, which underestimates the work when rows expand after the
    shuffle. If ``task_rows`` is set, the same scan also counts the rows, and the partition count
    is chosen so that each task gets roughly that many at most.
    """
    large_slots, partition_args = None, keys
    if task_rows is not None:
        total_rows, large_slots = _collect_slot_stats(df, keys)
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        partition_args = [max(parallelism, math.ceil(total_rows / task_rows)), *keys]
    is_hot = build_hot_group_filter(df, keys, large_slots)
    if is_hot is None:
        return Groups(df.repartition(*partition_args))
    return Groups(df.filter(~is_hot).repartition(*partition_args), df.filter(is_hot))


def build_hot_group_filter(
    df: DataFrame, keys: Sequence[str], large_slots: SlotCounts | None = None
) -> Column | None:
    """Return a predicate matching all rows of hot groups, or ``None`` if there are no hot groups.

    Rows are counted per hash slot rather than per group, so each task emits and the driver
    collects at most ``NUM_SLOTS`` counts, regardless of key cardinality. A slot is hot when it
    exceeds both ``spark.arpent.hotGroupRows`` and ``HOT_SLOT_FACTOR`` times its share under a
    uniform distribution. Small groups that hash to a hot slot are treated as hot, which affects
    only their plan. Pass ``large_slots`` if the slots above that setting are already counted.
    """
    if large_slots is None:
        large_slots = (
            _count_rows_per_slot(df, keys)
            .filter("is_large")
            .select("slot", "count")
            .collect()
        )
    uniform_count = sum(count for _, count in large_slots) / NUM_SLOTS
    hot_slots = [
        slot for slot, count in large_slots if count > HOT_SLOT_FACTOR * uniform_count
    ]
    return _hash_slot(keys).isin(hot_slots) if hot_slots else None


def _collect_slot_stats(df: DataFrame, keys: Sequence[str]) -> tuple[int, SlotCounts]:
    large_slots = collect_list(when(col("is_large"), struct("slot", "count")))
    return (
        _count_rows_per_slot(df, keys)
        .agg(zeroifnull(F.sum("count")), large_slots)
        .first()
    )


def _count_rows_per_slot(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    is_large = col("count") > settings.get_hot_group_rows(df.sparkSession)
    return (
        df.groupBy(_hash_slot(keys).alias("slot"))
        .count()
        .withColumn("is_large", is_large)
    )


def _hash_slot(keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*keys), lit(NUM_SLOTS))
