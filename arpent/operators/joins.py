"""Join helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_list, explode

from arpent import settings
from arpent.storage.scratch import checkpoint_dataframe


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Checkpoint a lookup table and add a broadcast hint if its row count is within the limit.

    Spark cannot estimate the size of an aggregate, and would shuffle the large side before the
    size is known. A lookup above the limit uses a shuffle join, where adaptive query execution
    handles skewed keys.
    """
    checkpointed_df = checkpoint_dataframe(lookup_df)
    is_small = checkpointed_df.count() <= settings.get_broadcast_rows(
        lookup_df.sparkSession
    )
    return broadcast(checkpointed_df) if is_small else checkpointed_df


def cross_join_distinct(df: DataFrame, source_df: DataFrame, column: str) -> DataFrame:
    """Cross join with the distinct values of ``source_df[column]`` to include empty combinations.

    Use only for low-cardinality report dimensions, such as departments or years, which do not
    grow with the data.
    """
    distinct_values = (
        source_df.select(column).distinct().agg(collect_list(column)).scalar()
    )
    return df.withColumn(column, explode(distinct_values))
