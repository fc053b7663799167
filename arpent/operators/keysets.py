"""Filter a large table by a typically small set of keys, such as scopes."""

from collections.abc import Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit

from arpent import settings
from arpent.functions.predicates import matches_any
from arpent.operators.joins import join_null_safe
from arpent.storage.scratch import checkpoint_dataframe


class KeySet:
    """A snapshot of a DataFrame's distinct rows, unaffected by later writes to its source.

    A small key set is applied as a literal filter, which prunes partitions and row groups and
    needs no shuffle, however skewed the keys are. A key set larger than
    ``spark.arpent.inlineKeys`` stays distributed and is joined. Key matching is null-safe.
    """

    def __init__(self, keys_df: DataFrame):
        self.columns = keys_df.columns
        limit = settings.get_inline_keys(keys_df.sparkSession)
        head = keys_df.take(limit + 1)
        self._is_short = len(head) <= limit
        self._inlined = list(dict.fromkeys(head)) if self._is_short else []
        self._keys = (
            keys_df if self._is_short else checkpoint_dataframe(keys_df.distinct())
        )

    @cached_property
    def frame(self) -> DataFrame:
        """The keys as a DataFrame."""
        if not self._is_short:
            return self._keys
        arrow_table = pa.table(
            {name: [key[name] for key in self._inlined] for name in self.columns}
        )
        return self._keys.sparkSession.createDataFrame(arrow_table, self._keys.schema)

    def is_empty(self) -> bool:
        """Return whether the set has no keys."""
        return self._is_short and not self._inlined

    def keep(self, df: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
        """Return the rows that match a key on the ``on`` columns (all key columns by default)."""
        on = on or self.columns
        if self._is_short:
            return df.filter(self._predicate(on))
        return join_null_safe(df, self.frame.select(*on), on, "left_semi")

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add the boolean column ``flag_col``, indicating whether each row matches a key."""
        if self._is_short:
            flagged_df = df.withColumn(flag_col, self._predicate(self.columns))
        else:
            flagged_keys = self.frame.withColumn(flag_col, lit(True))
            flagged_df = join_null_safe(df, flagged_keys, self.columns, "left")
        return flagged_df.fillna({flag_col: False})

    def discard(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not match any key."""
        return self.mark(df, "_listed").filter(~col("_listed")).drop("_listed")

    def attach(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Inner join ``df`` to the keys on the ``on`` columns, adding the remaining key columns."""
        if self._is_short:
            return join_null_safe(self.keep(df, on), broadcast(self.frame), on)
        return join_null_safe(df, self.frame, on)

    def _predicate(self, on: Sequence[str]) -> Column:
        keys = (tuple(key[name] for name in on) for key in self._inlined)
        return matches_any(on, dict.fromkeys(keys))
