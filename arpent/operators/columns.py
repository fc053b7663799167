"""Control where Spark evaluates expensive column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline_outer, struct


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns, evaluating each once per row regardless of downstream filters.

    After ``withColumns``, predicate pushdown inlines a column's expression into every filter on
    it. A few filters on parsed text can then push a stage's generated code past the JVM's
    compilation limit, making it several times slower. A generator prevents this, because Spark
    never pushes a filter below the generator that produces its column.
    """
    struct_col = struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, inline_outer(array(struct_col)))
