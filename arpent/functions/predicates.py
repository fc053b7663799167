"""Build SQL predicates from short lists of key values, in a form that Spark can push down."""

import re
from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

Value = str | int | None

# Maximum number of OR terms. Above this, the predicate uses a set lookup instead.
_MAX_TERMS = 16


def sql_literal(value: Value) -> str:
    """Format a value as a Spark SQL literal, also escaping ``$`` to avoid variable substitution."""
    if value is None:
        return "NULL"
    if isinstance(value, int):
        return str(value)
    return "'" + re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", value) + "'"


def matches_any(columns: Sequence[str], keys: Collection[Sequence[Value]]) -> Column:
    """Build a null-safe predicate that is true where ``columns`` equal any of ``keys``.

    Keys that differ only in the first column share one ``IN`` list, so all departments of a year
    and ingest need only one term.
    """
    first_col, *other_cols = quoted_cols = [f"`{name}`" for name in columns]
    in_lists = defaultdict(list)
    for first_value, *other_values in keys:
        in_lists[tuple(other_values)].append(first_value)
    if len(in_lists) > _MAX_TERMS:
        return expr(_build_tuple_in_predicate(quoted_cols, keys))
    terms = []
    for other_values, first_values in in_lists.items():
        conditions = [
            f"{name} <=> {sql_literal(value)}"
            for name, value in zip(other_cols, other_values)
        ]
        terms.append(
            " AND ".join(
                [*conditions, _build_null_safe_in_predicate(first_col, first_values)]
            )
        )
    return expr(" OR ".join(terms) or "false")


def _build_tuple_in_predicate(
    columns: Sequence[str], keys: Collection[Sequence[Value]]
) -> str:
    """Build an ``IN`` predicate on the composite key, after per-column lists that allow pushdown."""

    def to_struct_sql(key: Sequence[Value]) -> str:
        return f"struct({', '.join(f'{sql_literal(v)} AS {name}' for name, v in zip(columns, key))})"

    key_predicate = (
        f"struct({', '.join(columns)}) IN ({', '.join(map(to_struct_sql, keys))})"
    )
    return " AND ".join(
        [*map(_build_null_safe_in_predicate, columns, zip(*keys)), key_predicate]
    )


def _build_null_safe_in_predicate(name: str, values: Collection[Value]) -> str:
    literals = [
        sql_literal(value) for value in dict.fromkeys(values) if value is not None
    ]
    in_predicate = f"{name} IN ({', '.join(literals)})" if literals else "false"
    return f"({in_predicate} OR {name} IS NULL)" if None in values else in_predicate
