"""Resolve link chains by pointer jumping, in a number of passes logarithmic in chain length."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from arpent.storage.scratch import checkpoint_dataframe


def resolve_links(links: DataFrame) -> DataFrame:
    """Resolve ``(source, target)`` links, at most one per source, to ``(source, target, steps)``.

    In the result, ``target`` is the chain's terminal node: the first with no outgoing link.
    Sources whose chain leads into a cycle have no terminal node and are dropped.

    Each pass extends every unresolved (``open``) path by its target's path, doubling the distance
    covered. Any longer acyclic chain contains a node that is resolved in that pass, so once a
    pass resolves no paths, all remaining ones lead into cycles.
    """
    non_terminal_nodes = links.select(
        col("source").alias("target"), lit(True).alias("open")
    )
    paths = checkpoint_dataframe(
        links.join(non_terminal_nodes, "target", "left")
        .fillna({"open": False})
        .select("source", "target", lit(1).cast("bigint").alias("steps"), "open")
    )
    prev_open_count = None
    open_count = paths.filter("open").count()
    while open_count not in (0, prev_open_count):
        paths = checkpoint_dataframe(_extend_paths(paths))
        prev_open_count = open_count
        open_count = paths.filter("open").count()
    return paths.filter(~col("open")).drop("open")


def _extend_paths(paths: DataFrame) -> DataFrame:
    open_paths = paths.filter("open").select(
        "source", col("target").alias("via"), col("steps").alias("steps_so_far")
    )
    extended_paths = open_paths.join(
        paths.withColumnRenamed("source", "via"), "via"
    ).select(
        "source", "target", (col("steps_so_far") + col("steps")).alias("steps"), "open"
    )
    return paths.filter(~col("open")).unionByName(extended_paths)
