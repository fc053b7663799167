"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from arpent.llm.frames import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node. ``root`` is its component's smallest node.

    ``pairs_df`` is an edge list with two node columns. The number of iterations is logarithmic in
    the component size. No step collects an adjacency list, so high-degree nodes are safe.
    """
    edges_df = materialize(
        pairs_df.select(
            greatest(*pairs_df.columns).alias("node"),
            least(*pairs_df.columns).alias("root"),
        )
        .filter(col("node") != col("root"))
        .distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(materialize(_large_star(edges_df))))
    return edges_df


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node that points to a root appears in exactly one edge."""
    endpoints_df = edges_df.select(
        posexplode(array("root", "node")).alias("points", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees_df.filter("points = 1 AND edges > 1").isEmpty()


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return materialize(edges_df.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _find_min_neighbours(edges_df).withColumnRenamed("node", "root")
    joined_df = edges_df.join(min_neighbours_df, "root", "left")
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined_df = edges_df.join(_find_min_neighbours(edges_df), "node")
    return joined_df.select(
        source_node.alias("node"), col("lowest").alias("root")
    ).distinct()
