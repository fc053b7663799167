"""Tests for key sets, joins, window operators, link resolution and connected grid zones."""

import random
from itertools import product

import pytest
from pyspark.sql.functions import col, desc, floor, struct, when

from arpent import settings
from arpent.operators.grid import find_connected_zones
from arpent.operators.joins import broadcast_if_small
from arpent.operators.keysets import KeySet
from arpent.operators.links import resolve_links
from arpent.operators.ordering import fill_gaps, top_n_per_group, with_previous
from arpent.operators.skew import split_hot_groups
from tests.support import (
    configured,
    get_executed_plan,
    frame,
    sort_rows,
    collect_sorted_rows,
)


def test_key_set_filters_without_duplicating_rows(spark, either_plan):
    schema = "dep string, annee int"
    keys = KeySet(frame(spark, schema, [("01", 2024), ("01", 2024), (None, 2023)]))
    df = frame(spark, schema, [("01", 2024), ("01", 2023), ("1", 2024), (None, 2023)])
    assert collect_sorted_rows(keys.frame) == [(None, 2023), ("01", 2024)]
    assert collect_sorted_rows(keys.keep(df)) == [(None, 2023), ("01", 2024)]
    assert collect_sorted_rows(keys.discard(df)) == [("01", 2023), ("1", 2024)]
    assert keys.keep(df, on=["dep"]).count() == 3
    joined_df = keys.attach(df.drop("annee"), on=["dep"])
    assert collect_sorted_rows(joined_df) == [(None, 2023), ("01", 2024), ("01", 2024)]


def test_empty_key_set_matches_no_rows(spark):
    keys, df = KeySet(spark.range(0)), spark.range(3)
    assert keys.is_empty() and keys.frame.dtypes == df.dtypes
    assert (keys.keep(df).count(), keys.discard(df).count()) == (0, 3)


def test_key_set_matches_high_cardinality_composite_keys(spark):
    name = when(col("id") % 3 > 0, col("id").cast("string"))
    keys_df = spark.range(4000).select(name.alias("name"), "id")
    df = keys_df.union(keys_df.withColumn("id", col("id") + 1))
    keys = KeySet(keys_df)
    assert collect_sorted_rows(keys.keep(df)) == collect_sorted_rows(keys_df)
    assert keys.discard(df).count() == 4000


@pytest.mark.parametrize("limit, is_broadcast", [("10", True), ("9", False)])
def test_lookup_is_broadcast_only_within_row_limit(
    spark, at_scale, limit, is_broadcast
):
    with configured(spark, {settings.BROADCAST_ROWS: limit}):
        joined_df = spark.range(100).join(broadcast_if_small(spark.range(10)), "id")
        assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == is_broadcast


def test_top_n_applies_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("large", col("id") > 1)
    top_df = top_n_per_group(df, ["large"], [desc("id")], 3, "rank")
    assert collect_sorted_rows(top_df, "id", "rank") == [
        (0, 2),
        (1, 1),
        (97, 3),
        (98, 2),
        (99, 1),
    ]
    assert get_executed_plan(top_df).count("WindowGroupLimit") == 2


def test_with_previous_crosses_bucket_boundaries(spark, either_plan):
    numbers = [1, 2, 11, 35, 36, 37, 90]
    df = frame(spark, "key string, n int", [("lone", 5), *((None, n) for n in numbers)])
    groups = split_hot_groups(df, ["key"])
    result = with_previous(groups, ["key"], struct("n"), floor(col("n") / 10))
    expected = [(5, None), *zip(numbers, [None, *numbers])]
    assert collect_sorted_rows(result, "n", "previous.n") == sort_rows(expected)


def test_fill_gaps_only_fills_within_each_series(spark):
    df = frame(
        spark, "key string, at int, n int", [("a", 1, 7), ("a", 3, 8), ("b", 5, 9)]
    )
    filled_df = fill_gaps(df, ["key"], "at", {"n": 0})
    assert collect_sorted_rows(filled_df) == [
        ("a", 1, 7),
        ("a", 2, 0),
        ("a", 3, 8),
        ("b", 5, 9),
    ]


def test_resolve_links_finds_terminal_nodes_and_drops_cycles(spark):
    chain_edges = [(node, node + 1) for node in range(70)]
    cyclic_edges = [(100, 100), (101, 102), (102, 103), (103, 101), (104, 101)]
    result = resolve_links(
        frame(spark, "source int, target int", chain_edges + cyclic_edges)
    )
    assert collect_sorted_rows(result) == [(node, 70, 70 - node) for node in range(70)]


def flood_fill(cells):
    unvisited, result = set(cells), []
    for start_cell in sorted(cells):
        zone = [start_cell] if start_cell in unvisited else []
        unvisited.discard(start_cell)
        for x, y in zone:
            neighbours = unvisited & set(
                product(range(x - 1, x + 2), range(y - 1, y + 2))
            )
            unvisited -= neighbours
            zone += neighbours
        result += [(*cell, *start_cell, len(zone), 2 * len(zone)) for cell in zone]
    return sort_rows(result)


def test_connected_zones_match_flood_fill_across_tile_boundaries(spark):
    rng = random.Random(2)
    cells = {(i, i) for i in range(-300, 4200)} | {(23040, 11520), (-23040, -11520)}
    for x, y in [(0, 0), (256, -256), (-4096, 4096)]:
        cells |= {
            (x + rng.randint(-15, 15), y + rng.randint(-15, 15)) for _ in range(450)
        }
    cells_df = frame(
        spark, "cell_x int, cell_y int, n bigint", [(*cell, 2) for cell in cells]
    )
    assert collect_sorted_rows(find_connected_zones(cells_df, "n")) == flood_fill(cells)
