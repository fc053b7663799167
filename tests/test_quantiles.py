"""Tests for the quantile operators, checked against a sort-based Python reference."""

import math
import random
from collections import defaultdict

import pytest

from arpent.functions.prices import QUARTILES
from arpent.operators.quantiles import (
    exact_quantiles,
    narrowed_quantiles,
    approx_quantiles,
    sorted_quantiles,
    with_quantiles,
)
from arpent.operators.skew import split_hot_groups
from tests.support import (
    assert_quartiles_within_rank_error,
    frame,
    sort_rows,
    collect_sorted_rows,
)

SCHEMA = "key string, value double, weight bigint"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    values_by_key = {
        "spread": [rng.uniform(200, 20000) for _ in range(500)],
        "tied": [rng.choice([1000.0, 2000.0]) for _ in range(200)],
        "crowded": [1000 + i * 1e-9 for i in range(300)],
        "signed": [float(i) for i in range(-20, 21)],
        "single": [5.0],
        None: [1.0, 2.0, 3.0, 4.0],
    }
    return [
        (key, value, rng.randint(1, 5))
        for key in values_by_key
        for value in values_by_key[key]
    ]


def reference_quartiles(rows, weighted):
    groups = defaultdict(list)
    for key, value, weight in rows:
        groups[key] += [value] * (weight if weighted else 1)

    def compute_quartiles(values):
        return (
            sorted(values)[math.ceil(q * len(values)) - 1] for q in QUARTILES.values()
        )

    return sort_rows(
        (key, len(values), *compute_quartiles(values)) for key, values in groups.items()
    )


@pytest.mark.parametrize("weight", [None, "weight"])
def test_exact_quantiles_match_reference(spark, rows, either_plan, weight):
    groups = split_hot_groups(frame(spark, SCHEMA, rows), ["key"])
    result = exact_quantiles(groups, ["key"], "value", QUARTILES, weight)
    assert collect_sorted_rows(result) == reference_quartiles(rows, weight)


@pytest.mark.parametrize("weight", [None, "weight"])
def test_single_quantile_matches_reference_and_includes_sums(
    spark, rows, either_plan, weight
):
    groups = split_hot_groups(frame(spark, SCHEMA, rows), ["key"])
    result = exact_quantiles(
        groups, ["key"], "value", {"median": 0.5}, weight, sums=["weight"]
    )
    total_weights = {
        key: total for key, total, *_ in reference_quartiles(rows, weighted=True)
    }
    assert collect_sorted_rows(result) == [
        (*row[:3], total_weights[row[0]]) for row in reference_quartiles(rows, weight)
    ]


@pytest.mark.parametrize("quantiles", [sorted_quantiles, narrowed_quantiles])
def test_zero_weight_rows_are_not_counted_but_their_group_is_kept(spark, quantiles):
    weights = {"none": [0, 0], "some": [0, 1, 0, 1]}
    rows = [
        (key, float(value), weight)
        for key in weights
        for value, weight in enumerate(weights[key], start=1)
    ]
    result = quantiles(
        frame(spark, SCHEMA, rows), ["key"], "value", {"median": 0.5}, "weight"
    )
    assert collect_sorted_rows(result) == [("none", 0, 1.0), ("some", 2, 2.0)]


@pytest.mark.parametrize("quantiles", [sorted_quantiles, narrowed_quantiles])
def test_quantile_on_exact_rank_boundary_returns_lower_value(spark, quantiles):
    df = frame(spark, SCHEMA, [("a", 1000.0, 1), ("a", 2000.0, 1), ("a", 3000.0, 2)])
    result = quantiles(df, ["key"], "value", QUARTILES, "weight")
    assert collect_sorted_rows(result) == [("a", 4, 2000.0, 1000.0, 3000.0)]


def test_with_quantiles_adds_group_quantiles_to_every_row(spark, rows, either_plan):
    groups = split_hot_groups(frame(spark, SCHEMA, rows), ["key"])
    result = with_quantiles(groups, ["key"], "value", QUARTILES)
    stats_by_key = {
        key: stats for key, *stats in reference_quartiles(rows, weighted=False)
    }
    assert collect_sorted_rows(result) == sort_rows(
        (*row, *stats_by_key[row[0]]) for row in rows
    )


def test_approx_quantiles_stay_within_rank_error(spark, rows):
    result = approx_quantiles(frame(spark, SCHEMA, rows), ["key"], "value", QUARTILES)
    for row in result.collect():
        assert_quartiles_within_rank_error(
            row, [v for key, v, _ in rows if key == row.key]
        )


def test_only_large_groups_are_hot(spark, rows, at_scale):
    groups = split_hot_groups(frame(spark, SCHEMA, rows), ["key"])
    assert collect_sorted_rows(groups.ordinary, "key") == [("single",)]
    assert groups.hot.count() == len(rows) - 1


def test_task_rows_does_not_change_hot_groups(spark, rows, at_scale):
    groups = split_hot_groups(frame(spark, SCHEMA, rows), ["key"], task_rows=100)
    assert collect_sorted_rows(groups.ordinary, "key") == [("single",)]
    assert groups.hot.count() == len(rows) - 1
