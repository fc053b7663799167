"""Tiled connected-component labelling of a grid, in three passes for any component shape or size.

Cells are first labelled within small tiles. Only border cells can be adjacent to another tile, so
only they are passed to the next, larger tiles, where they merge the components found so far. Task
size therefore depends on the tile sizes, never on the size of a component.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor

from arpent.operators.shipping import shipped
from arpent.storage.scratch import checkpoint_dataframe

# A cell ID is x * _GRID_SIZE + y, after offsetting both coordinates to be positive.
_GRID_SIZE = 65536
_COORDINATE_OFFSET = _GRID_SIZE // 2
_SMALL_TILE_SIZE = 256
_LARGE_TILE_SIZE = 4096
_FORWARD_NEIGHBOUR_OFFSETS = (1, _GRID_SIZE - 1, _GRID_SIZE, _GRID_SIZE + 1)


def find_connected_zones(cells: DataFrame, weight: str) -> DataFrame:
    """Group distinct ``(cell_x, cell_y)`` cells that share an edge or a corner into zones.

    Returns each cell with its zone's first cell (``zone_x``, ``zone_y``), cell count
    (``zone_cells``) and sum of the integer ``weight`` column (``zone_weight``). Coordinates must
    be between -32767 and 32767.
    """
    cell_id = (
        (col("cell_x").cast("bigint") + _COORDINATE_OFFSET) * _GRID_SIZE
        + col("cell_y")
        + _COORDINATE_OFFSET
    )
    encoded_cells = cells.select(cell_id.alias("cell"), cell_id.alias("area"), weight)
    labelled_cells = checkpoint_dataframe(
        _merge_in_tiles(encoded_cells, _SMALL_TILE_SIZE).select(
            "cell", col("merged").alias("area"), weight
        )
    )
    areas = (
        labelled_cells.groupBy("area")
        .agg(count("*").alias("cells"), F.sum(weight).alias("weight"))
        .join(_merge_zones_across_tiles(labelled_cells), "area", "left")
        .withColumn("zone", coalesce("zone", "area"))
    )
    zone_totals = areas.groupBy("zone").agg(
        F.sum("cells").alias("zone_cells"), F.sum("weight").alias("zone_weight")
    )
    return labelled_cells.join(areas.join(zone_totals, "zone"), "area").select(
        *_coordinate_columns("cell"),
        *_coordinate_columns("zone"),
        "zone_cells",
        "zone_weight",
    )


def _merge_zones_across_tiles(labelled_cells: DataFrame) -> DataFrame:
    """Map every ``area`` that touches the border of its small tile to its ``zone``."""
    regional_labels = _merge_in_tiles(
        labelled_cells.where(_is_on_tile_border(_SMALL_TILE_SIZE)).select(
            "cell", "area"
        ),
        _LARGE_TILE_SIZE,
    )
    global_labels = _merge_in_tiles(
        regional_labels.where(_is_on_tile_border(_LARGE_TILE_SIZE)).select(
            "cell", col("merged").alias("area")
        ),
        _GRID_SIZE,
    )
    zone_lookup = global_labels.select(
        col("area").alias("merged"), col("merged").alias("zone")
    )
    return (
        regional_labels.select("area", "merged")
        .distinct()
        .join(zone_lookup.distinct(), "merged", "left")
        .select("area", coalesce("zone", "merged").alias("zone"))
    )


def _merge_in_tiles(cells: DataFrame, tile_size: int) -> DataFrame:
    x, y = _decode_cell_id("cell")
    tiled_cells = cells.withColumn(
        "tile", floor(x / tile_size) * _GRID_SIZE + floor(y / tile_size)
    )
    schema = f"{tiled_cells.schema.toDDL()}, merged bigint"
    return tiled_cells.groupBy("tile").applyInPandas(_merge_adjacent_areas, schema)


@shipped
def _merge_adjacent_areas(tile: pd.DataFrame) -> pd.DataFrame:
    """Add ``merged``: the lowest area ID connected to each cell's area within this tile."""
    area_ids, area_idx = np.unique(tile["area"], return_inverse=True)
    cell_ids = pd.Index(tile["cell"])
    neighbour_idx = np.concatenate(
        [
            cell_ids.get_indexer(cell_ids + offset)
            for offset in _FORWARD_NEIGHBOUR_OFFSETS
        ]
    )
    edge_src = np.tile(area_idx, len(_FORWARD_NEIGHBOUR_OFFSETS))[neighbour_idx >= 0]
    edge_dst = area_idx[neighbour_idx[neighbour_idx >= 0]]

    root = np.arange(len(area_ids))
    while (root[edge_src] != root[edge_dst]).any():
        edge_roots = root[edge_src], root[edge_dst]
        np.minimum.at(root, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (root != root[root]).any():
            root = root[root]
    return tile.assign(merged=area_ids[root[area_idx]])


def _decode_cell_id(id_col: str) -> tuple[Column, Column]:
    return floor(col(id_col) / _GRID_SIZE), col(id_col) % _GRID_SIZE


def _is_on_tile_border(tile_size: int) -> Column:
    x, y = _decode_cell_id("cell")
    return (x % tile_size).isin(0, tile_size - 1) | (y % tile_size).isin(
        0, tile_size - 1
    )


def _coordinate_columns(id_col: str) -> list[Column]:
    return [
        (coordinate - _COORDINATE_OFFSET).cast("int").alias(f"{id_col}_{axis}")
        for axis, coordinate in zip("xy", _decode_cell_id(id_col))
    ]
