"""Connected areas of raster maps at every density level.

Maps are cut into square tiles, so that a task holds one tile at a time
whatever the size of the map. Each tile joins its own cells; the areas of
neighbouring tiles that touch are then linked and merged as a graph, which
holds areas and no cells.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitreach.sources.workspace import checkpoint, write_and_read

# Cells along the side of a tile.
TILE_SIDE = 256
# A cell's number orders cells by scan line, then column.
_LINE_BITS = 31

_PART_SCHEMA = "image_id string, level int, part bigint, cells bigint, population bigint, border bigint"


def connected_areas(cells: DataFrame, tile_side: int = TILE_SIDE) -> DataFrame:
    """The areas of cells of at least each level: ``image_id, level, px, py, cells, population``.

    ``cells`` has ``image_id, px, py, level, population``, positions from 0.
    Cells are neighbours if they share a side. For every level from 1 to a
    cell's own, the cell belongs to one area. ``px, py`` is the area's first
    cell by scan line, then column. Repeated cells count once; cells below
    level 1 belong to no area.
    """
    tile = [F.floor(F.col(c) / tile_side).alias(f"tile_{c}") for c in ("px", "py")]
    parts = write_and_read(
        cells.select("image_id", "px", "py", "level", F.col("population").cast("bigint").alias("population"), *tile)
        .groupBy("image_id", "tile_px", "tile_py")
        .applyInPandas(lambda rows: _parts_of_tile(rows, tile_side), _PART_SCHEMA),
        "area-parts",
    )
    # Two parts at most touch a border between two cells.
    touching = (
        parts.where("border IS NOT NULL")
        .groupBy("image_id", "level", "border")
        .agg(F.max("part").alias("node"), F.min("part").alias("lower"))
        .where("node > lower")
        .select("image_id", "level", "node", "lower")
        .distinct()
    )
    firsts = _lowest_connected(touching).withColumnsRenamed({"node": "part", "lower": "first"})
    first = F.coalesce("first", "part")
    return (
        parts.where("border IS NULL")
        .join(firsts, on=["image_id", "level", "part"], how="left")
        .groupBy("image_id", "level", first.alias("first"))
        .agg(F.sum("cells").alias("cells"), F.sum("population").alias("population"))
        .select(
            "image_id", "level",
            F.col("first").bitwiseAND((1 << _LINE_BITS) - 1).cast("int").alias("px"),
            F.shiftright("first", _LINE_BITS).cast("int").alias("py"),
            "cells", "population",
        )
    )


def _parts_of_tile(rows: pd.DataFrame, side: int) -> pd.DataFrame:
    """The areas within one tile, then one row for each border of the tile that a cell of an area touches."""
    # Filtered here: a filter in the plan would repeat the palette expression that levels come from.
    rows = rows[rows["level"] >= 1].drop_duplicates(["px", "py"]).sort_values(["py", "px"])
    if rows.empty:
        return pd.DataFrame(columns=["image_id", "level", "part", "cells", "population", "border"])
    px, py = rows["px"].to_numpy(np.int64), rows["py"].to_numpy(np.int64)
    level, population = rows["level"].to_numpy(), rows["population"].to_numpy(np.int64)
    number = (py << _LINE_BITS) | px
    place = np.full((side, side), -1)
    place[py % side, px % side] = np.arange(len(rows))
    pairs = np.concatenate([
        np.stack([place[:, :-1].ravel(), place[:, 1:].ravel()]),
        np.stack([place[:-1].ravel(), place[1:].ravel()]),
    ], axis=1)
    pairs = pairs[:, (pairs >= 0).all(axis=0)]
    # Two neighbours are joined from the lower of their levels downwards.
    joined_at = level[pairs].min(axis=0)
    cell, border = _tile_borders(px, py, side)

    found = []
    first = np.arange(len(rows))
    for k in range(int(level.max()), 0, -1):
        first = _join(first, pairs[:, joined_at == k])
        inside = np.flatnonzero(level >= k)
        starts, part = np.unique(first[inside], return_inverse=True)
        people = np.zeros(len(starts), np.int64)
        np.add.at(people, part, population[inside])
        found.append(pd.DataFrame({
            "level": k, "part": number[starts], "cells": np.bincount(part), "population": people, "border": None,
        }))
        on_edge = level[cell] >= k
        found.append(pd.DataFrame({
            "level": k, "part": number[first[cell[on_edge]]], "cells": None, "population": None,
            "border": border[on_edge],
        }))
    out = pd.concat([f.astype({c: "Int64" for c in ("cells", "population", "border")}) for f in found])
    out.insert(0, "image_id", rows["image_id"].iloc[0])
    return out


def _tile_borders(px: np.ndarray, py: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray]:
    """Cells at the tile's edge with the number of the border they touch, the same as seen from both sides."""
    def borders() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for along, across_x, across_y in ((px, 1, 0), (py, 0, 1)):
            for at, step in ((0, 0), (side - 1, 1)):
                cell = np.flatnonzero(along % side == at)
                beyond = ((py[cell] + step * across_y) << _LINE_BITS) | (px[cell] + step * across_x)
                yield cell, beyond * 2 + across_y

    cells, numbers = zip(*borders())
    return np.concatenate(cells), np.concatenate(numbers)


def _join(first: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Merge the areas of paired cells; ``first`` gives each cell the first cell of its area."""
    while True:
        ends = first[pairs]
        ends = ends[:, ends[0] != ends[1]]
        if not ends.size:
            return first
        first = first.copy()
        np.minimum.at(first, ends.max(axis=0), ends.min(axis=0))
        while not np.array_equal(first, first[first]):
            first = first[first]


def _lowest_connected(links: DataFrame) -> DataFrame:
    """For every linked node the lowest node that links lead to: ``image_id, level, node, lower``.

    Each round moves the links of a node to its lowest neighbour, first those
    of higher nodes, then those of lower ones. The number of rounds grows with the logarithm
    of the number of nodes, however long the chains. The lowest nodes have no row.
    """
    graph = ["image_id", "level"]
    links = checkpoint(links)
    state = None
    while True:
        both = links.unionByName(links.select(*graph, F.col("lower").alias("node"), F.col("node").alias("lower")))
        lowest = both.groupBy(*graph, "node").agg(F.least(F.min("lower"), F.col("node")).alias("lowest"))
        links = (
            both.where("lower > node")
            .join(lowest, on=[*graph, "node"])
            .select(*graph, F.col("lower").alias("node"), F.col("lowest").alias("lower"))
            .distinct()
        )
        lowest = links.groupBy(*graph, "node").agg(F.min("lower").alias("lowest"))
        moved = F.array(F.struct("node", "lowest"), F.struct(F.col("lower").alias("node"), "lowest"))
        links = checkpoint(
            links.join(lowest, on=[*graph, "node"])
            .select(*graph, F.inline(moved))
            .withColumnRenamed("lowest", "lower")
            .where("node > lower")
            .distinct()
        )
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*links.columns))).first()
        if now == state:
            return links
        state = now
