"""Connected areas equal a flood fill over the same cells."""

from __future__ import annotations

import random

import pytest

from transitreach.operators.areas import connected_areas

CELLS = "image_id string, px int, py int, level int, population int"


def flood_fill(cells) -> set[tuple]:
    """Areas by visiting each cell's neighbours one by one."""
    maps: dict[str, dict] = {}
    for image, px, py, level, population in cells:
        maps.setdefault(image, {})[py, px] = (level, population)
    areas = set()
    for image, grid in maps.items():
        for k in range(1, 11):
            left = {at for at, (level, _) in grid.items() if level >= k}
            while left:
                start = min(left)
                left.discard(start)
                area, todo = [start], [start]
                while todo:
                    y, x = todo.pop()
                    for at in ((y, x - 1), (y, x + 1), (y - 1, x), (y + 1, x)):
                        if at in left:
                            left.discard(at)
                            area.append(at)
                            todo.append(at)
                areas.add((image, k, start[1], start[0], len(area), sum(grid[at][1] for at in area)))
    return areas


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("tile_side", [4, 256])
def test_areas_equal_a_flood_fill(spark, tile_side):
    """Made-up maps: random cells, a snake through many tiles, and a single cell; some cells are repeated."""
    rng = random.Random(3)
    cells = [("noise", x, y, level, 5 * level) for x in range(23) for y in range(17) if (level := rng.randint(0, 10))]
    cells += [("snake", x, y, 4, 1) for y in range(0, 15, 2) for x in range(15)]
    cells += [("snake", 14 if y % 4 == 1 else 0, y, 3, 2) for y in range(1, 14, 2)]
    cells += [("one", 9, 8, 2, 7)]
    got = rows(connected_areas(spark.createDataFrame(cells + cells[:9], CELLS), tile_side))
    assert len(got) == len(set(got))
    assert set(got) == flood_fill(cells)


def test_without_cells_there_are_no_areas(spark):
    assert rows(connected_areas(spark.createDataFrame([("map", 0, 0, 0, 0)], CELLS))) == []
