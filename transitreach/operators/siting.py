"""Greedy choice of new stop sites on the cells of the city map."""

from __future__ import annotations

from math import ceil, cos, degrees, floor, radians, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitreach.config import CITY_EXTENT, EARTH_RADIUS_M, MAP_CELL_DEG, Extent
from transitreach.functions.geo import haversine_m
from transitreach.operators.coverage import people
from transitreach.operators.nearest import nearest_candidates
from transitreach.sources.workspace import write_and_read


#: Kept on both sides of the radius where whole cells are told apart.
MARGIN_M = 1.0


def _centre(extent: Extent, cell: float) -> tuple[Column, Column]:
    return F.lit(extent.left) + (F.col("x") + 0.5) * cell, F.lit(extent.top) - (F.col("y") + 0.5) * cell


def _offsets(radius_m: float, extent: Extent, cell: float) -> tuple[Column, Column]:
    """How many cells away sites lie that reach all of a cell, and those that may reach a part of it.

    Both are runs of columns ``first`` to ``last`` for each number of lines ``dy``. A way between two points is at most as
    long as if all of it lay at the widest latitude between them, and at least as long as at the narrowest.
    """
    reach = degrees(radius_m / EARTH_RADIUS_M)
    span = (extent.bottom - 2 * reach, extent.top + 2 * reach)
    wide = 1.0 if span[0] <= 0 <= span[1] else cos(radians(min(map(abs, span))))
    narrow = max(cos(radians(min(max(map(abs, span)), 90.0))), 1e-3)
    side = radians(cell) * EARTH_RADIUS_M

    def columns(lines: float, width: float, within: float) -> float:
        """How far to the side a point may lie that many lines away, in cells."""
        return sqrt((within / side) ** 2 - lines**2) / width if within / side >= lines else -1.0

    whole, part = [], []
    high = ceil(reach / cell) + 1
    for dy in range(-high, high + 1):
        inner = floor(columns(abs(dy) + 0.5, wide, radius_m - MARGIN_M) - 0.5)
        outer = floor(columns(max(abs(dy) - 0.5, 0), narrow, radius_m + MARGIN_M) + 0.5)
        if inner >= 0:
            whole.append((dy, -inner, inner))
            part += [(dy, -outer, -inner - 1), (dy, inner + 1, outer)] if outer > inner else []
        elif outer >= 0:
            part.append((dy, -outer, outer))

    def runs(found: list[tuple[int, int, int]]) -> Column:
        structs = [F.struct(*(F.lit(v).alias(name) for v, name in zip(run, ("dy", "first", "last"), strict=True))) for run in found]
        return F.array(*structs).cast("array<struct<dy:int,first:int,last:int>>")

    return runs(whole), runs(part)


def _gains(points: DataFrame, radius_m: float, columns: int, rows: int, extent: Extent, cell: float) -> DataFrame:
    """People less than ``radius_m`` from each site: ``x, y, gain``.

    Sites that reach a whole cell count its people at once. Distances are computed only for cells on the edge.
    """
    whole, part = _offsets(radius_m, extent, cell)
    x = F.floor((F.col("longitude") - extent.left) / cell).cast("int")
    y = F.floor((F.lit(extent.top) - F.col("latitude")) / cell).cast("int")
    placed = points.select("*", x.alias("cell_x"), y.alias("cell_y"))

    def spread(of: DataFrame, runs: Column) -> DataFrame:
        lines = of.select("*", F.inline(runs)).withColumn("y", F.col("cell_y") + F.col("dy"))
        lines = lines.withColumn("first", F.greatest(F.col("cell_x") + F.col("first"), F.lit(0)))
        lines = lines.withColumn("last", F.least(F.col("cell_x") + F.col("last"), F.lit(columns - 1)))
        lines = lines.where(F.col("y").between(0, rows - 1) & (F.col("first") <= F.col("last")))
        return lines.withColumn("x", F.explode(F.sequence("first", "last")))

    cells = placed.groupBy("cell_x", "cell_y").agg(F.sum("people").alias("people"))
    edge = spread(placed, part).where(haversine_m("longitude", "latitude", *_centre(extent, cell)) < radius_m)
    return spread(cells, whole).select("x", "y", "people").union(edge.select("x", "y", "people")).groupBy("x", "y").agg(F.sum("people").alias("gain"))


def choose_sites(
    points: DataFrame, stops: DataFrame, n_sites: int, radius_m: float, columns: int, rows: int, extent: Extent = CITY_EXTENT, cell: float = MAP_CELL_DEG
) -> DataFrame:
    """Sites one after another, each reaching the most people who still have no stop within ``radius_m``.

    Sites are the centres of the map cells ``x, y``. Every site's gain is summed once. After each choice only the people it has
    reached are paired with sites again, to take them off the gains nearby. Returns ``rank, x, y, longitude, latitude,
    gained, still_open``; ties go to the smaller y, then x. The choice ends early when no site reaches anybody.
    """
    spark = points.sparkSession
    inhabited = points.where("population > 0")
    served = nearest_candidates(inhabited, stops, k=1).where(F.col("distance") < radius_m).select("pk")
    located = inhabited.select("pk", "longitude", "latitude", people().alias("people")).join(served, "pk", "left_anti")
    still = write_and_read(located.groupBy("longitude", "latitude").agg(F.sum("people").alias("people")), "open-people")

    gain = write_and_read(_gains(still, radius_m, columns, rows, extent, cell), "site-gains")
    total = still.agg(F.coalesce(F.sum("people"), F.lit(0))).first()[0]
    chosen = []
    while len(chosen) < n_sites:
        best = gain.where("gain > 0").orderBy(F.desc("gain"), "y", "x").select("x", "y", *_centre(extent, cell), "gain").first()
        if best is None:
            break
        total -= best[4]
        chosen.append((len(chosen) + 1, *best, total))
        covered = haversine_m("longitude", "latitude", F.lit(best[2]), F.lit(best[3])) < radius_m
        taken = _gains(still.where(covered).withColumn("people", -F.col("people")), radius_m, columns, rows, extent, cell)
        still = write_and_read(still.where(~covered), "open-people")
        gain = write_and_read(gain.unionByName(taken).groupBy("x", "y").agg(F.sum("gain").alias("gain")), "site-gains")
    return spark.createDataFrame(chosen, "rank int, x int, y int, longitude double, latitude double, gained long, still_open long")
