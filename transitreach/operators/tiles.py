"""Count and find stops near many points, without comparing every point with every stop.

Spark deals the points of a grid cell to groups of bounded size and copies the cell's stops to each. Within a group the
points are halved again and again into small blocks. A stop that is surely inside or outside a radius for a whole
block is counted there at once. Only stops near the rim of the radius are passed on to the halves, and compared one by
one in the end, so the work for a point grows far slower than the stops around it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitreach.config import EARTH_RADIUS_M, JOIN_CELL_DEG
from transitreach.sources.workspace import write_and_read

# About as many points go to a group.
GROUP_POINTS = 100_000
# Side of the blocks that are counted to deal a cell's points to groups of neighbours.
BLOCK_DEG = JOIN_CELL_DEG / 64
# Blocks are halved down to this many points, or until so few distances are left to compute.
SMALLEST_BLOCK, FEW_DISTANCES = 32, 32_768
# Slack on straight distances over the earth's radius, above the rounding of positions.
_MARGIN = 1e-14


def in_groups(
    points: DataFrame, stops: DataFrame, compute: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
    group_points: int = GROUP_POINTS, alone: bool = False,
) -> DataFrame:
    """Apply ``compute`` to groups of merged points of one cell ``x, y``, each with all stops of equal ``x, y``.

    Neighbouring points go to the same group. Stops without points give nothing, nor do points without stops unless
    ``alone`` is set. ``points`` is read twice, so it should be a written table.
    """
    blocks = {"block_x": F.floor(F.col("longitude") / BLOCK_DEG), "block_y": F.floor(F.col("latitude") / BLOCK_DEG)}
    placed = points.withColumns(blocks)
    counts = write_and_read(placed.groupBy("x", "y", *blocks).agg(F.count(F.lit(1)).alias("n")), "point-blocks")
    near = Window.partitionBy("x", "y").orderBy(F.shiftright("block_x", 3), F.shiftright("block_y", 3), "block_x", "block_y")
    first = counts.withColumn("before", F.sum("n").over(near) - F.col("n"))
    group = F.floor((F.col("before") + F.pmod("ph", "n")) / group_points)
    dealt = placed.join(first, ["x", "y", *blocks]).withColumn("part", group).drop(*blocks, "n", "before")
    parts = counts.groupBy("x", "y").agg(F.floor((F.sum("n") - 1) / group_points).alias("last"))
    copies = stops.join(parts, ["x", "y"]).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), "last"))).drop("last")
    keys = ("x", "y", "part")

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if not right.num_rows and not alone:
            left = left.slice(0, 0)
        return compute(left, right)

    return dealt.groupBy(*keys).cogroup(copies.groupBy(*keys)).applyInArrow(run, schema)


def positions(table: pa.Table, lon: str, lat: str) -> np.ndarray:
    """Positions as points on a sphere of radius 1, one row each."""
    lam, phi = np.radians(table[lon].to_numpy()), np.radians(table[lat].to_numpy())
    return np.stack([np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)], axis=1)


class Blocks:
    """Points halved into blocks; ``order`` lists them so that each block is a slice."""

    def __init__(self, at: np.ndarray):
        self.order, self.circles = np.arange(len(at)), {}
        todo = [(0, len(at))] if len(at) else []
        while todo:
            start, end = todo.pop()
            members = at[self.order[start:end]]
            low, high = members.min(axis=0), members.max(axis=0)
            centre = (low + high) / 2
            self.circles[start, end] = centre, math.sqrt(((members - centre) ** 2).sum(axis=1).max()) + _MARGIN
            if end - start > SMALLEST_BLOCK:
                half = (end - start) // 2
                split = np.argpartition(members[:, np.argmax(high - low)], half)
                self.order[start:end] = self.order[start:end][split]
                todo += [(start, start + half), (start + half, end)]
        self.at = at[self.order]

    def _visit(self, stops: np.ndarray, sort_out: Callable, few: int) -> Iterator[tuple[slice, np.ndarray]]:
        """Blocks with the stops that ``sort_out`` leaves open for them, once few distances are left."""
        todo = [(0, len(self.at), np.arange(len(stops)))] if len(self.at) else []
        while todo:
            start, end, left = todo.pop()
            centre, radius = self.circles[start, end]
            left = sort_out(slice(start, end), left, np.sqrt(((stops[left] - centre) ** 2).sum(axis=1)), radius)
            if (end - start) * len(left) <= few or end - start <= SMALLEST_BLOCK:
                if len(left):
                    yield slice(start, end), left
            else:
                half = (end - start) // 2
                todo += [(start, start + half, left), (start + half, end, left)]

    def within(
        self, stops: np.ndarray, radius_m: float, whole: Callable, single: Callable, matter: Callable | None = None
    ) -> None:
        """Report every point and stop less than ``radius_m`` apart exactly once.

        ``whole(block, stops)`` gets stops near all points of a block, ``single(block, stops, near)`` a truth table.
        Of the stops on the rim, those are left out that ``matter(block, stops)`` finds to change nothing any more.
        """
        limit = 2 * math.sin(min(radius_m / EARTH_RADIUS_M, math.pi) / 2) if math.isfinite(radius_m) else math.inf

        def sort_out(block: slice, left: np.ndarray, away: np.ndarray, radius: float) -> np.ndarray:
            inside = away + radius < limit
            if inside.any():
                whole(block, left[inside])
            left = left[~inside & (away - radius < limit)]
            return left[matter(block, left)] if matter and len(left) else left

        for block, left in self._visit(stops, sort_out, FEW_DISTANCES):
            # Seen from the block's centre the numbers are small, so the short form of the square keeps its precision.
            centre = self.at[block][0]
            a, b = self.at[block] - centre, stops[left] - centre
            single(block, left, (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * (a @ b.T) < limit**2)

    def nearest(self, stops: np.ndarray, k: int, distance: Callable) -> tuple[np.ndarray, np.ndarray]:
        """Each point's ``k`` nearest stops and their distances, equal ones in the order of ``stops``."""
        k = min(k, len(stops))
        found, apart = np.empty((len(self.at), k), dtype=np.int64), np.empty((len(self.at), k))

        def sort_out(block: slice, left: np.ndarray, away: np.ndarray, radius: float) -> np.ndarray:
            return left[away <= np.partition(away, k - 1)[k - 1] + 2 * radius]

        for block, left in self._visit(stops, sort_out, FEW_DISTANCES // 16) if k else ():
            metres = distance(self.order[block], left)
            best = np.argsort(metres, axis=1, kind="stable")[:, :k]
            found[self.order[block]], apart[self.order[block]] = left[best], np.take_along_axis(metres, best, axis=1)
        return found, apart


def metres_between(points: pa.Table, stops: pa.Table) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """The great-circle distances between some points and some stops, by the formula of the distance column."""
    lon, lat = (points[c].to_numpy() for c in ("longitude", "latitude"))
    stop_lon, stop_lat = (stops[f"bus_stop_{c}"].to_numpy() for c in ("longitude", "latitude"))
    narrow, stop_narrow = np.cos(np.radians(lat)), np.cos(np.radians(stop_lat))

    def distance(some: np.ndarray, near: np.ndarray) -> np.ndarray:
        up = np.sin(np.radians(stop_lat[near] - lat[some, None]) / 2) ** 2
        across = np.sin(np.radians(stop_lon[near] - lon[some, None]) / 2) ** 2
        a = np.minimum(up + narrow[some, None] * stop_narrow[near] * across, 1.0)
        return 2 * EARTH_RADIUS_M * np.arctan2(np.sqrt(a), np.sqrt(1 - a))

    return distance


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())


def _fields(df: DataFrame, columns: Sequence[str]) -> str:
    return ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in columns)


def counted_stops(
    points: DataFrame, stops: DataFrame, edges: Sequence[float], k: int, weight: str | None = None,
    group_points: int = GROUP_POINTS, alone: int = 0,
) -> DataFrame:
    """Points that share a cell ``x, y`` with a stop, with their stops ``counted`` per band and ``nearest`` distances.

    With ``weight``, a column of ``stops``, a stop counts by that number. If it holds a list of numbers, ``counted``
    holds for each band as many sums. Points without a stop are kept if ``alone`` gives that length.
    """
    kept = [c for c in points.columns if c not in ("x", "y")]

    def count(left: pa.Table, right: pa.Table) -> pa.Table:
        blocks, stop_at = Blocks(positions(left, "longitude", "latitude")), positions(right, "bus_stop_longitude", "bus_stop_latitude")
        weights = np.ones((right.num_rows, alone or 1))
        if weight and right.num_rows:
            weights = np.array(right[weight].to_pylist(), dtype=float).reshape(right.num_rows, -1)
        sums = np.zeros((len(edges), left.num_rows, weights.shape[1]))

        for total, edge in zip(sums[1:], edges[1:]):
            def whole(block: slice, near: np.ndarray, total: np.ndarray = total) -> None:
                total[block] += weights[near].sum(axis=0)

            def single(block: slice, left: np.ndarray, near: np.ndarray, total: np.ndarray = total) -> None:
                total[block] += near.astype(float) @ weights[left]

            blocks.within(stop_at, edge, whole, single)
        counted = np.empty((left.num_rows, len(edges) - 1, weights.shape[1]), dtype=np.int64)
        counted[blocks.order] = np.diff(sums, axis=0).transpose(1, 0, 2)
        _, apart = blocks.nearest(stop_at, k, metres_between(left, right))
        columns = [left[c] for c in kept] + [_lists(counted.reshape(left.num_rows, (len(edges) - 1) * weights.shape[1])), _lists(apart)]
        return pa.table(columns, names=[*kept, "counted", "nearest"])

    schema = f"{_fields(points, kept)}, counted array<bigint>, nearest array<double>"
    narrow = stops.select("x", "y", "bus_stop_longitude", "bus_stop_latitude", *([weight] if weight else []))
    return in_groups(points, narrow, count, schema, group_points, alone > 0)


def nearest_stops(points: DataFrame, stops: DataFrame, k: int, group_points: int = GROUP_POINTS) -> DataFrame:
    """Each point with its ``k`` nearest stops of equal ``x, y``: the stop columns, ``distance`` and ``rank``.

    Equal distances rank by the stop's position, then by its other columns in their order.
    """
    kept, stop_cols = ([c for c in df.columns if c not in ("x", "y")] for df in (points, stops))
    ties = sorted(stop_cols, key=lambda c: (not c.startswith("bus_stop_lon"), not c.startswith("bus_stop_lat")))

    def find(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by([(c, "ascending") for c in ties])
        blocks = Blocks(positions(left, "longitude", "latitude"))
        found, apart = blocks.nearest(positions(right, "bus_stop_longitude", "bus_stop_latitude"), k, metres_between(left, right))
        n = found.shape[1]
        people, near = left.select(kept).take(np.repeat(np.arange(left.num_rows), n)), right.select(stop_cols).take(found.ravel())
        columns = [*people.columns, *near.columns, pa.array(apart.ravel()), pa.array(np.tile(np.arange(1, n + 1, dtype=np.int32), left.num_rows))]
        return pa.table(columns, names=[*kept, *stop_cols, "distance", "rank"])

    schema = f"{_fields(points, kept)}, {_fields(stops, stop_cols)}, distance double, rank int"
    return in_groups(points, stops, find, schema, group_points)


def people_around(points: DataFrame, stops: DataFrame, radii: Sequence[float], group_points: int = GROUP_POINTS) -> DataFrame:
    """Per stop with a point of equal ``x, y`` near it: the stop columns, and the ``people`` and ``points`` less than each radius away.

    Both are lists with one sum per radius. Repeated points count as often as they occur.
    """
    stop_cols = [c for c in stops.columns if c not in ("x", "y", "bus_stop_longitude", "bus_stop_latitude")]

    def add_up(left: pa.Table, right: pa.Table) -> pa.Table:
        blocks = Blocks(positions(left, "longitude", "latitude"))
        copies = left["m"].to_numpy().astype(float)
        values = np.stack([left["population"].to_numpy() * copies, copies], axis=1)[blocks.order]
        sums = np.zeros((len(radii), right.num_rows, 2))
        for total, radius_m in zip(sums, radii):
            def whole(block: slice, near: np.ndarray, total: np.ndarray = total) -> None:
                total[near] += values[block].sum(axis=0)

            def single(block: slice, left: np.ndarray, near: np.ndarray, total: np.ndarray = total) -> None:
                total[left] += near.T.astype(float) @ values[block]

            blocks.within(positions(right, "bus_stop_longitude", "bus_stop_latitude"), radius_m, whole, single)
        reached = np.flatnonzero(sums[:, :, 1].any(axis=0))
        people, spots = sums[:, reached].astype(np.int64).transpose(2, 1, 0)
        return pa.table([*right.select(stop_cols).take(reached).columns, _lists(people), _lists(spots)], names=[*stop_cols, "people", "points"])

    found = in_groups(points, stops, add_up, f"{_fields(stops, stop_cols)}, people array<bigint>, points array<bigint>", group_points)
    added = {of: [F.sum(F.get(of, F.lit(i))) for i in range(len(radii))] for of in ("people", "points")}
    return found.groupBy(*stop_cols).agg(*[F.array(*sums).alias(of) for of, sums in added.items()])


def people_by_label(points: DataFrame, stops: DataFrame, radius_m: float, group_points: int = GROUP_POINTS // 2) -> DataFrame:
    """People less than ``radius_m`` from a stop of each label: ``label, served, only_here``.

    ``stops`` carry a list of whole numbers, their ``labels``. ``only_here`` counts people near stops of no other label.
    """
    def add_up(left: pa.Table, right: pa.Table) -> pa.Table:
        blocks = Blocks(positions(left, "longitude", "latitude"))
        people = (left["population"].to_numpy() * left["m"].to_numpy().astype(float))[blocks.order]
        lists = right["labels"].to_pylist()
        labels, columns = np.unique(np.array([label for own in lists for label in own], dtype=np.int64), return_inverse=True)
        has = np.zeros((right.num_rows, len(labels)), dtype=np.float32)
        has[np.repeat(np.arange(right.num_rows), [len(own) for own in lists]), columns] = 1
        near_point = np.zeros((left.num_rows, len(labels)), dtype=bool)

        def whole(block: slice, near: np.ndarray) -> None:
            near_point[block] |= has[near].any(axis=0)

        def single(block: slice, left: np.ndarray, near: np.ndarray) -> None:
            near_point[block] |= near.astype(np.float32) @ has[left] > 0

        def matter(block: slice, left: np.ndarray) -> np.ndarray:
            # Until its halves are visited, all points of a block are known to be near the same labels.
            return has[left] @ ~near_point[block.start] > 0

        blocks.within(positions(right, "bus_stop_longitude", "bus_stop_latitude"), radius_m, whole, single, matter)
        single_label = near_point.sum(axis=1) == 1
        served, only_here = people @ near_point, (people * single_label) @ near_point
        return pa.table({"label": labels, "served": served.astype(np.int64), "only_here": only_here.astype(np.int64)})

    narrow = stops.select("x", "y", "bus_stop_longitude", "bus_stop_latitude", "labels")
    found = in_groups(points, narrow, add_up, "label bigint, served bigint, only_here bigint", group_points)
    return found.groupBy("label").agg(F.sum("served").alias("served"), F.sum("only_here").alias("only_here"))
