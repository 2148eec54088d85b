"""Planning operators on small cities made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from transitreach.config import Extent
from transitreach.operators.nearest import nearest_candidates
from transitreach.operators.siting import choose_sites
from transitreach.operators.spatial import distinct_points


def metres(lon1, lat1, lon2, lat2):
    one, two = np.radians(lat1), np.radians(lat2)
    a = np.sin((two - one) / 2) ** 2 + np.cos(one) * np.cos(two) * np.sin(np.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6_371_000 * np.arctan2(np.sqrt(a), np.sqrt(1 - a))


def people_at(spark, rows):
    return distinct_points(spark.createDataFrame(rows, "population int, longitude double, latitude double"))


def stops_at(spark, rows):
    return spark.createDataFrame(rows, "stop_group string, post string, longitude double, latitude double")


def test_new_sites_equal_a_search_over_all_pairs(spark):
    rng = np.random.default_rng(3)
    extent, columns, rows = Extent(left=21.0, right=21.06, top=52.24, bottom=52.2), 60, 40
    lon, lat = rng.uniform(20.99, 21.07, 300).round(4), rng.uniform(52.19, 52.25, 300).round(4)
    number = rng.integers(0, 9, 300)
    people = [(int(n), float(x), float(y)) for n, x, y in zip(number, lon, lat, strict=True)]
    people += people[:20] + [(None, 21.0, 52.2), (5, None, 52.2), (5, float("nan"), 52.2), (900, 0.0, 0.0)]
    stops = [("a", "1", 21.02, 52.21)]
    got = [tuple(r) for r in choose_sites(people_at(spark, people), stops_at(spark, stops), 10, 1000.0, columns, rows, extent).orderBy("rank").collect()]

    left = [p for p in people if p[0] and p[1] is not None and p[1] == p[1] and metres(p[1], p[2], 21.02, 52.21) >= 1000]
    y, x = (part.ravel() for part in np.mgrid[0:rows, 0:columns])
    site_lon, site_lat = extent.left + (x + 0.5) * 0.001, extent.top - (y + 0.5) * 0.001
    want = []
    for rank in range(1, 11):
        gain = sum((n * (metres(a, b, site_lon, site_lat) < 1000) for n, a, b in left), np.zeros(len(x), dtype=int))
        k = int(np.argmax(gain))
        if not gain[k]:
            break
        left = [p for p in left if metres(p[1], p[2], site_lon[k], site_lat[k]) >= 1000]
        want.append((rank, x[k], y[k], gain[k], sum(p[0] for p in left)))
    assert [(r[0], r[1], r[2], r[5], r[6]) for r in got] == want
    assert np.allclose([r[3] for r in got], [site_lon[r[2] * columns + r[1]] for r in got])


def test_no_sites_without_people(spark):
    assert choose_sites(people_at(spark, []), stops_at(spark, []), 10, 1000.0, 404, 265).count() == 0


@pytest.mark.parametrize("far_pairs", [1_000_000, 0])
def test_nearest_stops_are_the_same_when_both_sides_shuffle(spark, far_pairs):
    rng = np.random.default_rng(9)
    points = [(n + 1, *spot) for n, spot in enumerate(rng.normal((21.0, 52.2), 0.05, (80, 2)).tolist())] + [(500, 0.0, 0.0)]
    stops = [(str(n), "1", *spot) for n, spot in enumerate(rng.normal((21.0, 52.2), 0.03, (30, 2)).tolist())]
    found = nearest_candidates(people_at(spark, points), stops_at(spark, stops), k=1, broadcast_max_rows=0, most_far_pairs=far_pairs)
    nearest = {(p, min(stops, key=lambda s: metres(lon, lat, s[2], s[3]))[0]) for p, lon, lat in points}
    assert {(r["population"], r["stop_group"]) for r in found.select("population", "stop_group").collect()} == nearest


@pytest.mark.parametrize("k,radius", [(3, 0.0), (2, 900_000.0), (0, 900_000.0)])
def test_far_points_find_their_stops_by_blocks(spark, k, radius):
    """Made-up stops all over the earth, the antimeridian and a pole included, with points far from most of them."""
    rng = np.random.default_rng(4)
    stops = [(str(n), "1", *spot) for n, spot in enumerate(rng.uniform((-180, -90), (180, 90), (150, 2)).tolist())]
    stops += [("edge", "1", 179.99, 10.0), ("edge", "2", -179.99, 10.1), ("pole", "1", 12.0, 90.0)]
    points = [(n + 1, *spot) for n, spot in enumerate(rng.uniform((-180, -90), (180, 90), (40, 2)).tolist())]
    points += [(600, 180.0, 10.0), (601, -100.0, 89.9)]
    found = nearest_candidates(people_at(spark, points), stops_at(spark, stops), k, radius, most_far_pairs=0)
    got = {(r["population"], r["stop_group"], r["post"]) for r in found.collect()}
    for number, lon, lat in points:
        ordered = sorted((metres(lon, lat, s[2], s[3]), s[0], s[1]) for s in stops)
        want = {(number, *s[1:]) for rank, s in enumerate(ordered) if rank < k or s[0] < radius}
        assert {row for row in got if row[0] == number} == want
