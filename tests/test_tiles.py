"""Counting stops by groups of points equals comparing every pair, with one row per point instead of one per pair."""

from __future__ import annotations

import numpy as np
import pytest

from tests.test_network_small import metres, people_at, stops_at
from transitreach.operators.blocks import stops_in_reach
from transitreach.operators.nearest import nearest_candidates
from transitreach.operators.spatial import stop_side
from transitreach.operators.tiles import people_around, people_by_label

EDGES = (0.0, 100.0, 1000.0, 2000.0)


@pytest.fixture(scope="module")
def city():
    """Made-up points and stops of a dense centre, with shared positions, and one point far away."""
    rng = np.random.default_rng(3)
    stops = [(str(n), "1", *spot) for n, spot in enumerate(rng.normal((21.0, 52.2), 0.015, (300, 2)).tolist())]
    stops += [("twin", "1", *stops[0][2:])]
    points = [(n + 1, *spot) for n, spot in enumerate(rng.normal((21.0, 52.2), 0.015, (400, 2)).tolist())]
    points += [(1000, *stops[0][2:]), (2000, 0.0, 0.0)]
    apart = np.array([[metres(lon, lat, s[2], s[3]) for s in stops] for _, lon, lat in points])
    return points, stops, apart


def test_exact_score_needs_one_row_per_point(spark, city):
    points, stops, apart = city
    found = nearest_candidates(people_at(spark, points), stops_at(spark, stops), 3, EDGES[-1], edges=EDGES).collect()
    assert len(found) == len(points)
    for row in found:
        away = apart[row["population"] - 1 if row["population"] < 1000 else 399 + row["population"] // 1000]
        assert row["counted"] == np.histogram(away[away < EDGES[-1]], EDGES)[0].tolist()
        assert row["nearest"] == pytest.approx(np.sort(away)[:3].tolist())


def test_nearest_search_returns_the_nearest_only(spark, city):
    points, stops, _ = city
    found = nearest_candidates(people_at(spark, points), stops_at(spark, stops), 2)
    assert found.count() == 2 * len(points)
    twins = found.where("population = 1000").orderBy("rank").select("stop_group").collect()
    assert [row[0] for row in twins] == ["0", "twin"]


def test_people_per_stop_and_label_do_not_depend_on_groups(spark, city):
    points, stops, apart = city
    people, near = np.array([p[0] for p in points]), apart < 1000
    reach = stops_in_reach(people_at(spark, points), stop_side(stops_at(spark, stops)), 0, 1000.0)
    got = {(r["stop_group"], r["people"][0], r["points"][0]) for r in people_around(*reach, [1000.0], group_points=50).collect()}
    assert got == {(s[0], people[near[:, n]].sum(), near[:, n].sum()) for n, s in enumerate(stops) if near[:, n].any()}

    placed, copies = reach
    labelled = copies.selectExpr("*", "array(cast(hash(stop_group) as bigint) % 3) AS labels")
    label_of = {r[0]: r[1][0] for r in labelled.select("stop_group", "labels").distinct().collect()}
    by_label = {v: near[:, [label_of.get(s[0]) == v for s in stops]].any(axis=1) for v in {*label_of.values()}}
    alone = sum(has.astype(int) for has in by_label.values()) == 1
    got = {tuple(r) for r in people_by_label(placed, labelled, 1000.0, group_points=50).collect()}
    assert got == {(v, people[has].sum(), people[has & alone].sum()) for v, has in by_label.items()}
