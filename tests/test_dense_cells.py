"""Scoring by blocks of stops gives the scores of pairing every stop, from far fewer pairs."""

from __future__ import annotations

import random

import pytest

from tests.frames import assert_same_rows, rows_of_spark
from transitreach.operators.blocks import scoring_pairs
from transitreach.operators.scoring import score_by_service, score_points, score_report
from transitreach.operators.spatial import distinct_points

POSITION = "longitude double, latitude double"


def city(spark, people: int, stops: int, seed: int = 5):
    """Made-up points and stops of one dense cell and its surroundings, with repeated points and shared positions."""
    rng = random.Random(seed)

    def spots(n: int, reach: float):
        return [(round(21.003 + rng.random() * reach, 6), round(52.202 + rng.random() * reach, 6)) for _ in range(n)]

    points = [(rng.choice([0, 5, 40]), *spot) for spot in spots(people, 0.08)]
    points += points[:3] * 2 + [(5, 0.0, 0.0), (5, -0.0, 0.0), (7, 30.0, 95.0)]
    places = spots(stops, 0.045)
    places += places[:5] + [points[0][1:], (0.0001, 0.0001)]
    rows = [(str(i), "01", *place) for i, place in enumerate(places)]
    return (
        distinct_points(spark.createDataFrame(points, f"population int, {POSITION}")),
        spark.createDataFrame(rows, f"stop_group string, post string, {POSITION}"),
    )


@pytest.mark.parametrize("ring,stops,most", [(0, 600, 2_000_000), (1, 600, 0), (0, 2, 2_000_000)])
def test_blocks_give_the_scores_of_all_pairs(spark, ring, stops, most):
    people, places = city(spark, 150, stops)
    every = scoring_pairs(people, places, ring)
    by_block = scoring_pairs(people, places, ring, dense_cell_stops=0, broadcast_max_rows=most)
    assert "counted" not in every.columns and "counted" in by_block.columns
    assert_same_rows(rows_of_spark(score_report(score_points(by_block))), rows_of_spark(score_report(score_points(every))))


def test_blocks_add_up_the_service_of_all_stops(spark):
    people, places = city(spark, 150, 600)
    places = places.selectExpr("*", "CAST(stop_group AS BIGINT) % 7 AS service")
    every, by_block = (
        score_by_service(scoring_pairs(people, places, k=1, weight="service", dense_cell_stops=dense))
        for dense in (1_000_000, 0)
    )
    assert_same_rows(rows_of_spark(by_block), rows_of_spark(every))


def test_pairs_grow_slower_than_stops(spark):
    pairs = [scoring_pairs(*city(spark, 100, stops), dense_cell_stops=0).count() for stops in (2_000, 20_000)]
    every = scoring_pairs(*city(spark, 100, 20_000), dense_cell_stops=1_000_000).count()
    assert pairs[1] < 6 * pairs[0]
    assert pairs[1] < every / 4
