"""Scoring jobs agree with their reference SQL on the sample tables."""

from __future__ import annotations

import pytest

from tests.conftest import duck_for
from tests.frames import assert_same_rows, rows_of_duck, rows_of_spark
from transitreach.plans import scoring, scoring_sql

CASES = [
    ("accessibility_score", scoring.accessibility_score, scoring_sql.ACCESSIBILITY_SCORE_SQL),
    ("accessibility_score_ring1", scoring.accessibility_score_ring1, scoring_sql.ACCESSIBILITY_SCORE_RING1_SQL),
    ("accessibility_score_exact", scoring.accessibility_score_exact, scoring_sql.ACCESSIBILITY_SCORE_EXACT_SQL),
    ("service_weighted_score", scoring.service_weighted_score, scoring_sql.SERVICE_WEIGHTED_SCORE_SQL),
    ("point_stop_pairs", scoring.point_stop_pairs, scoring_sql.POINT_STOP_PAIRS_SQL),
    ("k_nearest_stops", scoring.k_nearest_stops, scoring_sql.K_NEAREST_STOPS_SQL),
    ("nearest_stop_distance", scoring.nearest_stop_distance, scoring_sql.NEAREST_STOP_DISTANCE_SQL),
    ("population_coverage", scoring.population_coverage, scoring_sql.POPULATION_COVERAGE_SQL),
    ("stop_catchment", scoring.stop_catchment, scoring_sql.STOP_CATCHMENT_SQL),
    ("underserved_cells", scoring.underserved_cells, scoring_sql.UNDERSERVED_CELLS_SQL),
    ("point_quarantine", scoring.point_quarantine, scoring_sql.POINT_QUARANTINE_SQL),
    ("repeated_points", scoring.repeated_points, scoring_sql.REPEATED_POINTS_SQL),
    ("cell_load", scoring.cell_load, scoring_sql.CELL_LOAD_SQL),
    ("point_cell_neighbourhood", scoring.point_cell_neighbourhood, scoring_sql.POINT_CELL_NEIGHBOURHOOD_SQL),
    ("ring_effect_report", scoring.ring_effect_report, scoring_sql.RING_EFFECT_REPORT_SQL),
    ("score_by_cell", scoring.score_by_cell, scoring_sql.SCORE_BY_CELL_SQL),
    ("score_histogram", scoring.score_histogram, scoring_sql.SCORE_HISTOGRAM_SQL),
    ("avg_distance_histogram", scoring.avg_distance_histogram, scoring_sql.AVG_DISTANCE_HISTOGRAM_SQL),
    ("score_preview", scoring.score_preview, scoring_sql.SCORE_PREVIEW_SQL),
    ("scores_by_snapshot", scoring.scores_by_snapshot, scoring_sql.SCORES_BY_SNAPSHOT_SQL),
    ("score_change_by_snapshot", scoring.score_change_by_snapshot, scoring_sql.SCORE_CHANGE_BY_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, sf_mid, name, job, sql):
    got = rows_of_spark(job(spark, sf_mid))
    want = rows_of_duck(duck_for(sf_mid), sql)
    assert_same_rows(got, want)
