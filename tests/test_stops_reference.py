"""Stop-feed jobs agree with their reference SQL on the sample tables."""

from __future__ import annotations

import pytest

from tests.conftest import duck_for
from tests.frames import assert_same_rows, rows_of_duck, rows_of_spark
from transitreach.plans import stops, stops_sql

CASES = [
    ("stop_extraction", stops.stop_extraction, stops_sql.STOP_EXTRACTION_SQL),
    ("stop_record_quarantine", stops.stop_record_quarantine, stops_sql.STOP_RECORD_QUARANTINE_SQL),
    ("stop_attributes_wide", stops.stop_attributes_wide, stops_sql.STOP_ATTRIBUTES_WIDE_SQL),
    ("stop_key_profile", stops.stop_key_profile, stops_sql.STOP_KEY_PROFILE_SQL),
    ("stop_feed_dedup", stops.stop_feed_dedup, stops_sql.STOP_FEED_DEDUP_SQL),
    ("stop_extraction_positional", stops.stop_extraction_positional, stops_sql.STOP_EXTRACTION_POSITIONAL_SQL),
    ("pairing_drift_report", stops.pairing_drift_report, stops_sql.PAIRING_DRIFT_REPORT_SQL),
    ("current_stops", stops.current_stops, stops_sql.CURRENT_STOPS_SQL),
    ("stop_history", stops.stop_history, stops_sql.STOP_HISTORY_SQL),
    ("stop_moves", stops.stop_moves, stops_sql.STOP_MOVES_SQL),
    ("snapshot_changes", stops.snapshot_changes, stops_sql.SNAPSHOT_CHANGES_SQL),
    ("duplicate_stop_locations", stops.duplicate_stop_locations, stops_sql.DUPLICATE_STOP_LOCATIONS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, sf_mid, name, job, sql):
    got = rows_of_spark(job(spark, sf_mid))
    want = rows_of_duck(duck_for(sf_mid), sql)
    assert_same_rows(got, want)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, odd_rows, name, job, sql):
    assert_same_rows(rows_of_spark(job(spark, odd_rows)), rows_of_duck(duck_for(odd_rows), sql))
