"""First score change per point on a small feed built here, covering every kind of change.

Three snapshots: stop A serves two points and is gone in the last one; stop B
appears in the second; stop C moves from 56 m to 556 m of its point. The
feed and points are made up for the test.
"""

from __future__ import annotations

from datetime import datetime

from transitreach.plans import scoring

T1, T2, T3 = datetime(2026, 1, 1, 4), datetime(2026, 2, 1, 4), datetime(2026, 3, 1, 4)


def _stop(group: str, post: str, lon: float, lat: float) -> list[dict]:
    return [
        {"key": "zespol", "value": group},
        {"key": "slupek", "value": post},
        {"key": "dlug_geo", "value": repr(lon)},
        {"key": "szer_geo", "value": repr(lat)},
    ]


def _write_tables(spark, folder: str) -> None:
    feed = [
        (T1, _stop("A", "01", 21.0, 52.2)),
        (T1, _stop("C", "01", 20.9, 52.15)),
        (T1, [{"key": "zespol", "value": "D"}, {"key": "slupek", "value": "01"}]),  # no position
        (T2, _stop("A", "01", 21.0, 52.2)),
        (T2, _stop("B", "01", 21.1, 52.3)),
        (T2, _stop("C", "01", 20.9, 52.1455)),
        (T3, _stop("B", "01", 21.1, 52.3)),
        (T3, _stop("C", "01", 20.9, 52.1455)),
    ]
    rows = [(i + 1, "feed.json", snap, snap, values) for i, (snap, values) in enumerate(feed)]
    spark.createDataFrame(
        rows,
        "landing_id bigint, source_file string, snapshot_at timestamp, received_at timestamp, "
        "values array<struct<key:string,value:string>>",
    ).write.parquet(f"{folder}/stop_records.parquet")
    pts = [
        (10, 21.0005, 52.2),
        (10, 21.0005, 52.2),  # a repeated row doubles the point's stop counts
        (0, 21.0006, 52.2),
        (10, 21.1, 52.3005),
        (5, 20.9, 52.1505),
        (7, 21.2, 52.35),
        (None, 21.0005, 52.2),
    ]
    spark.createDataFrame(pts, "population int, longitude double, latitude double").write.parquet(
        f"{folder}/population_points.parquet"
    )


def test_first_change_of_every_kind(spark, tmp_path):
    folder = str(tmp_path)
    _write_tables(spark, folder)
    got = {
        (r.population, r.longitude, r.latitude): tuple(r)[3:]
        for r in scoring.score_change_by_snapshot(spark, folder).collect()
    }
    assert got == {
        # Stop A is gone in the third snapshot.
        (10, 21.0005, 52.2): (T3, True, 2, False, None, None),
        (0, 21.0006, 52.2): (T3, True, None, False, None, None),
        # Stop B arrives in the second snapshot.
        (10, 21.1, 52.3005): (T2, False, None, True, 1, None),
        # Stop C moves from the first band to the second.
        (5, 20.9, 52.1505): (T2, True, 2, True, 1, -1),
        # No stop ever shares this cell.
        (7, 21.2, 52.35): (None, None, None, None, None, None),
    }
