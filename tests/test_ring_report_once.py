"""The comparison of both neighbourhoods reads and merges the points once."""

from __future__ import annotations

from transitreach.plans import scoring


def test_ring_report_reads_points_once(spark, sf_small, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    def counted(frames):
        for frame in frames:
            read.add(len(frame))
            yield frame

    # Made-up points: two equal ones near stops, and one far from all.
    schema = "population int, longitude double, latitude double"
    people = spark.createDataFrame([(5, 21.01, 52.23), (5, 21.01, 52.23), (3, 10.0, 40.0)], schema)
    monkeypatch.setattr(scoring, "points", lambda *_: people.mapInPandas(counted, schema))
    rows = scoring.ring_effect_report(spark, sf_small).collect()
    assert [(row["population"], row["longitude"], row["latitude"]) for row in rows] == [(5, 21.01, 52.23)]
    assert read.value == 3
