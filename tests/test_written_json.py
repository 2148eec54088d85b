"""JSON Lines are written compactly and read back unchanged."""

from __future__ import annotations

from transitreach.plans.common import written_json


def test_json_lines_are_written_compressed(spark):
    points = spark.range(1000).selectExpr("cast(id as int) population", "21 + id / 1e6 longitude", "string(id % 2) image_id")
    schema = "population int, longitude double, image_id string"
    for partition_by in (None, "image_id"):
        written = written_json(points, "points", schema, partition_by=partition_by)
        assert all(name.endswith(".json.gz") for name in written.inputFiles())
        assert sorted(written.collect()) == sorted(points.collect())
