"""Reference SQL (DuckDB dialect) for the map jobs and the whole city chain."""

from transitreach.plans.density_sql import DENSITY_POINTS_CTE
from transitreach.plans.scoring_sql import (
    ACCESSIBILITY_SCORE_RING1_SQL,
    ACCESSIBILITY_SCORE_SQL,
    own_cell_scores_sql,
)


def layers_sql(scores: str) -> str:
    """Both dense 404 × 265 layers of the scores selected by ``scores``."""
    return f"""
WITH sc AS ({scores}),
cells AS (
  SELECT CAST(trunc((longitude - 20.852142e0) / 0.001e0) AS INTEGER) AS x,
         CAST(trunc((52.366347e0 - latitude) / 0.001e0) AS INTEGER) AS y,
         score::DOUBLE AS score, avg_3_distances, latitude, longitude, population
  FROM sc
),
win AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY x, y ORDER BY latitude ASC, longitude DESC, population DESC) AS rn
    FROM cells WHERE x >= 0 AND x < 404 AND y >= 0 AND y < 265
  ) WHERE rn = 1
),
grid AS (
  SELECT gx.x::INTEGER AS x, gy.y::INTEGER AS y
  FROM (SELECT unnest(range(0, 404)) AS x) gx, (SELECT unnest(range(0, 265)) AS y) gy
),
dense AS (
  SELECT g.x, g.y,
         CASE WHEN w.x IS NULL THEN 0.0 ELSE w.score END AS score,
         CASE WHEN w.x IS NULL THEN 0.0 ELSE w.avg_3_distances END AS avg_3_distances
  FROM grid g LEFT JOIN win w ON w.x = g.x AND w.y = g.y
)
SELECT 'score' AS layer, x, y, score AS value FROM dense
UNION ALL
SELECT 'avg_3_distances' AS layer, x, y, avg_3_distances AS value FROM dense
"""


HEATMAP_LAYERS_SQL = layers_sql(ACCESSIBILITY_SCORE_SQL)
HEATMAP_LAYERS_RING1_SQL = layers_sql(ACCESSIBILITY_SCORE_RING1_SQL)

HEATMAP_LEGEND_SQL = f"""
WITH l AS ({HEATMAP_LAYERS_SQL}),
b AS (SELECT layer, min(value) AS lo, max(value) AS hi FROM l GROUP BY layer),
t AS (
  SELECT layer, i::INTEGER AS i,
         CASE WHEN hi = lo THEN lo ELSE lo + i * (hi - lo) / 9 END AS tick
  FROM b, (SELECT unnest(range(0, 10)) AS i)
)
SELECT layer, i, tick, CAST(CAST(trunc(tick) AS BIGINT) AS VARCHAR) AS label FROM t
"""

HEATMAP_INTENSITY_SQL = f"""
WITH l AS ({HEATMAP_LAYERS_SQL}),
b AS (SELECT layer, min(value) AS lo, max(value) AS hi FROM l GROUP BY layer)
SELECT l.layer, l.x, l.y, l.value,
       CASE WHEN l.value IS NULL THEN NULL WHEN b.hi = b.lo THEN 0.0 ELSE (l.value - b.lo) / (b.hi - b.lo) END AS intensity
FROM l JOIN b USING (layer)
"""

CITY_ACCESSIBILITY_SQL = layers_sql(
    own_cell_scores_sql(
        prefix_ctes=f"{DENSITY_POINTS_CTE},\n",
        source="SELECT population, longitude, latitude FROM dp WHERE image_id = 'map-000-00000'",
    )
)
