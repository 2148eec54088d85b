"""Reference SQL (DuckDB dialect) for the density jobs."""

# Each pixel with the level of its nearest palette colour; ties go to the lower position.
LEVELS_CTE = """
lv AS (
  SELECT p.image_id, p.px, p.py,
         arg_min(c.level, ((p.r - c.r) * (p.r - c.r) + (p.g - c.g) * (p.g - c.g)
                           + (p.b - c.b) * (p.b - c.b)) * 1000 + c.position) AS level
  FROM map_pixels p, palette_colors c
  GROUP BY p.image_id, p.px, p.py
)"""

TRIM_CTE = f"""{LEVELS_CTE},
kc AS (
  SELECT image_id, px, row_number() OVER (PARTITION BY image_id ORDER BY px) - 1 AS npx
  FROM (SELECT DISTINCT image_id, px FROM lv WHERE level <> 0)
),
kr AS (
  SELECT image_id, py, row_number() OVER (PARTITION BY image_id ORDER BY py) - 1 AS npy
  FROM (SELECT DISTINCT image_id, py FROM lv WHERE level <> 0)
),
sizes AS (
  SELECT image_id, max(px) + 1 AS width, max(py) + 1 AS height,
         count(DISTINCT px) FILTER (WHERE level <> 0) AS kept_columns,
         count(DISTINCT py) FILTER (WHERE level <> 0) AS kept_rows,
         sum(level) AS level_sum
  FROM lv GROUP BY image_id
),
steps AS (
  SELECT s.image_id, e.left_lon, e.top_lat, e.total_population, s.level_sum,
         round_even((e.right_lon - e.left_lon) / s.kept_columns, 6) AS dx,
         round_even((e.top_lat - e.bottom_lat) / s.kept_rows, 6) AS dy,
         round_even(e.total_population::DOUBLE / nullif(s.level_sum, 0), 0)::BIGINT AS ppl
  FROM sizes s JOIN map_extents e USING (image_id)
  WHERE s.kept_columns > 0
)"""

DENSITY_POINTS_CTE = f"""{TRIM_CTE},
dp AS (
  SELECT lv.image_id, (lv.level * st.ppl)::INTEGER AS population,
         round_even(st.left_lon + kc.npx * st.dx, 6) AS longitude,
         round_even(st.top_lat - kr.npy * st.dy, 6) AS latitude
  FROM lv
  JOIN kc USING (image_id, px)
  JOIN kr USING (image_id, py)
  JOIN steps st USING (image_id)
  WHERE lv.level <> 0 AND st.ppl IS NOT NULL AND lv.level * st.ppl <> 0
)"""

DENSITY_POINTS_SQL = f"""
WITH {DENSITY_POINTS_CTE}
SELECT image_id, population, longitude, latitude FROM dp
"""

# Each map's points that no newer map with points covers, summed on cells of 0.001 degrees.
POPULATION_MOSAIC_SQL = f"""
WITH {DENSITY_POINTS_CTE},
maps AS (SELECT * FROM map_extents WHERE image_id IN (SELECT image_id FROM dp)),
seen AS (
  SELECT dp.* FROM dp JOIN maps o USING (image_id)
  WHERE NOT EXISTS (
    SELECT 1 FROM maps n
    WHERE (n.captured_on > o.captured_on OR (n.captured_on = o.captured_on AND n.image_id > o.image_id))
      AND dp.longitude >= n.left_lon AND dp.longitude < n.right_lon
      AND dp.latitude > n.bottom_lat AND dp.latitude <= n.top_lat)
)
SELECT (round(longitude * 1e6)::BIGINT - (round(longitude * 1e6)::BIGINT % 1000 + 1000) % 1000) // 1000 AS x,
       (round(latitude * 1e6)::BIGINT - (round(latitude * 1e6)::BIGINT % 1000 + 1000) % 1000) // 1000 AS y,
       sum(population)::BIGINT AS population, count(*) AS points, count(DISTINCT image_id) AS maps
FROM seen GROUP BY x, y
"""

NESTED_POINTS_EXPORT_SQL = f"""
WITH {DENSITY_POINTS_CTE}
SELECT image_id, {{'lon': longitude, 'lat': latitude}} AS coordinates, population::DOUBLE AS population FROM dp
"""

PIXEL_LEVELS_SQL = f"""
WITH {LEVELS_CTE}
SELECT image_id, px, py, level::INTEGER AS level FROM lv
"""

LEVEL_PIXEL_COUNTS_SQL = f"""
WITH {LEVELS_CTE}
SELECT image_id, level::INTEGER AS level, count(*)::BIGINT AS pixels FROM lv GROUP BY image_id, level
"""

RASTER_TRIM_SUMMARY_SQL = f"""
WITH {DENSITY_POINTS_CTE},
alloc AS (SELECT image_id, count(*) AS cells, sum(population) AS people FROM dp GROUP BY image_id),
ppl AS (
  SELECT s.image_id, round_even(e.total_population::DOUBLE / nullif(s.level_sum, 0), 0)::BIGINT AS ppl
  FROM sizes s JOIN map_extents e USING (image_id)
)
SELECT s.image_id, s.width::INTEGER AS width, s.height::INTEGER AS height,
       s.kept_columns::INTEGER AS kept_columns, s.kept_rows::INTEGER AS kept_rows,
       s.level_sum::BIGINT AS level_sum, ppl.ppl AS people_per_level,
       coalesce(alloc.cells, 0)::BIGINT AS inhabited_cells, coalesce(alloc.people, 0)::BIGINT AS allocated_population
FROM sizes s LEFT JOIN ppl USING (image_id) LEFT JOIN alloc USING (image_id)
"""

GEOREFERENCED_RASTER_SQL = f"""
WITH {TRIM_CTE},
grid AS (
  SELECT kr.image_id, c.npx, kr.npy, kr.py, c.px
  FROM kr JOIN kc c USING (image_id)
)
SELECT g.image_id, g.npx::INTEGER AS px, g.npy::INTEGER AS py, coalesce(lv.level, 0)::INTEGER AS level,
       round_even(st.left_lon + g.npx * st.dx, 6) AS longitude,
       round_even(st.top_lat - g.npy * st.dy, 6) AS latitude
FROM grid g JOIN steps st USING (image_id)
LEFT JOIN lv ON lv.image_id = g.image_id AND lv.px = g.px AND lv.py = g.py
"""

MAP_REGISTRY_CHECK_SQL = """
WITH ids AS (
  SELECT image_id FROM map_pixels UNION SELECT image_id FROM map_images UNION SELECT image_id FROM map_extents
)
SELECT i.image_id,
       EXISTS (SELECT 1 FROM map_pixels p WHERE p.image_id = i.image_id) AS in_pixels,
       EXISTS (SELECT 1 FROM map_images f WHERE f.image_id = i.image_id) AS in_files,
       e.image_id IS NOT NULL AS registered,
       coalesce(e.total_population IS NOT NULL, false) AS total_known,
       CASE WHEN e.image_id IS NULL THEN NULL ELSE e.left_lon < e.right_lon AND e.bottom_lat < e.top_lat END AS extent_ok,
       (EXISTS (SELECT 1 FROM map_pixels p WHERE p.image_id = i.image_id)
        OR EXISTS (SELECT 1 FROM map_images f WHERE f.image_id = i.image_id))
       AND coalesce(e.total_population IS NOT NULL, false)
       AND coalesce(e.left_lon < e.right_lon AND e.bottom_lat < e.top_lat, false) AS ready
FROM ids i LEFT JOIN map_extents e USING (image_id)
WHERE i.image_id IS NOT NULL
"""

_CITY = f"""{DENSITY_POINTS_CTE},
city AS (SELECT * FROM dp WHERE image_id = 'map-000-00000')"""

INHABITED_AREA_PER_CELL_SQL = f"""
WITH {_CITY}
SELECT count(*)::BIGINT AS cells, CASE WHEN count(*) = 0 THEN NULL ELSE 517200000.0 / count(*) END AS area_per_cell
FROM city
"""

POPULATION_CLASS_FREQUENCY_SQL = f"""
WITH {_CITY},
cls AS (SELECT CAST(trunc(population / 5.0 - 1) AS INTEGER) AS class FROM city),
classes AS (SELECT unnest(range(0, 10))::INTEGER AS class)
SELECT classes.class, count(cls.class)::BIGINT AS n
FROM classes LEFT JOIN cls USING (class) GROUP BY classes.class
"""


def population_histogram_sql() -> str:
    from transitreach.plans.scoring_sql import histogram_sql

    return histogram_sql(f"WITH {_CITY} SELECT * FROM city", "population")


POPULATION_HISTOGRAM_SQL = population_histogram_sql()
