"""Reference SQL (DuckDB dialect) for the scoring jobs.

The SQL pairs points and stops by brute force where the job uses a grid or
a search, so each comparison also checks the pruning.
"""

from transitreach.plans.stops_sql import CURRENT_STOPS_CTE, POST_STATES_CTE, haversine

_LEFT = "20.852142e0"
_BOTTOM = "52.100750e0"
_CELL = "0.05e0"


def _cell(col: str, origin: str) -> str:
    return f"CAST(trunc(({col} - {origin}) / {_CELL}) AS INTEGER)"


_POINT_ROWS = "SELECT population, longitude, latitude FROM population_points"


def points_cte(source: str = _POINT_ROWS) -> str:
    """Valid point rows of ``source`` and the distinct points with their multiplicity and cell."""
    return f"""
valid AS (
  SELECT population, longitude, latitude FROM ({source})
  WHERE population IS NOT NULL AND isfinite(longitude) AND isfinite(latitude)
),
pts AS (
  SELECT population, longitude, latitude, count(*) AS m,
         {_cell('longitude', _LEFT)} AS x, {_cell('latitude', _BOTTOM)} AS y
  FROM valid GROUP BY population, longitude, latitude
)"""


# Valid point rows and distinct points with their multiplicity and cell.
POINTS_CTE = points_cte()

SCORING_INPUTS_CTE = f"""{CURRENT_STOPS_CTE},
{POINTS_CTE},
stp AS (
  SELECT stop_group, post, longitude AS slon, latitude AS slat,
         {_cell('longitude', _LEFT)} AS x, {_cell('latitude', _BOTTOM)} AS y
  FROM cur
)"""


def _score_from(pairs: str) -> str:
    """Score report over a pair relation with columns of pts plus slon, slat, stop_group, post, d."""
    return f"""
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY population, longitude, latitude
                               ORDER BY d, slon, slat, stop_group, post) AS rk
  FROM {pairs}
),
agg AS (
  SELECT population, longitude, latitude,
    (count(*) FILTER (WHERE d < 100) * any_value(m))::BIGINT AS n1,
    (count(*) FILTER (WHERE d >= 100 AND d < 1000) * any_value(m))::BIGINT AS n2,
    (count(*) FILTER (WHERE d >= 1000 AND d < 2000) * any_value(m))::BIGINT AS n3,
    sum(d * greatest(0, least(m, 3 - (rk - 1) * m))) / sum(greatest(0, least(m, 3 - (rk - 1) * m))) AS avg3
  FROM ranked GROUP BY population, longitude, latitude
)
SELECT population::BIGINT AS population, longitude, latitude,
       n1 AS "0_100_stops", n2 AS "100_1000_stops", n3 AS "1000_2000_stops",
       CASE WHEN population = 0 THEN NULL
            ELSE CAST(ceil((10 * n1 + 5 * n2 + n3)::DOUBLE / population) AS BIGINT) END AS score,
       avg3 AS avg_3_distances
FROM agg"""


_D = haversine("p.longitude", "p.latitude", "s.slon", "s.slat")


def own_cell_scores_sql(prefix_ctes: str = "", source: str = _POINT_ROWS) -> str:
    """Own-cell scores of the point rows selected by ``source``."""
    return f"""
WITH {prefix_ctes}{CURRENT_STOPS_CTE},
{points_cte(source)},
stp AS (
  SELECT stop_group, post, longitude AS slon, latitude AS slat,
         {_cell('longitude', _LEFT)} AS x, {_cell('latitude', _BOTTOM)} AS y
  FROM cur
),
pairs AS (
  SELECT p.*, s.slon, s.slat, s.stop_group, s.post, {_D} AS d
  FROM pts p JOIN stp s ON p.x = s.x AND p.y = s.y
),
{_score_from('pairs')}
"""


ACCESSIBILITY_SCORE_SQL = own_cell_scores_sql()

ACCESSIBILITY_SCORE_RING1_SQL = f"""
WITH {SCORING_INPUTS_CTE},
pairs AS (
  SELECT p.*, s.slon, s.slat, s.stop_group, s.post, {_D} AS d
  FROM pts p JOIN stp s ON abs(p.x - s.x) <= 1 AND abs(p.y - s.y) <= 1
),
{_score_from('pairs')}
"""

ACCESSIBILITY_SCORE_EXACT_SQL = f"""
WITH {SCORING_INPUTS_CTE},
pairs AS (
  SELECT p.*, s.slon, s.slat, s.stop_group, s.post, {_D} AS d
  FROM pts p, stp s
),
{_score_from('pairs')}
"""

SERVICE_WEIGHTED_SCORE_SQL = f"""
WITH {SCORING_INPUTS_CTE},
calls AS (
  SELECT stop_group, post, count(departs_s) AS service FROM stop_calls WHERE day_type = 'workday' GROUP BY ALL
),
pairs AS (
  SELECT p.*, coalesce(c.service, 0) AS service, {_D} AS d
  FROM pts p JOIN stp s ON p.x = s.x AND p.y = s.y
  LEFT JOIN calls c ON c.stop_group = s.stop_group AND c.post = s.post
),
agg AS (
  SELECT population::BIGINT AS population, longitude, latitude,
         any_value(m) * coalesce(sum(service) FILTER (WHERE d < 100), 0) AS n1,
         any_value(m) * coalesce(sum(service) FILTER (WHERE d >= 100 AND d < 1000), 0) AS n2,
         any_value(m) * coalesce(sum(service) FILTER (WHERE d >= 1000 AND d < 2000), 0) AS n3
  FROM pairs GROUP BY ALL
)
SELECT population, longitude, latitude, n1::BIGINT AS "0_100_departures", n2::BIGINT AS "100_1000_departures",
       n3::BIGINT AS "1000_2000_departures",
       CASE WHEN population > 0 THEN ((10 * n1 + 5 * n2 + n3 + 24 * population - 1) // (24 * population))::BIGINT
            WHEN population < 0 THEN -((10 * n1 + 5 * n2 + n3) // (-24 * population))::BIGINT END AS score
FROM agg
"""

POINT_STOP_PAIRS_SQL = f"""
WITH {SCORING_INPUTS_CTE},
rows_ AS (
  SELECT population, longitude, latitude, {_cell('longitude', _LEFT)} AS x, {_cell('latitude', _BOTTOM)} AS y
  FROM valid
)
SELECT p.population, p.longitude, p.latitude, s.stop_group, s.post,
       s.slon AS bus_stop_longitude, s.slat AS bus_stop_latitude, {_D} AS distance
FROM rows_ p JOIN stp s ON p.x = s.x AND p.y = s.y
"""

_ALL_PAIRS = f"""
all_pairs AS (
  SELECT p.population, p.longitude, p.latitude, p.m, s.stop_group, s.post, s.slon, s.slat, {_D} AS d
  FROM pts p, stp s
)"""

K_NEAREST_STOPS_SQL = f"""
WITH {SCORING_INPUTS_CTE},
{_ALL_PAIRS},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY population, longitude, latitude
                               ORDER BY d, slon, slat, stop_group, post) AS rk
  FROM all_pairs
)
SELECT population, longitude, latitude, rk::INTEGER AS rank, stop_group, post,
       slon AS stop_longitude, slat AS stop_latitude, d AS distance
FROM ranked WHERE rk <= 3
"""

_NEAREST = f"""{SCORING_INPUTS_CTE},
{_ALL_PAIRS},
nearest AS (
  SELECT p.population, p.longitude, p.latitude, p.m, min(a.d) AS nearest_m
  FROM pts p LEFT JOIN all_pairs a
    ON a.population = p.population AND a.longitude = p.longitude AND a.latitude = p.latitude
  GROUP BY p.population, p.longitude, p.latitude, p.m
)"""

NEAREST_STOP_DISTANCE_SQL = f"""
WITH {_NEAREST}
SELECT population, longitude, latitude, nearest_m FROM nearest
"""

POPULATION_COVERAGE_SQL = f"""
WITH {_NEAREST},
banded AS (
  SELECT CASE WHEN nearest_m IS NULL THEN 'no_stop' WHEN nearest_m < 100 THEN 'under_100'
              WHEN nearest_m < 1000 THEN '100_1000' WHEN nearest_m < 2000 THEN '1000_2000'
              ELSE '2000_plus' END AS band, m, population
  FROM nearest
),
bands AS (SELECT unnest(['under_100', '100_1000', '1000_2000', '2000_plus', 'no_stop']) AS band)
SELECT b.band, coalesce(sum(x.m), 0)::BIGINT AS points, coalesce(sum(x.m * x.population), 0)::BIGINT AS population
FROM bands b LEFT JOIN banded x USING (band) GROUP BY b.band
"""

UNDERSERVED_CELLS_SQL = f"""
WITH {_NEAREST},
cells AS (
  SELECT TRY_CAST(trunc((longitude - {_LEFT}) / {_CELL}) AS INTEGER) AS x,
         TRY_CAST(trunc((latitude - {_BOTTOM}) / {_CELL}) AS INTEGER) AS y,
         sum(m) AS points, sum(population * m) AS population,
         sum(m) FILTER (WHERE nearest_m IS NULL OR nearest_m >= 1000) AS underserved_points,
         sum(population * m) FILTER (WHERE nearest_m IS NULL OR nearest_m >= 1000) AS underserved_population,
         max(nearest_m) AS farthest_m
  FROM nearest GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY underserved_population DESC, x ASC NULLS FIRST, y ASC NULLS FIRST)::BIGINT AS rank,
       x, y, points::BIGINT AS points, population::BIGINT AS population,
       underserved_points::BIGINT AS underserved_points, underserved_population::BIGINT AS underserved_population,
       CASE WHEN population = 0 THEN NULL ELSE underserved_population::DOUBLE / population END AS underserved_share,
       farthest_m
FROM cells WHERE underserved_points > 0
"""

STOP_CATCHMENT_SQL = f"""
WITH {SCORING_INPUTS_CTE},
{_ALL_PAIRS}
SELECT s.stop_group, s.post,
  coalesce(sum(a.population * a.m) FILTER (WHERE a.d < 100), 0)::BIGINT AS pop_100,
  coalesce(sum(a.population * a.m) FILTER (WHERE a.d < 1000), 0)::BIGINT AS pop_1000,
  coalesce(sum(a.population * a.m) FILTER (WHERE a.d < 2000), 0)::BIGINT AS pop_2000,
  coalesce(sum(a.m) FILTER (WHERE a.d < 1000), 0)::BIGINT AS points_1000
FROM stp s LEFT JOIN all_pairs a ON a.stop_group = s.stop_group AND a.post = s.post
GROUP BY s.stop_group, s.post
"""

POINT_QUARANTINE_SQL = """
SELECT population, longitude, latitude,
       CASE WHEN population IS NULL THEN 'null_population' ELSE 'bad_coordinates' END AS reason
FROM population_points
WHERE population IS NULL OR longitude IS NULL OR latitude IS NULL
   OR NOT isfinite(longitude) OR NOT isfinite(latitude)
"""

REPEATED_POINTS_SQL = f"""
WITH {POINTS_CTE}
SELECT population, longitude, latitude, m::BIGINT AS copies FROM pts WHERE m >= 2
"""

CELL_LOAD_SQL = f"""
WITH {SCORING_INPUTS_CTE},
pc AS (
  SELECT {_cell('longitude', _LEFT)} AS x, {_cell('latitude', _BOTTOM)} AS y,
         count(*) AS point_rows, sum(population) AS population
  FROM valid GROUP BY ALL
),
sc AS (SELECT x, y, count(*) AS stops FROM stp GROUP BY x, y),
cells AS (SELECT x, y FROM pc UNION SELECT x, y FROM sc),
near AS (
  SELECT c.x, c.y, sum(sc.stops) AS near_stops
  FROM cells c JOIN sc ON abs(sc.x - c.x) <= 1 AND abs(sc.y - c.y) <= 1 GROUP BY c.x, c.y
)
SELECT c.x, c.y, coalesce(pc.point_rows, 0)::BIGINT AS point_rows, coalesce(pc.population, 0)::BIGINT AS population,
       coalesce(sc.stops, 0)::BIGINT AS stops,
       (coalesce(pc.point_rows, 0) * coalesce(sc.stops, 0))::BIGINT AS pairs_ring0,
       (coalesce(pc.point_rows, 0) * coalesce(near.near_stops, 0))::BIGINT AS pairs_ring1
FROM cells c LEFT JOIN pc USING (x, y) LEFT JOIN sc USING (x, y) LEFT JOIN near USING (x, y)
"""

POINT_CELL_NEIGHBOURHOOD_SQL = f"""
WITH {POINTS_CTE},
occ AS (SELECT DISTINCT x, y FROM pts),
offs AS (SELECT unnest([-1, 0, 1]) AS d)
SELECT DISTINCT (occ.x + a.d)::INTEGER AS adj_x, (occ.y + b.d)::INTEGER AS adj_y
FROM occ, offs a, offs b
"""

RING_EFFECT_REPORT_SQL = f"""
WITH r0 AS ({ACCESSIBILITY_SCORE_SQL}),
r1 AS ({ACCESSIBILITY_SCORE_RING1_SQL})
SELECT coalesce(r0.population, r1.population) AS population,
       coalesce(r0.longitude, r1.longitude) AS longitude,
       coalesce(r0.latitude, r1.latitude) AS latitude,
       r0.score AS score_ring0, r1.score AS score_ring1,
       r0.avg_3_distances AS avg3_ring0, r1.avg_3_distances AS avg3_ring1,
       (r0.population IS NULL OR r1.population IS NULL OR r0.score IS DISTINCT FROM r1.score) AS changed
FROM r0 FULL OUTER JOIN r1
  ON r0.population = r1.population AND r0.longitude = r1.longitude AND r0.latitude = r1.latitude
"""

SCORE_BY_CELL_SQL = f"""
WITH sc AS ({ACCESSIBILITY_SCORE_SQL})
SELECT {_cell('longitude', _LEFT)} AS x, {_cell('latitude', _BOTTOM)} AS y,
       count(*)::BIGINT AS scored_points, count(*) FILTER (WHERE score IS NULL)::BIGINT AS null_scores,
       avg(score) AS mean_score, avg(avg_3_distances) AS mean_avg_3
FROM sc GROUP BY ALL
"""


def histogram_sql(source: str, column: str) -> str:
    """Ten equal-width bins over the non-null values of ``column`` in ``source``."""
    return f"""
WITH src AS ({source}),
v AS (SELECT CAST({column} AS DOUBLE) AS v FROM src WHERE {column} IS NOT NULL),
b AS (
  SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
  FROM v HAVING count(*) > 0
),
binned AS (
  SELECT least(CAST(floor((v - lo) / ((hi - lo) / 10)) AS INTEGER), 9) AS bin FROM v, b
),
bins AS (SELECT unnest(range(0, 10))::INTEGER AS bin)
SELECT bins.bin, b.lo + bins.bin * (b.hi - b.lo) / 10 AS lo,
       CASE WHEN bins.bin = 9 THEN b.hi ELSE b.lo + (bins.bin + 1) * (b.hi - b.lo) / 10 END AS hi,
       count(binned.bin)::BIGINT AS n,
       CASE WHEN count(binned.bin) > 0 THEN log10(count(binned.bin)) END AS log10_n
FROM bins CROSS JOIN b LEFT JOIN binned ON binned.bin = bins.bin
GROUP BY bins.bin, b.lo, b.hi
"""


SCORE_HISTOGRAM_SQL = histogram_sql(ACCESSIBILITY_SCORE_SQL, "score")
AVG_DISTANCE_HISTOGRAM_SQL = histogram_sql(ACCESSIBILITY_SCORE_SQL, "avg_3_distances")

SCORE_PREVIEW_SQL = f"""
WITH sc AS ({ACCESSIBILITY_SCORE_SQL})
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY score DESC NULLS LAST, avg_3_distances ASC NULLS LAST,
                                     longitude, latitude, population)::INTEGER AS rank, *
  FROM sc
) WHERE rank <= 20
"""

SCORES_BY_SNAPSHOT_SQL = f"""
WITH {POST_STATES_CTE},
{POINTS_CTE},
stp AS (
  SELECT snapshot_at, stop_group, post, longitude AS slon, latitude AS slat,
         {_cell('longitude', _LEFT)} AS x, {_cell('latitude', _BOTTOM)} AS y
  FROM states
),
per_point AS (
  SELECT s.snapshot_at, p.population, p.longitude, p.latitude,
    any_value(p.m) * (10 * count(*) FILTER (WHERE {_D} < 100)
                      + 5 * count(*) FILTER (WHERE {_D} >= 100 AND {_D} < 1000)
                      + count(*) FILTER (WHERE {_D} >= 1000 AND {_D} < 2000)) AS weighted
  FROM pts p JOIN stp s ON p.x = s.x AND p.y = s.y
  GROUP BY s.snapshot_at, p.population, p.longitude, p.latitude
),
scored AS (
  SELECT snapshot_at, CASE WHEN population = 0 THEN NULL
                           ELSE CAST(ceil(weighted::DOUBLE / population) AS BIGINT) END AS score
  FROM per_point
),
per_snap AS (
  SELECT snapshot_at, count(*) AS scored_points, coalesce(sum(score), 0) AS score_sum,
         count(*) FILTER (WHERE score IS NULL) AS null_scores
  FROM scored GROUP BY snapshot_at
),
stop_counts AS (SELECT snapshot_at, count(*) AS stops FROM states GROUP BY snapshot_at)
SELECT snaps.snapshot_at, coalesce(stop_counts.stops, 0)::BIGINT AS stops,
       coalesce(per_snap.scored_points, 0)::BIGINT AS scored_points,
       coalesce(per_snap.score_sum, 0)::BIGINT AS score_sum,
       coalesce(per_snap.null_scores, 0)::BIGINT AS null_scores
FROM snaps LEFT JOIN stop_counts USING (snapshot_at) LEFT JOIN per_snap USING (snapshot_at)
"""

SCORE_CHANGE_BY_SNAPSHOT_SQL = f"""
WITH {POST_STATES_CTE},
{POINTS_CTE},
stp AS (
  SELECT snapshot_at, stop_group, post, longitude AS slon, latitude AS slat,
         {_cell('longitude', _LEFT)} AS x, {_cell('latitude', _BOTTOM)} AS y
  FROM states
),
per_point AS (
  SELECT s.snapshot_at, p.population, p.longitude, p.latitude,
    any_value(p.m) * (10 * count(*) FILTER (WHERE {_D} < 100)
                      + 5 * count(*) FILTER (WHERE {_D} >= 100 AND {_D} < 1000)
                      + count(*) FILTER (WHERE {_D} >= 1000 AND {_D} < 2000)) AS weighted
  FROM pts p JOIN stp s ON p.x = s.x AND p.y = s.y
  GROUP BY s.snapshot_at, p.population, p.longitude, p.latitude
),
scored AS (
  SELECT snapshot_at, population, longitude, latitude,
         CASE WHEN population = 0 THEN NULL ELSE CAST(ceil(weighted::DOUBLE / population) AS BIGINT) END AS score
  FROM per_point
),
grid AS (
  SELECT p.population, p.longitude, p.latitude, sn.idx, sn.snapshot_at,
         sc.snapshot_at IS NOT NULL AS is_scored, sc.score
  FROM pts p CROSS JOIN snaps sn
  LEFT JOIN scored sc ON sc.snapshot_at = sn.snapshot_at AND sc.population = p.population
                     AND sc.longitude = p.longitude AND sc.latitude = p.latitude
),
steps AS (
  SELECT *, lag(is_scored) OVER w AS prev_scored, lag(score) OVER w AS prev_score
  FROM grid WINDOW w AS (PARTITION BY population, longitude, latitude ORDER BY idx)
),
firsts AS (
  SELECT population, longitude, latitude, min(idx) AS idx
  FROM steps
  WHERE prev_scored IS NOT NULL AND (prev_scored <> is_scored OR prev_score IS DISTINCT FROM score)
  GROUP BY population, longitude, latitude
)
SELECT p.population, p.longitude, p.latitude, st.snapshot_at AS changed_at,
       st.prev_scored AS scored_before, st.prev_score AS score_before,
       st.is_scored AS scored_after, st.score AS score_after, st.score - st.prev_score AS score_change
FROM pts p
LEFT JOIN firsts f ON f.population = p.population AND f.longitude = p.longitude AND f.latitude = p.latitude
LEFT JOIN steps st ON st.population = f.population AND st.longitude = f.longitude AND st.latitude = f.latitude
                  AND st.idx = f.idx
"""
