"""Reference SQL (DuckDB dialect) for the planning jobs, by brute force over all pairs."""

from transitreach.plans.scoring_sql import SCORING_INPUTS_CTE
from transitreach.plans.stops_sql import haversine

_NEAR_CTE = f"""{SCORING_INPUTS_CTE},
rows_near AS (
  SELECT row_number() OVER (ORDER BY p.population, p.longitude, p.latitude) AS id, p.population * p.m AS people,
         p.population, p.longitude, p.latitude
  FROM pts p
),
near AS (
  SELECT r.id, r.people, r.population, s.stop_group, s.post, {haversine('r.longitude', 'r.latitude', 's.slon', 's.slat')} AS d
  FROM rows_near r CROSS JOIN stp s
)"""

REACHABLE_POPULATION_SQL = f"""
WITH RECURSIVE {_NEAR_CTE},
usable AS (
  SELECT DISTINCT trip_id, stop_group, departs_s FROM stop_calls
  WHERE day_type = 'workday' AND stop_group IS NOT NULL AND departs_s BETWEEN 28800 AND 31500
),
hops AS (
  SELECT DISTINCT a.stop_group AS from_group, a.departs_s AS boards, b.stop_group AS to_group, b.departs_s AS arrives
  FROM usable a JOIN usable b ON a.trip_id = b.trip_id AND b.departs_s > a.departs_s
),
there AS (
  SELECT DISTINCT stop_group AS origin, stop_group, 28800 AS t FROM cur WHERE stop_group IS NOT NULL
  UNION
  SELECT there.origin, h.to_group, h.arrives FROM there JOIN hops h ON h.from_group = there.stop_group AND h.boards >= there.t
),
reached AS (SELECT DISTINCT origin, stop_group FROM there),
found AS (
  SELECT DISTINCT r.origin, n.id, n.people FROM reached r JOIN near n ON n.stop_group = r.stop_group AND n.d < 1000
)
SELECT origin AS stop_group, count(*) AS reached_groups,
       (SELECT coalesce(sum(people), 0) FROM found f WHERE f.origin = r.origin)::BIGINT AS population
FROM reached r GROUP BY origin"""

STOP_REDUNDANCY_SQL = f"""
WITH {_NEAR_CTE},
caught AS (SELECT * FROM near WHERE d < 100 AND population > 0),
sizes AS (SELECT stop_group, post, count(*) AS n, sum(people)::BIGINT AS pop_100 FROM caught GROUP BY ALL),
covers AS (
  SELECT a.stop_group, a.post, b.stop_group AS cover_group, b.post AS cover_post, count(*) AS n
  FROM caught a JOIN caught b ON a.id = b.id AND (a.stop_group, a.post) <> (b.stop_group, b.post)
  GROUP BY ALL
),
ranked AS (
  SELECT c.*, s.pop_100, count(*) OVER (PARTITION BY c.stop_group, c.post) AS covering_stops,
         row_number() OVER (PARTITION BY c.stop_group, c.post
           ORDER BY {haversine('x.slon', 'x.slat', 'y.slon', 'y.slat')}, c.cover_group, c.cover_post) AS place
  FROM covers c JOIN sizes s USING (stop_group, post, n)
  JOIN stp x ON x.stop_group = c.stop_group AND x.post = c.post
  JOIN stp y ON y.stop_group = c.cover_group AND y.post = c.cover_post
)
SELECT stop_group, post, pop_100, covering_stops, cover_group, cover_post FROM ranked WHERE place = 1"""

LINE_DEPENDENCE_SQL = f"""
WITH {_NEAR_CTE},
calling AS (SELECT DISTINCT c.line, s.stop_group, s.post FROM stop_calls c JOIN cur s USING (stop_group, post)),
served AS (SELECT DISTINCT c.line, n.id, n.people FROM calling c JOIN near n USING (stop_group, post) WHERE n.d < 1000),
shared AS (SELECT *, count(*) OVER (PARTITION BY id) AS lines FROM served)
SELECT l.line, (SELECT count(*) FROM calling c WHERE c.line = l.line) AS stops,
       (SELECT coalesce(sum(people), 0) FROM shared s WHERE s.line = l.line)::BIGINT AS served,
       (SELECT coalesce(sum(people), 0) FROM shared s WHERE s.line = l.line AND lines = 1)::BIGINT AS only_here
FROM (SELECT DISTINCT line FROM stop_calls) l"""


HOURLY_COVERAGE_SQL = f"""
WITH {_NEAR_CTE},
service AS (
  SELECT DISTINCT c.day_type, (c.departs_s // 3600) % 24 AS hour, s.stop_group, s.post
  FROM stop_calls c JOIN cur s USING (stop_group, post) WHERE c.departs_s IS NOT NULL
),
found AS (SELECT DISTINCT v.day_type, v.hour, n.id, n.people FROM service v JOIN near n USING (stop_group, post) WHERE n.d < 1000)
SELECT d.day_type, h.hour::INTEGER AS hour,
       (SELECT count(*) FROM service v WHERE v.day_type = d.day_type AND v.hour = h.hour) AS stops,
       (SELECT coalesce(sum(people), 0) FROM found f WHERE f.day_type = d.day_type AND f.hour = h.hour)::BIGINT AS population
FROM (SELECT DISTINCT day_type FROM stop_calls) d CROSS JOIN range(24) h(hour)"""

TRANSFER_WAITS_SQL = """
WITH calls AS (
  SELECT *, min(departs_s) OVER (PARTITION BY trip_id) AS first_s, max(departs_s) OVER (PARTITION BY trip_id) AS last_s
  FROM stop_calls WHERE stop_group IS NOT NULL AND departs_s IS NOT NULL
),
departures AS (SELECT DISTINCT day_type, stop_group, line, departs_s FROM calls WHERE departs_s < last_s),
waits AS (
  SELECT a.call_id, a.day_type, a.stop_group, a.line AS from_line, d.line AS to_line,
         min(d.departs_s) FILTER (WHERE d.departs_s >= a.departs_s) - a.departs_s AS wait_s
  FROM calls a JOIN departures d ON a.day_type = d.day_type AND a.stop_group = d.stop_group AND a.line <> d.line
  WHERE a.departs_s > a.first_s GROUP BY a.call_id, a.day_type, a.stop_group, a.line, d.line, a.departs_s
)
SELECT day_type, stop_group, from_line, to_line, count(*) AS arrivals, count(*) - count(wait_s) AS missed,
       avg(wait_s) AS mean_wait_s, max(wait_s)::BIGINT AS longest_wait_s
FROM waits GROUP BY ALL"""
