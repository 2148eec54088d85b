"""Reference SQL (DuckDB dialect) for the stop-feed jobs.

Each constant states, over the input tables registered as views under their
own names, what the job of the same name returns. The tests run both and
compare. Shared pieces are common table expressions.
"""

# White space removed around a coordinate, and the shape of a finite decimal.
_EDGE = r"'^[\s\x0B\x{00A0}]+|[\s\x0B\x{00A0}]+$'"
_DECIMAL = r"'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"


def _first(key: str) -> str:
    return f"""struct_extract(list_filter("values", lambda e: e.key = '{key}')[1], 'value')"""


def _parsed(raw: str) -> str:
    t = f"regexp_replace({raw}, {_EDGE}, '', 'g')"
    return (
        f"CASE WHEN regexp_full_match({t}, {_DECIMAL}) AND isfinite(TRY_CAST({t} AS DOUBLE)) "
        f"THEN TRY_CAST({t} AS DOUBLE) END"
    )


# Every record with its first attribute values and parsed coordinates.
RECORD_FIELDS_CTE = f"""
rec AS (
  SELECT landing_id, source_file, snapshot_at, "values",
         {_first('zespol')} AS stop_group,
         {_first('slupek')} AS post,
         {_first('dlug_geo')} AS lon_raw,
         {_first('szer_geo')} AS lat_raw,
         {_parsed(_first('dlug_geo'))} AS longitude,
         {_parsed(_first('szer_geo'))} AS latitude
  FROM stop_records
)"""

STOP_ROWS_CTE = f"""{RECORD_FIELDS_CTE},
stop_rows AS (
  SELECT landing_id, snapshot_at, stop_group, post, longitude, latitude
  FROM rec WHERE longitude IS NOT NULL AND latitude IS NOT NULL
)"""

# Per snapshot and post, the first-landed stop row.
POST_STATES_CTE = f"""{STOP_ROWS_CTE},
states AS (
  SELECT snapshot_at, stop_group, post,
         arg_min(longitude, landing_id) AS longitude,
         arg_min(latitude, landing_id) AS latitude,
         min(landing_id) AS landing_id
  FROM stop_rows WHERE stop_group IS NOT NULL AND post IS NOT NULL
  GROUP BY snapshot_at, stop_group, post
),
snaps AS (
  SELECT snapshot_at, row_number() OVER (ORDER BY snapshot_at) AS idx
  FROM (SELECT DISTINCT snapshot_at FROM stop_records WHERE snapshot_at IS NOT NULL)
)"""

CURRENT_STOPS_CTE = f"""{POST_STATES_CTE},
cur AS (
  SELECT stop_group, post, longitude, latitude, snapshot_at, landing_id
  FROM states WHERE snapshot_at = (SELECT max(snapshot_at) FROM stop_records)
)"""

STOP_EXTRACTION_SQL = f"""
WITH {STOP_ROWS_CTE}
SELECT landing_id, snapshot_at, stop_group, post, longitude, latitude FROM stop_rows
"""

STOP_RECORD_QUARANTINE_SQL = f"""
WITH {RECORD_FIELDS_CTE}
SELECT landing_id, source_file, reason FROM (
  SELECT landing_id, source_file,
    CASE
      WHEN "values" IS NULL OR len("values") = 0 THEN 'no_values'
      WHEN NOT list_bool_or(list_transform("values", lambda e: coalesce(e.key = 'dlug_geo', false))) THEN 'missing_longitude'
      WHEN NOT list_bool_or(list_transform("values", lambda e: coalesce(e.key = 'szer_geo', false))) THEN 'missing_latitude'
      WHEN longitude IS NULL THEN 'bad_longitude'
      WHEN latitude IS NULL THEN 'bad_latitude'
    END AS reason
  FROM rec
) WHERE reason IS NOT NULL
"""

STOP_ATTRIBUTES_WIDE_SQL = f"""
SELECT landing_id,
  {_first('zespol')} AS zespol, {_first('slupek')} AS slupek,
  {_first('nazwa_zespolu')} AS nazwa_zespolu, {_first('id_ulicy')} AS id_ulicy,
  {_first('szer_geo')} AS szer_geo, {_first('dlug_geo')} AS dlug_geo,
  {_first('kierunek')} AS kierunek, {_first('obowiazuje_od')} AS obowiazuje_od
FROM stop_records
"""

STOP_KEY_PROFILE_SQL = r"""
WITH entries AS (
  SELECT landing_id, e.key AS key, e.value AS value
  FROM (SELECT landing_id, unnest("values") AS e FROM stop_records)
),
per_record AS (
  SELECT landing_id, key, count(*) AS n,
         count(*) FILTER (WHERE value IS NULL) AS nulls,
         count(*) FILTER (WHERE value IS NOT NULL
                          AND regexp_replace(value, '^[\s\x0B\x{00A0}]+|[\s\x0B\x{00A0}]+$', '', 'g') = '') AS blanks
  FROM entries GROUP BY landing_id, key
)
SELECT key, count(*)::BIGINT AS records, sum(n)::BIGINT AS entries,
       count(*) FILTER (WHERE n >= 2)::BIGINT AS repeated_in_record,
       sum(nulls)::BIGINT AS null_values, sum(blanks)::BIGINT AS blank_values
FROM per_record GROUP BY key
"""

STOP_FEED_DEDUP_SQL = """
SELECT landing_id, source_file, snapshot_at, received_at, "values" FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file, snapshot_at, "values" ORDER BY landing_id) AS rn
  FROM stop_records
) WHERE rn = 1
"""

_POSITIONAL_CTE = """
entries AS (
  SELECT snapshot_at, source_file, landing_id, pos, e.key AS key, e.value AS value
  FROM (
    SELECT snapshot_at, source_file, landing_id,
           unnest("values") AS e, unnest(range(1, len("values") + 1)) AS pos
    FROM stop_records
  ) WHERE e.key IN ('dlug_geo', 'szer_geo')
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_at ORDER BY source_file, landing_id, pos) AS seq
  FROM entries
),
paired AS (SELECT *, (seq + 1) // 2 AS pair_no FROM numbered)"""

STOP_EXTRACTION_POSITIONAL_SQL = f"""
WITH {_POSITIONAL_CTE}
SELECT snapshot_at, pair_no::BIGINT AS pair_no,
       arg_min(value, seq) FILTER (WHERE key = 'dlug_geo') AS dlug_geo,
       arg_min(value, seq) FILTER (WHERE key = 'szer_geo') AS szer_geo
FROM paired GROUP BY snapshot_at, pair_no
"""

PAIRING_DRIFT_REPORT_SQL = f"""
WITH {_POSITIONAL_CTE},
per_pair AS (
  SELECT snapshot_at, pair_no,
         min(landing_id) <> max(landing_id) AS mixed,
         (count(*) FILTER (WHERE key = 'dlug_geo') <> 1 OR count(*) FILTER (WHERE key = 'szer_geo') <> 1) AS incomplete
  FROM paired GROUP BY snapshot_at, pair_no
)
SELECT snapshot_at, count(*)::BIGINT AS pairs,
       count(*) FILTER (WHERE mixed)::BIGINT AS mixed_pairs,
       count(*) FILTER (WHERE incomplete)::BIGINT AS incomplete_pairs
FROM per_pair GROUP BY snapshot_at
"""

CURRENT_STOPS_SQL = f"""
WITH {CURRENT_STOPS_CTE}
SELECT stop_group, post, longitude, latitude, snapshot_at, landing_id FROM cur
"""

_VERSIONS_CTE = f"""{POST_STATES_CTE},
s AS (SELECT states.*, snaps.idx FROM states JOIN snaps USING (snapshot_at)),
marked AS (
  SELECT *,
    CASE WHEN lag(idx) OVER w IS NULL OR lag(idx) OVER w <> idx - 1
              OR lag(longitude) OVER w <> longitude OR lag(latitude) OVER w <> latitude
         THEN 1 ELSE 0 END AS new_version
  FROM s WINDOW w AS (PARTITION BY stop_group, post ORDER BY idx)
),
versioned AS (
  SELECT *, sum(new_version) OVER (PARTITION BY stop_group, post ORDER BY idx
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
  FROM marked
),
runs AS (
  SELECT stop_group, post, version, arg_min(longitude, idx) AS longitude, arg_min(latitude, idx) AS latitude,
         min(snapshot_at) AS valid_from, max(idx) AS last_idx
  FROM versioned GROUP BY stop_group, post, version
),
versions AS (
  SELECT runs.stop_group, runs.post, runs.longitude, runs.latitude, runs.valid_from, nxt.snapshot_at AS valid_to
  FROM runs LEFT JOIN snaps nxt ON nxt.idx = runs.last_idx + 1
)"""

STOP_HISTORY_SQL = f"""
WITH {_VERSIONS_CTE}
SELECT stop_group, post, longitude, latitude, valid_from, valid_to FROM versions
"""

_HAVERSINE = (
    "2 * 6371000.0 * atan2(sqrt(least(1.0, pow(sin(radians({lat2} - {lat1}) / 2), 2) "
    "+ cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))), "
    "sqrt(1 - least(1.0, pow(sin(radians({lat2} - {lat1}) / 2), 2) "
    "+ cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))"
)


def haversine(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """Great-circle metres between two positions, as a DuckDB expression."""
    return _HAVERSINE.format(lon1=lon1, lat1=lat1, lon2=lon2, lat2=lat2)


STOP_MOVES_SQL = f"""
WITH {_VERSIONS_CTE},
prev AS (
  SELECT *, lag(valid_to) OVER w AS prev_to, lag(longitude) OVER w AS plon, lag(latitude) OVER w AS plat
  FROM versions WINDOW w AS (PARTITION BY stop_group, post ORDER BY valid_from)
)
SELECT stop_group, post, valid_from AS snapshot_at, {haversine('plon', 'plat', 'longitude', 'latitude')} AS moved_m
FROM prev WHERE prev_to = valid_from
"""

SNAPSHOT_CHANGES_SQL = f"""
WITH {POST_STATES_CTE},
s AS (SELECT states.*, snaps.idx FROM states JOIN snaps USING (snapshot_at)),
cmp AS (
  SELECT n.idx, c.stop_group AS c_g, p.stop_group AS p_g,
         c.longitude = p.longitude AND c.latitude = p.latitude AS same
  FROM snaps n
  JOIN (SELECT * FROM s) c ON c.idx = n.idx
  LEFT JOIN s p ON p.idx = n.idx - 1 AND p.stop_group = c.stop_group AND p.post = c.post
),
gone AS (
  SELECT n.idx, count(*) AS removed
  FROM snaps n JOIN s p ON p.idx = n.idx - 1
  LEFT JOIN s c ON c.idx = n.idx AND c.stop_group = p.stop_group AND c.post = p.post
  WHERE c.stop_group IS NULL GROUP BY n.idx
),
agg AS (
  SELECT idx,
         count(*) FILTER (WHERE p_g IS NULL) AS added,
         count(*) FILTER (WHERE p_g IS NOT NULL AND NOT same) AS moved,
         count(*) FILTER (WHERE p_g IS NOT NULL AND same) AS unchanged
  FROM cmp GROUP BY idx
)
SELECT snaps.snapshot_at, coalesce(agg.added, 0)::BIGINT AS added, coalesce(gone.removed, 0)::BIGINT AS removed,
       coalesce(agg.moved, 0)::BIGINT AS moved, coalesce(agg.unchanged, 0)::BIGINT AS unchanged
FROM snaps LEFT JOIN agg USING (idx) LEFT JOIN gone USING (idx)
"""

DUPLICATE_STOP_LOCATIONS_SQL = f"""
WITH {CURRENT_STOPS_CTE}
SELECT longitude, latitude, count(*)::BIGINT AS posts FROM cur GROUP BY longitude, latitude HAVING count(*) >= 2
"""

# Rows in landing order; a row is late when a row landed before it is more than a day newer.
FEED_SNAPSHOT_COUNTS_SQL = """
WITH ordered AS (
  SELECT snapshot_at,
         max(snapshot_at) OVER (ORDER BY received_at, landing_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM stop_records
)
SELECT snapshot_at,
       count(*) FILTER (WHERE NOT coalesce(snapshot_at < prior - INTERVAL 1 DAY, false))::BIGINT AS records,
       count(*) FILTER (WHERE coalesce(snapshot_at < prior - INTERVAL 1 DAY, false))::BIGINT AS dropped
FROM ordered GROUP BY snapshot_at
"""
