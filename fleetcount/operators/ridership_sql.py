"""What the ridership and listing operators compute, stated as DuckDB SQL over the tables
registered as views under their own names.  The test suite runs these beside the Spark
operators and compares the rows."""

# UTC calendar parts of a TIMESTAMPTZ column.
_HOUR = "CAST(hour(timestamp AT TIME ZONE 'UTC') AS INTEGER)"
_DAY = "CAST(timestamp AT TIME ZONE 'UTC' AS DATE)"
_FRACTION = ("CASE WHEN epoch_us(timestamp) % 1000000 = 0 THEN '' "
             "ELSE '.' || lpad(CAST(epoch_us(timestamp) % 1000000 AS VARCHAR), 6, '0') END")

AVG_PASSENGERS_PER_ROUTE = """
SELECT route, CAST(avg(passengers) AS DOUBLE) AS avg_passengers, CAST(count(*) AS BIGINT) AS n_readings
FROM readings GROUP BY route
"""

AVG_PASSENGERS_PER_BUS = """
SELECT bus_id, CAST(avg(passengers) AS DOUBLE) AS avg_passengers, CAST(count(*) AS BIGINT) AS n_readings
FROM readings GROUP BY bus_id
"""

PEAK_HOUR = f"""
SELECT hour, total_passengers FROM (
  SELECT {_HOUR} AS hour, CAST(sum(passengers) AS BIGINT) AS total_passengers FROM readings GROUP BY 1)
ORDER BY total_passengers DESC, hour LIMIT 1
"""

DAILY_TOTAL_PASSENGERS = f"""
SELECT {_DAY} AS day, CAST(sum(passengers) AS BIGINT) AS total_passengers FROM readings GROUP BY 1
"""

RIDERSHIP_TOTALS = """
SELECT CAST(count(timestamp) AS BIGINT) AS n_readings, CAST(sum(passengers) AS BIGINT) AS total_passengers FROM readings
"""

TOP_ROUTES = """
SELECT route, total_passengers, CAST(row_number() OVER (ORDER BY total_passengers DESC, route) AS INTEGER) AS rank
FROM (SELECT route, CAST(sum(passengers) AS BIGINT) AS total_passengers FROM readings GROUP BY route)
ORDER BY rank LIMIT 5
"""

TOP_BUSES = """
SELECT bus_id, total_passengers, CAST(row_number() OVER (ORDER BY total_passengers DESC, bus_id) AS INTEGER) AS rank
FROM (SELECT bus_id, CAST(sum(passengers) AS BIGINT) AS total_passengers FROM readings GROUP BY bus_id)
ORDER BY rank LIMIT 10
"""

ROUTE_DAILY_TOTALS = f"""
SELECT route, {_DAY} AS day, CAST(count(*) AS BIGINT) AS n_readings, CAST(sum(passengers) AS BIGINT) AS total_passengers,
       CAST(avg(passengers) AS DOUBLE) AS avg_passengers, max(passengers) AS max_passengers
FROM readings GROUP BY 1, 2
"""

ROUTE_HOURLY_PROFILE = f"""
SELECT route, {_HOUR} AS hour, CAST(count(*) AS BIGINT) AS n_readings, CAST(avg(passengers) AS DOUBLE) AS avg_passengers
FROM readings GROUP BY 1, 2
"""

PEAK_HOUR_BY_ROUTE = f"""
SELECT route, hour, total_passengers FROM (
  SELECT route, hour, total_passengers,
         row_number() OVER (PARTITION BY route ORDER BY total_passengers DESC, hour) AS rn
  FROM (SELECT route, {_HOUR} AS hour, CAST(sum(passengers) AS BIGINT) AS total_passengers FROM readings GROUP BY 1, 2))
WHERE rn = 1
"""

TOP_ROUTES_BY_DAY = f"""
SELECT day, route, total_passengers, rank FROM (
  SELECT day, route, total_passengers,
         CAST(row_number() OVER (PARTITION BY day ORDER BY total_passengers DESC, route) AS INTEGER) AS rank
  FROM (SELECT {_DAY} AS day, route, CAST(sum(passengers) AS BIGINT) AS total_passengers FROM readings GROUP BY 1, 2))
WHERE rank <= 5
"""

BUS_ACTIVITY = """
SELECT bus_id, CAST(count(*) AS BIGINT) AS n_readings, CAST(count(DISTINCT route) AS BIGINT) AS n_routes,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen,
       CAST(avg(passengers) AS DOUBLE) AS avg_passengers, max(passengers) AS max_passengers
FROM readings GROUP BY bus_id
"""

MULTI_ROUTE_BUSES = """
SELECT bus_id, list(DISTINCT route ORDER BY route) AS routes, CAST(count(*) AS BIGINT) AS n_readings
FROM readings GROUP BY bus_id HAVING count(DISTINCT route) >= 2
"""

DAILY_FLEET_SUMMARY = f"""
SELECT {_DAY} AS day, CAST(count(*) AS BIGINT) AS n_readings, CAST(count(DISTINCT bus_id) AS BIGINT) AS n_buses,
       CAST(count(DISTINCT route) AS BIGINT) AS n_routes, CAST(sum(passengers) AS BIGINT) AS total_passengers,
       max(passengers) AS max_passengers
FROM readings GROUP BY 1
"""

# The dashboard's window without bounds: every reading.
ANALYTICS_FOR_WINDOW = """
SELECT route, CAST(count(*) AS BIGINT) AS n_readings, CAST(sum(passengers) AS BIGINT) AS total_passengers,
       CAST(avg(passengers) AS DOUBLE) AS avg_passengers
FROM readings GROUP BY route
"""

SUSPECTED_REPLAYS = """
SELECT id, bus_id, timestamp, prev_id AS original_id,
       CAST(epoch_us(timestamp) - epoch_us(prev_ts) AS DOUBLE) / 1000000.0 AS gap_seconds
FROM (SELECT id, bus_id, timestamp,
             lag(id) OVER w AS prev_id, lag(timestamp) OVER w AS prev_ts
      FROM readings WINDOW w AS (PARTITION BY bus_id, route, passengers ORDER BY timestamp))
WHERE prev_ts IS NOT NULL AND epoch_us(timestamp) - epoch_us(prev_ts) <= 120000000
"""

ANALYTICS_PAGE = f"""
WITH per_route AS (SELECT route, CAST(sum(passengers) AS BIGINT) AS t, count(*) AS n FROM readings GROUP BY route),
rounded AS (SELECT route, t, (abs(t) * 200 + n) // (2 * n) AS h FROM per_route),
hours AS (SELECT {_HOUR} AS hour, CAST(sum(passengers) AS BIGINT) AS total FROM readings GROUP BY 1)
SELECT 'route_average' AS section, CAST(route AS VARCHAR) AS key,
       (CASE WHEN t < 0 AND h > 0 THEN '-' ELSE '' END) || CAST(h // 100 AS VARCHAR) || '.' || lpad(CAST(h % 100 AS VARCHAR), 2, '0') AS value,
       CAST(NULL AS INTEGER) AS rank
FROM rounded
UNION ALL
SELECT * FROM (SELECT 'peak_hour', CAST(hour AS VARCHAR) || ':00', CAST(total AS VARCHAR), CAST(NULL AS INTEGER)
               FROM hours ORDER BY total DESC, hour LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'top_route', CAST(route AS VARCHAR), CAST(t AS VARCHAR),
                      CAST(row_number() OVER (ORDER BY t DESC, route) AS INTEGER) AS rank
               FROM per_route ORDER BY t DESC, route LIMIT 5)
"""

BUS_LIST_PAGE = """
SELECT bus_id, route, passengers, timestamp FROM readings ORDER BY timestamp DESC, id DESC
"""

REST_LIST_READINGS = f"""
SELECT id, '{{"id":' || id || ',"bus_id":' || bus_id || ',"route":' || route || ',"passengers":' || passengers
       || ',"timestamp":"' || strftime(timestamp AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') || {_FRACTION} || 'Z"}}' AS json
FROM readings ORDER BY timestamp DESC, id DESC
"""

GET_READINGS = """
SELECT id, bus_id, route, passengers, timestamp FROM readings WHERE id IN (SELECT id FROM reading_changes)
"""

# The admin search for the text "7 1": both terms must occur in the bus or route number.
SEARCH_READINGS_7_1 = """
SELECT id, bus_id, route, passengers, timestamp FROM readings
WHERE (contains(CAST(bus_id AS VARCHAR), '7') OR contains(CAST(route AS VARCHAR), '7'))
  AND (contains(CAST(bus_id AS VARCHAR), '1') OR contains(CAST(route AS VARCHAR), '1'))
"""

LABEL_READINGS = f"""
SELECT id, 'Bus ' || bus_id || ' on Route ' || route || ' at '
       || strftime(timestamp AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || {_FRACTION} || '+00:00' AS label
FROM readings
"""

SNAPSHOT_READINGS = f"""
SELECT id, bus_id, route, passengers, timestamp, {_DAY} AS day FROM readings
"""

HOURLY_FLEET_LOAD = f"""
SELECT {_DAY} AS day, {_HOUR} AS hour, CAST(count(*) AS BIGINT) AS n_readings,
       CAST(count(DISTINCT bus_id) AS BIGINT) AS n_buses, CAST(sum(passengers) AS BIGINT) AS total_passengers,
       CAST(avg(passengers) AS DOUBLE) AS avg_passengers
FROM readings GROUP BY 1, 2
"""

STALE_BUSES = """
SELECT bus_id, last_seen, n_readings, lag_seconds FROM (
  SELECT bus_id, max(timestamp) AS last_seen, CAST(count(*) AS BIGINT) AS n_readings,
         CAST(epoch_us((SELECT max(timestamp) FROM readings)) - epoch_us(max(timestamp)) AS DOUBLE) / 1000000.0 AS lag_seconds
  FROM readings GROUP BY bus_id)
WHERE lag_seconds >= 3600
"""
