"""What the planning operators compute, stated as DuckDB SQL over the tables registered as views
under their own names."""

from fleetcount.operators.ridership_sql import _DAY, _HOUR

ROUTE_OCCUPANCY_BANDS = f"""
SELECT route, {_HOUR} AS hour, CAST(count(*) AS BIGINT) AS n_readings,
       count(*) FILTER (WHERE passengers <= 0) / CAST(count(*) AS DOUBLE) AS empty_share,
       count(*) FILTER (WHERE passengers BETWEEN 1 AND 40) / CAST(count(*) AS DOUBLE) AS seated_share,
       count(*) FILTER (WHERE passengers BETWEEN 41 AND 60) / CAST(count(*) AS DOUBLE) AS standing_share,
       count(*) FILTER (WHERE passengers > 60) / CAST(count(*) AS DOUBLE) AS crowded_share
FROM readings GROUP BY 1, 2
"""

ROUTE_PASSENGER_HOURS = f"""
SELECT route, day, sum(hold) AS bus_hours, sum(passengers * hold) AS passenger_hours,
       CASE WHEN sum(hold) > 0 THEN sum(passengers * hold) / sum(hold) END AS avg_load
FROM (
  SELECT route, passengers, {_DAY} AS day,
         least(coalesce(lead(epoch_us(timestamp)) OVER (PARTITION BY bus_id ORDER BY timestamp, id) - epoch_us(timestamp), 900000000),
               900000000) / 3600000000.0::DOUBLE AS hold
  FROM readings)
GROUP BY 1, 2
"""

ALLOCATE_BUSES = f"""
WITH totals AS (
  SELECT {_HOUR} AS hour, route, CAST(sum(passengers) AS BIGINT) AS total_passengers FROM readings GROUP BY 1, 2),
claims AS (
  SELECT hour, route, total_passengers / CAST(place AS DOUBLE) AS claim
  FROM (SELECT *, unnest(range(1, (SELECT count(DISTINCT bus_id) FROM readings) + 1)) AS place FROM totals WHERE total_passengers > 0)),
given AS (
  SELECT hour, route FROM claims
  QUALIFY row_number() OVER (PARTITION BY hour ORDER BY claim DESC, route) <= (SELECT count(DISTINCT bus_id) FROM readings))
SELECT hour, route, any_value(total_passengers) AS total_passengers, CAST(count(given.route) AS BIGINT) AS buses
FROM totals LEFT JOIN given USING (hour, route) GROUP BY hour, route
"""

SECTION_OCCUPANCY = """
WITH frames AS (SELECT DISTINCT bus_id, route, frame_no, detections FROM frame_detections WHERE detections IS NOT NULL),
sections AS (SELECT unnest(['back', 'middle', 'front']) AS section, unnest([0, 1, 2]) AS place),
counts AS (
  SELECT bus_id, section,
         len(list_filter(detections, lambda d: d.class_id = 0 AND d.y1 IS NOT NULL AND d.y2 IS NOT NULL
             AND CASE WHEN (d.y1::DOUBLE + d.y2) * 1.5 < 640 THEN 0 WHEN (d.y1::DOUBLE + d.y2) * 1.5 < 1280 THEN 1 ELSE 2 END = place)) AS persons
  FROM frames, sections)
SELECT bus_id, section, CAST(count(*) AS BIGINT) AS n_frames, CAST(sum(persons) / count(*) AS DOUBLE) AS avg_persons,
       CAST(max(persons) AS INTEGER) AS max_persons,
       CAST(sum(persons) / nullif(sum(sum(persons)) OVER (PARTITION BY bus_id), 0) AS DOUBLE) AS share
FROM counts GROUP BY bus_id, section
"""

ESTIMATE_BOARDINGS = """
WITH steps AS (
  SELECT *, lag(passengers) OVER bus AS before, lag("timestamp") OVER bus AS before_at
  FROM readings WHERE passengers >= 0 WINDOW bus AS (PARTITION BY bus_id ORDER BY "timestamp", id))
SELECT route, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_readings,
       CAST(sum(greatest(passengers - CASE WHEN "timestamp" - before_at <= INTERVAL 30 MINUTE THEN before ELSE 0 END, 0)) AS BIGINT) AS boardings
FROM steps GROUP BY ALL
"""
