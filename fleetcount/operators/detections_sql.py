"""What the detection and frame-batching operators compute, as DuckDB SQL over the tables
registered as views under their own names."""

_PER_FRAME = """
SELECT bus_id, route, frame_no, max(captured_at) AS captured_at,
       max(CASE WHEN detections IS NULL THEN NULL
                ELSE CAST(len(list_filter(detections, lambda d: d.class_id = 0)) AS INTEGER) END) AS persons,
       count(*) AS copies, max(CASE WHEN detections IS NULL THEN 1 ELSE 0 END) AS failed,
       min(captured_at) AS first_at
FROM frame_detections GROUP BY bus_id, route, frame_no
"""

COUNT_PERSONS = f"""
SELECT bus_id, route, frame_no, captured_at, persons FROM ({_PER_FRAME})
"""

DETECTIONS_TO_VOLUMES = f"""
SELECT bus_id, route, CAST(frame_no // 15 AS BIGINT) AS batch_no, max(captured_at) AS timestamp,
       CAST(count(persons) AS INTEGER) AS n_frames, max(persons) AS volume
FROM ({_PER_FRAME}) GROUP BY 1, 2, 3 HAVING count(persons) > 0
"""

FEED_QUALITY_REPORT = f"""
SELECT bus_id, route, CAST(count(*) AS BIGINT) AS n_frames, CAST(sum(failed) AS BIGINT) AS n_failed,
       CAST(sum(copies) - count(*) AS BIGINT) AS n_repeats, min(frame_no) AS first_frame_no,
       max(frame_no) AS last_frame_no, max(frame_no) - min(frame_no) + 1 - count(*) AS missing_frames,
       min(first_at) AS first_captured_at, max(captured_at) AS last_captured_at
FROM ({_PER_FRAME}) GROUP BY bus_id, route
"""

BATCH_FRAMES = """
SELECT bus_id, route, CAST(frame_no // 15 AS BIGINT) AS batch_no, max(captured_at) AS timestamp,
       CAST(count(*) FILTER (WHERE error IS NULL) AS INTEGER) AS n_ok,
       CAST(count(*) FILTER (WHERE error IS NOT NULL) AS INTEGER) AS n_failed,
       list(frame_no ORDER BY frame_no) FILTER (WHERE error IS NULL) AS frame_nos
FROM camera_frames GROUP BY 1, 2, 3 HAVING count(*) FILTER (WHERE error IS NULL) > 0
"""
