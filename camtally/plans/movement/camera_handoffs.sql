-- The handoffs between each ordered pair of cameras.
WITH kept AS (
    SELECT * FROM detections
    QUALIFY row_number() OVER (
        PARTITION BY detection_oid
        ORDER BY timestamp_detected, geographical_location_oid, item_name NULLS FIRST,
            video_camera_oid) = 1),
steps AS (
    SELECT lag(video_camera_oid) OVER in_order AS from_camera_oid,
        video_camera_oid AS to_camera_oid, item_name,
        timestamp_detected - lag(timestamp_detected) OVER in_order AS gap_ms
    FROM kept WHERE item_name IS NOT NULL
    WINDOW in_order AS (
        PARTITION BY geographical_location_oid, item_name
        ORDER BY timestamp_detected, detection_oid))
SELECT from_camera_oid, to_camera_oid, count(*) AS handoff_count,
    count(DISTINCT item_name) AS item_count, avg(gap_ms) AS mean_gap_ms
FROM steps WHERE from_camera_oid <> to_camera_oid AND gap_ms <= 60000
GROUP BY ALL
