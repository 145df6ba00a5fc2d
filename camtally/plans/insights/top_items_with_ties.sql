-- Each location's items up to rank five, ties included.
WITH kept AS (
    SELECT * FROM detections
    QUALIFY row_number() OVER (
        PARTITION BY detection_oid
        ORDER BY timestamp_detected, geographical_location_oid, item_name NULLS FIRST,
            video_camera_oid) = 1),
counts AS (
    SELECT geographical_location_oid, item_name, count(*) AS detection_count
    FROM kept GROUP BY ALL)
SELECT *,
    rank() OVER (PARTITION BY geographical_location_oid ORDER BY detection_count DESC)::INTEGER
        AS item_rank,
    count(*) OVER (PARTITION BY geographical_location_oid, detection_count) AS tie_size
FROM counts
QUALIFY item_rank <= 5
