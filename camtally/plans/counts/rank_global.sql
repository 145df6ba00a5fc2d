-- Every pair with its rank by unique detections.
WITH kept AS (
    SELECT * FROM detections
    QUALIFY row_number() OVER (
        PARTITION BY detection_oid
        ORDER BY timestamp_detected, geographical_location_oid, item_name NULLS FIRST,
            video_camera_oid) = 1),
counts AS (
    SELECT geographical_location_oid, item_name, count(*) AS detection_count
    FROM kept GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (
        ORDER BY detection_count DESC, geographical_location_oid NULLS FIRST, item_name NULLS FIRST
    )::INTEGER AS item_rank
    FROM counts)
SELECT * FROM ranked ORDER BY item_rank
