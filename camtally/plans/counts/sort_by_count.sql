-- Every pair, from most to least unique detections.
WITH kept AS (
    SELECT * FROM detections
    QUALIFY row_number() OVER (
        PARTITION BY detection_oid
        ORDER BY timestamp_detected, geographical_location_oid, item_name NULLS FIRST,
            video_camera_oid) = 1),
counts AS (
    SELECT geographical_location_oid, item_name, count(*) AS detection_count
    FROM kept GROUP BY ALL)
SELECT * FROM counts
ORDER BY detection_count DESC, geographical_location_oid NULLS FIRST, item_name NULLS FIRST
