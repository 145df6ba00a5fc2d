-- The least row of each detection id.
WITH kept AS (
    SELECT * FROM detections
    QUALIFY row_number() OVER (
        PARTITION BY detection_oid
        ORDER BY timestamp_detected, geographical_location_oid, item_name NULLS FIRST,
            video_camera_oid) = 1)
SELECT * FROM kept
