-- The ids that occur under more than one pair.
SELECT detection_oid, count(*) AS row_count,
    count(DISTINCT geographical_location_oid) AS location_count,
    count(DISTINCT [item_name]) AS item_count, count(DISTINCT video_camera_oid) AS camera_count,
    min(timestamp_detected) AS first_detected, max(timestamp_detected) AS last_detected
FROM detections GROUP BY detection_oid
HAVING location_count > 1 OR item_count > 1
