-- Unique detections and distinct cameras at four levels.
WITH kept AS (
    SELECT * FROM detections
    QUALIFY row_number() OVER (
        PARTITION BY detection_oid
        ORDER BY timestamp_detected, geographical_location_oid, item_name NULLS FIRST,
            video_camera_oid) = 1)
SELECT ['pair', 'location', 'item', 'all'][1 + grouping(geographical_location_oid, item_name)]
        AS total_level,
    geographical_location_oid, item_name, count(*) AS detection_count,
    count(DISTINCT video_camera_oid) AS camera_count
FROM kept GROUP BY CUBE (geographical_location_oid, item_name)
HAVING count(*) > 0
