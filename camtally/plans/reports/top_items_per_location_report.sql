-- Each location's five items with the most unique detections.
WITH kept AS (
    SELECT * FROM detections
    QUALIFY row_number() OVER (
        PARTITION BY detection_oid
        ORDER BY timestamp_detected, geographical_location_oid, item_name NULLS FIRST,
            video_camera_oid) = 1),
counts AS (
    SELECT geographical_location_oid, item_name, count(*) AS detection_count
    FROM kept GROUP BY ALL),
names AS (
    SELECT geographical_location_oid, max(geographical_location) AS geographical_location
    FROM geo_locations GROUP BY ALL)
SELECT geographical_location_oid, geographical_location,
    row_number() OVER (
        PARTITION BY geographical_location_oid ORDER BY detection_count DESC, item_name NULLS FIRST
    )::INTEGER AS item_rank,
    item_name, detection_count
FROM counts LEFT JOIN names USING (geographical_location_oid)
QUALIFY item_rank <= 5
