-- Each item's five leading locations.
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
SELECT item_name,
    row_number() OVER (
        PARTITION BY item_name ORDER BY detection_count DESC, geographical_location_oid
    )::INTEGER AS location_rank,
    geographical_location_oid, geographical_location, detection_count,
    detection_count / sum(detection_count) OVER (PARTITION BY item_name) AS item_share
FROM counts LEFT JOIN names USING (geographical_location_oid)
QUALIFY location_rank <= 5
