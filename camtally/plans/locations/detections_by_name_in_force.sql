-- Unique detections per location and update in force at their time.
WITH kept AS (
    SELECT * FROM detections
    QUALIFY row_number() OVER (
        PARTITION BY detection_oid
        ORDER BY timestamp_detected, geographical_location_oid, item_name NULLS FIRST,
            video_camera_oid) = 1),
names AS (
    SELECT geographical_location_oid, max(geographical_location) AS geographical_location
    FROM geo_locations GROUP BY ALL),
in_force AS (
    SELECT kept.geographical_location_oid, update_oid,
        CASE WHEN NOT is_removed THEN geographical_location END AS given_name
    FROM kept LEFT JOIN location_updates AS updates
        ON updates.geographical_location_oid = kept.geographical_location_oid
        AND timestamp_effective <= timestamp_detected
    QUALIFY row_number() OVER (
        PARTITION BY detection_oid ORDER BY timestamp_effective DESC, update_oid DESC) = 1)
SELECT geographical_location_oid, update_oid,
    if(update_oid IS NULL, names.geographical_location, given_name) AS geographical_location,
    count(*) AS detection_count
FROM in_force LEFT JOIN names USING (geographical_location_oid)
GROUP BY ALL
