-- Each delivery's route, delay and location name.
WITH valid AS (
    SELECT * FROM detection_inbox
    WHERE geographical_location_oid IS NOT NULL AND video_camera_oid IS NOT NULL
        AND detection_oid IS NOT NULL AND timestamp_detected IS NOT NULL
        AND coalesce(length(item_name), 0) <= 5000),
names AS (
    SELECT geographical_location_oid, max(geographical_location) AS geographical_location
    FROM geo_locations GROUP BY ALL)
SELECT delivery_oid,
    CASE WHEN delivery_oid NOT IN (SELECT delivery_oid FROM valid) THEN 'rejected'
        WHEN timestamp_received < timestamp_detected THEN 'clock_ahead'
        WHEN timestamp_received - timestamp_detected > 3600000 THEN 'late'
        ELSE 'on_time' END AS route,
    timestamp_received - timestamp_detected AS delay_ms, geographical_location
FROM detection_inbox LEFT JOIN names USING (geographical_location_oid)
