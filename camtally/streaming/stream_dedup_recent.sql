-- The valid deliveries whose id was not received in the hour before them.
WITH valid AS (
    SELECT * FROM detection_inbox
    WHERE geographical_location_oid IS NOT NULL AND video_camera_oid IS NOT NULL
        AND detection_oid IS NOT NULL AND timestamp_detected IS NOT NULL
        AND coalesce(length(item_name), 0) <= 5000)
SELECT * EXCLUDE (batch_no) FROM valid
QUALIFY coalesce(timestamp_received - lag(timestamp_received) OVER (
    PARTITION BY detection_oid ORDER BY timestamp_received, delivery_oid) > 3600000, true)
