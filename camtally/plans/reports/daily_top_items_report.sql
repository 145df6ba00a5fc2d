-- The 25 pairs with the most unique detections on each UTC date.
WITH kept AS (
    SELECT * FROM detections
    QUALIFY row_number() OVER (
        PARTITION BY detection_oid
        ORDER BY timestamp_detected, geographical_location_oid, item_name NULLS FIRST,
            video_camera_oid) = 1),
daily AS (
    SELECT epoch_ms(timestamp_detected)::DATE AS report_date, geographical_location_oid, item_name,
        count(*) AS detection_count
    FROM kept GROUP BY ALL),
names AS (
    SELECT geographical_location_oid, max(geographical_location) AS geographical_location
    FROM geo_locations GROUP BY ALL)
SELECT report_date,
    row_number() OVER (
        PARTITION BY report_date
        ORDER BY detection_count DESC, geographical_location_oid, item_name NULLS FIRST
    )::INTEGER AS item_rank,
    geographical_location_oid, geographical_location, item_name, detection_count
FROM daily LEFT JOIN names USING (geographical_location_oid)
QUALIFY item_rank <= 25
