-- What the folder holds after the second run: the first 5 pairs.
WITH kept AS (
    SELECT * FROM detections
    QUALIFY row_number() OVER (
        PARTITION BY detection_oid
        ORDER BY timestamp_detected, geographical_location_oid, item_name NULLS FIRST,
            video_camera_oid) = 1),
counts AS (
    SELECT geographical_location_oid, item_name, count(*) AS detection_count
    FROM kept GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (
        ORDER BY detection_count DESC, geographical_location_oid NULLS FIRST, item_name NULLS FIRST
    )::INTEGER AS item_rank
    FROM counts),
names AS (
    SELECT geographical_location_oid, max(geographical_location) AS geographical_location
    FROM geo_locations GROUP BY ALL)
SELECT geographical_location, item_rank, item_name
FROM ranked LEFT JOIN names USING (geographical_location_oid)
WHERE item_rank <= 5
