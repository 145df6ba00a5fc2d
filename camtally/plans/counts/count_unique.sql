-- The raw rows and the unique detections of each pair.
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY detection_oid
        ORDER BY timestamp_detected, geographical_location_oid, item_name NULLS FIRST,
            video_camera_oid) AS place
    FROM detections)
SELECT geographical_location_oid, item_name, count(*) AS row_count,
    count(*) FILTER (place = 1) AS detection_count
FROM numbered GROUP BY ALL
