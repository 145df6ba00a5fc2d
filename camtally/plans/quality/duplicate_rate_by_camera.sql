-- Each camera's kept rows, exact copies and other repeats.
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY detection_oid
        ORDER BY timestamp_detected, geographical_location_oid, item_name NULLS FIRST,
            video_camera_oid) AS place
    FROM detections)
SELECT video_camera_oid, count(*) AS row_count, count(*) FILTER (place = 1) AS kept_count,
    count(*) - count(DISTINCT (geographical_location_oid, detection_oid, item_name,
        timestamp_detected)) AS exact_copies,
    row_count - kept_count - exact_copies AS other_repeats,
    (row_count - kept_count) / row_count AS duplicate_ratio
FROM numbered GROUP BY video_camera_oid
