-- Each pair's first and last row, by time and then camera.
SELECT geographical_location_oid, item_name,
    min(timestamp_detected) AS first_detected,
    first(video_camera_oid ORDER BY timestamp_detected, video_camera_oid) AS first_camera_oid,
    max(timestamp_detected) AS last_detected,
    last(video_camera_oid ORDER BY timestamp_detected, video_camera_oid) AS last_camera_oid,
    count(*) AS row_count
FROM detections GROUP BY ALL
