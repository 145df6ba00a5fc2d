-- The gaps of more than 72 hours between a camera's consecutive times.
SELECT video_camera_oid,
    lag(timestamp_detected) OVER (PARTITION BY video_camera_oid ORDER BY timestamp_detected)
        AS silent_from,
    timestamp_detected AS silent_until, silent_until - silent_from AS silent_ms
FROM detections
QUALIFY silent_ms > 259200000
