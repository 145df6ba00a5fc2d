-- Each camera's runs of rows at most a minute apart.
WITH flagged AS (
    SELECT *, coalesce(timestamp_detected - lag(timestamp_detected) OVER (
        PARTITION BY video_camera_oid ORDER BY timestamp_detected) > 60000, true) AS opens
    FROM detections),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (
        PARTITION BY video_camera_oid ORDER BY timestamp_detected) AS session_no
    FROM flagged)
SELECT video_camera_oid, min(timestamp_detected) AS session_start,
    max(timestamp_detected) AS session_end, count(*) AS row_count,
    count(DISTINCT item_name) AS item_count
FROM numbered GROUP BY video_camera_oid, session_no
