-- The 1000 camera and item pairs with the most unique detections.
WITH kept AS (
    SELECT * FROM detections
    QUALIFY row_number() OVER (
        PARTITION BY detection_oid
        ORDER BY timestamp_detected, video_camera_oid, item_name NULLS FIRST) = 1),
ranked AS (
    SELECT video_camera_oid, item_name, row_number() OVER (
        ORDER BY count(*) DESC, video_camera_oid, item_name NULLS FIRST)::INTEGER AS item_rank
    FROM kept GROUP BY video_camera_oid, item_name)
SELECT camera_name, item_rank, item_name
FROM ranked LEFT JOIN video_cameras ON camera_oid = video_camera_oid
WHERE item_rank <= 1000
