-- The merged row of every validly delivered id, compared with its starting row.
WITH valid AS (
    SELECT * FROM detection_inbox
    WHERE geographical_location_oid IS NOT NULL AND video_camera_oid IS NOT NULL
        AND detection_oid IS NOT NULL AND timestamp_detected IS NOT NULL
        AND coalesce(length(item_name), 0) <= 5000),
everything AS (
    SELECT * FROM detections
    UNION ALL BY NAME
    SELECT * EXCLUDE (delivery_oid, batch_no, timestamp_received) FROM valid),
at_start AS (
    SELECT * FROM detections
    QUALIFY row_number() OVER (
        PARTITION BY detection_oid
        ORDER BY timestamp_detected, geographical_location_oid, item_name NULLS FIRST,
            video_camera_oid) = 1),
merged AS (
    SELECT * FROM everything
    QUALIFY row_number() OVER (
        PARTITION BY detection_oid
        ORDER BY timestamp_detected, geographical_location_oid, item_name NULLS FIRST,
            video_camera_oid) = 1)
SELECT merged.*,
    CASE WHEN at_start.detection_oid IS NULL THEN 'inserted'
        WHEN merged IS DISTINCT FROM at_start THEN 'replaced'
        ELSE 'unchanged' END AS action
FROM merged LEFT JOIN at_start ON merged.detection_oid = at_start.detection_oid
WHERE merged.detection_oid IN (SELECT detection_oid FROM valid)
