-- How the register and the detections agree on each camera.
WITH compared AS (
    SELECT coalesce(seen.video_camera_oid, camera_oid) AS camera,
        count(camera_oid) > 0 AS is_registered,
        count(listed.geographical_location_oid) > 0 AS is_assigned,
        count(detection_oid) AS row_count,
        count(*) FILTER (seen.geographical_location_oid <> listed.geographical_location_oid)
            AS rows_elsewhere,
        first(seen.geographical_location_oid
            ORDER BY timestamp_detected DESC, seen.geographical_location_oid) AS last_location_oid
    FROM detections AS seen FULL JOIN video_cameras AS listed ON video_camera_oid = camera_oid
    GROUP BY ALL)
SELECT camera AS video_camera_oid,
    CASE WHEN NOT is_registered THEN 'unregistered' WHEN row_count = 0 THEN 'silent'
        WHEN NOT is_assigned THEN 'unassigned' WHEN rows_elsewhere > 0 THEN 'misplaced'
        ELSE 'ok' END AS status,
    row_count, rows_elsewhere, last_location_oid
FROM compared
