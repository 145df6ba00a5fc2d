-- Each camera's group, by listing every camera that it can reach.
WITH RECURSIVE kept AS (
    SELECT * FROM detections
    QUALIFY row_number() OVER (
        PARTITION BY detection_oid
        ORDER BY timestamp_detected, geographical_location_oid, item_name NULLS FIRST,
            video_camera_oid) = 1),
neighbours AS (
    SELECT least(kept.video_camera_oid, other.video_camera_oid) AS a,
        greatest(kept.video_camera_oid, other.video_camera_oid) AS b
    FROM kept JOIN detections AS other USING (detection_oid)
    WHERE a <> b GROUP BY ALL HAVING count(DISTINCT detection_oid) >= 2),
edges AS (SELECT a, b FROM neighbours UNION SELECT b, a FROM neighbours),
reach(camera, reached) AS (
    SELECT DISTINCT video_camera_oid, video_camera_oid FROM detections
    UNION
    SELECT camera, b FROM reach JOIN edges ON a = reached)
SELECT camera AS video_camera_oid, min(reached) AS group_oid, count(*) AS group_size
FROM reach GROUP BY camera
