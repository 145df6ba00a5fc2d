-- Each location's five nearest others, by comparing all that share an item.
WITH kept AS (
    SELECT * FROM detections
    QUALIFY row_number() OVER (
        PARTITION BY detection_oid
        ORDER BY timestamp_detected, geographical_location_oid, item_name NULLS FIRST,
            video_camera_oid) = 1),
counts AS (
    SELECT geographical_location_oid, item_name, count(*) AS detection_count
    FROM kept GROUP BY ALL),
vectors AS (
    SELECT *, sqrt(sum(detection_count * detection_count) OVER (
        PARTITION BY geographical_location_oid)) AS magnitude
    FROM counts WHERE item_name IS NOT NULL),
cosines AS (
    SELECT a.geographical_location_oid, b.geographical_location_oid AS neighbour_oid,
        sum(a.detection_count * b.detection_count) / min(a.magnitude * b.magnitude) AS similarity
    FROM vectors AS a JOIN vectors AS b USING (item_name)
    WHERE a.geographical_location_oid <> b.geographical_location_oid
    GROUP BY ALL)
SELECT geographical_location_oid,
    row_number() OVER (
        PARTITION BY geographical_location_oid ORDER BY round(similarity, 9) DESC, neighbour_oid
    )::INTEGER AS neighbour_rank,
    neighbour_oid, similarity
FROM cosines
QUALIFY neighbour_rank <= 5
