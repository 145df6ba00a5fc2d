-- The pairs and triples of items in enough scenes, by listing all of them.
WITH kept AS (
    SELECT * FROM detections
    QUALIFY row_number() OVER (
        PARTITION BY detection_oid
        ORDER BY timestamp_detected, geographical_location_oid, item_name NULLS FIRST,
            video_camera_oid) = 1),
members AS (
    SELECT DISTINCT [video_camera_oid, floor(timestamp_detected / 60000)::BIGINT] AS scene,
        item_name
    FROM kept WHERE item_name IS NOT NULL),
scenes AS (SELECT count(DISTINCT scene) FROM members),
shares AS (SELECT item_name, count(*) / (FROM scenes) AS part FROM members GROUP BY item_name),
pairs AS (
    SELECT scene, a.item_name AS item_a, b.item_name AS item_b
    FROM members AS a JOIN members AS b USING (scene) WHERE a.item_name < b.item_name),
counted AS (
    SELECT item_a, item_b, NULL AS item_c, count(*) AS scene_count FROM pairs GROUP BY ALL
    UNION ALL
    SELECT item_a, item_b, item_name, count(*)
    FROM pairs JOIN members USING (scene) WHERE item_b < item_name GROUP BY ALL)
SELECT counted.*, scene_count / (FROM scenes) / a.part / b.part / coalesce(c.part, 1) AS lift
FROM counted JOIN shares AS a ON a.item_name = item_a JOIN shares AS b ON b.item_name = item_b
LEFT JOIN shares AS c ON c.item_name = item_c
WHERE scene_count >= 3 AND scene_count * 10000 >= (FROM scenes)
