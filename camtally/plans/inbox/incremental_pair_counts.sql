-- The counts that each batch changes, from a full recount before (0) and after (1) it.
WITH valid AS (
    SELECT * FROM detection_inbox
    WHERE geographical_location_oid IS NOT NULL AND video_camera_oid IS NOT NULL
        AND detection_oid IS NOT NULL AND timestamp_detected IS NOT NULL
        AND coalesce(length(item_name), 0) <= 5000),
everything AS (SELECT * FROM detections UNION ALL BY NAME SELECT * FROM valid),
states AS (SELECT DISTINCT batch_no AS batch, unnest([0, 1]) AS side FROM detection_inbox),
kept AS (
    SELECT * FROM states JOIN everything ON batch_no IS NULL OR batch_no < batch + side
    QUALIFY row_number() OVER (
        PARTITION BY batch, side, detection_oid
        ORDER BY timestamp_detected, geographical_location_oid, item_name NULLS FIRST) = 1)
SELECT batch AS batch_no, geographical_location_oid, item_name,
    sum(side)::BIGINT AS detection_count, sum(2 * side - 1)::BIGINT AS count_change
FROM kept GROUP BY batch, geographical_location_oid, item_name
HAVING count_change <> 0
