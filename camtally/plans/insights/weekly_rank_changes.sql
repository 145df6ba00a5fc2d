-- The pairs in the top 25 of a week or of the week before it.
WITH kept AS (
    SELECT * FROM detections
    QUALIFY row_number() OVER (
        PARTITION BY detection_oid
        ORDER BY timestamp_detected, geographical_location_oid, item_name NULLS FIRST,
            video_camera_oid) = 1),
weekly AS (
    SELECT date_trunc('week', epoch_ms(timestamp_detected))::DATE AS week_start,
        geographical_location_oid, [item_name] AS item, count(*) AS detections
    FROM kept GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY week_start
        ORDER BY detections DESC, geographical_location_oid, item[1] NULLS FIRST)::INTEGER AS place
    FROM weekly),
earlier AS (SELECT * REPLACE (week_start + 7 AS week_start) FROM ranked)
SELECT week_start, geographical_location_oid, item[1] AS item_name,
    ranked.place AS item_rank, coalesce(ranked.detections, 0) AS detection_count,
    earlier.place AS previous_rank, coalesce(earlier.detections, 0) AS previous_count,
    CASE WHEN item_rank <= 25 AND previous_rank <= 25 THEN 'stayed'
        WHEN item_rank <= 25 THEN 'entered' ELSE 'left' END AS movement
FROM ranked FULL JOIN earlier USING (week_start, geographical_location_oid, item)
WHERE (item_rank <= 25 OR previous_rank <= 25) AND week_start IN (SELECT week_start FROM weekly)
