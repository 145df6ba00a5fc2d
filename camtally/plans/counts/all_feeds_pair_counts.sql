-- The unique detections of each pair over both feeds; timed rows take precedence.
WITH kept AS (
    SELECT * FROM (SELECT * FROM detections UNION ALL BY NAME SELECT * FROM surge_detections)
    QUALIFY row_number() OVER (
        PARTITION BY detection_oid
        ORDER BY timestamp_detected NULLS LAST, geographical_location_oid NULLS FIRST,
            item_name NULLS FIRST) = 1)
SELECT geographical_location_oid, item_name, count(*) AS detection_count,
    count(*) - count(timestamp_detected) AS untimed_count
FROM kept GROUP BY ALL
