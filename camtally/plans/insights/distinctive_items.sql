-- Each location's three items with the greatest lift.
WITH kept AS (
    SELECT * FROM detections
    QUALIFY row_number() OVER (
        PARTITION BY detection_oid
        ORDER BY timestamp_detected, geographical_location_oid, item_name NULLS FIRST,
            video_camera_oid) = 1),
counts AS (
    SELECT geographical_location_oid, item_name, count(*) AS detection_count
    FROM kept GROUP BY ALL),
totals AS (
    SELECT *, sum(detection_count) OVER (PARTITION BY geographical_location_oid) AS at_location,
        sum(detection_count) OVER (PARTITION BY item_name) AS of_item,
        sum(detection_count) OVER () AS total
    FROM counts WHERE item_name IS NOT NULL)
SELECT geographical_location_oid,
    row_number() OVER (
        PARTITION BY geographical_location_oid
        ORDER BY detection_count * total * total // of_item DESC, item_name
    )::INTEGER AS item_rank,
    item_name, detection_count, (detection_count / at_location) / (of_item / total) AS lift
FROM totals WHERE detection_count >= 5
QUALIFY item_rank <= 3
