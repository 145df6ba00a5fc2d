-- The unique detections of each pair in the surge feed.
WITH kept AS (
    SELECT * FROM surge_detections
    QUALIFY row_number() OVER (
        PARTITION BY detection_oid
        ORDER BY geographical_location_oid NULLS FIRST, item_name NULLS FIRST) = 1),
counts AS (
    SELECT geographical_location_oid, item_name, count(*) AS detection_count
    FROM kept GROUP BY ALL)
SELECT * FROM counts
