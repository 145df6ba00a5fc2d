-- Rows, nulls, distinct values and range of each detection column in both tables.
WITH both_tables AS (
    SELECT 'detections' AS table_name, * FROM detections
    UNION ALL BY NAME SELECT 'detection_inbox' AS table_name, * FROM detection_inbox),
cells AS (
    SELECT table_name, 'item_name' AS column_name, item_name AS content, length(item_name) AS size
    FROM both_tables
    UNION ALL
    SELECT table_name, column_name, size::VARCHAR, size
    FROM both_tables UNPIVOT INCLUDE NULLS (size FOR column_name IN (
        geographical_location_oid, video_camera_oid, detection_oid, timestamp_detected))),
profiled AS (
    SELECT table_name, unnest(['geographical_location_oid', 'video_camera_oid', 'detection_oid',
        'item_name', 'timestamp_detected']) AS column_name
    FROM (VALUES ('detections'), ('detection_inbox')) AS inputs(table_name))
SELECT table_name, column_name, count(cells.table_name) AS row_count,
    count(cells.table_name) - count(content) AS null_count,
    count(DISTINCT content) AS distinct_count, min(size) AS min_value, max(size) AS max_value
FROM profiled LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
