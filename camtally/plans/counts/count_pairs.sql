-- The raw rows of each pair.
SELECT geographical_location_oid, item_name, count(*) AS row_count FROM detections GROUP BY ALL
