-- Every raw detection with its location's name.
WITH names AS (
    SELECT geographical_location_oid, max(geographical_location) AS geographical_location
    FROM geo_locations GROUP BY ALL)
SELECT detections.*, geographical_location, names.geographical_location_oid IS NOT NULL AS is_listed
FROM detections LEFT JOIN names USING (geographical_location_oid)
