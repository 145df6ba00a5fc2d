-- The stand-in id and name of every listed or seen location.
WITH known AS (
    SELECT geographical_location_oid, count(detection_oid) AS row_count,
        row_number() OVER (ORDER BY geographical_location_oid) - 1 AS place,
        count(*) OVER () AS places
    FROM (SELECT * FROM detections UNION ALL BY NAME SELECT * FROM geo_locations)
    GROUP BY geographical_location_oid)
SELECT geographical_location_oid, 1000000000 + place * (8999999999 // places) AS masked_oid,
    'location_' || place AS masked_name, row_count
FROM known
