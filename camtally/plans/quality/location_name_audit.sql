-- The detected locations without a clear name.
WITH shared AS (
    SELECT geographical_location FROM geo_locations WHERE geographical_location IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT geographical_location_oid) > 1),
listings AS (
    SELECT geographical_location_oid, count(*) AS listed,
        count(nullif(geographical_location, '')) AS filled,
        count(DISTINCT geographical_location) AS variants,
        bool_or(geographical_location IN (FROM shared)) AS is_shared
    FROM geo_locations GROUP BY ALL),
seen AS (
    SELECT geographical_location_oid, count(*) AS row_count,
        count(DISTINCT detection_oid) AS id_count
    FROM detections GROUP BY ALL)
SELECT geographical_location_oid,
    CASE WHEN listed IS NULL THEN 'unlisted' WHEN filled = 0 THEN 'unnamed'
        WHEN variants > 1 THEN 'conflicting' WHEN is_shared THEN 'shared_name' END AS problem,
    coalesce(listed, 0) AS listing_count, row_count, id_count
FROM seen LEFT JOIN listings USING (geographical_location_oid)
WHERE problem IS NOT NULL
