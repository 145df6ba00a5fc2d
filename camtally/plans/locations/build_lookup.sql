-- The current name of every location that is on the list after all updates.
WITH names AS (
    SELECT geographical_location_oid, max(geographical_location) AS geographical_location
    FROM geo_locations GROUP BY ALL),
last_updates AS (
    SELECT * FROM location_updates
    QUALIFY row_number() OVER (
        PARTITION BY geographical_location_oid
        ORDER BY timestamp_effective DESC, update_oid DESC) = 1)
SELECT geographical_location_oid, geographical_location FROM last_updates WHERE NOT is_removed
UNION ALL
SELECT * FROM names ANTI JOIN last_updates USING (geographical_location_oid)
