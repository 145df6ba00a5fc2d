-- One overview row per listed or seen location.
WITH kept AS (
    SELECT * FROM detections
    QUALIFY row_number() OVER (
        PARTITION BY detection_oid
        ORDER BY timestamp_detected, geographical_location_oid, item_name NULLS FIRST,
            video_camera_oid) = 1),
counts AS (
    SELECT geographical_location_oid, item_name, count(*) AS detection_count
    FROM kept GROUP BY ALL),
names AS (
    SELECT geographical_location_oid, max(geographical_location) AS geographical_location
    FROM geo_locations GROUP BY ALL),
activity AS (
    SELECT geographical_location_oid, count(*) AS detections,
        count(DISTINCT video_camera_oid) AS cameras, count(DISTINCT item_name) AS items,
        count(DISTINCT epoch_ms(timestamp_detected)::DATE) AS dates,
        min(timestamp_detected) AS first_detected, max(timestamp_detected) AS last_detected
    FROM kept GROUP BY ALL),
leaders AS (
    SELECT geographical_location_oid,
        first(item_name ORDER BY detection_count DESC, item_name) AS top_item
    FROM counts WHERE item_name IS NOT NULL GROUP BY ALL)
SELECT geographical_location_oid, geographical_location, coalesce(detections, 0) AS detection_count,
    coalesce(cameras, 0) AS camera_count, coalesce(items, 0) AS item_count,
    coalesce(dates, 0) AS active_days, first_detected, last_detected, top_item
FROM names FULL JOIN activity USING (geographical_location_oid)
LEFT JOIN leaders USING (geographical_location_oid)
