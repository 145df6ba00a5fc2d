-- Each location's five busiest hours of the week.
WITH kept AS (
    SELECT * FROM detections
    QUALIFY row_number() OVER (
        PARTITION BY detection_oid
        ORDER BY timestamp_detected, geographical_location_oid, item_name NULLS FIRST,
            video_camera_oid) = 1),
by_item AS (
    SELECT geographical_location_oid, isodow(epoch_ms(timestamp_detected))::INTEGER AS day_of_week,
        hour(epoch_ms(timestamp_detected))::INTEGER AS hour_of_day, item_name, count(*) AS seen
    FROM kept GROUP BY ALL),
by_hour AS (
    SELECT geographical_location_oid, day_of_week, hour_of_day,
        sum(seen)::BIGINT AS detection_count,
        first(item_name ORDER BY item_name IS NULL, seen DESC, item_name) AS top_item
    FROM by_item GROUP BY ALL)
SELECT geographical_location_oid,
    row_number() OVER (
        PARTITION BY geographical_location_oid
        ORDER BY detection_count DESC, day_of_week, hour_of_day
    )::INTEGER AS hour_rank,
    day_of_week, hour_of_day, detection_count,
    detection_count / sum(detection_count) OVER (PARTITION BY geographical_location_oid)
        AS location_share,
    top_item
FROM by_hour
QUALIFY hour_rank <= 5
