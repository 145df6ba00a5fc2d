-- The unique detections of listed locations, paced by a running sum of their limited gaps.
WITH kept AS (
    SELECT * FROM detections
    QUALIFY row_number() OVER (
        PARTITION BY detection_oid
        ORDER BY timestamp_detected, geographical_location_oid, item_name NULLS FIRST,
            video_camera_oid) = 1),
gaps AS (
    SELECT *, timestamp_detected - lag(timestamp_detected) OVER (
        ORDER BY timestamp_detected, detection_oid) AS gap
    FROM kept SEMI JOIN geo_locations USING (geographical_location_oid))
SELECT * EXCLUDE (gap),
    1704067200000 + sum(least(greatest(coalesce(gap, 1000), 1000), 4999)) OVER (
        ORDER BY timestamp_detected, detection_oid)::BIGINT AS timestamp_replayed
FROM gaps
