-- The sightings of each pair: runs of detections less than five seconds apart.
WITH kept AS (
    SELECT * FROM detections
    QUALIFY row_number() OVER (
        PARTITION BY detection_oid
        ORDER BY timestamp_detected, geographical_location_oid, item_name NULLS FIRST,
            video_camera_oid) = 1),
flagged AS (
    SELECT *, coalesce(timestamp_detected - lag(timestamp_detected) OVER (
        PARTITION BY geographical_location_oid, video_camera_oid, item_name
        ORDER BY timestamp_detected) >= 5000, true) AS opens
    FROM kept),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (
        PARTITION BY geographical_location_oid, video_camera_oid, item_name
        ORDER BY timestamp_detected) AS sighting
    FROM flagged),
sightings AS (
    SELECT geographical_location_oid, video_camera_oid, item_name, sighting, count(*) AS seen,
        max(timestamp_detected) - min(timestamp_detected) AS lasted
    FROM numbered GROUP BY ALL)
SELECT geographical_location_oid, item_name, sum(seen)::BIGINT AS detection_count,
    count(*) AS sighting_count, max(lasted) AS longest_sighting_ms
FROM sightings GROUP BY ALL
