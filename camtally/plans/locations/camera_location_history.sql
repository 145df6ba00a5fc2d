-- Runs of the dates that place a camera at one location.
WITH kept AS (
    SELECT *, epoch_ms(timestamp_detected)::DATE AS day FROM detections
    QUALIFY row_number() OVER (
        PARTITION BY detection_oid
        ORDER BY timestamp_detected, geographical_location_oid, item_name NULLS FIRST,
            video_camera_oid) = 1),
placed AS (
    SELECT video_camera_oid, day, geographical_location_oid FROM kept
    GROUP BY video_camera_oid, day, geographical_location_oid
    QUALIFY count(*) >= 3
        AND 2 * count(*) > sum(count(*)) OVER (PARTITION BY video_camera_oid, day)),
numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY video_camera_oid ORDER BY day)
            - row_number() OVER (
                PARTITION BY video_camera_oid, geographical_location_oid ORDER BY day) AS run
    FROM placed)
SELECT video_camera_oid, min(day) AS valid_from,
    lead(min(day)) OVER (PARTITION BY video_camera_oid ORDER BY min(day)) AS valid_until,
    geographical_location_oid, count(*) AS placed_days
FROM numbered GROUP BY video_camera_oid, geographical_location_oid, run
