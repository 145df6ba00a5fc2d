-- The days with at least ten unique detections and three times the location's median.
WITH kept AS (
    SELECT * FROM detections
    QUALIFY row_number() OVER (
        PARTITION BY detection_oid
        ORDER BY timestamp_detected, geographical_location_oid, item_name NULLS FIRST,
            video_camera_oid) = 1),
daily AS (
    SELECT geographical_location_oid, epoch_ms(timestamp_detected)::DATE AS spike_date,
        count(*) AS detection_count
    FROM kept GROUP BY ALL)
SELECT *, median(detection_count) OVER (PARTITION BY geographical_location_oid) AS usual_count,
    detection_count / usual_count AS spike_ratio
FROM daily
QUALIFY detection_count >= 10 AND detection_count >= 3 * usual_count
