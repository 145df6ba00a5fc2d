-- Each location's three leading items over the seven days up to each of its active dates.
WITH kept AS (
    SELECT * FROM detections
    QUALIFY row_number() OVER (
        PARTITION BY detection_oid
        ORDER BY timestamp_detected, geographical_location_oid, item_name NULLS FIRST,
            video_camera_oid) = 1),
daily AS (
    SELECT epoch_ms(timestamp_detected)::DATE AS report_date, geographical_location_oid, item_name,
        count(*) AS detection_count
    FROM kept GROUP BY ALL),
periods AS (
    SELECT geographical_location_oid, active.report_date, item_name,
        sum(detection_count)::BIGINT AS detection_count
    FROM (SELECT DISTINCT geographical_location_oid, report_date FROM daily) AS active
    JOIN daily USING (geographical_location_oid)
    WHERE active.report_date - daily.report_date BETWEEN 0 AND 6
    GROUP BY ALL)
SELECT geographical_location_oid, report_date,
    row_number() OVER (
        PARTITION BY geographical_location_oid, report_date
        ORDER BY detection_count DESC, item_name NULLS FIRST
    )::INTEGER AS item_rank,
    item_name, detection_count
FROM periods
QUALIFY item_rank <= 3
